"""Run a corpus job and write its result as Parquet: `python -m tallyhouse.llm JOB TABLES OUTPUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyhouse.llm import jobs
from tallyhouse.session import get_session

_JOBS = (
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.warc_round_trip,
    jobs.language_model_scores,
    jobs.secret_findings,
    jobs.source_mix,
    jobs.quality_verdicts,
    jobs.benchmark_contamination,
    jobs.url_verdicts,
    jobs.toxicity_grades,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=jobs.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("tables", help="the folder of Parquet tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
