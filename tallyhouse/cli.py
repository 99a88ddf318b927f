"""Load a warehouse from a CRM export, report on it, or run one of the built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import JOBS, REPORTS, STREAMS
from tallyhouse.ingest.batch import insert_batch
from tallyhouse.model.crm import CRM_BATCH_LINES, ENTITIES
from tallyhouse.model.tables import DQ_LOG, ETL_RUNS, LOADED_TABLES
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.replay import RunOutcome, backfill
from tallyhouse.plans.run_reports import run_figures
from tallyhouse.plans.runs import (
    Run,
    audit_run_log,
    import_run_log,
    last_completed_run,
    utc_now,
)
from tallyhouse.quality.log import issues_by_type
from tallyhouse.session import get_session
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import (
    ConcurrentWriteError,
    IncompatibleLoadError,
    Release,
    Warehouse,
)
from tallyhouse.streaming.deliveries import load_delivery


class NoCompletedRunError(Exception):
    """Raised when a command requires a completed run and the warehouse has none."""


_HANDLED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    ConstraintViolation,
    FileNotFoundError,
    IncompatibleLoadError,
    NoCompletedRunError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if it failed or its last run was rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return args.command(args)
    except _HANDLED_ERRORS as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1


def _load(args: argparse.Namespace) -> int:
    """Load data that arrived since the last completed run. Multiple --clock values run a resumable backfill."""
    spark = _get_or_create_session()
    warehouse = Warehouse(spark, args.warehouse)
    feed = Feed(spark, args.export) if args.export else None
    clocks = args.clock or [utc_now()]
    return _print_outcomes(
        backfill(
            warehouse,
            feed,
            clocks,
            retry_refused=args.retry_refused,
            strict=args.strict,
        )
    )


def _insert(args: argparse.Namespace) -> int:
    """Type-check records given as string arrays and append the valid ones to the raw layer for the next load."""
    spark = _get_or_create_session()
    lines = spark.read.schema(CRM_BATCH_LINES.schema).parquet(args.lines)
    results = insert_batch(Warehouse(spark, args.warehouse), lines, utc_now())
    group_columns = ["outcome", "bad_column"]
    results.groupBy(*group_columns).count().orderBy(*group_columns).show(
        100, truncate=False
    )
    return 0


def _import_runs(args: argparse.Namespace) -> int:
    """Initialize a warehouse from another system's run log and show the runs that fail the audit."""
    spark = _get_or_create_session()
    run_log = spark.read.schema(ETL_RUNS.schema).parquet(args.log)
    _output_result(audit_run_log(run_log).filter("finding != 'OK'"), args)
    import_run_log(Warehouse(spark, args.warehouse), run_log, args.strict)
    return 0


def _follow(args: argparse.Namespace) -> int:
    """Load files added to the export since the last call, regardless of their row timestamps."""
    spark = _get_or_create_session()
    outcome = load_delivery(
        Warehouse(spark, args.warehouse),
        Feed(spark, args.export),
        utc_now(),
        args.strict,
    )
    return _print_outcomes([outcome] if outcome else [])


def _stream(args: argparse.Namespace) -> int:
    """Update a streaming table with the files added since the last call."""
    spark = _get_or_create_session()
    return _output_result(
        STREAMS[args.name](Warehouse(spark, args.warehouse), Feed(spark, args.export)),
        args,
    )


def _status(args: argparse.Namespace) -> int:
    """Show the last completed run, the size of every layer, and the open quality issues."""
    release, run = _get_published_release(args)
    run_figures({run.run_id: release}).show(truncate=False, vertical=True)
    issues_by_type(release.read(DQ_LOG), run).show(100, truncate=False)
    return 0


def _report(args: argparse.Namespace) -> int:
    """Run a business report or an audit on the warehouse's stored tables."""
    return _output_result(REPORTS[args.name](*_get_published_release(args)), args)


def _sql(args: argparse.Namespace) -> int:
    """Run a Spark SQL query on a warehouse release, using unqualified table names."""
    spark = _get_or_create_session()
    release = Warehouse(spark, args.warehouse).release(args.release)
    for table in (*(entity.raw for entity in ENTITIES), *LOADED_TABLES, ETL_RUNS):
        release.read(table).createOrReplaceTempView(table.name)
    return _output_result(spark.sql(args.query), args, keep_order=True)


def _run(args: argparse.Namespace) -> int:
    """Run a built-in job on an export."""
    return _output_result(JOBS[args.name](_get_or_create_session(), args.export), args)


def _jobs(args: argparse.Namespace) -> int:
    """List the built-in jobs, marking those also available as a warehouse report or stream."""
    for name, job in sorted(JOBS.items()):
        label = "report" if name in REPORTS else "stream" if name in STREAMS else ""
        print(f"{name:28} {label:7}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or get_session()


def _get_published_release(args: argparse.Namespace) -> tuple[Release, Run]:
    release = Warehouse(_get_or_create_session(), args.warehouse).release()
    run = last_completed_run(release)
    if run is None:
        raise NoCompletedRunError(f"no run has completed in {args.warehouse}")
    return release, run


def _print_outcomes(outcomes: Sequence[RunOutcome]) -> int:
    for outcome in outcomes:
        run_label = f"run {outcome.run.run_id} up to {outcome.run.clock}"
        if outcome.completed:
            print(f"{run_label} published as release {outcome.release.number}")
        else:
            print(f"{run_label} refused: {outcome.violation}")
    if not outcomes:
        print("nothing to load")
    return int(bool(outcomes) and not outcomes[-1].completed)


def _output_result(
    result: DataFrame, args: argparse.Namespace, keep_order: bool = False
) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        (result if keep_order else result.orderBy(*result.columns)).show(
            args.rows, truncate=False
        )
    return 0


def _parse_clock(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text} is not an ISO date or timestamp"
        ) from None
    clock = (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    if clock > utc_now():
        raise argparse.ArgumentTypeError(
            f"{text} is in the future; rows that arrive until then would never be loaded"
        )
    return clock


def _build_parser() -> argparse.ArgumentParser:
    export, warehouse, result, strict = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    export.add_argument(
        "--export", required=True, help="folder with the CRM's Parquet tables"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    result.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to show without --output (default: 20)",
    )
    strict.add_argument(
        "--strict",
        action="store_true",
        help="refuse over-long text and unknown run statuses",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[..., int], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    load = add_command("load", _load, warehouse, strict)
    load.add_argument(
        "--export",
        help="folder with the CRM's Parquet tables (default: only the raw layer's rows)",
    )
    load.add_argument(
        "--clock",
        nargs="+",
        type=_parse_clock,
        help="load up to these UTC instants (default: now)",
    )
    load.add_argument(
        "--retry-refused",
        action="store_true",
        help="also load rows whose parents arrived too late",
    )
    add_command("insert", _insert, warehouse).add_argument(
        "lines", help="Parquet file or folder of text records"
    )
    add_command("import-runs", _import_runs, warehouse, result, strict).add_argument(
        "log", help="Parquet file of runs"
    )
    add_command("follow", _follow, export, warehouse, strict)
    add_command("stream", _stream, export, warehouse, result).add_argument(
        "name", choices=sorted(STREAMS), metavar="STREAM"
    )
    add_command("status", _status, warehouse)
    add_command("report", _report, warehouse, result).add_argument(
        "name", choices=sorted(REPORTS), metavar="REPORT"
    )
    sql = add_command("sql", _sql, warehouse, result)
    sql.add_argument("query")
    sql.add_argument(
        "--release", type=int, help="an earlier release to read (default: the newest)"
    )
    add_command("run", _run, export, result).add_argument(
        "name", choices=sorted(JOBS), metavar="JOB"
    )
    add_command("jobs", _jobs)
    return parser
