"""Test that the CLI describes the corpus jobs and writes their results."""

from __future__ import annotations

import pytest

from tallyhouse.llm.__main__ import main
from tests.llm.corpus import TextGenerator, write_table
from tests.support import collect_sorted_rows


def test_job_writes_output(spark, tmp_path):
    folder = write_table(
        spark,
        tmp_path,
        "documents",
        "doc_id long, text string",
        [(1, TextGenerator()(30)), (2, None)],
    )
    main(["quality_verdicts", folder, f"{folder}/verdicts"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/verdicts"), "doc_id", "kept"
    ) == [(1, True), (2, False)]


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "toxicity_grades The expected severity" in " ".join(
        capsys.readouterr().out.split()
    )
