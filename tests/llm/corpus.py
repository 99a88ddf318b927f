"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row rank block slot spans secrets text_hash n_words weight epoch score grade node host payload".split()


class TextGenerator:
    """Generates random text from a synthetic vocabulary."""

    def __init__(self, seed: int = 0, vocabulary: int = 3000) -> None:
        self.random = random.Random(seed)
        lengths = self.random.choices(range(3, 9), k=vocabulary)
        self._words = [
            "".join(self.random.choices("aeioulmnrstvz", k=length))
            for length in lengths
        ]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, k=count)

    def __call__(self, count: int) -> str:
        return " ".join(self.words(count))


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame of at most three partitions, with extra columns to expose name collisions in operators."""
    return (
        make_df(spark, schema, rows)
        .coalesce(3)
        .withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})
    )


def write_table(
    spark: SparkSession, folder: Path, name: str, schema: str, rows: Sequence[tuple]
) -> str:
    make_documents_df(spark, rows, schema).write.parquet(
        str(folder / f"{name}.parquet")
    )
    return str(folder)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
