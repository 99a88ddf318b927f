"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import TemporaryFolder


class ScratchSpace:
    """Temporary storage for intermediate results, deleted together so that long-running jobs don't accumulate them.

    `options` are passed to the Parquet writer.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str] | None = None
    ) -> None:
        self._spark = spark
        self._options = options or {}
        self._folders: list[TemporaryFolder] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, which may belong to another session, as Parquet and read it back.

        Unlike a checkpoint, the result gives the optimizer accurate size statistics and supports column pruning.
        """
        folder = TemporaryFolder(self._spark, _get_scratch_root(self._spark))
        self._folders.append(folder)
        df.write.options(**self._options).parquet(folder / "rows")
        return self._spark.read.schema(df.schema).parquet(folder / "rows")

    def discard(self) -> None:
        """Delete all stored results. DataFrames that read them must not be used afterwards."""
        while self._folders:
            self._folders.pop().remove()


def materialize(df: DataFrame) -> DataFrame:
    """Store `df` in a `ScratchSpace` for the lifetime of the application."""
    return ScratchSpace(df.sparkSession).store(df)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return TemporaryFolder(spark, _get_scratch_root(spark)).location


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir or tempfile.gettempdir()
