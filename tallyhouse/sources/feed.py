"""Reader for the CRM export, a directory with one Parquet file or subdirectory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.crm import Entity
from tallyhouse.model.table import Table
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.files import Folder


@dataclass(frozen=True)
class Feed:
    """Reads exported tables using their declared schemas, without schema inference.

    `files_per_batch` limits the number of files read per table in each streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def records(self, entity: Entity) -> DataFrame:
        """Read the entity's initial records, without later updates."""
        return self.read(entity.export)

    def edits(self, entity: Entity) -> DataFrame:
        """Read the full row image after each update. Delivery is at-least-once, so duplicates are possible."""
        return self.read(entity.changes)

    def images(self, entity: Entity) -> DataFrame:
        """Read all of the entity's row images; `change_id` is null for initial records."""
        return union_all([self.records(entity), self.edits(entity)])

    def stream(self, table: Table) -> DataFrame:
        """Stream the table's files. The export directory must exist, but the table may be created later."""
        if not Folder(self.spark, self.folder).exists():
            raise FileNotFoundError(f"{self.folder} does not exist")
        reader = self.spark.readStream.schema(table.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The braces make the path a glob, which can match a file, a directory or nothing yet.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")

    def stream_images(self, entity: Entity) -> DataFrame:
        """Read the entity's `images` as a stream."""
        return union_all([self.stream(entity.export), self.stream(entity.changes)])
