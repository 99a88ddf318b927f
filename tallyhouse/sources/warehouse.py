"""A warehouse of Parquet tables with atomic multi-table commits.

Data is only ever written to new folders. A release is a small JSON manifest listing the folders that
make up each table, and readers use the latest release. A failed or interrupted writer therefore leaves
only unreferenced folders, and earlier releases remain readable.

Growing tables declare a partitioning, which applies from the first write. An update rewrites only the
partitions with changed rows. Unpartitioned tables are rewritten in full if any row changes.

Upserts into large partitions use merge-on-read. Changed rows are written to a separate folder, and a mask
(bitmaps of their ids) filters out the old versions. Once a table reaches the mask limit, the next upsert compacts it.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.crm import Entity
from tallyhouse.model.table import Table
from tallyhouse.model.tables import LAYERS
from tallyhouse.operators.constraints import (
    ViolatedConstraint,
    ConstraintViolation,
    ViolationStats,
    check_references,
    check_unique_keys,
    write_and_validate,
)
from tallyhouse.operators.frames import create_empty_df, union_all
from tallyhouse.operators.membership import (
    BITMAP_SCHEMA,
    KeySet,
    estimate_bitmap_count,
    can_broadcast,
    join_bitmaps,
    pack_bitmaps,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import ScratchSpace, create_scratch_folder

logger = logging.getLogger(__name__)

# Called with the existing rows that a batch may affect, followed by the batch.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

_RELEASES_DIR = "releases"
_PARTITION_COLUMN = "part"
# Number of write tasks per partition; AQE coalesces small slices and splits large ones.
_SLICES_PER_PARTITION = 32
# Each range of 2^10 consecutive ids goes to the same slice.
_ID_RANGE_BITS = 10
# Writes to at most this many partitions skip the shuffle, since each task produces only a few files.
_SMALL_PARTITION_COUNT = 8
# Each mask costs readers a broadcast, so masks are capped and small partitions are rewritten instead.
_MAX_MASKS = 4
_MIN_MASKED_BYTES = 2**20
# Parquet v2 pages use delta encoding for ids and timestamps.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class ConcurrentWriteError(RuntimeError):
    """Another writer published first, so the draft is based on a stale release."""


class IncompatibleLoadError(ValueError):
    """The warehouse was previously loaded in a different mode, and continuing would silently lose rows."""


class _StagedRows(NamedTuple):
    """Materialized rows with their keys and target partitions."""

    rows: DataFrame
    keys: KeySet
    partitions: list[int]


class Warehouse:
    """The tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark))

    def create_layers(self) -> None:
        for layer in LAYERS:
            self.root.create(layer)

    def release(self, number: int | None = None) -> Release:
        """Return the release with the given number, or the latest by default. Release 0 is the empty warehouse."""
        if number is None:
            names = [
                name
                for name in self.root.names(_RELEASES_DIR)
                if name.endswith(".json")
            ]
            number = max((int(name.removesuffix(".json")) for name in names), default=0)
        if number == 0:
            return Release(self, 0, {}, {}, {})
        manifest = json.loads(self.root.read_text(_release_file(number)))
        return Release(
            self,
            number,
            manifest["tables"],
            manifest["progress"],
            manifest.get("masks", {}),
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table from the latest release. Use a single `release()` to read several tables consistently."""
        return self.release().read(table)

    def draft(self, strict: bool = False) -> Draft:
        """Start a transaction based on the latest release."""
        return Draft(self.release(), strict)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, publish it and return the stored table."""
        draft = self.draft()
        draft.replace(table, df)
        return draft.publish().read(table)


class Release:
    """A snapshot of all tables as of one commit.

    `progress` holds markers, such as a stream's last batch id, that are committed atomically with the
    data so that the two stay consistent. `masks` maps each folder containing superseded rows to the
    masks that filter them out, each with its bitmap count.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        number: int,
        folders: dict[str, list[str]],
        progress: dict,
        masks: dict[str, dict[str, int]],
    ) -> None:
        self.warehouse = warehouse
        self.number = number
        self.folders = folders
        self.progress = progress
        self.masks = masks

    def has(self, table: Table) -> bool:
        return table.full_name in self.folders

    def read(self, table: Table) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it was never written."""
        return self._scan(table, self._folders_of(table))

    def read_around(self, table: Table, batch: DataFrame) -> DataFrame:
        """Read the table, pruning partitions that cannot contain any key in `batch`."""
        if not table.partition or not self._folders_of(table):
            return self.read(table)
        return self._scan(
            table, self._folders_in(table, _collect_partitions(batch, table))
        )

    def read_since(self, table: Table, base_release: Release) -> DataFrame:
        """Read the folders written after `base_release`. All other rows are unchanged."""
        return self._scan(
            table, set(self._folders_of(table)) - set(base_release._folders_of(table))
        )

    def raw(self, entity: Entity) -> DataFrame:
        return self.read(entity.raw)

    def clean(self, entity: Entity) -> DataFrame:
        return self.read(entity.clean)

    def _folders_of(self, table: Table) -> list[str]:
        return self.folders.get(table.full_name, [])

    def _folders_in(self, table: Table, partitions: Iterable[int]) -> set[str]:
        """Return the folders for `partitions`, plus unpartitioned folders, which may contain any row."""
        partition_names = {
            f"{_PARTITION_COLUMN}={partition_id}" for partition_id in partitions
        }
        basenames = {
            folder: folder.rpartition("/")[2] for folder in self._folders_of(table)
        }
        return {
            folder
            for folder, name in basenames.items()
            if name in partition_names or not name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        spark = self.warehouse.spark
        root = self.warehouse.root
        if not folders:
            return create_empty_df(spark, table.schema)

        def read_with_masks(
            masks: Collection[str], data_folders: Collection[str]
        ) -> DataFrame:
            df = spark.read.schema(table.schema).parquet(
                *(root / folder for folder in data_folders)
            )
            if not masks:
                return df
            mask_bitmaps = spark.read.schema(BITMAP_SCHEMA).parquet(
                *(root / mask for mask in masks)
            )
            return join_bitmaps(df, table.key[0], mask_bitmaps, "left_anti")

        folders_by_masks: dict[tuple[str, ...], list[str]] = {}
        for folder in sorted(folders):
            folders_by_masks.setdefault(
                tuple(sorted(self.masks.get(folder, ()))), []
            ).append(folder)
        return union_all(
            read_with_masks(masks, data_folders)
            for masks, data_folders in folders_by_masks.items()
        )


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until `publish`.

    Every write validates the table's row constraints and raises `ConstraintViolation` on failure. Advisory
    violations are only logged, unless the draft is `strict`; either way they are recorded in `notices`.
    Different tables may be written from different threads. `scratch` is cleared when the draft is published.
    """

    def __init__(self, base: Release, strict: bool = False) -> None:
        super().__init__(
            base.warehouse,
            base.number + 1,
            dict(base.folders),
            dict(base.progress),
            dict(base.masks),
        )
        self.base = base
        self.scratch = ScratchSpace(base.warehouse.spark, _PARQUET_OPTIONS)
        self.notices: list[tuple[ViolatedConstraint, ViolationStats]] = []
        self._strict = strict
        self._changes: dict[Table, list[DataFrame]] = {}

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._write(table, df, instead_of=self._folders_of(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` without reading or rewriting existing rows."""
        self._write(table, df, instead_of=())

    def update(self, table: Table, batch: DataFrame, combine: CombineFn) -> None:
        """Write `combine(existing, batch)`, reading and rewriting only the partitions present in `batch`."""
        staged = self._stage(table, batch)
        if staged.partitions:
            affected_folders = self._folders_in(table, staged.partitions)
            self._write(
                table,
                combine(self._scan(table, affected_folders), staged.rows),
                instead_of=affected_folders,
            )

    def upsert(
        self,
        table: Table,
        batch: DataFrame,
        find_changes: CombineFn | None = None,
        ids: DataFrame | None = None,
    ) -> None:
        """Upsert `find_changes(existing, batch)` by key, or all of `batch` if `find_changes` is omitted.

        Large partitions are masked rather than rewritten. Other partitions are rewritten only if they have
        changed rows, and their unchanged rows are copied without repartitioning.
        If the key is a single id, `find_changes` must handle each id independently, as it may get the batch in parts.
        `ids`, a cheap-to-read single column that includes the batch's ids, can let the first write skip its shuffle.
        """
        if not self._folders_of(table):
            partitions = (
                _collect_partitions(ids.toDF(table.key[0]), table)
                if table.partition and ids is not None
                else None
            )
            initial_rows = (
                find_changes(self.read(table), batch) if find_changes else batch
            )
            self._write(table, initial_rows, instead_of=(), partitions=partitions)
            self._changes[table] = [self.read(table)] if self._folders_of(table) else []
            return
        staged = self._stage(table, batch)
        if not staged.partitions:
            return
        changes = (
            self._compare(table, staged, find_changes) if find_changes else staged.rows
        )
        if self._is_worth_masking(table, staged):
            self._write_beside(table, changes, staged)
        else:
            self._rewrite(
                table, self._stage(table, changes) if find_changes else staged
            )

    def has_changed(self, *tables: Table) -> bool:
        """Return whether `upsert` has written rows to any of the tables."""
        return any(self._changes.get(table) for table in tables)

    def changes(self, table: Table) -> DataFrame:
        """Return the rows written by `upsert`."""
        return union_all(self._changes.get(table) or [self._scan(table, ())])

    def superseded(self, table: Table) -> DataFrame:
        """Return the published rows that `upsert` has replaced."""
        unchanged_folders = {
            folder
            for folder in self._folders_of(table)
            if self.masks.get(folder) == self.base.masks.get(folder)
        }
        candidates = self.base._scan(
            table, set(self.base._folders_of(table)) - unchanged_folders
        )
        return KeySet.of(self.changes(table), *table.key).keep(candidates)

    def written(self, table: Table) -> DataFrame:
        """Read the folders written by this draft. All other rows are unchanged."""
        return self.read_since(table, self.base)

    def check_keys(self, tables: Collection[Table]) -> None:
        """Raise `ConstraintViolation` if the written rows violate key uniqueness or referential integrity."""
        written = {
            t: self.written(t)
            for t in tables
            if self._folders_of(t) != self.base._folders_of(t)
        }
        if written:
            checks = [
                lambda: check_unique_keys(written),
                lambda: check_references(written, self.read),
            ]
            run_concurrently(self.warehouse.spark, checks)

    def publish(self) -> Release:
        """Commit all writes atomically. Raise `ConcurrentWriteError` if another writer published first."""
        manifest = {
            "tables": self.folders,
            "progress": self.progress,
            "masks": self.masks,
        }
        content = json.dumps(manifest, indent=1, sort_keys=True)
        try:
            self.warehouse.root.create_text(_release_file(self.number), content)
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"release {self.number} was published by another writer"
            ) from exc
        self.scratch.discard()
        return Release(
            self.warehouse,
            self.number,
            dict(self.folders),
            dict(self.progress),
            dict(self.masks),
        )

    def _stage(self, table: Table, df: DataFrame) -> _StagedRows:
        """Materialize `df`, collecting its partitions and estimating its key bitmap count in the same pass."""
        observation = Observation()
        partitions = F.collect_set(_partition_expr(table)).alias("partitions")
        # A batch not yet transformed to the table's schema may lack some key columns.
        key = table.key if set(table.key) <= set(df.columns) else ()
        materialized = self.scratch.store(
            df.observe(
                observation,
                partitions,
                estimate_bitmap_count(df.select(*key)).alias("bitmaps"),
            )
        )
        return _StagedRows(
            materialized,
            KeySet(materialized.select(*key), observation.get["bitmaps"]),
            observation.get["partitions"],
        )

    def _compare(
        self, table: Table, batch: _StagedRows, find_changes: CombineFn
    ) -> DataFrame:
        """Return the batch's inserts and updates. With packed keys, only rows whose id is on both sides are shuffled."""
        existing = self._scan(table, self._folders_in(table, batch.partitions))
        if not batch.keys.is_packed:
            return find_changes(existing, batch.rows)
        matched_keys = batch.keys.found_in(existing)
        updates = find_changes(batch.keys.keep(existing), matched_keys.keep(batch.rows))
        return updates.unionByName(
            find_changes(self._scan(table, ()), matched_keys.drop(batch.rows))
        )

    def _is_worth_masking(self, table: Table, batch: _StagedRows) -> bool:
        """Return whether the affected partitions are large enough to mask and another mask fits within the limits."""
        if not table.partition or not batch.keys.is_packed:
            return False
        masks = dict(
            mask
            for folder in self._folders_of(table)
            for mask in self.masks.get(folder, {}).items()
        )
        if len(masks) >= _MAX_MASKS or not can_broadcast(
            sum(masks.values()) + batch.keys.bitmaps
        ):
            return False
        return (
            sum(
                map(self.warehouse.root.size, self._folders_in(table, batch.partitions))
            )
            >= _MIN_MASKED_BYTES
        )

    def _write_beside(
        self, table: Table, changes: DataFrame, batch: _StagedRows
    ) -> None:
        """Append the batch's `changes` and mask their ids in the existing folders."""
        existing_folders = self._folders_in(table, batch.partitions)
        self._write(table, changes, instead_of=(), partitions=batch.partitions)
        if new_folders := self._folders_in(table, batch.partitions) - existing_folders:
            written = self._scan(table, new_folders)
            mask = f"{self._new_folder(table)}-mask"
            pack_bitmaps(written, table.key[0]).write.options(
                **_PARQUET_OPTIONS
            ).parquet(self.warehouse.root / mask)
            for folder in existing_folders:
                self.masks[folder] = {
                    **self.masks.get(folder, {}),
                    mask: batch.keys.bitmaps,
                }
            self._changes.setdefault(table, []).append(written)

    def _rewrite(self, table: Table, changes: _StagedRows) -> None:
        """Rewrite the partitions affected by `changes` and compact all masked folders, removing the table's masks."""
        if changes.partitions:
            masked_folders = {
                folder for folder in self._folders_of(table) if folder in self.masks
            }
            affected_folders = (
                self._folders_in(table, changes.partitions) | masked_folders
            )
            unchanged = changes.keys.drop(self._scan(table, affected_folders))
            self._write(
                table,
                changes.rows,
                instead_of=affected_folders,
                copied=unchanged,
                partitions=changes.partitions,
            )
            self._changes.setdefault(table, []).append(changes.rows.to(table.schema))

    def _new_folder(self, table: Table) -> str:
        return f"{table.layer}/{table.name}/{self.number:08d}-{uuid4().hex[:12]}"

    def _write(
        self,
        table: Table,
        df: DataFrame,
        instead_of: Collection[str],
        copied: DataFrame | None = None,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Validate `df` and write it, with the `copied` rows, to a new folder that replaces those in `instead_of`.

        For partitioned tables, `df` is repartitioned first unless it is known to span only a few `partitions`.
        """
        root = self.warehouse.root
        folder = self._new_folder(table)
        partition_cols = (
            {_PARTITION_COLUMN: table.partition()} if table.partition else {}
        )

        def write(checked: DataFrame) -> None:
            output = (
                checked
                if copied is None
                else checked.unionByName(copied.withColumns(partition_cols))
            )
            output.write.options(**_PARQUET_OPTIONS).partitionBy(
                *partition_cols
            ).parquet(root / folder)

        typed = df.to(table.schema)
        skip_shuffle = not partition_cols or (
            partitions is not None and len(partitions) <= _SMALL_PARTITION_COUNT
        )
        self._judge(
            write_and_validate(
                (
                    typed.withColumns(partition_cols)
                    if skip_shuffle
                    else _repartition_for_write(typed, table)
                ),
                table,
                write,
            )
        )
        partition_folders = [
            f"{folder}/{name}"
            for name in sorted(root.names(folder))
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        retained_folders = [
            path for path in self._folders_of(table) if path not in instead_of
        ]
        self.folders[table.full_name] = retained_folders + (
            partition_folders if partition_cols else [folder]
        )
        for replaced_folder in instead_of:
            self.masks.pop(replaced_folder, None)

    def _judge(self, violations: dict[ViolatedConstraint, ViolationStats]) -> None:
        for constraint, stats in violations.items():
            if stats.is_advisory:
                logger.warning(
                    "%s, first by id %s",
                    constraint.describe(stats.violations),
                    stats.first_id,
                )
                self.notices.append((constraint, stats))
        fatal = {
            constraint: stats.violations
            for constraint, stats in violations.items()
            if self._strict or not stats.is_advisory
        }
        if fatal:
            raise ConstraintViolation(fatal)


def _partition_expr(table: Table) -> Column:
    return table.partition() if table.partition else F.lit(0)


def _collect_partitions(df: DataFrame, table: Table) -> list[int]:
    """Collect the distinct partition values in `df`. This is safe because a table has at most a few thousand."""
    return [
        partition_id
        for (partition_id,) in df.select(table.partition()).distinct().collect()
    ]


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance each partition across a few tasks to produce a few large files, keeping id ranges together."""
    slice_id = F.pmod(
        F.hash(F.shiftright(table.key[0], _ID_RANGE_BITS)), F.lit(_SLICES_PER_PARTITION)
    )
    sliced = df.withColumns({_PARTITION_COLUMN: table.partition(), "_slice": slice_id})
    return sliced.hint("rebalance", _PARTITION_COLUMN, "_slice").drop("_slice")


def _release_file(number: int) -> str:
    return f"{_RELEASES_DIR}/{number:08d}.json"
