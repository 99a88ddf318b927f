"""Validation of declared constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.columns import is_true, alias_columns, explode_records
from tallyhouse.model.table import Field, Table
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.keys import surrogate_key
from tallyhouse.operators.membership import pack_bitmaps


class Constraint(NamedTuple):
    """A row-level constraint; `broken` is a predicate that is true for violating rows."""

    column: str
    kind: str
    broken: Column


class ViolatedConstraint(NamedTuple):
    """Identifies a violated constraint by table, column and kind."""

    table: str
    column: str
    kind: str

    def describe(self, violation_count: int) -> str:
        return f"{self.kind} on {self.table}({self.column}) is broken {violation_count} times"


class ViolationStats(NamedTuple):
    """A row constraint's violation count for one write, plus the lowest violating id and maximum length if advisory."""

    violations: int
    first_id: Any
    max_length: int | None
    is_advisory: bool


class ConstraintViolation(Exception):
    """Raised when declared constraints are violated. `counts` holds the violation count per constraint."""

    def __init__(self, counts: Mapping[ViolatedConstraint, int]) -> None:
        super().__init__(
            "; ".join(
                constraint.describe(count) for constraint, count in counts.items()
            )
        )
        self.counts = dict(counts)


def row_constraints(fields: Iterable[Field]) -> Iterator[Constraint]:
    """Yield the not-null, domain and range constraints declared by the fields."""
    for field in fields:
        value = F.col(field.name)
        if field.required:
            yield Constraint(field.name, "NOT_NULL", value.isNull())
        if field.allowed:
            yield Constraint(field.name, "DOMAIN", ~value.isin(*field.allowed))
        if field.positive:
            yield Constraint(field.name, "POSITIVE", value <= 0)
        if field.not_before:
            yield Constraint(field.name, "RANGE", value < F.col(field.not_before))


def length_constraints(fields: Iterable[Field]) -> Iterator[Constraint]:
    """Yield the maximum string length constraints declared by the fields."""
    for field in fields:
        if field.max_length:
            yield Constraint(
                field.name, "LENGTH", F.length(field.name) > field.max_length
            )


def advisory_constraints(fields: Sequence[Field]) -> Iterator[Constraint]:
    """Yield the length and expected-value constraints. No job depends on them, so they only fail strict writes."""
    yield from length_constraints(fields)
    for field in fields:
        if field.expected:
            yield Constraint(
                field.name, "DOMAIN", ~F.col(field.name).isin(*field.expected)
            )


def count_violations(
    df: DataFrame, constraints: Iterable[Constraint], id_column: str
) -> DataFrame:
    """Return one row per constraint with its violation count and lowest violating id, using a single scan."""
    return df.select(
        explode_records(
            {
                "column_name": F.lit(constraint.column),
                "kind": F.lit(constraint.kind),
                "violations": F.count_if(constraint.broken),
                "first_record_id": F.min(F.when(constraint.broken, F.col(id_column))),
            }
            for constraint in constraints
        )
    )


def write_and_validate(
    df: DataFrame, table: Table, write: Callable[[DataFrame], None]
) -> dict[ViolatedConstraint, ViolationStats]:
    """Call `write` on `df` and return statistics for each of the table's violated row constraints.

    Violations are collected as observed metrics during the write, so validation needs no extra scan.
    """

    def build_metrics(constraint: Constraint) -> Column:
        first_id = F.min(F.when(constraint.broken, F.col(table.key[0])))
        length = (
            F.length(constraint.column)
            if constraint.kind == "LENGTH"
            else F.lit(None).cast("int")
        )
        return F.struct(F.count_if(constraint.broken), first_id, F.max(length))

    enforced = list(row_constraints(table.fields))
    advisory = list(advisory_constraints(table.fields))
    observation = Observation()
    counters = F.array(*(F.count_if(constraint.broken) for constraint in enforced))
    write(
        df.observe(
            observation,
            counters.alias("binding"),
            F.array(*map(build_metrics, advisory)).alias("advisory"),
        )
    )
    all_stats = [
        ViolationStats(count, None, None, False) for count in observation.get["binding"]
    ]
    all_stats += [
        ViolationStats(*metrics, True) for metrics in observation.get["advisory"]
    ]
    results = zip([*enforced, *advisory], all_stats, strict=True)
    return {
        ViolatedConstraint(table.full_name, rule.column, rule.kind): stats
        for rule, stats in results
        if stats.violations
    }


def check_unique_keys(tables: Mapping[Table, DataFrame]) -> None:
    """Raise `ConstraintViolation` if any table has duplicate keys. Each key must start with an integer id.

    Consecutive ids share a bitmap, which has fewer set bits than rows if and only if an id is duplicated.
    Nearby ids are stored together, so only a small fraction of the rows is shuffled.
    """
    checks, key_dfs = [], []
    for table, df in tables.items():
        # The surrogate key of a single id is a permutation of that id; only sequential ones need a separate check.
        has_sequential_key = table.surrogate and len(table.key) > 1
        for id_column, *other_columns in (
            [table.key, [table.surrogate]] if has_sequential_key else [table.key]
        ):
            row_id = F.col(id_column).cast("long")
            key_suffix = F.concat_ws("|", *other_columns)
            key_dfs.append(
                df.select(
                    F.lit(len(checks)).alias("check"),
                    row_id.alias("id"),
                    key_suffix.alias("rest"),
                )
            )
            checks.append(
                ViolatedConstraint(
                    table.full_name, ", ".join([id_column, *other_columns]), "UNIQUE"
                )
            )

    bitmaps = pack_bitmaps(
        union_all(key_dfs).filter(F.isnotnull("id")),
        "id",
        ["check", "rest"],
        [F.count("*").alias("rows")],
    )
    distinct_count = F.aggregate(
        "_words", F.lit(0), lambda acc, word: acc + F.bit_count(word)
    )
    _raise_on_violations(
        bitmaps.withColumn("violations", F.col("rows") - distinct_count), checks
    )


def check_references(
    tables: Mapping[Table, DataFrame], read_table: Callable[[Table], DataFrame]
) -> None:
    """Raise `ConstraintViolation` if a foreign key is missing from its parent table, as loaded by `read_table`.

    Both sides are first compared as bitmaps. Only if that check fails are the missing keys counted, using a
    single anti join over the distinct values of all foreign keys.
    """
    references = [
        (table, field) for table in tables for field in table.fields if field.references
    ]
    parents = list(dict.fromkeys(field.references for _, field in references))
    if not parents or _all_references_exist(
        tables, {parent: read_table(parent) for parent in parents}
    ):
        return

    def build_key(parent: Table, column: str) -> dict[str, Column]:
        return {
            "parent": F.lit(parents.index(parent)),
            "key": F.col(column).cast("long"),
        }

    keys_by_table: dict[Table, list[dict[str, Column]]] = {}
    for check_index, (table, field) in enumerate(references):
        keys_by_table.setdefault(table, []).append(
            {"check": F.lit(check_index), **build_key(field.references, field.name)}
        )
    foreign_keys = union_all(
        tables[table].select(explode_records(keys))
        for table, keys in keys_by_table.items()
    )
    parent_keys = union_all(
        read_table(parent).select(*alias_columns(build_key(parent, parent.primary_key)))
        for parent in parents
    )

    missing_keys = (
        foreign_keys.filter(F.col("key").isNotNull())
        .distinct()
        .join(parent_keys, ["parent", "key"], "left_anti")
    )
    checks = [
        ViolatedConstraint(table.full_name, field.name, "REFERENCE")
        for table, field in references
    ]
    _raise_on_violations(missing_keys.withColumn("violations", F.lit(1)), checks)


def _all_references_exist(
    tables: Mapping[Table, DataFrame], parents: Mapping[Table, DataFrame]
) -> bool:
    """Return whether a bitmap comparison proves that every foreign key exists in its parent table.

    Hashed surrogate keys are too sparse to share bitmaps. On both sides, a key that is the surrogate of its
    row's source id is therefore replaced by that id, since equal ids imply equal keys.
    """

    def build_key(df: DataFrame, column: str, parent: Table) -> dict[str, Column]:
        key = F.col(column).cast("long")
        source_id = parent.key[0]
        is_hashed = F.lit(False)
        if parent.surrogate and (source_id, "bigint") in df.dtypes:
            is_hashed = F.isnotnull(source_id) & is_true(
                key == surrogate_key(source_id)
            )
            key = F.when(is_hashed, F.col(source_id)).otherwise(key)
        return {
            "parent": F.lit(list(parents).index(parent)),
            "is_hashed": is_hashed,
            "id": key,
        }

    def build_bitmaps(key_dfs: Iterable[DataFrame], output_column: str) -> DataFrame:
        bitmaps = pack_bitmaps(
            union_all(key_dfs).filter(F.isnotnull("id")), "id", ["parent", "is_hashed"]
        )
        return bitmaps.withColumnRenamed("_words", output_column)

    foreign_keys = [
        df.select(explode_records(keys))
        for table, df in tables.items()
        if (
            keys := [
                build_key(df, field.name, field.references)
                for field in table.fields
                if field.references
            ]
        )
    ]
    parent_keys = [
        df.select(*alias_columns(build_key(df, parent.primary_key, parent)))
        for parent, df in parents.items()
    ]
    joined = build_bitmaps(foreign_keys, "wanted").join(
        build_bitmaps(parent_keys, "known"), ["parent", "is_hashed", "_bitmap"], "left"
    )
    intersection = F.zip_with(
        "wanted",
        "known",
        lambda child_word, parent_word: child_word.bitwiseAND(parent_word),
    )
    [(mismatch_count,)] = joined.select(
        F.count_if(~intersection.eqNullSafe(F.col("wanted")))
    ).collect()
    return not mismatch_count


def _raise_on_violations(
    results: DataFrame, checks: Sequence[ViolatedConstraint]
) -> None:
    """Raise `ConstraintViolation` if any check has violations, collecting at most one row per check.

    `results` must have the columns `violations` and `check`, an index into `checks`.
    """
    failed_checks = (
        results.filter(F.col("violations") > 0)
        .groupBy("check")
        .sum("violations")
        .collect()
    )
    if failed_checks:
        raise ConstraintViolation(
            {checks[check_index]: count for check_index, count in failed_checks}
        )
