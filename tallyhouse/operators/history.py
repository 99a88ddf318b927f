"""Type 2 slowly changing dimensions (SCD2): one row per version, with an inclusive validity date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, alias_columns, explode_records
from tallyhouse.model.policy import OPEN_END_DATE
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import new, old


def compute_scd2_changes(
    dimension: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[ColumnOrName],
    first_day: Column,
    change_day: Column,
    now: Column,
) -> DataFrame:
    """Return the dimension versions to expire and insert, given a `source` with one row per key.

    A new key gets a version valid from `first_day`. If a `tracked` value changed, the current version
    ends the day before `change_day` and a new one starts on `change_day`. Untracked changes are
    ignored. A backdated change produces a version with `valid_to` before `valid_from`, which the caller's
    constraints are expected to reject. Columns missing from the source are null in new versions.
    """
    comparison_columns = {"_tracked": F.struct(*tracked)}
    matched_df = dimension.filter("is_current").join(
        source.select(key), key, "left_semi"
    )
    current_df = matched_df.withColumns(comparison_columns).alias("old")
    incoming_df = source.withColumns(
        {**comparison_columns, "_first_day": first_day, "_change_day": change_day}
    ).alias("new")

    def build_new_version(start_column: str) -> dict[str, Column]:
        values = {
            column: new(column) if column in source.columns else F.lit(None)
            for column in dimension.columns
        }
        validity = {
            "valid_from": new(start_column),
            "valid_to": F.lit(OPEN_END_DATE),
            "is_current": F.lit(True),
        }
        return values | validity | {"created_at": now, "updated_at": now}

    expired_version = {column: old(column) for column in dimension.columns}
    expired_version |= {
        "valid_to": F.date_sub(new("_change_day"), 1),
        "is_current": F.lit(False),
        "updated_at": now,
    }
    changed_df = current_df.join(incoming_df, old(key) == new(key)).filter(
        old("_tracked") != new("_tracked")
    )
    unmatched_df = incoming_df.join(current_df, old(key) == new(key), "left_anti")
    initial_df = unmatched_df.select(*alias_columns(build_new_version("_first_day")))
    return union_all(
        [
            changed_df.select(
                explode_records([expired_version, build_new_version("_change_day")])
            ),
            initial_df,
        ]
    )


def build_scd2_history(
    snapshots_df: DataFrame,
    key: str,
    date_column: str,
    tracked: Sequence[ColumnOrName],
    first_day: Column,
) -> DataFrame:
    """Build SCD2 history from snapshots of each key on the days it was edited.

    Returns the rows that start a version, with `version_no`, `valid_from`, `valid_to` and `is_current` added.
    The first version is valid from `first_day`. With one row per key and day, the number of calendar days
    bounds the size of each window partition.
    """
    window = Window.partitionBy(key).orderBy(date_column)
    tracked_values = F.struct(*tracked)
    version_no = F.col("version_no")
    next_change_day = F.col("_next_day")
    return (
        snapshots_df.withColumn(
            "_opens", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .filter("_opens")
        .withColumns(
            {
                "version_no": F.row_number().over(window),
                "_next_day": F.lead(date_column).over(window),
            }
        )
        .select(
            *snapshots_df.columns,
            version_no,
            F.when(version_no == 1, first_day)
            .otherwise(F.col(date_column))
            .alias("valid_from"),
            F.coalesce(F.date_sub(next_change_day, 1), F.lit(OPEN_END_DATE)).alias(
                "valid_to"
            ),
            next_change_day.isNull().alias("is_current"),
        )
    )
