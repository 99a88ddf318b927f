"""Test helpers for writing small exports and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType, StructType

from tallyhouse.crosscheck import has_sql, render_sql
from tallyhouse.model.crm import CRM_BATCH_LINES, ENTITIES
from tallyhouse.model.table import DATE, TIMESTAMP, Table
from tallyhouse.model.tables import ETL_RUNS
from tallyhouse.quality.orders import ORDER_LINES, ORDERS

CRM_TABLES = [table for entity in ENTITIES for table in (entity.export, entity.changes)]


def _coerce_value(value, data_type: DataType):
    """Convert ISO strings to dates or timestamps and numbers to decimals, so tests can use plain literals."""
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and data_type in (DATE, TIMESTAMP):
        return (date if data_type == DATE else datetime).fromisoformat(value)
    return value


def _arrow_table(schema: StructType, rows: Sequence[Sequence]) -> pa.Table:
    columns = {
        field.name: [_coerce_value(row[i], field.dataType) for row in rows]
        for i, field in enumerate(schema)
    }
    return pa.table(columns, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from the given rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def append_export_file(folder: Path, table: Table, rows: Sequence[Sequence]) -> None:
    """Append the rows to an export as one Parquet file. Values must be in the table's column order."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(table.schema, rows), table_dir / f"{uuid4().hex}.parquet"
    )


def write_export(
    folder: Path, rows_by_table: Mapping[Table, Sequence[Sequence]]
) -> str:
    """Write an export with the given rows and return its path. Unspecified tables are written empty."""
    for table in (*CRM_TABLES, CRM_BATCH_LINES, ETL_RUNS, ORDERS, ORDER_LINES):
        append_export_file(folder, table, rows_by_table.get(table, []))
    return str(folder)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the export's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def has_initial_load_sql(name: str) -> bool:
    """Return whether the named cross-check query exists and does not replay any ETL runs."""
    return has_sql(name) and render_sql("empty_warehouse") not in render_sql(name)


def assert_matches_sql(result_df: DataFrame, name: str, folder: str | Path) -> None:
    """Assert that the result matches the named cross-check query, comparing only that query's columns."""
    expected = connect_duckdb(folder).sql(render_sql(name))
    assert_same_rows(
        collect_sorted_rows(result_df, *expected.columns), expected.fetchall()
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small relative tolerance for floats."""
    actual = Counter(actual)
    expected = Counter(expected)
    extra = sort_rows((actual - expected).elements())
    missing = sort_rows((expected - actual).elements())
    is_close = len(extra) == len(missing) and all(
        (
            math.isclose(actual_value, expected_value, rel_tol=1e-12)
            if isinstance(actual_value, float) and expected_value is not None
            else actual_value == expected_value
        )
        for row_pair in zip(extra, missing)
        for actual_value, expected_value in zip(*row_pair)
    )
    assert (
        is_close
    ), f"{len(extra)} unexpected rows, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"
