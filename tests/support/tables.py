"""Helpers for writing test rows to Parquet tables and comparing query results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfstar.model import (
    CRAWLS,
    MONEY_TYPE,
    PAGE_FETCHES,
    RAW_PRODUCTS,
    STAR_TABLES,
    STORE_TABLES,
    WEB_PAGES,
    Table,
)

INPUT_TABLES = (
    CRAWLS,
    PAGE_FETCHES,
    RAW_PRODUCTS,
    WEB_PAGES,
    *STORE_TABLES,
    *STAR_TABLES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(12, 2),
    RAW_PRODUCTS.columns["attrs"]: pa.list_(
        pa.struct({"k": pa.string(), "v": pa.string()})
    ),
}


def write_rows(
    directory: Path, table: Table, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append rows as a new Parquet file. Omitted columns are null; money values may be strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    columns = {}
    for name, dtype in table.columns.items():
        values = [row.get(name) for row in records]
        if dtype == MONEY_TYPE:
            values = [None if value is None else Decimal(value) for value in values]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns), directory / f"rows-{len(list(directory.iterdir()))}.parquet"
    )


def write_tables(
    root: Path, tables: Mapping[Table, Iterable[Mapping | Sequence]]
) -> str:
    """Append rows to the tables of a Parquet store and return its location."""
    for table, rows in tables.items():
        write_rows(root / f"{table.name}.parquet", table, rows)
    return str(root)


def read_rows(location: str, table: Table) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(f"{location}/{table.name}.parquet").to_pylist()


def run_sql(location: str, sql: str, *extra_tables: str) -> list[dict]:
    """Run a DuckDB query over the input tables and ``extra_tables`` at ``location``."""
    with duckdb.connect() as connection:
        for name in (*(table.name for table in INPUT_TABLES), *extra_tables):
            path = Path(location, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting decimals to strings."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in selected_df.collect()
    ]


def assert_same_rows(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that ``df`` has exactly the expected rows in any order, comparing only its columns."""
    actual_counts = Counter(tuple(map(_normalize_value, row)) for row in df.collect())
    expected_counts = Counter(
        tuple(_normalize_value(row[name]) for name in df.columns) for row in expected
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return float(f"{value:.12g}") if isinstance(value, float) else value
