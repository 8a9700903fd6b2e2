"""Helpers to run SQL on an extract with DuckDB and compare results regardless of row order."""

import csv
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from gapscope.schemas import TABLE_SCHEMAS


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def row_counts(table: pa.Table) -> Counter:
    return Counter(map(_normalize_value, table.to_pylist()))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_counts = row_counts(actual)
    expected_counts = row_counts(expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:2]}"
    )


def read_exported_rows(path: str | Path) -> list[dict]:
    """Read the rows from an export's part files with the standard library CSV reader."""
    rows = []
    for part_path in sorted(Path(path).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows
