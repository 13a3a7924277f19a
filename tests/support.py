"""Test helpers for reading tables without Spark and comparing results as multisets of rows."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from isopleth.plans import cross_checks
from isopleth.sources.lake import Lake


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB. Tables are materialized first because DuckDB trusts Parquet statistics, which omit NaN."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                conn.read_parquet(str(path)).create(path.stem)
        return pa.table(conn.sql(statement))


@cache
def stated(data_dir: str, query: str) -> list[dict]:
    """Return a query's expected rows by running its reference SQL."""
    return run_sql(data_dir, cross_checks.load_statements()[query]).to_pylist()


def collect_records(df: DataFrame | pa.Table) -> list[dict]:
    rows = (df.toArrow() if isinstance(df, DataFrame) else df).to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def collect_rows(arrow_table: pa.Table) -> list[Row]:
    return [Row(**record) for record in collect_records(arrow_table)]


def values(df: DataFrame) -> list:
    """Collect the first column as a list, preserving row order."""
    return [_normalize_value(value) for value in df.toArrow().column(0).to_pylist()]


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that rows match, ignoring row order. Expected rows are tuples, or dicts with keys in column order."""
    expected = list(expected)
    if isinstance(actual, DataFrame | pa.Table):
        if expected and isinstance(expected[0], dict):
            assert actual.schema.names == list(expected[0])
        actual = collect_records(actual)
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{len(actual_rows)} rows for {len(expected_rows)}; {actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"left over: {actual_rows[len(expected_rows) :][:3]}, missing: {expected_rows[len(actual_rows) :][:3]}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def put(lake: Lake, objects: dict[str, bytes | None], bucket: str = "wx") -> None:
    rows = [(bucket, key, content) for key, content in objects.items()]
    lake.put(
        lake.spark.createDataFrame(
            rows, "bucket string, object_key string, content binary"
        )
    )


def read_lake_contents(lake: Lake) -> dict[str, bytes]:
    return {row.object_key: row.content for row in lake.read(lake.objects()).collect()}


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def backdate_files(lake: Lake, epoch_seconds: int = 10**9) -> None:
    """Set the atime and mtime of every GRIB2 file in the lake to the same past timestamp."""
    for path in to_local_path(lake.root).rglob("*.grib2"):
        os.utime(path, (epoch_seconds, epoch_seconds))


def corrupt_files(lake: Lake) -> None:
    """Overwrite every GRIB2 file with invalid bytes, preserving size and timestamps, to detect unexpected reads."""
    for path in to_local_path(lake.root).rglob("*.grib2"):
        original_stat = path.stat()
        path.write_bytes(b"?" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable) -> list[tuple]:
    normalized = [
        tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
        for row in rows
    ]
    return sorted(normalized, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float fields first, so floating-point error rarely affects row order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (value != value, 0 if value != value else round(value, 6))
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, [value is None for value in row], floats


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=tolerance) or (
            actual != actual and expected != expected
        )
    return False
