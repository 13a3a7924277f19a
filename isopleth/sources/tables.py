"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from isopleth.scratch import get_file_bytes
from isopleth.session import repartition_for_parallelism, enable_skew_join_optimization

# Forecast tables and ledgers are omitted: their schemas have evolved over time and are inferred from their files.
SCHEMAS = {
    "lake_writes": "write_id bigint, bucket string, object_key string, written_at timestamp, content binary",
    "staged_files": "staged_path string, fetched_at timestamp, content binary",
    "ingest_runs": (
        "run_id bigint, job string, bucket string, logical_at timestamp, forecast_date string, started_at timestamp"
    ),
    "grid_cells": "grid_id bigint, valid_time string, lat double, lon double, reading string, units string",
    "map_requests": (
        "grid_id bigint, metric string, regions array<string>, palette string, colors array<string>, "
        "vmin double, vmax double, allow_gaps boolean, width int, height int"
    ),
    "point_probes": "probe_id bigint, grid_id bigint, valid_at timestamp, x double, y double, wanted_unit string",
    "feature_files": "file_id bigint, file_name string, body string",
    "boundary_shapes": (
        "shape_id bigint, layer string, name string, statefp string, stusps string, adm0_a3 string, "
        "continent string, geometry string"
    ),
    "boundary_lines": "line_id bigint, layer string, geometry string",
    "map_cities": "city_id bigint, name string",
}

_MIN_REPARTITION_BYTES = 256 * 2**10
_SPLIT_BYTES = 32 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, with its declared schema if it has one."""
    enable_skew_join_optimization(spark)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table before expensive parsing if it is too small to give each core an input split.

    Large and very small tables are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_for_parallelism(df)
        if _MIN_REPARTITION_BYTES < get_file_bytes(df) < parallelism * _SPLIT_BYTES
        else df
    )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
