"""Query inputs built from a data directory: grid cells, temporary lakes and temporary warehouses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from isopleth.jobs.landing import publish_writes, stage_downloads
from isopleth.operators.cells import normalize, materialize_cells
from isopleth.scratch import new_scratch_path
from isopleth.session import enable_skew_join_optimization
from isopleth.sources.lake import Lake
from isopleth.sources.tables import read_table, spread, table_path
from isopleth.sources.warehouse import Warehouse


def read_cells(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ``grid_cells`` once and materialize the standard cell columns plus ``extra_cols``."""
    return materialize_cells(
        spread(read_table(spark, data_dir, "grid_cells")), "reading", extra_cols
    )


def scan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells like ``read_cells`` but without materializing them, for single-pass queries."""
    return normalize(spread(read_table(spark, data_dir, "grid_cells")), "reading")


def scan_cells_without_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells like ``scan_cells`` but drop ``valid_time`` to avoid reading unused timestamps."""
    return normalize(read_table(spark, data_dir, "grid_cells"), "reading").drop(
        "valid_time"
    )


def build_published_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake containing the current objects from ``lake_writes``."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    publish_writes(lake, read_table(spark, data_dir, "lake_writes"))
    return lake


def build_staging_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary staging area containing the downloads from ``staged_files``."""
    staging = Lake(spark, new_scratch_path(spark, "staging"))
    stage_downloads(staging, read_table(spark, data_dir, "staged_files"))
    return staging


def build_warehouse(spark: SparkSession, data_dir: str, *table_names: str) -> Warehouse:
    """Create a temporary warehouse with the given input tables attached. Their files are copy-on-write."""
    enable_skew_join_optimization(spark)
    warehouse = Warehouse.temporary(spark)
    for table_name in table_names:
        warehouse.attach(table_name, table_path(data_dir, table_name))
    return warehouse
