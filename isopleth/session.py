"""Spark session configuration and helpers for partitioning and concurrent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    SKEW_JOIN_SETTING: "true",
    # 1 MB of forecasts is about 150,000 rows, enough for a task. By default, Spark's minimum split size is 4 MB.
    "spark.sql.files.openCostInBytes": str(2**20),
    # A map export compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a few months of date partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.ui.enabled": "false",
    # Adaptive execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
}

# Sorting or grouping this many narrow rows takes on the order of 100 MB per task.
ROWS_PER_TASK = 2**19

_MAX_CONCURRENT_ACTIONS = 8
_MAX_CONCURRENT_WRITERS = 64


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("isopleth").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force Spark to split skewed join partitions even if it adds a shuffle, unless already configured.

    One grid or forecast cycle can hold a large share of a table. Most joins here feed an aggregation on the
    join key, and in that case Spark skips skew optimization by default.
    """
    if spark.conf.get(SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(SKEW_JOIN_SETTING, "true")


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each write task keep one file open per output partition, unless already configured.

    By default a task first sorts its rows by partition, which takes about 100x a forecast's stored size. The setting
    is never restored, because Spark reads it during both planning and execution, and writes run concurrently.
    """
    if spark.conf.get(CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)


def get_max_concurrent_writers(spark: SparkSession) -> int:
    """Return how many output partitions a task can write to after ``enable_concurrent_writers``.

    Above this limit, the task falls back to sorting its remaining rows.
    """
    return max(
        0,
        int(spark.conf.get(CONCURRENT_WRITERS_SETTING, str(_MAX_CONCURRENT_WRITERS)))
        - 1,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for bulk shuffles: the session setting, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def estimate_partition_count(row_count: float | None) -> int:
    """Return the number of partitions needed to sort or group ``row_count`` rows with bounded memory per task."""
    return max(1, ceil((row_count or 0) / ROWS_PER_TASK))


def repartition_for_parallelism(
    df: DataFrame, *keys: str, at_least: int = 1
) -> DataFrame:
    """Repartition across all cores when each row is expensive to process, such as a file or a raster row.

    Adaptive execution sizes tasks by input bytes and would coalesce such rows into very few tasks. With ``keys``,
    the input is treated as bulk data and uses the session's shuffle partition count if that is higher.
    """
    spark = df.sparkSession
    return df.repartition(
        max(
            (
                get_shuffle_partitions(spark)
                if keys
                else spark.sparkContext.defaultParallelism
            ),
            at_least,
        ),
        *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
