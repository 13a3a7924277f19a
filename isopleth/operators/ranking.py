"""Rank values within a group without sorting the entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, struct


def rank_values(
    df: DataFrame, group_cols: Sequence[str], order_col: str, band: Column
) -> DataFrame:
    """Add a zero-based ``position``, ascending by ``order_col``, and the group's ``total`` row count.

    Rows must be distinct within each group, and ``band`` must be non-decreasing in ``order_col``. Rows are only sorted
    within their band; each band's offset comes from a running sum of the per-band row counts.
    """
    banded = df.withColumn("band", band)
    group_window = Window.partitionBy(*group_cols)
    join_key = struct(*group_cols, "band").alias("band_key")
    offsets = (
        banded.groupBy(*group_cols, "band")
        .count()
        .select(
            join_key,
            (F.sum("count").over(group_window.orderBy("band")) - col("count")).alias(
                "before"
            ),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    rank_in_band = (
        row_number()
        .over(Window.partitionBy(*group_cols, "band").orderBy(order_col))
        .alias("within_band")
    )
    # The struct key is never null, so the join adds no null filter to either side and both still share one scan.
    ranked = banded.select("*", join_key, rank_in_band).join(offsets, "band_key")
    return ranked.selectExpr(
        *df.columns, "before + within_band - 1 AS position", "total"
    )


def rank_times(times: DataFrame, group_cols: Sequence[str] = ("grid_id",)) -> DataFrame:
    """Apply ``rank_values`` to ``valid_time``, which must be non-null and distinct within each group."""
    return rank_values(
        times, group_cols, "valid_time", expr("unix_seconds(valid_time) div 86400")
    )
