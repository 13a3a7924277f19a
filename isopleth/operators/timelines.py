"""Assign frame indices to a grid's valid times, and build a forecast's history and latest timelines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    expr,
    row_number,
    when,
)

from isopleth.functions.readings import is_finite
from isopleth.functions.times import short_label
from isopleth.operators.ranking import rank_times

_STEP_KEY = ["grid_id", "timeline", "valid_time"]


def index_frames(cells: DataFrame) -> DataFrame:
    """Return each grid's distinct valid times with a zero-based ``frame`` index and the total ``frame_count``."""
    valid_cells = cells.filter("grid_id IS NOT NULL AND valid_time IS NOT NULL")
    ranked_times = rank_times(valid_cells.select("grid_id", "valid_time").distinct())
    return ranked_times.selectExpr(
        "grid_id", "valid_time", "int(position) AS frame", "int(total) AS frame_count"
    )


def build_slider_ticks(frames: DataFrame) -> DataFrame:
    """Return the first, middle and last frame of each grid, labelled for a time slider."""
    ticks = frames.filter("frame IN (0, frame_count div 2, frame_count - 1)")
    return ticks.selectExpr(
        "grid_id", "frame AS step", "frame_count AS step_count", "valid_time"
    ).withColumn("label", short_label("valid_time"))


def build_timelines(cells: DataFrame) -> DataFrame:
    """Return one row per grid, ``timeline`` and ``step``, with the ``frame`` to display.

    ``history`` contains every valid time. ``latest`` contains the times with an ``is_latest`` cell and reuses the
    history frames, except at ``mixed`` times, where only some cells are latest. Those get a separate frame, numbered
    after the last history frame. The window functions run on rows already aggregated by valid time.
    """
    counts_by_time = cells.groupBy("grid_id", "valid_time").agg(
        count("*").alias("rows"), count_if("is_latest").alias("latest")
    )
    candidates = counts_by_time.selectExpr(
        "*", "explode(array('history', 'latest')) AS timeline"
    ).selectExpr(
        *_STEP_KEY,
        "latest BETWEEN 1 AND rows - 1 AS mixed",
        "if(timeline = 'latest', latest, rows) AS row_count",
    )
    timeline_window = Window.partitionBy("grid_id", "timeline")
    running_window = timeline_window.orderBy("valid_time")
    mixed_frame = count("*").over(timeline_window) + count_if("mixed").over(
        running_window
    )
    frame = when(expr("timeline = 'latest' AND mixed"), mixed_frame).otherwise(
        row_number().over(running_window)
    )
    step = count_if(col("row_count") > 0).over(running_window)
    indexed_steps = candidates.withColumns(
        {"step": (step - 1).cast("int"), "frame": (frame - 1).cast("int")}
    )
    non_empty_steps = indexed_steps.filter("row_count > 0")
    return non_empty_steps.select(
        "grid_id", "timeline", "step", "frame", "valid_time", "mixed", "row_count"
    )


def footprint_coverage(
    located_cells: DataFrame, footprint_names: Sequence[str]
) -> DataFrame:
    """Count the distinct points with a finite value per grid, timeline, valid time and footprint.

    ``located_cells`` must have ``is_latest`` and ``inside``, the array of footprints containing each cell.
    """
    timelines_sql = "if(is_latest, array('history', 'latest'), array('history'))"
    timeline_cells = located_cells.selectExpr(
        "*", f"explode({timelines_sql}) AS timeline"
    )
    points = timeline_cells.groupBy(*_STEP_KEY, "latitude", "longitude").agg(
        *(
            bool_or(is_finite("value") & array_contains("inside", name)).alias(name)
            for name in footprint_names
        )
    )
    counts = points.groupBy(*_STEP_KEY).agg(
        *(count_if(name).alias(name) for name in footprint_names)
    )
    return counts.unpivot(
        _STEP_KEY, list(footprint_names), "footprint", "cell_count"
    ).selectExpr("*", "cell_count = 0 AS no_data")


def find_initial_step(coverage: DataFrame) -> DataFrame:
    """Find each grid's first step on the latest timeline where every footprint has data, falling back to step 0."""
    times = (
        coverage.filter("timeline = 'latest'")
        .groupBy(*_STEP_KEY)
        .agg(F.max("no_data").alias("partial"))
    )
    timeline_window = Window.partitionBy("grid_id", "timeline").orderBy("valid_time")
    steps = times.withColumn("step", row_number().over(timeline_window) - 1)
    initial_steps = steps.groupBy("grid_id").agg(
        expr("min(struct(partial, step, valid_time)) AS first"),
        count("*").alias("steps"),
    )
    return initial_steps.selectExpr(
        "grid_id",
        "first.step",
        "first.valid_time",
        "NOT first.partial AS complete",
        "int(steps) AS step_count",
    )
