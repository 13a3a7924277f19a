"""Normalize preselected grids to the standard *cell* schema used by all grid operators.

``grid_id``      the grid that the row belongs to; one job handles any number of grids
``valid_time``   a UTC timestamp, null if it cannot be parsed
``latitude``     degrees north
``longitude``    signed degrees east
``latitude_ok``, ``longitude_ok``   whether the source coordinate is valid
``value``        the reading in single precision, null unless ``value_state`` is ``finite``
``value_state``  ``finite``, ``missing``, ``overflow`` or ``junk``
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from isopleth.functions import quoted
from isopleth.functions.coordinates import (
    to_signed_longitude,
    is_valid_latitude,
    is_valid_longitude,
)
from isopleth.functions.readings import (
    FLOAT32_MAX,
    is_finite,
    classify_number,
    parse_reading,
    classify_reading,
)
from isopleth.functions.times import parse_time
from isopleth.functions.units import unit_from_metric, unit_label
from isopleth.operators.columns import has_column, infer_columns
from isopleth.scratch import materialize

CELL_KEY = ["grid_id", "valid_time", "latitude", "longitude"]
HAS_VALID_COORDINATES = "latitude_ok AND longitude_ok"


def utc_time(frame: DataFrame, name: str) -> Column:
    """Convert a time column of any type to a timestamp. Values without a time zone are treated as UTC."""
    time = col(quoted(name))
    return (
        time
        if isinstance(_column_type(frame, time), TimestampType)
        else parse_time(time.cast("string"))
    )


def normalize(
    frame: DataFrame, metric: str, keep: Sequence[str] = (), **names: str
) -> DataFrame:
    """Convert each row to the cell schema, passing through the ``keep`` columns. ``grid_id`` defaults to 0 if absent.

    Use ``names`` to specify the ``time``, ``latitude`` and ``longitude`` columns explicitly.
    """
    columns = infer_columns(frame, metric, **names)
    if columns.is_raw:
        raise ValueError(
            "Missing columns: a time column. Pass raw ensemble rows through select_forecast first."
        )
    latitude, longitude = (
        col(quoted(name)).try_cast("double")
        for name in (columns.latitude, columns.longitude)
    )
    reading = col(quoted(columns.metric))
    if isinstance(_column_type(frame, reading), NumericType | BooleanType):
        reading = reading.cast("double")
        value = when(F.abs(reading) <= FLOAT32_MAX, reading)
        state = classify_number(reading)
    else:
        reading = reading.cast("string")
        value = parse_reading(reading)
        state = classify_reading(reading)
    return frame.select(
        (
            "grid_id"
            if has_column(frame, "grid_id")
            else lit(0).cast("long").alias("grid_id")
        ),
        utc_time(frame, columns.time).alias("valid_time"),
        latitude.alias("latitude"),
        to_signed_longitude(longitude).alias("longitude"),
        value.cast("float").alias("value"),
        state.alias("value_state"),
        (latitude.isNotNull() & is_valid_latitude(latitude)).alias("latitude_ok"),
        (longitude.isNotNull() & is_valid_longitude(longitude)).alias("longitude_ok"),
        *keep,
    )


def materialize_cells(
    frame: DataFrame, metric: str, keep: Sequence[str] = (), **names: str
) -> DataFrame:
    """Materialize the result of ``normalize``, so that multi-step jobs read and parse the raw text only once."""
    return materialize(normalize(frame, metric, keep, **names), "cells", measured=False)


def find_duplicate_cells(cells: DataFrame) -> DataFrame:
    """Return the cells that occur more than once per grid and timestamp, with their row count in ``copies``."""
    grouped = cells.filter(is_finite("latitude") & is_finite("longitude")).groupBy(
        *CELL_KEY
    )
    return grouped.agg(count("valid_time").alias("copies")).filter("copies > 1")


def grid_units(frame: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each grid's ``unit`` and ``label_count``.

    The unit is null if the labels conflict, and is inferred from the grid's ``metric`` if there are none.
    """
    labels = (
        frame.select("grid_id", "units")
        .distinct()
        .withColumn("label", unit_label("units"))
    )
    label_counts = labels.groupBy("grid_id").agg(
        F.min("label").alias("label"),
        count_distinct("label").cast("int").alias("label_count"),
    )
    joined = label_counts.join(
        metrics.select("grid_id", unit_from_metric("metric").alias("implied")),
        "grid_id",
        "left",
    )
    unit_expr = "CASE label_count WHEN 1 THEN label WHEN 0 THEN coalesce(implied, '') END AS unit"
    return joined.selectExpr("grid_id", unit_expr, "label_count")


def _column_type(frame: DataFrame, column: Column):
    return frame.select(column).schema[0].dataType
