"""Infer each grid's regular lattice, bounds and raster size from its coordinates.

Inference operates on the distinct coordinates of each axis. These are sorted within bands of a fraction of a
degree, so even a very large grid of scattered points is never sorted by a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lag,
    least,
    row_number,
    try_divide,
    when,
)

from isopleth.functions.coordinates import MERCATOR_LIMIT, mercator_x, mercator_y
from isopleth.joins import join_lookup
from isopleth.operators.cells import HAS_VALID_COORDINATES

# Maximum deviation from a lattice position: allows for single-precision rounding error, capped at 0.5% of a step.
TOLERANCE = "least(3.1e-5, 0.005d * spacing)"

AXIS_KEY = ["grid_id", "axis"]
_BAND_SQL = "coalesce(floor(coordinate * 8), 0)"
_NEAREST_INDEX_SQL = "rint(try_divide(coordinate - least, spacing))"
_IS_PROJECTABLE = (
    f"greatest(-west, east) <= 180 AND greatest(-south, north) <= {MERCATOR_LIMIT}d"
)


def axis_coordinates(cells: DataFrame) -> DataFrame:
    """Return the distinct ``coordinate`` values of each grid's ``latitude`` and ``longitude`` axes."""
    unpivot_sql = (
        "stack(2, 'latitude', latitude, 'longitude', longitude) AS (axis, coordinate)"
    )
    return (
        cells.filter(HAS_VALID_COORDINATES)
        .selectExpr("grid_id", unpivot_sql)
        .distinct()
    )


def check_even_spacing(coordinates: DataFrame) -> DataFrame:
    """Compute each axis's ``spacing`` assuming no gaps, and set ``is_even`` if all its coordinates match it."""
    bands = _summarise_bands(coordinates).selectExpr(
        "*", "try_divide(greatest - least, value_count - 1) AS spacing"
    )
    within_tolerance = (
        f"abs(coordinate - (least + dense_index * spacing)) <= {TOLERANCE}"
    )
    by_axis = _rank_coordinates(coordinates, bands).groupBy(
        *AXIS_KEY, "value_count", "spacing"
    )
    return by_axis.agg(
        F.expr(f"coalesce(bool_and({within_tolerance}), false) AS is_even")
    )


def infer_lattices(coordinates: DataFrame) -> DataFrame:
    """Return ``least``, ``greatest``, ``value_count``, ``spacing`` and ``lattice_size`` for each regular axis.

    The smallest gap determines the step, so non-adjacent tiles share a lattice. Irregular axes are excluded.
    """
    num_steps = "rint((greatest - least) / smallest_gap)"
    lattice_exprs = [
        f"(greatest - least) / {num_steps} AS spacing",
        f"try_add(try_cast({num_steps} AS bigint), 1) AS lattice_size",
    ]
    ranked = _rank_coordinates(
        coordinates, _summarise_bands(coordinates).selectExpr("*", *lattice_exprs)
    )
    within_tolerance = (
        f"abs(coordinate - (least + {_NEAREST_INDEX_SQL} * spacing)) <= {TOLERANCE}"
    )
    by_axis = ranked.groupBy(
        *AXIS_KEY, "least", "greatest", "value_count", "spacing", "lattice_size"
    )
    checked_axes = by_axis.agg(
        F.expr(f"bool_and(lattice_size IS NOT NULL AND {within_tolerance}) AS regular")
    )
    return checked_axes.filter("regular").drop("regular")


def lattice_positions(coordinates: DataFrame) -> DataFrame:
    """Return each coordinate's rank on its axis and its lattice index, which is null for an irregular axis."""
    bands = _summarise_bands(coordinates).join(
        infer_lattices(coordinates).select(*AXIS_KEY, "spacing", "lattice_size"),
        AXIS_KEY,
        "left",
    )
    index_sql = f"try_cast({_NEAREST_INDEX_SQL} AS bigint) AS lattice_index"
    return _rank_coordinates(coordinates, bands).selectExpr(
        *AXIS_KEY, "coordinate", "dense_index", index_sql, "lattice_size", "spacing"
    )


def grid_geometry(coordinates: DataFrame) -> DataFrame:
    """Return one row per grid whose ``axis_coordinates`` form two regular axes.

    ``first_latitude``, ``latitude_step`` and ``lattice_rows`` describe one axis, and ``first_longitude``,
    ``longitude_step`` and ``lattice_cols`` the other; ``has_gaps`` indicates whether either has unused positions.
    ``south``, ``north``, ``west`` and ``east`` are the outer cell edges, and ``projectable`` indicates whether they are
    within the Mercator limits. The result also has the edges in metres (``y_south`` etc.) and ``raster_rows``.
    """

    def axis_value(axis: str, expr: str) -> Column:
        return F.expr(f"max(if(axis = '{axis}', {expr}, NULL))")

    grids = (
        infer_lattices(coordinates)
        .groupBy("grid_id")
        .agg(
            axis_value("latitude", "least").alias("first_latitude"),
            axis_value("latitude", "spacing").alias("latitude_step"),
            axis_value("latitude", "lattice_size").alias("lattice_rows"),
            axis_value("latitude", "least - spacing / 2").alias("south"),
            axis_value("latitude", "greatest + spacing / 2").alias("north"),
            axis_value("longitude", "least").alias("first_longitude"),
            axis_value("longitude", "spacing").alias("longitude_step"),
            axis_value("longitude", "lattice_size").alias("lattice_cols"),
            axis_value("longitude", "least - spacing / 2").alias("west"),
            axis_value("longitude", "greatest + spacing / 2").alias("east"),
            F.expr("bool_or(value_count < lattice_size) AS has_gaps"),
        )
        .filter("lattice_rows IS NOT NULL AND lattice_cols IS NOT NULL")
        .selectExpr("*", f"{_IS_PROJECTABLE} AS projectable")
    )
    mercator_bounds = {
        "y_south": mercator_y("south"),
        "y_north": mercator_y("north"),
        "x_west": mercator_x("west"),
        "x_east": mercator_x("east"),
    }
    return grids.withColumns(mercator_bounds).withColumn("raster_rows", _raster_rows())


def raster_mib(num_frames: str = "frames") -> Column:
    """Estimate a grid's viewer memory in MiB at single precision: lattice frames, raster frames and a spare raster."""
    cells_per_column = (
        f"double({num_frames}) * lattice_rows + ({num_frames} + 1d) * raster_rows"
    )
    return F.expr(f"4d * lattice_cols * ({cells_per_column}) / {2**20}")


def with_lattice_indices(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Join cells to the materialized ``grids`` and add each cell's ``lattice_row`` and ``lattice_col``."""
    return join_lookup(cells, grids, "grid_id").selectExpr(
        "*",
        "try_cast(rint((latitude - first_latitude) / latitude_step) AS int) AS lattice_row",
        "try_cast(rint((longitude - first_longitude) / longitude_step) AS int) AS lattice_col",
    )


def _assign_bands(coordinates: DataFrame) -> DataFrame:
    band_window = Window.partitionBy(*AXIS_KEY, "band").orderBy("coordinate")
    return coordinates.withColumn("band", F.expr(_BAND_SQL)).withColumns(
        {
            "rank": row_number().over(band_window),
            "gap": col("coordinate") - lag("coordinate").over(band_window),
        }
    )


def _summarise_bands(coordinates: DataFrame) -> DataFrame:
    """Return one row per band, with axis-level statistics and the number of coordinates ``before`` the band.

    The smallest gap on an axis is either within a band or between consecutive bands.
    """
    by_band = _assign_bands(coordinates).groupBy(*AXIS_KEY, "band")
    bands = by_band.agg(
        F.min("coordinate").alias("low"),
        F.max("coordinate").alias("high"),
        F.min("gap").alias("gap"),
        count("*").alias("size"),
    )
    axis_window = Window.partitionBy(*AXIS_KEY)
    inter_band_gap = col("low") - lag("high").over(axis_window.orderBy("band"))
    return bands.withColumn("gap", least("gap", inter_band_gap)).select(
        *AXIS_KEY,
        "band",
        (F.sum("size").over(axis_window.orderBy("band")) - col("size")).alias("before"),
        F.sum("size").over(axis_window).alias("value_count"),
        F.min("low").over(axis_window).alias("least"),
        F.max("high").over(axis_window).alias("greatest"),
        F.min("gap").over(axis_window).alias("smallest_gap"),
    )


def _rank_coordinates(coordinates: DataFrame, bands: DataFrame) -> DataFrame:
    """Add axis statistics and ``dense_index``, joining by band so that a large axis does not become a hot key."""
    return (
        _assign_bands(coordinates)
        .join(bands, [*AXIS_KEY, "band"])
        .selectExpr("*", "before + rank - 1 AS dense_index")
    )


def _raster_rows() -> Column:
    """Count the equal-height rows needed to resolve the shortest projected lattice row, the one nearest the equator."""
    nearest_row = (
        "greatest(0, least(lattice_rows - 1, rint(-first_latitude / latitude_step)))"
    )
    centre = F.expr(f"abs(first_latitude + {nearest_row} * latitude_step)")
    half_step = col("latitude_step") / 2
    num_rows = try_divide(
        col("y_north") - col("y_south"),
        mercator_y(centre + half_step) - mercator_y(centre - half_step),
    )
    return when(num_rows < 2.0**63, ceil(num_rows))
