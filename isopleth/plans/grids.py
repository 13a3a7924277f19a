"""Queries for normalizing, validating, measuring and resampling preselected grids."""

from pyspark.sql import DataFrame, SparkSession

from isopleth.operators import lattice
from isopleth.operators.cells import (
    CELL_KEY,
    HAS_VALID_COORDINATES,
    grid_units,
    find_duplicate_cells,
)
from isopleth.operators.crop import crop
from isopleth.operators.lookup import with_temperature_units
from isopleth.operators.raster import dense_lattice, mercator_frames
from isopleth.operators.timelines import index_frames, build_slider_ticks
from isopleth.operators.validation import raster_sizes, get_valid_grids, validate
from isopleth.plans.inputs import read_cells, scan_cells_without_time, scan_cells
from isopleth.regions import REGION_BOUNDS, BoundingBox
from isopleth.sources.tables import read_table


def normalize_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each grid row to a UTC timestamp, signed longitude, single-precision value and value state."""
    return scan_cells(spark, data_dir).select(*CELL_KEY, "value", "value_state")


def multi_window_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grid rows within any region's bounding box, without duplicating rows where boxes overlap."""
    return crop(read_table(spark, data_dir, "grid_cells"), REGION_BOUNDS, "lat", "lon")


def grid_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each grid's first failed data quality rule and its invalid row counts by category."""
    count_cols = [
        "row_count",
        "bad_times",
        "bad_latitudes",
        "bad_longitudes",
        "junk_readings",
        "finite_readings",
    ]
    return validate(scan_cells(spark, data_dir)).select(
        "grid_id", "status", *count_cols
    )


def duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate cells within each grid and valid time."""
    return find_duplicate_cells(scan_cells(spark, data_dir))


def timeline_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled ticks for each grid's first, middle and last timestamps."""
    return build_slider_ticks(index_frames(read_cells(spark, data_dir)))


def resolve_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each grid's unit from its labels, falling back to the metric name. Conflicting labels yield null."""
    return grid_units(
        read_table(spark, data_dir, "grid_cells"),
        read_table(spark, data_dir, "map_requests"),
    )


def convert_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert finite readings to Fahrenheit, Celsius and kelvin, treating anomaly map values as differences."""
    converted_df = with_temperature_units(
        read_table(spark, data_dir, "grid_cells"),
        read_table(spark, data_dir, "map_requests"),
    )
    return converted_df.drop("reading", "units")


def axis_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid's axis spacing and check that it is uniform with no gaps."""
    return lattice.check_even_spacing(
        lattice.axis_coordinates(scan_cells_without_time(spark, data_dir))
    )


def axis_lattice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lattice index of each axis coordinate, allowing gaps between tiles."""
    return lattice.lattice_positions(
        lattice.axis_coordinates(scan_cells_without_time(spark, data_dir))
    )


def grid_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outer cell edges of each regular grid in degrees and, if projectable, in Mercator metres."""
    mercator_exprs = (
        f"if(projectable, {edge}, NULL) AS {edge}"
        for edge in ("y_south", "y_north", "x_west", "x_east")
    )
    geometry = lattice.grid_geometry(
        lattice.axis_coordinates(scan_cells_without_time(spark, data_dir))
    )
    return geometry.selectExpr(
        "grid_id", *BoundingBox._fields, "projectable", *mercator_exprs
    )


def raster_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raster dimensions of each projectable grid without building the raster."""
    return raster_sizes(scan_cells(spark, data_dir).filter(HAS_VALID_COORDINATES))


def dense_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify each valid grid across times, rows and columns, filling gaps with null."""
    cells = read_cells(spark, data_dir)
    return dense_lattice(cells, get_valid_grids(cells))


def mercator_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each valid grid to evenly spaced rows in the Mercator projection."""
    cells = read_cells(spark, data_dir)
    return mercator_frames(cells, get_valid_grids(cells))
