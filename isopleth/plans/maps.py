"""Queries that build timelines, scales, masks, pixels and exports from forecasts and map requests."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from isopleth.datasets import DATASETS, HOURLY, Dataset
from isopleth.functions.readings import parse_reading
from isopleth.functions.units import CELSIUS
from isopleth.geometry.footprints import Footprints
from isopleth.jobs.forecast_map import TOLERABLE_ISSUES, ForecastMap, MapStyle
from isopleth.jobs.maps import export_grid_maps
from isopleth.operators.cells import grid_units
from isopleth.operators.display import coverage_strips, render_pixels, pixel_coverage
from isopleth.operators.lookup import look_up_points
from isopleth.operators.masking import select_mappable_rows
from isopleth.operators.requests import (
    DEFAULT_SIZE,
    plan_maps,
    plan_views,
    resolve_requests,
    with_colors,
    with_scales,
    with_value_ranges,
)
from isopleth.operators.timelines import (
    footprint_coverage,
    index_frames,
    find_initial_step,
    build_timelines,
)
from isopleth.operators.validation import GridError, get_valid_grids
from isopleth.plans.forecasts import forecast_view
from isopleth.plans.inputs import read_cells, scan_cells_without_time, scan_cells
from isopleth.regions import LAND, STORED_REGIONS, BoundingBox
from isopleth.scratch import materialize, new_scratch_path
from isopleth.session import run_concurrently
from isopleth.sources.exports import read_export, write_export
from isopleth.sources.tables import read_table, spread

# Blue to red, with a semi-transparent white midpoint.
_DIVERGING_PALETTE = ("#2166ac", "#67a9cf", "#f7f7f780", "#ef8a62", "#b2182b")
_STYLES = {
    "symmetric": MapStyle(_DIVERGING_PALETTE, symmetric=True),
    "fixed": MapStyle(_DIVERGING_PALETTE, vmin=-10, vmax=20),
    "unclipped": MapStyle(_DIVERGING_PALETTE, clip=False),
}
_FRAMES_SCHEMA = "frame int, valid_time timestamp, pixel_row int, pixel_col int, value float, in_footprint boolean"
_MASK_SCHEMA = (
    "pixel_row int, pixel_col int, raster_row int, raster_col int, coverage int, "
    "x_min double, x_max double, y_min double, y_max double, display_rows int, display_cols int"
)
_COLORS_SCHEMA = "pixel_row int, pixel_col int, frame int, valid_time timestamp, low double, high double, value float, rgba bigint"
_GRID_FIT_SCHEMA = (
    "dataset string, status string, set_aside bigint, kept_rows bigint, frames int, raster_rows bigint, "
    "raster_cols bigint, south double, north double, west double, east double, low double, high double"
)


def frame_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps and frames of the history and latest timelines for the two-region map."""
    return build_timelines(select_mappable_rows(forecast_view(spark, data_dir))).drop(
        "grid_id"
    )


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that have a value in each region, for every step of both timelines."""
    return _compute_region_coverage(spark, data_dir).drop("grid_id")


def first_complete_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map's initial step: the first step of the latest timeline that covers both regions."""
    return find_initial_step(_compute_region_coverage(spark, data_dir)).drop("grid_id")


def forecast_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the two-region map from the hourly table and read back its projected frames."""
    return _export_and_read_part(
        _build_forecast_map(spark, data_dir), _FRAMES_SCHEMA, "frames"
    )


def forecast_map_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-region map's viewport and the region coverage of each display pixel."""
    return _export_and_read_part(
        _build_forecast_map(spark, data_dir),
        _MASK_SCHEMA,
        "mask",
        "viewport",
        size=DEFAULT_SIZE,
    )


def forecast_map_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour the two-region map's initial frame in °C using symmetric, fixed and unclipped scales."""
    celsius_columns = {"value": col("value") - 273.15, "units": lit(CELSIUS)}
    forecasts = read_table(spark, data_dir, HOURLY.table).withColumns(celsius_columns)
    forecast_map = ForecastMap(
        forecasts, _read_boundary_shapes(spark, data_dir), "value", STORED_REGIONS
    )

    def render_initial_frame(style_name: str) -> DataFrame:
        pixels = _export_and_read_part(
            forecast_map,
            _COLORS_SCHEMA,
            "opening_frame",
            "scale",
            style=_STYLES[style_name],
        )
        return pixels.select(lit(style_name).alias("style"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(render_initial_frame, name) for name in _STYLES)
        ),
    )


def fitted_forecast_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each full forecast table with water masked, and report its size and scale or the failed validation rule."""
    land = Footprints(_read_boundary_shapes(spark, data_dir), [LAND])
    land.build_index()

    def export_and_summarize(dataset: Dataset) -> tuple:
        forecast_map = ForecastMap(read_table(spark, data_dir, dataset.table), land)
        folder = new_scratch_path(spark, "maps")
        row_counts = (
            forecast_map.view.count() - forecast_map.kept_rows,
            forecast_map.kept_rows,
        )
        try:
            forecast_map.export(folder, size=DEFAULT_SIZE)
        except GridError as error:
            write_export(f"{folder}/refused", {"quarantine": forecast_map.set_aside})
            return dataset.name, error.rule, *row_counts, *[None] * 9
        dimensions = (
            forecast_map.steps.select("frame").distinct().count(),
            forecast_map.grid.raster_rows,
            forecast_map.grid.lattice_cols,
        )
        return (
            dataset.name,
            "ok",
            *row_counts,
            *dimensions,
            *(forecast_map.grid[edge] for edge in BoundingBox._fields),
            *forecast_map.scale()[:2],
        )

    return spark.createDataFrame(
        run_concurrently(
            spark,
            *(partial(export_and_summarize, dataset) for dataset in DATASETS.values()),
        ),
        _GRID_FIT_SCHEMA,
    )


def resolve_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's region names to footprints, source tiles and an output name."""
    return resolve_requests(_read_map_requests(spark, data_dir)).select(
        "grid_id", "known", "footprints", "tiles", "output_name"
    )


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested grid's value range, overall and inside the requested footprints."""
    return _ranges(spark, data_dir).select(
        "grid_id", "all_min", "all_max", "inside_count", "inside_min", "inside_max"
    )


def scale_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's final scale bounds after applying overrides and symmetry."""
    return with_scales(_ranges(spark, data_dir)).select(
        "grid_id", "low", "high", "symmetric"
    )


def classify_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a class and packed colour to every row of the grids whose maps have a scale and a valid palette."""
    scales = with_scales(_ranges(spark, data_dir)).select(
        "grid_id", "low", "high", "packed_colors"
    )
    cells = read_table(spark, data_dir, "grid_cells")
    values = cells.select(
        "grid_id",
        "valid_time",
        "lat",
        "lon",
        parse_reading("reading").cast("float").alias("value"),
    )
    return with_colors(values, materialize(scales, "scales").dropna()).drop("value")


def map_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's padded viewport and display raster size."""
    grids, bounds = run_concurrently(
        spark,
        lambda: get_valid_grids(scan_cells(spark, data_dir)),
        lambda: Footprints(_read_boundary_shapes(spark, data_dir)).bounds(),
    )
    viewports = plan_views(_read_map_requests(spark, data_dir), grids, bounds)
    return viewports.select(
        "grid_id", "x_min", "x_max", "y_min", "y_max", "display_rows", "display_cols"
    )


def coverage_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each display pixel's coverage by the requested footprints, from 0 to 255, for every map."""
    footprints = Footprints(_read_boundary_shapes(spark, data_dir))
    grids, bounds, _ = run_concurrently(
        spark,
        lambda: get_valid_grids(scan_cells(spark, data_dir)),
        footprints.bounds,
        lambda: footprints.polygons,
    )
    return pixel_coverage(
        coverage_strips(
            plan_views(_read_map_requests(spark, data_dir), grids, bounds), footprints
        )
    )


def raster_upsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every frame of each valid map in colour at display size, masking pixels outside the footprints."""
    cells = read_cells(spark, data_dir)
    footprints = Footprints(_read_boundary_shapes(spark, data_dir))
    maps, frames = run_concurrently(
        spark,
        lambda: plan_maps(
            _read_map_requests(spark, data_dir), cells, footprints
        ).filter("status = 'ok'"),
        lambda: materialize(index_frames(cells), "frames"),
    )
    return render_pixels(cells, frames, maps, coverage_strips(maps, footprints)).drop(
        "valid_time"
    )


def grid_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export map data for every valid request and report the status of each request."""
    requests = _read_map_requests(spark, data_dir)
    cells = read_cells(spark, data_dir)
    shapes = _read_boundary_shapes(spark, data_dir)
    return export_grid_maps(requests, cells, shapes, new_scratch_path(spark, "maps"))


def point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the map value at each probe's location and time, in the probe's requested unit."""
    probes = spread(read_table(spark, data_dir, "point_probes"))
    requests = _read_map_requests(spark, data_dir)
    cells = read_cells(spark, data_dir, ["units"])
    return look_up_points(
        probes,
        cells,
        grid_units(cells, requests),
        requests,
        Footprints(_read_boundary_shapes(spark, data_dir)),
    )


def _build_forecast_map(spark: SparkSession, data_dir: str) -> ForecastMap:
    return ForecastMap(
        read_table(spark, data_dir, HOURLY.table),
        _read_boundary_shapes(spark, data_dir),
        "value",
        STORED_REGIONS,
    )


def _export_and_read_part(
    forecast_map: ForecastMap,
    columns: str,
    part: str,
    metadata_part: str | None = None,
    **options,
) -> DataFrame:
    """Export a map and read back ``part``, adding the single-row ``metadata_part`` as constant columns.

    Return an empty DataFrame if the map has no regular grid.
    """
    schema = StructType.fromDDL(columns)
    if forecast_map.grid is None:
        return forecast_map.spark.createDataFrame([], schema)
    folder = forecast_map.export(
        new_scratch_path(forecast_map.spark, "maps"),
        tolerate=TOLERABLE_ISSUES,
        **options,
    )
    constants = (
        read_export(forecast_map.spark, folder, metadata_part).first().asDict()
        if metadata_part
        else {}
    )
    df = read_export(forecast_map.spark, folder, part).withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def _read_map_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_requests")


def _read_boundary_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boundary_shapes")


def _ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved_requests = resolve_requests(_read_map_requests(spark, data_dir)).filter(
        "known"
    )
    return with_value_ranges(
        resolved_requests,
        scan_cells_without_time(spark, data_dir),
        Footprints(_read_boundary_shapes(spark, data_dir)),
    )


def _compute_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    footprints = Footprints(_read_boundary_shapes(spark, data_dir), STORED_REGIONS)
    view, _ = run_concurrently(
        spark, lambda: forecast_view(spark, data_dir), footprints.build_index
    )
    return footprint_coverage(
        footprints.locate(select_mappable_rows(view)), STORED_REGIONS
    )
