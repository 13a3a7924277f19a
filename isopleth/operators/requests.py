"""Resolve the regions, value scale, viewport and status of each map request."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    count,
    expr,
    lower,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isopleth.functions import map_lookup
from isopleth.functions.colors import pack_palette, bin_value
from isopleth.functions.readings import trim_whitespace
from isopleth.geometry.footprints import Footprints
from isopleth.joins import join_lookup
from isopleth.operators.cells import HAS_VALID_COORDINATES
from isopleth.operators.validation import DEFAULT_BUDGET_MIB, profile_grids
from isopleth.regions import (
    ALIASES,
    LAND,
    TILES,
    DEFAULT_OUTPUT_NAME,
    BoundingBox,
    RegionNames,
    resolve_regions,
)
from isopleth.scratch import materialize
from isopleth.session import repartition_for_parallelism, run_concurrently
from isopleth.sources.tables import SCHEMAS

# The viewport is 12% larger than its content. The display raster is capped at this size unless the grid is finer.
VIEW_PADDING = 1.12
MAX_DISPLAY_COLS = 1600
MAX_DISPLAY_ROWS = 960

DEFAULT_SIZE = (1200, 590)
GREYS = tuple("#" + f"{level:02x}" * 3 for level in range(256))

# SQL predicate for whether a point returned by `Footprints.locate` is visible on the map.
IS_VISIBLE = "NOT masked OR arrays_overlap(inside, footprints)"

_STATUS_SQL = """CASE
    WHEN NOT known THEN 'bad_region'
    WHEN width < 1 OR height < 1 THEN 'bad_size'
    WHEN packed_colors IS NULL THEN 'bad_colors'
    WHEN grid_status IS NULL THEN 'empty'
    WHEN grid_status != 'ok' THEN 'bad_grid'
    WHEN has_gaps AND allow_gaps IS NOT TRUE AND size(footprints) < 2 THEN 'gaps'
    WHEN (vmin IS NULL OR vmax IS NULL) AND inside_count = 0 THEN 'outside'
    WHEN low IS NULL THEN 'bad_scale'
    ELSE 'ok' END"""


def map_request(
    spark: SparkSession,
    regions: RegionNames = None,
    *,
    grid_id: int = 0,
    metric: str = "value",
    palette: str | None = None,
    colors: Sequence[str] = GREYS,
    vmin: float | None = None,
    vmax: float | None = None,
    allow_gaps: bool = False,
    size: tuple[int, int] = DEFAULT_SIZE,
    clip: bool = True,
) -> DataFrame:
    """Build a single-row request DataFrame. With ``clip=False`` the viewport fits the regions but nothing is masked."""
    limits = (None if limit is None else float(limit) for limit in (vmin, vmax))
    row = (
        grid_id,
        metric,
        list(resolve_regions(regions)),
        palette,
        list(colors),
        *limits,
        allow_gaps,
        *size,
        clip,
    )
    schema = to_arrow_schema(
        StructType.fromDDL(f"{SCHEMAS['map_requests']}, clip boolean")
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row))], schema)
    )


def is_anomaly() -> Column:
    """Return whether a request is for an anomaly map, which uses a symmetric scale and no unit conversion offset."""
    return expr("lower(palette) <=> 'anomaly'")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add ``known`` and, if all region names are recognised, ``footprints``, ``tiles`` and ``output_name``.

    Requests without regions use the land footprint. ``masked`` is true unless the optional ``clip`` column is false.
    """
    canonical_names = transform(
        coalesce("regions", array()),
        lambda name: map_lookup(ALIASES, lower(trim_whitespace(name))),
    )
    with_names = requests.withColumn("named", array_distinct(canonical_names))
    with_tiles = with_names.withColumn(
        "tiles",
        array_distinct(transform("named", lambda name: map_lookup(TILES, name))),
    )
    return with_tiles.withColumn(
        "known", expr("forall(named, name -> name IS NOT NULL)")
    ).selectExpr(
        *requests.columns,
        f"{'clip IS NOT false' if 'clip' in requests.columns else 'true'} AS masked",
        "known",
        f"CASE WHEN size(named) = 0 THEN array('{LAND}') WHEN known THEN named END AS footprints",
        "CASE WHEN known THEN tiles END AS tiles",
        f"CASE WHEN size(named) = 0 THEN '{DEFAULT_OUTPUT_NAME}' WHEN known THEN array_join(named, '-') END AS output_name",
    )


def with_value_ranges(
    resolved_requests: DataFrame, cells: DataFrame, footprints: Footprints
) -> DataFrame:
    """Add each grid's value range across all times, plus the value count and range inside its footprints.

    Cells are pre-aggregated to one row per point before the spatial lookup, and to one row per footprint set before
    the join with the requests.
    """
    by_point = cells.where(HAS_VALID_COORDINATES).groupBy(
        "grid_id", "latitude", "longitude"
    )
    point_stats = by_point.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("value").alias("values"),
    )
    by_zone = footprints.locate(repartition_for_parallelism(point_stats)).groupBy(
        "grid_id", "inside"
    )
    zone_stats = by_zone.agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("values").alias("values"),
    )
    visible_filter = f"FILTER (WHERE {IS_VISIBLE})"
    ranges = (
        zone_stats.join(
            resolved_requests.select("grid_id", "footprints", "masked"), "grid_id"
        )
        .groupBy("grid_id")
        .agg(
            expr("min(low) AS all_min"),
            expr("max(high) AS all_max"),
            expr(f"sum(values) {visible_filter} AS inside_count"),
            expr(f"min(low) {visible_filter} AS inside_min"),
            expr(f"max(high) {visible_filter} AS inside_max"),
        )
    )
    return resolved_requests.join(ranges, "grid_id", "left").fillna({"inside_count": 0})


def with_scales(requests_with_ranges: DataFrame) -> DataFrame:
    """Add each map's scale bounds (``low``, ``high``) and ``packed_colors``. An invalid scale or palette is null.

    The scale defaults to the value range inside the footprints; ``vmin`` and ``vmax`` override it. Anomaly maps without
    overrides are ``symmetric`` about zero. A zero-width scale is padded on each side that is not overridden.
    """
    max_abs = "double(greatest(abs(inside_min), abs(inside_max)))"
    padding = "if(low = high, greatest(0.01d * abs(low), 1e-6), 0)"
    is_valid = "low < high AND greatest(abs(low), abs(high)) < double('inf')"
    steps = [
        (
            f"coalesce(vmin, if(symmetric, -{max_abs}, inside_min))",
            f"coalesce(vmax, if(symmetric, {max_abs}, inside_max))",
        ),
        (f"coalesce(vmin, low - {padding})", f"coalesce(vmax, high + {padding})"),
        (f"if({is_valid}, low, NULL)", f"if({is_valid}, high, NULL)"),
    ]
    is_symmetric = is_anomaly() & expr("vmin IS NULL AND vmax IS NULL")
    scales = requests_with_ranges.withColumns(
        {"symmetric": is_symmetric, "packed_colors": pack_palette("colors")}
    )
    for low, high in steps:
        scales = scales.withColumns({"low": expr(low), "high": expr(high)})
    return scales


def with_viewports(
    requests_with_grids: DataFrame, bounds: Mapping[str, BoundingBox]
) -> DataFrame:
    """Add the viewport (``x_min`` to ``y_max``), ``display_rows`` and ``display_cols`` to requests joined with grids.

    The viewport fits the ``bounds`` of the requested footprints, falling back to the grid extent. The display raster
    has about one pixel per screen pixel in that viewport.
    """

    def build_edge_sql(side: str, array_func: str, grid_edge: str) -> str:
        edges = [
            f"if(array_contains(footprints, '{key}'), {getattr(bbox, side)}d, NULL)"
            for key, bbox in bounds.items()
        ]
        return (
            f"coalesce({array_func}(array({', '.join(edges)})), {grid_edge}) AS {side}"
        )

    bbox_fields = [
        build_edge_sql("south", "array_min", "y_south"),
        build_edge_sql("north", "array_max", "y_north"),
    ]
    bbox_fields += [
        build_edge_sql("west", "array_min", "x_west"),
        build_edge_sql("east", "array_max", "x_east"),
    ]
    padded_width = f"(box.east - box.west) * {VIEW_PADDING}d"
    padded_height = f"(box.north - box.south) * {VIEW_PADDING}d"
    aspect_ratio = "try_divide(width, height)"
    half_width = f"greatest({padded_width}, {padded_height} * {aspect_ratio}) / 2"
    half_height = (
        f"greatest({padded_height}, try_divide({padded_width}, {aspect_ratio})) / 2"
    )
    target_rows = f"ceil(least(try_divide(height * (y_north - y_south), y_max - y_min), {MAX_DISPLAY_ROWS}))"
    target_cols = f"ceil(least(try_divide(width * (x_east - x_west), x_max - x_min), {MAX_DISPLAY_COLS}))"
    return (
        requests_with_grids.selectExpr("*", f"struct({', '.join(bbox_fields)}) AS box")
        .selectExpr(
            "* EXCEPT (box)",
            f"(box.west + box.east) / 2 - {half_width} AS x_min",
            f"(box.west + box.east) / 2 + {half_width} AS x_max",
            f"(box.south + box.north) / 2 - {half_height} AS y_min",
            f"(box.south + box.north) / 2 + {half_height} AS y_max",
        )
        .selectExpr(
            "*",
            f"try_cast(greatest(raster_rows, {target_rows}) AS int) AS display_rows",
            f"try_cast(greatest(lattice_cols, {target_cols}) AS int) AS display_cols",
        )
    )


def plan_views(
    requests: DataFrame, valid_grids: DataFrame, bounds: Mapping[str, BoundingBox]
) -> DataFrame:
    """Compute viewports for requests with known regions, a positive size and a matching grid in ``valid_grids``."""
    valid_requests = resolve_requests(requests).where(
        "known AND width > 0 AND height > 0"
    )
    return with_viewports(valid_requests.join(valid_grids, "grid_id"), bounds)


def plan_maps(
    requests: DataFrame,
    cells: DataFrame,
    footprints: Footprints,
    budget_mib: float = DEFAULT_BUDGET_MIB,
) -> DataFrame:
    """Materialize one row per request with its grid profile, scale, viewport and ``status``.

    ``status`` is the first failed check, or ``ok``. For ``bad_grid``, ``grid_status`` names the failed rule.
    """
    scales, grids, bounds = run_concurrently(
        requests.sparkSession,
        lambda: with_scales(
            with_value_ranges(resolve_requests(requests), cells, footprints)
        ),
        lambda: materialize(
            profile_grids(cells, budget_mib).withColumnRenamed("status", "grid_status"),
            "profile",
        ),
        footprints.bounds,
    )
    map_plans = with_viewports(scales.join(grids, "grid_id", "left"), bounds)
    return materialize(map_plans.withColumn("status", expr(_STATUS_SQL)), "maps")


def with_colors(cells: DataFrame, scales: DataFrame) -> DataFrame:
    """Return cells of grids in the materialized ``scales``, adding the bin ``class_no`` and packed colour ``rgba``.

    Cells without a value get a null ``class_no`` and an ``rgba`` of 0.
    """
    joined = join_lookup(
        cells, scales.select("grid_id", "low", "high", "packed_colors"), "grid_id"
    )
    binned = joined.withColumn(
        "class_no", bin_value("value", "low", "high", F.size("packed_colors"))
    )
    return binned.selectExpr(
        *cells.columns, "class_no", "coalesce(packed_colors[class_no], 0) AS rgba"
    )
