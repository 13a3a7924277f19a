"""Compute the footprint coverage and colour of each pixel in a map's display raster.

Coverage uses 4x4 supersampling, computed by scan line rather than point by point. Each line's edge crossings are
swept from west to east, keeping only the boundary points where the line enters or leaves the union of the
footprints. A line's 64 samples within a strip are packed into a long, and each boundary flips the bits east of it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isopleth.functions.colors import scale_alpha
from isopleth.geometry.footprints import Footprints
from isopleth.geometry.index import Mesh
from isopleth.geometry.overlay import POLYGON_KEY
from isopleth.geometry.planar import ring_edges
from isopleth.joins import join_lookup
from isopleth.operators.lattice import with_lattice_indices
from isopleth.operators.raster import (
    STRIP_PIXELS,
    fill_strips,
    indices,
    nearest_index_sql,
    source_row,
    explode_strips_sql,
    explode_pixels_sql,
    estimate_strip_tasks,
)
from isopleth.operators.requests import with_colors
from isopleth.scratch import materialize_lookup
from isopleth.session import repartition_for_parallelism, estimate_partition_count

SAMPLES_PER_AXIS = 4

_BITS_PER_SCAN_LINE = SAMPLES_PER_AXIS * STRIP_PIXELS
_SCAN_LINE_COLUMNS = [f"line{index}" for index in range(SAMPLES_PER_AXIS)]
# Estimated edge crossings per scan line and footprint, used to size partitions.
_CROSSINGS_PER_LINE = 8
_SCAN_MESH = Mesh(25_000.0, reach=1024)
_ROW_KEY = ["grid_id", "pixel_row"]
_VIEW_COLUMNS = [
    "grid_id",
    "footprints",
    "masked",
    "x_west",
    "x_east",
    "y_south",
    "y_north",
    "display_rows",
    "display_cols",
]


def coverage_strips(views: DataFrame, footprints: Footprints) -> DataFrame:
    """Return one row per strip of each view's display raster, with a coverage bitmask for each scan line."""
    line_key = ", ".join([*_ROW_KEY, "line"])
    polygon_key = ", ".join(["footprint", *POLYGON_KEY])

    def running_sum_sql(expr: str, *partition_cols: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY first_sample ROWS UNBOUNDED PRECEDING)"

    # Even-odd rule: a line enters a polygon at each odd crossing. It is inside a footprint while it is inside at least
    # one of the footprint's 'add' polygons and none of its 'cut' polygons (lakes).
    boundaries = (
        _scan_line_crossings(views, footprints)
        .selectExpr(
            *_ROW_KEY,
            "line",
            "display_cols",
            "masked",
            "footprint",
            *POLYGON_KEY,
            "first_sample",
        )
        .selectExpr(
            "*", f"{running_sum_sql('1', line_key, polygon_key)} % 2 * 2 - 1 AS step"
        )
        .selectExpr(
            "*",
            "if(role = 'add', step, 0) AS to_land",
            "if(role = 'cut', step, 0) AS to_lake",
        )
        .selectExpr(
            "*",
            *(
                f"{running_sum_sql(f'to_{kind}', line_key, 'footprint')} AS {kind}"
                for kind in ("land", "lake")
            ),
        )
        .selectExpr(
            "*",
            "int(land > 0 AND lake = 0) - int(land > to_land AND lake = to_lake) AS to_area",
        )
        .selectExpr("*", f"{running_sum_sql('to_area', line_key)} AS areas")
        .selectExpr(
            "*", "if((areas > 0) != (areas > to_area), first_sample, NULL) AS coast"
        )
    )
    pixel_rows = boundaries.groupBy(*_ROW_KEY, "display_cols", "masked").agg(
        *(
            F.expr(f"collect_list(if(line = {index}, coast, NULL)) AS {name}")
            for index, name in enumerate(_SCAN_LINE_COLUMNS)
        )
    )
    first_bit = f"coast - {_BITS_PER_SCAN_LINE}L * strip"
    xor_mask = f"if({first_bit} < {_BITS_PER_SCAN_LINE}, shiftleft(-1L, int(greatest({first_bit}, 0))), 0L)"
    coverage_masks = (
        f"if(masked, aggregate({name}, 0L, (bits, coast) -> bits ^ {xor_mask}), -1L) {name}"
        for name in _SCAN_LINE_COLUMNS
    )
    return pixel_rows.selectExpr("*", explode_strips_sql("display_cols")).selectExpr(
        *_ROW_KEY, "strip", "display_cols", *coverage_masks
    )


def pixel_coverage(strips: DataFrame) -> DataFrame:
    """Explode ``coverage_strips`` into one row per pixel, with ``coverage`` from 0 (outside) to 255 (inside)."""
    return strips.selectExpr("*", explode_pixels_sql("display_cols")).selectExpr(
        *_ROW_KEY, "pixel_col", _coverage_sql()
    )


def render_pixels(
    cells: DataFrame, frames: DataFrame, maps: DataFrame, strips: DataFrame
) -> DataFrame:
    """Return one row per frame and display pixel, with its raster position, value and colour.

    ``frames`` and ``maps`` must be materialized. The colour's alpha is scaled by the pixel's coverage in ``strips``
    to anti-alias the coastlines.
    """
    sized_maps = maps.withColumnRenamed("display_cols", "pixel_cols")
    raster_row = F.expr(nearest_index_sql("pixel_row", "display_rows", "raster_rows"))
    map_strips = join_lookup(strips, sized_maps, "grid_id").withColumn(
        "raster_row", raster_row
    )
    frame_strips = join_lookup(
        map_strips.withColumn("lattice_row", source_row("raster_row")),
        frames,
        "grid_id",
    )
    indexed_cells = with_lattice_indices(with_colors(cells, maps), sized_maps)
    num_tasks = estimate_strip_tasks(
        join_lookup(frames, sized_maps, "grid_id"), "display_rows", "pixel_cols"
    )
    pixels = fill_strips(
        frame_strips, indexed_cells, ["value", "rgba"], num_tasks
    ).selectExpr("*", _coverage_sql())
    position_cols = [
        "pixel_row",
        "pixel_col",
        "raster_row",
        "lattice_col AS raster_col",
    ]
    antialiased = pixels.withColumn("rgba", scale_alpha("rgba", "coverage"))
    return antialiased.selectExpr(
        "grid_id", "frame", "valid_time", *position_cols, "value", "rgba"
    )


def _scan_line_crossings(views: DataFrame, footprints: Footprints) -> DataFrame:
    """Left join scan lines to the edges they cross, adding the ``first_sample`` east of each crossing.

    Crossings outside the footprint's window are clamped to its edge, which clips the polygon. Each task sorts its
    crossings several times, so the task count scales with the number of scan lines.
    """
    num_rows = (
        views.agg(F.expr("sum(bigint(display_rows) * array_size(footprints))")).first()[
            0
        ]
        or 0
    )
    num_tasks = estimate_partition_count(
        num_rows * SAMPLES_PER_AXIS * _CROSSINGS_PER_LINE
    )
    scan_lines = (
        repartition_for_parallelism(
            views.selectExpr(*_VIEW_COLUMNS, indices("display_rows", "pixel_row")),
            *_ROW_KEY,
            at_least=num_tasks,
        )
        .selectExpr("*", indices(str(SAMPLES_PER_AXIS), "line"))
        .selectExpr(
            "*",
            f"y_south + (pixel_row + (line + 0.5d) / {SAMPLES_PER_AXIS}) * (y_north - y_south) / display_rows AS y",
        )
        .selectExpr(
            "*", f"{_SCAN_MESH.cell('y')} AS band", "explode(footprints) AS wanted"
        )
    )
    join_condition = """footprint = wanted AND cell_y = band AND (y1 > y) != (y2 > y) AND y >= south AND y <= north
        AND polygon_east >= x_west AND least(x1, x2, east) <= x_east"""
    crossing_x = "greatest(west, least(east, x1 + (y - y1) * (x2 - x1) / (y2 - y1)))"
    first_sample = f"ceil(({crossing_x} - x_west) / (x_east - x_west) * display_cols * {SAMPLES_PER_AXIS} - 0.5d) AS first_sample"
    return scan_lines.join(
        _scan_edges(footprints), F.expr(join_condition), "left"
    ).selectExpr("*", first_sample)


def _scan_edges(footprints: Footprints) -> DataFrame:
    """Index the footprint edges by scan line band, with each edge's window and its polygon's eastern bound."""
    polygons = footprints.with_windows(footprints.polygons).selectExpr(
        "footprint",
        *POLYGON_KEY,
        "window.*",
        "array_max(flatten(paths).x) AS polygon_east",
        "paths",
    )
    edges = polygons.selectExpr("* EXCEPT (paths)", f"inline({ring_edges()})").filter(
        "y1 != y2"
    )
    return materialize_lookup(
        _SCAN_MESH.bands(edges).select(*edges.columns, "cell_y"), "scan-edges"
    )


def _coverage_sql() -> str:
    bit_offset = f"{SAMPLES_PER_AXIS} * (pixel_col % {STRIP_PIXELS})"
    covered_samples = " + ".join(
        f"bit_count(shiftright({line}, {bit_offset}) & {2**SAMPLES_PER_AXIS - 1})"
        for line in _SCAN_LINE_COLUMNS
    )
    return f"int((255 * ({covered_samples}) + {SAMPLES_PER_AXIS**2 // 2}) div {SAMPLES_PER_AXIS**2}) AS coverage"
