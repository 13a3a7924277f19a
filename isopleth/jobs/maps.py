"""Export the Parquet tables that a viewer needs to render maps for a batch of preselected grids."""

from pyspark.sql import DataFrame

from isopleth.functions.times import long_label, short_label
from isopleth.geometry.footprints import Footprints
from isopleth.joins import join_lookup
from isopleth.operators.cells import CELL_KEY
from isopleth.operators.display import coverage_strips, render_pixels, pixel_coverage
from isopleth.operators.raster import project_cells
from isopleth.operators.requests import plan_maps
from isopleth.operators.timelines import index_frames
from isopleth.operators.validation import DEFAULT_BUDGET_MIB
from isopleth.regions import BoundingBox
from isopleth.scratch import materialize
from isopleth.session import run_concurrently
from isopleth.sources.exports import write_export

EXTENT_COLUMNS = [
    *BoundingBox._fields,
    "y_south",
    "y_north",
    "x_west",
    "x_east",
    "raster_rows",
    "lattice_cols AS raster_cols",
]
VIEWPORT_COLUMNS = ["x_min", "x_max", "y_min", "y_max", "display_rows", "display_cols"]
PIXEL_COLUMNS = ["frame", "valid_time", "pixel_row", "pixel_col", "value"]
_FRAME_KEY = ["grid_id", "valid_time"]
_SCALE_COLUMNS = ["low", "high", "symmetric"]
_SUMMARY_EXPRS = {
    "frames": "int(frames)",
    "raster_rows": "int(raster_rows)",
    "raster_cols": "int(lattice_cols)",
    "low": "low",
    "high": "high",
}


def export_grid_maps(
    requests: DataFrame,
    cells: DataFrame,
    shapes: DataFrame,
    output_dir: str,
    budget_mib: float = DEFAULT_BUDGET_MIB,
) -> DataFrame:
    """Export a map for every valid request, and return one row per request with its ``status``.

    ``maps``      extent, viewport and scale of each map
    ``times``     frames and their labels
    ``frames``    projected pixels that have a value
    ``mask``      display pixels that overlap the footprints, with their coverage
    ``opening``   non-blank display pixels of the first frame, with their colour
    ``failures``  rejected requests, with the reason; nothing else is exported for them

    ``cells`` is read several times, so it should come from ``materialize_cells``.
    """
    footprints = Footprints(shapes)
    map_plans = plan_maps(requests, cells, footprints, budget_mib)
    maps = map_plans.filter("status = 'ok'")
    map_cells = join_lookup(
        cells.select(*CELL_KEY, "value"), maps.select("grid_id"), "grid_id", "left_semi"
    )
    frame_index, strips = run_concurrently(
        requests.sparkSession,
        lambda: materialize(index_frames(map_cells), "frames"),
        lambda: materialize(coverage_strips(maps, footprints), "coverage"),
    )
    first_frames = frame_index.filter("frame = 0")
    first_frame_pixels = render_pixels(
        join_lookup(map_cells, first_frames, _FRAME_KEY, "left_semi"),
        first_frames,
        maps,
        strips,
    )
    write_export(
        output_dir,
        {
            "maps": maps.selectExpr(
                "grid_id",
                "output_name",
                "frames",
                *EXTENT_COLUMNS,
                *VIEWPORT_COLUMNS,
                *_SCALE_COLUMNS,
            ),
            "times": with_time_labels(frame_index),
            "frames": join_lookup(
                project_cells(map_cells, maps), frame_index, _FRAME_KEY
            ).select("grid_id", *PIXEL_COLUMNS),
            "mask": pixel_coverage(strips).filter("coverage > 0"),
            "opening": first_frame_pixels.filter("rgba != 0").select(
                "grid_id", "pixel_row", "pixel_col", "rgba"
            ),
            "failures": map_plans.filter("status != 'ok'").selectExpr(
                "grid_id", "status AS reason", "grid_status"
            ),
        },
    )
    summary_exprs = (
        f"if(status = 'ok', {expr}, NULL) AS {name}"
        for name, expr in _SUMMARY_EXPRS.items()
    )
    return map_plans.selectExpr("grid_id", "status", *summary_exprs)


def with_time_labels(df: DataFrame) -> DataFrame:
    """Add the ``long_label`` and ``short_label`` of each ``valid_time``."""
    return df.withColumns(
        {
            "long_label": long_label("valid_time"),
            "short_label": short_label("valid_time"),
        }
    )
