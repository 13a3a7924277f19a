"""Expand grids to dense lattices and resample them to Mercator rasters by nearest neighbour.

A raster has far more pixels than its grid has cells, so pixels are never shuffled. Instead, cells are joined to
*strips*, short segments of a raster row, and each strip is exploded into pixels only after the join. Strips are
hash-partitioned, so a large grid is distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
)

from isopleth.functions.coordinates import mercator_y_to_latitude, mercator_y
from isopleth.joins import join_lookup
from isopleth.operators.lattice import with_lattice_indices
from isopleth.operators.timelines import index_frames
from isopleth.session import repartition_for_parallelism, estimate_partition_count

STRIP_PIXELS = 16
STRIP_KEY = ["grid_id", "valid_time", "lattice_row", "strip"]


def indices(count: str, alias: str) -> str:
    """Build SQL that explodes a row into ``count`` rows, with a zero-based index column named ``alias``."""
    return f"explode(sequence(0, int({count}) - 1)) AS {alias}"


def explode_strips_sql(pixel_cols: str) -> str:
    """Build SQL that explodes a raster row into one row per ``strip``."""
    return indices(f"({pixel_cols} + {STRIP_PIXELS - 1}) div {STRIP_PIXELS}", "strip")


def explode_pixels_sql(pixel_cols: str) -> str:
    """Build SQL that explodes a strip into one row per ``pixel_col``."""
    start = f"strip * {STRIP_PIXELS}"
    return f"explode(sequence({start}, int(least({start} + {STRIP_PIXELS}, {pixel_cols})) - 1)) AS pixel_col"


def nearest_index_sql(pixel_index: str, target_size: str, source_size: str) -> str:
    """Build SQL for the source index at a pixel's centre when resampling from ``source_size`` to ``target_size``."""
    return f"int((2L * {pixel_index} + 1) * {source_size} div (2L * {target_size}))"


def source_row(raster_row: str) -> Column:
    """Return the lattice row nearest in degrees to a raster row's centre. Ties resolve to the southern row."""
    centre = mercator_y_to_latitude(
        expr(f"y_south + ({raster_row} + 0.5d) * (y_north - y_south) / raster_rows")
    )
    nearest_row = ceil((centre - col("first_latitude")) / col("latitude_step") - 0.5)
    return greatest(lit(0), least(nearest_row, col("lattice_rows") - 1)).cast("int")


def estimate_strip_tasks(
    grids: DataFrame, pixel_rows: str, pixel_cols: str, num_frames: str = "1"
) -> int:
    """Estimate the task count for ``fill_strips`` from the strips and cells in ``num_frames`` rasters per grid."""
    num_strips = f"double({pixel_rows}) * ceil({pixel_cols} / {STRIP_PIXELS})"
    return estimate_partition_count(
        grids.agg(
            expr(
                f"sum({num_frames} * ({num_strips} + double(lattice_rows) * lattice_cols))"
            )
        ).first()[0]
    )


def fill_strips(
    strips: DataFrame,
    indexed_cells: DataFrame,
    value_cols: Sequence[str] = ("value",),
    tasks: int = 1,
) -> DataFrame:
    """Explode strips into pixels with ``pixel_col``, ``lattice_col`` and the source cell's ``value_cols``.

    ``strips`` must have the ``STRIP_KEY`` columns, and ``indexed_cells`` comes from ``with_lattice_indices``. Both also
    need ``lattice_cols`` and ``pixel_cols``, the output width, which may exceed the lattice width. The join runs in
    at least ``tasks`` tasks.
    """

    def first_pixel_sql(lattice_col: str) -> str:
        return f"(2L * ({lattice_col}) * pixel_cols + lattice_cols - 1) div (2L * lattice_cols)"

    first_pixel = first_pixel_sql("lattice_col")
    last_pixel = f"{first_pixel_sql('lattice_col + 1')} - 1"
    overlapping_strips = f"explode(sequence(int(({first_pixel}) div {STRIP_PIXELS}), int(({last_pixel}) div {STRIP_PIXELS}))) AS strip"
    cells = repartition_for_parallelism(
        indexed_cells.selectExpr(
            *STRIP_KEY[:-1], overlapping_strips, "lattice_col", *value_cols
        ),
        *STRIP_KEY,
        at_least=tasks,
    )
    cells_by_strip = cells.groupBy(*STRIP_KEY).agg(
        map_from_entries(
            collect_list(struct("lattice_col", struct(*value_cols)))
        ).alias("cells")
    )
    return (
        repartition_for_parallelism(strips, *STRIP_KEY, at_least=tasks)
        .join(cells_by_strip.hint("merge"), STRIP_KEY, "left")
        .selectExpr("*", explode_pixels_sql("pixel_cols"))
        .selectExpr(
            "*",
            f"{nearest_index_sql('pixel_col', 'pixel_cols', 'lattice_cols')} AS lattice_col",
        )
        .selectExpr("* EXCEPT (cells)", "try_element_at(cells, lattice_col) AS cell")
        .selectExpr("* EXCEPT (cell)", "cell.*")
    )


def dense_lattice(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Return one row per frame and lattice position of the materialized ``grids``, with nulls for missing values."""
    rows = _grid_frames(cells, grids).selectExpr(
        "*", indices("lattice_rows", "lattice_row")
    )
    return _fill_raster_rows(rows, cells, grids).select(
        "grid_id", "frame", "lattice_row", "lattice_col", "valid_time", "value"
    )


def mercator_frames(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Return one row per frame and raster pixel of the materialized ``grids``, with its source cell's value."""
    rows = _grid_frames(cells, grids).selectExpr(
        "*", indices("raster_rows", "pixel_row")
    )
    pixels = _fill_raster_rows(
        rows.withColumn("lattice_row", source_row("pixel_row")), cells, grids
    )
    return pixels.selectExpr(
        "grid_id",
        "frame",
        "pixel_row",
        "pixel_col",
        "lattice_row AS source_row",
        "value",
    )


def project_cells(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Explode each non-null cell into the raster pixels that sample it, adding ``pixel_row`` and ``pixel_col``.

    This is the sparse form of ``mercator_frames``. It needs no shuffle, and gaps between tiles add no overhead.
    """

    def pixel_row_at(offset: float) -> Column:
        edge_y = mercator_y(
            expr(f"first_latitude + (lattice_row + {offset}d) * latitude_step")
        )
        return floor(
            (edge_y - col("y_south")) * expr("raster_rows / (y_north - y_south)")
        )

    candidate_rows = sequence(
        greatest(pixel_row_at(-0.5), lit(0)),
        least(pixel_row_at(0.5), col("raster_rows") - 1),
    )
    indexed_cells = with_lattice_indices(cells.filter("value IS NOT NULL"), grids)
    candidate_pixels = indexed_cells.withColumn("pixel_row", explode(candidate_rows))
    pixels = candidate_pixels.filter(source_row("pixel_row") == col("lattice_row"))
    return pixels.selectExpr(
        *cells.columns, "int(pixel_row) AS pixel_row", "lattice_col AS pixel_col"
    )


def _grid_frames(cells: DataFrame, grids: DataFrame) -> DataFrame:
    return join_lookup(
        repartition_for_parallelism(index_frames(cells), "grid_id", "frame"),
        grids,
        "grid_id",
    )


def _fill_raster_rows(rows: DataFrame, cells: DataFrame, grids: DataFrame) -> DataFrame:
    strips = rows.selectExpr(
        "*", "lattice_cols AS pixel_cols", explode_strips_sql("lattice_cols")
    )
    indexed_cells = with_lattice_indices(cells, grids).withColumn(
        "pixel_cols", col("lattice_cols")
    )
    return fill_strips(
        strips,
        indexed_cells,
        tasks=estimate_strip_tasks(grids, "raster_rows", "lattice_cols", "frames"),
    )
