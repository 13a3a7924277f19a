"""Data quality rules that a grid must pass before it is mapped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count, expr, lit, when

from isopleth.functions.readings import is_finite
from isopleth.operators.cells import CELL_KEY, HAS_VALID_COORDINATES
from isopleth.operators.lattice import AXIS_KEY, grid_geometry, raster_mib
from isopleth.scratch import materialize
from isopleth.session import repartition_for_parallelism, estimate_partition_count

DEFAULT_BUDGET_MIB = 64.0

# Rule name -> (failure condition, error message), in evaluation order.
RULES = {
    "bad_time": ("bad_times > 0", "has missing or invalid timestamps"),
    "bad_latitude": ("bad_latitudes > 0", "has latitudes that Web Mercator can't show"),
    "bad_longitude": ("bad_longitudes > 0", "has longitudes outside [-180, 360)"),
    "duplicate": (
        "repeated_cells > 0",
        "has duplicate cells; select one cycle and member first",
    ),
    "irregular": ("projectable IS NULL", "is not regularly spaced on both axes"),
    "antimeridian": (
        "west < -180 OR east > 180",
        "crosses the antimeridian; crop or split it",
    ),
    "mercator_limit": (
        "NOT projectable",
        "has cell edges beyond the Web Mercator limit",
    ),
    "too_large": ("within_budget IS NOT TRUE", "needs a raster above the size limit"),
    "bad_number": ("junk_readings > 0", "has readings that are not numbers"),
    "no_values": ("finite_readings + overflows = 0", "has no finite values"),
    "overflow": ("overflows > 0", "has values beyond single precision"),
}

_COUNT_CONDITIONS = {
    "row_count": "true",
    "bad_times": "valid_time IS NULL",
    "bad_latitudes": "NOT latitude_ok",
    "bad_longitudes": "NOT longitude_ok",
    "junk_readings": "value_state = 'junk'",
    "finite_readings": "value_state = 'finite'",
    "overflows": "value_state = 'overflow'",
}


class GridError(ValueError):
    """Raised when a grid fails validation. ``rule`` is the failed rule's key in ``RULES``, or ``empty``."""

    def __init__(self, rule: str, message: str):
        super().__init__(message)
        self.rule = rule


def profile_grids(
    cells: DataFrame, budget_mib: float = DEFAULT_BUDGET_MIB
) -> DataFrame:
    """Return one row per grid with its counts, ``frames``, ``grid_geometry`` and first failed rule as ``status``.

    The cells are counted and their columns are scanned only once, so they need not be materialized. Only the duplicate
    check shuffles a row per cell, with the partition count based on the row count. Duplicates are too rare for partial
    aggregation to help.
    """
    cell_counts = (
        repartition_for_parallelism(
            cells, *CELL_KEY, at_least=estimate_partition_count(cells.count())
        )
        .groupBy(*CELL_KEY)
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ),
            expr(f"bool_or({HAS_VALID_COORDINATES}) AS on_map"),
        )
    )
    has_valid_key = (
        col("valid_time").isNotNull() & is_finite("latitude") & is_finite("longitude")
    )
    duplicate_flag = when(has_valid_key & (col("row_count") > 1), 1).otherwise(0)
    grids = _summarise_grids(
        cell_counts.withColumn("repeated_cells", duplicate_flag),
        [*_COUNT_CONDITIONS, "repeated_cells"],
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{rule}'" for rule, (condition, _) in RULES.items()
    )
    profile = grids.withColumn("within_budget", raster_mib() <= budget_mib)
    return profile.withColumn("status", expr(f"CASE {when_clauses} ELSE 'ok' END"))


def validate(
    cells: DataFrame, *, strict: bool = False, budget_mib: float = DEFAULT_BUDGET_MIB
) -> DataFrame:
    """Run ``profile_grids``. If ``strict``, raise a ``GridError`` for empty input or the first failed rule."""
    profile = profile_grids(cells, budget_mib)
    if not strict:
        return profile
    profile = materialize(profile, "profile")
    rule_order = array_position(lit([*RULES, "ok"]), col("status"))
    worst_grid = (
        profile.orderBy(rule_order, "grid_id").select("grid_id", "status").first()
    )
    if worst_grid is None:
        raise GridError("empty", "The input is empty.")
    if worst_grid.status != "ok":
        raise GridError(
            worst_grid.status,
            f"Grid {worst_grid.grid_id} {RULES[worst_grid.status][1]}.",
        )
    return profile


def get_valid_grids(
    cells: DataFrame, budget_mib: float = DEFAULT_BUDGET_MIB
) -> DataFrame:
    """Return the materialized profile of the grids that pass every rule."""
    return materialize(profile_grids(cells, budget_mib), "profile").filter(
        "status = 'ok'"
    )


def raster_sizes(cells: DataFrame, budget_mib: float = DEFAULT_BUDGET_MIB) -> DataFrame:
    """Return each projectable grid's frame count, lattice shape, raster rows and memory size, ignoring other rules."""
    grids = _summarise_grids(
        cells.withColumn("on_map", expr(HAS_VALID_COORDINATES))
    ).filter("projectable")
    shape_cols = ["frames", "lattice_rows", "lattice_cols", "raster_rows"]
    sizes = grids.select("grid_id", *shape_cols, raster_mib().alias("size_mib"))
    return sizes.withColumn(
        "within_budget", coalesce(col("size_mib") <= budget_mib, lit(False))
    )


def _summarise_grids(cells: DataFrame, count_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each grid's ``count_cols`` totals, ``frames`` count, and the geometry of its ``on_map`` cells.

    A single pass aggregates the cells into marginal totals: one row for each time, latitude and longitude of a grid.
    Everything else is derived from that small materialized table.
    """
    sums = [F.sum(name).alias(name) for name in count_cols]
    stack_sql = "stack(3, 'time', valid_time, NULL, 'latitude', NULL, latitude, 'longitude', NULL, longitude)"
    unpivoted = cells.selectExpr(
        "grid_id",
        "on_map",
        *count_cols,
        f"{stack_sql} AS (axis, valid_time, coordinate)",
    )
    by_axis_value = unpivoted.filter("axis = 'time' OR on_map").groupBy(
        *AXIS_KEY, "valid_time", "coordinate"
    )
    marginals = materialize(
        by_axis_value.agg(count("*").alias("cells"), *sums), "margins", measured=False
    )

    totals = (
        marginals.filter("axis = 'time'")
        .groupBy("grid_id")
        .agg(*sums, count("valid_time").alias("frames"))
    )
    return totals.join(
        grid_geometry(
            marginals.filter("axis != 'time'").select(*AXIS_KEY, "coordinate")
        ),
        "grid_id",
        "left",
    )
