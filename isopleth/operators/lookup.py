"""Look up map values at given points, and convert readings to each temperature unit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from isopleth.functions.coordinates import (
    mercator_y_to_latitude,
    mercator_x_to_longitude,
)
from isopleth.functions.readings import parse_reading
from isopleth.functions.units import (
    CELSIUS,
    FAHRENHEIT,
    KELVIN,
    convert,
    temperature_unit,
)
from isopleth.geometry.footprints import Footprints
from isopleth.joins import join_lookup
from isopleth.operators.cells import grid_units
from isopleth.operators.lattice import with_lattice_indices
from isopleth.operators.requests import IS_VISIBLE, is_anomaly, resolve_requests
from isopleth.operators.validation import profile_grids
from isopleth.scratch import materialize
from isopleth.session import run_concurrently

NO_DATA = "No data"

_LATTICE_CELL_KEY = ["grid_id", "valid_time", "lattice_row", "lattice_col"]


def with_temperature_units(
    df: DataFrame, requests: DataFrame, reading_col: str = "reading"
) -> DataFrame:
    """Keep rows with a finite reading and add ``is_difference``, ``fahrenheit``, ``celsius`` and ``kelvin``.

    The converted columns are null unless the grid has exactly one unit and it is a temperature unit.
    """
    units = grid_units(df, requests).join(
        requests.select("grid_id", "palette"), "grid_id", "left"
    )
    grids = units.select(
        "grid_id",
        temperature_unit("unit").alias("source"),
        is_anomaly().alias("is_difference"),
    )
    valid_readings = df.withColumn("number", parse_reading(reading_col)).filter(
        "number IS NOT NULL"
    )
    converted_cols = {
        name: convert("number", col("source"), lit(target_unit), col("is_difference"))
        for name, target_unit in (
            ("fahrenheit", FAHRENHEIT),
            ("celsius", CELSIUS),
            ("kelvin", KELVIN),
        )
    }
    readings_with_units = join_lookup(
        valid_readings, materialize(grids, "units"), "grid_id"
    )
    return readings_with_units.withColumns(converted_cols).drop("number", "source")


def look_up_points(
    probes: DataFrame,
    cells: DataFrame,
    units: DataFrame,
    requests: DataFrame,
    footprints: Footprints,
) -> DataFrame:
    """Return the map value for each probe, which specifies a grid, a position ``x``, ``y`` and a time ``valid_at``.

    ``units`` is the output of ``grid_units``. Values are converted to ``wanted_unit`` when both units are temperatures.
    A probe on a masked, missing or unknown cell gets a null reading and the label ``No data``.
    """
    maps, _ = run_concurrently(
        probes.sparkSession,
        lambda: _materialize_maps(cells, units, requests),
        footprints.build_index,
    )
    probe_points = probes.withColumns(
        {
            "latitude": mercator_y_to_latitude("y"),
            "longitude": mercator_x_to_longitude("x"),
        }
    )
    cell_values = with_lattice_indices(cells, maps).selectExpr(
        *_LATTICE_CELL_KEY, "double(value) AS value", "unit", "source", "anomaly"
    )
    matches = (
        _locate_probe_cells(probe_points, maps, footprints)
        .join(cell_values, _LATTICE_CELL_KEY)
        .drop(*_LATTICE_CELL_KEY)
    )

    probe_values = probe_points.join(matches, "probe_id", "left").withColumn(
        "target", temperature_unit("wanted_unit")
    )
    converted = probe_values.withColumn(
        "converted", convert("value", col("source"), col("target"), col("anomaly"))
    )
    readings = converted.selectExpr(
        "probe_id",
        "latitude",
        "longitude",
        "coalesce(converted, value) AS reading",
        "CASE WHEN converted IS NOT NULL THEN target WHEN value IS NOT NULL THEN coalesce(unit, '') END AS unit",
    )
    label_sql = "concat_ws(' ', format_string('%.1f', reading), nullif(unit, ''))"
    return readings.selectExpr(
        "*", f"if(reading IS NULL, '{NO_DATA}', {label_sql}) AS label"
    )


def _materialize_maps(
    cells: DataFrame, units: DataFrame, requests: DataFrame
) -> DataFrame:
    known_requests = resolve_requests(requests).filter("known")
    map_options = known_requests.select(
        "grid_id", "footprints", "masked", is_anomaly().alias("anomaly")
    )
    maps = (
        profile_grids(cells)
        .filter("status = 'ok'")
        .join(map_options, "grid_id")
        .join(units, "grid_id")
    )
    return materialize(maps.withColumn("source", temperature_unit("unit")), "maps")


def _locate_probe_cells(
    probe_points: DataFrame, maps: DataFrame, footprints: Footprints
) -> DataFrame:
    """Find the lattice cell containing each unmasked probe. Cells include their south and west edges."""
    in_bounds = "latitude >= south AND latitude < north AND longitude >= west AND longitude < east"
    visible_probes = footprints.locate(
        join_lookup(probe_points, maps, "grid_id").filter(in_bounds)
    ).filter(IS_VISIBLE)
    return visible_probes.selectExpr(
        "probe_id",
        "grid_id",
        "valid_at AS valid_time",
        "try_cast(floor((latitude - south) / latitude_step) AS int) AS lattice_row",
        "try_cast(floor((longitude - west) / longitude_step) AS int) AS lattice_col",
    )
