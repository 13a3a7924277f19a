"""Tests for forecast selection, timelines and map exports, using inputs small enough to verify by hand."""

import json
import logging
import math
from datetime import datetime
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_set, explode, expr, lit

from isopleth.geometry.footprints import Footprints
from isopleth.jobs.forecast_map import (
    TOLERABLE_ISSUES,
    ForecastMap,
    MapStyle,
    export_forecast_map,
)
from isopleth.jobs.maps import export_grid_maps
from isopleth.operators.cells import normalize
from isopleth.operators.crop import crop
from isopleth.operators.raster import mercator_frames, project_cells
from isopleth.operators.requests import map_request
from isopleth.operators.selection import select_forecast
from isopleth.operators.timelines import index_frames
from isopleth.operators.validation import GridError, get_valid_grids, validate
from isopleth.plans.inputs import read_cells
from isopleth.sources.exports import read_export, write_export
from isopleth.sources.tables import SCHEMAS
from tests.odd_tables import make_box, make_polygon
from tests.support import assert_rows_equal, collect_records, values

CELLS = {
    "us48": list(product((38, 39), (-100, -99))),
    "europe": list(product((48, 49), (4, 5))),
}

# (region, cycle day) -> {valid day: value}. All days are in November 2026.
STAGGERED_FORECASTS = {
    ("us48", 25): {26: 271, 27: 272, 28: 273},
    ("us48", 27): {28: 281, 29: 282, 30: 283},
    ("europe", 25): {26: 291, 29: 292},
    ("europe", 26): {27: 295, 28: 296},
}


@pytest.fixture(scope="module")
def staggered(spark):
    rows = [
        (region, 20261100 + cycle, 1200, 20261100 + day, 1200, *cell, value, "K", 1)
        for (region, cycle), values_by_day in STAGGERED_FORECASTS.items()
        for day, value in values_by_day.items()
        for cell in CELLS[region]
    ]
    columns = "region dataDate dataTime validityDate validityTime latitude longitude value units perturbationNumber"
    return spark.createDataFrame(rows, columns.split())


@pytest.fixture(scope="module")
def small_grid(spark):
    offsets = {
        "2026-11-26T03:00:00-05:00": 10,
        "2026-11-26 00:00:00": 0,
        "2026-11-26 18:00:00Z": 20,
    }
    rows = [
        (t, 40.0 + y, 263.0 + x, y + 3.0 * x + offsets[t])
        for t, y, x in product(offsets, range(3), range(2))
    ]
    return spark.createDataFrame(
        rows, ["valid_time", "latitude", "longitude", "temperature"]
    )


def test_selects_latest_cycle_and_lowest_member_without_region_column(spark):
    runs = [
        (20261125, 1800, 1, 240),
        (20261126, 0, 1, 250),
        (20261126, 1200, 1, 280),
        (20261126, 1200, 2, 310),
    ]
    rows = [
        (*run, 20261127, hhmm, *cell)
        for run, hhmm, cell in product(runs, (30, 1230), [(41, 236), (65, 58)])
    ]
    columns = "datadate datatime perturbationnumber value validitydate validitytime latitude longitude".split()
    selected_df = select_forecast(
        pd.DataFrame(rows, columns=columns), "value", [" CONUS", "europe"]
    )
    times = [datetime(2026, 11, 27, hour, 30) for hour in (0, 12)]
    assert_rows_equal(
        selected_df.select("region", "valid_time", "value", "is_latest"),
        product(CELLS, times, [280], [True]),
    )


def test_exports_map_for_regions_with_different_latest_cycles(
    spark, staggered, shapes, tmp_path
):
    export_dir = export_forecast_map(
        staggered,
        shapes,
        tmp_path,
        "value",
        ["conus", "europe"],
        size=(90, 40),
        strict=True,
    )
    assert export_dir == f"{tmp_path}/us48-europe"

    def read_table(name: str):
        return read_export(spark, export_dir, name)

    expected_values = [
        {271, 291},
        {272, 295},
        {281, 296},
        {282, 292},
        {283},
        {295},
        {282},
    ]
    values_by_frame = (
        read_table("frames").groupBy("frame").agg(collect_set("value")).collect()
    )
    assert {
        frame: set(frame_values) for frame, frame_values in values_by_frame
    } == dict(enumerate(expected_values))
    latest_df = read_table("timelines").where("timeline = 'latest'").orderBy("step")
    assert values(latest_df.select("frame")) == [5, 2, 6, 4]
    assert latest_df.first().long_label == "Fri 27 Nov 2026 · 12Z"
    coverage_df = (
        read_table("coverage")
        .where("timeline = 'latest'")
        .orderBy("footprint", "valid_time")
    )
    assert values(coverage_df.select("no_data")) == [False, False, True, True] + [
        True,
        False,
        False,
        False,
    ]
    assert_rows_equal(read_table("opening"), [(1, datetime(2026, 11, 28, 12), True, 4)])
    assert_rows_equal(read_table("scale"), [(271.0, 296.0, "K")])
    assert_rows_equal(
        read_table("extent").select("south", "north", "west", "east"),
        [(37.5, 49.5, -100.5, 5.5)],
    )
    assert (
        read_table("viewport").count() == 1
        and not read_table("mask").isEmpty()
        and read_table("quarantine").isEmpty()
    )


def test_invalid_rows_are_quarantined_or_raise_in_strict_mode(
    spark, staggered, shapes, tmp_path
):
    single_row_df = staggered.where(
        "value = 271 AND latitude = 38 AND longitude = -100"
    )
    dirty_df = staggered.union(single_row_df).union(
        single_row_df.withColumn("validityDate", lit(20261131))
    )
    with pytest.raises(GridError, match="timestamps"):
        export_forecast_map(dirty_df, shapes, tmp_path, strict=True)
    assert not any(tmp_path.iterdir())
    quarantine_df = read_export(
        spark, export_forecast_map(dirty_df, shapes, tmp_path), "quarantine"
    )
    assert sorted(values(quarantine_df.select("reason"))) == [
        "no valid time",
        "repeated cell",
        "repeated cell",
    ]


@pytest.fixture(scope="module")
def island(spark) -> Footprints:
    """Return a land footprint covering only the western column of ``make_coastal_grid`` cells."""
    row = (1, "land", *[None] * 5, json.dumps(make_polygon(make_box(-5, -5, 0.5, 5))))
    return Footprints(
        spark.createDataFrame([row], SCHEMAS["boundary_shapes"]), ["land"]
    )


def make_coastal_grid(
    readings=(-1, 9, 3, -20),
    latitudes=(-0.5, 0.5),
    longitudes=(0, 1),
    units=("°C",) * 4,
) -> pd.DataFrame:
    cells = zip(product(latitudes, longitudes), readings, units)
    rows = [("2026-03-01", *cell, value, unit) for cell, value, unit in cells]
    return pd.DataFrame(
        rows, columns=["valid_time", "latitude", "longitude", "value", "units"]
    )


@pytest.fixture(scope="module")
def coast(spark, island) -> ForecastMap:
    return ForecastMap(make_coastal_grid(), island)


@pytest.mark.parametrize(
    ("style", "scale"),
    [
        (MapStyle(), (-1, 3)),
        (MapStyle(symmetric=True), (-3, 3)),
        (MapStyle(symmetric=True, vmax=10), (-1, 10)),
        (MapStyle(vmin=3), (3, 3.03)),
        (MapStyle(clip=False), (-20, 9)),
        (MapStyle(vmin=4), (None, None)),
        (MapStyle(vmax=math.inf), (None, None)),
    ],
)
def test_color_scale_respects_style(coast, style, scale):
    assert coast.scale(style)[:2] == scale
    assert coast.findings(style) == (["bad_scale"] if None in scale else [])


def test_color_scale_is_padded_for_constant_field(spark, island, tmp_path):
    export_dir = export_forecast_map(make_coastal_grid([200] * 4), island, tmp_path)
    assert export_dir.endswith("/weather") and tuple(
        read_export(spark, export_dir, "scale").first()
    ) == (198, 202, "°C")


def test_opening_frame_applies_palette_and_optional_clipping(spark, coast, tmp_path):
    def export_colors(**style) -> set[tuple]:
        export_dir = coast.export(
            tmp_path, MapStyle(["#000001", "#02000080"], **style), size=(22, 22)
        )
        return set(
            map(
                tuple,
                read_export(spark, export_dir, "opening_frame")
                .select("value", "rgba")
                .collect(),
            )
        )

    low_rgba, high_rgba = 0xFF010000, 0x80000002
    assert export_colors() == {(-1, low_rgba), (3, high_rgba), (9, 0), (-20, 0)}
    assert export_colors(clip=False) == {
        (-1, high_rgba),
        (3, high_rgba),
        (9, high_rgba),
        (-20, low_rgba),
    }
    for options in ({"style": MapStyle(["#000000"])}, {"size": (0, 10)}):
        with pytest.raises(ValueError, match="two or more"):
            coast.export(tmp_path, **options)


@pytest.mark.parametrize(
    ("finding", "cells", "tolerate"),
    [
        ("mixed_units", make_coastal_grid(units="KKKC"), ()),
        ("empty", make_coastal_grid(latitudes=(88, 89)), TOLERABLE_ISSUES),
        ("irregular", make_coastal_grid(longitudes=(0, 1, 2.7)), TOLERABLE_ISSUES),
        ("antimeridian", make_coastal_grid(longitudes=(0, 180)), ()),
        ("polar", make_coastal_grid(latitudes=(0, 80)), ()),
        ("no_land", make_coastal_grid(longitudes=(1, 2)), ()),
        ("too_large", make_coastal_grid(longitudes=(0, 2**-31, 1)), TOLERABLE_ISSUES),
    ],
)
def test_rejected_map_reports_rule_and_preserves_previous_export(
    spark, island, tmp_path, finding, cells, tolerate
):
    write_export(tmp_path / "weather", {"scale": spark.range(1)})
    with pytest.raises(GridError) as exc_info:
        export_forecast_map(cells, island, tmp_path, tolerate=tolerate)
    assert exc_info.value.rule == finding and values(
        read_export(spark, tmp_path / "weather", "scale")
    ) == [0]


def test_reports_mixed_units_and_empty_selection(staggered, caplog):
    mixed_units_df = staggered.withColumn(
        "units", expr("if(region = 'us48', 'K', 'kelvin')")
    )
    with caplog.at_level(logging.WARNING):
        assert set(values(select_forecast(mixed_units_df).select("units"))) == {None}
    assert "mixed units" in caplog.text
    assert set(
        values(
            select_forecast(mixed_units_df, regions="euro", strict=True).select("units")
        )
    ) == {"kelvin"}
    with pytest.raises(ValueError, match="empty"):
        select_forecast(
            staggered.where("region = 'us48'"), regions="europe", strict=True
        )
    with pytest.raises(ValueError, match="us48"):
        select_forecast(staggered, regions="atlantis")


def test_detects_preselected_input_by_column_names(small_grid):
    renamed_df = small_grid.toDF("timestamp", "lat", "lon", "temperature_f").withColumn(
        "validitydate", lit(0)
    )
    selected_df = select_forecast(renamed_df, "temperature_f", "us48")
    assert_rows_equal(selected_df.groupBy("units").count(), [("°F", 18)])
    custom_names_df = small_grid.toDF("at", "y.degrees", "x", "t")
    assert (
        normalize(custom_names_df, "t", time="at", latitude="y.degrees", longitude="x")
        .dropna()
        .count()
        == 18
    )


def test_crop_keeps_all_rows_without_regions_and_strict_mode_rejects_empty_result(
    small_grid,
):
    assert crop(small_grid, []).count() == 18
    with pytest.raises(ValueError, match="No row"):
        crop(small_grid, "europe", strict=True)


def test_rejects_missing_and_duplicate_columns(small_grid):
    for name in small_grid.columns:
        with pytest.raises(ValueError, match="Missing columns"):
            normalize(small_grid.drop(name), "temperature")
        with pytest.raises(ValueError, match="Repeated columns"):
            normalize(small_grid.select("*", name), "temperature")


@pytest.mark.parametrize(
    ("column", "change", "rule"),
    [
        ("valid_time", "'tomorrow'", "bad_time"),
        ("latitude", "90", "bad_latitude"),
        ("longitude", "longitude + 360", "bad_longitude"),
        ("longitude", "if(longitude = 264, -97, longitude)", "duplicate"),
        ("latitude", "if(latitude = 41, 40.7d, latitude)", "irregular"),
        ("longitude", "longitude - 84", "antimeridian"),
        ("latitude", "latitude + 43", "mercator_limit"),
        ("temperature", "'warm'", "bad_number"),
        ("temperature", "double('nan')", "no_values"),
        ("temperature", "temperature * 1e39", "overflow"),
    ],
)
def test_strict_validation_reports_first_failed_rule(small_grid, column, change, rule):
    with pytest.raises(GridError) as exc_info:
        validate(
            normalize(small_grid.withColumn(column, expr(change)), "temperature"),
            strict=True,
        )
    assert exc_info.value.rule == rule


def test_strict_validation_rejects_empty_and_oversized_input(small_grid):
    cells_df = normalize(small_grid, "temperature")
    with pytest.raises(GridError, match="empty"):
        validate(cells_df.limit(0), strict=True)
    with pytest.raises(GridError, match="size limit"):
        validate(cells_df, strict=True, budget_mib=0.00001)


def test_projection_orders_rows_south_to_north_and_preserves_gaps(small_grid):
    cells_df = normalize(small_grid.where("temperature != 3"), "temperature")
    first_frame_df = (
        mercator_frames(cells_df, get_valid_grids(cells_df))
        .where("frame = 0")
        .orderBy("pixel_row", "pixel_col")
    )
    assert values(first_frame_df.select("value")) == [0, None, 1, 4, 1, 4, 2, 5]


def test_sparse_and_dense_projections_match(spark, odd_dir):
    cells_df = read_cells(spark, odd_dir)
    grids_df = get_valid_grids(cells_df)
    dense_df = mercator_frames(cells_df, grids_df).drop("source_row").dropna()
    sparse_df = project_cells(cells_df, grids_df).join(
        index_frames(cells_df), ["grid_id", "valid_time"]
    )
    assert_rows_equal(sparse_df.select(dense_df.columns), collect_records(dense_df))


def test_grid_export_includes_only_valid_requests_and_overwrites_previous_export(
    spark, small_grid, shapes, tmp_path
):
    def read_grid_ids(name: str) -> set[int]:
        return set(values(read_export(spark, tmp_path, name).select("grid_id")))

    offshore_df = small_grid.withColumns(
        {"grid_id": explode(lit([1, 2])), "longitude": col("longitude") + 60}
    )
    cells_df = normalize(offshore_df, "temperature")
    unmasked_request_df = map_request(
        spark, grid_id=2, size=(30, 30), clip=False, palette="anomaly"
    )
    result_df = export_grid_maps(
        map_request(spark, grid_id=1).union(unmasked_request_df),
        cells_df,
        shapes,
        tmp_path,
    )
    assert_rows_equal(
        result_df, [(1, "outside", *[None] * 5), (2, "ok", 3, 4, 2, -25.0, 25.0)]
    )
    assert [
        read_grid_ids(name)
        for name in ("maps", "times", "frames", "mask", "opening", "failures")
    ] == [{2}] * 5 + [{1}]

    (size,) = (
        read_export(spark, tmp_path, "maps")
        .select("display_rows", "display_cols")
        .collect()
    )
    assert values(read_export(spark, tmp_path, "mask").select("coverage")) == [
        255
    ] * math.prod(size)
    corner_df = read_export(spark, tmp_path, "opening").where(
        "pixel_row = 0 AND pixel_col = 0"
    )
    assert values(corner_df.select("rgba")) == [0xFF808080]

    export_grid_maps(
        map_request(spark, grid_id=1, size=(30, 30), vmin=0, vmax=1),
        cells_df,
        shapes,
        tmp_path,
    )
    assert [read_grid_ids(name) for name in ("frames", "mask", "failures")] == [
        {1},
        set(),
        set(),
    ]
