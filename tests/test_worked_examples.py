"""Tests that compare query output on small synthetic datasets with hand-calculated results."""

import math
from datetime import UTC, date, datetime

import pytest

from isopleth.datasets import FORECAST_COLUMNS
from isopleth.plans.registry import all_queries
from tests.grib_files import hourly_key, encode_message
from tests.odd_tables import write_table
from tests.support import assert_rows_equal

DEFAULT_FIELDS = {
    "datadate": 20260301,
    "validitydate": 20260304,
    "latitude": 40.0,
    "longitude": 260.0,
    "units": "K",
}
CELL_KEY = (datetime(2026, 3, 4), 40.0, -100.0)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, **tables: list[tuple]):
        for table_name, rows in tables.items():
            write_table(tmp_path, table_name, rows)
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def make_forecast_row(value: float, member: int | None = 1, **overrides) -> tuple:
    record = (
        DEFAULT_FIELDS
        | {"region": "us48", "value": value, "perturbationnumber": member}
        | overrides
    )
    return tuple(record.get(column) for column in FORECAST_COLUMNS)


def test_ensemble_spread_counts_each_member_once(run):
    valid_rows = [
        make_forecast_row(279),
        make_forecast_row(281, longitude=-100.0, datatime=0),
        make_forecast_row(8.85, 2, units=" °C"),
        make_forecast_row(284, None),
    ]
    invalid_rows = [
        make_forecast_row(math.nan, 3),
        make_forecast_row(0, 4, units="mm"),
        make_forecast_row(0, 5, datadate=None),
        make_forecast_row(0, 6, validitytime=60),
    ]
    result_df = run(
        "ensemble_spread",
        hourly_forecasts=[
            *valid_rows,
            *invalid_rows,
            make_forecast_row(32, datatime=1200, units="F"),
        ],
    )
    assert_rows_equal(
        result_df,
        [
            (20260301, 0, *CELL_KEY, 3, 282.0, 2.0),
            (20260301, 1200, *CELL_KEY, 1, 273.15, None),
        ],
    )


def test_run_to_run_change_compares_lowest_members_of_latest_two_cycles(run):
    latest_rows = [
        make_forecast_row(284, 2, datadate=20260302),
        make_forecast_row(286, 2, datadate=20260302),
        make_forecast_row(0, None, datadate=20260302),
    ]
    previous_rows = [
        make_forecast_row(280, datatime=1200),
        make_forecast_row(0, 2, datatime=1200),
        make_forecast_row(0, datatime=1200, latitude=41.0),
    ]
    ignored_rows = [
        make_forecast_row(0),
        make_forecast_row(0, region="europe"),
        make_forecast_row(0, datadate=20260303, region="US48"),
    ]
    result_df = run(
        "run_to_run_change", hourly_forecasts=latest_rows + previous_rows + ignored_rows
    )
    assert_rows_equal(
        result_df, [("us48", *CELL_KEY, 202603020000, 202603011200, 5.0, 9.0)]
    )


def test_lead_time_regression_uses_chronological_train_test_split(run):
    examples = [
        ("us48", 13, 1, 3),
        ("us48", 14, 2, 5),
        ("us48", 15, 3, 7),
        ("us48", 16, 4, 12),
        ("europe", 15, 1, 1),
    ]
    rows = [
        make_forecast_row(
            value, region=region, validitydate=20260300 + day, steprange=step
        )
        for region, day, *step_values in examples
        for step, value in zip(("72", "24"), step_values)
    ]
    result_df = run(
        "lead_time_regression",
        hourly_forecasts=[*rows, make_forecast_row(99, steprange="72")],
    )
    assert_rows_equal(
        result_df,
        [("us48", 3, 1, 1.0, 2.0, 3.0, 8.0), ("europe", 1, 0, None, None, None, None)],
    )


def test_lake_gap_report_covers_days_between_runs(run):
    now = datetime(2026, 3, 9, tzinfo=UTC)
    valid_message = encode_message()
    keys = [
        hourly_key(day, cycle, kind)
        for day in (20260228, 20260302)
        for cycle in (0, 12)
        for kind in ("pf", "cf")
    ]
    intact_key, broken_key, deleted_key, absent_key = (
        hourly_key(20260301, cycle, kind) for cycle in (0, 12) for kind in ("pf", "cf")
    )
    write_log = [
        *((key, valid_message) for key in (*keys, intact_key, broken_key, deleted_key)),
        (broken_key, valid_message[:-1]),
        (deleted_key, None),
    ]
    result_df = run(
        "lake_gap_report",
        ingest_runs=[
            (run_id, "hourly", "wx", None, day, now)
            for run_id, day in enumerate(["20260228", "20260302", "2026031"])
        ],
        lake_writes=[
            (write_id, "wx", key, now, content)
            for write_id, (key, content) in enumerate(write_log)
        ],
        staged_files=[
            (f"wx/{broken_key}", now, valid_message),
            (f"wx/{deleted_key}", now, valid_message[:-1]),
            (f"xy/{absent_key}", now, valid_message),
        ],
    )
    expected_gaps = [
        (broken_key, "broken", "reuse"),
        (deleted_key, "deleted", "fetch"),
        (absent_key, "absent", "fetch"),
    ]
    assert_rows_equal(
        result_df,
        [("wx", key, date(2026, 3, 1), *outcome) for key, *outcome in expected_gaps],
    )


def test_axis_lattice_allows_gaps_but_not_irregular_spacing(run):
    cells = [
        (1, None, *point, None, None)
        for point in ((10, 359.5), (11, 0), (12.5, 2), (10, -0.5), (99, 7))
    ]
    regular_axis = [
        ("longitude", -0.5, 0, 0, 6, 0.5),
        ("longitude", 0.0, 1, 1, 6, 0.5),
        ("longitude", 2.0, 2, 5, 6, 0.5),
    ]
    irregular_axis = [
        ("latitude", value, rank, None, None, None)
        for rank, value in enumerate((10.0, 11.0, 12.5))
    ]
    assert_rows_equal(
        run("axis_lattice", grid_cells=cells),
        [(1, *axis_row) for axis_row in regular_axis + irregular_axis],
    )
