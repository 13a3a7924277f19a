"""Tests for column expressions using known values and round-trip properties."""

import math
from datetime import UTC, datetime, timedelta, timezone
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from isopleth.functions import coordinates, times, units
from tests.support import assert_rows_equal, values

fast_settings = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def batch_strategy(element: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(element, min_size=30, max_size=60)


def make_single_column_df(spark, items: list, data_type: str):
    return spark.createDataFrame(
        [(item,) for item in items], f"item {data_type}"
    ).coalesce(1)


@fast_settings
@given(batch_strategy(st.floats(-85.05, 85.05)))
def test_mercator_round_trip_preserves_latitude(spark, latitudes):
    round_trip = coordinates.mercator_y_to_latitude(coordinates.mercator_y("item"))
    actual = values(
        make_single_column_df(spark, latitudes, "double").select(round_trip)
    )
    assert all(
        math.isclose(result, latitude, abs_tol=1e-12)
        for result, latitude in zip(actual, latitudes)
    )


@fast_settings
@given(
    batch_strategy(
        st.floats(-1e4, 1e4) | st.sampled_from([180.0, -180.0, 360.0, 540.0])
    )
)
def test_wrap_longitude_shifts_by_exact_multiples_of_360(spark, longitudes):
    remainders = [math.remainder(longitude, 360) for longitude in longitudes]
    actual = values(
        make_single_column_df(spark, longitudes, "double").select(
            coordinates.wrap_longitude("item")
        )
    )
    assert actual == [
        -180 if longitude == 180 else longitude for longitude in remainders
    ]


@fast_settings
@given(
    batch_strategy(
        st.tuples(
            st.datetimes(datetime(1000, 1, 2), datetime(9999, 12, 30)),
            st.integers(-1439, 1439),
        )
    )
)
def test_parse_time_normalizes_offsets_to_utc(spark, cases):
    iso_strings = [
        ts.replace(tzinfo=UTC)
        .astimezone(timezone(timedelta(minutes=offset)))
        .isoformat()
        for ts, offset in cases
    ]
    assert values(
        make_single_column_df(spark, iso_strings, "string").select(
            times.parse_time("item")
        )
    ) == [ts for ts, _ in cases]


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(spark):
    valid_cases = {
        " 2026-03-01\t": datetime(2026, 3, 1),
        "03/01/2026 04:30": datetime(2026, 3, 1, 4, 30),
        "2026-03-01 04:30-23:59": datetime(2026, 3, 2, 4, 29),
        "1582-10-10T00:00:01.12345Z": datetime(1582, 10, 10, 0, 0, 1, 123450),
    }
    out_of_range = [
        "2026-02-30",
        "0000-01-01",
        "01/01/0000 00:00",
        "2026-03-01T24:00",
        "2026-03-01T00:00:60",
    ]
    malformed = [
        None,
        "",
        "2026-03-01Z",
        "2026-03-01+01:00",
        "2026-3-1",
        "2026-03-01T00",
        "03/01/2026 04:30Z",
    ]
    parsed_df = make_single_column_df(
        spark, [*valid_cases, *out_of_range, *malformed], "string"
    ).select(times.parse_time("item"))
    assert values(parsed_df) == [
        *valid_cases.values(),
        *[None] * len(out_of_range + malformed),
    ]


def test_converts_temperatures_and_differences_between_all_units(spark):
    freezing_points = {"°F": 32.0, "°C": 0.0, "K": 273.15}
    deltas = {"°F": 1.8, "°C": 1.0, "K": 1.0}
    cases = [
        (by_unit, *pair)
        for by_unit in (freezing_points, deltas)
        for pair in product(by_unit, repeat=2)
    ]
    rows = [
        (source, target, by_unit is deltas, by_unit[source])
        for by_unit, source, target in cases
    ]
    df = spark.createDataFrame(
        rows, "source string, target string, difference boolean, value double"
    )
    converted_df = df.withColumn(
        "value", units.convert("value", df.source, df.target, df.difference)
    )
    assert_rows_equal(
        converted_df,
        [
            (source, target, by_unit is deltas, by_unit[target])
            for by_unit, source, target in cases
        ],
    )


def test_forecast_time_accepts_only_valid_dates_and_times(spark):
    def to_datetime(date_code: int, time_code: int) -> datetime | None:
        try:
            return (
                datetime(
                    date_code // 10000,
                    *divmod(date_code % 10000, 100),
                    *divmod(time_code, 100),
                )
                if date_code >= 10**7
                else None
            )
        except ValueError:
            return None

    dates = [
        year * 10000 + month_day
        for year in (999, 1000, 1582, 1900, 2000, 2026, 9999)
        for month_day in range(1400)
    ]
    extremes = [-(2**31), -1, 2**31 - 1]
    rows = [
        *product(dates + extremes, [0]),
        *product([20260308], [*range(2500), *extremes]),
    ]
    actual = values(
        spark.createDataFrame(rows, "day int, clock int").select(
            times.forecast_time("day", "clock")
        )
    )
    assert actual == [to_datetime(*row) for row in rows]


def test_date_and_time_codes_must_be_integer_valued(spark):
    rows = [
        ("20261127", "30"),
        ("20261127.0", None),
        ("20261127.5", "0"),
        ("20261127", "noon"),
        ("20261127", "0.5"),
    ]
    timestamp_col = times.forecast_time(times.as_code("day"), times.as_code("clock"))
    actual = values(
        spark.createDataFrame(rows, "day string, clock string").select(timestamp_col)
    )
    assert actual == [
        datetime(2026, 11, 27, 0, 30),
        datetime(2026, 11, 27),
        None,
        None,
        None,
    ]


def test_long_label_omits_trailing_zero_time_components(spark):
    time_labels = {
        "00:00:00": "00",
        "00:30:00": "00:30",
        "10:00:07": "10:00:07",
        "23:00:00.5": "23:00:00.500000",
    }
    timestamps_df = make_single_column_df(
        spark, [f"1969-12-31 {time_str}Z" for time_str in time_labels], "string"
    )
    labels = values(
        timestamps_df.select(times.long_label(col("item").cast("timestamp")))
    )
    assert labels == [
        f"Wed 31 Dec 1969 · {time_label}Z" for time_label in time_labels.values()
    ]
