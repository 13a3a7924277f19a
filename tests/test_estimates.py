"""Check approximate statistics against exact results, within their documented error bounds."""

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
from pyspark.sql.functions import col, lit, randn, when

from isopleth.operators.statistics import kernel_density
from tests.brute.lake import in_region_bounds
from tests.brute.maps import convert, parse_temperature_unit
from tests.support import collect_rows, table


def group_kelvin_by_day(rows: list[dict], get_region) -> dict[tuple, np.ndarray]:
    groups = defaultdict(list)
    for row in rows:
        date = row["validitydate"] or 0
        hhmm = row.get("validitytime") or 0
        unit = parse_temperature_unit(row["units"])
        try:
            year = datetime(
                date // 10000, date // 100 % 100, date % 100, *divmod(hhmm, 100)
            ).year
        except ValueError:
            continue
        if (
            year >= 1000
            and unit
            and row["value"] is not None
            and math.isfinite(row["value"])
            and get_region(row)
        ):
            groups[get_region(row), date].append(
                convert(row["value"], unit, "K", difference=unit == "K")
            )
    return {key: np.sort(readings) for key, readings in groups.items()}


def assert_density(rows: list, readings: np.ndarray) -> None:
    rows = sorted(rows, key=lambda row: row.point_no)
    bandwidth = 1.06 * readings.std(ddof=1) * len(readings) ** -0.2
    points = np.linspace(readings.min(), readings.max(), 101)
    exact = np.exp(-(((points[:, None] - readings) / bandwidth) ** 2) / 2).mean(1) / (
        bandwidth * math.sqrt(math.tau)
    )
    assert [(row.point_no, row.value_count) for row in rows] == [
        (point_no, len(readings)) for point_no in range(101)
    ]
    assert np.allclose(
        [(row.bandwidth, row.temperature_k) for row in rows],
        [(bandwidth, point) for point in points],
    )
    assert (
        abs(np.array([row.density for row in rows]) - exact).max()
        <= 0.003 * exact.max()
    )


def test_value_quantiles(answer, data_dir):
    rows = [
        row
        for row in table(data_dir, "hourly_forecasts")
        if row["region"] in ("us48", "europe")
    ]
    groups = group_kelvin_by_day(rows, lambda row: row["region"])
    actual = collect_rows(answer)
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(readings)) for key, readings in groups.items()
    )
    for region, date, count, *estimates in actual:
        for quantile, estimate in zip((0.02, 0.5, 0.98), estimates):
            ranks = 1 + np.flatnonzero(abs(groups[region, date] - estimate) < 1e-9)
            assert abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_temperature_density(answer, data_dir):
    def infer_region(row: dict) -> str | None:
        point = (row["latitude"], row["longitude"])
        return next(
            (
                name
                for name in ("us48", "europe")
                if None not in point and in_region_bounds(name, *point)
            ),
            None,
        )

    groups = group_kelvin_by_day(table(data_dir, "seasonal_forecasts"), infer_region)
    actual = defaultdict(list)
    for row in collect_rows(answer):
        actual[row.region, row.validitydate].append(row)
    assert actual.keys() == {
        key for key, readings in groups.items() if np.ptp(readings) > 0
    }
    for key, rows in actual.items():
        assert_density(rows, groups[key])


def test_kernel_density_handles_narrow_peak_with_extreme_outliers(spark):
    value = (
        when(col("id") == 0, 100.0)
        .when(col("id") == 1, 900.0)
        .otherwise(281.3 + randn(3) / 2)
    )
    df = spark.range(50_000).select(value.alias("value"), lit("K").alias("units"))
    df = df.withColumn("validitydate", lit(20260301))
    assert_density(
        kernel_density(df, ["validitydate"]).collect(), df.toArrow()["value"].to_numpy()
    )
