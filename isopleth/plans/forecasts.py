"""Queries for cropping the stored ensemble, selecting the best forecasts and computing statistics."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from isopleth.datasets import HOURLY, SEASONAL
from isopleth.functions.coordinates import in_bbox
from isopleth.functions.times import forecast_time, long_label, short_label
from isopleth.operators import statistics
from isopleth.operators.crop import crop_wrapped, in_any_window, tag_tiles
from isopleth.operators.selection import (
    MESSAGE_KEY,
    VALID_TIME_KEY,
    select_best_rows,
    catalog,
    select_lowest_members,
    join_messages,
    select_forecast,
    with_message_keys,
)
from isopleth.plans.inputs import build_warehouse
from isopleth.regions import STORED_REGIONS, REGION_BOUNDS
from isopleth.sources.tables import read_table
from isopleth.streaming.monitors import BEST_FORECAST_TABLE, start_best_forecasts
from isopleth.streaming.runner import replay_as_stream

FIELD_COLUMNS = [*MESSAGE_KEY, "latitude", "longitude", "value"]
TEST_PERIOD_START = datetime(2026, 3, 16, tzinfo=UTC)


def forecast_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hourly forecast (latest cycle, lowest member) per valid time for both regions."""
    return select_forecast(_read_hourly(spark, data_dir), "value", STORED_REGIONS)


def seasonal_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best available monthly US forecast for each valid date."""
    warehouse = build_warehouse(spark, data_dir, SEASONAL.table)
    seasonal_df = warehouse.query(
        f"SELECT * FROM {SEASONAL.table} WHERE region = :region", {"region": "us48"}
    )
    return select_forecast(seasonal_df, "value", "us48")


def window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter hourly rows to the European bounding box, regardless of region label or longitude convention."""
    return crop_wrapped(_read_hourly(spark, data_dir).select(*FIELD_COLUMNS), "europe")


def region_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly input rows for the western Europe map, tagged by tile."""
    return tag_tiles(_read_hourly(spark, data_dir), "euro").select(
        "tile", *FIELD_COLUMNS
    )


def message_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages in the hourly table with their sizes."""
    return catalog(with_message_keys(_read_hourly(spark, data_dir)))


def lowest_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the hourly ensemble to the lowest available member per region, cycle and valid time."""
    keyed_df = with_message_keys(_read_hourly(spark, data_dir))
    return join_messages(keyed_df, select_lowest_members(keyed_df)).select(
        *FIELD_COLUMNS
    )


def newest_per_valid_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best forecast per stored region label and valid time, without cropping."""
    return select_best_rows(_read_hourly(spark, data_dir)).select(
        *FIELD_COLUMNS, "is_latest"
    )


def valid_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC timestamp, display labels and row count for each stored valid date and time."""
    counts_df = (
        _read_hourly(spark, data_dir)
        .groupBy(*VALID_TIME_KEY)
        .count()
        .withColumn("valid_time", forecast_time(*VALID_TIME_KEY))
    )
    labels = [
        long_label("valid_time").alias("long_label"),
        short_label("valid_time").alias("short_label"),
    ]
    return counts_df.select(
        *VALID_TIME_KEY, "valid_time", *labels, col("count").alias("row_count")
    )


def stream_best_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the hourly table as a stream and return the best message per region and valid time."""
    warehouse = build_warehouse(spark, data_dir)
    replay_as_stream(
        _read_hourly(spark, data_dir).select(*MESSAGE_KEY, "value"),
        partial(start_best_forecasts, warehouse),
    )
    return warehouse.read(BEST_FORECAST_TABLE)


def ensemble_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble mean and spread per cell in kelvin, for mapping forecast uncertainty."""
    return statistics.mean_and_spread(
        _read_hourly(spark, data_dir).filter("datadate IS NOT NULL")
    )


def run_to_run_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's change between the two latest cycles covering its valid time, for an anomaly map."""
    return statistics.change_between_runs(
        _read_stored_regions(spark, data_dir).filter("datadate IS NOT NULL")
    )


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2nd, 50th and 98th temperature percentiles per region and valid date, for a robust map scale."""
    quantiles = {"p02": 0.02, "p50": 0.5, "p98": 0.98}
    return statistics.temperature_quantiles(
        _read_stored_regions(spark, data_dir), ["region", "validitydate"], quantiles
    )


def lead_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the one-day forecast on the three-day forecast per region, and test on later dates."""
    return statistics.fit_lead_correction(
        _read_stored_regions(spark, data_dir), TEST_PERIOD_START
    )


def temperature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability density of seasonal temperatures per region bounding box and valid date."""
    seasonal_df = read_table(spark, data_dir, SEASONAL.table).filter(
        in_any_window(STORED_REGIONS)
    )
    region_col = coalesce(
        *(when(in_bbox(REGION_BOUNDS[region]), region) for region in STORED_REGIONS)
    )
    return statistics.kernel_density(
        seasonal_df.withColumn("region", region_col), ["region", "validitydate"]
    )


def _read_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOURLY.table)


def _read_stored_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_hourly(spark, data_dir).filter(col("region").isin(*STORED_REGIONS))
