"""Determine which forecast files the download runs require and which are missing from the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, substring, when

from isopleth.functions.objects import STEP_HOURS, hourly_key, is_intact, seasonal_key
from isopleth.functions.times import compact_date, release_time, run_date
from isopleth.operators.lake_state import OBJECT_KEY, get_latest_writes
from isopleth.session import repartition_for_parallelism

# Hourly runs download perturbed and control forecasts for two cycles a day; seasonal runs download six lead months.
FORECAST_TYPES = ["pf", "cf"]
CYCLES = [0, 12]
LEAD_MONTHS = [1, 2, 3, 4, 5, 6]
FILES_PER_DAY = len(FORECAST_TYPES) * len(CYCLES)

# Constant fields sent with every provider request.
HOURLY_REQUEST = {
    "model": "ens1",
    "resol": "0p25",
    "stream": "enfo",
    "param": "2t",
    "levtype": "sfc",
    "step_hours": list(STEP_HOURS),
}
SEASONAL_REQUEST = {
    "forecast_system": "51",
    "variable": "2m_temperature",
    "product_type": "monthly_mean",
    "data_format": "grib",
}

_DAYS_PER_BLOCK = 366


def with_run_dates(runs: DataFrame, forecast_date: str | None = None) -> DataFrame:
    """Add each run's target date as ``run_day`` and ``run_date`` (YYYYMMDD), plus ``release_at``.

    If set, ``forecast_date`` takes precedence over per-run overrides. ``release_at`` is only set for seasonal runs.
    """
    is_seasonal = col("job") == "seasonal"
    override = "forecast_date" if forecast_date is None else lit(forecast_date)
    return runs.withColumn(
        "run_day", run_date(override, "logical_at", is_seasonal)
    ).withColumns(
        {
            "run_date": compact_date("run_day"),
            "release_at": when(is_seasonal, release_time("run_day")),
        }
    )


def get_job_runs(
    runs: DataFrame, job: str, forecast_date: str | None = None
) -> DataFrame:
    """Filter runs to ``job`` and add their run dates."""
    return with_run_dates(runs.filter(col("job") == job), forecast_date)


def requested_dates(dated_runs: DataFrame) -> DataFrame:
    """Return the distinct ``bucket`` and non-null ``run_date`` pairs, deduplicating reruns."""
    return (
        dated_runs.select("bucket", "run_date")
        .filter("run_date IS NOT NULL")
        .distinct()
    )


def hourly_keys(dates: DataFrame) -> DataFrame:
    """Explode each ``run_date`` into its four files, adding ``forecast_type``, ``cycle`` and ``object_key``."""
    return (
        dates.withColumn("forecast_type", explode(lit(FORECAST_TYPES)))
        .withColumn("cycle", explode(lit(CYCLES)))
        .withColumn("object_key", hourly_key("forecast_type", "run_date", "cycle"))
    )


def seasonal_keys(dates: DataFrame) -> DataFrame:
    """Explode each ``run_date`` into its six files, adding ``fcmonth`` and ``object_key`` (null for a null date)."""
    object_key = when(col("run_date").isNotNull(), seasonal_key("run_date", "fcmonth"))
    return dates.withColumn("fcmonth", explode(lit(LEAD_MONTHS))).withColumn(
        "object_key", object_key
    )


def hourly_requests(runs: DataFrame) -> DataFrame:
    """Build one provider request per object required by the hourly runs."""
    constant_cols = [lit(value).alias(field) for field, value in HOURLY_REQUEST.items()]
    keys = hourly_keys(requested_dates(get_job_runs(runs, "hourly")))
    return keys.select(
        *OBJECT_KEY, "run_date", "forecast_type", "cycle", *constant_cols
    )


def seasonal_requests(runs: DataFrame) -> DataFrame:
    """Build one provider request per object required by the seasonal runs, including unreleased objects."""
    return seasonal_keys(requested_dates(get_job_runs(runs, "seasonal"))).select(
        *OBJECT_KEY,
        "run_date",
        col("fcmonth").alias("leadtime_month"),
        substring("run_date", 1, 4).alias("request_year"),
        substring("run_date", 5, 2).alias("request_month"),
        *(lit(value).alias(field) for field, value in SEASONAL_REQUEST.items()),
    )


def backfill_plan(
    runs: DataFrame, writes: DataFrame, staged_files: DataFrame
) -> DataFrame:
    """List the missing or corrupt hourly objects for every day between each bucket's first and last run.

    ``lake_state`` is ``broken``, ``deleted`` or ``absent``; ``action`` is ``reuse`` if staging has an intact copy,
    otherwise ``fetch``.
    """
    latest_writes = get_latest_writes(writes, intact=is_intact("content"))
    reusable_paths = staged_files.filter(is_intact("content")).select("staged_path")
    gaps = (
        hourly_keys(_expand_date_ranges(get_job_runs(runs, "hourly")))
        .join(latest_writes, OBJECT_KEY, "left")
        .filter("intact IS NOT TRUE")
    )
    return gaps.join(
        reusable_paths, expr("staged_path = bucket || '/' || object_key"), "left"
    ).selectExpr(
        *OBJECT_KEY,
        "forecast_day",
        "CASE WHEN deleted THEN 'deleted' WHEN NOT deleted THEN 'broken' ELSE 'absent' END AS lake_state",
        "if(staged_path IS NULL, 'fetch', 'reuse') AS action",
    )


def _expand_date_ranges(dated_runs: DataFrame) -> DataFrame:
    """Explode each bucket's date range into days, in blocks because one mistyped year can make the range huge."""
    block_starts = expr(
        f"sequence(unix_date(min(run_day)), unix_date(max(run_day)), {_DAYS_PER_BLOCK}) AS starts"
    )
    date_ranges = dated_runs.groupBy("bucket").agg(
        block_starts, expr("unix_date(max(run_day)) AS last")
    )
    blocks = repartition_for_parallelism(
        date_ranges.selectExpr("bucket", "last", "explode(starts) AS first")
    )
    days = blocks.selectExpr(
        "bucket",
        f"explode(sequence(first, least(last, first + {_DAYS_PER_BLOCK - 1}))) AS day",
    )
    dates = days.selectExpr("bucket", "date_from_unix_date(day) AS forecast_day")
    return dates.withColumn("run_date", compact_date("forecast_day"))
