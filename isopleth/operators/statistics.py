"""Statistics over the raw ensemble: spread, run-to-run change, quantiles, bias correction and kernel density."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    stddev,
    when,
)

from isopleth.functions.coordinates import to_signed_longitude, has_valid_coordinates
from isopleth.functions.readings import is_finite
from isopleth.functions.times import forecast_time
from isopleth.functions.units import KELVIN, convert, temperature_unit
from isopleth.operators.columns import has_column
from isopleth.operators.selection import (
    CYCLE_KEY,
    MEMBER_COLUMN,
    select_lowest_members,
    rank_messages,
    join_messages,
    with_message_keys,
)
from isopleth.scratch import broadcast_if_small, materialize
from isopleth.session import repartition_for_parallelism, estimate_partition_count

_POINT_KEY = ["valid_time", "latitude", "longitude"]

# Bin resolution and kernel truncation radius, both relative to the bandwidth.
# Together these keep the approximate density within 0.3% of the exact one.
_BINS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9


def with_valid_time(df: DataFrame) -> DataFrame:
    """Add ``valid_time``, dropping rows where it can't be parsed."""
    time_col = "validitytime" if has_column(df, "validitytime") else None
    return _with_non_null_column(
        df, "valid_time", forecast_time("validitydate", time_col)
    )


def with_kelvin(df: DataFrame) -> DataFrame:
    """Add the temperature as ``kelvin``, keeping only rows with a finite value and a recognised temperature unit."""
    converted = convert("value", temperature_unit("units"), lit(KELVIN))
    kelvin = when(col("units") == KELVIN, col("value")).otherwise(converted)
    return _with_non_null_column(df.filter(is_finite("value")), "kelvin", kelvin)


def mean_and_spread(df: DataFrame) -> DataFrame:
    """Compute the equally weighted ensemble mean and sample standard deviation per cycle, valid time and point.

    Most members have one row per cell, so partial aggregation before the shuffle would only hold a whole split in
    memory. Instead, rows are repartitioned once by cell, with the partition count based on the row count.
    """
    points = _normalize_coordinates(with_kelvin(with_valid_time(df))).fillna(
        {"datatime": 0}
    )
    repartitioned = repartition_for_parallelism(
        points, *CYCLE_KEY, *_POINT_KEY, at_least=estimate_partition_count(df.count())
    )
    member_means = repartitioned.groupBy(*CYCLE_KEY, *_POINT_KEY, MEMBER_COLUMN).agg(
        avg("kelvin").alias("kelvin")
    )
    return member_means.groupBy(*CYCLE_KEY, *_POINT_KEY).agg(
        count("*").cast("int").alias("members"),
        avg("kelvin").alias("mean_k"),
        stddev("kelvin").alias("spread_k"),
    )


def change_between_runs(df: DataFrame) -> DataFrame:
    """Compute the newest cycle's forecast minus the previous cycle's, per region, valid time and point."""
    keyed_rows = with_message_keys(df)
    latest_two_cycles = (
        rank_messages(with_valid_time(select_lowest_members(keyed_rows)))
        .filter("preference <= 2")
        .drop("is_latest")
    )
    cycle_sql = "bigint(datadate) * 10000 + datatime"
    change_sql = "avg(kelvin) FILTER (WHERE preference = 1) - avg(kelvin) FILTER (WHERE preference = 2)"
    return (
        _normalize_coordinates(
            with_kelvin(join_messages(keyed_rows, latest_two_cycles))
        )
        .groupBy("region", *_POINT_KEY)
        .agg(
            expr(f"max({cycle_sql}) FILTER (WHERE preference = 1) AS new_cycle"),
            expr(f"max({cycle_sql}) FILTER (WHERE preference = 2) AS old_cycle"),
            expr(f"{change_sql} AS change_k"),
        )
        .filter("change_k IS NOT NULL")
        .withColumn("change_f", col("change_k") * 1.8)
    )


def temperature_quantiles(
    df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and the named approximate quantiles in kelvin per group, with a rank error of 0.02%."""
    estimates = percentile_approx("kelvin", list(quantiles.values()), 5000).alias(
        "estimates"
    )
    summary = (
        with_kelvin(with_valid_time(df))
        .groupBy(*group_cols)
        .agg(count("*").alias("value_count"), estimates)
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return summary.selectExpr(*group_cols, "value_count", *quantile_exprs)


def fit_lead_correction(
    df: DataFrame, test_start: datetime, long_lead: str = "72", short_lead: str = "24"
) -> DataFrame:
    """Fit a per-region least-squares regression that predicts a point's short-lead forecast from its long-lead one.

    Valid times before ``test_start`` form the training set; the rest evaluate the fit against the uncorrected baseline.
    Test RMSE is derived from the test set's moments, so fitting and evaluation share a single pass.
    """
    points = _normalize_coordinates(
        with_kelvin(
            with_valid_time(df.filter(col("steprange").isin(long_lead, short_lead)))
        )
    )

    def mean_at_lead(lead: str) -> Column:
        return avg(when(col("steprange") == lead, col("kelvin")))

    examples = points.groupBy("region", *_POINT_KEY).agg(
        mean_at_lead(long_lead).alias("x"), mean_at_lead(short_lead).alias("y")
    )
    split_examples = examples.dropna(subset=["x", "y"]).withColumn(
        "test", col("valid_time") >= lit(test_start)
    )
    train_aggs = {
        "train_count": "count(*)",
        "least_x": "min(x)",
        "greatest_x": "max(x)",
        "fitted_intercept": "regr_intercept(y, x)",
        "fitted_slope": "regr_slope(y, x)",
    }
    test_aggs = {
        "test_count": "count(*)",
        "mean_x": "avg(x)",
        "mean_y": "avg(y)",
        "var_x": "var_pop(x)",
        "var_y": "var_pop(y)",
        "covariance": "covar_pop(x, y)",
        "baseline": "avg(pow(y - x, 2))",
    }
    moments = split_examples.groupBy("region").agg(
        *(
            expr(f"{agg_sql} FILTER (WHERE NOT test) AS {name}")
            for name, agg_sql in train_aggs.items()
        ),
        *(
            expr(f"{agg_sql} FILTER (WHERE test) AS {name}")
            for name, agg_sql in test_aggs.items()
        ),
    )
    fitted = moments.selectExpr(
        "*",
        *(
            f"if(least_x < greatest_x, fitted_{name}, NULL) AS {name}"
            for name in ("intercept", "slope")
        ),
    )
    residual_var = "abs(var_y - 2 * slope * covariance + slope * slope * var_x)"
    bias = "mean_y - intercept - slope * mean_x"
    return fitted.selectExpr(
        "region",
        "train_count",
        "test_count",
        "intercept",
        "slope",
        f"sqrt({residual_var} + pow({bias}, 2)) AS test_rmse",
        "sqrt(baseline) AS baseline_rmse",
    )


def kernel_density(
    df: DataFrame, group_cols: Sequence[str], num_points: int = 101
) -> DataFrame:
    """Compute a Gaussian kernel density estimate at ``num_points`` evenly spaced temperatures in each group's range.

    The bandwidth follows Silverman's rule. Values are first aggregated into narrow bins, so the kernel is evaluated
    once per bin and nearby point regardless of the value count. Groups whose values are all equal are omitted.
    """
    values = with_kelvin(with_valid_time(df)).select(*group_cols, "kelvin")
    summary = values.groupBy(*group_cols).agg(
        count("*").alias("value_count"),
        F.min("kelvin").alias("least"),
        expr(f"(max(kelvin) - min(kelvin)) / {num_points - 1} AS step"),
        expr("1.06d * stddev(kelvin) * pow(count(*), -0.2d) AS bandwidth"),
    )
    kde_params = materialize(
        summary.filter("step > 0 AND bandwidth > 0"), "densities"
    ).dropna()

    bin_no = expr(
        f"floor((kelvin - least) / bandwidth * {_BINS_PER_BANDWIDTH}) AS bin_no"
    )
    bins = values.join(broadcast_if_small(kde_params), list(group_cols)).groupBy(
        *kde_params.columns, bin_no
    )
    kernel = "exp(-pow((least + point_no * step - centre) / bandwidth, 2) / 2)"
    radius = f"{_KERNEL_RADIUS} * bandwidth"
    first_point = f"greatest(0, floor((centre - {radius} - least) / step))"
    last_point = f"least({num_points - 1}, ceil((centre + {radius} - least) / step))"
    contributions = (
        bins.agg(count("*").alias("weight"), avg("kelvin").alias("centre"))
        .selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point_no"
        )
        .selectExpr(*kde_params.columns, "point_no", f"weight * {kernel} AS mass")
    )
    zero_mass_points = kde_params.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS point_no", "0d AS mass"
    )
    return (
        contributions.union(zero_mass_points)
        .groupBy(*kde_params.columns, "point_no")
        .agg(F.sum("mass").alias("mass"))
        .selectExpr(
            *group_cols,
            "point_no",
            "value_count",
            "bandwidth",
            "least + point_no * step AS temperature_k",
            f"mass / (value_count * bandwidth * {math.sqrt(math.tau)}d) AS density",
        )
    )


def _with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and keep the rows where it is not null.

    A plain filter would duplicate the expression, pushing the stage's generated code past the JVM's compilation limit.
    """
    return df.withColumn(name, explode(array(value))).filter(col(name).isNotNull())


def _normalize_coordinates(df: DataFrame) -> DataFrame:
    return df.filter(has_valid_coordinates()).withColumn(
        "longitude", to_signed_longitude("longitude")
    )
