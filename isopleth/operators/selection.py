"""Select one forecast per region and valid time from overlapping cycles and ensemble members.

A *message* is one field: the rows sharing a region, cycle, valid time and member. Messages are selected whole, so
missing cells are never filled from another message. Selection runs on a catalog that grows with the date range rather
than the grid size, and the result is joined back. Grid rows are scanned twice but neither sorted nor shuffled.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    rank,
    row_number,
    struct,
)

from isopleth.functions import quoted
from isopleth.functions.times import as_code, forecast_time
from isopleth.functions.units import unit_from_metric, unit_label
from isopleth.joins import join_lookup
from isopleth.operators.cells import utc_time
from isopleth.operators.columns import GridColumns, has_column, infer_columns
from isopleth.operators.crop import in_any_window, report_problem, tag_tiles
from isopleth.regions import RegionNames, resolve_regions
from isopleth.scratch import materialize
from isopleth.sources.frames import LocalFrame, from_local

CYCLE_KEY = ["datadate", "datatime"]
VALID_TIME_KEY = ["validitydate", "validitytime"]
MEMBER_COLUMN = "perturbationnumber"
MESSAGE_KEY = ["region", *CYCLE_KEY, *VALID_TIME_KEY, MEMBER_COLUMN]


def with_message_keys(df: DataFrame, regions: RegionNames = None) -> DataFrame:
    """Add any missing message key columns, set ``region`` to the tile, and default null times to midnight."""
    missing_cols = {
        name: lit(None).cast("int")
        for name in MESSAGE_KEY[1:]
        if not has_column(df, name)
    }
    tagged = tag_tiles(df.withColumns(missing_cols), regions)
    return (
        tagged.withColumn("region", col("tile"))
        .drop("tile")
        .fillna({"datatime": 0, "validitytime": 0})
    )


def catalog(keyed_rows: DataFrame) -> DataFrame:
    """Return one row per message with its ``row_count``."""
    return keyed_rows.groupBy(*MESSAGE_KEY).agg(count("*").alias("row_count"))


def select_lowest_members(keyed_rows: DataFrame) -> DataFrame:
    """Select the message with the lowest member number per region, cycle and valid time. Null members rank last."""
    return keyed_rows.groupBy("region", *CYCLE_KEY, *VALID_TIME_KEY).agg(
        F.min(MEMBER_COLUMN).alias(MEMBER_COLUMN)
    )


def rank_messages(messages: DataFrame) -> DataFrame:
    """Rank messages within each region and valid time as ``preference`` (1 is best), and add ``is_latest``.

    The newest cycle ranks first even if only its higher-numbered members have arrived. ``is_latest`` flags the newest
    cycle across all valid times. It is computed per region because regions are loaded at different times.
    """
    newest_first = [desc_nulls_last(name) for name in CYCLE_KEY]
    time_window = Window.partitionBy("region", *VALID_TIME_KEY).orderBy(
        *newest_first, asc_nulls_last(MEMBER_COLUMN)
    )
    region_window = Window.partitionBy("region").orderBy(*newest_first)
    flagged = messages.withColumn("is_latest", rank().over(region_window) == 1)
    return flagged.withColumn("preference", row_number().over(time_window))


def select_best_messages(messages: DataFrame) -> DataFrame:
    """Select the top-ranked message per region and valid time, adding ``is_latest``."""
    return rank_messages(messages).filter("preference = 1").drop("preference")


def join_messages(keyed_rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Keep the rows belonging to ``messages`` and add the messages' non-key columns. The join is null-safe."""
    join_key = struct(*(col(name).alias(name) for name in MESSAGE_KEY))
    lookup = materialize(
        messages.withColumn("message_key", join_key).drop(*MESSAGE_KEY), "messages"
    )
    return join_lookup(
        keyed_rows.withColumn("message_key", join_key), lookup, "message_key"
    ).drop("message_key")


def select_best_rows(df: DataFrame, regions: RegionNames = None) -> DataFrame:
    """Return uncropped rows of the top-ranked message per tile and valid time, with ``is_latest`` and ``valid_time``."""
    keyed_rows = with_message_keys(df, regions)
    best_messages = select_best_messages(select_lowest_members(keyed_rows))
    return join_messages(
        keyed_rows,
        best_messages.withColumn(
            "valid_time", forecast_time(*map(as_code, VALID_TIME_KEY))
        ),
    )


def select_forecast(
    frame: DataFrame | LocalFrame,
    metric: str = "value",
    regions: RegionNames = None,
    *,
    strict: bool = False,
    **names: str,
) -> DataFrame:
    """Select one forecast field per region and valid time, cropped to the regions' windows.

    Raw ensemble rows are filtered to their top-ranked messages before cropping. Input with a time column is treated
    as already selected. Use ``names`` to specify the ``time``, ``latitude`` and ``longitude`` columns explicitly.

    The result has ``region``, ``valid_time``, ``latitude``, ``longitude``, ``value``, ``units`` and ``is_latest``.
    ``units`` is the label shared by the whole selection. It is inferred from the metric name if there are no labels,
    and null if labels are mixed. Mixed labels or an empty selection are logged, or raise an error if ``strict``.
    """
    regions = resolve_regions(regions)
    frame = from_local(frame)
    fields = _fields(frame, infer_columns(frame, metric, **names), regions).filter(
        in_any_window(regions)
    )

    observation = Observation()
    label = unit_label("units")
    observed = fields.observe(
        observation,
        count("*").alias("rows"),
        F.min(label).alias("low"),
        F.max(label).alias("high"),
    )
    selection = materialize(observed.drop("units"), "selection", measured=False)

    row_count, min_label, max_label = (
        observation.get[name] for name in ("rows", "low", "high")
    )
    if not row_count:
        report_problem(
            f"The selection is empty for {', '.join(regions) or 'the whole input'}.",
            strict,
        )
    if min_label != max_label:
        report_problem(
            f"The selection has mixed units, among them {min_label!r} and {max_label!r}.",
            strict,
        )
    unit = (
        unit_from_metric(lit(metric))
        if min_label is None
        else lit(min_label if min_label == max_label else None).cast("string")
    )
    return selection.select(
        "region",
        "valid_time",
        "latitude",
        "longitude",
        "value",
        unit.alias("units"),
        "is_latest",
    )


def _fields(df: DataFrame, columns: GridColumns, regions: tuple[str, ...]) -> DataFrame:
    cell_cols = [
        col(quoted(columns.latitude)).try_cast("double").alias("latitude"),
        col(quoted(columns.longitude)).try_cast("double").alias("longitude"),
        col(quoted(columns.metric)).alias("value"),
        (col("units") if has_column(df, "units") else lit(None))
        .cast("string")
        .alias("units"),
    ]
    if columns.is_raw:
        rows = select_best_rows(
            df.select(
                *cell_cols, *(name for name in MESSAGE_KEY if has_column(df, name))
            ),
            regions,
        )
        return rows.drop(*MESSAGE_KEY[1:])
    is_latest = (
        coalesce("is_latest", lit(False)) if has_column(df, "is_latest") else lit(True)
    )
    rows = df.select(
        *cell_cols,
        utc_time(df, columns.time).alias("valid_time"),
        is_latest.alias("is_latest"),
    )
    return tag_tiles(rows, regions).withColumnRenamed("tile", "region")
