"""Ingest objects into the lake from a write log or from staged downloads.

Each job materializes its plan before executing it, overwrites whole objects, and clears staging last. It can
therefore be interrupted at any point and safely rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, split, when

from isopleth.datasets import CONTROL_PREFIX, HOURLY, SEASONAL
from isopleth.functions.objects import is_intact, has_start_marker
from isopleth.operators.lake_state import OBJECT_KEY, get_latest_writes
from isopleth.operators.schedule import (
    FILES_PER_DAY,
    hourly_keys,
    requested_dates,
    get_job_runs,
    seasonal_keys,
)
from isopleth.scratch import materialize_lookup, materialize
from isopleth.session import run_concurrently
from isopleth.sources.exports import write_export
from isopleth.sources.lake import Lake, read_header_and_trailer

# How long a seasonal run waits for its forecast to be released.
RELEASE_WAIT_HOURS = 168


def publish_writes(lake: Lake, writes: DataFrame) -> None:
    """Apply a log of uploads and deletions. Only the latest write to each key is applied."""
    latest_write_ids = materialize_lookup(
        get_latest_writes(writes.withColumn("content", lit(None))).select("write_id"),
        "writes",
    )
    lake.put(writes.join(latest_write_ids, "write_id", "left_semi"))


def stage_downloads(staging: Lake, downloads: DataFrame) -> None:
    """Write each row's ``content`` to staging at its ``staged_path``, which is ``<bucket>/<key>``."""
    path_parts = split("staged_path", "/", 2)
    staging.put(
        downloads.withColumns(
            {
                "bucket": path_parts[0],
                "object_key": coalesce(get(path_parts, 1), lit("")),
            }
        )
    )


def land_hourly(
    runs: DataFrame, staging: Lake, lake: Lake, forecast_date: str | None = None
) -> DataFrame:
    """Land the four files of each hourly run, provided that all four are staged and have a valid start marker.

    Returns one row per run, whose ``status`` is ``landed``, ``incomplete`` or ``bad_date``. ``forecast_date``
    (YYYYMMDD) overrides the date of every run. A download cleared from staging still counts while the lake has a
    byte-identical copy, so reruns are idempotent and finish any interrupted cleanup.
    """
    hourly_runs = get_job_runs(runs, "hourly", forecast_date)
    staged = _with_marker_checks(
        staging.stored_files(HOURLY.prefix, CONTROL_PREFIX)
    ).filter("starts_ok")
    ready_files = hourly_keys(requested_dates(hourly_runs)).join(staged, OBJECT_KEY)
    if not staged.filter("deleted").isEmpty():
        ready_files = ready_files.filter(
            ~col("deleted") | lake.holds(when(col("deleted"), col("file_uri")))
        )
    daily_batches = materialize(
        ready_files.groupBy("bucket", "run_date").agg(
            expr("collect_list(struct(object_key, file_uri, deleted)) AS files"),
            expr("sum(size_bytes) AS size_bytes"),
            expr(f"count(*) = {FILES_PER_DAY} AS complete"),
        ),
        "hourly-landing",
    )

    files_to_land = (
        daily_batches.filter("complete")
        .selectExpr("bucket", "inline(files)")
        .filter("NOT deleted")
    )
    lake.copy_in(files_to_land)
    staging.clear(files_to_land)

    return hourly_runs.join(daily_batches, ["bucket", "run_date"], "left").selectExpr(
        "run_id",
        "bucket",
        "run_date",
        "CASE WHEN run_date IS NULL THEN 'bad_date' WHEN complete THEN 'landed' ELSE 'incomplete' END AS status",
        "coalesce(array_size(files), 0) AS ready_files",
        "if(complete, size_bytes, 0) AS landed_bytes",
    )


def land_seasonal(
    runs: DataFrame,
    staging: Lake,
    lake: Lake,
    fetch_list_dir: str,
    forecast_month: str | None = None,
) -> DataFrame:
    """Land the six files of each released seasonal run, and export the keys that must still be fetched.

    Returns one row per run and lead month. Its ``action`` is ``skip`` (already in the lake and intact), ``reuse``
    (an intact staged download was landed), ``fetch``, ``unreleased`` or ``bad_date``. ``forecast_month`` (YYYYMM01)
    overrides the date of every run.
    """
    stored, staged = run_concurrently(
        lake.spark,
        lambda: _with_marker_checks(lake.objects(SEASONAL.prefix)),
        lambda: _with_marker_checks(staging.objects(SEASONAL.prefix)),
    )
    action_sql = f"""
        CASE WHEN run_date IS NULL THEN 'bad_date'
             WHEN unix_micros(release_at) - unix_micros(started_at) > {RELEASE_WAIT_HOURS * 3_600_000_000}
                 THEN 'unreleased'
             WHEN stored_bytes IS NOT NULL THEN 'skip'
             WHEN staged_bytes IS NOT NULL THEN 'reuse'
             ELSE 'fetch' END"""
    plan = materialize(
        seasonal_keys(get_job_runs(runs, "seasonal", forecast_month))
        .join(
            stored.filter("intact").selectExpr(
                *OBJECT_KEY, "size_bytes AS stored_bytes"
            ),
            OBJECT_KEY,
            "left",
        )
        .join(
            staged.filter("intact").withColumnRenamed("size_bytes", "staged_bytes"),
            OBJECT_KEY,
            "left",
        )
        .withColumn("action", expr(action_sql)),
        "seasonal-landing",
    )

    object_actions = plan.select(
        *OBJECT_KEY, "run_date", "fcmonth", "file_uri", "action"
    ).distinct()
    lake.copy_in(object_actions.filter("action = 'reuse'"))
    run_concurrently(
        lake.spark,
        lambda: staging.clear(
            staged.join(
                object_actions.filter("action IN ('skip', 'reuse')"),
                OBJECT_KEY,
                "left_semi",
            )
        ),
        lambda: write_export(
            fetch_list_dir,
            {
                "to_fetch": object_actions.filter("action = 'fetch'").drop(
                    "file_uri", "action"
                )
            },
        ),
    )

    size_sql = "CASE action WHEN 'skip' THEN stored_bytes WHEN 'reuse' THEN staged_bytes END AS size_bytes"
    return plan.selectExpr(
        "run_id", "fcmonth", "bucket", "run_date", "object_key", "action", size_sql
    )


def _with_marker_checks(files: DataFrame) -> DataFrame:
    """Add the ``starts_ok`` and ``intact`` marker checks to a file listing and materialize it as a snapshot."""
    with_markers = files.withColumn("ends", read_header_and_trailer())
    checked = with_markers.withColumns(
        {"starts_ok": has_start_marker("ends"), "intact": is_intact("ends")}
    )
    return materialize(checked.drop("ends"), "markers")
