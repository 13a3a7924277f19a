"""Queries for decoding forecast files and loading them into warehouse tables in batch or streaming mode."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit, struct

from isopleth.datasets import (
    CONTROL_PREFIX,
    FORECAST_COLUMNS,
    HOURLY,
    LINEAGE_COLUMNS,
    SEASONAL,
    Dataset,
)
from isopleth.functions.coordinates import to_signed_longitude
from isopleth.functions.objects import checksum, is_dataset_file, is_forecast_file
from isopleth.functions.readings import finite_or_null
from isopleth.functions.times import forecast_time
from isopleth.functions.units import CELSIUS, KELVIN, convert
from isopleth.jobs.landing import publish_writes
from isopleth.jobs.load import (
    append_rows,
    find_changed_files,
    decode_objects,
    load_dataset,
    preview_reload,
    find_rejected_files,
    register_dataset,
)
from isopleth.jobs.retention import unload_objects
from isopleth.operators.lake_state import (
    OBJECT_KEY,
    WRITE_ORDER,
    get_current_objects,
    get_latest_writes,
    reconcile,
)
from isopleth.operators.selection import (
    CYCLE_KEY,
    MEMBER_COLUMN,
    VALID_TIME_KEY,
    select_best_rows,
)
from isopleth.plans.inputs import build_published_lake, build_warehouse
from isopleth.regions import STORED_REGIONS
from isopleth.scratch import materialize_lookup, new_scratch_path
from isopleth.session import run_concurrently
from isopleth.sources.lake import Lake
from isopleth.sources.tables import read_table
from isopleth.sources.warehouse import Warehouse
from isopleth.streaming.ingest import start_ingest, watch_lake
from isopleth.streaming.monitors import ARRIVAL_TABLE, start_arrival_status
from isopleth.streaming.runner import replay_as_stream


def grid_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the lake's forecast files into one row per message and grid point, quarantining corrupt files."""
    files = (
        build_published_lake(spark, data_dir)
        .objects()
        .filter(is_forecast_file("object_key"))
    )
    return decode_objects(files, quarantine_dir=new_scratch_path(spark, "quarantine"))


def first_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each hourly file by reading and decoding only its first message."""
    return decode_objects(
        build_published_lake(spark, data_dir).dataset_files(HOURLY), max_messages=1
    )


def changed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new or changed files that an hourly load would process for each region."""
    files = build_published_lake(spark, data_dir).dataset_files(HOURLY)
    changed_files = find_changed_files(
        files, read_table(spark, data_dir, HOURLY.ledger), STORED_REGIONS
    )
    reason_expr = "if(ledger_checksum IS NULL, 'new', 'changed') AS reason"
    return changed_files.selectExpr(
        "source_uri", "region", "db_path", "checksum", "ledger_checksum", reason_expr
    )


def unloadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hourly and seasonal files that a load would reject, with the reason, so they can be downloaded again."""
    lake = build_published_lake(spark, data_dir)
    return find_rejected_files(lake, HOURLY).union(find_rejected_files(lake, SEASONAL))


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake, hourly ledger and hourly table to find stale, unrecorded and orphaned loads."""
    writes = read_table(spark, data_dir, "lake_writes").filter(
        is_dataset_file(HOURLY, "object_key")
    )
    files = get_current_objects(writes, checksum=checksum("content"))
    return reconcile(
        files,
        read_table(spark, data_dir, HOURLY.ledger),
        read_table(spark, data_dir, HOURLY.table),
    )


def reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cells that an hourly load would insert, delete and update per object and region."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.table, HOURLY.ledger)
    return preview_reload(
        build_published_lake(spark, data_dir), warehouse, HOURLY, STORED_REGIONS
    )


def deleted_object_unload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove rows and checksums for objects whose latest log entry is a delete, and return the hourly table."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.table, HOURLY.ledger)
    unload_objects(
        warehouse,
        HOURLY,
        get_latest_writes(read_table(spark, data_dir, "lake_writes")).filter("deleted"),
    )
    return warehouse.read(HOURLY.table)


def hourly_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new and changed hourly files for both regions and return the updated table."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.table, HOURLY.ledger)
    load_dataset(
        build_published_lake(spark, data_dir), warehouse, HOURLY, STORED_REGIONS
    )
    return warehouse.read(HOURLY.table).select(*FORECAST_COLUMNS)


def seasonal_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the seasonal table, load new and changed files for the US, and return the updated table."""
    warehouse = build_warehouse(spark, data_dir, SEASONAL.table, SEASONAL.ledger)
    load_dataset(build_published_lake(spark, data_dir), warehouse, SEASONAL, "us48")
    return warehouse.read(SEASONAL.table).select(*FORECAST_COLUMNS)


def registered_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and load the control run and daily maxima as separate datasets with their own schemas."""
    common_cols = (*CYCLE_KEY, *VALID_TIME_KEY, "latitude", "longitude", "units")
    renames = {"value": "t2m_max", MEMBER_COLUMN: "member"}
    datasets = [
        Dataset(
            "control",
            CONTROL_PREFIX,
            unit="K",
            columns=common_cols,
            renames={"value": "t2m"},
        ),
        Dataset(
            "maximum",
            f"{HOURLY.prefix}_max",
            unit="kelvin",
            columns=common_cols,
            renames=renames,
        ),
    ]
    lake = build_published_lake(spark, data_dir)
    warehouse = build_warehouse(spark, data_dir)

    def register_and_load(dataset: Dataset) -> DataFrame:
        register_dataset(warehouse, dataset)
        load_dataset(lake, warehouse, dataset.name, STORED_REGIONS)
        return warehouse.read(dataset.table).withColumn("dataset", lit(dataset.name))

    control_df, daily_max_df = run_concurrently(
        spark, *(partial(register_and_load, dataset) for dataset in datasets)
    )
    return control_df.unionByName(daily_max_df, allowMissingColumns=True).select(
        "dataset",
        *CYCLE_KEY,
        *VALID_TIME_KEY,
        "member",
        "latitude",
        "longitude",
        "t2m",
        "t2m_max",
        "units",
        *LINEAGE_COLUMNS,
    )


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test failure recovery by interrupting and rerunning the European load, then return the final ledger.

    The first attempt commits part of the load, then fails after writing the remaining rows but before recording their
    checksums. The retry reopens the same directories, so it relies only on persisted state.
    """

    def interrupt_last_batch(batch_no: int, num_batches: int) -> None:
        if batch_no == num_batches:
            raise InterruptedError("Stopped for the recovery drill.")

    warehouse = build_warehouse(spark, data_dir, HOURLY.table, HOURLY.ledger)
    lake = build_published_lake(spark, data_dir)
    with suppress(InterruptedError):
        load_dataset(
            lake,
            warehouse,
            HOURLY,
            "europe",
            min_commits=2,
            on_rows_written=interrupt_last_batch,
        )
    lake = Lake(spark, lake.root)
    warehouse = Warehouse(spark, warehouse.location)
    load_dataset(lake, warehouse, HOURLY, "europe")

    initial_ledger = read_table(spark, data_dir, HOURLY.ledger).withColumnRenamed(
        "checksum", "earlier"
    )
    row_counts = warehouse.read(HOURLY.table).groupBy("db_path").count()
    ledger_entries = (
        warehouse.read(HOURLY.ledger)
        .join(initial_ledger, "db_path", "left")
        .join(row_counts, "db_path", "left")
    )
    return ledger_entries.selectExpr(
        "db_path",
        "checksum",
        "coalesce(count, 0) AS row_count",
        "checksum IS DISTINCT FROM earlier AS reloaded",
    )


def reload_dropped_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly table for the US when only its ledger remains, and summarise each loaded object."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.ledger)
    load_dataset(build_published_lake(spark, data_dir), warehouse, HOURLY, "us48")
    grouped_by_path = warehouse.read(HOURLY.table).groupBy("db_path")
    summary = grouped_by_path.agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("missing_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return (
        warehouse.read(HOURLY.ledger)
        .join(summary, "db_path", "left")
        .fillna(0, ["row_count", "missing_count"])
    )


def region_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the European control forecasts, which no dataset tracks, to the hourly table and return it."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.table)
    control_df = decode_objects(
        build_published_lake(spark, data_dir).objects(CONTROL_PREFIX), region="europe"
    )
    append_rows(warehouse, HOURLY, control_df.drop(*OBJECT_KEY), "europe")
    return warehouse.read(HOURLY.table).select(*FORECAST_COLUMNS)


def lake_to_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files for both regions and return the best available temperature in Celsius per cell and valid time."""
    warehouse = build_warehouse(spark, data_dir)
    load_dataset(
        build_published_lake(spark, data_dir), warehouse, HOURLY, STORED_REGIONS
    )
    return select_best_rows(warehouse.read(HOURLY.table)).select(
        "region",
        "valid_time",
        forecast_time(*CYCLE_KEY).alias("cycle_time"),
        MEMBER_COLUMN,
        "latitude",
        to_signed_longitude("longitude").alias("longitude"),
        convert("value", lit(KELVIN), lit(CELSIUS)).alias("temperature_c"),
        "is_latest",
        "source_uri",
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full write log into an empty warehouse and return the hourly table."""
    warehouse = build_warehouse(spark, data_dir)
    replay_as_stream(
        read_table(spark, data_dir, "lake_writes"), partial(start_ingest, warehouse)
    )
    return warehouse.read(HOURLY.table)


def stream_lake_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from a lake directory, restart after files are overwritten, and summarise each loaded object.

    The directory is seeded with each key's first write, and the remaining writes are applied while the stream is
    stopped. The second run reopens the same directories, so it relies only on persisted state.
    """
    writes = read_table(spark, data_dir, "lake_writes")
    warehouse = build_warehouse(spark, data_dir)
    first_writes = writes.groupBy(*OBJECT_KEY).agg(
        F.min(struct(*WRITE_ORDER))["write_id"].alias("write_id")
    )
    first_writes = materialize_lookup(first_writes.select("write_id"), "first-writes")
    lake_root = new_scratch_path(spark, "lake")
    checkpoint_dir = new_scratch_path(spark, "progress")

    def publish_and_ingest(batch_df: DataFrame) -> DataFrame:
        publish_writes(Lake(spark, lake_root), batch_df)
        watch_lake(
            Lake(spark, lake_root), Warehouse(spark, warehouse.location), checkpoint_dir
        ).awaitTermination()
        return warehouse.read(HOURLY.ledger)

    initial_ledger = publish_and_ingest(
        writes.join(first_writes, "write_id", "left_semi")
    ).withColumnRenamed("checksum", "earlier")
    final_ledger = publish_and_ingest(
        writes.join(first_writes, "write_id", "left_anti")
    )
    finite_value = finite_or_null("value")
    summary = (
        warehouse.read(HOURLY.table)
        .groupBy("db_path")
        .agg(
            count("*").alias("rows"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
    return (
        final_ledger.join(initial_ledger, "db_path", "left")
        .join(summary, "db_path", "left")
        .selectExpr(
            "db_path",
            "checksum",
            "coalesce(checksum != earlier, false) AS reloaded",
            "coalesce(rows, 0) AS row_count",
            "min_value",
            "max_value",
        )
    )


def stream_arrival_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the write log as a stream and report whether all objects are intact per bucket, job and run date."""
    warehouse = build_warehouse(spark, data_dir)
    replay_as_stream(
        read_table(spark, data_dir, "lake_writes"),
        partial(start_arrival_status, warehouse),
    )
    return warehouse.read(ARRIVAL_TABLE)
