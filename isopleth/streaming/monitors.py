"""Streaming jobs that maintain small status tables from forecast rows and lake writes."""

import json
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from isopleth.datasets import FORECAST_COLUMNS
from isopleth.functions.objects import hourly_key, is_intact, seasonal_key
from isopleth.functions.readings import finite_or_null
from isopleth.operators.lake_state import WRITE_ORDER
from isopleth.operators.schedule import (
    CYCLES,
    FILES_PER_DAY,
    FORECAST_TYPES,
    LEAD_MONTHS,
)
from isopleth.operators.selection import (
    CYCLE_KEY,
    MEMBER_COLUMN,
    MESSAGE_KEY,
    VALID_TIME_KEY,
    select_best_messages,
    with_message_keys,
)
from isopleth.scratch import qualify_path
from isopleth.sources import files
from isopleth.sources.warehouse import StreamCommit, Warehouse
from isopleth.streaming.runner import start_foreach_batch, start_upserts

BEST_FORECAST_TABLE = "best_forecasts"
BEST_FORECAST_COLUMNS = {
    name: FORECAST_COLUMNS[name]
    for name in ("region", *VALID_TIME_KEY, *CYCLE_KEY, MEMBER_COLUMN)
} | {
    "row_count": "bigint",
    "min_value": "double",
    "max_value": "double",
    "is_latest": "boolean",
}

ARRIVAL_TABLE = "arrival_status"
ARRIVAL_KEY = ["bucket", "job", "run_date"]
ARRIVAL_COLUMNS = dict.fromkeys(ARRIVAL_KEY, "string") | {
    "write_count": "bigint",
    "last_written_at": "timestamp",
    "intact_objects": "int",
    "complete": "boolean",
}


def start_best_forecasts(
    warehouse: Warehouse, rows: DataFrame, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``best_forecasts``: the best message per region and valid time, with its row count and value range.

    A superseded message can never become the best again, so the target table is the only state, and row edits or
    deletes made between micro-batches persist. The table's commit marker records the query ID and last batch ID,
    which identifies a batch replayed after a restart. A table that does not contain this stream's previous batches
    is rejected.
    """
    warehouse.ensure_table(BEST_FORECAST_TABLE, BEST_FORECAST_COLUMNS)
    metadata_path = f"{qualify_path(warehouse.spark, checkpoint_dir)}/metadata"

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(files.read_text(metadata_path))["id"]
        last_commit = warehouse.stream_mark(BEST_FORECAST_TABLE)
        if last_commit == (query_id, batch_id):
            return
        is_initial_load = (
            batch_id == 0
            and last_commit is None
            and not warehouse.live_files(BEST_FORECAST_TABLE)
        )
        if not is_initial_load and last_commit != (query_id, batch_id - 1):
            raise ValueError(
                f"Table {BEST_FORECAST_TABLE!r} was not filled by the stream in {checkpoint_dir}. Resume its own stream, "
                "or drop it and start with a new checkpoint folder."
            )
        current_best_df = warehouse.read(BEST_FORECAST_TABLE).select(*batch_df.columns)
        totals_df = (
            batch_df.unionByName(current_best_df)
            .groupBy(*MESSAGE_KEY)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
            )
        )
        warehouse.replace(
            BEST_FORECAST_TABLE,
            select_best_messages(totals_df).select(*BEST_FORECAST_COLUMNS),
            StreamCommit(query_id, batch_id),
        )

    value = finite_or_null("value")
    row_stats = {
        "row_count": lit(1).cast("long"),
        "min_value": value,
        "max_value": value,
    }
    messages_df = (
        with_message_keys(rows).withColumns(row_stats).select(*MESSAGE_KEY, *row_stats)
    )
    return start_foreach_batch(messages_df, merge_batch, checkpoint_dir, every)


def start_arrival_status(
    warehouse: Warehouse,
    writes: DataFrame,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``arrival_status``: the number of expected objects that are intact per bucket, job and run date.

    A run date has at most six expected keys, so its state is the latest write to each of six slots. Each micro-batch
    emits totals rather than increments, so a replay after a restart does not double count. Only the dates in the
    batch are rewritten.
    """
    warehouse.ensure_table(ARRIVAL_TABLE, ARRIVAL_COLUMNS)
    write_struct = struct(*WRITE_ORDER, "intact")
    slots = range(1, max(FILES_PER_DAY, len(LEAD_MONTHS)) + 1)
    intact_count = sum(
        F.max(when(col("slot") == slot, write_struct))["intact"]
        .eqNullSafe(True)
        .cast("int")
        for slot in slots
    )
    grouped_writes = (
        _filter_expected_writes(writes)
        .withColumn("intact", is_intact("content"))
        .groupBy(*ARRIVAL_KEY)
    )
    status_df = grouped_writes.agg(
        count("*").alias("write_count"),
        F.max("written_at").alias("last_written_at"),
        intact_count.alias("intact_objects"),
    ).selectExpr(
        "*",
        f"intact_objects = if(job = 'hourly', {FILES_PER_DAY}, {len(LEAD_MONTHS)}) AS complete",
    )
    return start_upserts(
        status_df,
        lambda batch_df: warehouse.upsert(ARRIVAL_TABLE, batch_df, ARRIVAL_KEY),
        checkpoint_dir,
        every,
    )


def _filter_expected_writes(writes: DataFrame) -> DataFrame:
    """Filter writes to the object keys a run expects, adding ``job``, ``run_date`` and the key's ``slot``."""
    keys_by_job = {
        "hourly": [
            hourly_key(lit(forecast_type), "run_date", lit(hour))
            for forecast_type, hour in product(FORECAST_TYPES, CYCLES)
        ],
        "seasonal": [seasonal_key("run_date", lit(lead)) for lead in LEAD_MONTHS],
    }
    return (
        writes.withColumn(
            "run_date", regexp_extract("object_key", "/date=([0-9]{8})/", 1)
        )
        .withColumns(
            {
                job: array_position(array(*expected_keys), col("object_key"))
                for job, expected_keys in keys_by_job.items()
            }
        )
        .selectExpr(
            "*",
            "if(hourly > 0, 'hourly', 'seasonal') AS job",
            "hourly + seasonal AS slot",
        )
        .filter("run_date != '' AND slot > 0")
    )
