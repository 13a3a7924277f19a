"""Start streaming queries that write to the warehouse, and replay a stored table through them."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from isopleth.scratch import materialized, new_scratch_path
from isopleth.session import enable_concurrent_writers
from isopleth.sources import files

StreamJob = Callable[[DataFrame, str], StreamingQuery]


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its ID, checkpointing to ``checkpoint_dir``.

    ``every`` is the trigger interval, such as ``'5 minutes'``. Without it, the query processes all available data
    and stops. The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.start(checkpointLocation=str(checkpoint_dir))


def start_upserts(
    updates_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``start_foreach_batch``, materializing each micro-batch so ``process_batch`` can read it more than once."""

    def process_materialized_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df, "batch") as materialized_df:
            process_batch(materialized_df)

    return start_foreach_batch(
        updates_df, process_materialized_batch, checkpoint_dir, every
    )


def replay_as_stream(df: DataFrame, job: StreamJob, num_batches: int = 3) -> None:
    """Replay a whole table through ``job(stream_df, checkpoint_dir)`` in micro-batches, for a backfill or a test run.

    Rows are hash-partitioned across the stream's source files, so they arrive out of order.
    """
    spark = df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    partitioned_df = df.withColumn(
        "hand", pmod(xxhash64(*df.columns), lit(num_batches))
    )
    enable_concurrent_writers(spark)
    partitioned_df.write.partitionBy("hand").parquet(f"{replay_dir}/rows")
    num_files = sum(
        name.endswith(".parquet")
        for name in files.list_folder(f"{replay_dir}/rows", recursive=True)
    )
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": max(1, ceil(num_files / num_batches)),
    }
    stream_df = (
        spark.readStream.schema(df.schema)
        .options(**options)
        .parquet(f"{replay_dir}/rows")
    )
    job(stream_df, f"{replay_dir}/progress").awaitTermination()
