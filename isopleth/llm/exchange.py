"""Utilities for shuffling one record per word of a corpus without running out of disk space."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from isopleth.llm.arrays import runs
from isopleth.scratch import materialize
from isopleth.session import repartition_for_parallelism

PACKED_RECORDS_SCHEMA = "shard bigint, records int, parcel binary"

_RECORDS_AT_ONCE = 2**21
# A batch of records is split into at most 2**_BITS_PER_HOP packed rows.
_BITS_PER_HOP = 12
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of previous config values, with one entry for each context that is open in any thread.
_active_scopes: dict[SparkSession, list[str]] = {}
_conf_lock = Lock()


@dataclass(frozen=True)
class ShardPartitioner:
    """Routes records of ``dtype`` to the shard that ``shard_of`` assigns them, from 0 to ``shards`` - 1.

    Shards have a fixed size, so a large corpus has more shards than a batch has records, and packing by shard would
    leave a single record in each row. Records are therefore packed by shard range, and each additional shuffle (hop)
    narrows the range. One hop supports 4,096 shards and two support 16 million.
    """

    dtype: np.dtype
    shards: int
    shard_of: Callable[[np.ndarray], np.ndarray]

    def parcels(self, records: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Pack records into ``PACKED_RECORDS_SCHEMA`` rows, to be passed to ``deliver``."""
        range_ids = self.shard_of(records).astype(np.int64) >> self._open_bits(hop)
        order = (
            np.argsort(range_ids, kind="stable")
            if (range_ids[1:] < range_ids[:-1]).any()
            else slice(None)
        )
        return _pack_records(range_ids[order], records[order])

    def deliver(self, packed: DataFrame) -> DataFrame:
        """Shuffle and repack rows until each targets a single shard.

        A range of n shards is split across n buckets (``lane``), so no task receives more than one shard's worth of
        data. A record's bucket is derived from its source partition, so it is stable across task retries.
        """
        hop = 0
        bucket = spark_partition_id().cast("bigint")
        while bits := self._open_bits(hop):
            bucketed = repartition_for_parallelism(
                packed.withColumn("lane", bucket % 2**bits), "shard", "lane"
            )
            hop, bucket = hop + 1, col("lane")
            packed = bucketed.groupBy("shard", "lane").applyInArrow(
                self._relay(hop), f"{PACKED_RECORDS_SCHEMA}, lane bigint"
            )
        return packed.drop("lane")

    def _open_bits(self, hop: int) -> int:
        """Return the number of low bits of the shard id that are still unresolved at this hop."""
        return max((self.shards - 1).bit_length() - (hop + 1) * _BITS_PER_HOP, 0)

    def _relay(self, hop: int) -> Callable:
        def repack(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for records in iter_record_arrays(batches, self.dtype):
                repacked = self.parcels(records, hop)
                yield repacked.append_column(
                    "lane", pa.repeat(key[1], repacked.num_rows)
                )

        return repack


def reduce_shards(
    packed: DataFrame,
    partitioner: ShardPartitioner,
    combine: Callable[[list[np.ndarray]], np.ndarray],
    finalize: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group packed rows by shard, and apply ``finalize`` to each shard's id and combined records.

    ``combine`` merges record arrays, including its own previous output, into one record per key. It runs whenever
    enough records are buffered, so a hot key emitted by every map task uses no more memory than any other key.
    """

    def reduce_shard(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty(0, partitioner.dtype)]
        for batch in batches:
            if sum(map(len, buffer[1:])) > max(_RECORDS_AT_ONCE, len(buffer[0])):
                buffer = [combine(buffer)]
            buffer.append(_unpack_records(batch, partitioner.dtype))
        yield finalize(key[0].as_py(), combine(buffer))

    return (
        repartition_for_parallelism(packed, "shard", at_least=partitioner.shards)
        .groupBy("shard")
        .applyInArrow(reduce_shard, schema)
    )


def iter_record_arrays(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Unpack batches of packed rows and yield their records in arrays of bounded size."""
    buffer = []
    for batch in batches:
        buffer.append(_unpack_records(batch, dtype))
        if sum(map(len, buffer)) >= _RECORDS_AT_ONCE:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete shuffle files as each action finishes rather than half an hour later."""
    with _conf_lock:
        previous_values = _active_scopes.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _conf_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_values.pop())


def checkpoint_table(rows: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint directory and clean up its upstream shuffle files."""
    with shuffles_released(rows.sparkSession):
        return materialize(rows, label)


def _pack_records(shard_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack fixed-width records, already sorted by shard, into one ``PACKED_RECORDS_SCHEMA`` row per shard.

    Each shuffled row has about 20 bytes of overhead. The payload is byte-transposed (the first byte of every record,
    then the second and so on), so that small counts and sorted hashes compress well.
    """
    bounds = runs(shard_ids)
    codec = pa.Codec("zstd", 1)
    byte_matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    payloads = [
        codec.compress(byte_matrix[start:stop].T.ravel(), asbytes=True)
        for start, stop in zip(bounds, bounds[1:])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[bounds[:-1]].astype(np.int64),
            "records": np.diff(bounds).astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_records(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    counts = batch["records"].to_pylist()
    codec = pa.Codec("zstd")
    records, start = np.empty(sum(counts), dtype), 0
    byte_matrix = records.view(np.uint8).reshape(-1, dtype.itemsize)
    for count, payload in zip(counts, batch["parcel"]):
        if count:
            byte_planes = codec.decompress(payload.as_buffer(), count * dtype.itemsize)
            byte_matrix[start : start + count] = (
                np.frombuffer(byte_planes, np.uint8).reshape(-1, count).T
            )
            start += count
    return records
