"""Distributed lookups in a hash table that is too large to memory-map on every worker.

1. A first scan routes the distinct hashes of each slice of texts to their shards. The digest of those hashes is the
   request ID (the ``ticket`` field).
2. Each task memory-maps one shard at a time and returns the counts, partitioned by request ID.
3. The counts are restored to request order and written to the shared checkpoint directory, one file per request ID.
4. The scan that needs the counts produces the same slices, so it reads one small file per slice.

Texts are never shuffled, and each hash is requested only once per slice. A slice with no prefetched results falls back
to a direct table lookup, so the way rows are batched can affect performance but not results.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from xxhash import xxh3_64_intdigest

from isopleth.llm.arrays import runs
from isopleth.llm.exchange import (
    PACKED_RECORDS_SCHEMA,
    ShardPartitioner,
    iter_record_arrays,
    shuffles_released,
    checkpoint_table,
)
from isopleth.llm.hash_arrays import HashTable, LookupFn, make_hash_lookup
from isopleth.session import repartition_for_parallelism
from isopleth.sources import files

# Converts a task's batches into one array of hashes per slice.
KeyExtractor = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]

_SLICES_PER_TASK, _FEWEST_ADDRESS_BITS = 4, 12
_REQUESTER_FIELDS = [("ticket", "<u8"), ("size", "<u4"), ("place", "<u4")]
_REQUEST_DTYPE = np.dtype([("hash", "<u8"), *_REQUESTER_FIELDS])
# Logical plan nodes that preserve partitioning and row order across scans.
_ORDER_PRESERVING_NODES = {"Project", "Filter", "SubqueryAlias"}


@dataclass(frozen=True)
class LookupResults:
    """Counts from ``table``, each at most ``largest``, prefetched into ``folder`` for the slices of a scan."""

    table: HashTable
    folder: str
    largest: int

    def reader(self) -> LookupFn:
        """Return a lookup function like the table's ``reader`` that avoids opening shards for prefetched slices."""
        table_lookup = self.table.reader()

        def lookup_counts(distinct_hashes: np.ndarray) -> np.ndarray:
            if not files.is_file(uri := self._uri(_request_id(distinct_hashes))):
                return table_lookup(distinct_hashes).T
            row_dtype = self.reply_type["counts"]
            planes = pa.Codec("zstd").decompress(
                b"".join(files.read_blocks(uri)),
                len(distinct_hashes) * row_dtype.itemsize,
            )
            return (
                np.frombuffer(planes, np.uint8)
                .reshape(row_dtype.itemsize, -1)
                .T.copy()
                .view(row_dtype.base)
                .astype(np.int64)
            )

        return make_hash_lookup(lookup_counts)

    @property
    def reply_type(self) -> np.dtype:
        """The response dtype: a row of counts and its index (``place``) among the request's ``size`` hashes."""
        return np.dtype(
            [
                *_REQUESTER_FIELDS,
                ("counts", np.min_scalar_type(self.largest), (self.table.columns,)),
            ]
        )

    def file(self, response_batches: Iterable[np.ndarray]) -> int:
        """Write each request's counts as byte planes, so small values compress well. Return the number of files."""
        counts_by_request = {}
        for responses in response_batches:
            for group in np.split(responses, runs(responses["ticket"])[1:-1]):
                if (request_id := int(group["ticket"][0])) not in counts_by_request:
                    counts_by_request[request_id] = np.zeros(
                        group["size"][0], self.reply_type["counts"]
                    )
                counts_by_request[request_id][group["place"]] = group["counts"]
        for request_id, counts in counts_by_request.items():
            files.replace_file(
                self._uri(request_id),
                [pa.Codec("zstd", 1).compress(counts.view(np.uint8).T.ravel())],
            )
        return len(counts_by_request)

    def _uri(self, request_id: int) -> str:
        return f"{self.folder}/{request_id >> 56:02x}/{request_id:016x}"


def fetch_lookup_results(
    results: LookupResults, df: DataFrame, questions: KeyExtractor, num_slices: int
) -> int:
    """Prefetch the counts for the hashes that ``questions`` extracts from ``df``. Return the number of files written.

    ``num_slices`` is the approximate number of slices in ``df``.
    """
    partition_bits = max(num_slices.bit_length(), _FEWEST_ADDRESS_BITS)
    num_tasks = num_slices // _SLICES_PER_TASK + 1
    request_partitioner = ShardPartitioner(
        _REQUEST_DTYPE,
        2**results.table.shard_bits,
        lambda requests: results.table.shard_of(requests["hash"]),
    )
    response_partitioner = ShardPartitioner(
        results.reply_type,
        2**partition_bits,
        lambda responses: responses["ticket"] >> 64 - partition_bits,
    )

    def lookup_in_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_reader = results.table.shard_reader(key[0].as_py())
        for requests in iter_record_arrays(batches, _REQUEST_DTYPE):
            responses = np.empty(len(requests), results.reply_type)
            for name, _ in _REQUESTER_FIELDS:
                responses[name] = requests[name]
            responses["counts"] = shard_reader(np.ascontiguousarray(requests["hash"]))
            yield response_partitioner.parcels(
                responses.take(np.argsort(requests["ticket"], kind="stable"))
            )

    def write_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"files": [results.file(iter_record_arrays(batches, results.reply_type))]}
        )

    # Salt each shard across several tasks when the input is much larger than the corpus the table was built from.
    salt = spark_partition_id() % ceil(num_tasks / (2 * request_partitioner.shards))
    requests_df = request_partitioner.deliver(
        df.mapInArrow(
            partial(_emit_requests, questions, request_partitioner),
            PACKED_RECORDS_SCHEMA,
        )
    ).withColumn("lane", salt)
    responses_df = (
        repartition_for_parallelism(requests_df, "shard", "lane", at_least=num_tasks)
        .groupBy("shard", "lane")
        .applyInArrow(lookup_in_shard, PACKED_RECORDS_SCHEMA)
    )
    grouped_responses = repartition_for_parallelism(
        response_partitioner.deliver(responses_df),
        "shard",
        at_least=num_tasks // _SLICES_PER_TASK,
    ).groupBy("shard")
    with shuffles_released(df.sparkSession):
        return (
            grouped_responses.applyInArrow(write_results, "files bigint")
            .agg(F.sum("files"))
            .collect()[0][0]
            or 0
        )


def with_stable_order(df: DataFrame) -> DataFrame:
    """Ensure every scan of ``df`` yields the same batches, checkpointing it unless it is a plain deterministic scan."""
    plan = df._jdf.queryExecution().analyzed()
    is_deterministic = plan.deterministic()
    while plan.nodeName() in _ORDER_PRESERVING_NODES:
        plan = plan.child()
    if is_deterministic and plan.children().isEmpty():
        return df
    return checkpoint_table(
        df.toDF(*(f"_{i}" for i in range(len(df.columns)))), "steady"
    ).toDF(*df.columns)


def _emit_requests(
    questions: KeyExtractor, route: ShardPartitioner, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each slice's lookup request. Slices with the same distinct hashes share a request, sent once per task."""
    seen_ids = set()
    for hashes in map(np.sort, questions(batches)):
        distinct_hashes = hashes[runs(hashes)[:-1]]
        if (request_id := _request_id(distinct_hashes)) not in seen_ids:
            seen_ids.add(request_id)
            requests = np.empty(len(distinct_hashes), _REQUEST_DTYPE)
            requests["hash"], requests["place"] = distinct_hashes, np.arange(
                len(distinct_hashes)
            )
            requests["ticket"], requests["size"] = request_id, len(distinct_hashes)
            yield route.parcels(requests)


def _request_id(distinct_hashes: np.ndarray) -> int:
    return xxh3_64_intdigest(distinct_hashes.data)
