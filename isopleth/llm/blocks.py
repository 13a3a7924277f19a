"""Batched top-k search over a large table: every task reads the queries in blocks, and the top hits are merged.

A large table is searched in rounds, each sixteen times the size of all previous rounds combined. Each round uses the
k-th best score so far as a lower bound, so it prunes more and emits a few hits per query instead of a few per index.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from isopleth.llm.exchange import checkpoint_table
from isopleth.session import get_shuffle_partitions
from isopleth.sources import files

# Sentinel ``last_id`` for a query that accepts every row tied at its minimum score.
ANY_ID = 2**63 - 1

_READ_BUFFER_BYTES = 2**20
_WAVE_GROWTH, _DRAWS = 16, 2**40
_HITS_SCHEMA = "query bigint, found_id bigint, score bigint"


@dataclass(frozen=True)
class SideTable:
    """A table in the shared checkpoint directory that tasks read directly, one block at a time.

    Unlike a broadcast, it never passes through the driver and need not fit in memory.
    """

    uris: tuple[str, ...]

    @classmethod
    def of(cls, checkpointed: DataFrame) -> Self:
        """Create a side table over all rows of a DataFrame returned by ``checkpoint_table``."""
        return cls(tuple(sorted(map(files.from_spark, checkpointed.inputFiles()))))

    def blocks(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        """Iterate over the table in blocks of at most ``batch_size`` rows."""
        return rebatch(self._batches(batch_size), batch_size)

    def _batches(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        for uri in self.uris:
            with files.open_file(uri) as source:
                yield from pq.ParquetFile(
                    source, buffer_size=_READ_BUFFER_BYTES
                ).iter_batches(batch_size, use_threads=False)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``batch_size`` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + batch.num_rows >= batch_size:
            yield pa.concat_batches([*buffer, batch[: batch_size - buffered_rows]])
            buffer, buffered_rows, batch = [], 0, batch[batch_size - buffered_rows :]
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield pa.concat_batches(buffer)


def sampling_hash(column: Column | str) -> Column:
    """Return a uniformly distributed hash of ``column``, used to assign rows to search rounds."""
    return pmod(xxhash64(column), lit(_DRAWS))


def split_into_rounds(
    df: DataFrame, row_hash: Column, total_size: int, initial_size: int
) -> list[DataFrame]:
    """Split a table of ``total_size`` into growing rounds by ``row_hash``, the first of about ``initial_size``."""
    boundaries = [0]
    while 2 * initial_size < total_size:
        boundaries.append(initial_size * _DRAWS // total_size)
        initial_size *= _WAVE_GROWTH + 1
    return [
        df.filter(row_hash.between(start, stop - 1))
        for start, stop in pairwise([*boundaries, _DRAWS])
    ]


def search_in_rounds(
    rounds: Sequence[DataFrame], queries: DataFrame, search_fn: Callable, k: int
) -> DataFrame:
    """Return each checkpointed query joined to the ``found_id``, ``score`` and ``rank`` of its top ``k`` hits.

    ``search_fn(side_table, batches)`` runs on each partition of a round and yields batches of ``query``, ``found_id``
    and ``score``. It may omit hits that score below a query's ``low``, or equal to it with an ID above ``last_id``.
    Hits are ranked by descending score, with ties broken by ascending ID, nulls last.
    """
    top_hits, round_queries = None, queries
    for candidates in rounds:
        if top_hits is not None:
            top_hits = checkpoint_table(top_hits, "best-so-far")
            round_queries = checkpoint_table(
                _with_score_lower_bounds(queries, top_hits.filter(col("rank") == k)),
                "queries",
            )
        hits = candidates.mapInArrow(
            partial(search_fn, SideTable.of(round_queries)), _HITS_SCHEMA
        )
        hits = hits if top_hits is None else hits.union(top_hits.drop("rank"))
        top_hits = top_k_per_query(
            hits, ["query"], [desc("score"), asc_nulls_last("found_id")], k
        )
    return queries.join(top_hits, "query")


def top_k_per_query(
    hits: DataFrame, query_keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` hits of each query, with a 1-based ``rank``.

    Every task emits hits for every query, so a salted partial top-k runs first to avoid shuffling all of a query's
    hits to a single task.
    """

    def take_top_k(df: DataFrame, *keys: str) -> DataFrame:
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.filter(col("rank") <= k)

    salted = hits.withColumn(
        "lane", spark_partition_id() % isqrt(get_shuffle_partitions(hits.sparkSession))
    )
    return take_top_k(take_top_k(salted, *query_keys, "lane"), *query_keys).drop("lane")


def _with_score_lower_bounds(queries: DataFrame, kth_hits: DataFrame) -> DataFrame:
    updated_bounds = {
        "low": coalesce("score", "low"),
        "last_id": coalesce("found_id", "last_id"),
    }
    return (
        queries.join(kth_hits, "query", "left")
        .withColumns(updated_bounds)
        .select(*queries.columns)
    )
