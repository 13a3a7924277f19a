"""Exact batch BM25 search that groups documents by which query terms they contain.

Documents are indexed into bounded-size shards within their input partitions, so no text is shuffled. Each term in a
shard has a document bitmap. Transposing the bitmaps of a query's terms gives each document a presence mask, and
documents with the same mask share a score upper bound: the sum of those terms' maximum scores in the shard. Masks are
evaluated in descending order of upper bound until the next bound falls below the top-k threshold. A large corpus is
searched in rounds (see ``blocks``), so most shards start with a threshold and evaluate few masks or none.

Scores are integers, so they do not depend on summation order or partitioning. With N documents that have at least one
term, total corpus length L, document length n, document frequency df and term frequency tf:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    length = 100 - 100b + (100b * n * N) div L
    score  = the sum, over the query's distinct terms, of weight * (10^9 * tf div (1000 * tf + 10k1 * length))
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from isopleth.joins import join_lookup
from isopleth.llm.arrays import (
    list_column,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
    runs,
    slice_batches,
)
from isopleth.llm.blocks import (
    ANY_ID,
    SideTable,
    sampling_hash,
    split_into_rounds,
    search_in_rounds,
)
from isopleth.llm.documents import TEXT, select_texts, use_small_batches
from isopleth.llm.exchange import checkpoint_table
from isopleth.llm.words import term_hashes

DOCUMENTS_PER_SHARD = 2**14
FIRST_WAVE_DOCUMENTS = 2**16

_SLICE_BYTES = 2 * 2**20
_POSTINGS_PER_SHARD = 2**21
_QUERIES_PER_BLOCK, _TERMS_AT_ONCE = 1024, 8192
# Query terms are hashed into a filter with this many slots, which bounds the data collected and broadcast.
_FILTER_SLOTS = 2**22
_SHARD_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<bigint>, holders array<int>, docs array<int>, "
    "counts array<int>"
)
_BITS_OF_BYTE = np.arange(256) >> np.arange(8)[:, None] & 1


@dataclass(frozen=True)
class BM25Scorer:
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in hundredths. ``documents`` and ``terms`` are corpus totals."""

    k1: int
    b: int
    documents: int
    terms: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the denominator's length normalisation term. Uses Python integers, as n * N may exceed 64 bits."""
        relative_lengths = (
            lengths.astype(object) * (self.b * self.documents) // self.terms
        )
        return self.k1 * (100 - self.b + relative_lengths.astype(np.int64))


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    count: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
    first_wave_documents: int = FIRST_WAVE_DOCUMENTS,
) -> DataFrame:
    """Return the top ``count`` documents with a positive BM25 score for each query ``text`` in ``items``.

    The output has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. ``k1`` must be a multiple of 0.1 and ``b``
    a multiple of 0.01. A term is an ASCII-lowercased run of ASCII letters, digits and non-ASCII characters, identified
    by its 64-bit hash. Documents and queries are never truncated, and the last two parameters only affect performance.

    Ties are broken by ascending ``doc_id``, nulls last. Documents with null text are excluded from corpus statistics,
    and queries with null text return no rows. Rows with null or duplicate ids are processed normally. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    k1_tenths = round(10 * k1)
    b_hundredths = round(100 * b)
    if (
        count < 1
        or k1 < 0
        or not 0 <= b <= 1
        or not np.allclose([k1_tenths / 10, b_hundredths / 100], [k1, b])
    ):
        raise ValueError(
            "The count is positive, k1 a multiple of 0.1 from 0 on, and b a multiple of 0.01 up to 1."
        )
    if min(documents_per_shard, first_wave_documents) < 1:
        raise ValueError("Shards and waves must have room for a document.")
    use_small_batches(items.sparkSession)
    texts = items.selectExpr("CAST(item_id AS bigint) AS item_id", f"{TEXT} AS text")
    tokenized = texts.mapInArrow(_distinct_terms, "item_id bigint, terms array<bigint>")
    query_terms = checkpoint_table(
        tokenized.withColumn("query", monotonically_increasing_id()), "asked"
    )
    query_terms = query_terms.selectExpr("query", "item_id", "explode(terms) AS term")

    build_index = partial(
        _index_shards, _broadcast_term_filter(query_terms), documents_per_shard
    )
    # Shards in the same file share a sampling hash, so each round can skip other rounds' files using file statistics.
    indexed = (
        select_texts(docs)
        .mapInArrow(build_index, _SHARD_SCHEMA)
        .withColumn("draw", sampling_hash(spark_partition_id()))
    )
    shards = checkpoint_table(indexed, "index")
    corpus_stats = (
        shards.selectExpr("explode(lengths) AS n")
        .selectExpr("count(*)", "coalesce(sum(n), 0)")
        .first()
    )
    scoring = BM25Scorer(k1_tenths, b_hundredths, *corpus_stats)
    idf_expr = f"floor(1000 * ln({2 * scoring.documents + 2}d / (2 * sum(holders) + 1))) AS weight"
    by_term = shards.selectExpr(
        "inline(arrays_zip(terms, holders)) AS (term, holders)"
    ).groupBy("term")
    weighted_terms = join_lookup(
        query_terms,
        checkpoint_table(by_term.agg(expr(idf_expr)).filter("weight > 0"), "weights"),
        "term",
    )
    queries = weighted_terms.groupBy("query", "item_id").agg(
        expr("collect_list(struct(term, weight)) AS terms")
    )
    queries = checkpoint_table(
        queries.selectExpr("*", "1L AS low", f"{ANY_ID}L AS last_id"), "queries"
    )

    rounds = split_into_rounds(
        shards, col("draw"), scoring.documents, first_wave_documents
    )
    top_hits = search_in_rounds(
        [df.drop("draw") for df in rounds],
        queries,
        partial(_search_shards, scoring, count),
        count,
    )
    return top_hits.selectExpr("item_id", "rank", "found_id AS doc_id", "score")


class TermBitmaps:
    """A bitmap index over a subset of a shard's terms, with each term's impacts stored in bit order.

    The postings of term i start at ``offsets[i]``, with ``docs`` ascending. An impact is a score before IDF weighting.
    """

    def __init__(
        self, num_docs: int, offsets: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ):
        self.bits = np.zeros((len(offsets) - 1, -(-num_docs // 64)), np.uint64)
        np.add.at(
            self.bits.ravel(),
            parent_indices(offsets) * self.bits.shape[1] + (docs >> 6),
            _doc_bit_masks(docs),
        )
        self.bits_before = lengths_to_offsets(np.bitwise_count(self.bits).ravel())[
            :-1
        ].reshape(self.bits.shape)
        self.impacts = np.append(impacts, 0)
        self.ceilings = np.maximum.reduceat(impacts, offsets[:-1])

    def best(
        self, terms: np.ndarray, weights: np.ndarray, count: int, low: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` documents scoring at least ``low`` and their scores, breaking ties by index."""
        docs, group_offsets, upper_bounds = self.mask_groups(terms, weights, low)
        top_docs = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        start = 0
        step = count
        while True:
            # A mask whose upper bound equals the threshold may still contain a document that wins the tie-break.
            threshold = scores[-1] if len(scores) == count else low
            stop = start + np.count_nonzero(
                upper_bounds[start : start + step] >= threshold
            )
            if stop == start:
                return top_docs, scores
            candidates = docs[group_offsets[start] : group_offsets[stop]]
            top_docs = np.append(top_docs, candidates)
            scores = np.append(scores, self.scores(terms, weights, candidates))
            top_idx = np.flatnonzero(scores >= threshold)
            top_idx = top_idx[np.lexsort((top_docs[top_idx], -scores[top_idx]))[:count]]
            top_docs = top_docs[top_idx]
            scores = scores[top_idx]
            start = stop
            step = 3 * step

    def mask_groups(
        self, terms: np.ndarray, weights: np.ndarray, low: int = 1
    ) -> tuple[np.ndarray, ...]:
        """Group documents by presence mask, pruning groups whose score upper bound is below ``low``.

        Returns the documents in group order, the group offsets, and the groups' upper bounds in descending order.
        Non-essential terms, whose combined maximum score is below ``low``, generate no candidates. Long queries are
        processed 64 terms at a time, with each chunk refining the previous groups.
        """
        max_scores = weights * self.ceilings[terms]
        term_order = np.argsort(-max_scores)
        terms = terms[term_order]
        max_scores = max_scores[term_order]
        is_essential = max_scores[::-1].cumsum()[::-1] >= low
        docs = np.flatnonzero(
            _unpack_bits(np.bitwise_or.reduce(self.bits[terms[is_essential]])).view(
                bool
            )
        )
        group_ids, doc_bounds = np.zeros((2, len(docs)), np.int64)
        for chunk in _term_slices(len(terms)):
            masks = _transpose_bitmaps(self.bits[terms[chunk]])[docs]
            doc_bounds = doc_bounds + _masked_sums(masks, max_scores[chunk])
            candidates = np.flatnonzero(
                doc_bounds + max_scores[chunk.stop :].sum() >= low
            )
            unique_masks, mask_ids = np.unique(masks[candidates], return_inverse=True)
            group_ids = np.unique(
                group_ids[candidates] * len(unique_masks) + mask_ids,
                return_inverse=True,
            )[1]
            docs = docs[candidates]
            doc_bounds = doc_bounds[candidates]
        upper_bounds = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
        upper_bounds[group_ids] = doc_bounds
        group_order = np.argsort(-upper_bounds)
        group_ranks = np.argsort(group_order)[group_ids]
        return (
            docs[np.argsort(group_ranks)],
            lengths_to_offsets(np.bincount(group_ranks)),
            upper_bounds[group_order],
        )

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores. Each impact is indexed by the number of set bits before the document's bit."""
        total = np.zeros(len(docs), np.int64)
        doc_bits = _doc_bit_masks(docs)
        for chunk in _term_slices(len(terms)):
            word_idx = terms[chunk, None] * self.bits.shape[1] + (docs >> 6)
            words = self.bits.take(word_idx)
            postings = self.bits_before.take(word_idx) + np.bitwise_count(
                words & (doc_bits - np.uint64(1))
            )
            total += (
                weights[chunk] @ self.impacts[np.where(words & doc_bits, postings, -1)]
            )
        return total


def _term_slices(terms: int) -> Iterator[slice]:
    return (slice(start, start + 64) for start in range(0, terms, 64))


def _doc_bit_masks(docs: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (docs & 63).astype(np.uint64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    )


def _masked_sums(masks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the ``values`` selected by each bit mask, using one lookup table per byte."""
    lookup_tables = (
        np.append(values, np.zeros(-len(values) % 8, np.int64)).reshape(-1, 8)
        @ _BITS_OF_BYTE
    )
    mask_bytes = masks.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    return sum(table.take(byte) for table, byte in zip(lookup_tables, mask_bytes))


def _transpose_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Transpose up to 64 term bitmaps into one mask per document.

    Each 64x64 bit matrix is transposed by swapping progressively smaller off-diagonal blocks.
    """
    matrix = np.zeros((64, bitmaps.shape[1]), np.uint64)
    matrix[: len(bitmaps)] = bitmaps
    for shift in (32, 16, 8, 4, 2, 1):
        upper, lower = matrix.reshape(-1, 2, shift, matrix.shape[1]).swapaxes(0, 1)
        delta = ((upper >> shift) ^ lower) & np.uint64((2**64 - 1) // (2**shift + 1))
        upper ^= delta << shift
        lower ^= delta
    return matrix.T.ravel()


def _distinct_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        terms, offsets = term_hashes(batch["text"])
        unique_terms = [
            np.unique(row_terms)
            for row_terms in np.split(terms.view(np.int64), offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "terms": pa.array(unique_terms, pa.list_(pa.int64())),
            }
        )


def _broadcast_term_filter(query_terms: DataFrame) -> Broadcast:
    """Broadcast a hash filter of the query terms.

    Terms in unset slots occur in no query and are not indexed. A very large query set simply saturates the filter.
    """
    slots = (
        query_terms.select(pmod("term", lit(_FILTER_SLOTS)).cast("int"))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    filter_bits = np.zeros(_FILTER_SLOTS, bool)
    filter_bits[slots] = True
    return query_terms.sparkSession.sparkContext.broadcast(np.packbits(filter_bits))


def _index_shards(
    term_filter: Broadcast, most: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filter_bits, buffer = np.unpackbits(term_filter.value).view(bool), []
    for batch in slice_batches(batches, _SLICE_BYTES):
        for start in range(0, batch.num_rows, most):
            terms, offsets = term_hashes(batch["text"][start : start + most])
            in_filter = filter_bits[terms % _FILTER_SLOTS]
            lengths = np.diff(offsets)
            doc_terms = list_column(
                terms[in_filter].view(np.int64), lengths_to_offsets(in_filter)[offsets]
            )
            columns = {
                "doc_id": batch["doc_id"][start : start + most],
                "length": lengths,
                "uses": doc_terms,
            }
            chunk = pa.record_batch(columns).filter(lengths > 0)
            if (
                sum(map(len, buffer)) + len(chunk) > most
                or sum(len(c["uses"].values) for c in buffer) > _POSTINGS_PER_SHARD
            ):
                yield _build_shard(buffer)
                buffer = []
            buffer.append(chunk)
    if buffer:
        yield _build_shard(buffer)


def _build_shard(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Build an inverted index as one ``_SHARD_SCHEMA`` row. Documents are numbered in tie-break order."""
    docs = pa.concat_batches(chunks).sort_by("doc_id")
    terms, term_idx = np.unique(docs["uses"].flatten().to_numpy(), return_inverse=True)
    term_doc_keys, term_freqs = np.unique(
        term_idx * len(docs) + docs["uses"].value_parent_indices().to_numpy(),
        return_counts=True,
    )
    term_idx, doc_idx = np.divmod(term_doc_keys, max(len(docs), 1))
    postings = {"holders": np.bincount(term_idx), "docs": doc_idx, "counts": term_freqs}
    columns = {"doc_ids": docs["doc_id"], "lengths": docs["length"], "terms": terms}
    columns |= {name: values.astype(np.int32) for name, values in postings.items()}
    return pa.record_batch(
        {
            name: list_column(values, np.array([0, len(values)]))
            for name, values in columns.items()
        }
    )


def _search_shards(
    scoring: BM25Scorer,
    count: int,
    queries: SideTable,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard = {name: batch[name][row].values for name in batch.schema.names}
            for query_batch in (
                queries.blocks(_QUERIES_PER_BLOCK) if len(shard["terms"]) else ()
            ):
                for start, stop in chunk_ranges(
                    lengths_to_offsets(query_batch["terms"].value_lengths().to_numpy()),
                    _TERMS_AT_ONCE,
                ):
                    yield from _search(shard, query_batch[start:stop], scoring, count)


def _search(
    shard: dict, queries: pa.RecordBatch, scoring: BM25Scorer, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's top hits for each query, building the term bitmaps once for the whole batch."""
    query_terms = queries["terms"].flatten()
    shard_terms = shard["terms"].to_numpy()
    positions = np.searchsorted(
        shard_terms, query_terms.field("term").to_numpy()
    ) % len(shard_terms)
    in_shard = shard_terms[positions] == query_terms.field("term").to_numpy()
    if not in_shard.any():
        return
    matched_idx, terms = np.unique(positions[in_shard], return_inverse=True)
    doc_freqs = shard["holders"].to_numpy()
    postings = concat_ranges(
        lengths_to_offsets(doc_freqs)[matched_idx], doc_freqs[matched_idx]
    )
    docs, term_freqs = (
        shard[name].to_numpy()[postings].astype(np.int64) for name in ("docs", "counts")
    )
    impacts = (
        10**9
        * term_freqs
        // (1000 * term_freqs + scoring.damping(shard["lengths"].to_numpy())[docs])
    )
    bitmaps = TermBitmaps(
        len(shard["doc_ids"]), lengths_to_offsets(doc_freqs[matched_idx]), docs, impacts
    )

    term_to_query = parent_indices(
        lengths_to_offsets(queries["terms"].value_lengths().to_numpy())
    )[in_shard]
    weights = query_terms.field("weight").to_numpy()[in_shard]
    offsets = runs(term_to_query)
    queries = queries.select(["query", "low", "last_id"]).take(
        term_to_query[offsets[:-1]]
    )
    query_ids, thresholds, last_ids = (column.to_numpy() for column in queries.columns)
    top_hits = [
        bitmaps.best(terms[a:b], weights[a:b], count, threshold)
        for a, b, threshold in zip(offsets, offsets[1:], thresholds)
    ]
    top_docs, scores = map(np.concatenate, zip(*top_hits))
    hit_to_query = parent_indices(
        lengths_to_offsets([len(docs) for docs, _ in top_hits])
    )
    doc_ids = shard["doc_ids"].take(top_docs)
    meets_threshold = (scores > thresholds[hit_to_query]) | (
        doc_ids.fill_null(ANY_ID).to_numpy() <= last_ids[hit_to_query]
    )
    yield pa.record_batch(
        {"query": query_ids[hit_to_query], "found_id": doc_ids, "score": scores}
    ).filter(meets_threshold)
