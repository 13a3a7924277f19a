"""An interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998) for scoring text.

Spark counts one order at a time, highest first, and stores each as sorted hash arrays without pruning. For each
n-gram, the method needs the number of distinct (n+1)-grams that start or end with it. These become plain sums when
each (n+1)-gram occurrence is weighted by the inverse of its count, which the previous pass has just stored. All sums
are thus keyed by the n-gram's own hash and pre-aggregated before the shuffle, so frequent words and contexts do not
create hot keys.

Every worker memory-maps the whole model. If it is too large for a worker, training and scoring can instead route each
text slice's n-grams to the tasks that own their shards (see ``routed_lookups``), so a task maps one shard at a time.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end token.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isopleth.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    parent_indices,
    concat_ranges,
    runs,
    slice_batches,
)
from isopleth.llm.documents import (
    TEXT,
    text_bytes,
    use_small_batches,
    with_text_columns,
)
from isopleth.llm.exchange import (
    PACKED_RECORDS_SCHEMA,
    ShardPartitioner,
    reduce_shards,
    shuffles_released,
)
from isopleth.llm.hash_arrays import HashTable, LookupFn
from isopleth.llm.routed_lookups import (
    LookupResults,
    fetch_lookup_results,
    with_stable_order,
)
from isopleth.llm.words import word_hashes
from isopleth.scratch import new_scratch_path, qualify_path, scratch_folder
from isopleth.session import get_shuffle_partitions
from isopleth.sources import files

# Used when an order's counts of counts are too sparse to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_START, _END = 1, 2
_SLICE_BYTES, _SHARD_BYTES = 2 * 2**20, 8 * 2**20
# Stored alongside the raw count for lower orders: the continuation count (distinct preceding tokens) and, with the
# n-gram as a context, the sum of its extensions' adjusted counts and how many of those are 1, 2 and 3+.
_SUM_COLUMNS = ("adjusted", "total", "once", "twice", "more")
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, unigram_score double, score double, perplexity double"


@dataclass(frozen=True)
class NgramModel:
    """A model's table location and metadata, saved alongside the tables as ``model.json``.

    ``discounts`` holds three values per order, starting with unigrams. ``root`` holds the usual context statistics
    for the empty context. ``size`` is the total size of all tables in bytes.
    """

    folder: str
    order: int
    shard_bits: int
    discounts: tuple[tuple[float, ...], ...] = ()
    root: tuple[int, ...] = ()
    tokens: int = 0
    vocabulary: int = 0
    exact: bool = False
    size: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model saved by a completed ``train_ngram_model`` run."""
        folder = qualify_path(spark, folder)
        if not files.is_file(f"{folder}/model.json"):
            raise FileNotFoundError(f"{folder} holds no finished model.")
        return cls(
            **json.loads(files.read_text(f"{folder}/model.json")) | {"folder": folder}
        )

    def table(self, order: int) -> HashTable:
        """Return the n-gram hash table for the given order."""
        num_columns = 1 if order == self.order else 1 + len(_SUM_COLUMNS)
        return HashTable(
            f"{self.folder}/order-{order}",
            self.shard_bits,
            num_columns,
            exact=self.exact or order == 1,
        )


def train_ngram_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    exact: bool = False,
    routed: bool = False,
) -> NgramModel:
    """Train on all n-grams of the full texts and save the model to a new directory accessible to every executor.

    With ``exact``, all 64 bits of each n-gram hash are stored, which nearly doubles the model size.
    See ``score_texts`` for ``routed``.

    A null or empty text contributes only the end token, and duplicate rows are counted each time they occur. Only
    ``text`` is read. Empty input produces a model that treats every token as unknown, with probability 1.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    folder = qualify_path(spark, folder)
    texts = docs.selectExpr(f"{TEXT} AS text")
    if order < 1 or files.is_file(f"{folder}/model.json"):
        raise ValueError(
            "The order must be at least 1, and the folder must not hold a model yet."
        )
    corpus_bytes = text_bytes(texts)
    num_shards = max(corpus_bytes // _SHARD_BYTES, get_shuffle_partitions(spark))
    model = NgramModel(folder, order, (num_shards - 1).bit_length(), exact=exact)
    for current_order in range(order, 0, -1):
        with scratch_folder(spark, "answers") as results_dir:
            higher_order_counts = (
                model.table(current_order + 1) if current_order < order else None
            )
            if higher_order_counts and routed:
                texts = with_stable_order(texts)
                higher_order_counts = _fetch_counts(
                    texts, corpus_bytes, model, current_order + 1, results_dir
                )
            summary = _count_order(texts, model, current_order, higher_order_counts)
        model = replace(
            model, tokens=summary["tokens"], size=model.size + summary["size"]
        )
        model = replace(
            model,
            discounts=(
                _estimate_discounts(*(summary[f"seen_{n}"] for n in range(1, 5))),
                *model.discounts,
            ),
        )
    singletons = summary["seen_1"]
    doubletons = summary["seen_2"]
    root = (
        summary["total"],
        singletons,
        doubletons,
        summary["types"] - singletons - doubletons,
    )
    model = replace(model, root=root, vocabulary=summary["types"])
    files.replace_file(f"{folder}/model.json", [json.dumps(asdict(model)).encode()])
    return model


def score_texts(docs: DataFrame, model: NgramModel, routed: bool = False) -> DataFrame:
    """Add model scores for each full text. Workers look up n-grams in memory-mapped files, so no text is shuffled.

    ``score`` is the text's log10 probability and ``perplexity`` is derived from it. ``n_tokens`` includes the end
    token, and ``n_known`` counts in-vocabulary tokens; all others share the probability of a single unknown token.
    ``unigram_score`` is a baseline log10 probability under a unigram model with add-one smoothing.

    Set ``routed`` if the model's ``size`` exceeds what a worker's disk and page cache can serve. Lookups then run
    eagerly against the model's shards, which gives the same scores at about three times the cost.

    A null or empty text consists of only the end token, and rows are scored independently. Input columns with these
    names are overwritten, and all others are preserved. Empty input returns no rows.
    """
    spark = docs.sparkSession
    orders = range(1, model.order + 1)
    tables = {order: model.table(order) for order in orders}
    if routed:
        use_small_batches(spark)
        docs = with_stable_order(docs.drop(*StructType.fromDDL(_SCORES_SCHEMA).names))
        corpus_bytes = text_bytes(docs)
        tables = {
            order: _fetch_counts(
                docs, corpus_bytes, model, order, new_scratch_path(spark, "answers")
            )
            for order in reversed(orders)
        }

    def make_scorer():
        return partial(
            _score_texts, model, [tables[order].reader() for order in orders]
        )

    return with_text_columns(docs, _SCORES_SCHEMA, make_scorer, _SLICE_BYTES)


def _fetch_counts(
    docs: DataFrame, corpus_bytes: int, model: NgramModel, order: int, results_dir: str
) -> LookupResults:
    """Fetch one order's counts for every slice. All columns are read because they determine batch boundaries."""
    text_idx = [name.lower() for name in docs.columns].index("text")

    def extract_lookup_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        texts = (
            pa.record_batch(
                {"text": batch.column(text_idx).cast(pa.string()).fill_null("")}
            )
            for batch in batches
        )
        return (
            _ngram_hashes(batch["text"], order)[0][-1]
            for batch in slice_batches(texts, _SLICE_BYTES)
        )

    results = LookupResults(model.table(order), results_dir, model.tokens)
    renamed_docs = docs.toDF(*(f"_{i}" for i in range(len(docs.columns))))
    fetch_lookup_results(
        results, renamed_docs, extract_lookup_keys, corpus_bytes // _SLICE_BYTES
    )
    return results


def _count_order(
    texts: DataFrame,
    model: NgramModel,
    order: int,
    longer: HashTable | LookupResults | None,
) -> dict[str, int]:
    """Write one order's table, and return its totals and its counts of adjusted counts."""
    spark = texts.sparkSession
    table = model.table(order)
    shard_placeholders = spark.range(2**model.shard_bits).selectExpr(
        "id AS shard", "0 AS records", "X'' AS parcel"
    )
    partitioner = ShardPartitioner(
        _record_dtype(table),
        2**model.shard_bits,
        lambda records: table.shard_of(records["hash"]),
    )
    count_ngrams = partial(_partial_counts, model, order, longer, partitioner)
    shuffled = partitioner.deliver(
        texts.mapInArrow(count_ngrams, PACKED_RECORDS_SCHEMA)
    ).union(shard_placeholders)
    summary_cols = [
        "size",
        "tokens",
        "types",
        "total",
        *(f"seen_{n}" for n in range(1, 5)),
    ]
    schema = ", ".join(f"{name} bigint" for name in summary_cols)
    summaries = reduce_shards(
        shuffled, partitioner, _sum_by_hash, partial(_write_shard, table), schema
    )
    with shuffles_released(spark):
        return (
            summaries.agg(*(F.sum(name).alias(name) for name in summary_cols))
            .collect()[0]
            .asDict()
        )


def _ngram_hashes(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the n-grams ending at each position (one array per order) and the text offsets.

    Each text begins with a start marker, which serves as context but is not a token. N-grams never extend past it.
    """
    words, offsets = word_hashes(texts)
    padded_offsets = offsets + 2 * np.arange(len(offsets))
    tokens = np.full(padded_offsets[-1], _END, np.uint64)
    tokens[concat_ranges(padded_offsets[:-1] + 1, np.diff(offsets))] = words
    tokens[padded_offsets[:-1]] = _START
    ngrams = [tokens]
    while len(ngrams) < order:
        ngrams.append(mix64(np.roll(ngrams[-1], 1) * GOLDEN_GAMMA + tokens))
        ngrams[-1][padded_offsets[:-1]] = _START
    return ngrams, padded_offsets


def _record_dtype(table: HashTable) -> np.dtype:
    return np.dtype(
        [
            ("hash", "<u8"),
            ("count", "<u4"),
            *((name, "<f4") for name in _SUM_COLUMNS[: table.columns - 1]),
        ]
    )


def _partial_counts(
    model: NgramModel,
    order: int,
    longer: HashTable | LookupResults | None,
    route: ShardPartitioner,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lookup = longer and longer.reader()
    for batch in slice_batches(batches, _SLICE_BYTES):
        ngrams, _ = _ngram_hashes(batch["text"], min(order + 1, model.order))
        is_token = ngrams[0] != _START
        unique_hashes, ngram_idx = np.unique(ngrams[order - 1], return_inverse=True)
        records = np.empty(len(unique_hashes), route.dtype)
        records["hash"], records["count"] = unique_hashes, np.bincount(
            ngram_idx, is_token
        )
        if longer:
            higher_order_counts = lookup(ngrams[order])
            weight = is_token / np.maximum(higher_order_counts[0], 1)
            adjusted = _adjusted_counts(higher_order_counts)
            context_idx = np.roll(ngram_idx, 1)
            records["adjusted"] = np.bincount(ngram_idx, weight)
            records["total"] = np.bincount(context_idx, weight * adjusted)
            counts_of_counts = np.bincount(
                context_idx * 3 + np.clip(adjusted, 1, 3) - 1,
                weight,
                3 * len(unique_hashes),
            )
            records["once"], records["twice"], records["more"] = (
                counts_of_counts.reshape(-1, 3).T
            )
        yield route.parcels(records)


def _sum_by_hash(parts: list[np.ndarray]) -> np.ndarray:
    """Sum records by hash in double precision, returning one record per hash in ascending order."""
    hashes = np.concatenate([part["hash"] for part in parts])
    fields = parts[0].dtype.names[1:]
    sort_idx = np.argsort(hashes, kind="stable")
    ngram_idx = np.empty(len(hashes), np.int64)
    run_offsets = runs(hashes[sort_idx])
    ngram_idx[sort_idx] = parent_indices(run_offsets)
    sums = np.empty(
        len(run_offsets) - 1, [("hash", "<u8"), *((name, "<f8") for name in fields)]
    )
    sums["hash"] = hashes[sort_idx[run_offsets[:-1]]]
    for name in fields:
        sums[name] = np.bincount(
            ngram_idx, np.concatenate([part[name] for part in parts])
        )
    return sums


def _write_shard(table: HashTable, shard: int, sums: np.ndarray) -> pa.RecordBatch:
    counts = np.empty((len(sums), table.columns), np.int64)
    for column, name in zip(counts.T, sums.dtype.names[1:]):
        column[:] = np.rint(sums[name])
    file_size = table.write_shard(shard, sums["hash"], counts)

    adjusted = _adjusted_counts(counts.T)
    summary = {
        "size": file_size,
        "tokens": counts[:, 0].sum(),
        "types": np.count_nonzero(adjusted),
        "total": adjusted.sum(),
    }
    summary |= {f"seen_{n}": np.count_nonzero(adjusted == n) for n in range(1, 5)}
    return pa.record_batch({name: [int(value)] for name, value in summary.items()})


def _adjusted_counts(columns: np.ndarray) -> np.ndarray:
    """Return raw counts for the highest order, and continuation counts (distinct preceding tokens) otherwise."""
    return columns[min(len(columns) - 1, 1)]


def _estimate_discounts(*counts_of_counts: int) -> tuple[float, ...]:
    """Estimate the discounts for adjusted counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        count
        - (count + 1) * ratio * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _score_texts(
    model: NgramModel, tables: list[LookupFn], texts: pa.Array
) -> list[np.ndarray]:
    ngrams, offsets = _ngram_hashes(texts, model.order)
    row_idx = parent_indices(offsets)
    is_token = ngrams[0] != _START

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, values * is_token)

    probs, (total, *counts_of_counts) = (
        np.full(len(row_idx), 1 / (model.vocabulary + 1)),
        model.root,
    )
    for order, (lookup, hashes, discounts) in enumerate(
        zip(tables, ngrams, model.discounts), 1
    ):
        counts = lookup(hashes)
        if order == 1:
            num_known = sum_by_text(counts[0] > 0).astype(np.int64)
            unigram_score = sum_by_text(
                np.log10((counts[0] + 1) / (model.tokens + model.vocabulary + 1))
            )
        # Each position's context is the (n-1)-gram ending at the previous position.
        adjusted = _adjusted_counts(counts)[1:]
        discounted = adjusted - np.array([0, *discounts]).take(adjusted, mode="clip")
        backoff_mass = sum(
            discount * n for discount, n in zip(discounts, counts_of_counts)
        ) + (total == 0)
        probs[1:] = (discounted * (total > 0) + backoff_mass * probs[1:]) / np.maximum(
            total, 1
        )
        if order < model.order:
            total, *counts_of_counts = counts[2:, :-1]
    num_tokens = np.diff(offsets) - 1
    score = sum_by_text(np.log10(probs))
    return [num_tokens, num_known, unigram_score, score, 10 ** (-score / num_tokens)]
