"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is a poor signal for a short item in a long document. Items are therefore
partitioned by size, and each partition is compared with overlapping document windows that are just long enough to
contain its items. Within a partition, the containment threshold translates to a Jaccard threshold, which determines
the number of min-hashes (as in LSH Ensemble, by Zhu, Nargesian, Pu and Miller, 2016). A document whose windows match
an item on two min-hashes is a candidate, and is verified by counting the item's shingles in the full document. The
two matches may come from different windows, so an item is found even if its shingles are scattered.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, regexp_count, when, xxhash64

from isopleth.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
    runs,
    slice_batches,
)
from isopleth.llm.blocks import SideTable
from isopleth.llm.documents import TEXT, select_keyed_texts, drop_rows_by_key
from isopleth.llm.exchange import checkpoint_table
from isopleth.llm.words import shingle_hashes
from isopleth.session import repartition_for_parallelism

INDEX_BYTES = 32 * 2**20
MIN_WORDS = 3

_MIN_HASH_MATCHES = 2
_MIN_LEVEL = 3
_SLICE_BYTES, _SLICES_PER_PASS = 2**20, 32
_PREFILTER_BITS = 20
# Approximate size of one item's signature in the index.
_SIGNATURE_BYTES = 1024
_MATCHES_SCHEMA = "doc_id bigint, row_key binary, item_id bigint, n_shared bigint, n_item_shingles bigint"


class _ContaminationConfig(NamedTuple):
    width: int
    fewest_words: int
    threshold: float
    miss_rate: float


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    index_bytes: int = INDEX_BYTES,
    fewest_words: int = MIN_WORDS,
) -> DataFrame:
    """Find documents that contain at least ``threshold`` of a benchmark item's distinct ``width``-word shingles.

    ``benchmark`` has the columns ``item_id`` and ``text``. Returns one row per match, with ``doc_id``, ``item_id``,
    ``n_shared``, ``n_item_shingles`` and their exact ratio, ``containment``. Clean documents produce no rows. An item
    exactly at the threshold is missed with a probability of about ``miss_rate``.

    Texts are split on ASCII whitespace, A-Z are lowercased, and the full text is searched. An item with fewer than
    ``width`` words is treated as a single shingle of its own width. An item shorter than ``fewest_words`` is too short
    to indicate a leak, so it only matches a document consisting of exactly those words. Texts that are null or contain
    no words never match. Null ids are passed through. Every duplicate document is reported, but duplicate items count
    once. Other columns are ignored, and the result is empty if either input is empty.

    Documents are read once and never shuffled. Executors index the items in blocks of about ``index_bytes``, which
    every task reads from the shared checkpoint directory.
    """
    matches = _matches(
        docs,
        benchmark,
        _ContaminationConfig(width, fewest_words, threshold, miss_rate),
        index_bytes,
    )
    return matches.drop("row_key").withColumn(
        "containment", col("n_shared") / col("n_item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    fewest_words: int = MIN_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving all columns unchanged."""
    matches = _matches(
        docs,
        benchmark,
        _ContaminationConfig(width, fewest_words, threshold, miss_rate),
        INDEX_BYTES,
    )
    return drop_rows_by_key(
        docs, checkpoint_table(matches.select("row_key").distinct(), "contaminated")
    )


def required_num_hashes(similarity: float, miss_rate: float) -> int:
    """Return how many min-hashes give two matches at this Jaccard similarity with probability 1 - ``miss_rate``."""
    count = max(
        math.ceil(math.log(miss_rate) / math.log1p(-similarity)), _MIN_HASH_MATCHES
    )
    while (1 - similarity) ** (count - 1) * (1 + (count - 1) * similarity) > miss_rate:
        count += 1
    return count


def _matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: _ContaminationConfig,
    index_bytes: int,
) -> DataFrame:
    if (
        config.width < 1
        or not 0 < config.threshold <= 1
        or not 0 < config.miss_rate < 1
    ):
        raise ValueError(
            "A shingle has at least one word, and threshold and miss rate are shares above 0."
        )
    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS item_id", f"{TEXT} AS text"
    ).distinct()
    total_bytes = items.selectExpr(
        f"coalesce(sum(2 * octet_length(text) + {_SIGNATURE_BYTES}), 0)"
    ).first()[0]
    n_words = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    n_blocks = total_bytes // index_bytes + 1
    width = when(
        n_words.between(max(config.fewest_words, 1), config.width), n_words
    ).otherwise(config.width)
    bucketed = items.withColumns(
        {"width": width, "block": pmod(xxhash64("item_id", "text"), lit(n_blocks))}
    )
    by_block = repartition_for_parallelism(
        bucketed, "width", "block", at_least=n_blocks
    ).groupBy("width", "block")
    indexed = by_block.applyInArrow(
        lambda group: pa.table({"index": [pickle.dumps(_build_index(group, config))]}),
        "index binary",
    )
    search = partial(
        _search,
        SideTable.of(checkpoint_table(indexed, "item-index")),
        n_blocks == 1,
        config.threshold,
    )
    return select_keyed_texts(docs).mapInArrow(search, _MATCHES_SCHEMA)


def _build_index(items: pa.Table, config: _ContaminationConfig) -> dict:
    """Index items of one shingle width: their shingle sets and, per size partition, sorted min-hashes mapped to items.

    An item in the level-n partition has at most 2^n consecutive shingles. Windows span 2^(n + 1) shingles with a
    stride of 2^n, so any copy of the item lies entirely within one window.
    """
    width = items["width"][0].as_py()
    shingles, offsets = shingle_hashes(items["text"].combine_chunks(), width)
    shingle_sets = [np.unique(hashes) for hashes in np.split(shingles, offsets[1:-1])][
        : items.num_rows
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
    levels = np.maximum(
        np.ceil(np.log2(np.maximum(np.diff(offsets), 1))), _MIN_LEVEL
    ).astype(int)

    partitions = []
    for level in np.unique(levels[sizes > 0]).tolist():
        members = np.flatnonzero((levels == level) & (sizes > 0))
        min_size = int(sizes[members].min())
        # Lower bound on the probability that the item's min-hash is in the document and is also a window's minimum.
        similarity = config.threshold * min_size / (2 ** (level + 1) + min_size)
        values, starts = (
            np.concatenate([shingle_sets[item] for item in members]),
            lengths_to_offsets(sizes[members])[:-1],
        )
        multipliers, hashes32 = _hash_multipliers(
            required_num_hashes(similarity, config.miss_rate)
        ), values.astype(np.uint32)
        signatures = np.stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        prefilter = np.zeros(
            2 ** max(_PREFILTER_BITS, (4 * signatures.size).bit_length()), bool
        )
        prefilter[signatures & (len(prefilter) - 1)] = True
        item_indices = members[np.argsort(signatures, axis=1)].astype(np.int32)
        partitions.append((level, np.sort(signatures, axis=1), item_indices, prefilter))
    return {
        "width": width,
        "item_ids": items["item_id"].combine_chunks(),
        "shingles": np.concatenate([shingles[:0], *shingle_sets]),
        "offsets": lengths_to_offsets(sizes),
        "partitions": partitions,
    }


def _hash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each of which defines a permutation of the 32-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1


def _search(
    index: SideTable, fits: bool, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match texts against the index, reading it once if it ``fits`` in memory and otherwise once per group of slices."""

    def load_blocks() -> Iterator[dict]:
        return (
            pickle.loads(block["index"][0].as_buffer()) for block in index.blocks(1)
        )

    cached_blocks = list(load_blocks()) if fits else []
    texts = slice_batches(batches, _SLICE_BYTES)
    while slices := list(islice(texts, 1 if fits else _SLICES_PER_PASS)):
        get_shingles = cache(
            lambda width: [shingle_hashes(batch["text"], width) for batch in slices]
        )
        for index_block in cached_blocks if fits else load_blocks():
            for batch, (shingles, offsets) in zip(
                slices, get_shingles(index_block["width"])
            ):
                if len(shingles) and index_block["partitions"]:
                    yield _verify_containment(
                        batch, shingles, offsets, index_block, threshold
                    )


def _verify_containment(
    batch: pa.RecordBatch,
    shingles: np.ndarray,
    offsets: np.ndarray,
    index: dict,
    threshold: float,
):
    sizes = np.diff(index["offsets"])
    row, item = _find_candidates(shingles, offsets, index["partitions"], len(sizes))
    n_shared = _count_shared_shingles(shingles, offsets, row, item, index)
    is_match = n_shared / sizes[item] >= threshold
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row[is_match]),
            "row_key": batch["row_key"].take(row[is_match]),
            "item_id": index["item_ids"].take(item[is_match]),
            "n_shared": n_shared[is_match],
            "n_item_shingles": sizes[item[is_match]],
        }
    )


def _find_candidates(
    shingles: np.ndarray, offsets: np.ndarray, partitions: list, n_items: int
) -> tuple[np.ndarray, ...]:
    """Return sorted, distinct (row, item) candidate pairs. A window that spans several texts counts for all of them."""
    hashes32, pairs = shingles.astype(np.uint32), []
    for level, signatures, item_indices, prefilter in partitions:
        stride = 2**level
        padded = np.pad(hashes32, (0, -len(hashes32) % stride + stride), mode="edge")
        columns = np.ascontiguousarray(padded.reshape(-1, stride).T)
        matches = []
        starts = np.arange(0, len(hashes32), stride)
        first_rows = np.searchsorted(offsets, starts, "right") - 1
        row_counts = (
            np.searchsorted(offsets, np.minimum(starts + 2 * stride, len(hashes32)))
            - first_rows
        )
        for multiplier, values, items in zip(
            _hash_multipliers(len(signatures)), signatures, item_indices
        ):
            half_window_mins = (columns * multiplier).min(axis=0)
            min_hashes = np.minimum(half_window_mins[:-1], half_window_mins[1:])
            window = np.flatnonzero(prefilter.take(min_hashes & (len(prefilter) - 1)))
            entry = np.searchsorted(values, min_hashes[window])
            if (
                is_match := values.take(entry, mode="clip") == min_hashes[window]
            ).any():
                window, n_rows = window[is_match], row_counts[window[is_match]]
                hit_keys = concat_ranges(first_rows[window], n_rows) * len(
                    values
                ) + np.repeat(entry[is_match], n_rows)
                row, entry = np.divmod(np.unique(hit_keys), len(values))
                count = np.searchsorted(values, values[entry], "right") - entry
                matches.append(
                    np.repeat(row, count) * n_items + items[concat_ranges(entry, count)]
                )
        pair_keys, match_counts = np.unique(
            np.concatenate([offsets[:0], *matches]), return_counts=True
        )
        pairs.append(pair_keys[match_counts >= _MIN_HASH_MATCHES])
    row, item = np.divmod(np.unique(np.concatenate(pairs)), n_items)
    has_words = offsets[row] < offsets[row + 1]
    return row[has_words], item[has_words]


def _count_shared_shingles(
    shingles: np.ndarray,
    offsets: np.ndarray,
    row: np.ndarray,
    item: np.ndarray,
    index: dict,
):
    """For each (row, item) pair, count the item's shingles in the row's full text. Pairs must be sorted by row."""
    n_shared = np.zeros(len(row), np.int64)
    bounds = runs(row)
    for start, stop in zip(bounds, bounds[1:]):
        doc_shingles = np.sort(shingles[offsets[row[start]] : offsets[row[start] + 1]])
        item_starts = index["offsets"][item[start:stop]]
        sizes = index["offsets"][item[start:stop] + 1] - item_starts
        for first, end in chunk_ranges(lengths_to_offsets(sizes), _SLICE_BYTES):
            item_shingles = index["shingles"][
                concat_ranges(item_starts[first:end], sizes[first:end])
            ]
            present = (
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            )
            n_shared[start + first : start + end] = np.bincount(
                parent_indices(lengths_to_offsets(sizes[first:end])), present
            )
    return n_shared
