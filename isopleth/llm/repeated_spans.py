"""Remove every repeated substring from a corpus by merging the Burrows-Wheeler transforms (BWTs) of its shards.

A window is a substring of the minimum repeat length. A single merge over the whole corpus could not be distributed,
so the work is first partitioned in a way that keeps identical windows together:

1. A window's anchor is its minimizer: the lowest hash among its fixed-length substrings. Identical windows have the
   same anchor. Adjacent windows with the same anchor form a segment, and segments with a unique anchor are dropped.
2. The remaining segments are deduplicated and partitioned by anchor into buckets of bounded size. Each bucket is split
   into a few shards, and each shard's suffixes are sorted to build its BWT.
3. The BWTs of a bucket are merged. Longest common prefix (LCP) lengths identify the intervals of suffixes that match
   for a full window, and the windows in those intervals are the repeats.

The BWTs use symbols of up to eight bytes, aligned at the anchor. A window is then a run of full symbols with a partial
symbol at each end, and the two partial symbols are packed into one integer. If an anchor is skewed, with too many
segments for one task, its segments are processed recursively using longer substrings as anchors.

Passages shared between documents are found in the same way, with each word encoded as a four-byte hash. In that case
every segment records its source document as its owner, and a window counts only if it has two distinct owners.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    struct,
    when,
)

from isopleth.joins import join_lookup
from isopleth.llm import bwt
from isopleth.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column,
    flat,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
    runs,
    slice_batches,
)
from isopleth.llm.documents import select_keyed_texts
from isopleth.llm.exchange import shuffles_released, checkpoint_table
from isopleth.llm.row_keys import join_decisions
from isopleth.llm.words import word_hashes
from isopleth.scratch import materialized
from isopleth.session import (
    repartition_for_parallelism,
    run_concurrently,
    get_shuffle_partitions,
)

SEGMENTS_PER_ANCHOR = 4096

_CHUNK_SIZE = 2**18
_SLICE_BYTES = 2 * 2**20
_BUCKET_BYTES = 384 * 2**10
_SHARD_BYTES = 64 * 2**10
_WORD_DTYPE = np.dtype("<u4")
_TEXT_SCHEMA = "key binary, owner bigint, copied boolean, text binary"
_SEGMENT_SCHEMA = "key binary, owner bigint, copied boolean, start bigint, windows int, anchor_at int, anchor bigint, digest binary"
# Whether a group of rows counts as a repeat. Null owners are treated as distinct, even from each other.
_IS_DUPLICATED = (
    "bool_or(copied) OR coalesce(min(owner) != max(owner), count(*) > 1) AS copied"
)

BatchReader = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class _WindowLayout:
    """Windows of ``length`` bytes that start every ``step`` bytes, each with ``reach`` candidate anchor substrings."""

    length: int
    step: int
    reach: int

    @classmethod
    def of(cls, length: int, step: int = 1) -> Self:
        """Build a layout whose ``reach`` is a power of two and whose anchors span at least a third of a window."""
        return cls(
            length, step, 2 ** max((2 * length // step // 3).bit_length() - 1, 0)
        )

    @property
    def width(self) -> int:
        """The symbol width in bytes."""
        return math.gcd(self.length, 8)


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 400,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs elsewhere in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start`` and exclusive ``end`` in UTF-8
    bytes) and ``kept`` for every row. ``kept`` is binary because a span boundary may fall inside a character. All
    occurrences are removed, including those that overlap or lie in the same document. Matches never cross document
    boundaries and are evaluated against the original input.

    If ``passage_words`` is set, an extra ``shared`` column holds the maximal ranges of word indices covered by
    passages of that many words that also occur in *another* document, regardless of their length in bytes. Words are
    split on ASCII whitespace with A-Z lowercased, and rows with the same id and text count as one document. These
    ranges are reported but not removed.

    Texts are never truncated, and null text is treated as empty. Rows with a null or duplicate id are processed like
    any other, so duplicate rows match each other. Other columns are ignored, and empty input returns no rows.
    """
    if length < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError(
            "A repeat has at least one byte, and a passage at least one word."
        )
    texts = select_keyed_texts(docs).withColumnRenamed("row_key", "key")

    def find_repeated_spans() -> DataFrame:
        unowned = texts.selectExpr(
            "key", "bigint(NULL) AS owner", "false AS copied", "binary(text) AS text"
        )
        return _merge_windows(
            _find_repeated_windows(
                unowned, _WindowLayout.of(length), segments_per_anchor
            ),
            length,
            "spans",
        )

    def find_shared_passages() -> DataFrame:
        owned = texts.selectExpr(
            "key", "xxhash64(doc_id, text) AS owner", "false AS copied", "text"
        )
        layout = _WindowLayout.of(
            passage_words * _WORD_DTYPE.itemsize, step=_WORD_DTYPE.itemsize
        )
        windows = _find_repeated_windows(
            owned, layout, segments_per_anchor, _encode_word_hashes
        )
        word_windows = windows.selectExpr(
            "key",
            *(f"{bound} div {layout.step} AS {bound}" for bound in ("first", "last")),
        )
        return _merge_windows(word_windows, passage_words, "shared")

    spans = run_concurrently(
        docs.sparkSession,
        find_repeated_spans,
        *([find_shared_passages] if passage_words else []),
    )
    spans = checkpoint_table(
        reduce(lambda left, right: left.join(right, "key", "full"), spans), "spans"
    )
    span_fields = ", ".join(
        f"{name} array<struct<start: bigint, end: bigint>>"
        for name in spans.columns[1:]
    )
    annotated = join_decisions(texts, spans, "left", "key").selectExpr(
        "doc_id", "binary(text) text", *spans.columns[1:]
    )
    return annotated.mapInArrow(
        _remove_spans, f"doc_id bigint, n_bytes bigint, {span_fields}, kept binary"
    )


def _merge_windows(windows: DataFrame, length: int, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent windows into a sorted list of spans for each ``key``."""
    preceding = (
        Window.partitionBy("key")
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(
        coalesce(col("first") > F.max("last").over(preceding) + length, lit(True)),
        col("first"),
    )
    with_starts = windows.withColumn("opens", span_start)
    filled = with_starts.withColumn(
        "start",
        F.max("opens").over(preceding.rowsBetween(Window.unboundedPreceding, 0)),
    )
    merged = filled.groupBy("key", "start").agg((F.max("last") + length).alias("end"))
    return merged.groupBy("key").agg(
        expr(f"sort_array(collect_list(struct(start, end))) AS {output_col}")
    )


def _find_repeated_windows(
    texts: DataFrame,
    layout: _WindowLayout,
    segments_per_anchor: int,
    reader: BatchReader = iter,
) -> DataFrame:
    """Return the start offsets of the ``first`` and ``last`` repeated window in each segment.

    ``reader`` must turn ``texts`` into batches with ``_TEXT_SCHEMA``. The two offsets are less than a window apart, so
    those two windows cover every window between them.
    """
    spark = texts.sparkSession
    all_segments = texts.mapInArrow(
        lambda batches: _split_into_segments(layout, reader(batches)), _SEGMENT_SCHEMA
    )
    with shuffles_released(spark), materialized(all_segments, "segments") as segments:
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(expr(_IS_DUPLICATED), count("*").alias("uses"))
            .filter("copied")
        )
        candidates = checkpoint_table(
            _joined(
                segments, repeated_anchors.drop("copied"), "anchor", segments_per_anchor
            ),
            "suspects",
        )
    distinct = candidates.groupBy("digest", "anchor", "anchor_at", "windows").agg(
        expr(_IS_DUPLICATED),
        count("*").alias("uses"),
        F.min(struct("key", "start", "owner")).alias("place"),
    )
    segment_counts = checkpoint_table(
        distinct.select("*", "place.*").drop("place"), "distinct-segments"
    )
    distinct = segment_counts.drop("uses")

    # With a reach of 1 the anchor is the whole window, and identical segments are already deduplicated.
    is_skewed = lit(layout.reach > 1) & (col("count") > segments_per_anchor)
    skewed_anchors = checkpoint_table(
        distinct.groupBy("anchor").count().filter(is_skewed).select("anchor"), "crowded"
    )
    unskewed = join_lookup(distinct, skewed_anchors, "anchor", "anti")
    total_bytes = unskewed.selectExpr(
        f"coalesce(sum(windows + {layout.length}), 0)"
    ).first()[0]
    bucket = pmod(
        "anchor", lit(max(total_bytes // _BUCKET_BYTES, get_shuffle_partitions(spark)))
    )
    bucketed = (
        _with_segment_text(unskewed, texts, layout, reader)
        .withColumn("bucket", bucket)
        .drop("anchor")
    )
    buckets = repartition_for_parallelism(
        bucketed, "bucket", at_least=total_bytes // (64 * _BUCKET_BYTES)
    ).groupBy("bucket")
    repeats = buckets.applyInArrow(
        lambda group: _find_bucket_repeats(group, layout),
        "digest binary, first bigint, last bigint",
    )
    if not skewed_anchors.isEmpty():
        skewed = _with_segment_text(
            join_lookup(distinct, skewed_anchors, "anchor", "semi"),
            texts,
            layout,
            reader,
        )
        skewed = checkpoint_table(
            skewed.selectExpr("digest AS key", "owner", "copied", "text"),
            "crowded-segments",
        )
        skewed_repeats = _find_repeated_windows(
            skewed,
            replace(layout, reach=max(layout.reach // 16, 1)),
            segments_per_anchor,
        )
        repeats = repeats.union(
            skewed_repeats.groupBy("key").agg(F.min("first"), F.max("last"))
        )
    repeats = segment_counts.select("digest", "uses").join(
        repeats.distinct().hint("shuffle_hash"), "digest"
    )
    occurrences = _joined(
        candidates.select("digest", "key", "start"),
        repeats,
        "digest",
        segments_per_anchor,
    )
    return occurrences.selectExpr(
        "key", "start + first AS first", "start + last AS last"
    )


def _joined(
    segments: DataFrame, key_stats: DataFrame, join_key: str, skew_threshold: int
) -> DataFrame:
    """Join segments to ``key_stats``, handling keys with over ``skew_threshold`` ``uses`` separately to avoid skew."""
    key_stats = checkpoint_table(key_stats, f"by-{join_key}")
    hot_keys = checkpoint_table(
        key_stats.filter(col("uses") > skew_threshold).drop("uses"), "hot"
    )
    lookup = key_stats.drop("uses").hint("shuffle_hash")
    if hot_keys.isEmpty():
        return segments.join(lookup, join_key)
    return join_lookup(segments, hot_keys, join_key).union(
        join_lookup(segments, hot_keys, join_key, "anti").join(lookup, join_key)
    )


def _with_segment_text(
    segments: DataFrame, texts: DataFrame, layout: _WindowLayout, reader: BatchReader
) -> DataFrame:
    """Add each segment's ``text``. Segments are joined onto the texts to avoid shuffling the texts."""
    segment_list = collect_list(struct(*segments.drop("key").columns)).alias("segments")
    segments_by_key = checkpoint_table(
        segments.groupBy("key").agg(segment_list), "wanted"
    )
    texts_with_segments = join_decisions(
        texts.select("key", "text"), segments_by_key, key="key"
    )
    schema = segments.drop("key", "start").schema.toNullable().add("text", "binary")
    return texts_with_segments.mapInArrow(
        lambda batches: _extract_segments(layout, reader(batches)), schema
    )


def _encode_word_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        hashes, offsets = word_hashes(batch["text"])
        yield batch.drop_columns("text").append_column(
            "text", binary_column(hashes.astype(_WORD_DTYPE), offsets)
        )


def _split_into_segments(
    layout: _WindowLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments in bounded chunks. ``windows`` is the last window's offset in its segment plus 1."""
    step = layout.step
    powers = np.full(_CHUNK_SIZE + layout.length, GOLDEN_GAMMA).cumprod()
    inverse_powers = (
        np.full(
            _CHUNK_SIZE + layout.length, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64
        ).cumprod()
        * GOLDEN_GAMMA
    )
    for batch in slice_batches(batches, _CHUNK_SIZE):
        data, offsets = flat(batch["text"])
        for base in range(0, len(data) - layout.length + 1, _CHUNK_SIZE):
            chunk = data[base : base + _CHUNK_SIZE + layout.length - 1]
            anchor_len = layout.length - (layout.reach - 1) * step
            sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum((chunk + np.uint64(1)) * powers[: len(chunk)], out=sums[1:])
            hashes = (
                sums[anchor_len::step] - sums[:-anchor_len:step]
            ) * inverse_powers[: len(sums) - anchor_len : step]
            minimizers = _minimizer_positions(hashes, layout.reach)

            text_starts = (
                offsets[(offsets > base) & (offsets < base + len(minimizers) * step)]
                - base
            )
            bounds = np.union1d(runs(minimizers) * step, text_starts) + base
            row = np.searchsorted(offsets, bounds[:-1], "right") - 1
            windows = (
                np.minimum(bounds[1:] - step, offsets[row + 1] - layout.length)
                + 1
                - bounds[:-1]
            )
            starts, row, windows = (
                bounds[:-1][windows > 0],
                row[windows > 0],
                windows[windows > 0],
            )
            spans = zip(
                starts.tolist(), (starts + windows + layout.length - 1).tolist()
            )
            anchors = minimizers[(starts - base) // step]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row)
                        for name in ("key", "owner", "copied")
                    },
                    "start": starts - offsets[row],
                    "windows": windows.astype(np.int32),
                    "anchor_at": (anchors * step + base - starts).astype(np.int32),
                    "anchor": hashes[anchors].view(np.int64),
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(data[a:b]) for a, b in spans],
                        pa.binary(),
                    ),
                }
            )


def _minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of hashes, comparing their top 40 bits."""
    index_mask = np.uint64(2**24 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    for level in range(window_size.bit_length() - 1):
        minima = np.minimum(minima[: -(2**level)], minima[2**level :])
    return (minima & index_mask).view(np.int64)


def _extract_segments(
    layout: _WindowLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode ``segments`` into one row per segment, with its bytes as ``text``, in batches of bounded size."""
    for batch in batches:
        data, offsets = flat(batch["text"])
        segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
        starts = (
            np.repeat(offsets[:-1], batch["segments"].value_lengths())
            + segments["start"].to_numpy()
        )
        sizes = segments["windows"].to_numpy() + layout.length - 1
        for start, stop in chunk_ranges(lengths_to_offsets(sizes), _SLICE_BYTES):
            chunk = slice(start, stop)
            text = binary_column(
                data[concat_ranges(starts[chunk], sizes[chunk])],
                lengths_to_offsets(sizes[chunk]),
            )
            yield segments[chunk].drop_columns("start").append_column("text", text)


def _build_bwt_shards(
    bucket: pa.Table, left_pad: np.ndarray, width: int
) -> tuple[bwt.Shards, np.ndarray]:
    """Return a bucket's BWT shards and its segment lengths in symbols.

    Each segment is padded with ``left_pad`` bytes on the left and up to the next symbol boundary on the right.
    """
    data, offsets = flat(bucket["text"])
    lengths = (np.diff(offsets) + left_pad) // width + 1
    shard_ids = offsets[:-1] // _SHARD_BYTES
    padded = np.zeros(lengths.sum() * width, np.uint8)
    padded[
        concat_ranges(
            lengths_to_offsets(lengths)[:-1] * width + left_pad, np.diff(offsets)
        )
    ] = data
    symbols, is_head = bwt.transform(padded.view(f"<u{width}"), lengths, shard_ids)
    return (
        bwt.Shards(symbols, is_head, lengths_to_offsets(lengths + 1)[runs(shard_ids)]),
        lengths,
    )


def _find_bucket_repeats(bucket: pa.Table, layout: _WindowLayout) -> pa.Table:
    """Merge a bucket's shards and return each segment's first and last repeated window."""
    left_pad = -bucket["anchor_at"].to_numpy() % layout.width
    shards, lengths = _build_bwt_shards(bucket, left_pad, layout.width)
    full_symbols = layout.length // layout.width - 1
    interleave, lcp = shards.merge(full_symbols)
    text, starts = shards.invert(lengths)

    # Each suffix represents the windows that start in the preceding symbol.
    prev_pos = starts[interleave] - 1
    interval = np.cumsum(lcp < full_symbols)
    offsets = lengths_to_offsets(lengths)
    prev_pos, interval = prev_pos[prev_pos >= 0], interval[prev_pos >= 0]
    segment_idx = parent_indices(offsets)[prev_pos]
    window_start = (prev_pos - offsets[segment_idx]) * layout.width - left_pad[
        segment_idx
    ]
    limit, copied = (
        bucket[name].to_numpy()[segment_idx] for name in ("windows", "copied")
    )
    owner = bucket["owner"].fill_null(0).to_numpy()[segment_idx]
    is_unowned = bucket["owner"].null_count > 0
    is_candidate = copied | (np.bincount(interval)[interval] > 1)

    first = np.full(len(bucket), np.iinfo(np.int64).max)
    last = np.full(len(bucket), -1)
    for byte_offset in range(0, layout.width, layout.step):
        rows = np.flatnonzero(
            is_candidate
            & (window_start >= -byte_offset)
            & (window_start < limit - byte_offset)
        )
        prefix_mask = text.dtype.type(256**byte_offset - 1)
        packed_ends = (
            text[prev_pos[rows]] & ~prefix_mask
            | text[prev_pos[rows] + full_symbols + 1] & prefix_mask
        )
        order = np.lexsort((packed_ends, interval[rows]))
        rows = rows[order]
        packed_ends = packed_ends[order]
        equals_next = (packed_ends[:-1] == packed_ends[1:]) & (
            interval[rows[:-1]] == interval[rows[1:]]
        )
        group_ids = lengths_to_offsets(~equals_next)[: len(rows)]
        is_repeated = np.zeros(len(rows), bool)
        is_repeated[
            group_ids[1:][
                equals_next & (is_unowned | (owner[rows[:-1]] != owner[rows[1:]]))
            ]
        ] = True
        is_repeated[group_ids[copied[rows]]] = True
        repeated = rows[is_repeated[group_ids]]
        np.minimum.at(
            first, segment_idx[repeated], window_start[repeated] + byte_offset
        )
        np.maximum.at(last, segment_idx[repeated], window_start[repeated] + byte_offset)
    return pa.table({"digest": bucket["digest"], "first": first, "last": last}).filter(
        last >= 0
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        span_cols = {name: batch[name].fill_null([]) for name in batch.schema.names[2:]}
        (data, text_offsets), spans = flat(batch["text"]), span_cols["spans"].flatten()
        span_offsets = lengths_to_offsets(span_cols["spans"].value_lengths().to_numpy())
        starts = spans.field("start").to_numpy()
        ends = spans.field("end").to_numpy()
        bounds = (
            np.stack([starts, ends], axis=1)
            + text_offsets[parent_indices(span_offsets), None]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(data)),
        )
        deduplicated = binary_column(
            data[keep_mask],
            text_offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(text_offsets),
                **span_cols,
                "kept": deduplicated,
            }
        )
