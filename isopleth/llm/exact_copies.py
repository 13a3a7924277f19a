"""Exact deduplication with counting quotient filters.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space, and each shard's filters
are then merged losslessly. A fingerprint with a count of one guarantees that its text is unique. Only the remaining
texts are shuffled and compared byte by byte.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lower, row_number, struct

from isopleth.joins import join_lookup
from isopleth.llm import quotient_filter
from isopleth.llm.arrays import binary_column, flat, runs, slice_batches
from isopleth.llm.documents import kept_rows, select_keyed_texts
from isopleth.llm.exchange import checkpoint_table
from isopleth.llm.quotient_filter import QuotientFilter
from isopleth.llm.row_keys import join_decisions

_FINGERPRINTS_PER_SHARD = 1_000_000
_SLICE_BYTES = 8 * 2**20
_DIGESTS_SCHEMA = "doc_id bigint, row_key binary, digest binary, fingerprint bigint"


def find_exact_duplicate_groups(
    docs: DataFrame, fingerprint_bits: int = 56, copies_per_task: int = 128
) -> DataFrame:
    """Group documents whose full texts are identical after ASCII lowercasing.

    Returns one row per input row, with ``doc_id``, ``keep_id`` (the largest id in its group), ``group_size``, ``kept``
    and ``text_sha256`` (of the lowercased text). Lowering ``fingerprint_bits`` causes more texts to be compared but
    never changes the result. Texts that share a fingerprint are salted into buckets of about ``copies_per_task`` rows.

    Null text is treated as empty. Exactly one row per group is kept, even if its largest id is duplicated; a null id
    counts as the smallest. Other columns are ignored, and an empty input gives an empty result.
    """
    return _resolve_duplicates(docs, fingerprint_bits, copies_per_task).drop("row_key")


def drop_exact_copies(
    docs: DataFrame, fingerprint_bits: int = 56, copies_per_task: int = 128
) -> DataFrame:
    """Return the rows that ``find_exact_duplicate_groups`` marks as kept, leaving all columns unchanged."""
    return kept_rows(docs, _resolve_duplicates(docs, fingerprint_bits, copies_per_task))


def _resolve_duplicates(docs: DataFrame, bits: int, copies_per_task: int) -> DataFrame:
    if not 2 <= bits <= 63:
        raise ValueError("Fingerprints have 2 to 63 bits.")
    texts = select_keyed_texts(docs)
    digests = checkpoint_table(
        texts.mapInArrow(partial(_compute_digests, bits, False), _DIGESTS_SCHEMA),
        "digests",
    )
    duplicates = checkpoint_table(
        _find_duplicate_fingerprints(digests, bits), "repeated"
    )

    unique = join_lookup(digests, duplicates, "fingerprint", "anti").selectExpr(
        "row_key",
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "digest",
    )
    candidates = checkpoint_table(
        join_lookup(digests, duplicates, "fingerprint")
        .select("row_key", "copies")
        .distinct(),
        "suspects",
    )
    candidate_texts = join_decisions(texts, candidates).select(
        "doc_id", "row_key", "text", "copies"
    )
    lowercased = candidate_texts.mapInArrow(
        partial(_compute_digests, bits, True),
        f"{_DIGESTS_SCHEMA}, content binary, copies bigint",
    )
    decisions = unique.unionByName(
        _verified(
            checkpoint_table(lowercased, "suspect-texts"), copies_per_task
        ).select(*unique.columns)
    )
    return decisions.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def _find_duplicate_fingerprints(digests: DataFrame, bits: int) -> DataFrame:
    shards = max(
        digests.count() // _FINGERPRINTS_PER_SHARD,
        digests.sparkSession.sparkContext.defaultParallelism,
    )
    build_filters = partial(_build_partition_filters, bits, shards)
    filters = digests.select("fingerprint").mapInArrow(
        build_filters, f"shard bigint, {quotient_filter.SCHEMA}"
    )
    return filters.groupBy("shard").applyInArrow(
        _merge_duplicate_counts, "fingerprint bigint, copies bigint"
    )


def _verified(candidates: DataFrame, copies_per_task: int) -> DataFrame:
    """Verify candidates by grouping on their content. The filter's count sets the number of salts for the join back."""
    n_salts = f"(copies - 1) div {copies_per_task} + 1"
    groups = candidates.groupBy("fingerprint", "copies", "content").agg(
        F.max(struct("doc_id", "row_key")).alias("last"), count("*").alias("group_size")
    )
    salted_groups = groups.withColumn(
        "salt", expr(f"explode(sequence(0, {n_salts} - 1))")
    ).drop("copies")
    join_keys = ["fingerprint", "salt", "content"]
    members = candidates.withColumn(
        "salt", expr(f"pmod(xxhash64(row_key), {n_salts})")
    ).join(salted_groups, join_keys)
    is_first = (
        row_number().over(
            Window.partitionBy(*join_keys).orderBy(desc("doc_id"), desc("row_key"))
        )
        == 1
    )
    return members.withColumns(
        {
            "keep_id": col("last.doc_id"),
            "kept": is_first & expr("row_key = last.row_key"),
        }
    )


def _compute_digests(
    bits: int, with_content: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        data, offsets = flat(pc.ascii_lower(batch["text"]))
        digests = [
            hashlib.sha256(data[start:stop]).digest()
            for start, stop in zip(offsets, offsets[1:])
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "digest": pa.array(digests, pa.binary()),
            "fingerprint": (
                np.frombuffer(b"".join(digests), "<u8")[::4] >> 64 - bits
            ).astype(np.int64),
        }
        if with_content:
            columns |= {
                "content": binary_column(data, offsets),
                "copies": batch["copies"],
            }
        yield pa.record_batch(columns)


def _build_partition_filters(
    bits: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = [batch["fingerprint"].to_numpy() for batch in batches if batch.num_rows]
    if not columns:
        return
    fingerprints, counts = np.unique(
        np.concatenate(columns).astype(np.uint64), return_counts=True
    )
    shard_ids = fingerprints % shards
    order = np.argsort(shard_ids, kind="stable")
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": int(shard_ids[idx[0]]),
                **QuotientFilter.of(fingerprints[idx], counts[idx], bits)._asdict(),
            }
            for idx in np.split(order, runs(shard_ids[order])[1:-1])
        ]
    )


def _merge_duplicate_counts(filters: pa.Table) -> pa.Table:
    merged = QuotientFilter.merged(
        QuotientFilter(**row) for row in filters.drop_columns("shard").to_pylist()
    )
    fingerprints, counts = merged.entries()
    return pa.table(
        {"fingerprint": fingerprints.astype(np.int64), "copies": counts}
    ).filter(counts > 1)
