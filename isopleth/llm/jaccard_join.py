"""An exact Jaccard similarity self-join on documents' word shingles, using grouped prefix filtering.

With shingles ordered by ascending frequency, two similar sets must share one of their first few shingles (the prefix).
Sets with the same prefix and size pass or fail that filter together, so they are filtered as one group, and only the
members of candidate group pairs are compared (Bouros, Ge and Mamoulis, 2012).

1. Prune documents whose prefix consists entirely of shingles unique to them, since they cannot match.
2. Deduplicate the remaining shingle sets and compute their prefixes from exact shingle frequencies.
3. Partition the sets into blocks of bounded size. A tile is a pair of blocks that share a prefix shingle.
4. In each tile, filter the group pairs, then expand and verify their members. A tile returns a spanning forest and a
   link count per set, so pairs are never materialized as rows.

When link counts are not needed, large clusters are first connected by sampling a few random blocks per set, and steps
3 and 4 then skip all pairs within the same cluster. The resulting connected components are the same.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from isopleth.geometry.components import (
    connected_components,
    find_component_roots,
    with_component,
)
from isopleth.joins import join_lookup, salted_join
from isopleth.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    runs,
    slice_batches,
)
from isopleth.llm.documents import kept_rows, select_keyed_texts
from isopleth.llm.exchange import (
    PACKED_RECORDS_SCHEMA,
    ShardPartitioner,
    reduce_shards,
    checkpoint_table,
)
from isopleth.llm.row_keys import join_decisions
from isopleth.llm.words import shingle_hashes
from isopleth.session import repartition_for_parallelism, get_shuffle_partitions

SETS_PER_BLOCK = 512

# A large set occupies multiple slots in its block, one per this many shingles.
_SHINGLES_PER_SLOT = 256
_SLICE_BYTES, _SHARD_BYTES = 4 * 2**20, 24 * 2**20
_WORDS_PER_BATCH = 2**20
_NUM_SAMPLES = 3
_OCCURRENCE_DTYPE = np.dtype([("shingle", "<u8"), ("owner", "<i8"), ("alone", "?")])
_UNIQUE_COUNT_DTYPE = np.dtype([("owner", "<i8"), ("private", "<i4")])


@dataclass(frozen=True)
class _SimilarityConfig:
    """Match criteria: sets of ``width``-word shingles are linked if ``whole`` * intersection >= ``part`` * union."""

    width: int
    part: int
    whole: int

    def prefix_length(self, size: int) -> int:
        return size * (self.whole - self.part) // self.whole + 1


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sets_per_block: int = SETS_PER_BLOCK,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    For each input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other rows directly linked to it). Text is split on ASCII whitespace and
    A-Z is lowercased. Shingles and sets are identified by 64-bit hashes.

    Texts are not truncated. A text with fewer than ``width`` words is a single shingle; one that is null or has no
    words has no links. Rows with null or duplicate ids are treated as ordinary documents, but ``component_id`` is null
    only if the component has no non-null id. Other columns are ignored, and empty input returns no rows.

    Identical sets add no extra cost. A cluster of n distinct, mutually similar sets has up to n^2 links to count, and
    that work is distributed over tiles of ``sets_per_block`` by ``sets_per_block``. If ``count_links`` is false,
    ``n_links`` is omitted and the work on such a cluster is linear in n.
    """
    decisions = _resolve_duplicates(
        docs, width, threshold, sets_per_block, count_links
    ).drop("row_key", "kept")
    return decisions if count_links else decisions.drop("n_links")


def drop_near_copies(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the full row with the smallest id in each of the ``jaccard_components``."""
    return kept_rows(
        docs,
        _resolve_duplicates(docs, width, threshold, SETS_PER_BLOCK, count_links=False),
    )


def _resolve_duplicates(
    docs: DataFrame,
    width: int,
    threshold: float,
    sets_per_block: int,
    count_links: bool,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold is above 0 and at most 1."
        )
    likeness = _SimilarityConfig(
        width, *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    texts = select_keyed_texts(docs).withColumn("owner", coalesce("doc_id", lit(0)))
    texts_with_counts = join_decisions(
        texts,
        checkpoint_table(_count_unique_shingles(texts, likeness), "private"),
        "left",
    )
    schema = "row_key binary, doc_id bigint, n_shingles bigint, set_id bigint, shingles array<bigint>"
    doc_sets = checkpoint_table(
        texts_with_counts.mapInArrow(partial(_build_shingle_sets, likeness), schema),
        "shingle-sets",
    )

    sets = (
        doc_sets.filter("set_id IS NOT NULL")
        .groupBy("set_id", col("n_shingles").alias("size"))
        .agg(
            count("*").alias("copies"),
            expr("min(struct(doc_id IS NULL AS nameless, doc_id, row_key)) AS first"),
            any_value("shingles").alias("shingles"),
        )
    )
    sets = checkpoint_table(sets, "distinct-sets")
    prefixes = checkpoint_table(_build_prefixes(sets, likeness), "prefixes")
    clusters = (
        None
        if count_links
        else _find_large_clusters(prefixes, sets, likeness, sets_per_block)
    )
    links = _verified(
        _assign_tiles(
            _assign_blocks(prefixes, "set_id", sets_per_block), clusters, likeness
        ),
        sets,
        likeness,
    )
    if clusters is not None:
        links = links.union(
            clusters.selectExpr("set_id", "family AS root", "0L AS partners")
        )

    labels = _label_components(sets.drop("shingles"), links)
    return join_lookup(doc_sets.drop("shingles"), labels, "set_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "if(first IS NULL, doc_id, first.doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "row_key",
        "first IS NULL OR first.row_key = row_key AS kept",
    )


def _count_unique_shingles(texts: DataFrame, likeness: _SimilarityConfig) -> DataFrame:
    """For each ``row_key`` with a unique id, return a lower bound on the number of shingles unique to that row.

    Documents emit only the shingles in a fixed hash range, sized at 2.5 times the prefix's fraction of a set. That is
    enough to fill a typical document's prefix; a document whose prefix is not filled goes through the full join.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    max_hash = min(
        int(2.5 * (1 - likeness.part / likeness.whole) * 2**64) + 2**58, 2**64 - 1
    )
    owners = checkpoint_table(
        texts.selectExpr("owner", "row_key", "octet_length(text) AS bytes"), "owners"
    )
    num_shards = max(
        (owners.agg(F.sum("bytes")).first()[0] or 0) // _SHARD_BYTES, num_partitions
    )
    by_shingle = ShardPartitioner(
        _OCCURRENCE_DTYPE,
        num_shards,
        lambda records: np.minimum(
            records["shingle"] // (max_hash // num_shards), num_shards - 1
        ),
    )
    by_owner = ShardPartitioner(
        _UNIQUE_COUNT_DTYPE,
        num_partitions,
        lambda records: mix64(records["owner"].astype(np.uint64)) % num_partitions,
    )

    emit_occurrences = partial(_emit_occurrences, likeness.width, max_hash, by_shingle)
    occurrences = by_shingle.deliver(
        texts.select("owner", "text").mapInArrow(
            emit_occurrences, PACKED_RECORDS_SCHEMA
        )
    )
    partial_counts = reduce_shards(
        occurrences,
        by_shingle,
        _merge_occurrences,
        partial(_emit_unique_counts, by_owner),
        PACKED_RECORDS_SCHEMA,
    )
    totals = reduce_shards(
        by_owner.deliver(partial_counts),
        by_owner,
        _sum_unique_counts,
        _counts_to_batch,
        "owner bigint, private bigint",
    )
    unique_owners = (
        owners.groupBy("owner")
        .agg(F.min("row_key").alias("row_key"), count("*").alias("rows"))
        .filter("rows = 1")
    )
    return unique_owners.join(totals.hint("shuffle_hash"), "owner").select(
        "row_key", "private"
    )


def _emit_occurrences(
    width: int,
    reported: int,
    route: ShardPartitioner,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each shingle hash up to ``reported`` once per batch, regardless of how many documents contain it."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        shingles, offsets = shingle_hashes(batch["text"], width)
        sampled_idx = np.flatnonzero(shingles <= reported)
        sampled_idx = sampled_idx[np.argsort(shingles[sampled_idx])]
        shingles = shingles[sampled_idx]
        row_idx = parent_indices(offsets)[sampled_idx]
        run_starts = runs(shingles)[:-1]
        records = np.empty(len(run_starts), _OCCURRENCE_DTYPE)
        records["shingle"], records["owner"] = (
            shingles[run_starts],
            batch["owner"].to_numpy()[row_idx[run_starts]],
        )
        records["alone"] = np.minimum.reduceat(
            row_idx, run_starts
        ) == np.maximum.reduceat(row_idx, run_starts)
        yield route.parcels(records)


def _merge_occurrences(parts: list[np.ndarray]) -> np.ndarray:
    occurrences = np.concatenate(parts)
    sort_idx = np.argsort(occurrences["shingle"], kind="stable")
    run_offsets = runs(occurrences["shingle"][sort_idx])
    merged = occurrences.take(sort_idx[run_offsets[:-1]])
    merged["alone"] &= np.diff(run_offsets) == 1
    return merged


def _emit_unique_counts(
    route: ShardPartitioner, _: int, sightings: np.ndarray
) -> pa.RecordBatch:
    owners, counts = np.unique(
        sightings["owner"][sightings["alone"]], return_counts=True
    )
    records = np.empty(len(owners), _UNIQUE_COUNT_DTYPE)
    records["owner"], records["private"] = owners, counts
    return route.parcels(records)


def _sum_unique_counts(parts: list[np.ndarray]) -> np.ndarray:
    partial_counts = np.concatenate(parts)
    _, first_idx, owner_idx = np.unique(
        partial_counts["owner"], return_index=True, return_inverse=True
    )
    totals = partial_counts.take(first_idx)
    totals["private"] = np.bincount(owner_idx, partial_counts["private"])
    return totals


def _counts_to_batch(_: int, tallies: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: tallies[name].astype(np.int64) for name in _UNIQUE_COUNT_DTYPE.names}
    )


def _build_shingle_sets(
    likeness: _SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's distinct shingle count, plus its shingle set and set id if the row may have a match."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        shingles, offsets = shingle_hashes(batch["text"], likeness.width)
        sizes, sets = [], []
        for hashes, num_unique in zip(
            np.split(shingles.view(np.int64), offsets[1:-1]),
            batch["private"].to_pylist(),
        ):
            hashes.sort()
            hashes = hashes[runs(hashes)[:-1]]
            sizes.append(len(hashes))
            sets.append(
                hashes
                if len(hashes)
                and (num_unique or 0) < likeness.prefix_length(len(hashes))
                else None
            )
        set_ids = [
            hashes if hashes is None else xxhash.xxh3_64_intdigest(hashes) - 2**63
            for hashes in sets
        ]
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_id": pa.array(set_ids, pa.int64()),
                "shingles": pa.array(sets, pa.list_(pa.int64())),
            }
        )


def _build_prefixes(sets: DataFrame, likeness: _SimilarityConfig) -> DataFrame:
    """Return the sets whose ``prefix`` can match, with their ``group_id`` and ``anchor``.

    Shingles unique to a set sort first but cannot match, so they are omitted from its prefix. Near-duplicates that
    differ only in such shingles therefore fall into one group. The anchor is a blocking key that similar sets tend to
    share: the min-hash of the frequent shingles, which an edit can only remove.
    """
    postings = sets.selectExpr("set_id", "size", "explode(shingles) AS shingle")
    shared_shingles = checkpoint_table(
        postings.groupBy("shingle").agg(count("*").alias("sets")).filter("sets > 1"),
        "frequencies",
    )
    ordered = salted_join(postings, shared_shingles, ["shingle"]).groupBy(
        "set_id", "size"
    )
    ordered = ordered.agg(
        expr("sort_array(collect_list(struct(sets, shingle))).shingle AS shared")
    )
    length = f"int(size * {likeness.whole - likeness.part} div {likeness.whole} + 1 - (size - size(shared)))"
    prefix = f"slice(shared, 1, {length})"
    anchor = f"array_min(slice(shared, {length}, size(shared)))"
    prefixes = ordered.filter(f"{length} > 0").selectExpr(
        "set_id", "size", f"{prefix} AS prefix", f"{anchor} AS anchor"
    )
    return prefixes.withColumn("group_id", xxhash64("size", "prefix"))


def _assign_blocks(
    prefixes: DataFrame, salt_col: str, sets_per_block: int
) -> DataFrame:
    """Assign each set a ``block`` by ``anchor``, splitting oversized anchors across blocks using ``salt_col``."""
    slots_expr = f"sum(greatest(size div {_SHINGLES_PER_SLOT}, 1))"
    block_counts = prefixes.groupBy("anchor").agg(
        expr(f"ceil({slots_expr} / {sets_per_block}) AS blocks")
    )
    with_counts = join_lookup(
        prefixes,
        checkpoint_table(block_counts.filter("blocks > 1"), "crowded"),
        "anchor",
        "left",
    )
    block_expr = f"xxhash64(anchor, pmod({salt_col}, coalesce(blocks, 1))) AS block"
    return with_counts.selectExpr("set_id", "size", "prefix", "group_id", block_expr)


def _find_large_clusters(
    prefixes: DataFrame,
    sets: DataFrame,
    likeness: _SimilarityConfig,
    sets_per_block: int,
) -> DataFrame | None:
    """Cluster the sets that have hot prefix shingles, or return None if there are no hot shingles.

    A shingle is hot if it occurs in more than ``sets_per_block`` prefixes. Each such set is compared with the others
    in a few blocks sampled from those of its hot shingles. Verified links determine its cluster id, ``family``.
    """
    postings = prefixes.selectExpr("set_id", "explode(prefix) AS shingle")
    hot_shingles = checkpoint_table(
        postings.groupBy("shingle").count().filter(col("count") > sets_per_block),
        "crowded-shingles",
    )
    if hot_shingles.isEmpty():
        return None
    hot_by_set = join_lookup(postings, hot_shingles, "shingle", "semi").groupBy(
        "set_id"
    )
    samples = (
        prefixes.join(
            hot_by_set.agg(sort_array(collect_list("shingle")).alias("choices")),
            "set_id",
        )
        .withColumn(
            "lot",
            expr(
                f"explode(transform(sequence(1, {_NUM_SAMPLES}), draw -> xxhash64(set_id, draw)))"
            ),
        )
        .withColumn("anchor", expr("choices[pmod(hash(lot), size(choices))]"))
    )
    blocks = _assign_blocks(
        checkpoint_table(samples, "drawn"), "lot", sets_per_block
    ).dropDuplicates(["set_id", "block"])
    links = _verified(
        blocks.selectExpr("*", "block AS low", "block AS high"), sets, likeness
    )
    return connected_components(links.selectExpr("root AS a", "set_id AS b")).toDF(
        "set_id", "family"
    )


def _assign_tiles(
    members: DataFrame, clusters: DataFrame | None, likeness: _SimilarityConfig
) -> DataFrame:
    """Return one row per set and tile (``low``, ``high``) in which the set's group may have a match.

    Matches within a set's own cluster are not searched for. A ``family`` of 0 means the set has no cluster.
    """
    with_cluster = (
        members.withColumn("family", lit(None))
        if clusters is None
        else members.join(clusters, "set_id", "left")
    )
    members = with_cluster.withColumn("family", expr("coalesce(family, 0L)"))
    group_cols = ["block", "group_id", "family"]
    groups = members.groupBy(*group_cols, "size").agg(
        count("*").alias("members"), any_value("prefix").alias("prefix")
    )
    postings = checkpoint_table(
        groups.select("*", explode("prefix").alias("shingle")).drop("prefix"),
        "group-postings",
    )
    index = postings.groupBy(
        "shingle", col("family").alias("sought"), col("block").alias("other")
    ).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.sum("members").alias("holders"),
    )
    index = checkpoint_table(index, "block-index")
    join_keys = ["shingle", "sought"]
    if clusters is None:
        probes = postings.withColumn("sought", col("family"))
    else:
        probes = salted_join(postings, index.select(join_keys).distinct(), ["shingle"])
        probes = probes.filter("sought != family OR family = 0")

    numerator = likeness.part
    denominator = likeness.whole
    size_filter = f"largest * {denominator} >= size * {numerator} AND size * {denominator} >= smallest * {numerator}"
    candidates = (
        salted_join(probes, index, join_keys)
        .filter("other != block OR sought != family OR holders > 1")
        .filter(size_filter)
    )
    tile_members = members.join(
        candidates.select(*group_cols, "other").distinct(), group_cols
    ).drop("family")
    return tile_members.selectExpr(
        "* EXCEPT (other)",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )


def _verified(
    tiles: DataFrame, sets: DataFrame, likeness: _SimilarityConfig
) -> DataFrame:
    """Verify candidates and return each linked set's link count (``partners``) and component ``root`` per tile."""
    tile_sets = repartition_for_parallelism(
        tiles.join(sets.select("set_id", "copies", "shingles"), "set_id"), "low", "high"
    )
    schema = "set_id bigint, root bigint, partners bigint"
    return checkpoint_table(
        tile_sets.groupBy("low", "high").applyInArrow(
            lambda tile: _find_similar_pairs(tile, likeness), schema
        ),
        "links",
    )


def _find_similar_pairs(tile: pa.Table, likeness: _SimilarityConfig) -> pa.Table:
    """Filter a tile's group pairs by size and prefix, then verify the Jaccard similarity of their member pairs."""
    block, sizes, copies = (
        tile[name].to_numpy() for name in ("block", "size", "copies")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    _, representatives, group_idx = np.unique(
        tile["group_id"].to_numpy(), return_index=True, return_inverse=True
    )

    is_candidate = np.zeros((len(representatives), len(representatives)), bool)
    is_candidate[np.ix_(group_idx[left], group_idx[right])] = True
    size_mask = (
        sizes[representatives, None] * likeness.whole
        >= sizes[representatives] * likeness.part
    )
    is_candidate &= size_mask & size_mask.T
    is_candidate[is_candidate] = (
        _intersection_sizes(
            tile["prefix"].take(representatives), *np.nonzero(is_candidate)
        )
        > 0
    )

    rows, columns = np.nonzero(is_candidate[np.ix_(group_idx[left], group_idx[right])])
    left_idx, right_idx = left[rows], right[columns]
    dedup_mask = (left_idx < right_idx) | (block[left_idx] != block[right_idx])
    left_idx = left_idx[dedup_mask]
    right_idx = right_idx[dedup_mask]
    overlap = _intersection_sizes(tile["shingles"], left_idx, right_idx)
    is_match = (
        overlap * likeness.whole
        >= (sizes[left_idx] + sizes[right_idx] - overlap) * likeness.part
    )
    left_idx = left_idx[is_match]
    right_idx = right_idx[is_match]

    link_counts = np.bincount(left_idx, copies[right_idx], len(block)) + np.bincount(
        right_idx, copies[left_idx], len(block)
    )
    roots = tile["set_id"].take(find_component_roots(left_idx, right_idx, len(block)))
    links = pa.table(
        {
            "set_id": tile["set_id"],
            "root": roots,
            "partners": link_counts.astype(np.int64),
        }
    )
    return links.filter(link_counts > 0)


def _intersection_sizes(
    sets: pa.ChunkedArray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of sets, using bitsets over all their elements."""
    sets = sets.combine_chunks()
    unique_elements, element_idx = np.unique(
        sets.flatten().to_numpy(), return_inverse=True
    )
    bitsets = np.zeros((len(sets), len(unique_elements) // 64 + 1), np.uint64)
    word_idx = (
        parent_indices(lengths_to_offsets(sets.value_lengths().to_numpy()))
        * bitsets.shape[1]
        + element_idx // 64
    )
    np.add.at(
        bitsets.ravel(), word_idx, np.uint64(1) << (element_idx % 64).astype(np.uint64)
    )
    sizes = np.empty(len(left_idx), np.int64)
    batch_size = _WORDS_PER_BATCH // bitsets.shape[1] + 1
    for start in range(0, len(left_idx), batch_size):
        pairs = slice(start, start + batch_size)
        sizes[pairs] = np.bitwise_count(
            bitsets[left_idx[pairs]] & bitsets[right_idx[pairs]]
        ).sum(axis=1)
    return sizes


def _label_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's ``n_links`` and the representative row (``first``) of its connected component."""
    with_counts = sets.join(
        links.groupBy("set_id").agg(F.sum("partners").alias("partners")),
        "set_id",
        "left",
    )
    labelled = checkpoint_table(
        with_component(
            with_counts, "set_id", links.selectExpr("root AS a", "set_id AS b")
        ),
        "labelled",
    )
    representatives = checkpoint_table(
        labelled.groupBy("component").agg(F.min("first").alias("first")), "firsts"
    )
    labels = join_lookup(labelled.drop("first"), representatives, "component")
    return checkpoint_table(
        labels.selectExpr(
            "set_id", "first", "copies - 1 + coalesce(partners, 0) AS n_links"
        ),
        "labels",
    )
