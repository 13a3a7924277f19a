"""Cluster near-duplicate embeddings with an exact cosine similarity self-join over cover trees.

1. Build a cover tree on a bounded sample, the landmarks, to order them so that similar ones are adjacent. Assign
   each vector to its nearest landmark and range-partition that ordering into blocks of bounded size.
2. Build a cover tree for each block and write it to the shared checkpoint folder.
3. Prune tree pairs using the covering radii of each tree's top nodes (its crown). Distribute the remaining pairs
   across tasks for dual-tree traversal (see ``cover_tree``). Each tree pair emits per-node link counts and a spanning
   forest, so vector pairs are never materialised as rows and two blocks of duplicates need only one comparison.
4. Merge the forests into connected components and propagate each node's link count to its vectors.

The landmarks only affect how much is pruned. Every vector is indexed, and no link is missed.
"""

import io
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from isopleth.functions import array_literal
from isopleth.geometry.components import connected_components, find_component_roots
from isopleth.joins import join_lookup
from isopleth.llm.arrays import lengths_to_offsets
from isopleth.llm.blocks import SideTable, rebatch
from isopleth.llm.cover_tree import (
    CoverTree,
    normalize_vectors,
    cosine_to_euclidean,
    find_linked_nodes,
)
from isopleth.llm.exchange import checkpoint_table
from isopleth.llm.vectors import as_matrix, select_vectors, pad_to_width
from isopleth.scratch import new_scratch_path
from isopleth.session import repartition_for_parallelism
from isopleth.sources import files

DEFAULT_VECTORS_PER_TREE = 2**13
DEFAULT_NUM_LANDMARKS = 2**10

_ROWS_AT_ONCE = 1024
_TILES_PER_TASK = 256
_CROWN_NODES = 64
# A point id packs the tree id into the high bits and the vector's position in the tree into this many low bits.
_POSITION_BITS = 32
# Exceeds the rounding error of a distance derived from a double-precision cosine.
_TOLERANCE = 1e-5
_IS_VALID_VECTOR = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)
_NODE_TYPE = pa.struct(
    {"tree": pa.int64(), "centre": pa.list_(pa.float64()), "radius": pa.float64()}
)
_MEMBER_SCHEMA = pa.schema(
    {"point": pa.int64(), "vec_id": pa.int64(), "crown": _NODE_TYPE}
)
_NODE_LINK_SCHEMA = "point bigint, size bigint, links bigint, reached bigint"


def cosine_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    vectors_per_tree: int = DEFAULT_VECTORS_PER_TREE,
    landmarks: int = DEFAULT_NUM_LANDMARKS,
) -> DataFrame:
    """Find connected components, linking rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether the two ids are equal). Similarity is
    computed in double precision. The ``landmarks`` sample size and ``vectors_per_tree`` only affect performance.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Shorter vectors are
    zero-padded. Rows with null or duplicate ids are linked normally; ``component_id`` is null only if every id in the
    component is null, and all rows with their component's id are kept. Other columns are ignored, and empty input
    returns no rows.

    Duplicates and tight clusters are cheap regardless of size. Vectors distributed uniformly over many dimensions
    can't be pruned by radius, so their cost is quadratic in the number of vectors.
    """
    if not -1 <= threshold <= 1 or min(vectors_per_tree, landmarks) < 1:
        raise ValueError("The threshold is a cosine, and the sizes must be positive.")
    folder = new_scratch_path(embeddings.sparkSession, "cover-trees")
    vectors = _with_landmarks(select_vectors(embeddings), landmarks)
    blocks, num_trees = _assign_trees(
        vectors.where("landmark IS NOT NULL"), vectors_per_tree
    )
    by_tree = repartition_for_parallelism(
        blocks, "tree", at_least=num_trees // 4
    ).groupBy("tree")
    members = by_tree.applyInArrow(
        lambda block: _build_tree(folder, threshold, block),
        from_arrow_schema(_MEMBER_SCHEMA),
    )
    members = checkpoint_table(members, "members")

    crowns = checkpoint_table(
        members.where("crown IS NOT NULL").select("crown.*").hint("rebalance"), "crowns"
    )
    find_candidates = partial(_candidate_tree_pairs, SideTable.of(crowns), threshold)
    tree_pairs = checkpoint_table(
        repartition_for_parallelism(crowns, "tree")
        .mapInArrow(find_candidates, "left bigint, right bigint")
        .distinct(),
        "tiles",
    )
    partitioned = repartition_for_parallelism(
        tree_pairs, at_least=min(tree_pairs.count() // _TILES_PER_TASK, 8 * num_trees)
    ).sortWithinPartitions("left")
    node_links = checkpoint_table(
        partitioned.mapInArrow(
            partial(_traverse_tree_pairs, folder, threshold), _NODE_LINK_SCHEMA
        ),
        "gains",
    )

    invalid_vectors = vectors.where("landmark IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        _label_components(members.drop("crown"), node_links)
        .union(invalid_vectors)
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def drop_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9
) -> DataFrame:
    """Deduplicate embeddings, returning the input rows with the smallest id in each of the ``cosine_components``.

    Filtering is by id: rows with a null id are always retained, and rows sharing an id are retained if any is kept.
    """
    by_id = (
        cosine_components(embeddings, threshold)
        .groupBy("vec_id")
        .agg(F.max("kept").alias("kept"))
    )
    duplicate_ids = checkpoint_table(
        by_id.where("NOT kept").select("vec_id"), "dropped"
    )
    keyed_rows = embeddings.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "struct(*) AS row"
    )
    return join_lookup(keyed_rows, duplicate_ids, "vec_id", "anti").select("row.*")


def _with_landmarks(vectors: DataFrame, landmarks: int) -> DataFrame:
    """Add a unique ``row`` id and the nearest ``landmark`` index (null for invalid vectors), then checkpoint."""
    hashed = vectors.where(_IS_VALID_VECTOR).select(
        xxhash64("vec_id", "embedding").alias("draw"), "embedding"
    )
    sample = as_matrix(hashed.orderBy("draw").limit(landmarks).toArrow()["embedding"])[
        0
    ]
    landmark_vectors = normalize_vectors(CoverTree.of(sample)[0].vectors).astype(
        np.float32
    )
    assign_landmarks = partial(
        _nearest_landmarks,
        vectors.sparkSession.sparkContext.broadcast(landmark_vectors),
    )
    assigned = vectors.mapInArrow(
        assign_landmarks,
        f"vec_id bigint, embedding {vectors.dtypes[1][1]}, landmark int",
    )
    return checkpoint_table(
        assigned.withColumn("row", monotonically_increasing_id()), "placed"
    )


def _nearest_landmarks(
    landmarks: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _ROWS_AT_ONCE):
        matrix = as_matrix(batch["embedding"])[0]
        is_valid = matrix.any(axis=1)
        nearest = np.zeros(len(matrix), np.int32)
        width = landmarks.value.shape[1]
        if is_valid.any():
            points = pad_to_width(normalize_vectors(matrix[is_valid]), width)[
                :, :width
            ].astype(np.float32)
            nearest[is_valid] = (points @ landmarks.value.T).argmax(axis=1)
        yield batch.append_column("landmark", pa.array(nearest, mask=~is_valid))


def _assign_trees(vectors: DataFrame, vectors_per_tree: int) -> tuple[DataFrame, int]:
    """Return the vectors with a ``tree`` id, and the tree count. Skewed landmarks are split across trees by hash."""
    counts = dict(vectors.groupBy("landmark").count().collect())
    sizes = np.array(
        [counts.get(landmark, 0) for landmark in range(max(counts, default=0) + 1)]
    )
    num_vectors = max(int(sizes.sum()), 1)
    # Use enough trees that even a small table produces tree pairs for every core.
    num_trees = max(
        ceil(num_vectors / vectors_per_tree),
        ceil(2 * vectors.sparkSession.sparkContext.defaultParallelism**0.5),
    )
    offset, size = (
        array_literal(values.tolist(), "bigint")[col("landmark")]
        for values in (lengths_to_offsets(sizes), sizes)
    )
    vectors = vectors.withColumn("place", offset + pmod(xxhash64("row"), size))
    return (
        vectors.selectExpr(
            f"place div {ceil(num_vectors / num_trees)} AS tree",
            "row",
            "vec_id",
            "embedding",
        ),
        num_trees,
    )


def _build_tree(folder: str, threshold: float, block: pa.Table) -> pa.Table:
    """Build and write a block's cover tree. Rows are sorted first so that task retries write an identical tree."""
    block, tree_id = block.sort_by("row"), block["tree"][0].as_py()
    tree, order = CoverTree.of(as_matrix(block["embedding"])[0])
    buffer = io.BytesIO()
    np.savez(buffer, **tree._asdict())
    files.replace_file(f"{folder}/{tree_id}.npz", [buffer.getbuffer()])
    point_ids = (tree_id << _POSITION_BITS) + np.arange(len(order))
    crown = [None] * len(order)
    for node in tree.crown(_CROWN_NODES, tight=cosine_to_euclidean(threshold) / 2):
        pos = tree.start[node]
        crown[pos] = {
            "tree": tree_id,
            "centre": normalize_vectors(tree.vectors[[pos]])[0],
            "radius": tree.radius[node],
        }
    return pa.table(
        {"point": point_ids, "vec_id": block["vec_id"].take(order), "crown": crown},
        _MEMBER_SCHEMA,
    )


def _candidate_tree_pairs(
    crowns: SideTable, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield tree pairs that may contain links, comparing only their top nodes so that no tree has to be loaded."""
    for left_nodes in rebatch(batches, _ROWS_AT_ONCE):
        for right_nodes in crowns.blocks(_ROWS_AT_ONCE):
            left_centres = as_matrix(left_nodes["centre"])[0]
            right_centres = as_matrix(right_nodes["centre"])[0]
            distances = cosine_to_euclidean(
                pad_to_width(left_centres, right_centres.shape[1])
                @ pad_to_width(right_centres, left_centres.shape[1]).T
            )
            lower_bounds = (
                distances
                - left_nodes["radius"].to_numpy()[:, None]
                - right_nodes["radius"].to_numpy()
            )
            left = left_nodes["tree"].to_numpy()
            right = right_nodes["tree"].to_numpy()
            rows, columns = np.nonzero(
                (lower_bounds <= cosine_to_euclidean(threshold) + _TOLERANCE)
                & (left[:, None] <= right)
            )
            yield pa.record_batch({"left": left[rows], "right": right[columns]})


def _traverse_tree_pairs(
    folder: str, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=2)
    def load_tree(tree_id: int) -> CoverTree:
        return CoverTree(
            **np.load(
                io.BytesIO(b"".join(files.read_blocks(f"{folder}/{tree_id}.npz")))
            )
        )

    for batch in batches:
        for tree_pair in batch.to_pylist():
            yield _find_node_links(
                {tree_id: load_tree(tree_id) for tree_id in tree_pair.values()},
                threshold,
            )


def _find_node_links(trees: dict[int, CoverTree], threshold: float) -> pa.RecordBatch:
    """Return each linked node's centre, size and link count, and the centre of its component's root.

    ``trees`` holds two trees, or one for a self-join. Link counts include each vector's link to itself.
    """
    left, right = (trees[tree_id] for tree_id in (min(trees), max(trees)))
    centres = np.concatenate(
        [
            (tree_id << _POSITION_BITS) + trees[tree_id].start
            for tree_id in sorted(trees)
        ]
    )
    sizes = np.concatenate([trees[tree_id].size for tree_id in sorted(trees)])
    link_counts = np.zeros(len(sizes), np.int64)
    roots = np.arange(len(sizes))
    for left_nodes, right_nodes in find_linked_nodes(left, right, threshold):
        right_nodes = right_nodes + len(sizes) - len(right.size)
        np.add.at(link_counts, left_nodes, sizes[right_nodes])
        np.add.at(
            link_counts, right_nodes, sizes[left_nodes] * (left_nodes != right_nodes)
        )
        if (needs_merge := roots[left_nodes] != roots[right_nodes]).any():
            roots = find_component_roots(
                roots[left_nodes[needs_merge]],
                roots[right_nodes[needs_merge]],
                len(roots),
            )[roots]
    nodes = pa.record_batch(
        {
            "point": centres,
            "size": sizes,
            "links": link_counts,
            "reached": centres[roots],
        }
    )
    return nodes.filter(link_counts > 0)


def _label_components(members: DataFrame, node_links: DataFrame) -> DataFrame:
    """Compute each vector's link count and component id from the node-level links.

    All vectors in a linked node share that node's links, so they belong to the same component as its centre.
    """
    nodes = node_links.groupBy(col("point").alias("centre"), "size").agg(
        F.sum("links").alias("links")
    )
    point_links = nodes.selectExpr(
        "centre", "links", "explode(sequence(centre, centre + size - 1)) AS point"
    )
    edges = node_links.selectExpr("reached AS a", "point AS b").union(
        point_links.select("centre", "point")
    )
    components = connected_components(edges).toDF("point", "part")
    link_counts = point_links.groupBy("point").agg(
        (F.sum("links") - 1).alias("n_links")
    )
    labelled = checkpoint_table(
        members.join(link_counts, "point", "left").join(components, "point", "left"),
        "labelled",
    )
    linked = labelled.where("part IS NOT NULL")
    component_ids = checkpoint_table(
        linked.groupBy("part").agg(F.min("vec_id").alias("component_id")), "firsts"
    )
    singletons = labelled.where("part IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return singletons.union(
        join_lookup(linked, component_ids, "part").select(*singletons.columns)
    )
