import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from isopleth.llm import cover_tree, queries
from isopleth.llm.cover_tree import CoverTree, normalize_vectors, find_linked_nodes
from isopleth.llm.near_vectors import cosine_components, drop_near_duplicate_vectors
from tests.llm.corpus import make_embeddings_df, broadcast_disabled, collect_multiset
from tests.support import assert_rows_equal, run_sql


def make_clustered_vectors(seed: int, num_vectors: int, dim: int) -> np.ndarray:
    """Generate Gaussian clusters ranging from exact duplicates to widely dispersed vectors."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(6, dim))
    stddevs = np.array([0, 0.01, 0.1, 0.3, 0.4, 9])
    cluster_ids = rng.integers(0, 6, num_vectors)
    return centres[cluster_ids] + stddevs[cluster_ids, None] * rng.normal(
        size=(num_vectors, dim)
    )


def vectors() -> list[tuple]:
    """Build clusters, a long chain, pairs at and near the threshold, and invalid, short, huge and duplicate vectors."""
    chain = [
        [0.0] * 8 + [math.cos(0.4 * step), math.sin(0.4 * step)] for step in range(12)
    ]
    near_threshold = [
        [0.0] * 10 + suffix
        for suffix in (
            [1.0],
            [9.0, 3, 3, 1],
            [9.0, -3, -3, -1 - 1e-9],
            [9.0, 3, -3, 1 - 1e-9],
        )
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [1.0],
        [1e300, 1e299],
        [1e-310, 0.0],
    ]
    embeddings = [
        *make_clustered_vectors(1, 500, 8).tolist(),
        *chain,
        *near_threshold,
        *edge_cases,
        *edge_cases,
    ]
    rows = list(
        zip(np.random.default_rng(2).permutation(len(embeddings)).tolist(), embeddings)
    )
    return [
        *rows,
        rows[0],
        (rows[1][0], chain[0]),
        (None, chain[3]),
        (None, [0.0] * 20 + [1.0]),
        (None, None),
    ]


def brute_force_near_duplicates(rows: list[tuple], threshold: float) -> Counter:
    matrix = np.zeros((len(rows), 21))
    for n, (_, vector) in enumerate(rows):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            matrix[n, : len(vector)] = [x / math.hypot(*vector) for x in vector]
    adjacency = (matrix @ matrix.T >= threshold) & np.outer(
        matrix.any(axis=1), matrix.any(axis=1)
    )
    reachability = adjacency = adjacency | np.eye(len(rows), dtype=bool)
    for _ in range(10):
        reachability = reachability.astype(float) @ reachability > 0
    component_ids = [
        min(
            {rows[member][0] for member in np.flatnonzero(reachable)} - {None},
            default=None,
        )
        for reachable in reachability
    ]
    return Counter(
        (row[0], adjacent.sum() - 1, component_id, row[0] == component_id)
        for row, adjacent, component_id in zip(rows, adjacency, component_ids)
    )


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree, _ = CoverTree.of(make_clustered_vectors(1, 3000, 4))
    points = normalize_vectors(tree.vectors)
    for node in np.flatnonzero(tree.size > 1):
        children = tree.first_child[node] + np.arange(tree.children[node])
        node_points = points[tree.start[node] :][: tree.size[node]]
        centres = points[tree.start[children]]
        assert (
            tree.start[children]
            == tree.start[node] + tree.size[children].cumsum() - tree.size[children]
        ).all()
        assert (
            tree.size[children].sum() == len(node_points)
            and np.linalg.norm(node_points - node_points[0], axis=1).max()
            == tree.radius[node]
        )
        if tree.size[children].max() > 1:
            cover_radius = 2.0 ** (math.ceil(math.log2(tree.radius[node])) - 1)
            pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(centres), 1)
            ]
            assert (
                tree.radius[children].max() - 1e-4
                <= cover_radius
                <= pairwise_distances.min(initial=2) + 1e-4
            )


@pytest.mark.parametrize(
    ("width", "threshold"),
    [(1, 0.9), (2, 0.9), (3, -0.5), (8, 0.9), (8, 0.9999), (64, 0.9)],
)
def test_traversal_yields_every_edge_exactly_once(monkeypatch, width, threshold):
    monkeypatch.setattr(cover_tree, "_NODES_AT_ONCE", 37)
    left, other = (
        CoverTree.of(make_clustered_vectors(seed, 400, width))[0] for seed in (1, 2)
    )
    for right in (left, other):
        edge_counts = np.zeros((400, 400), int)
        for a, b in np.concatenate(
            [
                np.column_stack(pairs)
                for pairs in find_linked_nodes(left, right, threshold)
            ]
        ):
            rows, columns = (
                slice(t.start[n], t.start[n] + t.size[n])
                for t, n in ((left, a), (right, b))
            )
            edge_counts[rows, columns] += 1
            edge_counts[columns, rows] += right is left and a != b
        assert (
            edge_counts
            == (
                normalize_vectors(left.vectors) @ normalize_vectors(right.vectors).T
                >= threshold
            )
        ).all()


def test_tight_clusters_are_matched_or_pruned_without_pairwise_comparison(monkeypatch):
    rng = np.random.default_rng(1)
    computed_margins = []
    original_margins = cover_tree._Traversal._margins
    left, right = (
        CoverTree.of(np.eye(64)[np.arange(4000) % 4] + rng.normal(0, 0.01, (4000, 64)))[
            0
        ]
        for _ in "ab"
    )
    monkeypatch.setattr(
        cover_tree._Traversal,
        "_margins",
        lambda *args: computed_margins.append(original_margins(*args))
        or computed_margins[-1],
    )
    assert (
        sum(
            left.size[a] @ right.size[b] for a, b in find_linked_nodes(left, right, 0.9)
        )
        == 4 * 1000**2
    )
    assert sum(margins.size for margins in computed_margins) < 100


def test_components_match_brute_force(spark):
    assert collect_multiset(
        cosine_components(make_embeddings_df(spark, vectors()))
    ) == brute_force_near_duplicates(vectors(), 0.9)


def test_small_trees_and_few_landmarks_match_brute_force(spark):
    with broadcast_disabled(spark):
        components_df = cosine_components(
            make_embeddings_df(spark, vectors(), 7),
            0.95,
            vectors_per_tree=16,
            landmarks=9,
        )
        assert collect_multiset(components_df) == brute_force_near_duplicates(
            vectors(), 0.95
        )


def test_large_duplicate_group_is_partitioned_across_trees_without_expansion(
    spark, writes
):
    duplicates_df = spark.range(30_000).selectExpr(
        "bigint(NULL) AS vec_id", "array(1f, 2f) AS embedding"
    )
    assert collect_multiset(
        cosine_components(duplicates_df, vectors_per_tree=3000)
    ) == {(None, 29_999, None, True): 30_000}
    (degree_increments,) = (
        spark.read.parquet(path).collect() for path, _ in writes if "/gains-" in path
    )
    assert (
        len(degree_increments) == 10 * 10
        and max(node.size for node in degree_increments) < 3300
    )


@pytest.mark.parametrize(("most", "tight"), [(1, 0), (9, 0), (64, 0.2), (5000, 0)])
def test_tree_frontier_covers_every_vector_exactly_once(most, tight):
    tree, _ = CoverTree.of(make_clustered_vectors(1, 3000, 4))
    nodes = tree.crown(most, tight)
    indices = [
        index
        for node in nodes
        for index in range(tree.start[node], tree.start[node] + tree.size[node])
    ]
    assert len(nodes) <= most and sorted(indices) == list(range(3000))


def test_multi_cluster_trees_are_paired_only_if_they_share_a_cluster(spark, writes):
    points = np.eye(21)[np.arange(630) % 21] + np.random.default_rng(1).normal(
        0, 0.02, (630, 21)
    )
    rows = [*enumerate(points.tolist())]
    assert collect_multiset(
        cosine_components(make_embeddings_df(spark, rows), vectors_per_tree=64)
    ) == brute_force_near_duplicates(rows, 0.9)
    (num_tiles,) = (
        spark.read.parquet(path).count() for path, _ in writes if "/tiles-" in path
    )
    assert num_tiles <= 10 + 9


def test_deduplication_keeps_min_id_rows_of_each_component_unchanged(spark):
    embeddings_df = make_embeddings_df(spark, vectors())
    canonical_ids = {
        vec_id
        for vec_id, _, _, is_canonical in brute_force_near_duplicates(vectors(), 0.9)
        if is_canonical
    } | {None}
    expected = [row for row in embeddings_df.collect() if row.vec_id in canonical_ids]
    assert sorted(
        map(repr, drop_near_duplicate_vectors(embeddings_df).collect())
    ) == sorted(map(repr, expected))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [0.0])]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert collect_multiset(cosine_components(make_embeddings_df(spark, rows))) == {
        (n, 0, n, True): 1 for n, _ in rows
    }


def test_report_matches_reference_sql(spark, sample_dir, tmp_path):
    rows = [
        *enumerate(
            [
                *make_clustered_vectors(1, 300, 8).tolist(),
                None,
                [0.0] * 8,
                [math.nan] * 8,
            ]
        )
    ]
    pq.write_table(
        make_embeddings_df(spark, rows).toArrow(), tmp_path / "embeddings.parquet"
    )
    for data_dir in (sample_dir, str(tmp_path)):
        expected = run_sql(data_dir, queries.NEAR_VECTOR_COMPONENTS_SQL)
        actual = queries.near_vector_report(spark, data_dir).toArrow()
        assert actual.schema.types == expected.schema.types
        assert_rows_equal(actual, expected.to_pylist())
