import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from isopleth.llm import queries
from isopleth.llm.jaccard_join import drop_near_copies, jaccard_components
from tests.brute.shapes import components
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    broadcast_disabled,
    generate_text,
    shingles,
    collect_multiset,
)
from tests.support import assert_rows_equal, run_sql


def brute_force_jaccard_join(rows: list[tuple], width: int, threshold: str) -> Counter:
    sets = [shingles(text, width) for _, text in rows]
    min_similarity = Fraction(threshold)
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap >= min_similarity * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    degree = Counter(vertex for edge in edges for vertex in edge)
    result = Counter()
    for members in components(set(range(len(rows))), edges):
        component_id = min(
            (rows[n][0] for n in members if rows[n][0] is not None), default=None
        )
        result.update(
            (rows[n][0], len(sets[n]), component_id, degree[n]) for n in members
        )
    return result


def make_near_duplicate_rows() -> list[tuple]:
    """Build rows with near-threshold pairs, a transitive chain, a large cluster, exact duplicates and boilerplate."""
    rng = random.Random(4)
    texts = [generate_text(rng, rng.choice([3, 8, 30, 100, 700])) for _ in range(60)]
    texts += [
        apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 200))
        for text in texts * 2
    ]
    texts.append(generate_text(rng, 150))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    base_text = generate_text(rng, 110)
    footer = generate_text(rng, 40)
    texts += [
        apply_random_edits(rng, base_text, rng.randint(1, 2)) for _ in range(150)
    ] + [base_text] * 200
    texts += [f"{generate_text(rng, rng.randint(1, 12))} {footer}" for _ in range(60)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    ("width", "threshold", "sets_per_block"),
    [(4, "0.85", 512), (1, "0.5", 40), (2, "1", 512)],
)
def test_components_and_degrees_match_brute_force(
    spark, width, threshold, sets_per_block
):
    rows = make_near_duplicate_rows()
    components_df = jaccard_components(
        documents(spark, rows), width, float(threshold), sets_per_block
    )
    assert collect_multiset(components_df) == brute_force_jaccard_join(
        rows, width, threshold
    )


def test_small_blocks_and_salted_joins_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    with broadcast_disabled(spark):
        assert collect_multiset(
            jaccard_components(documents(spark, rows), sets_per_block=16)
        ) == brute_force_jaccard_join(rows, 5, "0.8")


@pytest.mark.parametrize("sets_per_block", [2, 24])
def test_connecting_large_clusters_first_preserves_components(spark, sets_per_block):
    components_df = jaccard_components(
        documents(spark, make_near_duplicate_rows()),
        4,
        0.85,
        sets_per_block,
        count_links=False,
    )
    assert collect_multiset(components_df) == Counter(
        row[:3]
        for row in brute_force_jaccard_join(
            make_near_duplicate_rows(), 4, "0.85"
        ).elements()
    )


def test_deduplication_threshold_is_inclusive(spark):
    def make_range_text(start: int, stop: int) -> str:
        return " ".join(map(str, range(start, stop)))

    rows = [
        (2, make_range_text(0, 23)),
        (1, make_range_text(0, 20)),
        (1, make_range_text(0, 20)),
        (3, make_range_text(50, 73)),
        (4, make_range_text(50, 69)),
    ]
    docs_df = documents(spark, [*rows, (5, None), (6, "")])
    deduped_df = drop_near_copies(docs_df, width=4, threshold=0.85)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4, 5, 6]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.NEAR_DUPLICATE_COMPONENTS_SQL).to_pylist()
    assert_rows_equal(queries.near_copy_report(spark, sample_dir), expected)


def test_report_matches_brute_force(spark, sample_dir, sample_rows):
    expected = Counter(
        row[:3] for row in brute_force_jaccard_join(sample_rows, 4, "0.85").elements()
    )
    assert collect_multiset(queries.near_copy_report(spark, sample_dir)) == expected
