import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from isopleth.llm import lexical_search, queries
from isopleth.llm.arrays import lengths_to_offsets
from isopleth.llm.lexical_search import TermBitmaps, search_documents
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    ascii_lower,
    broadcast_disabled,
    generate_text,
    collect_multiset,
)
from tests.support import assert_rows_equal, run_sql


def terms(text: str | None) -> Counter:
    return Counter(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
    )


def brute_force_bm25(
    rows: list[tuple], query_rows: list[tuple], top_k: int, k1: int, b: int
) -> Counter:
    docs = [(doc_id, terms(text)) for doc_id, text in rows if terms(text)]
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    total_terms = sum(tf.total() for _, tf in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    length_norms = [
        k1 * (100 - b + b * tf.total() * len(docs) // total_terms) for _, tf in docs
    ]
    result = Counter()
    for item_id, text in query_rows:
        query_terms = terms(text).keys()
        scored = [
            (
                doc_id,
                sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + length_norm))
                    for t in query_terms & tf.keys()
                ),
            )
            for (doc_id, tf), length_norm in zip(docs, length_norms)
        ]
        ranked = sorted(scored, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))[
            :top_k
        ]
        result.update(
            (item_id, rank, *hit) for rank, hit in enumerate(ranked, 1) if hit[1] > 0
        )
    return result


def make_queries_df(spark, rows: list[tuple]):
    return documents(spark, rows, 2).withColumnRenamed("doc_id", "item_id")


def make_search_corpus() -> tuple[list[tuple], list[tuple]]:
    """Build document and query rows: random texts, many duplicates with tied scores, and edge cases in both."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 30)
    rows = [
        (n, duplicate_text if n % 3 == 0 else generate_text(rng, rng.randint(1, 200)))
        for n in range(300)
    ]
    rows += [
        (None, duplicate_text),
        (300, "a-b_c,d@e[f`g{h/1:2\x7fi"),
        *make_edge_case_rows(30_000),
    ]
    query_rows = [
        *enumerate(
            generate_text(rng, size) for size in (1, 2, 8, 30, 63, 64, 65, 130, 400)
        ),
        (10, duplicate_text),
    ]
    return rows, [
        *query_rows,
        (11, "A B c d e f g h i 1 2 2"),
        (12, "nowhere"),
        *make_edge_case_rows(30_000),
    ]


def build_term_bitmaps(impacts: np.ndarray) -> TermBitmaps:
    term_idx, doc_idx = np.nonzero(impacts)
    return TermBitmaps(
        impacts.shape[1],
        lengths_to_offsets(np.bincount(term_idx)),
        doc_idx,
        impacts[term_idx, doc_idx],
    )


@pytest.mark.parametrize("size", [1, 5, 64, 150])
def test_groups_have_one_term_mask_and_correct_score_upper_bounds(size):
    rng = np.random.default_rng(size)
    impacts = (
        rng.integers(1, 9, (size, 200))
        * (rng.random((size, 12)) < 0.3)[:, rng.integers(0, 12, 200)]
    )
    impacts[:, 0], weights = 1, rng.integers(1, 5, size)
    docs, group_offsets, upper_bounds = build_term_bitmaps(impacts).mask_groups(
        np.arange(size), weights
    )
    masks = [
        {tuple(impacts[:, doc] > 0) for doc in members}
        for members in np.split(docs, group_offsets[1:-1])
    ]
    assert sorted(docs) == np.flatnonzero(impacts.any(axis=0)).tolist()
    assert sum(map(len, masks)) == len(masks) == len(set.union(*masks))
    assert upper_bounds.tolist() == sorted(
        ((weights * impacts.max(axis=1)) @ mask.pop() for mask in masks), reverse=True
    )
    assert (
        build_term_bitmaps(impacts).scores(np.arange(size), weights, docs)
        == weights @ impacts[:, docs]
    ).all()


def test_masks_below_top_k_threshold_are_not_evaluated():
    impacts = np.stack(
        [np.full(1000, 5), 5 * (np.arange(1000) % 100 == 0), 5 * (np.arange(1000) % 2)]
    )
    bitmaps = build_term_bitmaps(impacts)
    evaluated_docs = []
    bitmaps.scores = lambda *args: evaluated_docs.extend(args[2]) or TermBitmaps.scores(
        bitmaps, *args
    )
    top_docs, scores = bitmaps.best(np.arange(3), np.array([1, 9, 2]), 1)
    assert (top_docs.tolist(), scores.tolist(), len(evaluated_docs)) == ([0], [50], 10)


@pytest.mark.parametrize("size", [1, 9, 64, 150])
@pytest.mark.parametrize("share", [0.3, 0.9, 1, 50])
def test_prunes_only_masks_with_upper_bound_below_min_score(size, share):
    rng = np.random.default_rng(size)
    impacts = rng.integers(1, 9, (size, 300)) * (
        rng.random((size, 300)) < rng.random(300) / 2
    )
    impacts[:, 0], weights = 1, rng.integers(1, 5, size)
    exact_scores = weights @ impacts
    upper_bounds = (weights * impacts.max(axis=1)) @ (impacts > 0)
    min_score = math.ceil(share * exact_scores.max())
    bitmaps = build_term_bitmaps(impacts)
    assert (
        sorted(bitmaps.mask_groups(np.arange(size), weights, min_score)[0])
        == np.flatnonzero(upper_bounds >= min_score).tolist()
    )
    top_docs, scores = bitmaps.best(np.arange(size), weights, 7, min_score)
    assert (
        list(zip(-scores, top_docs))
        == sorted(
            (-score, doc)
            for doc, score in enumerate(exact_scores)
            if score >= min_score
        )[:7]
    )


def test_later_passes_reuse_score_thresholds_and_match_brute_force(spark, writes):
    rows, query_rows = make_search_corpus()
    rows = [
        (None if n % 2 else doc_id, text)
        for n, (doc_id, text) in enumerate(reversed(rows))
    ]
    hits_df = search_documents(
        documents(spark, rows, 16),
        make_queries_df(spark, query_rows),
        first_wave_documents=8,
    )
    assert collect_multiset(hits_df) == brute_force_bm25(rows, query_rows, 10, 12, 75)
    first_pass_count, _, last_pass_count = (
        spark.read.parquet(path).filter("low > 1").count()
        for path, _ in writes
        if "/queries-" in path
    )
    assert first_pass_count == 0 < last_pass_count


def test_rankings_match_brute_force_without_shuffling_text(spark, writes, tmp_path):
    rows, query_rows = make_search_corpus()
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    hits_df = search_documents(
        spark.read.parquet(str(tmp_path / "docs")), make_queries_df(spark, query_rows)
    )
    assert collect_multiset(hits_df) == brute_force_bm25(rows, query_rows, 10, 12, 75)
    assert [("Exchange" in plan) for path, plan in writes if "/index-" in path] == [
        False
    ]


def test_small_shards_and_blocks_with_saturated_filter_match_brute_force(
    spark, monkeypatch
):
    rows, query_rows = make_search_corpus()
    for name, value in {
        "_QUERIES_PER_BLOCK": 3,
        "_TERMS_AT_ONCE": 50,
        "_FILTER_SLOTS": 8,
    }.items():
        monkeypatch.setattr(lexical_search, name, value)
    with broadcast_disabled(spark):
        hits_df = search_documents(
            documents(spark, rows, 5),
            make_queries_df(spark, query_rows),
            4,
            0,
            1,
            documents_per_shard=7,
        )
        assert collect_multiset(hits_df) == brute_force_bm25(
            rows, query_rows, 4, 0, 100
        )


def test_term_in_every_document_scores_zero(spark):
    rows = [(n, "common rare" if n == 7 else "common") for n in range(600)]
    hits_df = search_documents(
        documents(spark, rows),
        make_queries_df(spark, [(1, "common"), (2, "rare common")]),
    )
    assert [row[:3] for row in hits_df.collect()] == [(2, 1, 7)]


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "!")], [(1, "a")])],
)
def test_empty_inputs_return_no_rows(spark, rows, items):
    assert (
        search_documents(
            documents(spark, rows), make_queries_df(spark, items)
        ).collect()
        == []
    )


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.BEST_DOCUMENTS_SQL)
    actual = queries.search_report(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected.to_pylist())
