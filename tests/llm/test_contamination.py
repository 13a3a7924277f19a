import random
from collections import Counter

import pyarrow as pa
import pytest

from isopleth.llm import queries
from isopleth.llm.contamination import (
    INDEX_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    shingles,
    collect_multiset,
)
from tests.support import assert_rows_equal, run_sql, table


def make_benchmark_df(spark, items: list[tuple]):
    ids = pa.array([item[0] for item in items], pa.int64())
    texts = pa.array([item[1] for item in items], pa.string())
    return spark.createDataFrame(
        pa.table({"item_id": ids, "text": texts, "doc_id": ids})
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> Counter:
    item_sets = [(item_id, shingles(text, 5)) for item_id, text in set(items)]
    widths = {
        5,
        *(
            len(shingle)
            for _, item_set in item_sets
            for shingle in item_set
            if len(shingle) >= 3
        ),
    }
    doc_sets = (
        (doc_id, set().union(*(shingles(text, width) for width in widths)))
        for doc_id, text in rows
    )
    pairs = (
        (doc_id, item_id, len(doc_set & item_set), len(item_set))
        for doc_id, doc_set in doc_sets
        for item_id, item_set in item_sets
    )
    return Counter(
        (*pair, pair[2] / pair[3])
        for pair in pairs
        if pair[2] and 5 * pair[2] >= 4 * pair[3]
    )


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 60_000])
def test_matches_brute_force_across_item_and_document_sizes(spark, index_bytes):
    rng = random.Random(1)
    items = [
        (n, generate_text(rng, rng.choice([4, 5, 6, 9, 14, 30, 37, 60, 400])))
        for n in range(80)
    ]
    rows = make_edge_case_rows()
    for doc_id in range(400):
        item_text = rng.choice(items)[1]
        passage = rng.choice(
            [
                item_text.upper(),
                apply_random_edits(rng, item_text, 1),
                item_text[: len(item_text) * 5 // 6],
                item_text[:20],
                "",
            ]
        )
        prefix, suffix = (
            generate_text(rng, rng.choice([0, 3, 200, 3000])) for _ in "ab"
        )
        rows.append((doc_id, f"{prefix}\n{passage} {suffix}"))
    rows += [
        (None, items[0][1]),
        (7, items[1][1]),
        (7, items[1][1]),
        (401, generate_text(rng, 250_000) + " " + items[2][1]),
    ]
    items += [
        (None, items[3][1]),
        items[4],
        (90, None),
        (91, " "),
        (92, "One"),
        (93, "a b " * 40),
    ]

    expected = brute_force_contamination(rows, items)
    assert len(expected) > 150 and any(0.8 <= match[-1] < 0.85 for match in expected)
    matches_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), index_bytes=index_bytes
    )
    assert collect_multiset(matches_df) == expected


def test_items_need_at_least_three_words_to_match_inside_longer_documents(spark):
    benchmark_df = make_benchmark_df(
        spark, [(n, " ".join("abcd"[:n])) for n in range(1, 5)]
    )
    docs_df = documents(
        spark,
        [
            (1, f"{generate_text(random.Random(1), 500)} A b\nc d e f"),
            (2, "x a b c"),
            (3, "a b"),
        ],
    )
    assert sorted(
        row[:2] for row in find_contamination(docs_df, benchmark_df).collect()
    ) == [(1, 3), (1, 4), (2, 3), (3, 2)]
    assert (
        find_contamination(docs_df, benchmark_df, fewest_words=1).count() == 4 + 3 + 2
    )


def test_detects_items_with_non_contiguous_shingles(spark):
    rng = random.Random(2)
    items = [(n, generate_text(rng, rng.choice([9, 24, 64]), "de")) for n in range(200)]
    rows = []
    for item_id, text in items:
        item_shingles = sorted(shingles(text, 5))
        padded_shingles = (
            " ".join([*shingle, generate_text(rng, 150)])
            for shingle in rng.sample(item_shingles, len(item_shingles) * 4 // 5)
        )
        rows.append((item_id, " ".join(padded_shingles)))
    matches = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert sorted(row[:2] for row in matches) == [(n, n) for n in range(200)]


def test_only_contaminated_rows_are_dropped(spark):
    item_text = "what is the tallest hill on the made up island"
    docs_df = documents(
        spark,
        [
            (1, f"quiz {item_text} end"),
            (1, "clean"),
            (2, "what is the tallest hill"),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, item_text)]))
    assert clean_df.columns == docs_df.columns and collect_multiset(
        clean_df
    ) == collect_multiset(docs_df.filter("text IS NULL OR text NOT LIKE 'quiz%'"))


def test_empty_inputs_return_no_rows(spark):
    rows = [(1, "a b c d e f")]
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, rows), make_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_report_matches_brute_force(spark, sample_dir, sample_rows):
    expected = brute_force_contamination(
        sample_rows,
        [(row["item_id"], row["text"]) for row in table(sample_dir, "benchmark")],
    )
    assert (
        expected
        and collect_multiset(queries.contamination_report(spark, sample_dir))
        == expected
    )


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.CONTAINED_ITEMS_SQL).to_pylist()
    assert_rows_equal(queries.contamination_report(spark, sample_dir), expected)
