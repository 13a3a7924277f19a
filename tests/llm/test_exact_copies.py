import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isopleth.llm import queries
from isopleth.llm.exact_copies import drop_exact_copies, find_exact_duplicate_groups
from isopleth.llm.quotient_filter import QuotientFilter
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    ascii_lower,
    broadcast_disabled,
    generate_text,
    collect_multiset,
)
from tests.support import assert_rows_equal, run_sql


def brute_force_duplicate_groups(rows: list[tuple]) -> Counter:
    groups, result = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return result


def make_duplicate_rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [generate_text(rng, 3) for _ in range(400)]
    texts += [
        rng.choice([str.upper, str.title, str])(rng.choice(texts)) for _ in range(200)
    ] + ["Hot"] * 300
    return [*enumerate(texts), *make_edge_case_rows()]


@settings(deadline=None, max_examples=150)
@given(st.sampled_from([2, 5, 12, 56, 63]), st.data())
def test_merging_filters_preserves_fingerprints_and_counts(bits, data):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.sampled_from([1, 1, 2, 256, 257, 2**40]),
        min_size=1,
    )
    partitions = data.draw(st.lists(counts_strategy, min_size=1, max_size=4))
    filters = [
        QuotientFilter.of(
            np.array(sorted(partition), np.uint64),
            np.array([partition[key] for key in sorted(partition)]),
            bits,
        )
        for partition in partitions
    ]
    fingerprints, counts = QuotientFilter.merged(filters).entries()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        sum(map(Counter, partitions), Counter()).items()
    )


@pytest.mark.parametrize("fingerprint_bits", [56, 7])
def test_groups_are_exact_even_when_fingerprints_collide(spark, fingerprint_bits):
    assert collect_multiset(
        find_exact_duplicate_groups(
            documents(spark, make_duplicate_rows()), fingerprint_bits
        )
    ) == brute_force_duplicate_groups(make_duplicate_rows())


def test_deduplication_keeps_one_unchanged_row_per_group_without_broadcast(spark):
    docs_df = documents(spark, make_duplicate_rows())
    with broadcast_disabled(spark):
        deduped_df = drop_exact_copies(docs_df, copies_per_task=10)
        assert deduped_df.columns == docs_df.columns
        rows = collect_multiset(deduped_df)
    assert rows <= collect_multiset(docs_df)
    assert Counter(row[0] for row in rows.elements()) == Counter(
        row[0] for row in brute_force_duplicate_groups(make_duplicate_rows()) if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.EXACT_DUPLICATE_GROUPS_SQL).to_pylist()
    assert_rows_equal(queries.exact_copy_report(spark, sample_dir), expected)
