"""Test that decision tables too large to broadcast are joined to stored documents without shuffling their text."""

import random

import pytest
from pyspark.sql.functions import lit

from isopleth.llm import row_keys
from isopleth.llm.documents import select_keyed_texts
from isopleth.llm.exact_copies import drop_exact_copies
from isopleth.llm.exchange import checkpoint_table
from isopleth.llm.jaccard_join import drop_near_copies
from isopleth.llm.repeated_spans import remove_repeated_spans
from isopleth.llm.row_keys import join_decisions
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    broadcast_disabled,
    generate_text,
    collect_multiset,
)
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def stored(spark):
    rng = random.Random(1)
    base_texts = [generate_text(rng, 150) for _ in range(60)]
    rows = [
        (n, apply_random_edits(rng, rng.choice(base_texts), rng.choice([0, 1, 99])))
        for n in range(200)
    ]
    return checkpoint_table(
        documents(spark, rows + make_edge_case_rows(3000)).withColumn(
            "_metadata", lit("extra")
        ),
        "test",
    )


@pytest.fixture(autouse=True)
def many_small_drawers(monkeypatch):
    monkeypatch.setattr(row_keys, "_ROWS_PER_ORIGIN", 16)
    monkeypatch.setattr(row_keys, "_DRAWER_BYTES", 1000)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_decisions_matches_dataframe_join(stored, how):
    texts_df = select_keyed_texts(stored)
    decisions_df = checkpoint_table(
        texts_df.filter("doc_id % 5 = 0")
        .selectExpr("row_key", "nullif(doc_id, 5) AS fact")
        .distinct(),
        "test",
    )
    joined_df = join_decisions(texts_df, decisions_df, how)
    assert "Exchange" not in get_executed_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        texts_df.join(decisions_df, "row_key", how).select(joined_df.columns)
    )
    assert collect_multiset(
        join_decisions(select_keyed_texts(stored.repartition(7)), decisions_df, how)
    ) == collect_multiset(joined_df)


def test_row_key_includes_origin_only_for_single_stable_source(stored):
    dfs = [
        stored.filter("doc_id > 3").select("doc_id", "text"),
        stored.distinct(),
        stored.union(stored),
    ]
    assert [len(select_keyed_texts(df).first().row_key) for df in dfs] == [24, 16, 16]


@pytest.mark.parametrize(
    "operator",
    [
        drop_exact_copies,
        drop_near_copies,
        lambda docs: remove_repeated_spans(docs).drop("spans"),
    ],
)
def test_operators_match_in_memory_results_without_shuffling_text(
    spark, stored, writes, operator
):
    expected = collect_multiset(operator(spark.createDataFrame(stored.toArrow())))
    writes.clear()
    with broadcast_disabled(spark):
        result_df = operator(stored)
        assert collect_multiset(result_df) == expected
    joins = [
        line for _, plan in writes for line in plan.splitlines() if "Join [" in line
    ]
    assert not [
        line
        for line in joins + get_executed_plan(result_df).splitlines()
        if "Join [row_key" in line or "Join [key" in line
    ]
    assert any("/drawers-" in path for path, _ in writes)
