import random
from collections import Counter

import corpus_pipeline
from isopleth.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    collect_multiset,
)


def test_each_stage_drops_only_expected_rows(spark, tmp_path, plain_ids):
    rng = random.Random(1)
    clean_rows = [
        (n, generate_text(rng, 150, language), language, f"s{n % 2}")
        for n, language in enumerate(["en", "de"] * 20)
    ]
    benchmark_text = generate_text(rng, 30)
    bad_rows = [
        (100, "123 456"),
        (101, clean_rows[0][1].upper()),
        (102, clean_rows[1][1] + " ein"),
        (103, f"{benchmark_text} the end"),
    ]
    edge_case_rows = [
        row for row in make_edge_case_rows() if row[0] not in (-4, -5, -6, -7)
    ]
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, clean_rows + bad_rows + edge_case_rows)

    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert filtered_df.dtypes == docs.dtypes and collect_multiset(
            filtered_df
        ) <= collect_multiset(docs)
        dropped_ids.append(
            Counter(
                row[0]
                for row in (
                    collect_multiset(docs) - collect_multiset(filtered_df)
                ).elements()
            )
        )
        docs = filtered_df
    assert dropped_ids == list(
        map(Counter, [[100, -1, -2, -3, None, -(2**63)], [0, -8, None], [102], [103]])
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(plain_ids(row.text)) for row in docs.collect()
    )


def test_stages_handle_null_and_empty_text_and_missing_labels(spark, tmp_path, caplog):
    spark.createDataFrame([(1, None)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = documents(
        spark, [(1, None), (2, ""), (3, " "), (4, "some words"), (None, None)]
    )
    retained_ids = [
        {row.doc_id for row in stage(spark, docs, str(tmp_path)).collect()}
        for _, stage in corpus_pipeline.STAGES
    ]
    all_ids = {1, 2, 3, 4, None}
    assert (
        retained_ids == [all_ids, {2, 3, 4}, all_ids, all_ids, all_ids]
        and "language label" in caplog.text
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_most_of_sample_corpus_without_duplicate_texts(
    spark, sample_dir, sample_rows
):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_dir)
        .select("doc_id")
        .distinct()
        .collect()
    }
    assert 0.7 < len(packed_ids) / len(sample_rows) < 0.95
    assert len({text for doc_id, text in sample_rows if doc_id in packed_ids}) == len(
        packed_ids
    )
