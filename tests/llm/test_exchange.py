from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from isopleth.llm import exchange
from isopleth.llm.jaccard_join import jaccard_components
from isopleth.llm.kneser_ney import score_texts, train_ngram_model
from isopleth.llm.words import shingle_hashes
from tests.llm.corpus import make_edge_case_rows, documents, shingles, collect_multiset
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_kneser_ney import ReferenceKneserNey
from tests.support import assert_rows_equal, get_executed_plan


def test_shingle_hashes_are_equal_iff_shingles_are_equal():
    texts = [text or "" for _, text in make_edge_case_rows(2000)]
    texts += [
        "a",
        "a\0",
        "a a",
        "aa",
        "abcdefgh12345678",
        "12345678abcdefgh",
        "x" * 999 + "y",
        "y" + "x" * 999,
    ]
    hashes, offsets = shingle_hashes(pa.array(["skipped", *texts])[1:], 3)
    actual = [
        set(doc_hashes.tolist()) for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    expected = [shingles(t, 3) for t in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize(("shards", "shuffles"), [(1, 0), (8, 0), (9, 1), (300, 2)])
def test_records_are_routed_to_their_shards_with_bounded_fan_out(
    spark, monkeypatch, shards, shuffles
):
    monkeypatch.setattr(exchange, "_BITS_PER_HOP", 3)
    dtype = np.dtype([("key", "<i8")])
    partitioner = exchange.ShardPartitioner(
        dtype, shards, lambda records: records["key"] % shards
    )
    assert partitioner.parcels(np.arange(6000).view(dtype)).num_rows <= 8

    def pack_batches(batches):
        return (
            partitioner.parcels(batch["id"].to_numpy().view(dtype)) for batch in batches
        )

    routed_df = partitioner.deliver(
        spark.range(0, 6000, 1, 5).mapInArrow(
            pack_batches, exchange.PACKED_RECORDS_SCHEMA
        )
    )
    assert get_executed_plan(routed_df).count("Exchange") == shuffles
    shard_assignments = [
        (key, packed_batch["shard"][0].as_py())
        for packed_batch in routed_df.toArrow().to_batches(1)
        for key in exchange._unpack_records(packed_batch, dtype)["key"].tolist()
    ]
    assert sorted(shard_assignments) == [(key, key % shards) for key in range(6000)]


@pytest.mark.parametrize("bits_per_hop", [12, 2])
def test_incremental_shard_aggregation_preserves_results(
    spark, monkeypatch, request, tmp_path, bits_per_hop
):
    monkeypatch.setattr(exchange, "_BITS_PER_HOP", bits_per_hop)
    monkeypatch.setattr(exchange, "_RECORDS_AT_ONCE", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    rows = make_edge_case_rows(300)
    docs_df = documents(spark, rows)
    reference = ReferenceKneserNey([text for _, text in rows], 3)
    scored_df = score_texts(docs_df, train_ngram_model(docs_df, str(tmp_path)))
    assert_rows_equal(
        scored_df.select("doc_id", *scored_df.columns[-5:]),
        [(n, *reference.scores(text)) for n, text in rows],
        1e-6,
    )
    assert collect_multiset(jaccard_components(docs_df)) == brute_force_jaccard_join(
        rows, 5, "0.8"
    )


def test_shuffle_file_cleanup_is_enabled_until_last_context_exits(spark):
    def get_cleanup_conf() -> str:
        return spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")

    first_ctx = exchange.shuffles_released(spark)
    second_ctx = exchange.shuffles_released(spark)
    conf_values = []
    for step in (
        first_ctx.__enter__,
        second_ctx.__enter__,
        lambda: first_ctx.__exit__(None, None, None),
    ):
        step()
        conf_values.append(get_cleanup_conf())
    second_ctx.__exit__(None, None, None)
    assert (Counter(conf_values), get_cleanup_conf()) == ({"true": 3}, "false")
