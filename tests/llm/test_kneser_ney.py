import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyarrow import fs

from isopleth.llm import queries
from isopleth.llm.hash_arrays import HashTable
from isopleth.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    NgramModel,
    score_texts,
    train_ngram_model,
)
from isopleth.llm.routed_lookups import (
    LookupResults,
    fetch_lookup_results,
    with_stable_order,
)
from isopleth.sources import files
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import assert_rows_equal


class ReferenceKneserNey:
    """Textbook Kneser-Ney implementation using dictionaries keyed by n-gram tuples."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.unigrams = Counter(ngram[-1] for ngram in counts.elements())
        self.levels = []
        for _ in range(order):
            count_of_counts, discounts = Counter(counts.values()), FALLBACK_DISCOUNTS
            if all(count_of_counts[n] for n in range(1, 5)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimated = [
                    n - (n + 1) * y * count_of_counts[n + 1] / count_of_counts[n]
                    for n in (1, 2, 3)
                ]
                discounts = estimated if min(estimated) > 0 else discounts
            discounted_counts = {}
            context_totals = Counter()
            backoff_mass = defaultdict(float)
            for ngram, count in counts.items():
                discounted_counts[ngram] = count - discounts[min(count, 3) - 1]
                context_totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += count - discounted_counts[ngram]
            self.levels.insert(0, (discounted_counts, context_totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [" start"] * (self.order - 1) + words(text) + [" end"]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        prob = 1 / (len(self.unigrams) + 1)
        for size, (discounted_counts, context_totals, backoff_mass) in enumerate(
            self.levels, 1
        ):
            if total := context_totals[ngram[-size:-1]]:
                prob = (
                    discounted_counts.get(ngram[-size:], 0)
                    + backoff_mass[ngram[-size:-1]] * prob
                ) / total
        return prob

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        smoothed_total = self.unigrams.total() + len(self.unigrams) + 1
        counts = [self.unigrams[ngram[-1]] for ngram in ngrams]
        baseline = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        score = math.fsum(math.log10(self.chance(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            baseline,
            score,
            10 ** (-score / len(ngrams)),
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, tmp_path, order):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 200)) for _ in range(100)]
    texts += [
        apply_random_edits(rng, rng.choice(texts) + " x y", 2) for _ in range(150)
    ] + ["hot pair " * 3] * 120
    texts += (
        [generate_text(rng, 2000, "de")] * 2
        + [generate_text(rng, 900, "fi")] * 3
        + [generate_text(rng, 300, "de")] * 4
    )
    train_rows = [*enumerate(texts), *make_edge_case_rows(30_000)]
    rows = train_rows + [
        (1000 + n, generate_text(rng, 30, language))
        for n, language in enumerate(["en", "de", "fi"])
    ]
    train_ngram_model(
        documents(spark, train_rows),
        str(tmp_path / "the model"),
        order,
        exact=order == 2,
    )
    model = NgramModel.load(spark, str(tmp_path / "the model"))
    reference = ReferenceKneserNey([row[1] for row in train_rows], order)
    scored_df = score_texts(documents(spark, rows), model)
    assert (
        model.tokens == reference.unigrams.total()
        and tuple(model.discounts[-1]) != FALLBACK_DISCOUNTS
    )
    assert_rows_equal(
        scored_df.select("doc_id", *scored_df.columns[-5:]),
        [(n, *reference.scores(text)) for n, text in rows],
        1e-6,
    )


def test_routed_lookups_match_memory_mapped_results_without_reopening_shards(
    spark, tmp_path
):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(1, 200)) for _ in range(100)] + [
        "hot pair " * 3
    ] * 120
    train_rows = [*enumerate(texts), *make_edge_case_rows(30_000)]
    rows = train_rows + [(1000, generate_text(rng, 30, "de"))]
    mmap_model = train_ngram_model(
        documents(spark, train_rows), str(tmp_path / "mapped")
    )
    routed_model = train_ngram_model(
        documents(spark, train_rows).repartition(3),
        str(tmp_path / "routed"),
        routed=True,
    )
    assert replace(routed_model, folder=mmap_model.folder) == mmap_model

    docs_df = (
        documents(spark, rows)
        .repartition(5)
        .selectExpr("*", "'clash' AS score", "1 AS ticket", "2 AS `a.b`")
    )
    actual_df = score_texts(docs_df, routed_model, routed=True)
    expected_df = score_texts(docs_df, mmap_model)
    # Truncate the shards to verify that the scoring scan no longer reads them.
    for shard in (tmp_path / "routed").glob("*/*.arrow"):
        shard.write_bytes(b"")
    assert actual_df.columns == expected_df.columns
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    assert score_texts(documents(spark, []), mmap_model, routed=True).collect() == []


@pytest.mark.parametrize("slices", [1, 40])
def test_lookups_return_table_counts_with_and_without_prefetch(spark, tmp_path, slices):
    table = HashTable(f"file:{tmp_path}/table", shard_bits=1, columns=2, exact=True)
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64))
    counts = (
        2**30 * np.arange(4000).reshape(-1, 2) * (np.arange(2000) % 2 == 0)[:, None]
    )
    for shard in (0, 1):
        shard_mask = (table.shard_of(hashes) == shard) & counts.any(axis=1)
        table.write_shard(shard, hashes[shard_mask], counts[shard_mask])

    def generate_lookup_keys(batches):
        return (
            np.repeat(hashes[n % 3 :: 3], 2)
            for batch in batches
            for n in batch["id"].to_pylist()
        )

    lookup_results = LookupResults(table, f"file:{tmp_path}/answers", int(counts.max()))
    assert (
        fetch_lookup_results(
            lookup_results,
            spark.range(30, numPartitions=4),
            generate_lookup_keys,
            slices,
        )
        == 3
    )
    results_without_table = replace(
        lookup_results, table=replace(table, folder=f"file:{tmp_path}/absent")
    )
    assert (
        results_without_table.reader()(hashes[1::3][::-1]) == counts[1::3][::-1].T
    ).all()
    assert (lookup_results.reader()(hashes[::7]) == counts[::7].T).all()


def test_with_stable_order_materializes_only_nondeterministic_inputs(spark):
    deterministic_df = spark.range(10).filter("id > 2").selectExpr("id", "id")
    assert with_stable_order(deterministic_df) is deterministic_df
    for nondeterministic_df in (
        deterministic_df.repartition(2),
        deterministic_df.selectExpr("*", "rand() AS draw"),
    ):
        materialized_df = with_stable_order(nondeterministic_df)
        assert (
            materialized_df.inputFiles()
            and materialized_df.columns == nondeterministic_df.columns
            and materialized_df.count() == 7
        )


@pytest.mark.parametrize(
    "context", [("a", "b"), ("b", "a"), ("new", "a"), (" start", " start")]
)
def test_reference_model_probabilities_sum_to_one(context):
    reference = ReferenceKneserNey(["a b c a b d a b c", "b c", "", "a a a b"], 3)
    assert sum(
        reference.chance((*context, token))
        for token in [*reference.unigrams, "unknown"]
    ) == pytest.approx(1)


def test_handles_empty_input_and_rejects_missing_or_existing_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        NgramModel.load(spark, str(tmp_path))
    model = train_ngram_model(documents(spark, []), str(tmp_path))
    assert score_texts(documents(spark, []), model).collect() == []
    assert score_texts(documents(spark, [(1, "two words")]), model).first()[-5:] == (
        3,
        0,
        0,
        0,
        1,
    )
    with pytest.raises(ValueError, match="hold a model"):
        train_ngram_model(documents(spark, []), str(tmp_path))


def test_remote_hash_table_is_downloaded_before_memory_mapping(
    spark, tmp_path, monkeypatch
):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    original_locate = files.locate
    monkeypatch.setattr(
        files,
        "locate",
        lambda uri: (
            (remote_fs, uri[9:])
            if uri.startswith("remote://")
            else original_locate(uri)
        ),
    )
    table = HashTable(f"remote://{tmp_path.name}", shard_bits=0, columns=2, exact=False)
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64))
    counts = np.arange(4000).reshape(-1, 2) * (np.arange(2000) % 2 == 0)[:, None]
    table.write_shard(0, hashes[::2], counts[::2])
    assert (table.reader()(hashes[::-1]) == counts[::-1].T).all()
    assert (table.shard_reader(0)(hashes) == counts).all()


def test_report_matches_reference_model(spark, sample_dir, sample_rows):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in sample_rows
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in sample_rows if not held_out[doc_id]], 3
    )
    scores = {doc_id: reference.scores(text) for doc_id, text in sample_rows}
    expected = [
        (n, held_out[n], *doc_scores[:2], reference.unigrams.total(), *doc_scores[2:])
        for n, doc_scores in scores.items()
    ]
    assert_rows_equal(queries.perplexity_report(spark, sample_dir), expected, 1e-6)
    assert (
        sum(
            doc_scores[3] - doc_scores[2]
            for n, doc_scores in scores.items()
            if held_out[n]
        )
        > 0
    )
