import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isopleth.llm import bwt, queries
from isopleth.llm.arrays import lengths_to_offsets
from isopleth.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    broadcast_disabled,
    generate_text,
    words,
)


def brute_force_repeated_spans(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[pos : pos + length])
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[hash(text[pos : pos + length])] > 1:
                mask[pos : pos + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results[
            doc_id,
            len(text),
            spans,
            bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated),
        ] += 1
    return results


def brute_force_shared_passages(rows: list[tuple], size: int) -> list[tuple]:
    """Return each row's word spans covered by passages that also occur in a row with a different ID or text."""
    words_by_row = {row: words(row[1]) for row in rows}
    doc_frequency = Counter()
    hashes_by_row = {
        row: [hash(tuple(tokens[n : n + size])) for n in range(len(tokens) - size + 1)]
        for row, tokens in words_by_row.items()
    }
    for hashes in hashes_by_row.values():
        doc_frequency.update(set(hashes))
    results = []
    for row in rows:
        mask = bytearray(len(words_by_row[row]))
        for pos in (
            pos
            for pos, passage_hash in enumerate(hashes_by_row[row])
            if doc_frequency[passage_hash] > 1
        ):
            mask[pos : pos + size] = b"x" * size
        results.append(tuple(match.span() for match in re.finditer(b"x+", mask)))
    return results


def collect_span_removals(docs, *args) -> Counter:
    rows = remove_repeated_spans(docs, *args).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def make_repeated_span_rows(length: int) -> list[tuple]:
    """Build test rows with repeats near the minimum span length.

    Also includes a repeat split across two documents, periodic texts, near-duplicates and a high-frequency passage.
    """
    rng, texts = random.Random(length), []
    for size in (length - 1, length, length + 1, length + 7):
        passage = generate_text(rng, length)[:size]
        texts += [
            f"{'<' * (size % 9 + 1)}{passage}>",
            f"{generate_text(rng, 20)}[{passage}]",
            passage,
        ]
    full_text = generate_text(rng, length)[: length + 2]
    texts += [full_text, full_text[: length // 2], full_text[length // 2 :]]
    texts += ["y" * length, "z" * (length + 1), "xö€" * length, "é" + "\0" * 3 * length]
    base_text = generate_text(rng, 2 * length, "de")
    frequent_passage = generate_text(rng, length // 5)
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 9)) for _ in range(8)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 60))} {frequent_passage} {generate_text(rng, rng.randint(0, 60))}"
        for _ in range(40)
    ]
    edge_case_rows = make_edge_case_rows(45_000)
    return [
        *enumerate(
            [*texts, edge_case_rows[-1][1][2**18 - length : 2**18 + 2 * length]]
        ),
        *edge_case_rows,
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.lists(st.integers(0, 2), max_size=9), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    )
)
def test_shard_merge_sorts_suffixes_and_computes_lcp(shards):
    strings = [string for shard in shards for string in shard]
    text = np.array(sum(strings, []), np.uint8)
    lengths = np.array([len(string) for string in strings])
    symbols, is_head = bwt.transform(
        text, lengths, np.repeat(range(len(shards)), [len(shard) for shard in shards])
    )
    transforms = bwt.Shards(
        symbols,
        is_head,
        lengths_to_offsets([len(shard) + sum(map(len, shard)) for shard in shards]),
    )
    restored, starts = transforms.invert(lengths)
    interleave, lcp = transforms.merge(4)

    ends = np.repeat(lengths.cumsum(), lengths)
    suffixes = [
        text[start : ends[start]][:4].tolist() if start >= 0 else []
        for start in starts[interleave]
    ]
    assert restored.tolist() == text.tolist()
    assert suffixes == sorted(
        string[pos : pos + 4] for string in strings for pos in range(len(string) + 1)
    )
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


@pytest.mark.parametrize("length", [400, 50, 21, 8])
def test_repeated_spans_match_brute_force(spark, length):
    assert collect_span_removals(
        documents(spark, make_repeated_span_rows(length)), length
    ) == brute_force_repeated_spans(make_repeated_span_rows(length), length)


def test_skewed_anchors_and_salted_joins_match_brute_force(spark):
    with broadcast_disabled(spark):
        assert collect_span_removals(
            documents(spark, make_repeated_span_rows(400)), 400, 2
        ) == brute_force_repeated_spans(make_repeated_span_rows(400), 400)


@pytest.mark.parametrize(("size", "segments_per_anchor"), [(50, 3), (7, 4096)])
def test_shared_passages_match_brute_force(spark, size, segments_per_anchor):
    rng = random.Random(size)
    rows = make_repeated_span_rows(400)
    for length in (size - 1, size, size + 1):
        shared_words, unshared_words = (
            [f"{length}{tag}{n:x}" for n in range(length)] for tag in "pq"
        )
        texts = [
            " ".join(["<", *shared_words, ">"]),
            "\n\t".join(shared_words).upper(),
            " ".join([*unshared_words, generate_text(rng, 9), *unshared_words]),
        ]
        rows += [(1000 + length, text) for text in texts]
    actual = remove_repeated_spans(
        documents(spark, rows), 400, segments_per_anchor, passage_words=size
    ).collect()
    expected = Counter(
        (row[0], shared)
        for row, shared in zip(rows, brute_force_shared_passages(rows, size))
    )
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.shared))) for row in actual)
        == expected
    )
    assert (
        expected[1000 + size, ((1, size + 1),)] == expected[1000 + size, ()] == 1
        and expected[999 + size, ()] == 3
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_span_removals(documents(spark, []))


def test_repeated_span_report_matches_brute_force_on_sample_corpus(
    spark, sample_dir, sample_rows
):
    passages = zip(sample_rows, brute_force_shared_passages(sample_rows, 50))
    shared_stats = {
        row[0]: (sum(end - start for start, end in word_spans), bool(word_spans))
        for row, word_spans in passages
    }
    expected = {
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            *shared_stats[doc_id],
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeated_spans(
            sample_rows, 400
        )
    }
    assert sorted(
        map(tuple, queries.repeated_span_report(spark, sample_dir).collect())
    ) == sorted(expected)
