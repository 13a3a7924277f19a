import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from isopleth.llm import queries
from isopleth.llm.packing import Queues, RoundRobin, assemble_sequences, pack_documents
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    broadcast_disabled,
    partition_coalescing_disabled,
    generate_text,
    collect_multiset,
)


def reference_deficit_round_robin(
    sizes: list[int], weights: np.ndarray, round_tokens: int
) -> list[list[int]]:
    """Run standard sequential deficit round-robin and return, per queue, the round in which each token is served."""
    served = [[] for _ in sizes]
    deficits = [0] * len(sizes)
    current_round = 0
    while active_queues := [
        queue for queue, size in enumerate(sizes) if len(served[queue]) < size
    ]:
        for queue in active_queues:
            deficits[queue] += max(
                round(
                    weights[queue] / weights[active_queues].sum() * round_tokens * 65536
                ),
                1,
            )
            tokens = min(deficits[queue] // 65536, sizes[queue] - len(served[queue]))
            deficits[queue] -= tokens * 65536
            served[queue] += [current_round] * tokens
        current_round += 1
    return served


def count_tokens_by_source(pieces) -> np.ndarray:
    """Return a matrix of token counts with one row per sequence and one column per source."""
    source_index = {
        source: n for n, source in enumerate({piece.source for piece in pieces})
    }
    token_counts = np.zeros((len(sequence_lengths(pieces)), len(source_index)))
    for piece in pieces:
        token_counts[piece.sequence_id, source_index[piece.source]] += piece.length
    return token_counts


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that sequences are numbered from 0 and filled without gaps."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_closed_form_schedule_matches_sequential_reference(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 50, 3000]) for _ in range(6)]
    weights = np.array([rng.random() ** 3 for _ in sizes])
    round_tokens = rng.choice([3, 64, 1024])
    schedule = RoundRobin(np.array(sizes), weights, round_tokens)
    for queue, rounds in enumerate(
        reference_deficit_round_robin(sizes, weights, round_tokens)
    ):
        if size := sizes[queue]:
            row = {
                "account": queue,
                "queue": 40_000,
                "queue_tokens": size,
                "queue_start": 0,
                "length": size,
            }
            queues = Queues(schedule, 1, pa.Table.from_pylist([row]))
            assert (
                queues.round_of(np.zeros(size, int), np.arange(size)).tolist() == rounds
            )
            assert (
                queues.served(np.zeros(5000, int), np.arange(5000))
                == np.searchsorted(rounds, np.arange(5000))
            ).all()


@pytest.mark.parametrize(("sources", "window"), [(100, 1024), (700, 64)])
def test_mixture_error_stays_within_deficit_with_many_sources(
    spark, tokenizer, sources, window
):
    rows = [(n, "a " * 149, None, f"source {n % sources}") for n in range(700)]
    token_counts = count_tokens_by_source(
        pack_documents(documents(spark, rows), tokenizer, window).collect()
    )[:-1]
    errors = np.abs((token_counts - window / sources).cumsum(axis=0))
    # A source's error exceeds its deficit only when its turn hits a window boundary, and then by at most one turn.
    assert (
        token_counts.shape[1] == sources
        and errors.max() < window / sources + 2
        and (errors < 1).mean() > 0.98
    )


def test_larger_turn_tokens_yields_longer_pieces_and_preserves_cumulative_mixture(
    spark, tokenizer
):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 200), None, f"source {min(n % 30, 20)}")
        for n in range(300)
    ]
    pieces = pack_documents(
        documents(spark, rows), tokenizer, turn_tokens=256
    ).collect()
    token_counts = count_tokens_by_source(pieces)
    assert np.median([piece.length for piece in pieces]) > 128
    assert (
        np.abs(
            (token_counts - 1024 * token_counts.sum(axis=0) / token_counts.sum())[
                :-1
            ].cumsum(axis=0)
        ).max()
        < 3 * 256
    )


def test_windows_match_target_shares_until_source_is_exhausted(spark, tokenizer):
    rng = random.Random(1)
    sources = ["web", "web", "code", "books"] * 100
    rows = [
        (n, generate_text(rng, rng.randint(1, 300)), None, source)
        for n, source in enumerate(sources)
    ]
    pieces = pack_documents(
        documents(spark, rows, 5), tokenizer, 128, {"code": 0.5, "books": 0.3}
    ).collect()
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    code_end, books_end = (
        max(p.sequence_id for p in pieces if p.source == name)
        for name in ("code", "books")
    )
    assert 100 < code_end < books_end < len(windows) - 1
    assert all(
        abs(windows[n]["code"] - 64) <= 2 and abs(windows[n]["books"] - 38.4) <= 2
        for n in range(code_end - 1)
    )
    assert abs(sum(windows[n]["books"] for n in range(100)) - 3840) <= 2
    assert all(
        abs(windows[n]["books"] - 76.8) <= 2 for n in range(code_end + 2, books_end - 1)
    )


def test_edge_case_rows_are_fully_packed_regardless_of_partitioning(
    spark, tokenizer, plain_ids
):
    rows = [
        (*row, None, [None, "a", "b", "c", ""][n % 5])
        for n, row in enumerate(make_edge_case_rows())
    ]
    packed_df = pack_documents(documents(spark, rows), tokenizer, 100)
    pieces = packed_df.collect()
    expected = [(row[0], plain_ids(row[1])) for row in rows]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate(ids)
    )
    assert set(sequence_lengths(pieces)[:-1]) == {100}
    with broadcast_disabled(spark):
        assert collect_multiset(
            pack_documents(documents(spark, rows[::-1], 7), tokenizer, 100)
        ) == collect_multiset(packed_df)


def test_null_doc_ids_do_not_skew_partitions(spark, tokenizer):
    docs = documents(
        spark, [(None, "word " * count, None, "web") for count in range(200)]
    )
    with partition_coalescing_disabled(spark):
        partition_ids_df = (
            pack_documents(docs, tokenizer)
            .filter("start = 0")
            .selectExpr("spark_partition_id()")
        )
        docs_per_partition = collect_multiset(partition_ids_df).values()
    assert sum(docs_per_partition) == 200 and max(docs_per_partition) < 100


@pytest.mark.parametrize(
    ("text", "padding"), [("a b c d e f g h i j", 5), ("a b c d e f g h i j k", 0)]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, plain_ids, text, padding
):
    sequences_df = assemble_sequences(
        pack_documents(documents(spark, [(1, text)]), tokenizer, 8), 8
    )
    token_bytes = b"".join(row.ids for row in sorted(sequences_df.collect()))
    assert np.frombuffer(token_bytes, "<u4").tolist() == plain_ids(text) + [0] * padding


def test_empty_input_returns_no_pieces_and_invalid_shares_raise(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError, match="shares"):
        pack_documents(documents(spark, []), tokenizer, shares={"a": 0.7, "b": 0.7})


def test_packing_report_covers_sample_corpus(spark, sample_dir, sample_rows, plain_ids):
    pieces = queries.packing_report(spark, sample_dir).collect()
    ids_by_doc = {
        doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in sample_rows
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[:2]):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert set(sequence_lengths(pieces)[:-1]) == {1024}
