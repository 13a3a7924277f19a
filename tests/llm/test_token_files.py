import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from isopleth.llm import queries, range_coder, tokens
from isopleth.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import make_edge_case_rows, documents, generate_text

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x7f\x85\xa0\u1680\u2003\u2028\u205f\u3000'.,|<>_×÷éßÿ漢😀\u0301",
    "  ",
    "'s",
    "'ll",
]
EDGE_CASE_STRINGS += ["the", "A", "re", "12", "<|endoftext|>"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=2), max_size=30
        ).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(plain_ids, texts))


def test_token_ids_match_reference_with_full_cache_and_alternate_tokenizer(
    spark, tokenizer, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 10)
    path = str(tokens.vocabulary_path("word_bpe_49k.json"))
    alternate_tokenizer = tokens.SharedTokenizer(spark, path, end_id=70_000)
    reference_tokenizer = Tokenizer.from_file(path)
    for text in ("It's one text, isn't it?", "And one more text."):
        assert tokenizer.encode(pa.array([text]))[0].tolist() == plain_ids(text)
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert alternate_tokenizer.encode(pa.array([text]))[0].tolist() == [
            *expected,
            70_000,
        ]


@pytest.mark.parametrize("count", [1, 2, 511, 513, 40_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 50_257, range_coder.MAX_VOCABULARY_SIZE])
def test_range_coder_round_trips_token_ids(count, vocabulary):
    rng = np.random.default_rng(count)
    for ids in (
        rng.integers(0, vocabulary, count),
        (vocabulary - rng.zipf(3, count)) % vocabulary,
    ):
        assert (
            range_coder.decode(range_coder.encode(ids, vocabulary), count, vocabulary)
            == ids
        ).all()


def test_each_context_order_improves_compression():
    def bits_per_id(ids: np.ndarray) -> float:
        return 8 * len(range_coder.encode(ids, 50_000)) / len(ids)

    rng = np.random.default_rng(1)
    # Every pair of the 16 IDs occurs once in this de Bruijn sequence, so predicting the next ID needs order-2 context.
    de_bruijn = [
        n
        for a in range(16)
        for n in (a, *(m for b in range(a + 1, 16) for m in (a, b)))
    ]
    assert 8 < bits_per_id(rng.integers(0, 256, 200_001)) < 8.6
    assert bits_per_id(np.resize(rng.permutation(257), 200_001)) < 0.7
    assert bits_per_id(np.resize([*de_bruijn, 16], 200_001)) < 1


def test_edge_case_rows_round_trip_in_order_across_blocks(
    spark, tokenizer, plain_ids, tmp_path
):
    rng = random.Random(1)
    rows = [
        *(
            (n, generate_text(rng, rng.randint(0, 400)))
            for n in rng.sample(range(10**6), 150)
        ),
        *make_edge_case_rows(),
    ]
    output_dir = str(tmp_path / "token files")
    write_token_files(documents(spark, rows), output_dir, tokenizer, block_ids=2000)
    rows.sort(
        key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    ids_by_doc = [plain_ids(text) for _, text in rows]
    starts = accumulate(map(len, ids_by_doc), initial=0)
    expected = [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, ids_by_doc)
    ]
    assert (
        sorted(
            map(tuple, read_token_files(spark, output_dir).collect()),
            key=lambda row: row[1],
        )
        == expected
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, rows), output_dir, tokenizer)


def test_null_doc_id_rows_are_distributed_across_files_in_order(
    spark, tokenizer, plain_ids, tmp_path
):
    rng = random.Random(2)
    texts = [generate_text(rng, 20) for _ in range(200)]
    write_token_files(
        documents(spark, [(None, text) for text in texts]), str(tmp_path), tokenizer
    )
    assert len(list(tmp_path.glob("*.tok"))) > 4
    actual = [
        row.ids
        for row in sorted(
            read_token_files(spark, str(tmp_path)).select("start", "ids").collect()
        )
    ]
    assert actual == [
        np.array(plain_ids(text), "<u4").tobytes()
        for text in sorted(texts, key=str.encode)
    ]


def test_read_rejects_corrupt_block_and_ignores_orphan_file(spark, tokenizer, tmp_path):
    write_token_files(
        documents(spark, [(1, "some text " * 50)]), str(tmp_path), tokenizer
    )
    (path,) = tmp_path.glob("*.tok")
    content = bytearray(path.read_bytes())
    (tmp_path / "part-000000-lost-attempt.tok").write_bytes(content)
    assert read_token_files(spark, str(tmp_path)).count() == 1
    # Flip one bit to simulate corruption.
    content[-9] ^= 1
    path.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips(spark, tokenizer, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_report_matches_reference_on_sample_corpus(
    spark, sample_dir, sample_rows, plain_ids
):
    ids_by_doc = {
        doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in sorted(sample_rows)
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert (
        sorted(map(tuple, queries.token_file_report(spark, sample_dir).collect()))
        == expected
    )
