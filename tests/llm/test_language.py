import base64
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from isopleth.llm import queries
from isopleth.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import make_edge_case_rows, documents, generate_text
from tests.support import table

LANGUAGES = ("de", "en", "fi")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(120)
    ]
    invalid_rows = [(None, None, "xx"), (500, "", "yy"), (501, "unlabelled", None)]
    return train_language_model(
        documents(spark, rows + invalid_rows), bytes_per_language=15_000
    )


def enumerate_segmentations(text: bytes, vocab: list[bytes]) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [
        (token_id, token)
        for token_id, token in enumerate(vocab)
        if text.startswith(token)
    ]
    return [
        [token_id, *rest]
        for token_id, token in prefixes
        for rest in enumerate_segmentations(text[len(token) :], vocab)
    ]


def test_training_and_scores_match_sum_over_all_segmentations(spark, tmp_path):
    multibyte_tokens = [b"ab", b"ba", b"aba", b" a", b" ab", b"bb"]
    (tmp_path / "pieces").write_bytes(
        b"\n".join(base64.b64encode(token) + b" 0" for token in multibyte_tokens)
    )
    vocab = sorted([*multibyte_tokens, *(bytes([byte]) for byte in range(256))])
    rows = [(1, "abab aba ab", "x"), (2, "aba", "x"), (3, "bba bb abb", "y")]
    model = train_language_model(
        documents(spark, rows), str(tmp_path / "pieces"), iterations=2
    )

    expected = np.full((len(vocab), 2), 1 / len(vocab))
    for _ in range(2):
        token_counts = np.zeros_like(expected)
        for _, text, language in rows:
            language_idx, segmentations = "xy".index(language), enumerate_segmentations(
                text.encode(), vocab
            )
            probs = [
                expected[segmentation, language_idx].prod()
                for segmentation in segmentations
            ]
            for segmentation, prob in zip(segmentations, probs):
                np.add.at(
                    token_counts[:, language_idx], segmentation, prob / sum(probs)
                )
        expected = 0.999 * token_counts / token_counts.sum(axis=0) + 0.001 / len(vocab)
    assert np.allclose(np.exp(next(model.blocks()).log_pieces), expected)

    for row in identify_language(
        documents(spark, [(1, "AB ab"), (2, "b ab"), (3, "bba aba")]), model
    ).collect():
        joint = sum(
            expected[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(
                row.text.lower().encode(), vocab
            )
        ) * [2, 1]
        assert row.lang_pred == "xy"[joint.argmax()] and math.isclose(
            row.score, joint.max() / joint.sum()
        )


def test_long_text_without_split_points_matches_naive_forward_algorithm(
    spark, tmp_path
):
    multibyte_tokens = [b"aa", b"ab", b"ba", b"bb", b"abba"]
    (tmp_path / "pieces").write_bytes(
        b"\n".join(base64.b64encode(token) + b" 0" for token in multibyte_tokens)
    )
    vocab = sorted([*multibyte_tokens, *(bytes([byte]) for byte in range(256))])
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices("ab", k=1050 * 3**n)), label)
        for n, label in enumerate([None, "x", "y"])
    ]
    model = train_language_model(documents(spark, rows), str(tmp_path / "pieces"))

    text_bytes = rows[0][1].encode()
    token_log_probs = next(model.blocks()).log_pieces
    log_alpha = [np.zeros(2)]
    for end in range(1, len(text_bytes) + 1):
        path_log_probs = [
            log_alpha[end - len(token)] + token_log_probs[n]
            for n, token in enumerate(vocab)
            if text_bytes.endswith(token, 0, end)
        ]
        log_alpha.append(np.logaddexp.reduce(path_log_probs))
    expected = math.exp(log_alpha[-1].max() - np.logaddexp.reduce(log_alpha[-1]))
    score = identify_language(documents(spark, rows[:1]), model).first().score
    assert expected < 0.999 and math.isclose(score, expected)


def test_learns_hundreds_of_labels_and_breaks_ties_by_name(spark):
    texts = [" ".join(letters * 9) for letters in combinations("qwxzjkvbfgpy", 5)]
    rows = [(n, text, f"label {n:03d}") for n, text in enumerate(texts[:300])]
    tied_rows = [(n, "ü", f"twin {n}") for n in range(300, 400)]
    model = train_language_model(documents(spark, rows + tied_rows), iterations=1)
    predictions = identify_language(
        documents(spark, [*rows, (400, "ü" * 9, "twin 300")]), model
    ).collect()
    assert len(model.languages) == 400 and all(
        row.lang_pred == row.lang for row in predictions
    )
    assert [row.score for row in predictions if row.doc_id == 400] == [
        pytest.approx(0.01)
    ]


def test_learns_each_language_from_one_long_document(spark):
    rng = random.Random(6)
    rows = [
        (n, generate_text(rng, 100_000, language), language)
        for n, language in enumerate(LANGUAGES)
    ]
    model = train_language_model(
        documents(spark, rows), bytes_per_language=50_000, iterations=1
    )
    held_out_df = documents(
        spark,
        [
            (n, generate_text(rng, 9, language), language)
            for n, language in enumerate(LANGUAGES)
        ],
    )
    assert all(
        row.lang_pred == row.lang
        for row in identify_language(held_out_df, model).collect()
    )


def test_identifies_short_unseen_texts_regardless_of_input_label(spark, model):
    rng = random.Random(2)
    rows = [(n, generate_text(rng, 4, LANGUAGES[n % 3]), "wrong") for n in range(300)]
    predictions = identify_language(documents(spark, rows), model).collect()
    assert model.languages == list(LANGUAGES)
    assert sum(row.lang_pred == LANGUAGES[row.doc_id % 3] for row in predictions) >= 297


def test_edge_case_rows_get_valid_predictions(spark, model):
    rng = random.Random(3)
    mostly_finnish_text = (
        generate_text(rng, 2000, "de") + " " + generate_text(rng, 9000, "fi")
    )
    rows = [
        *make_edge_case_rows(),
        (1, mostly_finnish_text),
        (2, "keit" * 200_000),
        (3, "漢字"),
    ]
    docs_df = documents(spark, rows)
    predictions = identify_language(docs_df, model).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(rows)
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            (row.lang_pred in LANGUAGES and 1 / 3 <= row.score <= 1)
            if has_letter
            else row[-2:] == ("und", 0)
        )
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (1, 2)
    } == {1: "fi", 2: "de"}

    filtered_df = filter_by_language(docs_df, model, languages=["de", "fi"])
    assert filtered_df.columns == docs_df.columns
    assert {
        (row.doc_id, row.score)
        for row in filtered_df.filter("doc_id BETWEEN -3 AND 3").collect()
    } == {
        (1, "extra"),
        (2, "extra"),
    }


def test_empty_tables(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    empty_model = train_language_model(documents(spark, []))
    assert identify_language(documents(spark, [(1, "some text")]), empty_model).first()[
        -2:
    ] == ("und", 0)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    predictions = queries.language_report(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.15 < len(is_correct) / len(predictions) < 0.25
    )
    assert sum(is_correct) / len(is_correct) >= 0.97
