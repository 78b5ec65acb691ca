"""Tests for language identification: exact code lengths, held-out accuracy and edge cases."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_text,
    make_text_batch,
)
from windrow.llm import context_trees, queries
from windrow.llm.language_id import identify_languages, learn_languages
from windrow.llm.tables import read_table

LETTERS = {"aa": "abcdeé", "bb": "defghü"}


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "text STRING, lang STRING")


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits with dict-based, byte-level PPM (method C with exclusion)."""

    def iter_context_byte_pairs(string):
        padded = b" " * order + string.encode()
        return (
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        )

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for string in training_texts for pair in iter_context_byte_pairs(string)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1

    bits = 0.0
    for context, byte in iter_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context.get(context[start:]) for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training():
    rng = Random(1)
    return [
        (random_text(rng, 60, LETTERS[lang]), lang)
        for lang in LETTERS
        for _ in range(8)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    ignored_rows = [(None, "cc"), ("", "dd"), ("unlabelled", None)]
    return learn_languages(make_labelled_df(spark, training + ignored_rows))


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_implementation(
    spark, training, monkeypatch, order
):
    trained_model = learn_languages(make_labelled_df(spark, training), order)
    texts = [*EDGE_CASE_TEXTS, training[0][0], random_text(Random(2), 40)]
    expected = [
        [
            reference_code_length(
                [t for t, label in training if label == lang], text or "", order
            )
            for text in texts
        ]
        for lang in LETTERS
    ]
    monkeypatch.setattr(context_trees, "STRETCH_BYTES", 13)
    np.testing.assert_allclose(
        trained_model.code_lengths(make_text_batch(texts)).T, expected, rtol=1e-12
    )


def test_pruned_model_respects_size_limit_and_kraft_inequality(spark, training):
    pruned_model = learn_languages(
        make_labelled_df(spark, training), order=3, max_grams=200
    )
    tree = pruned_model.trees["aa"]
    assert 0 < max(len(level.grams) for level in tree.levels) <= 100
    next_byte_ngrams = int.from_bytes(b" ab") << 8 | np.arange(256)
    assert 0.9 < np.exp2(-tree.code_lengths(next_byte_ngrams)).sum() <= 1 + 1e-12


def test_handles_edge_cases_and_scores_long_text_in_full(spark, model):
    rng = Random(4)
    long_text = (
        random_text(rng, 1000, LETTERS["aa"]) * 100
        + random_text(rng, 1000, LETTERS["bb"]) * 400
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 \N{GRINNING FACE}"),
        (4, long_text),
        (5, "é"),
        (5, "é"),
    ]
    result_df = identify_languages(
        make_documents_df(spark, [*rows, (None, "ü")]), model
    )
    actual = collect_sorted_rows(result_df, "doc_id", "lang_pred", "score")
    assert [row[1] for row in actual] == ["bb", "und", "und", "und", "bb", "aa", "aa"]
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1 for _, lang, score in actual
    )
    assert list(model.trees) == list(LETTERS)


def test_familiarity_is_fraction_of_known_letters_ignoring_digits(
    spark, model, training
):
    # These Cyrillic letters share no UTF-8 bytes with the letters in the training texts.
    known_text = training[0][0]
    foreign_text = "другой язык"
    texts = [
        known_text,
        f"{known_text} {'0123456789' * 99}",
        f"{known_text} {foreign_text}",
        foreign_text,
        "12",
        None,
    ]
    result_df = identify_languages(
        make_documents_df(spark, list(enumerate(texts))), model
    )
    n_known, n_foreign = (
        len("".join(text.split()).encode()) for text in (known_text, foreign_text)
    )
    familiarity_scores = [
        score for _, score in collect_sorted_rows(result_df, "doc_id", "familiarity")
    ]
    assert familiarity_scores == pytest.approx(
        [1, 1, n_known / (n_known + n_foreign), 0, 0, 0]
    )


def test_breaks_ties_alphabetically_and_overwrites_conflicting_columns(spark):
    tied_model = learn_languages(
        make_labelled_df(spark, [("same", "zz"), ("same", "yy")])
    )
    result_df = identify_languages(
        make_documents_df(spark, [(1, "same")]), tied_model, keep=["score", "size"]
    )
    assert collect_sorted_rows(result_df, "size", "lang_pred", "score") == [
        ("extra", "yy", 0.5)
    ]


def test_handles_empty_tables(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
    empty_model = learn_languages(make_labelled_df(spark, []))
    result_df = identify_languages(make_documents_df(spark, [(1, "a")]), empty_model)
    assert collect_sorted_rows(result_df) == [(1, "und", 0.0, None, True, 0.0)]


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    predictions = queries.language_id(spark, sample_dir).join(docs, "doc_id").toPandas()
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == docs.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
