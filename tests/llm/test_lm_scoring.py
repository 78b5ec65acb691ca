"""Tests for language model token counts, probability normalization and training."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_text_batch,
    split_words,
)
from windrow.llm import queries
from windrow.llm.lm_scoring import TrainingConfig, score_documents, train_model
from windrow.llm.maxent import NUM_CLASSES, ClassModel, TokenBatch, class_bounds

SENTENCES = [
    "the cat sat on the mat",
    "a dog ran in the park",
    "The bird sang in a tree",
]


@pytest.fixture(scope="module")
def training():
    rng = Random(1)
    texts = [" ".join(rng.choices(SENTENCES, k=12)) for _ in range(150)]
    return [*texts, random_text(rng, 400), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark, training):
    """Train a model with a low broadcast limit so that nearly all its vocabulary must be joined."""
    return train_model(
        make_documents_df(spark, enumerate(training)),
        TrainingConfig(broadcast_tokens=20),
    )


def test_counts_and_base_scores_are_exact(spark, training, model):
    end_token = object()
    counts = Counter(
        token for text in training for token in [*split_words(text), end_token]
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(model.frequent) <= 20

    texts = [
        *training[148:],
        "unseen " * 300 + "cat",
        f"{'w' * 100_000} {SENTENCES[0] * 60_000}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    scored_rows = collect_sorted_rows(
        score_documents(make_documents_df(spark, rows), model)
    )
    for text, row in zip(texts, scored_rows, strict=True):
        _, n_tokens, n_known, base_score, score, perplexity = row
        tokens = [*split_words(text), end_token]
        assert (n_tokens, n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens)
        )
        assert -math.inf < score < 0 and perplexity == pytest.approx(
            10 ** (-score / n_tokens)
        )


def test_probabilities_sum_to_one_in_every_context(model):
    tokens = TokenBatch.of(make_text_batch([SENTENCES[0], "never seen", ""]))
    class_labels = (
        np.full(len(tokens.hashes), class_id) for class_id in range(NUM_CLASSES)
    )
    probabilities = np.array(
        [10 ** model.classes.log10_probabilities(tokens, c) for c in class_labels]
    )
    np.testing.assert_allclose(
        probabilities[model.class_sizes > 0].sum(axis=0), 1, rtol=1e-5
    )
    n_oov_buckets = len(model.classes.bounds) + 1
    assert (
        model.class_sizes.sum() == model.tokens + model.distinct_tokens + n_oov_buckets
    )


def test_score_depends_on_word_order_but_not_adjacent_rows(spark, model):
    fluent_text = " ".join(SENTENCES)
    rows = [
        (1, fluent_text),
        (2, " ".join(reversed(fluent_text.split()))),
        (3, fluent_text),
    ]
    scored_df = score_documents(make_documents_df(spark, rows).coalesce(1), model)
    original, reordered, duplicate = scored_df.sort("doc_id").collect()
    assert original.base_score == pytest.approx(reordered.base_score)
    assert (
        original.score > original.base_score + 5
        and original.score > reordered.score + 10
    )
    assert original.score == pytest.approx(duplicate.score)


def test_skip_gram_feature_generalizes_across_unseen_word():
    rng = Random(2)
    pairs = [rng.choice([("open", "close"), ("begin", "end")]) for _ in range(4000)]
    tokens = TokenBatch.of(
        make_text_batch([f"{a} filler{i} {b}" for i, (a, b) in enumerate(pairs)])
    )
    bounds = class_bounds(tokens.spellings, np.ones(len(tokens.spellings)))
    class_model = ClassModel.untrained(bounds, np.ones(NUM_CLASSES), hash_bits=16)
    class_model.learn(tokens, rate=0.25)
    eval_tokens = TokenBatch.of(
        make_text_batch(["open novel close", "begin novel close"])
    )
    match_score, mismatch_score = class_model.log10_probabilities(
        eval_tokens, class_model.classes(eval_tokens)
    )[[2, 6]]
    assert match_score > mismatch_score + 1


def test_training_and_scoring_handle_empty_input(spark, model):
    assert score_documents(make_documents_df(spark, []), model).isEmpty()
    empty_model = train_model(make_documents_df(spark, []), TrainingConfig(steps=1))
    (row,) = score_documents(
        make_documents_df(spark, [(1, "two words")]), empty_model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert row.score == pytest.approx(3 * math.log10(0.5))


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.lm_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    assert (held_out.score > held_out.base_score).mean() > 0.9
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1
