"""Tests for the grouped prefix-filter join against a brute-force comparison of all pairs."""

from itertools import combinations
from random import Random

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
)
from windrow.llm import jaccard_join, queries, shingles
from windrow.llm.jaccard_join import find_similar_components, find_similar_pairs
from windrow.llm.statements import JACCARD_COMPONENTS_SQL
from windrow.operators import joins


def brute_force_components(
    texts: list[str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    def build_shingle_set(words):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [build_shingle_set(split_words(text)) for text in texts]
    labels = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[a] != labels[b]
            and set_a
            and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def mutate_text(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = random_text(rng, rng.randrange(3)).split()
    return " ".join(words)


def make_overlapping_texts() -> list[str]:
    rng = Random(2)
    letters = "abcdefghijklmnopqrstuvwx"
    return [" ".join(rng.sample(letters, rng.randint(4, 9))) for _ in range(150)]


@pytest.fixture
def verified_pairs(monkeypatch):
    """Return a list that records the number of candidate pairs in each verification step."""
    pair_counts = []
    original_store = jaccard_join.store

    def store_spy(df, purpose, **measures):
        stored = original_store(df, purpose, **measures)
        if purpose == "candidates":
            pair_counts.append(stored.measures["rows"])
        return stored

    monkeypatch.setattr(jaccard_join, "store", store_spy)
    return pair_counts


def test_matches_brute_force_on_clusters_chains_thresholds_and_edge_cases(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two three",
        "One  two\nthree",
        "one two",
        "a a a a a a",
    ]
    for base_text in (random_text(rng, length) for length in (30, 60, 120)):
        texts += [mutate_text(rng, base_text, rng.randrange(4)) for _ in range(25)]
    chain_words = [f"s{i}" for i in range(200)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 6)]
    for prefix, shorter_length in [("on", 88), ("under", 87)]:
        texts += [
            " ".join(f"{prefix}{n}" for n in range(length))
            for length in (103, shorter_length)
        ]
    long_text = random_text(rng, 200_000)
    texts += [long_text, f"{long_text} and more"]
    rng.shuffle(texts)

    rows = [*enumerate(texts), (3, texts[3]), (None, long_text)]
    components_df = find_similar_components(
        make_documents_df(spark, rows), words=4, percent=85
    )
    assert collect_sorted_rows(components_df) == brute_force_components(texts, 4, 85)


def test_finds_edges_missed_by_leader_and_anchor_comparisons(
    spark, monkeypatch, verified_pairs
):
    monkeypatch.setattr(shingles, "COMMON_SHINGLES", 10)
    monkeypatch.setattr(jaccard_join, "CROWD", 20)
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 0)
    texts = make_overlapping_texts()
    components_df = find_similar_components(
        make_documents_df(spark, enumerate(texts)), words=1, percent=60
    )
    assert collect_sorted_rows(components_df) == brute_force_components(texts, 1, 60)
    assert len(verified_pairs) > 1


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    same_group_texts = [f"a b c d e f g own{i}" for i in range(5)]
    texts = [
        *make_overlapping_texts(),
        *same_group_texts,
        "y z",
        "Z y",
        "y z y",
        None,
        "",
    ]
    word_sets = [frozenset(split_words(text)) for text in texts]
    canonical_ids = {words: word_sets.index(words) for words in word_sets if words}
    pairs_df, duplicates_df = find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), words=1, percent=60
    )
    assert collect_sorted_rows(duplicates_df) == [
        (n, canonical_ids[s])
        for n, s in enumerate(word_sets)
        if s and canonical_ids[s] != n
    ]
    assert collect_sorted_rows(pairs_df) == [
        (
            canonical_ids[set_a],
            canonical_ids[set_b],
            len(set_a & set_b) / len(set_a | set_b),
        )
        for set_a, set_b in combinations(canonical_ids, 2)
        if 100 * len(set_a & set_b) >= 60 * len(set_a | set_b)
    ]


def test_candidate_count_is_linear_for_large_duplicate_clusters(spark, verified_pairs):
    rng = Random(3)
    words = [f"w{i}" for i in range(100)]

    def make_variant(replacement):
        changed_positions = (rng.randrange(5, 45), rng.randrange(55, 95))
        return " ".join(
            replacement if pos in changed_positions else word
            for pos, word in enumerate(words)
        )

    # The variants match every copy of the base text, but rarely match each other.
    texts = [*(make_variant(f"own{i}") for i in range(1500)), *[" ".join(words)] * 1500]
    components_df = find_similar_components(make_documents_df(spark, enumerate(texts)))
    assert [row[2] for row in collect_sorted_rows(components_df)] == [0] * 3000
    assert sum(verified_pairs) < 10 * len(texts)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_tables_with_no_words(spark, texts):
    components_df = find_similar_components(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(components_df) == brute_force_components(texts, 5, 80)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, JACCARD_COMPONENTS_SQL)
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)
