"""Tests that ranked shingle sets preserve pairwise overlap for any document IDs and bucket count."""

import random
from collections import Counter
from itertools import combinations

import pytest

from windrow.llm import shingles

ID_CASES = {
    "consecutive": list(range(40)),
    "around_a_byte_apart": [n * (n + 469) // 2 for n in range(40)],
    "falling": list(range(20, -20, -1)),
    "extreme": [(2**63 - 1 - n) * (-1) ** n for n in range(39)] + [-(2**63)],
}


def collect_shingle_ranks(spark, texts: dict[int, str]) -> dict[int, list[int]]:
    docs_df = spark.createDataFrame(
        list(texts.items()), "doc_id BIGINT, text STRING"
    ).coalesce(2)
    with shingles.ranked_shingles(docs_df, 1, 1) as (_, shingle_sets_df):
        return {row.doc_id: row.shared for row in shingle_sets_df.collect()}


@pytest.mark.parametrize("ids", ID_CASES.values(), ids=ID_CASES)
def test_ranks_preserve_pairwise_overlap(spark, monkeypatch, ids):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 100)
    monkeypatch.setattr(shingles, "COMMON_SHINGLES", 8)
    rng = random.Random(5)
    words = {
        doc_id: {"all", *(f"w{rng.randrange(900)}" for _ in range(60))}
        for doc_id in ids
    }
    ranks = collect_shingle_ranks(
        spark, {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    )

    assert ranks.keys() == words.keys()
    for left_id, right_id in combinations(ids, 2):
        assert len(set(ranks[left_id]) & set(ranks[right_id])) == len(
            words[left_id] & words[right_id]
        )


def test_ranks_increase_with_frequency_and_exclude_unshared_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "COMMON_SHINGLES", 0)
    counts = [1, 2, 3, 4, 10, 12, 40]
    texts = {
        n: " ".join(f"in{count}" for count in counts if n < count) for n in range(40)
    }
    ranks = collect_shingle_ranks(spark, texts)

    doc_frequencies = Counter(rank for shared in ranks.values() for rank in shared)
    assert ranks[0] == sorted(ranks[0])
    assert [doc_frequencies[rank] for rank in ranks[0]] == counts[1:]
