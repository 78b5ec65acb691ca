"""Tests for radix-partitioned exact deduplication against a reference that groups by full text."""

import re
from collections import defaultdict
from random import Random

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from windrow.llm import queries
from windrow.llm.exact_dedup import find_exact_duplicates
from windrow.llm.statements import EXACT_DEDUP_SQL
from windrow.operators import joins


def expected_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


@pytest.mark.parametrize(("first_digit", "broadcast_limit"), [(1, 0), (64, 2**20)])
def test_texts_differing_by_one_byte_are_not_duplicates(
    spark, monkeypatch, first_digit, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", broadcast_limit)
    rng = Random(1)
    texts = ["".join(rng.choices("aé \n", k=rng.randrange(7))) for _ in range(300)]
    texts += ["a" * pos + "b" + "a" * (1100 - pos) for pos in range(1101)]
    texts += ["a" * length for length in (16, 17, 18, 63, 64, 65, 273, 1088, 1089)] * 2
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["a hot text " * 20] * 600]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[5])]
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(spark, rows), first_digit)
    ) == expected_duplicate_groups(texts)


def test_compares_very_long_texts_in_full(spark):
    long_text = "é word" * 400_000
    texts = [f"{long_text}a", f"{long_text} a", f"{long_text}b", f" {long_text}a"]
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(spark, enumerate(texts)))
    ) == expected_duplicate_groups(texts)


def test_handles_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_dedup(spark, sample_dir), run_sql(sample_dir, EXACT_DEDUP_SQL)
    )
