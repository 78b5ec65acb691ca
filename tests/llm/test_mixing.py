"""Tests for source mixing: the knapsack solver against brute force, and the mix against exact targets."""

from collections import Counter
from fractions import Fraction
from itertools import cycle, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, split_words
from windrow.llm.knapsack import fit_budget
from windrow.llm.mixing import mix_sources
from windrow.llm.queries import plan_source_mix

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([3, 1, 2])))
    targets = {}
    while weights:
        budget_per_weight = (
            Fraction(3, 2) * sizes.total() - sum(targets.values())
        ) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, 2 * sizes[source]
            )
    return targets


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 6), max_size=4), st.floats(0, 1)
)
def test_knapsack_finds_subset_sum_closest_to_budget(counts_by_length, budget_fraction):
    lengths = np.array(sorted(counts_by_length), np.int64)
    counts = np.array([counts_by_length[length] for length in lengths], np.int64)
    budget = int(budget_fraction * (lengths @ counts))
    subset_sums = {
        np.dot(choice, lengths) for choice in product(*(range(n + 1) for n in counts))
    }
    selected = fit_budget(lengths, counts, budget, seed=1)
    assert np.all((selected >= 0) & (selected <= counts))
    assert selected @ lengths == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_knapsack_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**10 // lengths**2 + 1000
    budget = int(lengths @ counts) * 3 // 10
    selected = fit_budget(lengths, counts, budget, seed=0)
    assert selected @ lengths == budget
    np.testing.assert_allclose(selected / counts, 0.3, atol=0.02)


def test_sampled_size_is_close_to_target_for_each_source(spark):
    rng = Random(1)
    sources = ["hot"] * 8 + ["B", "a", "é", "\U0001f600", "～", "", None]
    lengths = [3, 3, 3, *range(40)]
    rows = [(n, "w " * rng.choice(lengths), rng.choice(sources)) for n in range(900)]
    rows += [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2000, None, "wordless"), (2001, "w " * 600_000, "one long text")]
    plan = plan_source_mix(
        make_df(spark, [*rows, rows[0], (None, "no id", "a")], DOCUMENT_SCHEMA)
    ).collect()

    doc_sizes = {doc_id: len(split_words(text)) for doc_id, text, _ in rows}
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, _, source in rows:
        source_sizes[source] += doc_sizes[doc_id]
    targets = expected_targets(source_sizes)
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(doc_sizes.items())
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes.pop("one long text") == 600_000
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 0.5 for source in sampled_sizes
    )


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark):
    rows = [(n, "a", 5) for n in range(1000)] + [(n, "b", 7) for n in range(1000, 1100)]
    rows += [(2000, "unweighted", 1300), (2001, None, None)]
    weights_df = make_df(
        spark, [("a", 4), ("b", 1), ("absent", 9)], "source STRING, weight INT"
    )

    def get_copy_counts(input_rows, seed):
        sizes_df = make_df(
            spark, input_rows, "doc_id BIGINT, source STRING, size BIGINT"
        )
        plan_df = mix_sources(sizes_df, weights_df, 0.5, seed=seed)
        return [
            copies for _, copies in collect_sorted_rows(plan_df, "doc_id", "copies")
        ]

    baseline = get_copy_counts(rows, seed=1)
    reseeded = get_copy_counts(rows, seed=2)
    assert baseline == get_copy_counts(rows[::-1], seed=1) != reseeded
    assert (sum(baseline[:1000]), baseline[1000:]) == (560, [1] * 100 + [0, 0])


def test_handles_empty_input(spark):
    assert plan_source_mix(make_df(spark, [], DOCUMENT_SCHEMA)).isEmpty()
