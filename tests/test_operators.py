"""Tests for operators that parallelize sequential or skewed work, using brute-force references."""

import re
import subprocess
import sys
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.building import make_edit
from tests.comparing import collect_sorted_rows
from windrow.functions.times import DAY
from windrow.operators import joins, navigation, sessions, slowest_shard
from windrow.operators.chains import resolve_revision_chains
from windrow.operators.running import with_range_block, with_running_aggregate
from windrow.operators.windows import count_per_sliding_window
from windrow.scratch import materialize

HIT_SCHEMA = "client_ip STRING, event_s BIGINT, batch_id INT, group_pos INT, log_pos INT, key INT"


@pytest.fixture(params=["broadcast", "shuffled"])
def join_strategy(request, monkeypatch):
    """Run a test once with defaults and once with every join side over the broadcast limit."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", -1)
        monkeypatch.setattr(joins, "HOT_KEYS", 2)


def random_hits(seed, span_seconds):
    """Generate hits sorted by client, time and arrival order, with about half from one client."""
    rng = Random(seed)
    clients = ["crawler"] * 5 + list("abcde")
    return sorted(
        (
            rng.choice(clients),
            rng.randrange(span_seconds),
            i // 9,
            i // 3 % 3,
            i % 3,
            key,
        )
        for i, key in enumerate(rng.choices(range(8), k=600))
    )


def test_running_max_spans_balanced_blocks_of_skewed_ids(spark):
    rng = Random(1)
    sort_keys = [-(2**63), *(n**7 for n in range(-9, 290)), 2**63 - 1]
    rows = [
        (sort_key, rng.choice([None, i, i - 50]))
        for i, sort_key in enumerate(sort_keys)
    ]
    blocks_df = with_range_block(
        spark.createDataFrame(rows, "place BIGINT, value INT"), "place"
    )
    assert (
        blocks_df.groupBy("block").count().agg(F.max("count")).first()[0]
        < len(rows) / 10
    )

    actual = with_running_aggregate(
        blocks_df, "top", F.max, F.col("value"), order=["place"]
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        preceding_values = [
            value
            for sort_key, value in rows
            if sort_key < row.place and value is not None
        ]
        assert row.top == max(preceding_values, default=None)


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert joins.is_broadcastable(spark.range(1_000_000))
    megabyte_col = F.struct(F.repeat(F.lit("x"), 2**20).alias("text")).alias("nested")
    assert not joins.is_broadcastable(spark.range(100).select("id", megabyte_col))


def test_lookup_join_matches_left_join(spark, join_strategy):
    join_keys = [None] * 9 + [1] * 8 + [7] * 3 + [2, 3, 9]
    left_df = spark.createDataFrame(list(enumerate(join_keys)), "n INT, key INT")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (4, "d"), (None, "-")], "key INT, v STRING"
    )
    joined_df = joins.lookup_join(left_df, lookup_df, ["key"], lookup_df.count())
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(lookup_df, "key", "left")
    )


def test_resolves_revision_chains_across_blocks(spark, landing, join_strategy):
    rng, edits, expected = Random(1), [], {}
    for edit_id in range(-50, 1500):
        random_parent_id = rng.choice(
            [None, 0, 0, 0, edit_id, edit_id + 3, edit_id - 77, -999]
        )
        parent_id = edit_id - 2 if edit_id % 2 else random_parent_id
        diff = rng.choice([None, -7, 2**31 - 1])
        edits.append(make_edit(edit_id, 0, diff=diff, parent_id=parent_id))
        _, root_id, depth, total_diff = expected.get(parent_id, (None, edit_id, -1, 0))
        expected[edit_id] = (edit_id, root_id, depth + 1, total_diff + (diff or 0))

    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    edits_df = small_batch_session.read.parquet(
        landing("page_edits").add(edits[::-1]).path
    )
    assert collect_sorted_rows(
        resolve_revision_chains(edits_df, block_rows=200)
    ) == sorted(expected.values())


@pytest.mark.parametrize(
    ("span_seconds", "gap_seconds"), [(9, 0), (60, 1800), (400, 2), (9000, 100)]
)
def test_key_transitions_match_sequential_reference(spark, span_seconds, gap_seconds):
    hits = random_hits(1, span_seconds)
    expected = Counter(
        (prev_hit[-1], hit[-1])
        for prev_hit, hit in pairwise(hits)
        if prev_hit[0] == hit[0]
        and hit[1] - prev_hit[1] <= gap_seconds
        and prev_hit[-1] != hit[-1]
    )
    transitions_df = navigation.count_key_transitions(
        spark.createDataFrame(hits[::-1], HIT_SCHEMA), gap_seconds
    )
    assert collect_sorted_rows(transitions_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_transition_across_midnight_is_counted_once(spark):
    events = [
        (DAY - 9, 1),
        (DAY - 1, 2),
        (DAY - 1, 3),
        (DAY - 1, 4),
        (DAY + 9, 5),
        (DAY + 20, 6),
    ]
    hits = [
        ("c", event_s, batch_id, 0, 0, key)
        for batch_id, (event_s, key) in enumerate(events)
    ]
    transitions_df = navigation.count_key_transitions(
        spark.createDataFrame(hits, HIT_SCHEMA), gap_seconds=10
    )
    assert collect_sorted_rows(transitions_df) == [
        (1, 2, 1),
        (2, 3, 1),
        (3, 4, 1),
        (4, 5, 1),
    ]


def test_pagerank_matches_power_iteration_with_dangling_nodes(spark, join_strategy):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 2), (1, 3, 5), (4, 1, 1), (4, 3, 1)]
    transition_matrix = np.zeros((5, 5))
    for source, target, count in edges:
        transition_matrix[source, target] = count
    incoming_counts = transition_matrix.sum(axis=0)
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(5, 0.2)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ transition_matrix

    edges_df = spark.createDataFrame(edges, "source INT, target INT, moves BIGINT")
    actual = collect_sorted_rows(navigation.rank_keys(edges_df, iterations=7))
    np.testing.assert_allclose(
        actual, np.column_stack([range(5), scores, incoming_counts]), rtol=1e-12
    )


def test_pagerank_does_not_broadcast_scores(spark, monkeypatch, capsys):
    def explain_and_materialize(df, purpose, **metrics):
        if "score" in df.columns:
            df.collect()
            df.explain("formatted")
        return materialize(df, purpose, **metrics)

    monkeypatch.setattr(navigation, "materialize", explain_and_materialize)
    ring_edges_df = spark.range(50).selectExpr(
        "id AS source", "(id + 1) % 50 AS target", "1L AS moves"
    )
    ranked_df = navigation.rank_keys(ring_edges_df, iterations=2)
    ranked_df.explain("formatted")
    plans = capsys.readouterr().out
    assert "score#" in plans
    assert not re.search(r"BroadcastExchange\nInput .*score#", plans)
    assert not re.search(
        r"BroadcastExchange\nInput .*(share|received|moves_in)#", plans
    )
    np.testing.assert_allclose(
        collect_sorted_rows(ranked_df), [(key, 1 / 50, 1) for key in range(50)]
    )


def test_pagerank_distributes_score_of_high_fanout_key_once(spark, join_strategy):
    num_leaves = 3000
    star_edges_df = spark.range(1, num_leaves + 1).selectExpr(
        "0L AS source", "id AS target", "id AS moves"
    )
    keys = np.arange(num_leaves + 1)
    scores = np.full(num_leaves + 1, 1 / (num_leaves + 1))
    for _ in range(2):
        scores = (0.15 + 0.85 * scores[1:].sum()) / len(keys) + 0.85 * scores[
            0
        ] * keys / keys.sum()
    actual = collect_sorted_rows(navigation.rank_keys(star_edges_df, iterations=2))
    np.testing.assert_allclose(
        actual, np.column_stack([keys, scores, keys]), rtol=1e-10
    )


@pytest.mark.parametrize("gap_seconds", [1, 7, 60])
def test_sessionize_matches_sequential_reference(spark, gap_seconds):
    hits, expected_sessions = random_hits(2, 1000), []
    for prev_hit, hit in pairwise([None, *hits]):
        if not prev_hit or prev_hit[0] != hit[0] or hit[1] - prev_hit[1] > gap_seconds:
            expected_sessions.append([])
        expected_sessions[-1].append(hit)
    expected = [
        (session[0][0], len(session), len({hit[-1] for hit in session}))
        for session in expected_sessions
    ]

    activity_df = sessions.aggregate_client_activity(
        spark.createDataFrame(hits, HIT_SCHEMA), gap_seconds
    )
    actual = collect_sorted_rows(sessions.sessionize(activity_df, gap_seconds))
    assert [
        (client, n_hits, n_keys) for client, _, _, n_hits, n_keys in actual
    ] == expected


def test_sliding_window_duration_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="whole number of steps"):
        count_per_sliding_window(spark.range(1).toDF("event_s"), 90, 60, [])


def test_shard_scan_unpickles_without_importing_package(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'windrow' not in sys.modules"
    pickled_func = cloudpickle.dumps(slowest_shard._scan_block)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_func, cwd=tmp_path, check=True
    )
