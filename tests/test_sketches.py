"""Tests that sketch estimates stay within their documented error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import odd_rows
from tests.comparing import collect_sorted_rows, run_sql
from windrow.operators import sketches
from windrow.plans.defaults import run_to_final_state
from windrow.plans.edits.queries import approx_active_editors_stream
from windrow.plans.lateness.queries import approx_ingest_delay_quantiles
from windrow.plans.traffic.queries import approx_distinct_keys, approx_heavy_keys


def query_exact_rows(data_dir, sql):
    return sorted(tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())


def assert_estimates_close(approx_rows, exact_rows):
    assert [row[:-2] for row in approx_rows] == [row[:-2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[-2:] == pytest.approx(exact_row[-2:], rel=0.05, abs=2)


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.key: row.estimated_hits for row in actual}
    assert len(estimates) == len(actual) and all(
        row.total_hits == total for row in actual
    )
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= math.ceil(0.001 * total)


def test_distinct_key_and_client_estimates_are_within_tolerance(spark, data_dir):
    sql = """
        WITH {{hits}}
        SELECT grain, date_trunc(grain, event_time)::TIMESTAMP AS period_start, count(*) AS hits,
            count(DISTINCT key) AS keys, count(DISTINCT client_ip) AS clients
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM hits) GROUP BY ALL
    """
    actual = collect_sorted_rows(approx_distinct_keys(spark, data_dir))
    assert_estimates_close(actual, query_exact_rows(data_dir, sql))


def test_sketches_stay_small_and_merge_without_double_counting(spark):
    hits_df = spark.range(600_000).selectExpr(
        "id % 7200 AS event_s",
        "CAST(id % 200003 AS INT) AS key",
        "string(id) AS client_ip",
    )
    hourly_df = sketches.build_hourly_sketches(hits_df)
    assert hourly_df.agg(F.max(F.length("client_sketch"))).first()[0] < 17_000
    daily_row = (
        sketches.estimate_distinct_counts(hourly_df).filter("grain = 'day'").first()
    )
    assert (daily_row.distinct_keys, daily_row.distinct_clients) == pytest.approx(
        (200_003, 600_000), rel=0.05
    )


def test_active_editor_estimates_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT time_bucket(INTERVAL 10 MINUTES, received_at) AS window_start, count(*) AS received,
            count(DISTINCT user_name) AS editors, count(DISTINCT title) AS pages
        FROM page_edits GROUP BY ALL
    """
    actual = collect_sorted_rows(approx_active_editors_stream(spark, data_dir))
    assert_estimates_close(actual, query_exact_rows(data_dir, sql))


def test_duplicate_edits_in_later_cycle_do_not_change_estimates(spark, landing):
    landing_zone = landing("page_edits")
    baseline = collect_sorted_rows(
        sketches.estimate_active_editors(
            landing_zone.add(odd_rows.page_edits()).table()
        )
    )
    active_editors_df = sketches.estimate_active_editors(
        landing_zone.add(odd_rows.page_edits()).stream()
    )
    actual = collect_sorted_rows(
        run_to_final_state(active_editors_df, ["window_start"], "active")
    )
    assert actual == [
        (window_start, 2 * row_count, *estimates)
        for window_start, row_count, *estimates in baseline
    ]


def test_high_cardinality_estimates_are_independent_of_partitioning_and_duplicates(
    spark,
):
    def compute_estimates(num_copies, num_partitions):
        edits_df = spark.range(
            0, 30_000 * num_copies, numPartitions=num_partitions
        ).selectExpr(
            "TIMESTAMP_NTZ '2019-05-18' AS received_at",
            "string(id % 30000) AS user_name",
            "string(id % 3000) AS title",
        )
        return collect_sorted_rows(
            sketches.estimate_active_editors(edits_df), "editors", "pages"
        )

    assert (
        compute_estimates(num_copies=1, num_partitions=1)
        == compute_estimates(2, 2)
        == compute_estimates(2, 7)
        == compute_estimates(1, 40)
    )


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = dict(
        query_exact_rows(
            data_dir, "WITH {{hits}} SELECT key, count(*) FROM hits GROUP BY key"
        )
    )
    assert_heavy_hitters(approx_heavy_keys(spark, data_dir).collect(), exact_counts)


def test_heavy_hitter_thresholds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE
        WHEN id % 1000 < 5 THEN -1
        WHEN id % 1000 < 9 AND id > 1000 THEN -2
        WHEN id % 1000 < 342 THEN -3
        ELSE id
    END"""
    hits_df = spark.range(500_000).select(F.expr(key_expr).cast("int").alias("key"))
    exact_counts = hits_df.groupBy("key").count().toArrow().to_pydict()
    actual = sketches.find_heavy_hitters(hits_df).collect()
    assert {row.key for row in actual} == {-1, -3}
    assert_heavy_hitters(
        actual, dict(zip(exact_counts["key"], exact_counts["count"], strict=True))
    )


def test_ingest_delay_quantiles_are_within_rank_error(spark, data_dir):
    sql = """
        WITH {{logs}}
        SELECT shard, list(ingest_s - request_s) FROM logs WHERE request_s > 0 GROUP BY shard
    """
    actual = collect_sorted_rows(approx_ingest_delay_quantiles(spark, data_dir))
    for row, (shard, delays) in zip(
        actual, query_exact_rows(data_dir, sql), strict=True
    ):
        delays, n = np.array(delays), len(delays)
        assert (*row[:2], row[-1]) == (shard, n, delays.max())
        assert list(row[2:]) == sorted(row[2:])
        for quantile, estimate in zip([0.5, 0.95, 0.99], row[2:-1], strict=True):
            assert estimate in delays
            assert (delays < estimate).sum() <= (quantile + 0.002) * n + 1
            assert (delays <= estimate).sum() >= (quantile - 0.002) * n - 1
