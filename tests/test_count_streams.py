"""Tests for streaming hit counts across micro-batches, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_rows
from tests.building import (
    TARGET_PATH,
    utc_datetime,
    make_batch,
    split_into_chunks,
    make_hit,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.failing import dying
from windrow.jobs import count_tables
from windrow.jobs.closed_windows import start_bounded_delay_counts
from windrow.jobs.monitors import ErrorRates, SessionTracker
from windrow.operators.hits import Target
from windrow.plans.statements import load_statements
from windrow.sinks.destination import FileSink
from windrow.sinks.keyed import KeyedTable
from windrow.streaming.run import finish

TARGET = Target(TARGET_PATH)


def deduplicated(spark, path):
    return count_tables.DeduplicatedCounts(spark, path, f"{path}-discarded")


@pytest.mark.parametrize(
    ("statement", "make_table", "fatal_upsert"),
    [
        ("live_counts_upsert_stream", count_tables.LiveCounts, 2),
        ("sliding_key_counts_stream", count_tables.SlidingCounts, 2),
        ("shard_watermark_counts_stream", count_tables.ShardWatermarkCounts, 2),
        ("redelivery_dedup_stream", deduplicated, 3),
        ("redelivery_dedup_stream", deduplicated, 4),
        ("visitor_sessions_stream", SessionTracker, 2),
    ],
)
def test_recovers_from_failure_in_second_micro_batch(
    spark, tmp_path, landing, drain, odd_dir, statement, make_table, fatal_upsert
):
    source = landing("log_batches").add(*split_into_chunks(odd_rows.log_batches(), 3))
    with dying(KeyedTable, "upsert", call=fatal_upsert):
        finish(
            make_table(spark, f"{tmp_path}/table").start(source.stream(), TARGET, drain)
        )
    table = make_table(spark, f"{tmp_path}/table")
    assert finish(table.start(source.stream(), TARGET, drain)).cycles == 2
    assert_same_rows(table.read(), run_sql(odd_dir, load_statements()[statement]))


def test_error_rates_handle_out_of_order_batches_and_failure_without_state_store(
    spark, tmp_path, landing, drain, odd_dir
):
    source = landing("log_batches").add(
        *reversed(split_into_chunks(odd_rows.log_batches(), 3))
    )
    rates = ErrorRates(spark, f"{tmp_path}/rates")
    with dying(KeyedTable, "upsert", call=2):
        finish(rates.start(source.stream(), drain))
    query = rates.start(source.stream(), drain)
    finish(query)
    assert query.lastProgress.stateOperators == []
    assert_same_rows(
        rates.read(), run_sql(odd_dir, load_statements()["path_error_rates_stream"])
    )


@pytest.mark.parametrize(
    "make_table", [deduplicated, count_tables.ShardWatermarkCounts]
)
def test_out_of_order_batch_that_affects_counts_fails_job(
    spark, tmp_path, landing, drain, make_table
):
    other_shard_batches = [make_batch(2, [make_hit(5)], shard=1, cursor=7)]
    batches_by_file = (
        [make_batch(9, [make_hit(5)], cursor=7)],
        other_shard_batches,
        [make_batch(3, [make_hit(5)], cursor=7)],
    )
    table = make_table(spark, f"{tmp_path}/table")
    with pytest.raises(StreamingQueryException, match="batch 3 landed after batch 9"):
        finish(
            table.start(
                landing("log_batches").add(*batches_by_file).stream(), TARGET, drain
            )
        )
    assert collect_sorted_rows(table.read(), "count") == [(2,)]


def test_redelivery_with_changed_payload_is_discarded_after_restart(
    spark, tmp_path, landing, drain
):
    landing_zone = landing("log_batches")
    original_batches = [
        make_batch(1, [make_hit(5), make_hit(5)], cursor=10),
        make_batch(2, cursor=20),
    ]
    redelivered_batches = [
        make_batch(3, [make_hit(5, key=2)], cursor=10),
        make_batch(4, [make_hit(5)], cursor=20),
    ]
    other_shard_batches = [make_batch(5, [make_hit(5)], shard=1, cursor=10)]
    for rows in (original_batches, redelivered_batches + other_shard_batches):
        table = deduplicated(spark, f"{tmp_path}/table")
        finish(table.start(landing_zone.add(rows).stream(), TARGET, drain))
    assert collect_sorted_rows(table.read()) == [(utc_datetime(0), TARGET_PATH, 1, 3)]
    assert collect_sorted_rows(table.discarded(), "batch_id") == [(3,), (4,)]


def test_late_hit_merges_two_sessions(spark, tmp_path, landing, drain):
    landing_zone = landing("log_batches")
    tracker = SessionTracker(spark, f"{tmp_path}/visits")
    separate_session_hits = [
        make_hit(event_time, key, client_ip="c")
        for event_time, key in [(100, 1), (3700, 1), (5501, 1)]
    ]
    finish(
        tracker.start(
            landing_zone.add([make_batch(1, separate_session_hits)]).stream(),
            TARGET,
            drain,
        )
    )
    assert tracker.read().count() == 3

    late_batch = make_batch(2, [make_hit(1900, 2, client_ip="c")])
    finish(tracker.start(landing_zone.add([late_batch]).stream(), TARGET, drain))
    expected = [
        ("c", utc_datetime(100), utc_datetime(3700), 3, 2),
        ("c", utc_datetime(5501), utc_datetime(5501), 1, 1),
    ]
    assert collect_sorted_rows(tracker.read()) == expected


def test_live_counts_accept_late_hits_without_state_store_and_reject_key_change(
    spark, tmp_path, landing, drain
):
    event_times = [10, 1000, 1001, 20, 900]
    source = landing("log_batches").add(
        *([make_batch(i, [make_hit(t)])] for i, t in enumerate(event_times))
    )
    table = count_tables.LiveCounts(spark, f"{tmp_path}/table")
    query = table.start(source.stream(), TARGET, drain)
    finish(query)
    counts = collect_sorted_rows(table.read(), "window_start", "count")
    assert counts == [
        (utc_datetime(0), 2),
        (utc_datetime(900), 1),
        (utc_datetime(960), 2),
    ]
    assert query.lastProgress.stateOperators == []
    with pytest.raises(ValueError, match="other arguments"):
        table.start(source.stream(), Target(TARGET_PATH, "sku"), drain)


def test_bounded_delay_preserves_open_windows_across_restart(
    spark, tmp_path, landing, drain
):
    landing_zone = landing("log_batches")
    sink = FileSink(f"{tmp_path}/counts")

    def run_job(*hits):
        source = landing_zone.add([make_batch(0, list(hits))])
        return finish(start_bounded_delay_counts(source.stream(), TARGET, sink, drain))

    def read_published_counts():
        return collect_sorted_rows(
            spark.read.parquet(sink.path), "window_start", "count"
        )

    assert run_job(make_hit(10), make_hit(70), make_hit(180)).late_groups == 0
    assert read_published_counts() == [(utc_datetime(0), 1)]
    assert run_job(make_hit(20), make_hit(71), make_hit(240)).late_groups == 1
    assert read_published_counts() == [(utc_datetime(0), 1), (utc_datetime(60), 2)]
