"""Tests for streaming edit sums, deduplication and totals across micro-batches and restarts."""

import time

import pytest
from pyspark.sql import functions as F

from tests import odd_rows
from tests.building import utc_datetime, split_into_chunks, make_edit, make_feed_line
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.failing import dying
from windrow.jobs import edit_streams
from windrow.jobs.totals import UserTotals
from windrow.operators.edits import extract_feed_edits
from windrow.operators.windows import sum_by_window_and_key
from windrow.plans.edits.queries import edit_sums_wall_clock
from windrow.plans.statements import load_statements
from windrow.sinks.destination import FileSink
from windrow.sinks.keyed import KeyedTable
from windrow.sources.files import read_table
from windrow.streaming.run import StreamRun, finish


@pytest.fixture
def shuffled_edits(landing):
    """Interleave the edge-case edits across three files, each spanning the full time range."""
    edits = odd_rows.page_edits()
    return landing("page_edits").add(edits[2::3], edits[1::3], edits[0::3])


def test_wall_clock_windows_include_all_edits_and_have_closed(spark, odd_dir):
    start_time = time.time()
    sums_df = edit_sums_wall_clock(spark, odd_dir)
    end_time = time.time()
    totals_df = sums_df.groupBy("user_name").agg(F.sum("sum_diff").alias("total"))
    sql = (
        "SELECT user_name, sum(byte_diff)::BIGINT AS total FROM page_edits GROUP BY ALL"
    )
    assert_same_rows(totals_df, run_sql(odd_dir, sql))
    for (window_start,) in collect_sorted_rows(sums_df, "window_start"):
        assert window_start.second % 5 == 0
        assert utc_datetime(start_time - 5) < window_start <= utc_datetime(end_time - 5)


def test_wall_clock_job_terminates_on_empty_input(spark, empty_dir):
    assert edit_sums_wall_clock(spark, empty_dir).isEmpty()


def test_event_time_sums_keep_one_minute_watermark_across_restart(
    spark, tmp_path, landing, drain
):
    landing_zone = landing("page_edits")
    sink = FileSink(f"{tmp_path}/sums")
    on_time_edits = [
        make_edit(1, 101, diff=1),
        make_edit(2, 106, diff=2),
        make_edit(3, 165),
    ]
    late_edits = [
        make_edit(4, 166, diff=4, edit_time=utc_datetime(104)),
        make_edit(5, 167, diff=8, edit_time=utc_datetime(105)),
    ]
    for rows in (on_time_edits, [*late_edits, make_edit(6, 170)]):
        finish(
            edit_streams.start_event_time_sums(
                [landing_zone.add(rows).stream()], sink, drain
            )
        )
    published_rows = collect_sorted_rows(
        spark.read.parquet(sink.path), "window_start", "edits", "value"
    )
    assert published_rows == [
        (utc_datetime(100), 1, "(u,1)"),
        (utc_datetime(105), 2, "(u,10)"),
    ]


@pytest.mark.parametrize(("edit_files", "feed_files"), [(1, 4), (4, 1)])
def test_edits_from_lagging_source_are_not_dropped(
    spark, tmp_path, landing, drain, edit_files, feed_files
):
    event_times = [100, 200, 300, 400]
    sink = FileSink(f"{tmp_path}/sums")
    edit_source = landing("page_edits").add(
        *split_into_chunks([make_edit(t, t, diff=1) for t in event_times], edit_files)
    )
    lines = [make_feed_line(t, t, diff=10, timestamp=t * 1000) for t in event_times]
    feed_edits_df = extract_feed_edits(
        landing("edit_feed").add(*split_into_chunks(lines, feed_files)).stream()
    )
    query = edit_streams.start_event_time_sums(
        [edit_source.stream(), feed_edits_df], sink, drain
    )
    assert finish(query).late_groups == 0
    published_rows = collect_sorted_rows(
        spark.read.parquet(sink.path), "window_start", "edits", "sum_diff"
    )
    assert published_rows == [
        (utc_datetime(100), 2, 11),
        (utc_datetime(200), 2, 11),
        (utc_datetime(300), 2, 11),
    ]


def test_empty_source_holds_back_watermark_until_data_arrives(
    spark, tmp_path, landing, drain
):
    edit_source = landing("page_edits").add([make_edit(1, 100), make_edit(2, 500)])
    feed_landing_zone = landing("edit_feed")
    sink = FileSink(f"{tmp_path}/sums")

    streams = [
        edit_source.stream(),
        extract_feed_edits(feed_landing_zone.source.stream()),
    ]
    query = edit_streams.start_event_time_sums(
        streams, sink, StreamRun(drain.checkpoint, 0)
    )

    def process_and_read_sums():
        query.processAllAvailable()
        return collect_sorted_rows(
            spark.read.schema(edit_streams.SUM_SCHEMA).parquet(sink.path)
        )

    assert process_and_read_sums() == []
    feed_landing_zone.add([make_feed_line(1, 600, timestamp=165_000)])
    assert process_and_read_sums() == [(utc_datetime(100), "u", 1, 1)]
    query.stop()


def test_deduplication_handles_out_of_order_edits_failure_and_reprocessing(
    spark, tmp_path, drain, odd_dir, shuffled_edits
):
    table = edit_streams.DeduplicatedEdits(spark, f"{tmp_path}/edits")
    with dying(KeyedTable, "upsert", call=2):
        finish(table.start(shuffled_edits.stream(), drain))
    finish(table.start(shuffled_edits.stream(), drain))
    finish(
        table.start(shuffled_edits.stream(), StreamRun(f"{tmp_path}/again", drain=True))
    )
    assert_same_rows(
        table.read(), run_sql(odd_dir, load_statements()["edit_dedup_stream"])
    )


def test_user_totals_do_not_double_count_after_failure(
    spark, tmp_path, landing, drain, odd_dir
):
    source = landing("page_edits").add(*split_into_chunks(odd_rows.page_edits(), 3))

    def run_job():
        totals = UserTotals(spark, f"{tmp_path}/totals")
        totals.open_with(read_table(spark, odd_dir, "topic_messages"))
        finish(totals.start(source.stream(), drain))
        return totals.read()

    with dying(KeyedTable, "upsert", call=3):
        run_job()
    assert_same_rows(
        run_job(), run_sql(odd_dir, load_statements()["user_totals_upsert_stream"])
    )


def test_total_overflowing_bigint_fails_even_without_ansi_mode(spark, tmp_path):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    topic_df = non_ansi_spark.range(2).select(F.lit(f"(u,{2**62})").alias("message"))
    with pytest.raises(Exception, match="exceeds 64 bits"):
        UserTotals(non_ansi_spark, f"{tmp_path}/totals").open_with(topic_df)


def test_window_sums_support_custom_columns_and_timezone_aware_timestamps(spark):
    rows = [("a", 9, 1), ("a", 10, 2), ("a", 19, None)]
    sales_df = spark.createDataFrame(rows, "shop STRING, second INT, n INT")
    sales_df = sales_df.withColumn("sold", F.timestamp_seconds("second"))
    sums_df = sum_by_window_and_key(
        sales_df, key="shop", time="sold", value="n", seconds=10
    )
    assert collect_sorted_rows(sums_df) == [
        (utc_datetime(0), "a", 1, 1),
        (utc_datetime(10), "a", 2, 2),
    ]
