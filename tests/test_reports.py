"""Tests for operational reports against manually calculated results."""

from tests.building import (
    TARGET_PATH,
    utc_datetime,
    make_batch,
    make_edit,
    make_hit,
    make_non_target_log,
    write_tables,
)
from tests.comparing import collect_sorted_rows
from windrow.plans.consumers.queries import (
    consumer_group_commit_stream,
    redelivery_audit,
)
from windrow.plans.counts.queries import access_log_backfill, access_log_index_job
from windrow.plans.edits.queries import page_churn_hourly
from windrow.plans.lateness.queries import (
    index_repair_documents,
    late_hit_report,
    window_close_latency,
)


def test_reports_window_closing_batches_and_latency(spark, tmp_path):
    batches = [
        make_batch(1, [make_hit(70)], ingest=75),
        make_batch(2, [make_hit(119)], ingest=120),
        make_batch(3, [make_non_target_log(400)], ingest=400),
        # This server's clock is ahead, so it closes three windows before the last has ended.
        make_batch(4, [make_hit(250)], shard=2, ingest=200),
        make_batch(5, [make_hit(130)], ingest=500),
    ]
    actual = collect_sorted_rows(
        window_close_latency(spark, write_tables(tmp_path, log_batches=batches))
    )
    assert actual == [
        (1, 0, utc_datetime(60), None, 15),
        (4, 2, utc_datetime(240), 3, -40),
    ]


def test_counts_redeliveries_per_shard(spark, tmp_path):
    duplicate_batches = [
        make_batch(batch_id, [make_hit(1), make_hit(2)], cursor=10)
        for batch_id in (1, 2, 3)
    ]
    conflicting_batches = [
        make_batch(4, [make_hit(1)], cursor=20),
        make_batch(5, [make_hit(2)], [make_non_target_log(3)], cursor=20),
    ]
    input_dir = write_tables(
        tmp_path,
        log_batches=[
            *duplicate_batches,
            *conflicting_batches,
            make_batch(6, shard=1, cursor=10),
        ],
    )
    expected = [(0, 5, 3, 9, 6, 3, 1), (1, 1, 0, 0, 0, 1, 0)]
    assert collect_sorted_rows(redelivery_audit(spark, input_dir)) == expected


def test_reports_late_hits_repair_documents_and_hit_totals(spark, tmp_path):
    batches = [
        make_batch(1, [make_hit(10)]),
        make_batch(2, [make_hit(70)]),
        # The previous batch's watermark applies to the hit at 20, this batch's to the hit at 30.
        make_batch(
            3,
            [
                make_non_target_log(130),
                make_hit(20),
                make_hit(130),
                make_hit(30, key=2),
            ],
        ),
    ]
    input_dir = write_tables(tmp_path, log_batches=batches)
    late_hits = collect_sorted_rows(
        late_hit_report(spark, input_dir), "event_time", "watermark", "seconds_late"
    )
    assert late_hits == [
        (utc_datetime(20), utc_datetime(70), 10),
        (utc_datetime(30), utc_datetime(130), 70),
    ]
    repairs = collect_sorted_rows(
        index_repair_documents(spark, input_dir), "doc_id", "published_count", "count"
    )
    assert repairs == [(f"0:1:{TARGET_PATH}", 1, 2), (f"0:2:{TARGET_PATH}", 0, 1)]
    commit_metrics = collect_sorted_rows(consumer_group_commit_stream(spark, input_dir))
    assert commit_metrics == [("log-analysis", 0, None, 4, 3, 2, 2, 1)]


def test_repaired_index_matches_backfill_for_closed_windows(spark, odd_dir):
    def collect_by_key(query):
        rows = collect_sorted_rows(
            query(spark, odd_dir), "window_start", "path", "key", "count", "timestamp"
        )
        return {row[:3]: row[3:] for row in rows}

    published = collect_by_key(access_log_index_job)
    repairs = collect_by_key(index_repair_documents)
    (closed_until,) = max(
        collect_sorted_rows(window_close_latency(spark, odd_dir), "closed_until")
    )
    backfill = collect_by_key(access_log_backfill)
    expected = {key: row for key, row in backfill.items() if key[0] < closed_until}
    assert published != expected == published | repairs


def test_page_churn_uses_first_received_edit_and_keeps_null_titles(spark, tmp_path):
    duplicates = [
        make_edit(1, 3700, "a", 5, title="P", edit_time=utc_datetime(3599))
    ] * 2
    edits = [
        make_edit(1, 3700.5, "b", 9, title="Q", edit_time=utc_datetime(3600)),
        *duplicates,
        make_edit(2, 10, "a", -(2**31), title="P"),
        make_edit(3, 20, "A", None, title="P"),
        make_edit(4, 3600, None, -2),
        make_edit(5, 30, "", 1, title="", edit_time=utc_datetime(-0.5)),
    ]
    assert collect_sorted_rows(
        page_churn_hourly(spark, write_tables(tmp_path, page_edits=edits))
    ) == [
        (utc_datetime(-3600), "", 1, 1, 1, 0, 1),
        (utc_datetime(0), "P", 3, 2, 5, 2**31, 5 - 2**31),
        (utc_datetime(3600), None, 1, 0, 0, 2, -2),
    ]
