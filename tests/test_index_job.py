"""Tests for the streaming access-log job: watermarks, micro-batch splits and failure recovery."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand, odd_rows
from tests.building import (
    TARGET_PATH,
    utc_datetime,
    make_batch,
    split_into_chunks,
    make_hit,
    make_log,
    make_non_target_log,
)
from tests.comparing import collect_sorted_rows
from tests.failing import dying
from windrow.functions.times import DAY
from windrow.jobs import index
from windrow.jobs.closed_windows import start_cycle_watermark_documents
from windrow.jobs.index import DOCUMENT_SCHEMA, IndexJob
from windrow.operators.hits import Target
from windrow.sinks.destination import FileSink, index_connector
from windrow.streaming.carried import StateMetadata, StateTable
from windrow.streaming.run import finish

TRACE = [
    make_batch(0, [make_hit(10), make_hit(20)], []),
    # A non-target log can set the batch minimum. Here it closes the first one-minute window.
    make_batch(
        1,
        [make_hit(66), make_hit(70)],
        [make_non_target_log(65), make_non_target_log(80)],
    ),
    # The hit at 50 is late.
    make_batch(2, [make_hit(50), make_hit(130)], [make_hit(61)]),
    # A batch without hits does not advance the watermark, so the hit at 62 is still on time.
    make_batch(3, [make_non_target_log(500)]),
    make_batch(4, [make_hit(62)]),
    make_batch(5, [make_hit(200)]),
    make_batch(6, [make_hit(300)]),
]
TRACE_DOCUMENTS = [
    (utc_datetime(0), TARGET_PATH, 1, 2, 10_000),
    (utc_datetime(60), TARGET_PATH, 1, 4, 65_000),
    (utc_datetime(120), TARGET_PATH, 1, 1, 50_000),
    (utc_datetime(180), TARGET_PATH, 1, 1, 200_000),
]


@pytest.fixture
def run_job(tmp_path, drain):
    def run(source, **overrides):
        sinks = {
            "index": FileSink(f"{tmp_path}/index"),
            "reports": FileSink(f"{tmp_path}/reports"),
        }
        finish(
            IndexJob(Target(TARGET_PATH), run=drain, **sinks | overrides).start(
                source.stream()
            )
        )

    return run


@pytest.fixture
def published(spark, tmp_path):
    def read_documents():
        documents_df = spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{tmp_path}/index")
        return collect_sorted_rows(
            documents_df, "window_start", "path", "key", "count", "timestamp"
        )

    return read_documents


@pytest.mark.parametrize("cycles", [1, len(TRACE)])
def test_windows_close_on_batch_minimum(landing, run_job, published, cycles):
    run_job(landing("log_batches").add(*split_into_chunks(TRACE, cycles)))
    assert published() == TRACE_DOCUMENTS == by_hand.expected_documents(TRACE)


def test_cycle_watermark_job_matches_with_one_batch_per_cycle(
    landing, published, tmp_path, drain
):
    batches_df = (
        landing("log_batches").add(*split_into_chunks(TRACE, len(TRACE))).stream()
    )
    sink = FileSink(f"{tmp_path}/index")
    finish(
        start_cycle_watermark_documents(batches_df, Target(TARGET_PATH), sink, drain)
    )
    assert published() == TRACE_DOCUMENTS


@pytest.mark.parametrize("batch_id", [-(2**63), 0, 2**63 - 1])
def test_watermark_advances_between_hits_within_batch(
    landing, run_job, published, batch_id
):
    logs = [make_non_target_log(60), make_hit(10), make_hit(60), make_hit(11)]
    run_job(
        landing("log_batches").add(
            [make_batch(batch_id, logs, [make_non_target_log(70), make_hit(12)])]
        )
    )
    assert published() == [(utc_datetime(0), TARGET_PATH, 1, 1, 60_000)]


def test_missing_batch_minimum_yields_max_timestamp(landing, run_job, published):
    run_job(
        landing("log_batches").add(
            [
                make_batch(0, [make_hit(None)], ingest=30.9),
                make_batch(1, [make_hit(60)]),
            ]
        )
    )
    assert published() == [(utc_datetime(0), TARGET_PATH, 1, 1, 2**63 - 1)]


def test_restarts_and_empty_cycles_do_not_affect_output(landing, run_job, published):
    batches = odd_rows.log_batches(seed=7)
    landing_zone = landing("log_batches")
    first, second, third = split_into_chunks(batches, 3)
    run_job(landing_zone.add([], first), window_seconds=45)
    run_job(landing_zone.add(second, [], third), window_seconds=45)
    run_job(landing_zone.source, window_seconds=45)
    assert published() == by_hand.expected_documents(batches, seconds=45)


@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [
        (StateTable, "save", False),
        (StateTable, "save", True),
        (StateMetadata, "save", True),
        (index, "to_documents", False),
    ],
    ids=[
        "windows unsaved",
        "watermark unsaved",
        "all written",
        "documents unpublished",
    ],
)
def test_output_is_exactly_once_after_failure_between_writes(
    spark, tmp_path, landing, run_job, published, owner, step, after
):
    source = landing("log_batches").add(*split_into_chunks(TRACE, 2))
    with dying(owner, step, call=2, after=after):
        run_job(source)
    run_job(source)
    assert published() == TRACE_DOCUMENTS
    assert spark.read.parquet(f"{tmp_path}/reports").count() == len(TRACE)


def test_rejects_checkpoint_reuse_with_different_arguments(landing, run_job):
    source = landing("log_batches").add(TRACE[:1])
    run_job(source)
    with pytest.raises(ValueError, match="other arguments"):
        run_job(source, window_seconds=30)


def test_reports_invalid_log_count_for_every_batch(spark, tmp_path, landing, run_job):
    invalid_logs = [
        make_log(None, 5),
        make_log(f"{TARGET_PATH}?id=x", 6),
        make_hit("soon"),
    ]
    run_job(
        landing("log_batches").add(
            [
                make_batch(0, [make_hit(9), make_non_target_log(1)], invalid_logs),
                make_batch(1),
                make_batch(2, []),
            ]
        )
    )
    reports_df = spark.read.parquet(f"{tmp_path}/reports")
    metrics = collect_sorted_rows(
        reports_df, "batch_id", "raw_log_count", "batch_min_ms", "bad_logs"
    )
    assert metrics == [(0, 5, 5000, 3), (1, 0, None, 0), (2, 0, None, 0)]


def test_strict_mode_fails_with_batch_id_and_publishes_nothing(
    tmp_path, landing, run_job
):
    source = landing("log_batches").add(
        [
            *TRACE,
            make_batch(8, [make_non_target_log("-")]),
            make_batch(9, [make_log(None)]),
        ]
    )
    with pytest.raises(StreamingQueryException, match="batch 8 holds a log"):
        run_job(source, strict=True)
    assert not (tmp_path / "index").exists()


def test_connector_receives_string_fields_and_deterministic_id(
    tmp_path, landing, run_job
):
    connector = index_connector("json", {"path": f"{tmp_path}/sent"})
    run_job(landing("log_batches").add(TRACE[:2]), index=connector, strict=True)
    lines = "".join(
        file.read_text() for file in (tmp_path / "sent").glob("*.json")
    ).splitlines()
    assert list(map(json.loads, lines)) == [
        {
            "path": TARGET_PATH,
            "count": "2",
            "key": "1",
            "timestamp": "10000",
            "doc_id": f"0:1:{TARGET_PATH}",
        }
    ]


@pytest.mark.parametrize("cycles", [1, 3])
def test_reports_late_hits_per_batch(spark, tmp_path, landing, run_job, cycles):
    run_job(landing("log_batches").add(*split_into_chunks(TRACE[:3], cycles)))
    metrics = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reports"), "batch_id", "hits", "late_hits"
    )
    assert metrics == [(0, 2, 0), (1, 2, 0), (2, 3, 1)]


def test_out_of_order_batch_fails_job_unless_allowed(spark, tmp_path, landing, run_job):
    source = landing("log_batches").add(TRACE[0::2], TRACE[1::2])
    with pytest.raises(StreamingQueryException, match="batch 1 landed after batch 6"):
        run_job(source)
    run_job(source, allow_disorder=True)
    late_reports_df = spark.read.parquet(f"{tmp_path}/reports").filter("late_hits > 0")
    assert collect_sorted_rows(late_reports_df, "batch_id", "late_hits") == [
        (1, 2),
        (5, 1),
    ]


def test_writes_to_day_partition_only_when_cycle_closes_window(
    tmp_path, landing, run_job
):
    event_times = [DAY - 50, DAY - 40, DAY + 5, DAY + 6, DAY + 70]
    run_job(
        landing("log_batches").add(
            *(
                [make_batch(event_time, [make_hit(event_time)])]
                for event_time in event_times
            )
        )
    )
    output_dirs = sorted(tmp_path.glob("index/*/*"))
    actual = [
        (output_dir.parent.name, int(output_dir.name[6:16]))
        for output_dir in output_dirs
    ]
    assert actual == [
        ("day=1970-01-01", 0),
        ("day=1970-01-01", 2),
        ("day=1970-01-02", 4),
    ]


@pytest.mark.parametrize("cycles", [1, 3])
def test_watermark_waits_for_lagging_and_new_shards_but_ignores_idle_shards(
    spark, tmp_path, landing, run_job, published, cycles
):
    batches = [
        make_batch(0, [make_hit(10)], shard=0, ingest=10),
        make_batch(1, [make_hit(200)], shard=1, ingest=200),
        # Shard 0 lags, so the first window stays open. This batch keeps the shard active until 800.
        make_batch(2, [make_hit(20)], shard=0, ingest=20),
        make_batch(3, [make_hit(300)], shard=1, ingest=800),
        # Shard 0 is now idle, but new shard 2 has no watermark yet, so no window can close.
        make_batch(4, [make_non_target_log(800)], shard=2, ingest=800.000001),
        make_batch(5, [make_hit(400), make_hit(30)], shard=1, ingest=801),
        make_batch(6, [make_hit(250)], shard=2, ingest=802),
        # Shard 0 resumes after the first window has closed, then holds back the watermark again.
        make_batch(7, [make_hit(40), make_hit(260)], shard=0, ingest=803),
        make_batch(8, [make_hit(500)], shard=2, ingest=804),
    ]
    landing_zone = landing("log_batches")
    for chunk in split_into_chunks(batches, cycles):
        run_job(landing_zone.add(chunk), idle_seconds=600)
    expected = [
        (utc_datetime(0), TARGET_PATH, 1, 3, 10_000),
        (utc_datetime(180), TARGET_PATH, 1, 1, 200_000),
    ]
    assert (
        published()
        == expected
        == by_hand.expected_slowest_shard_documents(batches, 600)
    )
    late_reports_df = spark.read.parquet(f"{tmp_path}/reports").filter("late_hits > 0")
    assert collect_sorted_rows(late_reports_df, "batch_id", "late_hits") == [(7, 1)]


def test_shard_state_persists_across_failure_and_empty_cycle(
    landing, run_job, published
):
    batches = odd_rows.log_batches(seed=3)
    first, second = split_into_chunks(batches, 2)
    source = landing("log_batches").add(first, [], second)
    with dying(StateMetadata, "save", call=3, after=False):
        run_job(source, idle_seconds=60)
    run_job(source, idle_seconds=60)
    assert published() == by_hand.expected_slowest_shard_documents(batches, 60)
