"""Tests for start positions, offset resets and commits, resuming, and replay."""

from datetime import UTC, datetime

import pytest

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
from windrow.functions.times import DAY
from windrow.jobs import replay
from windrow.jobs.consumption import (
    ConsumerGroupProgress,
    PositionsMovedError,
    PositionTable,
    IncrementalCounts,
    reset_positions,
)
from windrow.jobs.index import DOCUMENT_SCHEMA, IndexJob
from windrow.jobs.monitors import start_monitor
from windrow.jobs.replay import ReplayableCounts
from windrow.operators.consumers import summarize_shard_activity
from windrow.operators.hits import Target
from windrow.plans.defaults import CONSUMER_GROUP, REWIND_TIME, DEFAULT_TARGET
from windrow.plans.statements import load_statements
from windrow.sinks.destination import FileSink
from windrow.sources.files import read_table
from windrow.sources.positions import (
    FromCheckpoint,
    FromTime,
    Latest,
    Earliest,
    cursor_pushdown_filter,
    read_log_batches,
)
from windrow.sources.replay import OrderedReplay
from windrow.streaming.carried import StateTable
from windrow.streaming.run import StreamRun, finish


@pytest.fixture
def positions(spark, tmp_path, odd_dir):
    table = PositionTable(spark, f"{tmp_path}/positions")
    table.copy_from(read_table(spark, odd_dir, "consumer_checkpoints"))
    return table


def cursors(positions):
    rows = collect_sorted_rows(
        positions.read(), "consumer_group", "shard", "cursor_pos"
    )
    return {(group, shard): cursor for group, shard, cursor in rows}


def start_batch_id_capture(batches_df, runner):
    """Start a query and return it with a list that collects each micro-batch's log batch IDs."""
    captured_ids = []

    def capture_batch_ids(df, micro_batch_id):
        captured_ids.append(
            [batch_id for (batch_id,) in collect_sorted_rows(df, "batch_id")]
        )

    return runner.each_cycle(batches_df, capture_batch_ids), captured_ids


def test_start_positions_select_same_rows_in_batch_and_streaming(
    tmp_path, landing, positions
):
    rows = [make_batch(1, cursor=404, ingest=9), make_batch(2, cursor=405, ingest=10)]
    rows += [
        make_batch(3, shard=2, ingest=11),
        make_batch(4, shard=1),
        make_batch(5, shard=9),
    ]
    source = landing("log_batches").add(rows)
    for start_position, expected in [
        (Earliest(), [1, 2, 3, 4, 5]),
        (Latest(utc_datetime(10)), [3]),
        (FromTime(utc_datetime(10)), [2, 3]),
        (FromCheckpoint(positions.read(), CONSUMER_GROUP), [2, 4, 5]),
    ]:
        runner = StreamRun(f"{tmp_path}/{start_position.mode}", drain=True)
        query, captured_ids = start_batch_id_capture(
            read_log_batches(source, start_position, stream=True), runner
        )
        finish(query)
        assert captured_ids == [expected]
        assert collect_sorted_rows(
            read_log_batches(source, start_position), "batch_id"
        ) == [(i,) for i in expected]


def test_latest_position_keeps_original_start_time_on_restart(spark, tmp_path):
    before = datetime.now(UTC).replace(tzinfo=None)
    initial_position = Latest.since_first_start(spark, str(tmp_path))
    assert (
        before <= initial_position.started_at <= datetime.now(UTC).replace(tzinfo=None)
    )
    assert Latest.since_first_start(spark, str(tmp_path)) == initial_position


@pytest.mark.parametrize(
    ("all_shards", "moved"), [(False, {0: 20}), (True, {0: 20, 1: 8})]
)
def test_reset_updates_only_targeted_offsets(
    spark, landing, odd_dir, positions, all_shards, moved
):
    rows = [make_batch(1, cursor=10, ingest=99), make_batch(2, cursor=20, ingest=100)]
    rows += [
        make_batch(3, shard=1, cursor=7, ingest=5),
        make_batch(4, shard=7, cursor=1, ingest=200),
    ]
    batches_df = landing("log_batches").add(rows).table()
    shards_df = read_table(spark, odd_dir, "log_shards")
    expected = cursors(positions) | {
        (CONSUMER_GROUP, shard): pos for shard, pos in moved.items()
    }
    for _ in range(2):
        reset_positions(
            batches_df,
            shards_df,
            positions,
            CONSUMER_GROUP,
            utc_datetime(100),
            all_shards=all_shards,
        )
        assert cursors(positions) == expected


def test_resume_commits_offsets_last_without_double_counting(
    spark, tmp_path, landing, positions
):
    landing_zone = landing("log_batches")
    initial_cursors = cursors(positions)
    counts = IncrementalCounts(spark, f"{tmp_path}/counts")

    def run_job():
        return counts.run(
            landing_zone.source, DEFAULT_TARGET, positions, CONSUMER_GROUP
        )

    landing_zone.add(
        [
            make_batch(400, [make_hit(1)]),
            make_batch(410, [make_hit(2)]),
            make_batch(411, [make_hit(3)], shard=9),
        ]
    )
    with dying(PositionTable, "store", after=False):
        run_job()
    assert cursors(positions) == initial_cursors

    landing_zone.add([make_batch(420, [make_hit(4)])])
    assert run_job()
    assert collect_sorted_rows(counts.read()) == [
        (utc_datetime(0), TARGET_PATH, 1, 2, 2000)
    ]
    assert run_job()
    assert collect_sorted_rows(counts.read()) == [
        (utc_datetime(0), TARGET_PATH, 1, 3, 2000)
    ]
    assert cursors(positions) == initial_cursors | {
        (CONSUMER_GROUP, 0): 421,
        (CONSUMER_GROUP, 9): 412,
    }

    files_before = set(tmp_path.rglob("*"))
    assert not run_job()
    assert set(tmp_path.rglob("*")) == files_before


def test_replay_across_micro_batches_is_idempotent(spark, tmp_path, landing, odd_dir):
    source = landing("log_batches").add(*split_into_chunks(odd_rows.log_batches(), 3))
    counts = ReplayableCounts(spark, f"{tmp_path}/counts")
    for _ in range(2):
        counts.fill(source, DEFAULT_TARGET)
        counts.replay(source, DEFAULT_TARGET, REWIND_TIME)
    assert_same_rows(
        counts.read(), run_sql(odd_dir, load_statements()["access_log_replay_upsert"])
    )


def test_replay_does_not_read_or_rewrite_earlier_days(
    spark, tmp_path, landing, monkeypatch
):
    old_batches = [
        make_batch(batch_id, [make_hit(5)], ingest=5) for batch_id in range(50)
    ]
    new_batches = [
        make_batch(50, [make_hit(DAY)], ingest=DAY),
        make_batch(51, [make_hit(DAY)], cursor=3, ingest=DAY),
    ]
    source = landing("log_batches").add(old_batches, new_batches)
    counts = ReplayableCounts(spark, f"{tmp_path}/counts")
    counts.fill(source, DEFAULT_TARGET)
    first_day_files = set(tmp_path.glob("counts/window_date=1970-01-01/*"))
    reports = []
    monkeypatch.setattr(replay, "finish", lambda query: reports.append(finish(query)))

    counts.replay(source, DEFAULT_TARGET, utc_datetime(DAY))
    assert collect_sorted_rows(counts.read(), "count", "origin") == [
        (1, "replay"),
        (50, "first"),
    ]
    assert reports[0].input_rows == len(new_batches)
    assert set(tmp_path.glob("counts/window_date=1970-01-01/*")) == first_day_files
    with pytest.raises(ValueError, match="other arguments"):
        counts.replay(source, Target(TARGET_PATH, "sku"), utc_datetime(DAY))


def test_resume_skips_consumed_files_and_rejects_rewind_or_key_change(
    spark, tmp_path, landing, odd_dir, positions
):
    landing_zone = landing("log_batches")
    counts = IncrementalCounts(spark, f"{tmp_path}/counts")

    def run_job(target=DEFAULT_TARGET):
        return counts.run(landing_zone.source, target, positions, CONSUMER_GROUP)

    landing_zone.add(
        [make_batch(batch_id, [make_hit(1)]) for batch_id in range(500, 600)]
    )
    assert run_job().input_rows == 100
    landing_zone.add([make_batch(600, [make_hit(1)])])
    assert run_job().input_rows == 1

    shards_df = read_table(spark, odd_dir, "log_shards")
    reset_positions(
        landing_zone.source.table(),
        shards_df,
        positions,
        CONSUMER_GROUP,
        utc_datetime(0),
    )
    with pytest.raises(PositionsMovedError, match="shard 0 up to cursor 600"):
        run_job()
    with pytest.raises(ValueError, match="other arguments"):
        run_job(Target(TARGET_PATH, "sku"))
    assert collect_sorted_rows(counts.read(), "count") == [(101,)]


@pytest.mark.parametrize("shards", [5, 500])
def test_pushdown_filter_keeps_all_unread_rows_for_any_shard_count(spark, shards):
    min_cursors = {shard: shard % 7 or None for shard in range(-2, shards, 2)} | {
        2**63 - 1: 0
    }
    shard_cursors_df = spark.range(8 * shards).selectExpr(
        "id DIV 8 - 3 AS shard", "id % 8 AS cursor_pos"
    )
    unread_rows = {
        (shard, pos)
        for shard, pos in collect_sorted_rows(shard_cursors_df)
        if pos >= (min_cursors.get(shard) or 0)
    }
    filtered_rows = set(
        collect_sorted_rows(
            shard_cursors_df.filter(
                cursor_pushdown_filter(min_cursors, other_shards=True)
            )
        )
    )
    assert filtered_rows == unread_rows if shards == 5 else filtered_rows >= unread_rows


@pytest.fixture
def count_for_group(spark, tmp_path, positions):
    """Return a function that runs the index job for the consumer group and collects its counts."""

    def run_job(source, checkpoint_dir="checkpoint", index_dir="index"):
        runner = StreamRun(f"{tmp_path}/{checkpoint_dir}", drain=True)
        group_progress = ConsumerGroupProgress(
            positions, CONSUMER_GROUP, runner.checkpoint
        )
        sinks = FileSink(f"{tmp_path}/{index_dir}"), FileSink(f"{tmp_path}/reports")
        job = IndexJob(DEFAULT_TARGET, *sinks, runner, group=group_progress)
        finish(job.start(group_progress.opening().select(source.stream())))
        return collect_sorted_rows(
            sinks[0].published(spark, DOCUMENT_SCHEMA), "window_start", "count"
        )

    return run_job


@pytest.mark.parametrize(
    ("owner", "step", "after", "stored"),
    [
        (StateTable, "save", False, 411),
        (PositionTable, "store", False, 411),
        (PositionTable, "store", True, 421),
    ],
    ids=["windows unsaved", "position unsaved", "all written"],
)
def test_index_job_commits_offsets_last_in_each_micro_batch_and_never_rewinds(
    landing, positions, count_for_group, owner, step, after, stored
):
    initial_cursors = cursors(positions)
    initial_batches = [make_batch(400, [make_hit(1)]), make_batch(410, [make_hit(2)])]
    redelivered = [
        make_batch(430, [make_hit(2)], cursor=410),
        make_batch(431, [make_hit(60)], shard=9, cursor=0),
    ]
    source = landing("log_batches").add(
        initial_batches, [make_batch(420, [make_hit(3)])], redelivered
    )
    with dying(owner, step, call=2, after=after):
        count_for_group(source)
    assert cursors(positions) == initial_cursors | {(CONSUMER_GROUP, 0): stored}
    assert count_for_group(source) == [(utc_datetime(0), 3)]
    assert cursors(positions) == initial_cursors | {
        (CONSUMER_GROUP, 0): 421,
        (CONSUMER_GROUP, 9): 1,
    }


def test_offset_reset_requires_new_checkpoint_and_index(
    spark, landing, odd_dir, positions, count_for_group
):
    source = landing("log_batches").add(
        [make_batch(405, [make_hit(1)]), make_batch(410, [make_hit(60)])]
    )
    assert count_for_group(source) == [(utc_datetime(0), 1)]
    shards_df = read_table(spark, odd_dir, "log_shards")
    reset_positions(
        source.table(), shards_df, positions, CONSUMER_GROUP, utc_datetime(0)
    )
    with pytest.raises(PositionsMovedError, match="new checkpoint and a new index"):
        count_for_group(source)
    with pytest.raises(ValueError, match="index belongs to"):
        count_for_group(source, "second-checkpoint")
    assert count_for_group(source, "second-checkpoint", "second-index") == [
        (utc_datetime(0), 1)
    ]


def test_ordered_replay_emits_rows_in_order(spark, tmp_path, odd_dir):
    ordered_replay = OrderedReplay(
        read_table(spark, odd_dir, "log_batches"), "batch_id", segments=4
    )
    query, captured_ids = start_batch_id_capture(
        ordered_replay.source.stream(), StreamRun(str(tmp_path), 0)
    )
    ordered_replay.play(query)
    query.stop()
    assert len(captured_ids) == 4
    assert sum(captured_ids, []) == [row["batch_id"] for row in odd_rows.log_batches()]


def test_running_job_discovers_new_shard(tmp_path, landing):
    landing_zone = landing("log_batches")
    activity_df = summarize_shard_activity(landing_zone.add([make_batch(1)]).stream())
    runner = StreamRun(f"{tmp_path}/checkpoint", interval_seconds=0)
    query, activity_table = start_monitor(
        activity_df, ["shard"], f"{tmp_path}/seen", runner
    )
    query.processAllAvailable()
    assert collect_sorted_rows(activity_table.read(), "shard", "batches") == [(0, 1)]

    landing_zone.add([make_batch(2), make_batch(3, shard=41)])
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(activity_table.read(), "shard", "batches") == [
        (0, 2),
        (41, 1),
    ]
