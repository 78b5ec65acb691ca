"""Tests for throttled catch-up and fetch jobs: per-cycle limits, pauses and stopping mid-file."""

import time
from dataclasses import replace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests import odd_rows
from tests.building import make_batch, split_into_chunks, make_hit
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.failing import dying
from windrow import storage
from windrow.jobs.catch_up import CatchUp
from windrow.jobs.fetching import FetchJob
from windrow.operators import joins
from windrow.plans.statements import load_statements
from windrow.sources.files import get_table_source
from windrow.streaming.pace import Pace

TASK_VOLUME = "windrow.operators.fetches.TASK_VOLUME"


def get_metric_per_cycle(job, column):
    return [value for _, value in collect_sorted_rows(job.intake(), "cycle", column)]


def test_catch_up_ramps_up_pauses_stops_and_resumes(tmp_path, landing, odd_dir):
    source = landing("log_batches").add(*split_into_chunks(odd_rows.log_batches(), 3))
    byte_limited_source = replace(source, files_per_cycle=None, bytes_per_cycle=1)
    job = CatchUp(
        byte_limited_source, f"{tmp_path}/figures", Pace(f"{tmp_path}/checkpoint")
    )
    job.run(max_cycles=1)
    assert get_metric_per_cycle(job, "batches") == [1]

    start_time = time.monotonic()
    job.run()
    assert time.monotonic() - start_time >= 2
    assert get_metric_per_cycle(job, "batches") == [1, 32, 7, 40, 40]
    assert_same_rows(
        job.throughput(),
        run_sql(odd_dir, load_statements()["throttled_catch_up_stream"]),
    )


def test_each_run_respects_max_cycles_within_single_file(spark, tmp_path, odd_dir):
    source = get_table_source(spark, odd_dir, "log_batches")
    scheduler = Pace(f"{tmp_path}/checkpoint", 0)
    job = CatchUp(source, f"{tmp_path}/figures", scheduler, batches_per_cycle=25)
    for max_cycles, total_cycles in [(1, 1), (3, 4), (5, 6)]:
        job.run(max_cycles=max_cycles)
        assert (
            get_metric_per_cycle(job, "batches")
            == [1, 25, 25, 25, 25, 19][:total_cycles]
        )


def test_fetches_contain_each_group_once_in_order_across_files_and_restarts(
    tmp_path, landing, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 0)
    batches = [
        *odd_rows.log_batches(),
        make_batch(10**7, *([make_hit(n)] for n in range(1, 20)), shard=1),
    ]
    source = replace(
        landing("log_batches").add(batches[1::2], batches[0::2]), files_per_cycle=None
    )
    job = FetchJob(
        source, f"{tmp_path}/fetches", Pace(f"{tmp_path}/checkpoint", 0), 7, 10
    )
    job.run(max_cycles=1)
    assert get_metric_per_cycle(job, "fetches") == [10]
    with dying(storage, "rename"):
        job.run()
    job.run()

    expected = []
    for shard in {batch["shard"] for batch in batches}:
        shard_groups = [
            (batch["batch_id"], group_pos, group)
            for batch in batches
            for group_pos, group in enumerate(batch["log_groups"] or [])
            if batch["shard"] == shard
        ]
        for fetch_no, start in enumerate(range(0, len(shard_groups), 7), 1):
            groups = [group for _, _, group in shard_groups[start : start + 7]]
            expected.append((*shard_groups[start][:2], shard, fetch_no, groups))
    columns = ["first_batch_id", "first_group_pos", "shard", "fetch_no", "log_groups"]
    fetches = (
        job.fetches()
        .orderBy("cycle", "batch_id")
        .select("batch_id", *columns)
        .collect()
    )
    actual = [tuple(fetch.asDict(recursive=True).values()) for fetch in fetches]
    assert actual == [
        (batch_id, *fetch) for batch_id, fetch in enumerate(sorted(expected))
    ]
    assert set(get_metric_per_cycle(job, "fetches")[:-1]) == {10}


def test_fetch_numbering_continues_across_runs(tmp_path, landing):
    landing_zone = landing("log_batches")
    source = replace(landing_zone.source, files_per_cycle=None)
    job = FetchJob(source, f"{tmp_path}/fetches", Pace(f"{tmp_path}/checkpoint", 0), 2)
    for batches in (
        [make_batch(1, [], [], [make_hit(9)])],
        [make_batch(2, [make_hit(8)], shard=4), make_batch(3, [make_hit(7)])],
    ):
        landing_zone.add(batches)
        job.run()
    actual = collect_sorted_rows(
        job.fetches(), "batch_id", "shard", "fetch_no", "logs", "batch_min_ms"
    )
    assert actual == [
        (0, 0, 1, 0, None),
        (1, 0, 2, 1, 9000),
        (2, 4, 1, 1, 8000),
        (3, 0, 3, 1, 7000),
    ]


def test_logs_are_shuffled_once_between_fetch_planning_and_write(
    spark, tmp_path, odd_dir, capsys
):
    source = get_table_source(spark, odd_dir, "log_batches")
    scheduler = Pace(f"{tmp_path}/checkpoint", 0)
    with patch.object(
        storage, "publish_once", wraps=storage.publish_once
    ) as publish_spy:
        FetchJob(source, f"{tmp_path}/fetches", scheduler).run()
    written_df = publish_spy.call_args.args[0]
    assert "log_groups" in written_df.columns
    written_df.explain()
    plan_above_scan, scan, _ = capsys.readouterr().out.partition("Scan ExistingRDD")
    assert scan and plan_above_scan.count("- Exchange ") == 1


def test_large_shard_is_split_into_balanced_fetch_ranges(
    tmp_path, landing, monkeypatch
):
    monkeypatch.setattr(TASK_VOLUME, 25)
    batches = [make_batch(n, [make_hit(n)] * 3) for n in range(24)]
    source = replace(
        landing("log_batches").add(batches[1::2], batches[0::2]), files_per_cycle=None
    )
    FetchJob(
        source, f"{tmp_path}/fetches", Pace(f"{tmp_path}/checkpoint", 0), 2, 7
    ).run()
    files = tmp_path.glob("fetches/cycle=*/*.parquet")
    ids_per_file = sorted(
        sorted(pq.read_table(file)["batch_id"].to_pylist()) for file in files
    )
    assert ids_per_file == [[0, 1, 2], [3, 4, 5], [6], [7, 8], [9, 10, 11]]


@pytest.mark.parametrize("task_volume", [2, 1000])
def test_edge_case_batches_yield_same_fetches_regardless_of_task_count(
    tmp_path, landing, monkeypatch, task_volume
):
    monkeypatch.setattr(TASK_VOLUME, task_volume)
    duplicates = [make_batch(5, [make_hit(5)], shard=1)] * 2
    batches = [
        make_batch(1, [make_hit(1)], shard=None),
        make_batch(2, None, [], [make_hit(2), make_hit(1)]),
        make_batch(3),
        make_batch(4) | {"log_groups": None},
        *duplicates,
        make_batch(6, [make_hit(None)]),
        make_batch(None, [make_hit(7)], shard=2),
    ]
    source = replace(landing("log_batches").add(batches), files_per_cycle=None)
    job = FetchJob(source, f"{tmp_path}/fetches", Pace(f"{tmp_path}/checkpoint", 0), 2)
    job.run()
    columns = [
        "shard",
        "fetch_no",
        "first_batch_id",
        "first_group_pos",
        "n_groups",
        "logs",
    ]
    assert collect_sorted_rows(job.fetches(), *columns, "batch_min_ms") == [
        (0, 1, 2, 0, 2, 0, None),
        (0, 2, 2, 2, 2, 3, 2000),
        (1, 1, 5, 0, 4, 4, 5000),
    ]
