"""Tests for atomic writes, scratch storage, upserts and streaming query configuration."""

import shutil
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.building import make_batch
from tests.comparing import collect_sorted_rows
from windrow import scratch, storage
from windrow.operators.consumers import summarize_shard_activity
from windrow.sinks.keyed import KeyedTable
from windrow.sinks.tables import replace_days
from windrow.streaming.carried import StateTable
from windrow.streaming.run import MicroBatch, StreamRun, finish


def make_totals_table(spark, path, **options):
    schema = "name STRING, total BIGINT, note STRING"
    return KeyedTable(
        spark, str(path), schema, ["name"], {"total": F.sum("total")}, **options
    )


def make_update_df(spark, name, total, note=None):
    columns = {"name": F.lit(name), "total": F.lit(total), "note": F.lit(note)}
    return spark.range(1, numPartitions=1).withColumns(columns)


def test_publish_once_is_atomic_and_idempotent(spark, tmp_path):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        storage.publish_once(spark.range(1).select(1 / F.col("id")), f"{tmp_path}/rows")
    assert storage.list_dir(spark, str(tmp_path)) == []
    assert storage.publish_once(spark.range(2), f"{tmp_path}/rows")
    assert not storage.publish_once(spark.range(5), f"{tmp_path}/rows")
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 2


def test_materialize_writes_to_checkpoint_dir_and_cleans_up(spark):
    with scratch.materialize(spark.range(5), "numbers", top=F.max("id")) as table:
        assert table.folder.path.startswith(f"{scratch.get_checkpoint_dir(spark)}/")
        assert (table.size, table.measures, table.rows.count()) == (80, {"top": 4}, 5)
    assert not storage.exists(spark, table.folder.path)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    table = make_totals_table(spark, tmp_path, fold=2)
    expected = {}
    rng = Random(1)
    assert table.is_new() and collect_sorted_rows(table.read()) == []
    for step in range(17):
        name = rng.choice([None, "a", "b"])
        note = rng.choice([None, f"note {step}"])
        table.upsert(make_update_df(spark, name, step, note), f"step-{step}")
        table.upsert(make_update_df(spark, name, 1000), f"step-{step}")
        expected[name] = (expected.get(name, (0,))[0] + step, note)
        assert {
            row[0]: row[1:] for row in collect_sorted_rows(table.read())
        } == expected
    assert len(list(tmp_path.iterdir())) <= 6


def test_existing_dataframe_remains_readable_after_compaction(spark, tmp_path):
    table = make_totals_table(spark, tmp_path, fold=2)
    table.upsert(make_update_df(spark, "a", 1), "first")
    snapshot_df = table.read()
    table.upsert(make_update_df(spark, "a", 2), "second")
    assert collect_sorted_rows(snapshot_df, "total") == [(1,)]


def test_keep_history_skips_duplicate_label_after_compaction(spark, tmp_path):
    table = make_totals_table(spark, tmp_path, fold=2, keep_history=True)
    for label in "abcda":
        table.upsert(make_update_df(spark, "a", 1), label)
    assert collect_sorted_rows(table.read(), "total") == [(4,)]


def test_compaction_preserves_directories_from_previous_run(spark, tmp_path):
    make_totals_table(spark, tmp_path, fold=2).upsert(
        make_update_df(spark, "a", 1), "earlier"
    )
    (previous_run_dir,) = tmp_path.iterdir()
    table = make_totals_table(spark, tmp_path, fold=2)
    for label in "abc":
        table.upsert(make_update_df(spark, "a", 1), label)
    assert previous_run_dir.exists()
    assert collect_sorted_rows(table.read(), "total") == [(4,)]


def test_read_raises_on_concurrent_write_conflict(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    table.upsert(make_update_df(spark, "a", 1), "ours")
    (commit_dir,) = tmp_path.iterdir()
    shutil.copytree(commit_dir, tmp_path / commit_dir.name.replace("ours", "theirs"))
    with pytest.raises(RuntimeError, match="two writers"):
        table.read()


def test_writes_reject_incompatible_table_layout(spark, tmp_path):
    daily_df = make_update_df(spark, "a", 1).withColumn(
        "window_start", F.lit("2019-05-18")
    )
    replace_days(daily_df, f"{tmp_path}/days")
    make_totals_table(spark, tmp_path / "keyed").upsert(
        make_update_df(spark, "a", 1), "first"
    )
    with pytest.raises(ValueError, match="other than an upserted table"):
        make_totals_table(spark, tmp_path / "days").upsert(
            make_update_df(spark, "a", 1), "first"
        )
    with pytest.raises(ValueError, match="other than a table of days"):
        replace_days(daily_df, f"{tmp_path}/keyed")


def test_upsert_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        make_totals_table(spark, tmp_path).upsert(
            make_update_df(spark, "a", 1), "../elsewhere"
        )


def test_state_table_retains_only_versions_needed_for_retry(spark, tmp_path):
    state = StateTable(str(tmp_path), "id BIGINT")
    assert state.before(spark, MicroBatch("stream", 0)) is None
    for batch_id in range(4):
        state.save(spark.range(batch_id, batch_id + 1), MicroBatch("stream", batch_id))
    assert storage.list_dir(spark, str(tmp_path)) == ["2", "3"]
    assert collect_sorted_rows(state.before(spark, MicroBatch("stream", 3))) == [(2,)]


def test_cluster_query_uses_off_heap_state_without_changing_session_config(
    spark, tmp_path, landing, monkeypatch
):
    monkeypatch.setattr(storage, "runs_on_one_machine", lambda session: False)
    activity_df = summarize_shard_activity(
        landing("log_batches").add([make_batch(1)], [make_batch(2)]).stream()
    )
    table = KeyedTable(
        spark, f"{tmp_path}/table", "shard BIGINT, batches BIGINT", ["shard"]
    )
    runner = StreamRun(f"{tmp_path}/checkpoint", drain=True)
    original_conf = spark.conf.getAll
    finish(runner.upsert_changes(activity_df, table))
    assert collect_sorted_rows(table.read()) == [(0, 2)]
    assert list(Path(runner.checkpoint).rglob("*.changelog"))
    assert spark.conf.getAll == original_conf
