"""Tests for physical plan properties that matter at scale: scans, shuffles, sorts and pruning."""

import re
from datetime import datetime

import pytest

from windrow import schemas
from windrow.jobs import backfill
from windrow.operators.counts import compute_partial_counts
from windrow.operators.lateness import late_hits
from windrow.operators.watermarks import timely_hits, find_window_closings
from windrow.plans.catalog import discover_queries
from windrow.plans.defaults import REWIND_TIME, DEFAULT_TARGET, read_hits
from windrow.sources.files import FileSource, get_table_source
from windrow.sources.positions import FromTime, read_log_batches

SHUFFLE_PATTERN = r"[+:]- Exchange hashpartitioning"
NESTED_LOG_SCAN_PATTERN = r"FileScan parquet \[[^\]]*log_groups"


@pytest.fixture
def executed_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]

    return get_final_plan


def test_partial_counts_scan_parse_and_shuffle_once(spark, sample_dir, executed_plan):
    plan = executed_plan(compute_partial_counts(read_hits(spark, sample_dir)))
    for pattern in (
        NESTED_LOG_SCAN_PATTERN,
        "regexp_extract_all",
        "partial_count",
        SHUFFLE_PATTERN,
    ):
        assert len(re.findall(pattern, plan)) == 1, pattern
    assert "Sort" not in plan
    assert "source_host" not in plan


def test_window_closings_scan_hits_once_without_sort_aggregate(
    spark, sample_dir, executed_plan
):
    plan = executed_plan(find_window_closings(read_hits(spark, sample_dir), 60))
    assert len(re.findall(NESTED_LOG_SCAN_PATTERN, plan)) == 1
    assert "SortAggregate" not in plan


def test_late_hit_filter_does_not_shuffle_hits(spark, sample_dir, executed_plan):
    with timely_hits(read_hits(spark, sample_dir), 60) as on_time_df:
        hits_plan = executed_plan(on_time_df).partition("BroadcastExchange")[0]
    assert re.search(NESTED_LOG_SCAN_PATTERN, hits_plan)
    assert not re.search(SHUFFLE_PATTERN, hits_plan)


@pytest.mark.parametrize(
    "name",
    [
        "approx_heavy_keys",
        "case_merged_counts",
        "consumer_lag_report",
        "filter_funnel",
        "hit_rollups",
        "log_field_profile",
        "start_position_volumes",
        "top_keys_hourly",
        "traffic_gap_report",
        "traffic_spike_alerts",
        "uri_parameter_profile",
    ],
)
def test_reports_scan_logs_once_without_python_udfs(
    spark, sample_dir, executed_plan, name
):
    plan = executed_plan(discover_queries()[name](spark, sample_dir))
    assert len(re.findall(NESTED_LOG_SCAN_PATTERN, plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "group"),
    [
        ("top_keys_hourly", "hour_s"),
        ("top_editors_hourly", "hour_start"),
        ("page_churn_hourly", "edit_id"),
    ],
)
def test_window_group_limit_applies_before_shuffle(
    spark, sample_dir, executed_plan, name, group
):
    plan = executed_plan(discover_queries()[name](spark, sample_dir))
    assert re.search(rf"WindowGroupLimit \[{group}.* Partial", plan)


def test_page_churn_drops_edit_time_before_shuffle_and_partitions_by_editor(
    spark, sample_dir, capsys
):
    discover_queries()["page_churn_hourly"](spark, sample_dir).explain("formatted")
    exchange_pattern = r"Exchange\nInput (.*)\nArguments: hashpartitioning(.*)"
    (dedup_input_columns, _), (_, partition_keys), _ = re.findall(
        exchange_pattern, capsys.readouterr().out
    )
    assert "edit_id" in dedup_input_columns and "edit_time" not in dedup_input_columns
    assert "user_name" in partition_keys


def test_start_time_filter_is_pushed_down_to_parquet_scan(spark, sample_dir, capsys):
    source = get_table_source(spark, sample_dir, "log_batches")
    read_log_batches(source, FromTime(REWIND_TIME)).explain()
    assert "GreaterThanOrEqual(ingest_time" in capsys.readouterr().out


def test_start_time_filter_prunes_ingest_date_partitions(
    spark, tmp_path, sample_dir, capsys
):
    batches_df = get_table_source(spark, sample_dir, "log_batches").table().limit(1)
    batches_df.write.parquet(f"{tmp_path}/route=accepted/ingest_date=2019-05-17")
    source = FileSource(spark, str(tmp_path), schemas.LOG_BATCHES)
    read_log_batches(source, FromTime(REWIND_TIME)).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*ingest_date#\d+ >= 2019-05-18", capsys.readouterr().out
    )


def test_single_day_backfill_scans_only_arrival_range(
    spark, tmp_path, sample_dir, capsys, monkeypatch
):
    monkeypatch.setattr(
        backfill, "replace_days", lambda df, path: df.explain("formatted")
    )
    backfill_args = {
        "days": (REWIND_TIME.date(),) * 2,
        "arrived": (REWIND_TIME, datetime(2019, 5, 20)),
    }
    log_source, edit_source = (
        get_table_source(spark, sample_dir, name)
        for name in ("log_batches", "page_edits")
    )
    backfill.backfill_hit_counts(
        log_source, DEFAULT_TARGET, f"{tmp_path}/hits", **backfill_args
    )
    backfill.backfill_edit_sums(edit_source, f"{tmp_path}/edits", **backfill_args)
    plans = capsys.readouterr().out
    for column in ("batch_id", "edit_id"):
        assert (
            f"GreaterThanOrEqual({column}" in plans
            and f"LessThanOrEqual({column}" in plans
        )
    with pytest.raises(ValueError, match="days that are named"):
        backfill.backfill_edit_sums(
            edit_source, f"{tmp_path}/edits", arrived=backfill_args["arrived"]
        )


def test_find_late_hits_does_not_sort_or_shuffle_on_time_hits(
    spark, sample_dir, executed_plan
):
    plan_lines = executed_plan(late_hits(read_hits(spark, sample_dir))).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if re.search("FileScan.*path#", line)
    )
    late_filter_index = max(
        i
        for i, line in enumerate(plan_lines[:scan_index])
        if re.search("> closed_at#", line)
    )
    assert not re.search(
        "Sort|Exchange", "".join(plan_lines[late_filter_index:scan_index])
    )
    assert not any(re.search(r"(Sort|Window) .*log_pos", line) for line in plan_lines)
