"""Tests for the output, overwrites and input validation of backfills, submitted jobs and merged totals."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.building import (
    TARGET_PATH,
    utc_datetime,
    make_batch,
    make_edit,
    make_hit,
    make_log,
    make_non_target_log,
    write_rows,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from windrow import schemas
from windrow.functions.times import DAY
from windrow.jobs import backfill
from windrow.jobs.totals import KeyTotals
from windrow.operators.hits import Target
from windrow.operators.quality import FatalBatchError
from windrow.plans.defaults import DEFAULT_TARGET, read_hits
from windrow.plans.statements import load_statements
from windrow.sources.files import FileSource, read_table

# Synthetic path, long and random enough to resist compression so that few rows produce large output.
LONG_PATH = "/" + Random(0).randbytes(20_000).hex()


@pytest.fixture
def stored(spark, tmp_path_factory):
    def make_source(table, *rows):
        path = tmp_path_factory.mktemp("input") / "rows.parquet"
        write_rows(path, table, rows)
        return FileSource(spark, str(path), schemas.SCHEMAS_BY_TABLE[table])

    return make_source


@pytest.fixture
def bulky_logs(stored):
    """Create a log source with 1,000 keys on ``LONG_PATH`` (40 MB of counts) and one on ``TARGET_PATH``."""
    batches = [
        make_batch(key, [make_log(f"{LONG_PATH}?id={key}", 5)]) for key in range(1000)
    ]
    return stored("log_batches", *batches, make_batch(1000, [make_hit(5)]))


def test_rerun_overwrites_only_affected_date_partitions(tmp_path, stored):
    both_days = stored(
        "log_batches",
        make_batch(1, [make_hit(5), make_hit(DAY + 5), make_hit(DAY + 5, key=2)]),
    )
    second_day = stored(
        "log_batches", make_batch(2, [make_hit(DAY + 6), make_hit(DAY + 7)])
    )
    backfill.backfill_hit_counts(both_days, DEFAULT_TARGET, str(tmp_path))
    result_df = backfill.backfill_hit_counts(second_day, DEFAULT_TARGET, str(tmp_path))
    assert collect_sorted_rows(result_df, "window_start", "key", "count") == [
        (utc_datetime(0), 1, 1),
        (utc_datetime(DAY), 1, 2),
    ]
    partitions = sorted(path.name for path in tmp_path.glob("window_date=*"))
    assert partitions == ["window_date=1970-01-01", "window_date=1970-01-02"]


def test_late_event_does_not_overwrite_partition_outside_date_range(tmp_path, stored):
    backfill.backfill_edit_sums(
        stored("page_edits", make_edit(1, 10, diff=7)), str(tmp_path)
    )
    new_edits = stored(
        "page_edits",
        make_edit(2, DAY, edit_time=utc_datetime(DAY - 1)),
        make_edit(3, DAY + 1, diff=9),
    )
    result_df = backfill.backfill_edit_sums(
        new_edits, str(tmp_path), days=(date(1970, 1, 2),) * 2
    )
    assert collect_sorted_rows(result_df, "window_start", "sum_diff") == [
        (utc_datetime(10), 7),
        (utc_datetime(DAY), 9),
    ]


def test_backfill_filters_by_ingest_time_and_writes_one_file_per_partition(
    tmp_path, stored
):
    ingest_times = [9, 10, 20, 19, 5]
    rows = [
        make_batch(n, [make_hit(1, key=n)], ingest=time)
        for n, time in enumerate(ingest_times)
    ]
    filters = {
        "days": (date(1970, 1, 1),) * 2,
        "arrived": (utc_datetime(10), utc_datetime(20)),
    }
    logs = stored("log_batches", *rows)
    result_df = backfill.backfill_hit_counts(
        logs, DEFAULT_TARGET, str(tmp_path), **filters
    )
    assert collect_sorted_rows(result_df, "key") == [(1,), (3,)]
    assert len(list(tmp_path.glob("window_date=*/*.parquet"))) == 1


def test_path_query_parameter_and_window_are_configurable(tmp_path, stored):
    requests = [make_log("/Shop?sku=4", 11), make_log("/Shop?sku=04", 19), make_hit(11)]
    logs = stored("log_batches", make_batch(1, requests))
    target = Target("/SHOP", "sku")
    result_df = backfill.backfill_hit_counts(
        logs, target, str(tmp_path), window_seconds=10
    )
    assert collect_sorted_rows(result_df) == [
        (utc_datetime(10), utc_datetime(20), "/Shop", 4, 2, 11_000)
    ]


def test_backfill_rejects_schema_mismatch(spark, tmp_path, stored):
    batches_df = stored("log_batches", make_batch(1, [make_hit(5)])).table()
    batches_df.withColumn("shard", F.lit("0")).drop("log_groups").write.parquet(
        f"{tmp_path}/logs"
    )
    logs = FileSource(spark, f"{tmp_path}/logs", schemas.LOG_BATCHES)
    with pytest.raises(
        schemas.SchemaMismatchError, match="shard .* string; log_groups .* missing"
    ):
        backfill.backfill_hit_counts(logs, DEFAULT_TARGET, f"{tmp_path}/table")


@pytest.mark.parametrize(
    "logs",
    [
        [make_log(None, 5)],
        [make_log(f"{TARGET_PATH}?id=", 5)],
        [make_non_target_log(5), make_hit("-")],
        [make_non_target_log("-")],
    ],
)
def test_strict_backfill_fails_before_writing(tmp_path, stored, logs):
    non_fatal_batch = make_batch(
        1, [make_hit(None), make_non_target_log("-"), make_log(TARGET_PATH, "-")]
    )
    source = stored("log_batches", non_fatal_batch, make_batch(2, logs))
    with pytest.raises(FatalBatchError, match="batch 2"):
        backfill.backfill_hit_counts(
            source, DEFAULT_TARGET, f"{tmp_path}/table", strict=True
        )
    assert not (tmp_path / "table").exists()


@pytest.mark.parametrize("n_jobs", [3, 30])
def test_counts_are_partitioned_by_job_and_invalid_jobs_are_rejected(
    spark, tmp_path, stored, n_jobs
):
    uri = "/p?" + "&".join(f"k{job_id}={job_id}" for job_id in range(n_jobs))
    jobs = [
        {"job_id": job_id, "path_arg": "/P", "key_arg": f"k{job_id}"}
        for job_id in range(n_jobs)
    ]
    counts_df = backfill.run_submitted_jobs(
        stored("log_batches", make_batch(1, [make_log(uri, 5)])).table(),
        stored("job_args", *jobs, {"job_id": 99}).table(),
        f"{tmp_path}/counts",
        f"{tmp_path}/refused",
    )
    assert collect_sorted_rows(counts_df, "job_id", "key", "count") == [
        (job_id, job_id, 1) for job_id in range(n_jobs)
    ]
    assert len(list(tmp_path.glob("counts/job_id=*"))) == n_jobs
    rejected_df = spark.read.parquet(f"{tmp_path}/refused")
    assert collect_sorted_rows(rejected_df, "job_id", "reason") == [
        (99, "path is required")
    ]


def test_large_job_writes_multiple_files_and_small_job_writes_one(
    tmp_path, stored, bulky_logs
):
    jobs = stored(
        "job_args",
        {"job_id": 1, "path_arg": LONG_PATH},
        {"job_id": 2, "path_arg": TARGET_PATH},
    )
    counts_df = backfill.run_submitted_jobs(
        bulky_logs.table(), jobs.table(), f"{tmp_path}/counts", f"{tmp_path}/refused"
    )
    expected = [*((1, key, 1) for key in range(1000)), (2, 1, 1)]
    assert collect_sorted_rows(counts_df, "job_id", "key", "count") == expected
    assert len(list(tmp_path.glob("counts/job_id=1/*.parquet"))) > 1
    assert len(list(tmp_path.glob("counts/job_id=2/*.parquet"))) == 1


def test_large_date_partition_is_split_into_multiple_files(tmp_path, bulky_logs):
    result_df = backfill.backfill_hit_counts(
        bulky_logs, Target(LONG_PATH), str(tmp_path)
    )
    assert collect_sorted_rows(result_df, "key", "count") == [
        (key, 1) for key in range(1000)
    ]
    assert len(list(tmp_path.glob("window_date=1970-01-01/*.parquet"))) > 1


def test_key_totals_merge_is_idempotent(spark, tmp_path, odd_dir):
    for _ in range(2):
        totals = KeyTotals(spark, str(tmp_path))
        totals.open_with(read_table(spark, odd_dir, "index_documents"))
        totals.add(read_hits(spark, odd_dir), load_id="2019-05-18")
    assert_same_rows(
        totals.read(), run_sql(odd_dir, load_statements()["key_totals_merge"])
    )
