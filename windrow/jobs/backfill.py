"""Batch recomputation of counts and sums from stored input."""

import logging
from dataclasses import astuple
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow import storage
from windrow.frames import build_range_filter
from windrow.functions.times import MINUTE, timestamp_literal
from windrow.operators.counts import count_for_jobs, compute_partial_counts
from windrow.operators.edits import DEFAULT_WINDOW_SECONDS, sum_edits_by_user
from windrow.operators.hits import DEFAULT_PARAMETER, Target, extract_hits
from windrow.operators.quality import validate_batches
from windrow.operators.windows import with_window_end
from windrow.sinks.tables import replace_days, write_table
from windrow.sources.files import FileSource
from windrow.sources.positions import filter_by_ingest_time

log = logging.getLogger(__name__)

# DayRange includes both endpoints; TimeRange is half-open: [start, end).
DayRange = tuple[date, date]
TimeRange = tuple[datetime, datetime]


def _validate_backfill_range(days: DayRange | None, arrived: TimeRange | None) -> None:
    if arrived and not days:
        raise ValueError("a part of the input may only replace days that are named")


def _overwrite_day_partitions(
    windows: DataFrame, seconds: int, table: str, days: DayRange | None
) -> DataFrame:
    if days:
        first_day, last_day = (F.lit(day.isoformat()).cast("date") for day in days)
        windows = windows.filter(
            F.col("window_start").cast("date").between(first_day, last_day)
        )
    return replace_days(with_window_end(windows, seconds), table)


def backfill_hit_counts(
    logs: FileSource,
    target: Target,
    table: str,
    *,
    window_seconds: int = MINUTE,
    days: DayRange | None = None,
    arrived: TimeRange | None = None,
    strict: bool = False,
) -> DataFrame:
    """Recount all hits, including late ones, into a table partitioned by day and return the table.

    Only partitions that receive rows are overwritten. When backfilling a subset of the input, set
    ``days`` (inclusive) so that out-of-range events cannot overwrite an adjacent partition. With
    ``strict``, an invalid log raises ``FatalBatchError`` before anything is written.

    Hits can arrive arbitrarily late, so all input is scanned unless ``arrived`` gives an ingest
    time range covering every hit in ``days``. That filter is pushed down to the scan.
    """
    _validate_backfill_range(days, arrived)
    batches = logs.checked_table()
    if arrived:
        batches = filter_by_ingest_time(batches, *arrived)
        batches = batches.filter(build_range_filter(batches, "batch_id"))
    if strict:
        validate_batches(batches, target)
    storage.claim(logs.spark, table, *astuple(target), window_seconds)
    counts = compute_partial_counts(extract_hits(batches, target), window_seconds).drop(
        "first_batch_id"
    )
    return _overwrite_day_partitions(counts, window_seconds, table, days)


def backfill_edit_sums(
    edits: FileSource,
    table: str,
    *,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    days: DayRange | None = None,
    arrived: TimeRange | None = None,
) -> DataFrame:
    """Recompute per-user byte sums by edit time, overwriting days like :func:`backfill_hit_counts`.

    ``arrived`` is a ``received_at`` range that must cover every delivery of the edits in ``days``.
    """
    _validate_backfill_range(days, arrived)
    edits_df = edits.checked_table()
    if arrived:
        start, end = map(timestamp_literal, arrived)
        edits_df = edits_df.filter(
            (F.col("received_at") >= start) & (F.col("received_at") < end)
        )
        edits_df = edits_df.filter(build_range_filter(edits_df, "edit_id"))
    storage.claim(edits.spark, table, "edit sums", window_seconds)
    return _overwrite_day_partitions(
        sum_edits_by_user(edits_df, window_seconds), window_seconds, table, days
    )


def run_submitted_jobs(
    batches: DataFrame,
    job_args: DataFrame,
    table: str,
    rejected_table: str,
    *,
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Write hit counts for all submitted jobs to a new table partitioned by job and return it.

    The key parameter defaults to ``id``. Jobs without a path are written to ``rejected_table``.
    """
    has_path = F.isnotnull("path_arg")
    rejected_jobs = job_args.filter(~has_path).withColumn(
        "reason", F.lit("path is required")
    )
    if n_rejected := write_table(rejected_jobs, rejected_table).count():
        log.warning(
            "refused %d submitted job(s), listed in %s", n_rejected, rejected_table
        )

    valid_jobs = job_args.filter(has_path).select(
        "job_id",
        F.col("path_arg").alias("job_path"),
        F.coalesce("key_arg", F.lit(DEFAULT_PARAMETER)).alias("parameter"),
    )
    counts = count_for_jobs(batches, valid_jobs, window_seconds)
    return write_table(counts, table, "job_id")
