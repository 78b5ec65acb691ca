"""Request counts for the target path per id and minute."""

from pyspark.sql import DataFrame, SparkSession

from windrow.jobs import backfill, closed_windows, count_tables
from windrow.jobs.consumption import PositionTable, IncrementalCounts
from windrow.jobs.index import DOCUMENT_SCHEMA, IndexJob
from windrow.jobs.replay import ReplayableCounts
from windrow.jobs.totals import KeyTotals
from windrow.operators.counts import COUNT_SCHEMA, count_hits, merge_path_case_variants
from windrow.plans.defaults import (
    CONSUMER_GROUP,
    REWIND_TIME,
    DEFAULT_TARGET,
    create_one_off_run,
    read_hits,
)
from windrow.scratch import create_scratch_dir
from windrow.sinks.destination import FileSink
from windrow.sources.files import FileSource, read_stream, read_table, get_table_source
from windrow.streaming.run import finish

_IDLE_SECONDS = 600


def access_log_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents the live job publishes: closed windows only, excluding late hits.

    Returns one row per minute, raw path and id, with the JSON sent to the index. Redelivered
    batches are counted again, and invalid logs are skipped and reported per batch.
    """
    return _run_index_job(spark, data_dir, idle_seconds=None)


def slowest_shard_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts the live job publishes when using the slowest-shard watermark.

    A shard that is idle for ten minutes of ingest time is excluded from the watermark until it
    resumes. Any hits it then delivers for closed windows are late.
    """
    return _run_index_job(spark, data_dir, _IDLE_SECONDS).drop("document")


def _run_index_job(
    spark: SparkSession, data_dir: str, idle_seconds: int | None
) -> DataFrame:
    output_dir, runner = create_one_off_run(spark, "index")
    index_sink = FileSink(f"{output_dir}/index")
    report_sink = FileSink(f"{output_dir}/reports")
    job = IndexJob(
        DEFAULT_TARGET, index_sink, report_sink, runner, idle_seconds=idle_seconds
    )
    finish(job.start(read_stream(spark, data_dir, "log_batches")))
    return index_sink.published(spark, DOCUMENT_SCHEMA).drop("doc_id", "day", "cycle")


def cycle_watermark_documents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lightweight index job's documents; a single-micro-batch backlog drops no hits."""
    output_dir, runner = create_one_off_run(spark, "index")
    batches = read_stream(spark, data_dir, "log_batches")
    index_sink = FileSink(f"{output_dir}/index")
    finish(
        closed_windows.start_cycle_watermark_documents(
            batches, DEFAULT_TARGET, index_sink, runner
        )
    )
    return FileSource(spark, index_sink.path, DOCUMENT_SCHEMA).table()


def access_log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill counts from all stored batches into a table partitioned by day.

    Returns one row per minute, path and id. Unlike the live job, it includes late hits and the
    latest windows, so it is the source of truth after an outage.
    """
    source = get_table_source(spark, data_dir, "log_batches")
    return backfill.backfill_hit_counts(
        source, DEFAULT_TARGET, create_scratch_dir(spark, "backfill")
    )


def access_log_multi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts for every submitted job, each with its own path and parameter.

    Returns one row per job, minute, path and id. The logs are read once regardless of the number of
    jobs, and jobs without a path are rejected.
    """
    output_dir = create_scratch_dir(spark, "jobs")
    return backfill.run_submitted_jobs(
        read_table(spark, data_dir, "log_batches"),
        read_table(spark, data_dir, "job_args"),
        f"{output_dir}/counts",
        f"{output_dir}/refused",
    )


def access_log_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits in the batches that the consumer group has not read yet.

    A shard without a committed position is read in full, and late hits are included. The new
    positions are committed to a copy of the position table after the counts are written.
    """
    output_dir = create_scratch_dir(spark, "resume")
    positions = PositionTable(spark, f"{output_dir}/positions")
    positions.copy_from(read_table(spark, data_dir, "consumer_checkpoints"))
    counts = IncrementalCounts(spark, f"{output_dir}/counts")
    counts.run(
        get_table_source(spark, data_dir, "log_batches"),
        DEFAULT_TARGET,
        positions,
        CONSUMER_GROUP,
    )
    return counts.read()


def access_log_replay_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts after an initial load and a deduplicated replay from the rewind time.

    ``origin`` identifies the run that wrote each row. Windows that start before the rewind time
    keep their initial count, since the replay covers them only partially.
    """
    source = get_table_source(spark, data_dir, "log_batches")
    counts = ReplayableCounts(spark, create_scratch_dir(spark, "counts"))
    counts.fill(source, DEFAULT_TARGET)
    counts.replay(source, DEFAULT_TARGET, REWIND_TIME)
    return counts.read()


def redelivery_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming counts with redelivered batches deduplicated.

    Only the lowest ``batch_id`` per shard and cursor position is counted. Identical logs at other
    positions are separate requests.
    """
    output_dir, runner = create_one_off_run(spark, "deduplicated")
    counts = count_tables.DeduplicatedCounts(
        spark, f"{output_dir}/counts", f"{output_dir}/discarded"
    )
    finish(
        counts.start(
            read_stream(spark, data_dir, "log_batches"), DEFAULT_TARGET, runner
        )
    )
    return counts.read()


def shard_watermark_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming counts using per-shard watermarks to detect late hits.

    Returns one row per minute, path and id, with the number of contributing shards. With a global
    watermark, nearly all hits from a lagging shard would be dropped.
    """
    output_dir, runner = create_one_off_run(spark, "shard-watermarks")
    counts = count_tables.ShardWatermarkCounts(spark, f"{output_dir}/counts")
    finish(
        counts.start(
            read_stream(spark, data_dir, "log_batches"), DEFAULT_TARGET, runner
        )
    )
    return counts.read()


def bounded_delay_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows emitted by a stream with a two-minute watermark delay.

    Returns one row per minute, path and id, for windows that end at least two minutes before the
    latest hit.
    """
    output_dir, runner = create_one_off_run(spark, "bounded-delay")
    count_sink = FileSink(f"{output_dir}/counts")
    batches = read_stream(spark, data_dir, "log_batches")
    finish(
        closed_windows.start_bounded_delay_counts(
            batches, DEFAULT_TARGET, count_sink, runner
        )
    )
    return FileSource(spark, count_sink.path, COUNT_SCHEMA).table()


def live_counts_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a count table with upserts, so late hits update earlier windows.

    Returns one row per minute, path and id, including the latest minutes, for readers who prefer
    provisional counts to waiting for the window to close.
    """
    output_dir, runner = create_one_off_run(spark, "live-counts")
    counts = count_tables.LiveCounts(spark, f"{output_dir}/counts")
    finish(
        counts.start(
            read_stream(spark, data_dir, "log_batches"), DEFAULT_TARGET, runner
        )
    )
    return counts.read()


def sliding_key_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per id in five-minute windows that slide every minute.

    All case variants of the path are combined, and every hit falls in five windows.
    """
    output_dir, runner = create_one_off_run(spark, "sliding")
    counts = count_tables.SlidingCounts(spark, f"{output_dir}/counts")
    finish(
        counts.start(
            read_stream(spark, data_dir, "log_batches"), DEFAULT_TARGET, runner
        )
    )
    return counts.read()


def case_merged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge counts across the path's case variants, showing where case splits the job's counts.

    Returns one row per minute and id, with the number of variants and the most frequent one.
    """
    return merge_path_case_variants(count_hits(read_hits(spark, data_dir)))


def key_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge hits from new logs into the index's totals per path and id.

    Invalid documents are ignored and duplicates count once. ``action`` indicates whether the load
    inserted a row, updated it or left it unchanged.
    """
    totals = KeyTotals(spark, create_scratch_dir(spark, "key-totals"))
    totals.open_with(read_table(spark, data_dir, "index_documents"))
    totals.add(read_hits(spark, data_dir), load_id="log_batches")
    return totals.read()
