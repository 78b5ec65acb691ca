"""Diagnostics for tuning and monitoring the streaming job's watermark."""

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import lateness
from windrow.operators.sketches import estimate_ingest_delay_quantiles
from windrow.plans.defaults import DEFAULT_TARGET, read_hits
from windrow.scratch import create_scratch_dir
from windrow.sinks.tables import write_table
from windrow.sources.files import read_table

_CANDIDATE_DELAYS = (0, 5, 30, 60, 120, 300, 900, 3600)


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the batch-minimum watermark across batches to show what keeps windows open.

    One row per batch. A batch's minimum is a watermark candidate only if the batch has a hit with
    an event time at or after that minimum.
    """
    return lateness.trace_watermark(
        read_table(spark, data_dir, "log_batches"), DEFAULT_TARGET
    )


def window_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches that close windows, with their latency relative to the window end.

    High latency means a stale index. Negative latency means a server's clock is ahead.
    """
    return lateness.find_watermark_advances(
        read_table(spark, data_dir, "log_batches"), DEFAULT_TARGET
    )


def late_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a side table of the hits the streaming job drops because their window has closed.

    One row per late hit, with the watermark on arrival and how far it was past the window end.
    """
    late_hits = lateness.late_hits(read_hits(spark, data_dir))
    return write_table(late_hits, f"{create_scratch_dir(spark, 'late')}/hits")


def stream_backfill_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the streaming job's per-minute output against a full recount.

    ``short_documents`` is the number of (path, id) pairs that are undercounted and need repair.
    """
    return lateness.reconcile_windows(read_hits(spark, data_dir))


def index_repair_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents to upsert into the index so that its counts include late hits."""
    return lateness.build_repair_documents(read_hits(spark, data_dir))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits that each candidate watermark delay, from zero to one hour, would drop.

    One row per delay. The watermark is the latest hit time in earlier batches minus the delay.
    """
    return lateness.compute_loss_by_delay(read_hits(spark, data_dir), _CANDIDATE_DELAYS)


def approx_ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-shard quantiles of the time logs take to reach the log service.

    Delays are in seconds, and each estimate has a relative rank error of at most 0.001.
    """
    return estimate_ingest_delay_quantiles(read_table(spark, data_dir, "log_batches"))
