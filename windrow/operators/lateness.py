"""Reports on watermark progress, dropped late hits and data loss by watermark delay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import MINUTE, from_seconds, floor_to_window
from windrow.operators.batches import ARRIVAL_ORDER, arrival_sequence_number
from windrow.operators.counts import partial_count_aggs, to_documents
from windrow.operators.hits import Target, is_hit, classify_logs
from windrow.operators.running import with_range_block, with_running_aggregate
from windrow.operators.watermarks import (
    mark_late,
    candidate_watermark,
    find_window_closings,
)
from windrow.operators.windows import aggregate_tumbling_windows
from windrow.scratch import materialize


def _with_running_max(
    df: DataFrame, output_col: str, value: Column, order: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows; ``order`` must start with ``batch_id``."""
    blocks = with_range_block(materialize(df, "arrivals").rows, "batch_id")
    return with_running_aggregate(blocks, output_col, F.max, value, order=order)


def trace_watermark(batches: DataFrame, target: Target) -> DataFrame:
    """Return each batch's hit count, candidate and resulting watermarks, and ``advanced`` flag."""
    candidates = (
        classify_logs(batches, target, keep_empty=True)
        .groupBy("batch_id")
        .agg(
            F.count_if(is_hit()).alias("hits"),
            (F.max(F.when(is_hit(), candidate_watermark())) * 1000).alias("offered_ms"),
        )
    )
    candidate_ms = F.col("offered_ms")
    previous_ms = F.col("before_ms")
    return _with_running_max(candidates, "before_ms", candidate_ms).select(
        *candidates.columns,
        F.greatest(previous_ms, candidate_ms).alias("watermark_ms"),
        F.coalesce(candidate_ms > previous_ms, candidate_ms.isNotNull()).alias(
            "advanced"
        ),
    )


def find_watermark_advances(
    batches: DataFrame, target: Target, window_seconds: int = MINUTE
) -> DataFrame:
    """Return the batches that close windows, with the new boundary, window count and latency.

    ``windows_closed`` is null for the first advance. ``wait_seconds`` is the time from the end of
    the last window a batch closes to the batch's ingest time. Large values indicate a stale index.
    Negative values indicate clock skew: a server running ahead closed a window before it ended,
    making that window's remaining hits late.
    """
    candidates = (
        classify_logs(batches, target)
        .filter(is_hit() & candidate_watermark().isNotNull())
        .select(
            "batch_id",
            "shard",
            "ingest_s",
            floor_to_window("batch_min_s", window_seconds).alias("until_s"),
        )
        .distinct()
    )
    boundary = F.col("until_s")
    previous_boundary = F.col("before_s")
    return (
        _with_running_max(candidates, "before_s", boundary)
        .filter(previous_boundary.isNull() | (boundary > previous_boundary))
        .select(
            "batch_id",
            "shard",
            from_seconds(boundary).alias("closed_until"),
            ((boundary - previous_boundary) / window_seconds)
            .cast("bigint")
            .alias("windows_closed"),
            (F.col("ingest_s") - boundary).alias("wait_seconds"),
        )
    )


def late_hits(hits: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return the hits that arrived after their window closed, each with the watermark at arrival.

    On-time hits are neither sorted nor shuffled. All hits in a batch share the same candidate
    watermark, so the running maximum needs only one row per batch.
    """
    id_cols = [*ARRIVAL_ORDER, "shard", "path", "key"]
    flagged_hits = _with_lateness_flags(hits, window_seconds)
    candidates = flagged_hits.groupBy("batch_id").agg(
        F.max(candidate_watermark()).alias("offer_s"),
        F.min(
            F.when(candidate_watermark().isNotNull(), arrival_sequence_number())
        ).alias("offered_at"),
        F.bool_or("late").alias("any_late"),
    )
    batch_watermarks = _with_running_max(
        candidates, "before_s", F.col("offer_s")
    ).filter("any_late")
    same_batch_watermark = F.when(
        F.col("offered_at") < arrival_sequence_number(), F.col("offer_s")
    )
    watermark_s = F.greatest("before_s", same_batch_watermark)
    late_hits = flagged_hits.filter("late").join(batch_watermarks, "batch_id")
    return late_hits.select(
        *id_cols,
        from_seconds("event_s").alias("event_time"),
        from_seconds(watermark_s).alias("watermark"),
        (watermark_s - (F.col("window_s") + window_seconds)).alias("seconds_late"),
    )


def _with_lateness_flags(hits: DataFrame, window_seconds: int) -> DataFrame:
    """Return all hits with the ``closed`` and ``late`` flags the streaming job would assign."""
    projected = hits.select(
        *ARRIVAL_ORDER, "shard", "path", "key", "event_s", "batch_min_s"
    )
    materialized = materialize(projected, "hits").rows
    closings = materialize(
        find_window_closings(materialized, window_seconds), "closings"
    )
    return mark_late(materialized, closings.rows, window_seconds, size=closings.size)


def reconcile_windows(hits: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Compare each window's backfill count with the streaming output and report the undercount."""
    is_late = F.col("late")
    is_closed = F.col("closed")
    late_document_key = (F.when(is_late, F.col("path")), F.when(is_late, F.col("key")))
    aggs = {
        "backfill_hits": F.count("*"),
        "late_hits": F.count_if(is_late),
        "closed": F.bool_or(is_closed),
        "published_hits": F.count_if(is_closed & ~is_late),
        "short_documents": F.count_distinct(*late_document_key),
    }
    return aggregate_tumbling_windows(
        _with_lateness_flags(hits, window_seconds), window_seconds, [], aggs
    )


def build_repair_documents(hits: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Build corrected documents for those the streaming job undercounted or never published.

    Each includes the ``doc_id`` and ``published_count`` of the document it replaces.
    """
    aggs = {"published_count": F.count_if(~F.col("late")), **partial_count_aggs()}
    counts = aggregate_tumbling_windows(
        _with_lateness_flags(hits, window_seconds),
        window_seconds,
        ["path", "key"],
        aggs,
    )
    return to_documents(counts.filter(F.col("published_count") < F.col("count")))


def compute_loss_by_delay(
    hits: DataFrame, delays: Sequence[int], window_seconds: int = MINUTE
) -> DataFrame:
    """Compute how many hits each watermark delay would drop.

    The simulated watermark is the maximum event time of earlier batches minus the delay.
    """
    per_batch = hits.groupBy(
        "batch_id", floor_to_window("event_s", window_seconds).alias("window_s")
    ).agg(F.count("*").alias("hits"), F.max("event_s").alias("newest_s"))
    # Within a batch, only earlier windows precede a row, and their hits can never make it late.
    order = ["batch_id", "window_s"]
    with_max_event_time = _with_running_max(
        per_batch, "clock_s", F.col("newest_s"), order
    )
    lateness_s = F.col("clock_s") - (F.col("window_s") + window_seconds)
    late_counts = [
        F.sum(F.when(lateness_s >= delay, F.col("hits"))) for delay in delays
    ]
    per_window = with_max_event_time.groupBy("window_s").agg(
        F.sum("hits").alias("hits"), F.array(*late_counts).alias("losses")
    )

    def summarize_delay(delay: int, late_count: Column) -> Column:
        total_hits = F.zeroifnull(F.sum("hits"))
        late_hits = F.zeroifnull(F.sum(late_count))
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            total_hits.alias("hits"),
            late_hits.alias("late_hits"),
            F.try_divide(late_hits, total_hits).alias("late_share"),
            F.count(late_count).alias("windows_affected"),
        )

    summaries = [
        summarize_delay(delay, F.col("losses")[i]) for i, delay in enumerate(delays)
    ]
    return per_window.agg(F.array(*summaries).alias("outcomes")).select(
        F.inline("outcomes")
    )
