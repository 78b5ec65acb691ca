"""Hit counts using Spark's native watermark: each window is appended once, then evicted from state.

These jobs need one pass and one shuffle. The watermark only advances between micro-batches, so a
hit that is late only within its micro-batch is kept, and results can depend on batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windrow.functions.times import MINUTE
from windrow.operators.counts import partial_count_aggs, to_documents
from windrow.operators.hits import Target, extract_hits
from windrow.operators.watermarks import candidate_watermark
from windrow.operators.windows import aggregate_watermarked_windows, with_watermark
from windrow.sinks.destination import Destination
from windrow.streaming.clocks import MAX_WATERMARK_CONF, NEVER_SECONDS
from windrow.streaming.run import StreamRun

# Spark accepts a second watermark on one stream only in its single-operator mode.
_SINGLE_STATEFUL_OPERATOR_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def start_bounded_delay_counts(
    batches: DataFrame,
    target: Target,
    destination: Destination,
    run: StreamRun,
    *,
    delay_seconds: int = 120,
    window_seconds: int = MINUTE,
) -> StreamingQuery:
    """Append each window's counts once the maximum event time is ``delay_seconds`` past its end.

    Hits that arrive after that are dropped; ``finish`` reports the number of dropped rows.
    """
    hits = with_watermark(extract_hits(batches, target), delay_seconds)
    counts = aggregate_watermarked_windows(
        hits, window_seconds, ["path", "key"], {"count": F.count("*")}
    )
    return run.start(counts, destination.stream_writer)


def start_cycle_watermark_documents(
    batches: DataFrame,
    target: Target,
    destination: Destination,
    run: StreamRun,
    *,
    shard_lag_seconds: int = 0,
    window_seconds: int = MINUTE,
) -> StreamingQuery:
    """Publish index documents using the batch-minimum watermark, applied between micro-batches.

    This is a lightweight variant of the index job, and its counts are never lower than that job's.
    ``shard_lag_seconds`` keeps windows open for lagging shards.
    """
    candidates = extract_hits(batches, target).withColumn(
        "offer", F.timestamp_seconds(candidate_watermark())
    )
    candidates = candidates.withWatermark("offer", f"{shard_lag_seconds} seconds")
    hits = with_watermark(candidates, NEVER_SECONDS)
    counts = aggregate_watermarked_windows(
        hits, window_seconds, ["path", "key"], partial_count_aggs()
    )
    spark_conf = MAX_WATERMARK_CONF | _SINGLE_STATEFUL_OPERATOR_CONF
    return run.start(to_documents(counts), destination.stream_writer, spark_conf)
