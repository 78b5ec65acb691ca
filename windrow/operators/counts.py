"""Hit counts per window, path and key. Paths match case-insensitively but are grouped as logged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.frames import estimate_size_bytes, with_pushdown_barrier
from windrow.functions import uri
from windrow.functions.messages import NO_TIMESTAMP, format_index_document
from windrow.functions.times import MINUTE, epoch_seconds, floor_to_window
from windrow.operators.batches import flatten_logs
from windrow.operators.hits import with_event_time, with_key, with_path, with_query
from windrow.operators.joins import broadcast_if_small
from windrow.operators.windows import aggregate_tumbling_windows

WINDOW_KEY = ("window_start", "path", "key")
COUNT_SCHEMA = "window_start TIMESTAMP_NTZ, path STRING, key INT, count BIGINT"

# A partial count also tracks the first contributing batch and that batch's minimum timestamp.
PARTIAL_COUNT_SCHEMA = f"{COUNT_SCHEMA}, timestamp BIGINT, first_batch_id BIGINT"

# Use one fast pattern per parameter name up to this limit; above it, fall back to per-row lookup.
_MAX_PARAMETER_PATTERNS = 8


def _batch_timestamp_ms() -> Column:
    return F.coalesce(F.col("batch_min_s") * 1000, F.lit(NO_TIMESTAMP))


def partial_count_aggs() -> dict[str, Column]:
    """Return the aggregate expressions that compute a partial count from hits."""
    return {
        "count": F.count("*"),
        "timestamp": F.min_by(_batch_timestamp_ms(), "batch_id"),
        "first_batch_id": F.min("batch_id"),
    }


def partial_count_merge_aggs() -> dict[str, Column]:
    """Return the aggregate expressions that merge partial counts across batches."""
    return {
        "count": F.sum("count"),
        "timestamp": F.min_by("timestamp", "first_batch_id"),
        "first_batch_id": F.min("first_batch_id"),
    }


def compute_partial_counts(hits: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Count hits per window, path and key.

    ``timestamp`` is the minimum timestamp of the first contributing batch, in epoch milliseconds.
    """
    return aggregate_tumbling_windows(
        hits, window_seconds, ["path", "key"], partial_count_aggs()
    )


def to_unit_counts(hits: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Map each hit to a partial count of 1, with its shard, for a one-step merge with stored counts."""
    return hits.select(
        floor_to_window("event_s", window_seconds).alias("window_s"),
        "path",
        "key",
        F.lit(1).cast("bigint").alias("count"),
        _batch_timestamp_ms().alias("timestamp"),
        F.col("batch_id").alias("first_batch_id"),
        "shard",
    )


def count_hits(
    hits: DataFrame, window_seconds: int = MINUTE, *extra_group_cols: str
) -> DataFrame:
    """Return only the hit ``count`` per window, path, key and any extra grouping columns."""
    return aggregate_tumbling_windows(
        hits,
        window_seconds,
        ["path", "key", *extra_group_cols],
        {"count": F.count("*")},
    )


def to_documents(partial_counts: DataFrame) -> DataFrame:
    """Add each partial count's JSON ``document`` and a ``doc_id`` for idempotent writes."""
    doc_id = F.concat_ws(":", epoch_seconds("window_start"), "key", "path")
    documents = partial_counts.withColumns(
        {"document": format_index_document(), "doc_id": doc_id}
    )
    return documents.drop("first_batch_id")


def merge_path_case_variants(counts: DataFrame) -> DataFrame:
    """Sum counts whose paths differ only in case, and report the most frequent variant."""
    return counts.groupBy("window_start", "key").agg(
        F.sum("count").alias("count"),
        F.count("*").cast("int").alias("spellings"),
        F.min(F.struct(-F.col("count"), "path"))["path"].alias("top_spelling"),
    )


def count_for_jobs(
    batches: DataFrame, jobs: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Count hits for multiple jobs, given as ``job_id, job_path, parameter``, in a single scan.

    Logs are matched and counted once per distinct path and parameter, and the counts are then
    joined back to the jobs, so jobs with the same arguments do not duplicate work.
    """
    jobs = jobs.select("job_id", F.lower("job_path").alias("lower_path"), "parameter")
    (size_bytes,) = jobs.agg(estimate_size_bytes(jobs)).first()
    targets = broadcast_if_small(jobs.drop("job_id").distinct(), size_bytes)

    logs = with_path(flatten_logs(batches)).withColumn("lower_path", F.lower("path"))
    matched = with_query(
        with_pushdown_barrier(logs, "path", "lower_path").join(targets, "lower_path")
    )
    keyed = with_pushdown_barrier(
        with_key(matched, _raw_value_per_job(jobs)), "key"
    ).dropna(subset="key")
    hits = with_pushdown_barrier(with_event_time(keyed), "event_s").dropna(
        subset="event_s"
    )

    counts = count_hits(hits, window_seconds, "parameter").withColumn(
        "lower_path", F.lower("path")
    )
    job_counts = counts.join(
        broadcast_if_small(jobs, size_bytes), ["lower_path", "parameter"]
    )
    return job_counts.select("job_id", *WINDOW_KEY, "count")


def _raw_value_per_job(jobs: DataFrame) -> Column:
    query = F.col("raw_query")
    parameter = F.col("parameter")
    names = jobs.select(parameter).distinct().take(_MAX_PARAMETER_PATTERNS + 1)
    if not 0 < len(names) <= _MAX_PARAMETER_PATTERNS:
        return uri.raw_value_by_column(query, parameter)
    return F.coalesce(
        *(F.when(parameter == name, uri.raw_value(query, name)) for (name,) in names)
    )
