"""Approximate aggregations using bounded-size sketches, where exact ones need unbounded state."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.frames import with_pushdown_barrier
from windrow.functions.times import (
    HOUR,
    epoch_seconds,
    from_seconds,
    parse_seconds,
    floor_to_window,
)
from windrow.operators.batches import flatten_logs
from windrow.operators.traffic import explode_time_grains
from windrow.operators.windows import aggregate_tumbling_windows

# A distinct-count sketch of 2^14 entries has a standard error of 0.8%. It takes at most 16 KB as
# HyperLogLog, or 128 KB as a theta sketch.
_LOG2_ENTRIES = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A frequent-items sketch that tracks m items overcounts by at most this factor times total / m.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-task sketches are first merged in groups of this size, so no task has to merge them all.
_SKETCHES_PER_MERGE = 1000


def _hash_non_null(column: str) -> Column:
    """Hash a column's non-null values, since sketches would otherwise skip empty strings."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def build_hourly_sketches(hits: DataFrame) -> DataFrame:
    """Compute the exact hit count and mergeable key and client sketches per ``hour_s``."""
    return hits.groupBy(floor_to_window("event_s", HOUR).alias("hour_s")).agg(
        F.count("*").alias("hits"),
        F.hll_sketch_agg(_hash_non_null("key"), _LOG2_ENTRIES).alias("key_sketch"),
        F.hll_sketch_agg(_hash_non_null("client_ip"), _LOG2_ENTRIES).alias(
            "client_sketch"
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys and clients per hour and day from :func:`build_hourly_sketches`."""
    periods = explode_time_grains(sketches, "hour_s")
    return periods.groupBy("grain", from_seconds("period_s").alias("period_start")).agg(
        F.sum("hits").alias("hits"),
        F.hll_sketch_estimate(F.hll_union_agg("key_sketch")).alias("distinct_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("client_sketch")).alias(
            "distinct_clients"
        ),
    )


def find_heavy_hitters(
    hits: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the keys with at least ``share`` of all hits, using one frequent-items sketch per task.

    The error is at most ``tolerance`` times the total; no key below ``share - tolerance`` appears.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("need 0 < tolerance < share <= 1")
    top_k = math.ceil(1 / (share - tolerance))
    max_tracked = max(top_k, math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance))
    with_merge_set = hits.withColumn(
        "merge_set", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    )
    sketches = with_merge_set.groupBy("merge_set").agg(
        F.count("*").alias("hits"),
        F.expr(f"approx_top_k_accumulate(key, {max_tracked}) AS sketch"),
    )
    # Grouping by a constant skips empty partitions; Spark cannot combine zero sketches.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("hits").alias("total_hits"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    top_keys = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(top_keys.alias("key", "estimated_hits"), "total_hits").filter(
        F.col("estimated_hits") >= F.col("total_hits") * (share - tolerance / 2)
    )


def estimate_ingest_delay_quantiles(batches: DataFrame) -> DataFrame:
    """Estimate per-shard quantiles of the delay in seconds from request to log service ingest."""
    logs = flatten_logs(batches).withColumn("request_s", parse_seconds("request_time"))
    valid_logs = with_pushdown_barrier(logs, "request_s").filter(F.col("request_s") > 0)
    delay = F.col("ingest_s") - F.col("request_s")
    quantiles = F.percentile_approx(
        delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return valid_logs.groupBy("shard").agg(
        F.count("*").alias("logs"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        F.max(delay).alias("max_delay"),
    )


def estimate_active_editors(edits: DataFrame, seconds: int = 600) -> DataFrame:
    """Count received rows and estimate distinct users and pages per arrival-time window.

    Unlike HyperLogLog's, a theta sketch's estimate depends only on the set of values, so it is
    unaffected by duplicate rows or micro-batch boundaries.
    """

    def estimate_distinct(column: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(_hash_non_null(column), _LOG2_ENTRIES)
        )

    aggs = {
        "rows_received": F.count("*"),
        "editors": estimate_distinct("user_name"),
        "pages": estimate_distinct("title"),
    }
    arrivals = edits.withColumn("event_s", epoch_seconds("received_at"))
    return aggregate_tumbling_windows(arrivals, seconds, [], aggs)
