"""Score clients by how far they exceed baseline behaviour, to detect crawlers and probes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import MINUTE
from windrow.operators.hits import Target, is_invalid, is_hit, classify_logs
from windrow.scratch import materialize

# Volume metrics are heavy-tailed, so they are compared on a log scale.
_VOLUME_METRICS = ("requests", "requests_per_minute", "other_paths", "distinct_keys")

# Error metrics are compared with the mean per-client error rate.
_ERROR_METRICS = ("bad_requests", "refused_requests")

# The z-score of the 95th percentile of a normal distribution.
_NORMAL_P95 = 1.645

# Lower bounds that keep small differences from inflating scores in a low-variance population.
_MIN_LOG_SPREAD = 0.5
_MIN_ERROR_RATE = 0.01


def build_client_profiles(batches: DataFrame, target: Target) -> DataFrame:
    """Aggregate volume metrics, hits, invalid logs and 4xx responses per ``client_ip``.

    Logs are pre-aggregated by client, path and key, which spreads a crawler over many tasks and
    gives exact distinct counts. The request rate covers the client's first to last ingest time.
    """
    other_path = F.when(~F.col("on_path"), F.col("path")).alias("other_path")
    request_counts = (
        classify_logs(batches, target)
        .withColumn("client_ip", F.col("contents.client_ip"))
        .filter(F.isnotnull("client_ip"))
        .groupBy("client_ip", other_path, "key")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_hit()).alias("hits"),
            F.count_if(is_invalid()).alias("bad_requests"),
            F.count_if(F.col("contents.status").startswith("4")).alias(
                "refused_requests"
            ),
            F.min("ingest_s").alias("first_s"),
            F.max("ingest_s").alias("last_s"),
        )
    )
    span_minutes = (F.max("last_s") - F.min("first_s")) / MINUTE + 1
    return request_counts.groupBy("client_ip").agg(
        *(
            F.sum(metric).alias(metric)
            for metric in ("requests", "hits", *_ERROR_METRICS)
        ),
        (F.sum("requests") / span_minutes).alias("requests_per_minute"),
        F.count("other_path").alias("other_paths"),
        F.count("key").alias("distinct_keys"),
    )


def score_clients(profiles: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Add ``score``, ``signal`` (the top metric) and ``is_anomalous`` (``score >= threshold``).

    The score is the client's highest z-score across all metrics, floored at 0. Baselines come
    from medians and per-client means, which are robust to a few very large clients.
    """
    baselines = {
        metric: F.percentile_approx(F.log1p(metric), [0.5, 0.95])
        for metric in _VOLUME_METRICS
    }
    baselines |= {
        metric: F.avg(F.col(metric) / F.col("requests")) for metric in _ERROR_METRICS
    }
    materialized = materialize(profiles, "clients", **baselines)

    z_scores = {
        metric: _volume_z_score(metric, materialized.measures[metric] or (0, 0))
        for metric in _VOLUME_METRICS
    }
    z_scores |= {
        metric: _error_z_score(metric, materialized.measures[metric] or 0)
        for metric in _ERROR_METRICS
    }
    score = F.col("score")
    signal = F.coalesce(
        *(F.when(z_score == score, metric) for metric, z_score in z_scores.items())
    )
    return materialized.rows.withColumn(
        "score", F.greatest(F.lit(0.0), *z_scores.values())
    ).withColumns(
        {"signal": F.when(score > 0, signal), "is_anomalous": score >= threshold}
    )


def _volume_z_score(metric: str, quantiles: Sequence[float]) -> Column:
    median, p95 = quantiles
    return (F.log1p(metric) - median) / max(
        (p95 - median) / _NORMAL_P95, _MIN_LOG_SPREAD
    )


def _error_z_score(metric: str, baseline_rate: float) -> Column:
    """Return a variance-stabilized (square root) z-score, so a lone failed request isn't flagged."""
    expected = F.col("requests") * max(baseline_rate, _MIN_ERROR_RATE)
    return 2 * (F.sqrt(metric) - F.sqrt(expected))
