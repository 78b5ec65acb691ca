"""Queries that analyse traffic by time, id, path and client.

Late hits and redelivered batches are included, and all spellings of the target path are combined.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from windrow.jobs.monitors import ErrorRates, SessionTracker
from windrow.models import anomalies, forecast
from windrow.operators import navigation, sketches, traffic
from windrow.plans.defaults import DEFAULT_TARGET, create_one_off_run, read_hits
from windrow.scratch import create_scratch_dir
from windrow.sinks.tables import write_table
from windrow.sources.files import read_stream, read_table
from windrow.streaming.run import finish

log = logging.getLogger(__name__)


def hit_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each id's hits, active minutes and peak minute by hour and by day.

    One row per ``grain``, period and id. Ties for the peak resolve to the earliest minute.
    """
    return traffic.roll_up(read_hits(spark, data_dir))


def top_keys_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested ids in each hour, with their share of that hour's hits."""
    return traffic.get_top_keys(read_hits(spark, data_dir))


def traffic_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which an id's hits exceed five times its trailing 30-minute mean.

    A spike requires at least ten hits. Minutes without hits count as zero in the mean.
    """
    return traffic.detect_spikes(read_hits(spark, data_dir))


def traffic_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of two or more minutes without hits, for which the index has no documents.

    One row per gap, with the hit counts of the minutes immediately before and after it.
    """
    return traffic.find_traffic_gaps(read_hits(spark, data_dir))


def path_error_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request and server error counts per path and minute, maintained by a streaming query.

    Includes every log with a decodable path and an event time. Server errors are 5xx statuses.
    """
    work_dir, runner = create_one_off_run(spark, "error-rates")
    rates = ErrorRates(spark, f"{work_dir}/rates")
    finish(rates.start(read_stream(spark, data_dir, "log_batches"), runner))
    return rates.read()


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's hits, ending a session after more than 30 minutes of inactivity.

    One row per session on the target path, including open ones, with its hits and distinct ids.
    """
    work_dir, runner = create_one_off_run(spark, "visits")
    tracker = SessionTracker(spark, f"{work_dir}/activity")
    finish(
        tracker.start(
            read_stream(spark, data_dir, "log_batches"), DEFAULT_TARGET, runner
        )
    )
    return tracker.read()


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ids and clients per hour and day from stored hourly sketches.

    Daily estimates merge hourly sketches without rescanning the logs. The standard error is 0.8%.
    """
    hourly_sketches = sketches.build_hourly_sketches(read_hits(spark, data_dir))
    stored_sketches = write_table(
        hourly_sketches, f"{create_scratch_dir(spark, 'sketches')}/hourly"
    )
    return sketches.estimate_distinct_counts(stored_sketches)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (ids with at least 0.5% of all hits) without counting every id.

    The estimation error is within 0.1% of all hits, and no id below 0.4% is returned.
    """
    return sketches.find_heavy_hitters(read_hits(spark, data_dir))


def key_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ids by visitor transitions between them rather than by hit count.

    A transition is two consecutive hits by one client on different ids, at most 30 minutes apart.
    Scores come from twenty PageRank iterations and sum to 1.
    """
    return navigation.rank_keys(
        navigation.count_key_transitions(read_hits(spark, data_dir))
    )


def minute_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hits for the last 25% of minutes, and log the RMSE.

    Each forecast uses only earlier minutes, so it can serve as a monitoring baseline.
    """
    result = forecast.backtest(
        read_table(spark, data_dir, "log_batches"), DEFAULT_TARGET
    )
    model_rmse = (
        "none was fitted or tested" if result.model_rmse is None else result.model_rmse
    )
    log.info(
        "RMSE of the model: %s; of repeating the last minute: %s",
        model_rmse,
        result.naive_rmse,
    )
    return result.predictions


def client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's behaviour profile, anomaly score and top contributing signal.

    Crawlers stand out by volume and probes by bad requests. ``hits`` is the client's contribution
    to the hit counts.
    """
    batches = read_table(spark, data_dir, "log_batches")
    return anomalies.score_clients(
        anomalies.build_client_profiles(batches, DEFAULT_TARGET)
    )
