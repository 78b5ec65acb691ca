"""Traffic reports built on per-minute counts. All case variants of the path are combined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.times import DAY, HOUR, MINUTE, from_seconds, floor_to_window
from windrow.operators.hits import extract_timed_requests
from windrow.operators.running import with_running_aggregate
from windrow.operators.windows import get_top_n_per_group, aggregate_tumbling_windows

_GRAINS = {"hour": HOUR, "day": DAY}
_SERVER_ERROR_PATTERN = r"\A5[0-9]{2}\z"


def count_hits_per_minute(hits: DataFrame, *keys: str) -> DataFrame:
    """Count hits per ``minute_s`` and ``keys``."""
    return hits.groupBy(
        floor_to_window("event_s", MINUTE).alias("minute_s"), *keys
    ).count()


def explode_time_grains(df: DataFrame, seconds_col: str) -> DataFrame:
    """Explode each row into an hourly and a daily row, adding ``grain`` and ``period_s``."""

    def build_period(grain: str) -> Column:
        start = floor_to_window(seconds_col, _GRAINS[grain])
        return F.struct(F.lit(grain).alias("grain"), start.alias("period_s"))

    return df.select("*", F.inline(F.array(*map(build_period, _GRAINS))))


def roll_up(hits: DataFrame) -> DataFrame:
    """Compute each key's hit count, active minutes and earliest peak minute per hour and day."""
    # Encode the count and an earliest-minute tiebreaker in one number to find the peak without a sort.
    peak_score = F.col("count") * DAY - (F.col("minute_s") - F.col("period_s"))
    return (
        explode_time_grains(count_hits_per_minute(hits, "key"), "minute_s")
        .groupBy("grain", from_seconds("period_s").alias("period_start"), "key")
        .agg(
            F.sum("count").alias("count"),
            F.count("*").cast("int").alias("active_minutes"),
            F.max("count").alias("peak_count"),
            from_seconds(F.max_by("minute_s", peak_score)).alias("peak_minute"),
        )
    )


def get_top_keys(hits: DataFrame, limit: int = 10) -> DataFrame:
    """Return each hour's top keys and their share of hits, breaking ties by ascending key."""
    counts = hits.groupBy(
        floor_to_window("event_s", HOUR).alias("hour_s"), "key"
    ).count()
    hour = F.col("hour_s")
    totals = counts.groupBy(hour.alias("total_hour_s")).agg(
        F.sum("count").alias("total")
    )
    top_keys = get_top_n_per_group(counts, "hour_s", [F.desc("count"), "key"], limit)
    # A null-safe join adds no filter to either side, so both reuse one shuffle of the counts.
    return top_keys.join(totals, hour.eqNullSafe(F.col("total_hour_s"))).select(
        from_seconds(hour).alias("hour_start"),
        "rank",
        "key",
        "count",
        (F.col("count") / F.col("total")).alias("share"),
    )


def detect_spikes(
    hits: DataFrame, *, lookback_minutes: int = 30, factor: int = 5, min_count: int = 10
) -> DataFrame:
    """Find minutes where a key reaches ``min_count`` hits and exceeds ``factor`` times its mean.

    The trailing mean is computed from per-minute counts, so a hot key costs one row per minute.
    """
    key_window = Window.partitionBy("key").orderBy("minute_s")
    trailing_sum = F.sum("count").over(
        key_window.rangeBetween(-lookback_minutes * MINUTE, -1)
    )
    count = F.col("count")
    previous_hits = F.col("previous_hits")
    return (
        count_hits_per_minute(hits, "key")
        .withColumn("previous_hits", F.coalesce(trailing_sum, F.lit(0)))
        .filter(
            (count >= min_count) & (count * lookback_minutes > previous_hits * factor)
        )
        .select(
            from_seconds("minute_s").alias("window_start"), "key", count, previous_hits
        )
    )


def find_traffic_gaps(hits: DataFrame, min_minutes: int = 2) -> DataFrame:
    """Find gaps of at least ``min_minutes`` minutes with no hits between two active minutes."""
    counts = count_hits_per_minute(hits).withColumn(
        "block", floor_to_window("minute_s", DAY)
    )
    active_minute = F.struct("minute_s", "count")
    with_previous = with_running_aggregate(
        counts, "previous", F.max, active_minute, order=["minute_s"]
    )
    start_s = F.col("previous.minute_s") + MINUTE
    end_s = F.col("minute_s")
    gap_minutes = ((end_s - start_s) / MINUTE).cast("bigint")
    return with_previous.filter(gap_minutes >= min_minutes).select(
        from_seconds(start_s).alias("gap_start"),
        from_seconds(end_s).alias("gap_end"),
        gap_minutes.alias("minutes"),
        F.col("previous.count").alias("hits_before"),
        F.col("count").alias("hits_after"),
    )


def extract_request_outcomes(batches: DataFrame) -> DataFrame:
    """Extract each request's ``path`` and ``event_s``, and flag server errors (status 5xx)."""
    is_error = F.col("contents.status").rlike(_SERVER_ERROR_PATTERN)
    return extract_timed_requests(batches).select(
        "path", "event_s", is_error.alias("is_error")
    )


def count_errors(outcomes: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Count requests and errors per window and path from :func:`extract_request_outcomes`."""
    aggs = {"requests": F.count("*"), "errors": F.count_if("is_error")}
    return aggregate_tumbling_windows(outcomes, seconds, ["path"], aggs)
