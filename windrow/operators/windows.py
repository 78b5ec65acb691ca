"""Keyed aggregation in epoch-aligned windows, for batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.frames import alias_columns
from windrow.functions.times import epoch_seconds, from_seconds, floor_to_window


def with_window_end(windows: DataFrame, seconds: int) -> DataFrame:
    """Insert ``window_end`` after ``window_start``, which must be the first column."""
    end = F.timestamp_add("SECOND", F.lit(seconds), "window_start")
    return windows.select("window_start", end.alias("window_end"), *windows.columns[1:])


def _with_window_start(windows: DataFrame, start_s: Column | str) -> DataFrame:
    """Replace the first column, the window grouping key, with ``window_start``."""
    return windows.select(
        from_seconds(start_s).alias("window_start"), *windows.columns[1:]
    )


def aggregate_tumbling_windows(
    df: DataFrame, seconds: int, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by tumbling window of ``event_s`` and ``keys``. Streaming windows never close."""
    window = floor_to_window("event_s", seconds).alias("window_s")
    return _with_window_start(
        df.groupBy(window, *keys).agg(*alias_columns(aggs)), "window_s"
    )


def with_watermark(df: DataFrame, delay_seconds: int) -> DataFrame:
    """Add ``event_time``, with a watermark ``delay_seconds`` behind the maximum ``event_s``."""
    timestamped = df.withColumn("event_time", F.timestamp_seconds("event_s"))
    return timestamped.withWatermark("event_time", f"{delay_seconds} seconds")


def aggregate_watermarked_windows(
    watermarked: DataFrame,
    seconds: int,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate like :func:`aggregate_tumbling_windows`, for rows from :func:`with_watermark`.

    A window closes when the watermark reaches its end: its state is evicted, and rows that arrive
    for it afterwards are dropped.
    """
    grouped = watermarked.groupBy(F.window("event_time", f"{seconds} seconds"), *keys)
    return _with_window_start(
        grouped.agg(*alias_columns(aggs)), F.unix_seconds("window.start")
    )


def count_per_sliding_window(
    df: DataFrame, seconds: int, step: int, keys: Sequence[str]
) -> DataFrame:
    """Count rows per key in windows of ``seconds`` that slide every ``step`` seconds.

    Rows are pre-aggregated into one pane per step; only pane counts are exploded into windows.
    """
    if seconds <= 0 or step <= 0 or seconds % step:
        raise ValueError("a sliding window must last a whole number of steps")
    panes = df.groupBy(floor_to_window("event_s", step).alias("pane_s"), *keys).count()
    window_starts = F.sequence(
        F.col("pane_s") - (seconds - step), "pane_s", F.lit(step)
    )
    exploded = panes.withColumn("window_s", F.explode(window_starts))
    windows = exploded.groupBy("window_s", *keys).agg(F.sum("count").alias("count"))
    return _with_window_start(windows, "window_s")


def sum_by_window_and_key(
    events: DataFrame, *, key: str, time: str, value: str, seconds: int
) -> DataFrame:
    """Compute ``count`` and ``sum_value`` per window and key from named columns of flat events.

    Events with a null time are skipped. Null values are treated as 0.
    """
    has_timezone = dict(events.dtypes)[time] == "timestamp"
    time_s = F.unix_seconds(time) if has_timezone else epoch_seconds(time)
    timestamped = events.filter(F.isnotnull(time)).withColumn("event_s", time_s)
    aggs = {"count": F.count("*"), "sum_value": F.zeroifnull(F.sum(value))}
    return aggregate_tumbling_windows(timestamped, seconds, [key], aggs)


def get_top_n_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, with their ``rank``.

    Spark applies the limit in every task before the shuffle, which avoids shuffling whole groups.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)
