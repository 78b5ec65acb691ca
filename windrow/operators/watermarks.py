"""The batch-minimum watermark, evaluated exactly for each hit.

In arrival order, each hit with an event time at or after its batch minimum proposes that minimum as
a candidate watermark. The watermark never decreases. A hit is late if its window ends at or before
the watermark set by the preceding hits.

A naive implementation is a sequential scan. However, a hit is late if and only if it arrives after
the hit that closed its window, and those closing hits can be found by aggregation, one row per
window. Detecting late hits therefore requires neither a sort nor a shuffle of the hits.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.frames import cached
from windrow.functions.times import DAY, floor_to_window
from windrow.operators.batches import arrival_sequence_number
from windrow.operators.joins import lookup_join
from windrow.operators.running import with_running_aggregate

# Sentinel earlier than any event time, so it closes no window.
NO_WATERMARK = -(2**62)


def candidate_watermark() -> Column:
    """Return a hit's candidate watermark in epoch seconds, or null if it has none."""
    batch_min = F.col("batch_min_s")
    return F.when(F.col("event_s") >= batch_min, batch_min)


def find_window_closings(
    hits: DataFrame, seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Find ``closed_at`` per ``window_s``: the arrival sequence number of its closing hit, if any.

    The closing hit is the first whose candidate watermark falls in a later window. With ``by``,
    each group has its own watermark.
    """

    def build_marker(time: Column | str, arrival_seq: Column) -> Column:
        return F.struct(
            floor_to_window(time, seconds).alias("window_s"),
            arrival_seq.alias("offered_at"),
        )

    markers = F.array(
        build_marker("event_s", F.lit(None)),
        build_marker(candidate_watermark(), arrival_sequence_number()),
    )
    windows = (
        hits.select(*by, F.inline(markers))
        .filter(F.isnotnull("window_s"))
        .groupBy(*by, "window_s")
        .agg(F.min("offered_at").alias("offered_at"))
    )
    latest_first = -F.col("window_s")
    bucketed = windows.withColumn("block", floor_to_window(latest_first, DAY))
    return with_running_aggregate(
        bucketed, "closed_at", F.min, F.col("offered_at"), order=[latest_first], by=by
    ).drop("offered_at")


def mark_late(
    hits: DataFrame,
    closings: DataFrame,
    seconds: int,
    by: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Add ``window_s`` and flags for whether the window is ever ``closed`` and the hit is ``late``.

    ``size`` is the size of ``closings`` in bytes, if known.
    """
    windowed = hits.withColumn("window_s", floor_to_window("event_s", seconds))
    is_closed = F.isnotnull("closed_at")
    flags = {
        "closed": is_closed,
        "late": is_closed & (arrival_sequence_number() > F.col("closed_at")),
    }
    return lookup_join(windowed, closings, [*by, "window_s"], size).withColumns(flags)


@contextmanager
def timely_hits(
    hits: DataFrame, seconds: int, by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the hits that are not late. ``hits`` is read twice, so it should be materialized."""
    with cached(find_window_closings(hits, seconds, by)) as closings:
        flagged = mark_late(hits, closings, seconds, by)
        yield flagged.filter(~F.col("late")).select(*hits.columns)
