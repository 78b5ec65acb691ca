"""Sessionization of each client's hits by an inactivity gap.

Time is bucketed into slots as long as the gap, so all of a client's hits in one slot belong to the
same session. Hits are pre-aggregated per client, slot and key. These rows merge in any order, which
lets a stream accept arbitrarily late hits and spreads a crawler's skewed traffic over tasks by key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.frames import alias_columns, hash_prefixed_window
from windrow.functions.times import from_seconds, floor_to_window

DEFAULT_GAP_SECONDS = 1800

ACTIVITY_KEY = ("client_ip", "slot_s", "key")
ACTIVITY_SCHEMA = """
    client_ip STRING, slot_s BIGINT, key INT, first_s BIGINT, last_s BIGINT, hits BIGINT
"""


def activity_merge_aggs() -> dict[str, Column]:
    """Return the aggregate expressions that merge ``ACTIVITY_SCHEMA`` rows."""
    return {
        "first_s": F.min("first_s"),
        "last_s": F.max("last_s"),
        "hits": F.sum("hits"),
    }


def aggregate_client_activity(
    hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Aggregate hits with a non-null ``client_ip`` into ``ACTIVITY_SCHEMA`` rows."""
    slot = floor_to_window("event_s", gap_seconds).alias("slot_s")
    aggs = {
        "first_s": F.min("event_s"),
        "last_s": F.max("event_s"),
        "hits": F.count("*"),
    }
    client_hits = hits.filter(F.isnotnull("client_ip"))
    return client_hits.groupBy("client_ip", slot, "key").agg(*alias_columns(aggs))


def sessionize(
    activity: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Group :func:`aggregate_client_activity` rows into sessions with hit and distinct key counts.

    Distinct counts are exact: a key is new to a session if the client last used it in a slot before
    the session began. Keys can therefore be counted per slot and previous slot before a client's
    rows are shuffled to one task, whose input grows with history length, not traffic volume.
    """
    previous_slot = F.lag("slot_s").over(
        hash_prefixed_window("client_ip", "key").orderBy("slot_s")
    )
    spans = (
        activity.withColumn("last_use_s", previous_slot)
        .groupBy("client_ip", "slot_s", "last_use_s")
        .agg(F.count("*").alias("keys"), *alias_columns(activity_merge_aggs()))
    )

    client_window = hash_prefixed_window("client_ip").orderBy("first_s")
    preceding = client_window.rowsBetween(Window.unboundedPreceding, -1)
    within_gap = F.col("first_s") - F.max("last_s").over(preceding) <= gap_seconds
    with_boundaries = spans.withColumn(
        "opened_s", F.when(within_gap, None).otherwise(F.col("first_s"))
    )
    sessionized = with_boundaries.withColumn(
        "start_s", F.max("opened_s").over(client_window)
    )

    seen_in_session = F.col("last_use_s") >= floor_to_window("start_s", gap_seconds)
    return sessionized.groupBy(
        "client_ip", from_seconds("start_s").alias("session_start")
    ).agg(
        from_seconds(F.max("last_s")).alias("session_end"),
        F.sum("hits").alias("hits"),
        F.sum(F.when(seen_in_session, 0).otherwise(F.col("keys"))).alias(
            "distinct_keys"
        ),
    )
