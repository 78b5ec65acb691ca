"""Consumer group and shard reports: volume per start position, consumer lag and offset resets.

Batches are never shuffled by shard alone before they are aggregated, so a hot shard causes no skew.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import timestamp_literal
from windrow.operators.batches import POSITION_COLUMNS, get_first_deliveries, with_sizes
from windrow.operators.joins import is_broadcastable
from windrow.sources.positions import StartPosition, get_group_positions, is_unread

# A consumer's read throughput per shard, in log groups per second.
FETCH_GROUPS_PER_SECOND = 100


def _deduplicate_batches(batches: DataFrame) -> DataFrame:
    return get_first_deliveries(
        with_sizes(batches), "ingest_time", "n_groups", "n_logs"
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def _min_if(condition: Column, column: str) -> Column:
    return F.min(F.when(condition, F.col(column)))


def compute_volumes_by_start_mode(
    batches: DataFrame, start_positions: Sequence[StartPosition]
) -> DataFrame:
    """Compute the deduplicated volume read per start mode and shard, in a single scan."""

    def aggregate_volume(start: StartPosition) -> Column:
        is_included = start.takes()
        return F.struct(
            F.lit(start.mode).alias("start_mode"),
            "shard",
            F.count_if(is_included).alias("batches"),
            _sum_if(is_included, "n_logs").alias("logs"),
            _min_if(is_included, "cursor_pos").alias("first_cursor"),
        )

    deduplicated = _deduplicate_batches(batches)
    for start in start_positions:
        deduplicated = start.prepare(deduplicated)
    shard_volumes = deduplicated.groupBy("shard").agg(
        F.array(*map(aggregate_volume, start_positions)).alias("volumes")
    )
    return shard_volumes.select(F.inline("volumes"))


def compute_consumer_lag(batches: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compute the deduplicated backlog, lag and catch-up time per consumer group and shard.

    Committed offsets split a shard into segments that each group has read either fully or not at
    all. Batches are pre-aggregated per segment, so more groups do not mean more work per batch.
    """
    committed_offsets = checkpoints.select(
        "consumer_group", "shard", F.col("cursor_pos").alias("stored_pos")
    )
    boundaries = committed_offsets.groupBy("shard").agg(
        F.collect_set("stored_pos").alias("cuts")
    )
    if is_broadcastable(committed_offsets):
        boundaries = F.broadcast(boundaries)
    segment_index = F.array_size(
        F.filter("cuts", lambda boundary: boundary <= F.col("cursor_pos"))
    )
    segments = (
        _deduplicate_batches(batches)
        .join(boundaries, "shard", "left")
        .groupBy("shard", segment_index.alias("stretch"))
        .agg(
            F.min("cursor_pos").alias("cursor_pos"),
            F.count("*").alias("n_batches"),
            F.sum("n_groups").alias("n_groups"),
            F.sum("n_logs").alias("n_logs"),
            F.min("ingest_time").alias("oldest"),
            F.max("ingest_time").alias("newest"),
        )
    )

    consumer_groups = committed_offsets.agg(F.collect_set("consumer_group")).scalar()
    is_pending = is_unread()
    lag_seconds = (F.max("newest") - _min_if(is_pending, "oldest")).cast("bigint")
    catch_up_seconds = F.ceil(_sum_if(is_pending, "n_groups") / FETCH_GROUPS_PER_SECOND)
    return (
        segments.withColumn("groups", consumer_groups)
        .withColumn("consumer_group", F.explode("groups"))
        .join(committed_offsets, ["consumer_group", "shard"], "left")
        .groupBy("consumer_group", "shard")
        .agg(
            _sum_if(is_pending, "n_batches").alias("pending_batches"),
            _sum_if(is_pending, "n_logs").alias("pending_logs"),
            F.zeroifnull(lag_seconds).alias("lag_seconds"),
            catch_up_seconds.alias("catch_up_seconds"),
        )
    )


def plan_offset_reset(
    batches: DataFrame,
    shards: DataFrame,
    checkpoints: DataFrame,
    group: str,
    reset_time: datetime,
    *,
    all_shards: bool = False,
) -> DataFrame:
    """Return the group's offset per listed shard before and after a reset to ``reset_time``.

    The target offset is that of the first batch ingested at or after ``reset_time``, or one past
    the shard's end. Only the lowest listed shard is reset unless ``all_shards`` is set, and shards
    without batches are never reset.
    """
    first_cursor = _min_if(
        F.col("ingest_time") >= timestamp_literal(reset_time), "cursor_pos"
    )
    target_cursors = batches.groupBy("shard").agg(
        F.coalesce(first_cursor, F.max("cursor_pos") + 1).alias("time_cursor")
    )
    old_cursor = F.col("stored_pos")
    target_cursor = F.col("time_cursor")
    should_reset = target_cursor.isNotNull()
    if not all_shards:
        should_reset &= F.col("shard") == shards.agg(F.min("shard")).scalar()
    return (
        shards.join(get_group_positions(checkpoints, group), "shard", "left")
        .join(target_cursors, "shard", "left")
        .select(
            "shard",
            old_cursor.alias("old_cursor"),
            target_cursor,
            should_reset.alias("was_reset"),
            F.when(should_reset, target_cursor)
            .otherwise(old_cursor)
            .alias("new_cursor"),
        )
    )


def audit_redeliveries(batches: DataFrame) -> DataFrame:
    """Count each shard's duplicate batches and logs, and positions redelivered with new content."""
    content_hash = F.xxhash64(F.to_json("log_groups"))
    position_stats = (
        with_sizes(batches)
        .withColumn("content", content_hash)
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("n_logs").alias("logs"),
            F.min_by("n_logs", "batch_id").alias("first_logs"),
            (F.min("content") != F.max("content")).alias("changed"),
        )
    )
    return position_stats.groupBy("shard").agg(
        F.sum("deliveries").alias("batches"),
        F.sum(F.col("deliveries") - 1).alias("repeated_batches"),
        F.sum("logs").alias("logs"),
        F.sum(F.col("logs") - F.col("first_logs")).alias("repeated_logs"),
        F.max("deliveries").alias("most_deliveries"),
        F.count_if("changed").alias("changed_positions"),
    )


def summarize_shard_activity(batches: DataFrame) -> DataFrame:
    """Return the batch count, first batch id and ingest time range of each shard with batches."""
    return batches.groupBy("shard").agg(
        F.count("*").alias("batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.min("ingest_time").alias("first_ingest_time"),
        F.max("ingest_time").alias("last_ingest_time"),
    )


def classify_shards(activity: DataFrame, shards: DataFrame) -> DataFrame:
    """Classify shards as ``active``, ``unlisted`` (activity only) or ``idle`` (listed only)."""
    listed_shards = shards.withColumn("listed", F.lit(True))
    presence = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("batches"), "idle")
        .otherwise("active")
    )
    return activity.join(listed_shards, "shard", "full").select(
        "shard",
        presence.alias("presence"),
        "shard_state",
        F.zeroifnull("batches").alias("batches"),
        "first_batch_id",
        "first_ingest_time",
        "last_ingest_time",
    )


def reconcile_consumed_hits(
    initial_checkpoints: DataFrame,
    current_checkpoints: DataFrame,
    group: str,
    reports: DataFrame,
    open_windows: DataFrame,
) -> DataFrame:
    """Return all offsets before and after a streaming job, with a breakdown of the hits consumed.

    ``reports`` and ``open_windows`` come from the job, which consumed as ``group``. Each of its
    hits was dropped as late, has been published, or is buffered in a window that is still open.
    """
    join_keys = ["consumer_group", "shard"]
    old_cursors = initial_checkpoints.select(
        *join_keys, F.col("cursor_pos").alias("old_cursor")
    )
    new_cursors = current_checkpoints.select(
        *join_keys, F.col("cursor_pos").alias("new_cursor")
    )
    consumed = reports.select("shard", F.lit(1).alias("batches"), "hits", "late_hits")
    buffered = open_windows.select("shard", F.col("count").alias("open_hits"))
    metrics = ["batches", "hits", "late_hits", "open_hits"]
    shard_totals = (
        consumed.unionByName(buffered, allowMissingColumns=True)
        .groupBy(F.lit(group).alias("consumer_group"), "shard")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
    )
    published_hits = (F.col("hits") - F.col("late_hits") - F.col("open_hits")).alias(
        "published_hits"
    )
    reconciled = (
        new_cursors.join(old_cursors, join_keys, "left")
        .join(shard_totals, join_keys, "left")
        .fillna(0, metrics)
    )
    return reconciled.select(
        *join_keys,
        "old_cursor",
        "new_cursor",
        "batches",
        "late_hits",
        published_hits,
        "open_hits",
    )
