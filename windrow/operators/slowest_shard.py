"""The slowest-shard watermark: the minimum watermark across non-idle shards.

The *clock* is the maximum ingest time so far. A batch keeps its shard active until the clock
advances by more than the idle timeout. Each shard has its own batch-minimum watermark. The minimum
across active shards becomes a candidate for the job's watermark when each batch arrives, and again
when a hit advances a shard's watermark.

This requires an ordered scan of all batches, with two state values per shard. The batches are split
into blocks, an aggregation finds each block's initial state, and blocks are scanned in parallel.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.operators.batches import position_in_batch
from windrow.operators.running import with_range_block
from windrow.operators.watermarks import NO_WATERMARK, candidate_watermark

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_STATE_SCHEMA = "shard BIGINT, clock_us BIGINT, watermark_s BIGINT"

_SCAN_RESULT_SCHEMA = f"{SHARD_STATE_SCHEMA}, batch_id BIGINT, offered_at BIGINT, before_s BIGINT, after_s BIGINT"


def get_batch_watermark_candidates(logs: DataFrame) -> DataFrame:
    """Return each batch's candidate shard watermark and the position of the hit that proposes it.

    ``logs`` must have at least one row per batch, with ``ingest_us``; only hits have ``event_s``.
    """
    return logs.groupBy("batch_id", "shard", "ingest_us").agg(
        F.max(candidate_watermark()).alias("watermark_s"),
        F.min(F.when(candidate_watermark().isNotNull(), position_in_batch())).alias(
            "offered_at"
        ),
    )


def scan_shards(
    batches: DataFrame, shard_states: DataFrame | None, idle_seconds: int
) -> DataFrame:
    """Scan materialized :func:`get_batch_watermark_candidates` rows, starting at ``shard_states``.

    Each batch gets its shard's updated state, and the minimum active watermark before and after its
    candidate is applied (``before_s``, ``after_s``). Prior state is also passed through, in rows
    with a null ``batch_id``.
    """
    df = with_range_block(batches, "batch_id").withColumnRenamed(
        "ingest_us", "clock_us"
    )
    if shard_states is not None:
        df = df.unionByName(
            shard_states.withColumn("block", F.lit(-1)), allowMissingColumns=True
        )
    block_window = Window.partitionBy("block").orderBy("batch_id", "clock_us")
    with_clock = df.withColumn("clock_us", F.max("clock_us").over(block_window))

    def scan(block: pa.Table) -> pa.Table:
        return _scan_block(block, idle_seconds * 10**6)

    seeded = df.unionByName(
        _get_initial_block_states(with_clock), allowMissingColumns=True
    )
    return seeded.groupBy("block").applyInArrow(scan, _SCAN_RESULT_SCHEMA)


def get_latest_shard_states(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest clock and watermark for each shard."""
    max_aggs = [F.max(name).alias(name) for name in ("clock_us", "watermark_s")]
    return df.groupBy("shard", *extra_keys).agg(*max_aggs)


def get_job_watermark_candidates(scan_results: DataFrame) -> DataFrame:
    """Return the job's candidate watermarks as synthetic hits that each propose their own time."""

    def build_hit(position: Column, watermark_col: str) -> Column:
        return F.struct(
            F.shiftright(position, 31).alias("group_pos"),
            position.bitwiseAND(2**31 - 1).alias("log_pos"),
            F.col(watermark_col).alias("event_s"),
            F.col(watermark_col).alias("batch_min_s"),
        )

    arrival_hit = build_hit(F.lit(-1).cast("bigint"), "before_s")
    candidates = F.inline(
        F.array(arrival_hit, build_hit(F.col("offered_at"), "after_s"))
    )
    return (
        scan_results.select("batch_id", candidates)
        .dropna()
        .filter(F.col("event_s") > NO_WATERMARK)
    )


def _get_initial_block_states(with_clock: DataFrame) -> DataFrame:
    """Return each block's initial state for every shard seen in earlier blocks.

    The window functions run over one row per block and shard, regardless of the number of batches.
    """
    preceding_blocks = Window.orderBy("block").rangeBetween(
        Window.unboundedPreceding, -1
    )
    shard_window = Window.partitionBy("shard").orderBy("block")
    last_block = F.max("block").over(Window.partitionBy())
    states = get_latest_shard_states(with_clock, "block").select(
        "shard",
        "block",
        F.greatest("clock_us", F.max("clock_us").over(preceding_blocks)).alias(
            "clock_us"
        ),
        F.max("watermark_s").over(shard_window).alias("watermark_s"),
        F.coalesce(F.lead("block").over(shard_window), last_block).alias("holds_until"),
    )
    following_blocks = F.sequence(F.col("block") + 1, "holds_until")
    carried_states = states.filter(F.col("holds_until") > F.col("block"))
    return carried_states.withColumn("block", F.explode(following_blocks)).drop(
        "holds_until"
    )


def _scan_block(block: pa.Table, idle_us: int) -> pa.Table:
    """Scan one block, processing its initial state rows first, in clock order."""
    sort_keys = [("batch_id", "ascending"), ("clock_us", "ascending")]
    block = block.sort_by(sort_keys, null_placement="at_start")
    shards = block["shard"].to_numpy()
    clocks = np.maximum.accumulate(block["clock_us"].to_numpy())
    watermarks = block["watermark_s"].fill_null(NO_WATERMARK).to_numpy().copy()
    min_before, min_after = np.full((2, len(block)), np.iinfo(np.int64).max)
    for shard in np.unique(shards):
        shard_mask = shards == shard
        last_seen_us = np.maximum.accumulate(
            np.where(shard_mask, clocks, clocks[0] - idle_us - 1)
        )
        is_active = clocks - last_seen_us <= idle_us
        shard_watermarks = np.maximum.accumulate(
            np.where(shard_mask, watermarks, NO_WATERMARK)
        )
        np.minimum(
            min_before,
            np.append(NO_WATERMARK, shard_watermarks[:-1]),
            out=min_before,
            where=is_active,
        )
        np.minimum(min_after, shard_watermarks, out=min_after, where=is_active)
        watermarks[shard_mask] = shard_watermarks[shard_mask]
    state = {"shard": shards, "clock_us": clocks, "watermark_s": watermarks}
    positions = {name: block[name] for name in ("batch_id", "offered_at")}
    return pa.table(
        {**state, **positions, "before_s": min_before, "after_s": min_after}
    )
