"""Rebatch each shard's log groups into fetches with a fixed number of groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.operators.batches import with_sizes
from windrow.operators.joins import broadcast_if_small
from windrow.operators.running import (
    with_row_number,
    with_range_block,
    with_running_aggregate,
)
from windrow.scratch import ScratchTable, materialize

FETCH_KEY = ("shard", "fetch_no")

# Target number of logs plus groups per task: 100 MB at 0.5 KB each.
TASK_VOLUME = 200_000


def plan_fetches(batches: DataFrame, groups_per_fetch: int) -> ScratchTable:
    """Assign batch slices to fetches using only the batch sizes, returning one row per slice.

    A slice spans ``length`` groups starting at ``group_pos``. Its fetch has a 1-based ``fetch_no``
    within the shard and a 0-based global index, ``place``, ordered by each fetch's first group.
    The table's measures are the number of ``fetches`` and the ``volume`` (logs plus groups).
    """
    sizes = with_sizes(batches).select("batch_id", "shard", "n_groups", "n_logs")
    volume = F.zeroifnull(F.sum(F.col("n_groups") + F.col("n_logs")))
    batch_start = F.zeroifnull("groups_before")
    batch_end = batch_start + F.col("n_groups")
    fetch_end = F.col("fetch_no") * groups_per_fetch
    first_fetch = F.floor(batch_start / groups_per_fetch) + 1
    last_fetch = F.ceil(batch_end / groups_per_fetch)
    slice_start = F.greatest(batch_start, fetch_end - groups_per_fetch)

    with materialize(
        sizes.filter(F.col("n_groups") > 0), "sizes", volume=volume
    ) as non_empty:
        blocks = with_range_block(non_empty.rows.drop("n_logs"), "batch_id")
        batch_offsets = with_running_aggregate(
            blocks,
            "groups_before",
            F.sum,
            F.col("n_groups"),
            order=["batch_id"],
            by=["shard"],
        )
        slices = batch_offsets.withColumn(
            "fetch_no", F.explode(F.sequence(first_fetch, last_fetch))
        ).select(
            "batch_id",
            *FETCH_KEY,
            (slice_start - batch_start).cast("int").alias("group_pos"),
            (F.least(batch_end, fetch_end) - slice_start).cast("int").alias("length"),
            (slice_start % groups_per_fetch == 0).alias("opens_fetch"),
        )
        slices_table = materialize(slices, "pieces")
    with slices_table:
        fetch_indexes = with_row_number(
            slices_table.rows.filter("opens_fetch"), "place", ["batch_id", "group_pos"]
        )
        plan = slices_table.rows.join(
            fetch_indexes.select(*FETCH_KEY, "place"), list(FETCH_KEY)
        )
        totals = {
            "fetches": F.count_if("opens_fetch"),
            "volume": F.lit(non_empty.measures["volume"]),
        }
        return materialize(plan, "fetch-plan", **totals)


def assemble_fetches(batches: DataFrame, plan: ScratchTable) -> DataFrame:
    """Build one row per planned fetch, with its ``log_groups`` and its first group's position.

    ``ingest_time`` comes from the fetch's first batch. No aggregation group exceeds one fetch.
    Each partition holds a contiguous range of ``place`` values, so the result can be written in
    that order without shuffling the logs again.
    """
    num_partitions = plan.measures["volume"] // TASK_VOLUME + 1
    partition_id = (
        (F.col("place") * num_partitions / max(plan.measures["fetches"], 1))
        .cast("int")
        .alias("task")
    )
    groups = F.slice("log_groups", F.col("group_pos") + 1, "length").alias("groups")
    joined = batches.drop("shard").join(
        broadcast_if_small(plan.rows, plan.size), "batch_id"
    )
    slices = joined.select(
        partition_id,
        "place",
        *FETCH_KEY,
        "batch_id",
        "group_pos",
        "ingest_time",
        groups,
    )
    by_fetch = slices.repartitionById(num_partitions, "task").groupBy(
        "task", "place", *FETCH_KEY
    )
    slice_list = F.collect_list(
        F.struct("batch_id", "group_pos", "ingest_time", "groups")
    )
    sorted_slices = F.array_sort(
        slice_list, lambda a, b: F.when(a.batch_id < b.batch_id, -1).otherwise(1)
    )
    fetches = by_fetch.agg(sorted_slices.alias("pieces"))
    first_slice = F.col("pieces")[0]
    return fetches.select(
        *FETCH_KEY,
        "place",
        first_slice.batch_id.alias("first_batch_id"),
        first_slice.group_pos.alias("first_group_pos"),
        first_slice.ingest_time.alias("ingest_time"),
        F.flatten("pieces.groups").alias("log_groups"),
    )
