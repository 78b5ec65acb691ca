"""Repair a backfilled count table by replaying the logs from a point in time."""

from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow import storage
from windrow.frames import build_range_filter
from windrow.functions.times import MINUTE, timestamp_literal
from windrow.jobs.backfill import backfill_hit_counts
from windrow.operators.batches import get_first_deliveries, find_redeliveries
from windrow.operators.counts import (
    PARTIAL_COUNT_SCHEMA,
    WINDOW_KEY,
    compute_partial_counts,
    partial_count_merge_aggs,
)
from windrow.operators.hits import Target, extract_hits
from windrow.operators.joins import broadcast_if_small
from windrow.operators.windows import with_window_end
from windrow.scratch import materialize, create_scratch_dir
from windrow.sinks.keyed import KeyedTable
from windrow.sinks.tables import replace_days
from windrow.sources.files import FileSource
from windrow.sources.positions import FromTime, cursor_pushdown_filter, read_log_batches
from windrow.streaming.run import StreamRun, finish

# Partitions written only by a backfill have no ``replayed`` column, so it is read as null.
_TABLE_SCHEMA = """
    window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, path STRING, key INT, count BIGINT,
    timestamp BIGINT, replayed BOOLEAN, window_date DATE
"""


@dataclass(frozen=True)
class ReplayableCounts:
    """The date-partitioned table written by ``backfill_hit_counts``, with row-level repair."""

    spark: SparkSession
    path: str
    window_seconds: int = MINUTE

    def fill(self, logs: FileSource, target: Target) -> None:
        """Backfill from all batches, including redeliveries, unless already populated."""
        if not storage.list_dir(self.spark, self.path):
            backfill_hit_counts(
                logs, target, self.path, window_seconds=self.window_seconds
            )

    def replay(self, logs: FileSource, target: Target, start_time: datetime) -> None:
        """Replay first deliveries from ``start_time`` onward and upsert the recomputed counts.

        Windows that start before ``start_time`` would be incomplete and are left unchanged. The
        replay uses its own checkpoint and is applied only once complete, so it neither interferes
        with a live job nor exposes partial counts. It skips older logs and overwrites only the
        affected date partitions. The operation is idempotent.
        """
        storage.claim(self.spark, self.path, *astuple(target), self.window_seconds)
        updates = with_window_end(
            self._recount(logs, target, start_time), self.window_seconds
        )
        dates = updates.select(
            F.col("window_start").cast("date").cast("string")
        ).distinct()
        affected = self._table().filter(
            F.col("window_date").isin([d for (d,) in dates.collect()])
        )
        unchanged = affected.drop("window_date").join(
            updates, list(WINDOW_KEY), "left_anti"
        )
        repaired = unchanged.unionByName(updates.withColumn("replayed", F.lit(True)))
        with materialize(
            repaired.select(*updates.columns, "replayed"), "repaired"
        ) as staged:
            replace_days(staged.rows, self.path)

    def read(self) -> DataFrame:
        """Return ``count`` and ``origin`` (``first`` or ``replay``) per window, path and key."""
        origin = F.when(F.col("replayed"), "replay").otherwise("first")
        return self._table().select(*WINDOW_KEY, "count", origin.alias("origin"))

    def _table(self) -> DataFrame:
        return self.spark.read.schema(_TABLE_SCHEMA).parquet(self.path)

    def _recount(
        self, logs: FileSource, target: Target, start_time: datetime
    ) -> DataFrame:
        scratch_dir = create_scratch_dir(self.spark, "replay")
        counts = KeyedTable(
            self.spark,
            f"{scratch_dir}/new",
            PARTIAL_COUNT_SCHEMA,
            WINDOW_KEY,
            partial_count_merge_aggs(),
        )
        hits = extract_hits(_stream_first_deliveries_since(logs, start_time), target)
        is_complete = F.col("window_start") >= timestamp_literal(start_time)
        query = StreamRun(f"{scratch_dir}/checkpoint", drain=True).merge_partials(
            hits.select("batch_id", "path", "key", "event_s", "batch_min_s"),
            lambda df: compute_partial_counts(df, self.window_seconds).filter(
                is_complete
            ),
            counts,
        )
        finish(query)
        return counts.read().drop("first_batch_id")


def _stream_first_deliveries_since(logs: FileSource, start_time: datetime) -> DataFrame:
    """Stream the currently stored batches from ``start_time`` onward, excluding redeliveries.

    The original delivery may predate ``start_time``. It has the same cursor as its redelivery, so
    each shard is only scanned from its minimum replayed cursor.
    """
    replayed = read_log_batches(logs, FromTime(start_time))
    in_replay_range = build_range_filter(replayed, "batch_id")
    replayed = replayed.filter(in_replay_range)
    min_cursors = dict(replayed.groupBy("shard").agg(F.min("cursor_pos")).collect())
    deliveries = logs.table().filter(
        cursor_pushdown_filter(min_cursors, other_shards=False)
    )
    redeliveries = materialize(
        find_redeliveries(replayed, get_first_deliveries(deliveries)), "redeliveries"
    )
    return (
        read_log_batches(logs, FromTime(start_time), stream=True)
        .filter(in_replay_range)
        .join(
            broadcast_if_small(redeliveries.rows, redeliveries.size),
            "batch_id",
            "left_anti",
        )
    )
