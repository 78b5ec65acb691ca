"""Jobs that commit, reset and resume from consumer group offsets."""

import uuid
from dataclasses import astuple
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow import schemas, storage
from windrow.functions.times import MINUTE, timestamp_literal
from windrow.operators.consumers import plan_offset_reset
from windrow.operators.counts import (
    PARTIAL_COUNT_SCHEMA,
    WINDOW_KEY,
    compute_partial_counts,
    partial_count_merge_aggs,
)
from windrow.operators.hits import Target, extract_hits
from windrow.operators.joins import broadcast_if_small
from windrow.scratch import materialize
from windrow.sinks.destination import Destination, FileSink
from windrow.sinks.keyed import KeyedTable
from windrow.sources.files import FileSource
from windrow.sources.positions import (
    FromCheckpoint,
    get_group_positions,
    filter_by_ingest_time,
    cursor_pushdown_filter,
    read_log_batches,
)
from windrow.streaming.carried import StateMetadata
from windrow.streaming.run import MicroBatch, RunReport, StreamRun, finish

_RANGE_SCHEMA = (
    "shard BIGINT, low BIGINT, high BIGINT, since TIMESTAMP_NTZ, first_id BIGINT"
)


class PositionsMovedError(ValueError):
    """Raised when a consumer group's offsets changed in a way that would cause incorrect counts."""


class PositionTable:
    """A writable table of offsets, with one row per consumer group and shard."""

    def __init__(self, spark: SparkSession, path: str):
        keys = ["consumer_group", "shard"]
        self.spark = spark
        self._table = KeyedTable(
            spark, path, schemas.CONSUMER_CHECKPOINTS, keys, keep_history=True
        )
        self._forgetful = KeyedTable(spark, path, schemas.CONSUMER_CHECKPOINTS, keys)

    def copy_from(self, checkpoints: DataFrame) -> None:
        """Initialize the table from exported offsets, unless it is already populated."""
        if self._table.is_new():
            self._table.upsert(checkpoints, "copied")

    def read(self) -> DataFrame:
        """Return the current offsets."""
        return self._table.read()

    def cursors(self, group: str) -> dict[int, int]:
        """Return a group's offsets by shard, omitting shards without an offset."""
        return dict(get_group_positions(self.read(), group).dropna().collect())

    def has(self, label: str) -> bool:
        """Return whether offsets were committed under this label."""
        return self._table.has(label)

    def store(
        self, group: str, positions: DataFrame, label: str, *, lasting: bool = True
    ) -> None:
        """Upsert a group's ``cursor_pos`` for the given shards, leaving other rows unchanged.

        With ``lasting=False``, the label expires after several more commits, so that a job that
        commits in every micro-batch does not grow the directory without bound.
        """
        commit_cols = {
            "consumer_group": F.lit(group),
            "updated_at": timestamp_literal(datetime.now(UTC)),
        }
        (self._table if lasting else self._forgetful).upsert(
            positions.withColumns(commit_cols), label
        )


class ConsumerGroupProgress:
    """Commits a streaming job's consumer group offsets so that lag reports show its progress.

    The job's checkpoint determines what it reads, and published windows cannot be retracted. The
    job therefore fails if the offsets were modified externally since its last commit.
    """

    def __init__(self, positions: PositionTable, group: str, checkpoint: str):
        self._spark = positions.spark
        self._positions = positions
        self._group = group
        self._checkpoint = checkpoint
        self._moves = StateMetadata(f"{checkpoint}/group_moves")

    def opening(self) -> FromCheckpoint:
        """Return the starting offsets, which are saved on the first run and reused on restart."""
        path = f"{self._checkpoint}/opening_positions"
        storage.publish_once(self._positions.read(), path)
        starting_offsets = self._spark.read.schema(
            schemas.CONSUMER_CHECKPOINTS
        ).parquet(path)
        return FromCheckpoint(starting_offsets, self._group)

    def begin(self, destination: Destination) -> None:
        """Fail if the offsets changed externally or another checkpoint owns the output path."""
        storage.claim(self._spark, f"{self._checkpoint}/group", self._group)
        self._unmoved_cursors()
        if isinstance(destination, FileSink):
            id_path = f"{self._checkpoint}/identity"
            storage.publish_metadata(self._spark, id_path, uuid.uuid4().hex)
            storage.claim(
                self._spark,
                destination.path,
                storage.read_metadata(self._spark, id_path),
            )

    def advance(self, batches: DataFrame, micro_batch: MicroBatch) -> None:
        """Advance each shard's offset past the given log batches. Offsets never decrease."""
        current = self._unmoved_cursors()
        end_offsets = batches.groupBy("shard").agg(F.max("cursor_pos") + 1).collect()
        updates = {
            shard: end
            for shard, end in end_offsets
            if shard not in current or end > current[shard]
        }
        commit = {
            "label": micro_batch.label,
            "before": [*current.items()],
            "moved": [*updates.items()],
        }
        self._moves.save(self._spark, commit, micro_batch)
        if updates:
            arrow_table = pa.table(
                {"shard": list(updates), "cursor_pos": list(updates.values())}
            )
            updates_df = self._spark.createDataFrame(arrow_table).coalesce(1)
            self._positions.store(
                self._group, updates_df, micro_batch.label, lasting=False
            )

    def _unmoved_cursors(self) -> dict[int, int]:
        if commit := self._moves.latest(self._spark):
            is_committed = self._positions.has(commit["label"])
            expected = dict(
                commit["before"] + (commit["moved"] if is_committed else [])
            )
        else:
            starting_offsets = get_group_positions(
                self.opening().checkpoints, self._group
            )
            expected = dict(starting_offsets.dropna().collect())
        if self._positions.cursors(self._group) != expected:
            raise PositionsMovedError(
                f"the group {self._group} is not where the job of {self._checkpoint} left it; to"
                " read from its new positions, start with a new checkpoint and a new index"
            )
        return expected


def reset_positions(
    batches: DataFrame,
    shards: DataFrame,
    positions: PositionTable,
    group: str,
    timestamp: datetime,
    *,
    all_shards: bool = False,
) -> DataFrame:
    """Reset a group's offsets to ``timestamp`` and return the old and new offsets.

    Only the lowest listed shard is reset unless ``all_shards`` is set.
    """
    lazy_plan = plan_offset_reset(
        batches, shards, positions.read(), group, timestamp, all_shards=all_shards
    )
    plan = materialize(lazy_plan, "reset").rows
    old = F.col("old_cursor")
    new = F.col("new_cursor")
    updates = plan.filter(~new.eqNullSafe(old)).select("shard", new.alias("cursor_pos"))
    positions.store(group, updates, f"reset-{uuid.uuid4().hex}")
    return plan


class IncrementalCounts:
    """Counts updated incrementally from a consumer group's unread batches.

    Each run records its offset range per shard, updates the counts, and only then commits the new
    offsets. After a failure, the next call resumes the same range, so no batch is double-counted
    or skipped even if new data has arrived. The ranges are pushed down to the scan to skip older
    files. A run fails if the group was rewound into an already counted range, or if the target
    path, parameter or window size has changed.
    """

    def __init__(self, spark: SparkSession, path: str, window_seconds: int = MINUTE):
        self._spark = spark
        self._path = path
        self._seconds = window_seconds
        self._ranges = f"{path}/ranges"
        self._checkpoints = f"{path}/checkpoints"
        self._table = KeyedTable(
            spark,
            f"{path}/counts",
            PARTIAL_COUNT_SCHEMA,
            WINDOW_KEY,
            partial_count_merge_aggs(),
        )

    def run(
        self, logs: FileSource, target: Target, positions: PositionTable, group: str
    ) -> RunReport | None:
        """Process unread batches; if there are none, write nothing and return None."""
        storage.claim(self._spark, self._path, group, *astuple(target), self._seconds)
        label = self._unfinished_run(positions) or self._begin_run(
            logs, positions, group
        )
        if label is None:
            return None
        ranges = self._read_ranges(label)
        range_rows = ranges.collect()
        recent_batches = (
            filter_by_ingest_time(logs.stream(), min(row.since for row in range_rows))
            .filter(F.col("batch_id") >= min(row.first_id for row in range_rows))
            .filter(
                cursor_pushdown_filter(
                    {row.shard: row.low for row in range_rows}, other_shards=False
                )
            )
        )
        in_range = F.col("cursor_pos").between(F.col("low"), F.col("high"))
        batches_in_range = recent_batches.join(
            broadcast_if_small(ranges), "shard"
        ).filter(in_range)
        hits = extract_hits(batches_in_range, target)
        query = StreamRun(f"{self._checkpoints}/{label}", drain=True).merge_partials(
            hits.select("batch_id", "path", "key", "event_s", "batch_min_s"),
            lambda batch_df: compute_partial_counts(batch_df, self._seconds),
            self._table,
        )
        report = finish(query)
        positions.store(
            group, ranges.withColumn("cursor_pos", F.col("high") + 1), label
        )
        return report

    def read(self) -> DataFrame:
        """Return the ``count`` and ``timestamp`` per window, path and key across all runs."""
        return self._table.read().drop("first_batch_id")

    def _read_ranges(self, *labels: str) -> DataFrame:
        paths = (f"{self._ranges}/{label}" for label in labels)
        return self._spark.read.schema(_RANGE_SCHEMA).parquet(*paths)

    def _unfinished_run(self, positions: PositionTable) -> str | None:
        runs = storage.list_dir(self._spark, self._ranges)
        return runs[-1] if runs and not positions.has(runs[-1]) else None

    def _begin_run(
        self, logs: FileSource, positions: PositionTable, group: str
    ) -> str | None:
        unread_batches = read_log_batches(logs, FromCheckpoint(positions.read(), group))
        if unread_batches.isEmpty():
            return None
        ranges = unread_batches.groupBy("shard").agg(
            F.min("cursor_pos").alias("low"),
            F.max("cursor_pos").alias("high"),
            F.min("ingest_time").alias("since"),
            F.min("batch_id").alias("first_id"),
        )
        if previous_runs := storage.list_dir(self._spark, self._ranges):
            self._refuse_overlap(ranges, self._read_ranges(*previous_runs))
        label = f"{len(previous_runs):010d}-{uuid.uuid4().hex}"
        storage.publish_once(ranges, f"{self._ranges}/{label}")
        return label

    def _refuse_overlap(self, ranges: DataFrame, previous_ranges: DataFrame) -> None:
        max_offsets = previous_ranges.groupBy("shard").agg(
            F.max("high").alias("counted")
        )
        overlap = (
            ranges.join(max_offsets, "shard")
            .filter(F.col("low") <= F.col("counted"))
            .first()
        )
        if overlap:
            raise PositionsMovedError(
                f"{self._path} has counted shard {overlap.shard} up to cursor {overlap.counted}; to"
                f" read again from {overlap.low}, use a new table"
            )
