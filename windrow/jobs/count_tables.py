"""Count tables continuously updated from a stream of log batches, including open windows.

Each class manages a table at ``path``: ``start`` launches the streaming query that updates it, and
``read`` returns its current contents.
"""

import logging
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windrow import storage
from windrow.frames import estimate_size_bytes
from windrow.functions.times import MINUTE, from_seconds, floor_to_window
from windrow.operators import windows
from windrow.operators.batches import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    OutOfOrderBatchError,
    get_first_deliveries,
    is_first_in_batch,
    find_redeliveries,
)
from windrow.operators.counts import COUNT_SCHEMA, WINDOW_KEY, count_hits
from windrow.operators.hits import Target, extract_hits, is_hit, classify_logs
from windrow.operators.joins import broadcast_if_small, lookup_join
from windrow.operators.watermarks import candidate_watermark, timely_hits
from windrow.scratch import materialize
from windrow.sinks.keyed import KeyedTable
from windrow.streaming.carried import StateTable
from windrow.streaming.run import MicroBatch, StreamRun

log = logging.getLogger(__name__)

_DELIVERY_SCHEMA = "batch_id BIGINT, shard BIGINT, cursor_pos BIGINT"
_WATERMARK_SCHEMA = "shard BIGINT, watermark_s BIGINT, last_batch_id BIGINT"
_SHARD_STATE_COLUMNS = ("watermark_s", "last_batch_id")


def _validate_batch_order(out_of_order: DataFrame) -> None:
    """Raise ``OutOfOrderBatchError`` for the lowest ``batch_id`` in ``out_of_order``, if any."""
    (first_violation,) = out_of_order.agg(
        F.min(F.struct("batch_id", "last_batch_id"))
    ).first()
    if first_violation:
        raise OutOfOrderBatchError(*first_violation)


class LiveCounts:
    """Counts per window, path and key, where late hits update past windows.

    Each micro-batch's counts are merged into the table, so the stream itself is stateless.
    """

    def __init__(self, spark: SparkSession, path: str, window_seconds: int = MINUTE):
        schema = f"{COUNT_SCHEMA}, first_event_time TIMESTAMP_NTZ, last_event_time TIMESTAMP_NTZ"
        merge_aggs = {
            "count": F.sum("count"),
            "first_event_time": F.min("first_event_time"),
            "last_event_time": F.max("last_event_time"),
        }
        self._table = KeyedTable(spark, path, schema, WINDOW_KEY, merge_aggs)
        self._seconds = window_seconds

    def start(
        self, batches: DataFrame, target: Target, run: StreamRun
    ) -> StreamingQuery:
        """Start upserting changed rows."""
        self._table.claim(*astuple(target), self._seconds)
        aggs = {
            "count": F.count("*"),
            "first_event_time": from_seconds(F.min("event_s")),
            "last_event_time": from_seconds(F.max("event_s")),
        }
        return run.merge_partials(
            extract_hits(batches, target).select("path", "key", "event_s"),
            lambda hits: windows.aggregate_tumbling_windows(
                hits, self._seconds, ["path", "key"], aggs
            ),
            self._table,
        )

    def read(self) -> DataFrame:
        """Return the counts with their first and last event times."""
        return self._table.read()


class SlidingCounts:
    """Sliding-window counts per key across all path variants. Late hits are never dropped."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = 5 * MINUTE,
        slide_seconds: int = MINUTE,
    ):
        schema = "window_start TIMESTAMP_NTZ, key INT, count BIGINT"
        keys = ["window_start", "key"]
        self._table = KeyedTable(spark, path, schema, keys, {"count": F.sum("count")})
        self._seconds = window_seconds
        self._step = slide_seconds

    def start(
        self, batches: DataFrame, target: Target, run: StreamRun
    ) -> StreamingQuery:
        """Start adding each micro-batch's hits to the windows that contain them."""
        self._table.claim(*astuple(target), self._seconds, self._step)
        return run.merge_partials(
            extract_hits(batches, target).select("key", "event_s"),
            lambda hits: windows.count_per_sliding_window(
                hits, self._seconds, self._step, ["key"]
            ),
            self._table,
        )

    def read(self) -> DataFrame:
        """Return the ``count`` per window and key."""
        return windows.with_window_end(self._table.read(), self._seconds)


class ShardWatermarkCounts:
    """Counts with a per-shard batch-minimum watermark, evaluated for each individual hit.

    Faster shards never cause a lagging shard's hits to be dropped. Hits are never grouped by shard
    alone, so a skewed shard is still distributed across all tasks.
    """

    def __init__(self, spark: SparkSession, path: str, window_seconds: int = MINUTE):
        schema = f"{COUNT_SCHEMA}, shard BIGINT"
        keys = [*WINDOW_KEY, "shard"]
        self._table = KeyedTable(spark, path, schema, keys, {"count": F.sum("count")})
        self._seconds = window_seconds

    def start(
        self, batches: DataFrame, target: Target, run: StreamRun
    ) -> StreamingQuery:
        """Start counting; the job fails if a shard's hits arrive out of batch order."""
        self._table.claim(*astuple(target), self._seconds)
        watermarks = StateTable(f"{run.checkpoint}/watermarks", _WATERMARK_SCHEMA)
        required_cols = [
            *ARRIVAL_ORDER,
            "shard",
            "path",
            "key",
            "event_s",
            "batch_min_s",
        ]
        hits = extract_hits(batches, target).select(*required_cols)
        return run.each_cycle(hits, partial(self._run_cycle, watermarks))

    def read(self) -> DataFrame:
        """Return the ``count`` and number of contributing ``shards`` per window, path and key."""
        by_window_key = self._table.read().groupBy(*WINDOW_KEY)
        n_shards = F.count("*").cast("int")
        return by_window_key.agg(
            F.sum("count").alias("count"), n_shards.alias("shards")
        )

    def _run_cycle(
        self, watermarks: StateTable, batch_df: DataFrame, micro_batch: MicroBatch
    ) -> None:
        with materialize(batch_df, "cycle") as staged:
            hits = staged.rows
            candidates = hits.select("shard", candidate_watermark(), "batch_id").toDF(
                "shard", *_SHARD_STATE_COLUMNS
            )
            previous_state = watermarks.before(hits.sparkSession, micro_batch)
            if previous_state is not None:
                candidates = candidates.unionByName(previous_state)
                window_end = floor_to_window("event_s", self._seconds) + self._seconds
                is_window_open = F.isnull("watermark_s") | (
                    window_end > F.col("watermark_s")
                )
                hits = lookup_join(hits, previous_state, ["shard"])
                _validate_batch_order(
                    hits.filter(F.col("batch_id") <= F.col("last_batch_id"))
                )
                hits = hits.filter(is_window_open)
            with timely_hits(hits, self._seconds, by=["shard"]) as on_time_hits:
                self._table.upsert(
                    count_hits(on_time_hits, self._seconds, "shard"), micro_batch.label
                )
            max_aggs = [F.max(name).alias(name) for name in _SHARD_STATE_COLUMNS]
            watermarks.save(candidates.groupBy("shard").agg(*max_aggs), micro_batch)


class DeduplicatedCounts:
    """Counts only the first delivery of each shard offset, however late its duplicates arrive.

    Every offset seen is stored in a state table inside the checkpoint, which each micro-batch reads
    only from its minimum offset onward. Duplicate batches are logged and written to
    ``discarded_path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        discarded_path: str,
        window_seconds: int = MINUTE,
    ):
        self._table = KeyedTable(
            spark, path, COUNT_SCHEMA, WINDOW_KEY, {"count": F.sum("count")}
        )
        self._spark = spark
        self._discarded = discarded_path
        self._seconds = window_seconds

    def start(
        self, batches: DataFrame, target: Target, run: StreamRun
    ) -> StreamingQuery:
        """Start counting; the job fails if an original delivery arrives after its duplicate."""
        self._table.claim(*astuple(target), self._seconds)
        merge_aggs = {"batch_id": F.min("batch_id")}
        state_path = f"{run.checkpoint}/deliveries"
        seen_offsets = KeyedTable(
            self._spark, state_path, _DELIVERY_SCHEMA, POSITION_COLUMNS, merge_aggs
        )
        flag_cols = [is_hit().alias("is_hit"), is_first_in_batch().alias("opens_batch")]
        logs = (
            classify_logs(batches, target, keep_empty=True)
            .select("batch_id", *POSITION_COLUMNS, "path", "key", "event_s", *flag_cols)
            .filter(F.col("is_hit") | F.col("opens_batch"))
        )
        return run.each_cycle(logs, partial(self._run_cycle, seen_offsets))

    def read(self) -> DataFrame:
        """Return the ``count`` per window, path and key."""
        return self._table.read()

    def discarded(self) -> DataFrame:
        """Return the discarded duplicate batches, each with the ``cycle`` it arrived in."""
        return self._spark.read.schema(_DELIVERY_SCHEMA).parquet(self._discarded)

    def _run_cycle(
        self, seen_offsets: KeyedTable, logs: DataFrame, micro_batch: MicroBatch
    ) -> None:
        with materialize(logs, "cycle", lowest=F.min("cursor_pos")) as staged:
            deliveries = staged.rows.filter("opens_batch")
            first_deliveries = get_first_deliveries(deliveries)
            in_range = F.col("cursor_pos") >= staged.measures["lowest"]
            if micro_batch.number:
                processed = seen_offsets.read().withColumnRenamed(
                    "batch_id", "last_batch_id"
                )
                matched = first_deliveries.join(
                    processed.filter(in_range), list(POSITION_COLUMNS)
                )
                _validate_batch_order(
                    matched.filter(F.col("batch_id") < F.col("last_batch_id"))
                )
            seen_offsets.upsert(first_deliveries, micro_batch.label)
            discarded_path = f"{self._discarded}/cycle={micro_batch.label}"
            storage.publish_once(
                find_redeliveries(deliveries, seen_offsets.read().filter(in_range)),
                discarded_path,
            )

            duplicates = self._spark.read.schema("batch_id BIGINT").parquet(
                discarded_path
            )
            n_duplicates, size_bytes = duplicates.agg(
                F.count("*"), estimate_size_bytes(duplicates)
            ).first()
            log.info(
                "cycle %d: %d redelivered batches discarded",
                micro_batch.number,
                n_duplicates,
            )
            duplicates = broadcast_if_small(duplicates, size_bytes)
            hits = staged.rows.filter("is_hit").join(
                duplicates, "batch_id", "left_anti"
            )
            self._table.upsert(count_hits(hits, self._seconds), micro_batch.label)
