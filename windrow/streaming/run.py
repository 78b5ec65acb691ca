"""Streaming query execution: checkpointing, triggers and termination."""

import logging
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from windrow import storage
from windrow.settings import get_unset_defaults, session_settings
from windrow.sinks.keyed import KeyedTable

log = logging.getLogger(__name__)

_STREAMING = "org.apache.spark.sql.execution.streaming"

# On a cluster, store state off-heap and checkpoint it incrementally.
CLUSTER_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, the default checkpoint file manager spawns several shell commands per rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Spark retains only the last 100 progress updates, so poll often enough not to miss any.
_REPORT_INTERVAL_SECONDS = 20

_POLL_INTERVAL_SECONDS = 0.05
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. A retry after a failure has the same input and label."""

    stream_id: str
    number: int

    @property
    def label(self) -> str:
        """An identifier unique to this micro-batch, even across checkpoints."""
        return f"{self.number:010d}-{self.stream_id}"


@dataclass(frozen=True)
class StreamRun:
    """Starts queries that commit their progress to ``checkpoint`` after every micro-batch.

    A micro-batch is triggered every ``interval_seconds``. With ``drain``, micro-batches run back to
    back and the query stops once the input available at startup is processed. The checkpoint is
    never deleted, so a restarted job resumes where it stopped.
    """

    checkpoint: str
    interval_seconds: float = 5
    drain: bool = False

    def start(
        self,
        df: DataFrame,
        writer_factory: Callable[[DataFrame], DataStreamWriter],
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a streaming query. ``settings`` apply to this query only."""
        spark = df.sparkSession
        writer = writer_factory(df).option("checkpointLocation", self.checkpoint)
        if self.drain:
            writer = writer.trigger(availableNow=True)
        else:
            interval_ms = round(self.interval_seconds * 1000)
            writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
        # A query copies the session configuration at startup.
        with _query_start_lock, session_settings(
            spark, {**self._defaults(spark), **(settings or {})}
        ):
            return writer.start()

    def each_cycle(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, MicroBatch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query that passes each micro-batch's output to ``handler``."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            sc = batch_df.sparkSession.sparkContext
            handler(
                batch_df,
                MicroBatch(sc.getLocalProperty("sql.streaming.queryId"), batch_id),
            )

        return self.start(
            df,
            lambda stream_df: stream_df.writeStream.outputMode(mode).foreachBatch(
                on_batch
            ),
        )

    def upsert_changes(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Start a query that upserts a streaming aggregation's changed rows in each micro-batch."""

        def upsert_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
            if table.has(batch.label):
                # A retried micro-batch commits its state only if its rows are recomputed.
                updates_df.write.format("noop").mode("append").save()
            else:
                table.upsert(updates_df, batch.label)

        return self.each_cycle(aggregated_df, upsert_batch, mode="update")

    def merge_partials(
        self,
        df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        table: KeyedTable,
    ) -> StreamingQuery:
        """Start a query that merges each micro-batch's partial aggregates into a table.

        The table is the only state. This suits results whose keys grow with traffic and never
        expire, which a state store would have to retain indefinitely.
        """
        return self.each_cycle(
            df, lambda batch_df, batch: table.upsert(aggregate(batch_df), batch.label)
        )

    def _defaults(self, spark: SparkSession) -> dict[str, str]:
        """Return defaults for settings that the session has not configured."""
        # AQE does not resize stateful shuffles, so size them to the cluster.
        defaults = {
            "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark))
        }
        if not storage.runs_on_one_machine(spark):
            defaults |= CLUSTER_STATE_SETTINGS
        if storage.is_on_local_disk(spark, self.checkpoint):
            defaults |= _LOCAL_DISK_SETTINGS
        return get_unset_defaults(spark, defaults)


def _get_state_partition_count(spark: SparkSession) -> int:
    cores = spark.sparkContext.defaultParallelism
    if storage.runs_on_one_machine(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(spark: SparkSession, *tasks: Callable[[], None]) -> None:
    """Run a micro-batch's independent writes concurrently to overlap their startup overhead."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        # Each task inherits a copy of the batch's job group, so stopping the query cancels it.
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    for future in futures:
        future.result()


@dataclass
class RunReport:
    """Cumulative metrics for the micro-batches of one run.

    Spark drops late rows after partial aggregation, so ``late_groups`` counts (window, key) pairs.
    """

    cycles: int = 0
    input_rows: int = 0
    late_groups: int = 0


def finish(query: StreamingQuery) -> RunReport:
    """Wait for a query to terminate, logging its metrics periodically, and return the totals."""
    report = RunReport()
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            # Spark also reports progress while idle, using the next micro-batch's ID.
            if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
                last_batch_id = progress.batchId
                report.cycles += 1
                report.input_rows += progress.numInputRows
                report.late_groups += sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
        log.info(
            "stream %s %s: %s",
            query.id,
            "ended" if terminated else "is running",
            report,
        )
    return report


def stop_when(query: StreamingQuery, should_stop: Callable[[], bool]) -> None:
    """Stop a query as soon as ``should_stop()`` is true, or return if it terminates first."""
    try:
        while not should_stop() and not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            continue
    finally:
        query.stop()
