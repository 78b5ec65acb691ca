"""Rate-limited processing of a backlog of log batches."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow import storage
from windrow.functions.times import HOUR, epoch_seconds
from windrow.operators.batches import with_sizes
from windrow.operators.running import with_row_number
from windrow.operators.windows import aggregate_tumbling_windows
from windrow.scratch import materialize
from windrow.sources.files import FileSource
from windrow.streaming.pace import Pace, ChunkTasks
from windrow.streaming.run import MicroBatch

DEFAULT_BYTES_PER_CYCLE = 16 * 2**30
SLOW_START_FACTOR = 32

_METRICS_SCHEMA = """
    hour_start TIMESTAMP_NTZ, shard BIGINT, batches BIGINT, n_groups BIGINT, logs BIGINT,
    last_cursor BIGINT, cycle STRING
"""


@dataclass(frozen=True)
class CatchUp:
    """Consumes a limited volume per cycle and writes ingestion metrics to ``table``.

    Files are read once, in place, up to the source's byte limit at a time (16 GiB by default).
    Each cycle processes at most ``batches_per_cycle`` log batches. A new job uses slow start: it
    begins with one batch and grows the chunk size 32-fold per cycle until it reaches a limit.
    """

    logs: FileSource
    table: str
    pace: Pace
    batches_per_cycle: int = 10_000_000

    def run(self, max_cycles: int | None = None) -> None:
        """Run until the backlog is empty or ``max_cycles`` is reached; the next call resumes."""
        if self.batches_per_cycle < 1:
            raise ValueError("a cycle takes at least one batch")
        storage.make_dirs(self.logs.spark, self.table)
        storage.claim(self.logs.spark, self.pace.checkpoint, self.batches_per_cycle)
        max_bytes = self.logs.bytes_per_cycle or DEFAULT_BYTES_PER_CYCLE
        batches = replace(self.logs, bytes_per_cycle=max_bytes).stream()
        self.pace.run(
            with_sizes(batches).drop("log_groups"), self._portions, max_cycles
        )

    def throughput(self) -> DataFrame:
        """Return batch, group and log counts and the maximum cursor per shard and ingest hour."""
        return self._summed(
            ["shard", "hour_start"], F.max("last_cursor").alias("last_cursor")
        )

    def intake(self) -> DataFrame:
        """Return batch, group and log counts per cycle."""
        return self._summed(["cycle"])

    def _portions(self, sizes: DataFrame, micro_batch: MicroBatch) -> ChunkTasks:
        with materialize(sizes, "intake", batches=F.count("*")) as staged:
            numbered = materialize(
                with_row_number(staged.rows, "place", ["batch_id"]), "intake"
            )
        with numbered:
            start, limit = 0, self.batches_per_cycle if micro_batch.number else 1
            while start < staged.measures["batches"]:
                in_chunk = F.col("place").between(start, start + limit - 1)
                yield partial(self._record, numbered.rows.filter(in_chunk))
                start, limit = start + limit, min(
                    limit * SLOW_START_FACTOR, self.batches_per_cycle
                )

    def _record(self, sizes: DataFrame, label: str) -> None:
        aggs = {
            "batches": F.count("*"),
            "n_groups": F.sum("n_groups"),
            "logs": F.sum("n_logs"),
            "last_cursor": F.max("cursor_pos"),
        }
        timestamped = sizes.withColumn("event_s", epoch_seconds("ingest_time"))
        hourly_totals = aggregate_tumbling_windows(timestamped, HOUR, ["shard"], aggs)
        metrics = hourly_totals.withColumnRenamed("window_start", "hour_start")
        storage.publish_once(metrics, f"{self.table}/cycle={label}")

    def _summed(self, group_cols: list[str], *extra_aggs: Column) -> DataFrame:
        metrics = self.logs.spark.read.schema(_METRICS_SCHEMA).parquet(self.table)
        sum_aggs = [F.sum(name).alias(name) for name in ("batches", "n_groups", "logs")]
        return metrics.groupBy(*group_cols).agg(*sum_aggs, *extra_aggs)
