"""Rebatching of a log backlog into size-limited fetches, regardless of its storage layout."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow import schemas, storage
from windrow.operators.batches import batch_min_time, with_sizes
from windrow.operators.fetches import assemble_fetches, plan_fetches
from windrow.operators.joins import broadcast_if_small
from windrow.settings import concurrent_file_writers
from windrow.sources.files import FileSource
from windrow.streaming.carried import StateTable
from windrow.streaming.pace import Pace, ChunkTasks
from windrow.streaming.run import MicroBatch

_FETCH_SCHEMA = f"""
    {schemas.LOG_BATCHES}, fetch_no BIGINT, first_batch_id BIGINT, first_group_pos INT,
    n_groups INT, logs BIGINT, batch_min_ms BIGINT, cycle STRING
"""


@dataclass(frozen=True)
class FetchJob:
    """Writes each shard's log groups, in batch order, to ``table`` as new log batches (fetches).

    Each fetch has ``groups_per_fetch`` groups, though a shard's last in a backlog may have fewer.
    ``batch_id`` increases across cycles and ``cursor_pos`` is the per-shard sequence number, so the
    count job can stream from ``<table>/cycle=*``. Data that arrives later is left for the next run.

    File order is arbitrary, so the whole backlog is split and staged before any of it is published.
    Each cycle then only moves the files for ``fetches_per_cycle`` fetches into the table.
    """

    logs: FileSource
    table: str
    pace: Pace
    groups_per_fetch: int = 100
    fetches_per_cycle: int = 10_000

    def run(self, max_cycles: int | None = None) -> None:
        """Run until the backlog is empty or ``max_cycles`` is reached; the next call resumes."""
        limits = (self.groups_per_fetch, self.fetches_per_cycle)
        if min(limits) < 1 or not self.logs.takes_all_at_once:
            raise ValueError(
                "fetches need limits above 0, and a source without a limit of its own"
            )
        storage.claim(self.logs.spark, self.table, self.pace.checkpoint, *limits)
        state = StateTable(
            f"{self.pace.checkpoint}/fetches", "shard BIGINT, fetches BIGINT"
        )
        self.pace.run(self.logs.stream(), partial(self._portions, state), max_cycles)

    def fetches(self) -> DataFrame:
        """Return the published fetches with their sizes, minimum event time and ``cycle``."""
        return self.logs.spark.read.schema(_FETCH_SCHEMA).parquet(self.table)

    def intake(self) -> DataFrame:
        """Return fetch, group and log counts per cycle."""
        sum_aggs = [F.sum(name).alias(name) for name in ("n_groups", "logs")]
        return (
            self.fetches()
            .groupBy("cycle")
            .agg(F.count("*").alias("fetches"), *sum_aggs)
        )

    def _portions(
        self, state: StateTable, backlog: DataFrame, micro_batch: MicroBatch
    ) -> ChunkTasks:
        spark = self.logs.spark
        staging_path = f"{self.table}/_waiting/{micro_batch.label}"
        if not storage.exists(spark, f"{staging_path}/fetches"):
            self._cut(state, backlog, micro_batch, staging_path)

        def publish_chunk(chunk_index: int, label: str) -> None:
            if not storage.exists(spark, f"{self.table}/cycle={label}"):
                chunk_path = f"{staging_path}/fetches/portion={chunk_index}"
                storage.rename(spark, chunk_path, f"{self.table}/cycle={label}")

        for chunk_index in range(
            storage.read_metadata(spark, f"{staging_path}/portions")
        ):
            yield partial(publish_chunk, chunk_index)

    def _cut(
        self,
        state: StateTable,
        backlog: DataFrame,
        micro_batch: MicroBatch,
        staging_path: str,
    ) -> None:
        """Stage a backlog's fetches, partitioned by chunk, continuing the existing numbering."""
        with plan_fetches(backlog, self.groups_per_fetch) as plan:
            new_counts = plan.rows.groupBy("shard").agg(
                F.max("fetch_no").alias("fetches")
            )
            previous_counts = state.before(
                backlog.sparkSession, micro_batch
            ) or new_counts.limit(0)
            total = F.zeroifnull(F.sum("fetches")).alias("fetches")
            state.save(
                previous_counts.union(new_counts).groupBy("shard").agg(total),
                micro_batch,
            )

            fetch_no = F.col("fetch_no") + F.zeroifnull("fetches")
            derived_cols = {
                "batch_id": F.col("place") + previous_counts.agg(total).first().fetches,
                "cursor_pos": fetch_no,
                "fetch_no": fetch_no,
                "logs": F.col("n_logs"),
                "batch_min_ms": batch_min_time() * 1000,
                "portion": F.floor(F.col("place") / self.fetches_per_cycle),
            }
            fetches = (
                with_sizes(assemble_fetches(backlog, plan))
                .join(broadcast_if_small(previous_counts), "shard", "left")
                .withColumns(derived_cols)
                .drop("place", "fetches", "n_logs")
            )
            n_chunks = math.ceil(plan.measures["fetches"] / self.fetches_per_cycle)
            storage.publish_metadata(
                self.logs.spark, f"{staging_path}/portions", n_chunks
            )
            with concurrent_file_writers(backlog.sparkSession):
                storage.publish_once(
                    fetches, f"{staging_path}/fetches", partition_by=["portion"]
                )
