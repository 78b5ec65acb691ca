"""Streaming access-log job that publishes per-minute hit counts as search-index documents."""

import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windrow import storage
from windrow.frames import cached, alias_columns
from windrow.functions.times import MINUTE, day_of, epoch_micros, from_seconds
from windrow.jobs.consumption import ConsumerGroupProgress
from windrow.operators import slowest_shard
from windrow.operators.batches import (
    ARRIVAL_ORDER,
    OutOfOrderBatchError,
    is_first_in_batch,
    with_sizes,
)
from windrow.operators.counts import (
    to_unit_counts,
    partial_count_merge_aggs,
    to_documents,
)
from windrow.operators.hits import Target, is_invalid, is_hit, classify_logs
from windrow.operators.quality import FatalBatchError, is_fatal
from windrow.operators.watermarks import (
    NO_WATERMARK,
    mark_late,
    candidate_watermark,
    find_window_closings,
)
from windrow.scratch import ScratchTable, materialize
from windrow.sinks.destination import Destination
from windrow.streaming.carried import StateMetadata, StateTable
from windrow.streaming.run import MicroBatch, StreamRun, run_concurrently

log = logging.getLogger(__name__)

DOCUMENT_SCHEMA = """
    window_start TIMESTAMP_NTZ, path STRING, key INT, count BIGINT, timestamp BIGINT,
    document STRING, doc_id STRING
"""
REPORT_SCHEMA = """
    batch_id BIGINT, shard BIGINT, raw_log_count BIGINT, batch_min_ms BIGINT,
    bad_logs BIGINT, hits BIGINT, late_hits BIGINT
"""
_OPEN_WINDOW_SCHEMA = """
    window_s BIGINT, path STRING, key INT, shard BIGINT,
    count BIGINT, timestamp BIGINT, first_batch_id BIGINT
"""


@dataclass(frozen=True)
class IndexJob:
    """Counts hits per window, path and key, and publishes each window once, when it closes.

    Windows close on the batch-minimum watermark, and late hits are dropped. Spark's built-in
    watermark only advances between micro-batches, so its results depend on micro-batch boundaries.
    This job applies the watermark per hit within a micro-batch and persists it with the open
    windows, so neither those boundaries nor restarts affect the documents. Each micro-batch's
    documents are published under the date on which its last closed window ends. A micro-batch that
    closes no windows publishes no documents.

    - Log batches must arrive in id order. The job fails if one arrives in a later micro-batch than
      a higher id, unless ``allow_disorder`` is set, in which case they are processed as they arrive.
    - With ``idle_seconds``, each shard has its own watermark, and windows wait for the slowest
      shard that has delivered data within that many seconds of ingest time.
    - ``reports`` receives one row per log batch with its raw log count, batch minimum, and counts
      of invalid logs, hits and late hits. Invalid logs are skipped; with ``strict`` the job fails
      before publishing anything from their micro-batch.
    - The offsets of a consumer ``group`` advance after each micro-batch, once all else is saved.
    """

    target: Target
    index: Destination
    reports: Destination
    run: StreamRun
    window_seconds: int = MINUTE
    strict: bool = False
    allow_disorder: bool = False
    idle_seconds: int | None = None
    group: ConsumerGroupProgress | None = None

    def start(self, batches: DataFrame) -> StreamingQuery:
        """Start the job on a stream of log batches."""
        if (self.idle_seconds or 0) < 0:
            raise ValueError("the idle timeout cannot be negative")
        job_params = (*astuple(self.target), self.window_seconds, self.idle_seconds)
        storage.claim(batches.sparkSession, self.run.checkpoint, *job_params)
        if self.group:
            self.group.begin(self.index)
        flags = {
            "is_hit": is_hit(),
            "is_bad": is_invalid(),
            "is_fatal": is_fatal() if self.strict else F.lit(False),
            "opens_batch": is_first_in_batch(),
        }
        batch_cols = ["shard", "cursor_pos", "ingest_us", "n_logs", "batch_min_s"]
        hit_cols = ["path", "key", F.when(is_hit(), F.col("event_s")).alias("event_s")]
        enriched_batches = with_sizes(batches).withColumn(
            "ingest_us", epoch_micros("ingest_time")
        )
        relevant_logs = (
            classify_logs(enriched_batches, self.target, keep_empty=True)
            .select(*ARRIVAL_ORDER, *batch_cols, *hit_cols, *alias_columns(flags))
            .filter(F.greatest(*flags))
        )
        return self.run.each_cycle(relevant_logs, _CycleProcessor(self).run)

    def open_windows(self, spark: SparkSession) -> DataFrame:
        """Return the per-shard partial counts for windows that are still open."""
        return _CycleProcessor(self).open_windows.latest(spark)


class _CycleProcessor:
    """Processes micro-batches and manages the state persisted between them."""

    def __init__(self, job: IndexJob):
        self._job, checkpoint = job, job.run.checkpoint
        self.open_windows = StateTable(
            f"{checkpoint}/open_windows", _OPEN_WINDOW_SCHEMA
        )
        self._shards = StateTable(
            f"{checkpoint}/shards", slowest_shard.SHARD_STATE_SCHEMA
        )
        self._progress = StateMetadata(f"{checkpoint}/progress")
        self._totals = {
            "batches": F.count_if("opens_batch"),
            "hits": F.count_if("is_hit"),
            "bad_logs": F.count_if("is_bad"),
            "offer_s": F.max(candidate_watermark()),
            "ingest_us": F.max("ingest_us"),
            "first_batch_id": F.min("batch_id"),
            "last_batch_id": F.max("batch_id"),
            "fatal_batch_id": F.min(F.when(F.col("is_fatal"), F.col("batch_id"))),
        }

    def run(self, logs: DataFrame, micro_batch: MicroBatch) -> None:
        """Process one micro-batch of logs, skipping writes completed by an earlier attempt."""
        job = self._job
        spark = logs.sparkSession
        window_seconds = self._job.window_seconds
        previous = self._progress.before(spark, micro_batch)
        with ExitStack() as stack:
            staged = stack.enter_context(materialize(logs, "cycle", **self._totals))
            metrics = staged.measures
            log.info("cycle %d: %s", micro_batch.number, metrics)
            self._check(metrics, previous.get("last_batch_id"))

            candidates, max_candidate_s = self._offers(staged, micro_batch, stack)
            prev_closed_s = closed_s = previous.get("closed_until_s", NO_WATERMARK)
            if max_candidate_s is not None:
                closed_s = max(
                    prev_closed_s, max_candidate_s - max_candidate_s % window_seconds
                )

            flagged, is_late = staged.rows, F.col("event_s") < prev_closed_s
            if closed_s > prev_closed_s:
                closings = stack.enter_context(
                    cached(find_window_closings(candidates, window_seconds))
                )
                flagged = mark_late(flagged, closings, window_seconds)
                is_late |= F.col("late")

            state = self.open_windows.before(spark, micro_batch)
            writes = [
                lambda: self._save_open(staged.rows, state, closed_s, micro_batch)
            ]
            if closed_s > prev_closed_s:
                on_time = flagged.filter(~is_late)
                writes.append(
                    lambda: self._publish_closed(on_time, state, closed_s, micro_batch)
                )
            if metrics["batches"]:
                writes.append(
                    lambda: self._report(
                        flagged, is_late, metrics["ingest_us"], micro_batch
                    )
                )
            run_concurrently(spark, *writes)

            last_id = (
                metrics["last_batch_id"]
                if metrics["batches"]
                else previous.get("last_batch_id")
            )
            self._progress.save(
                spark,
                {"closed_until_s": closed_s, "last_batch_id": last_id},
                micro_batch,
            )
            if job.group:
                job.group.advance(staged.rows, micro_batch)

    def _check(self, metrics: dict, last_batch_id: int | None) -> None:
        if metrics["fatal_batch_id"] is not None:
            raise FatalBatchError(metrics["fatal_batch_id"])
        batch_ids = (metrics["first_batch_id"], last_batch_id)
        if (
            not self._job.allow_disorder
            and None not in batch_ids
            and batch_ids[0] <= batch_ids[1]
        ):
            raise OutOfOrderBatchError(*batch_ids)

    def _offers(
        self, logs: ScratchTable, micro_batch: MicroBatch, stack: ExitStack
    ) -> tuple[DataFrame, int | None]:
        """Return the hits combined with the job's watermark candidates, and the max candidate."""
        hits = logs.rows.filter("is_hit")
        if self._job.idle_seconds is None:
            return hits, logs.measures["offer_s"]
        shard_states = self._shards.before(hits.sparkSession, micro_batch)
        with materialize(
            slowest_shard.get_batch_watermark_candidates(logs.rows), "offers"
        ) as batches:
            scan = slowest_shard.scan_shards(
                batches.rows, shard_states, self._job.idle_seconds
            )
            max_candidate = F.max(F.when(F.isnotnull("batch_id"), F.col("after_s")))
            scanned = stack.enter_context(
                materialize(scan, "shards", offer_s=max_candidate)
            )
        self._shards.save(
            slowest_shard.get_latest_shard_states(scanned.rows), micro_batch
        )
        candidates = slowest_shard.get_job_watermark_candidates(scanned.rows)
        hit_times = hits.select(*ARRIVAL_ORDER, "event_s")
        combined = candidates.unionByName(hit_times, allowMissingColumns=True)
        return combined, scanned.measures["offer_s"]

    def _save_open(
        self,
        logs: DataFrame,
        state: DataFrame | None,
        closed_s: int,
        micro_batch: MicroBatch,
    ) -> None:
        """Save the counts for open windows. Their hits cannot be late, so need no late flag."""
        counts = self._tallies(logs, state, lambda time_s: time_s >= closed_s, "shard")
        self.open_windows.save(counts, micro_batch)

    def _publish_closed(
        self,
        on_time: DataFrame,
        state: DataFrame | None,
        closed_s: int,
        micro_batch: MicroBatch,
    ) -> None:
        counts = self._tallies(on_time, state, lambda time_s: time_s < closed_s)
        windowed = counts.select(
            from_seconds("window_s").alias("window_start"), *counts.columns[1:]
        )
        self._job.index.publish(
            to_documents(windowed), day_of(closed_s - 1), micro_batch.label
        )

    def _tallies(
        self,
        logs: DataFrame,
        state: DataFrame | None,
        time_filter: Callable[[Column], Column],
        *extra_keys: str,
    ) -> DataFrame:
        """Merge the new hits and saved counts that match ``time_filter`` in a single shuffle."""
        counts = to_unit_counts(
            logs.filter(time_filter(F.col("event_s"))), self._job.window_seconds
        )
        if state is not None:
            counts = counts.unionByName(state.filter(time_filter(F.col("window_s"))))
        return counts.groupBy("window_s", "path", "key", *extra_keys).agg(
            *alias_columns(partial_count_merge_aggs())
        )

    def _report(
        self, logs: DataFrame, is_late: Column, ingest_us: int, micro_batch: MicroBatch
    ) -> None:
        batch_stats = {
            "raw_log_count": F.col("n_logs"),
            "batch_min_ms": F.col("batch_min_s") * 1000,
        }
        conditions = {
            "bad_logs": F.col("is_bad"),
            "hits": F.col("is_hit"),
            "late_hits": is_late,
        }
        reports = logs.groupBy("batch_id", "shard", *alias_columns(batch_stats)).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        self._job.reports.publish(
            reports, day_of(ingest_us // 10**6), micro_batch.label
        )
