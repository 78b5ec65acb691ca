"""Streaming edit job that publishes each user's byte sum per arrival-time window to a topic."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windrow import storage
from windrow.functions.messages import format_topic_line
from windrow.functions.times import day_of, epoch_seconds, from_seconds, floor_to_window
from windrow.operators.decoding import decode_edit_feed, is_accepted
from windrow.operators.edits import DEFAULT_WINDOW_SECONDS, byte_diff_as_long
from windrow.scratch import materialize
from windrow.sinks.destination import Destination
from windrow.sources.files import FileSource
from windrow.sources.messages import MessageSource
from windrow.streaming.carried import StateMetadata, StateTable
from windrow.streaming.clocks import TriggerSignalStream
from windrow.streaming.run import MicroBatch, StreamRun, finish, run_concurrently

# Messages have a value but no key. The other columns are for consumers of a file sink.
MESSAGE_SCHEMA = """
    window_start TIMESTAMP_NTZ, user_name STRING, edits BIGINT, sum_diff BIGINT, value STRING
"""
QUARANTINE_SCHEMA = "line_id BIGINT, payload STRING, reason STRING"

_OPEN_SUM_SCHEMA = """
    window_s BIGINT, user_name STRING, edits BIGINT, sum_diff BIGINT, newest_s BIGINT
"""


@dataclass(frozen=True)
class TopicJob:
    """Publishes one ``(user,sum)`` message per user and ``received_at`` window. No edit is dropped.

    A window closes once an edit is received ``delay_seconds`` after its end. The backlog at
    startup is processed before any window closes, so its files may be read in any order. An edit
    that arrives after its window has closed is published in an additional message for that window,
    so a user's messages always add up to that user's total. Messages are published under the date
    on which the last closed window of their micro-batch ends.

    If ``quarantine`` is set, the source is the raw JSON feed, and every line that is not a valid
    edit is published there with its rejection reason.
    """

    topic: Destination
    run: StreamRun
    window_seconds: int = DEFAULT_WINDOW_SECONDS
    delay_seconds: int = 0
    quarantine: Destination | None = None

    def start(
        self, source: FileSource | MessageSource, *, final: bool = False
    ) -> StreamingQuery:
        """Start the job. If the source is rate-limited, block until the backlog is processed.

        When a run ends, the latest window stays open for the next run. Only a draining run with
        ``final`` set closes that window too.
        """
        if final and not self.run.drain:
            raise ValueError("only a run that drains can be final")
        checkpoint = self.run.checkpoint
        storage.claim(
            source.spark, checkpoint, self.window_seconds, bool(self.quarantine)
        )
        signals = TriggerSignalStream(
            source.spark, f"{checkpoint}/signals", "final BOOLEAN"
        )
        rows = self._addends(source.stream()).unionByName(
            signals.stream, allowMissingColumns=True
        )
        process_batch = partial(
            self._run_cycle,
            StateTable(f"{checkpoint}/open_sums", _OPEN_SUM_SCHEMA),
            StateMetadata(f"{checkpoint}/decisions"),
        )
        if not source.takes_all_at_once:
            finish(
                replace(self.run, drain=True).each_cycle(
                    rows, partial(process_batch, False)
                )
            )
        if final or not source.takes_all_at_once:
            signals.send(final=final)
        return self.run.each_cycle(rows, partial(process_batch, True))

    def _addends(self, rows: DataFrame) -> DataFrame:
        """Convert each edit to a partial sum, with quarantine columns for rejected lines."""
        quarantine_cols = []
        if self.quarantine:
            rows = decode_edit_feed(rows, needs_time=False).withColumn(
                "reason", F.col("outcome")
            )
            names = ("line_id", "payload", "reason")
            quarantine_cols = [
                F.when(~is_accepted(), F.col(name)).alias(name) for name in names
            ]
        received_at = F.coalesce(
            "received_at", F.raise_error("an edit has no received_at")
        )
        return rows.select(
            floor_to_window(epoch_seconds(received_at), self.window_seconds).alias(
                "window_s"
            ),
            "user_name",
            F.lit(1).cast("bigint").alias("edits"),
            byte_diff_as_long().alias("sum_diff"),
            epoch_seconds(received_at).alias("newest_s"),
            *quarantine_cols,
        )

    def _run_cycle(
        self,
        open_sums: StateTable,
        decisions: StateMetadata,
        allow_close: bool,
        rows: DataFrame,
        micro_batch: MicroBatch,
    ) -> None:
        # A retried micro-batch reuses its original decision, even if it is now part of a backlog.
        should_close = decisions.save(
            rows.sparkSession, {"closes": allow_close}, micro_batch
        )["closes"]
        process = partial(
            self._close if should_close else self._hold, open_sums, micro_batch
        )
        if not self.quarantine:
            process(rows)
            return
        is_rejected = F.isnotnull("reason")
        latest_rejected_s = F.max(F.when(is_rejected, F.col("newest_s")))
        with materialize(rows, "feed", rejected_s=latest_rejected_s) as staged:
            if staged.measures["rejected_s"] is not None:
                rejected = staged.rows.filter(is_rejected).select(
                    "line_id", "payload", "reason"
                )
                self.quarantine.publish(
                    rejected, day_of(staged.measures["rejected_s"]), micro_batch.label
                )
            process(staged.rows.filter(~is_rejected))

    def _hold(
        self, open_sums: StateTable, micro_batch: MicroBatch, partial_sums: DataFrame
    ) -> None:
        open_sums.add(
            _summed(partial_sums).filter(F.isnotnull("edits")).drop("final"),
            micro_batch,
        )

    def _close(
        self, open_sums: StateTable, micro_batch: MicroBatch, partial_sums: DataFrame
    ) -> None:
        spark = partial_sums.sparkSession
        window_seconds = self.window_seconds
        if (state := open_sums.before(spark, micro_batch)) is not None:
            partial_sums = partial_sums.unionByName(state, allowMissingColumns=True)
        offset_s = F.when(F.bool_or("final"), window_seconds).otherwise(
            -self.delay_seconds
        )
        closed_s = floor_to_window(
            F.zeroifnull(F.max("newest_s")) + offset_s, window_seconds
        )
        metrics = {"closed_s": closed_s, "any_closed": F.min("window_s") < closed_s}
        with materialize(_summed(partial_sums), "sums", **metrics) as sums:
            closed_s = sums.measures["closed_s"]
            is_closed = F.col("window_s") < closed_s
            writes = [
                lambda: open_sums.save(
                    sums.rows.filter(~is_closed).drop("final"), micro_batch
                )
            ]
            if sums.measures["any_closed"]:
                messages = _build_messages(sums.rows.filter(is_closed))
                writes.append(
                    lambda: self.topic.publish(
                        messages, day_of(closed_s - 1), micro_batch.label
                    )
                )
            run_concurrently(spark, *writes)


def _summed(partial_sums: DataFrame) -> DataFrame:
    """Sum by window and user. Signal rows, null except for ``final``, collapse into one row."""
    agg_funcs = {
        "edits": F.sum,
        "sum_diff": F.sum,
        "newest_s": F.max,
        "final": F.bool_or,
    }
    return partial_sums.groupBy("window_s", "user_name").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def _build_messages(sums: DataFrame) -> DataFrame:
    return sums.select(
        from_seconds("window_s").alias("window_start"),
        "user_name",
        "edits",
        "sum_diff",
        format_topic_line(F.col("user_name"), F.col("sum_diff")).alias("value"),
    )
