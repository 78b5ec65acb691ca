"""Streaming jobs for page edits: byte sums by processing time or event time, and deduplication."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windrow import storage
from windrow.functions.messages import format_topic_line
from windrow.operators.edits import (
    DEFAULT_WINDOW_SECONDS,
    first_receipts,
    edit_sum_aggs,
    byte_diff_as_long,
    with_edit_time,
)
from windrow.operators.windows import aggregate_watermarked_windows, with_watermark
from windrow.sinks.destination import Destination
from windrow.sinks.keyed import KeyedTable
from windrow.streaming import clocks
from windrow.streaming.run import StreamRun

LINE_SCHEMA = (
    "window_start TIMESTAMP_NTZ, user_name STRING, sum_diff BIGINT, value STRING"
)
SUM_SCHEMA = (
    "window_start TIMESTAMP_NTZ, user_name STRING, edits BIGINT, sum_diff BIGINT"
)


def _with_topic_line(sums: DataFrame) -> DataFrame:
    return sums.withColumn(
        "value", format_topic_line(F.col("user_name"), F.col("sum_diff"))
    )


def start_processing_time_sums(
    edits: DataFrame,
    topic: Destination,
    run: StreamRun,
    *,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
) -> StreamingQuery:
    """Publish ``(user,sum)`` lines as each processing-time window closes.

    Edits are timestamped when the job reads them. Windows close even if no more edits arrive, which
    requires a live run; ``stop_after_last_window`` stops it once all windows are published.
    """
    if run.drain:
        raise ValueError(
            "wall-clock windows need a live run: a drain would end before they do"
        )
    storage.claim(edits.sparkSession, run.checkpoint, "wall clock", window_seconds)
    heartbeats = clocks.create_heartbeat_stream(edits.sparkSession)
    timestamped = clocks.with_processing_time(edits.select("user_name", "byte_diff"))
    aggs = {"sum_diff": F.sum(byte_diff_as_long())}
    sums = clocks.aggregate_tumbling_windows(
        timestamped, heartbeats, window_seconds, ["user_name"], aggs
    )
    return run.start(
        _with_topic_line(sums), topic.stream_writer, clocks.MAX_WATERMARK_CONF
    )


def start_event_time_sums(
    sources: Sequence[DataFrame],
    destination: Destination,
    run: StreamRun,
    *,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    delay_seconds: int = 60,
) -> StreamingQuery:
    """Append per-user sums for each event-time window across one or more edit streams.

    Each source has its own watermark, and a window closes once every source is ``delay_seconds``
    past its end, so no edits are dropped because one source lags behind the others. An idle source,
    including one with no edits since the job was last started, keeps all later windows open until
    it produces data.
    """
    storage.claim(sources[0].sparkSession, run.checkpoint, "edit time", window_seconds)
    streams = (
        with_edit_time(edits).select("user_name", "byte_diff", "event_s")
        for edits in sources
    )
    all_edits = reduce(
        DataFrame.union, (with_watermark(edits, delay_seconds) for edits in streams)
    )
    sums = aggregate_watermarked_windows(
        all_edits, window_seconds, ["user_name"], edit_sum_aggs()
    )
    return run.start(
        _with_topic_line(sums), destination.stream_writer, clocks.MIN_WATERMARK_CONF
    )


class DeduplicatedEdits:
    """A table of the earliest received record per edit, even if duplicates are late or differ.

    ``dropDuplicates`` would keep an arbitrary record in a micro-batch and hold every ID in state.
    """

    _VALUES = ("received_at", "edit_time", "user_name", "title", "byte_diff")
    _SCHEMA = """
        edit_id BIGINT, received_at TIMESTAMP_NTZ, edit_time TIMESTAMP_NTZ,
        user_name STRING, title STRING, byte_diff INT
    """

    def __init__(self, spark: SparkSession, path: str):
        # Rows with the same edit_id and received_at are identical, so ties never mix values.
        merge_aggs = {name: F.min_by(name, "received_at") for name in self._VALUES}
        self._table = KeyedTable(spark, path, self._SCHEMA, ["edit_id"], merge_aggs)

    def start(self, edits: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start deduplicating a stream of edits, which may arrive in any order."""
        projected = edits.select("edit_id", *self._VALUES)
        return run.merge_partials(projected, first_receipts, self._table)

    def read(self) -> DataFrame:
        """Return one row per ``edit_id``."""
        return self._table.read()
