"""Dashboard tables maintained by streaming queries: running aggregates, error rates, sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windrow.functions.times import MINUTE
from windrow.operators import sessions, traffic
from windrow.operators.hits import Target, extract_hits
from windrow.sinks.keyed import KeyedTable
from windrow.streaming.run import StreamRun


def start_monitor(
    aggregated: DataFrame, keys: Sequence[str], path: str, runner: StreamRun
) -> tuple[StreamingQuery, KeyedTable]:
    """Upsert a low-cardinality streaming aggregate into a table, including open windows."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in aggregated.dtypes)
    table = KeyedTable(aggregated.sparkSession, path, schema, keys)
    return runner.upsert_changes(aggregated, table), table


class ErrorRates:
    """Counts requests and server errors per window and path. Late requests are never dropped.

    Paths are client-supplied, so their cardinality is unbounded. Each micro-batch's counts are
    therefore merged into the table, which keeps the streaming query stateless.
    """

    def __init__(self, spark: SparkSession, path: str, window_seconds: int = MINUTE):
        schema = (
            "window_start TIMESTAMP_NTZ, path STRING, requests BIGINT, errors BIGINT"
        )
        merge_aggs = {name: F.sum(name) for name in ("requests", "errors")}
        self._table = KeyedTable(
            spark, path, schema, ["window_start", "path"], merge_aggs
        )
        self._seconds = window_seconds

    def start(self, batches: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Start aggregating a stream of log batches, which may arrive in any order."""
        self._table.claim(self._seconds)
        return runner.merge_partials(
            traffic.extract_request_outcomes(batches),
            lambda requests: traffic.count_errors(requests, self._seconds),
            self._table,
        )

    def read(self) -> DataFrame:
        """Return the current counts with an ``error_rate`` column."""
        return self._table.read().withColumn(
            "error_rate", F.col("errors") / F.col("requests")
        )


class SessionTracker:
    """Tracks client sessions on the target path. Any late hit is kept and may merge two sessions.

    ``session_window`` would have to drop late hits or keep every session in state, and would
    collect all the keys of a crawler's session into one row to get an exact distinct count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = sessions.DEFAULT_GAP_SECONDS,
    ):
        self._gap_seconds = gap_seconds
        self._activity = KeyedTable(
            spark,
            path,
            sessions.ACTIVITY_SCHEMA,
            sessions.ACTIVITY_KEY,
            sessions.activity_merge_aggs(),
        )

    def start(
        self, batches: DataFrame, target: Target, runner: StreamRun
    ) -> StreamingQuery:
        """Start recording hits from a stream of log batches."""
        return runner.merge_partials(
            extract_hits(batches, target).select("client_ip", "key", "event_s"),
            lambda hits: sessions.aggregate_client_activity(hits, self._gap_seconds),
            self._activity,
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return sessions.sessionize(self._activity.read(), self._gap_seconds)
