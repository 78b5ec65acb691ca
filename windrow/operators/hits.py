"""Classify logs and extract hits: requests to the target path that have an integer key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.frames import with_pushdown_barrier
from windrow.functions import uri
from windrow.functions.text import to_int
from windrow.functions.times import parse_seconds
from windrow.operators.batches import ARRIVAL_ORDER, flatten_logs

DEFAULT_PARAMETER = "id"


@dataclass(frozen=True)
class Target:
    """The request ``path`` a job counts (case-insensitive) and the ``parameter`` it groups by."""

    path: str
    parameter: str = DEFAULT_PARAMETER

    def __post_init__(self) -> None:
        if not self.path:
            raise ValueError("the path to count is required")
        if not self.parameter:
            raise ValueError("the parameter to count by needs a name")

    def matches_path(self) -> Column:
        """Return whether a row's ``path`` matches the target path, ignoring case."""
        return F.lower("path") == F.lower(F.lit(self.path))

    def raw_value(self) -> Column:
        """Return the parameter's first value in ``raw_query``, still URL-encoded."""
        return uri.raw_value(F.col("raw_query"), self.parameter)


def is_hit() -> Column:
    """Return whether a log from :func:`classify_logs` is a hit."""
    return F.col("verdict") == "hit"


def is_invalid() -> Column:
    """Return whether a log from :func:`classify_logs` is invalid, rather than just unmatched."""
    return F.col("verdict").startswith("bad_")


def with_path(df: DataFrame, uri_col: str = "uri") -> DataFrame:
    """Add the decoded ``path`` of the URI in ``uri_col``; null if missing or undecodable."""
    encoded = df.withColumn("path", uri.raw_path(F.col(uri_col)))
    return encoded.withColumn("path", uri.decode_path(F.col("path")))


def with_query(df: DataFrame, uri_col: str = "uri") -> DataFrame:
    """Add the ``raw_query`` of the URI in ``uri_col``."""
    return df.withColumn("raw_query", uri.raw_query(F.col(uri_col)))


def with_key(df: DataFrame, raw_value: Column) -> DataFrame:
    """Add ``has_key``, the decoded ``key_text`` and its 32-bit ``key`` from an encoded value."""
    key_text = F.col("key_text")
    return (
        df.withColumn("key_text", raw_value)
        .withColumns(
            {
                "has_key": key_text.isNotNull(),
                "key_text": uri.decode_component(key_text),
            }
        )
        .withColumn("key", to_int(key_text))
    )


def with_event_time(logs: DataFrame) -> DataFrame:
    """Add the event time ``event_s`` and the ``time_from_ingest`` fallback flag.

    The event time is ``request_time``, falling back to the batch's ingest time if that is missing,
    zero or negative. An unparseable ``request_time`` yields a null event time.
    """
    request_s = F.col("event_s")
    use_ingest_time = F.isnull("request_time") | (request_s <= 0)
    event_s = F.when(use_ingest_time, F.col("ingest_s")).otherwise(request_s)
    return logs.withColumn("event_s", parse_seconds("request_time")).withColumns(
        {"time_from_ingest": use_ingest_time, "event_s": event_s}
    )


def classify_logs(
    batches: DataFrame, target: Target, *, keep_empty: bool = False
) -> DataFrame:
    """Flatten batches and add ``verdict``, ``path``, ``key`` and ``event_s`` to each log.

    The verdict is the first match among ``bad_uri`` (missing or undecodable), ``other_path``,
    ``no_key`` (parameter missing), ``bad_key`` (not a 32-bit integer), ``bad_time`` (unparseable)
    and ``hit``. Keys are extracted only for the target path. Placeholder rows retained by
    ``keep_empty`` have a null verdict.
    """
    logs = with_path(flatten_logs(batches, keep_empty=keep_empty))
    logs = logs.withColumn("on_path", target.matches_path())
    path_matches = F.col("on_path")
    logs = logs.withColumn(
        "raw_query", F.when(path_matches, uri.raw_query(F.col("uri")))
    )
    logs = with_key(logs, target.raw_value())
    verdict = (
        F.when(F.isnull("log_pos"), None)
        .when(F.isnull("path"), "bad_uri")
        .when(~path_matches, "other_path")
        .when(~F.col("has_key"), "no_key")
        .when(F.isnull("key"), "bad_key")
        .when(F.isnull("event_s"), "bad_time")
        .otherwise("hit")
    )
    classified = with_event_time(logs).withColumn("verdict", verdict)
    return with_pushdown_barrier(classified, "verdict", "path", "key", "event_s")


def extract_hits(batches: DataFrame, target: Target) -> DataFrame:
    """Return one row per hit, with its arrival order, shard, path as logged, key, times and client.

    Finds the same hits as :func:`classify_logs`, but is faster because it filters by path first.
    """
    logs = with_pushdown_barrier(with_path(flatten_logs(batches)), "path").filter(
        target.matches_path()
    )
    logs = with_event_time(with_key(with_query(logs), target.raw_value()))
    hits = with_pushdown_barrier(logs, "key", "event_s").dropna(
        subset=["key", "event_s"]
    )
    return hits.select(
        *ARRIVAL_ORDER,
        "shard",
        "path",
        "key",
        "event_s",
        "time_from_ingest",
        "batch_min_s",
        "contents.client_ip",
    )


def extract_timed_requests(batches: DataFrame) -> DataFrame:
    """Return all logs with a decodable ``path`` and a non-null ``event_s``, for any path."""
    logs = with_pushdown_barrier(
        with_event_time(with_path(flatten_logs(batches))), "path", "event_s"
    )
    return logs.dropna(subset=["path", "event_s"])
