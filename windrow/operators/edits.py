"""Page edit deduplication and byte sums per user or page. Sums are 64-bit and default to 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import HOUR, epoch_seconds, floor_to_window
from windrow.operators.decoding import decode_edit_feed, is_accepted
from windrow.operators.windows import get_top_n_per_group, aggregate_tumbling_windows

DEFAULT_WINDOW_SECONDS = 5


def byte_diff_as_long() -> Column:
    """Cast ``byte_diff`` to BIGINT so negating it cannot overflow, treating null as 0."""
    return F.coalesce(F.col("byte_diff").cast("bigint"), F.lit(0))


def edit_sum_aggs() -> dict[str, Column]:
    """Return the aggregate expressions for the ``edits`` count and ``sum_diff``."""
    return {"edits": F.count("*"), "sum_diff": F.sum(byte_diff_as_long())}


def first_receipts(edits: DataFrame) -> DataFrame:
    """Deduplicate by ``edit_id``, keeping the earliest received row."""
    return get_top_n_per_group(edits, "edit_id", ["received_at"], 1).drop("rank")


def extract_feed_edits(raw_feed: DataFrame) -> DataFrame:
    """Decode the raw feed and return the valid edits."""
    return decode_edit_feed(raw_feed).filter(is_accepted()).drop("payload", "outcome")


def with_edit_time(edits: DataFrame) -> DataFrame:
    """Add ``event_s`` from ``edit_time``, falling back to ``received_at``."""
    return edits.withColumn(
        "event_s", epoch_seconds(F.coalesce("edit_time", "received_at"))
    )


def sum_edits_by_user(
    edits: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Return the deduplicated edit count and byte sum per user and event-time window."""
    return aggregate_tumbling_windows(
        with_edit_time(first_receipts(edits)),
        window_seconds,
        ["user_name"],
        edit_sum_aggs(),
    )


def get_top_editors(edits: DataFrame, limit: int = 10) -> DataFrame:
    """Return each hour's top named users by bytes added plus removed, breaking ties by name."""
    named_user_edits = with_edit_time(first_receipts(edits)).filter(
        F.isnotnull("user_name")
    )
    aggs = {**edit_sum_aggs(), "bytes_changed": F.sum(F.abs(byte_diff_as_long()))}
    user_totals = aggregate_tumbling_windows(
        named_user_edits, HOUR, ["user_name"], aggs
    )
    hourly_totals = user_totals.withColumnRenamed("window_start", "hour_start")
    top_editors = get_top_n_per_group(
        hourly_totals, "hour_start", [F.desc("bytes_changed"), "user_name"], limit
    )
    return top_editors.select(
        "hour_start", "rank", "user_name", "edits", "bytes_changed", "sum_diff"
    )


def compute_page_churn(edits: DataFrame) -> DataFrame:
    """Compute edits, distinct editors, and bytes added and removed per hour and page.

    Timestamps are truncated to the hour before the deduplication shuffle for better compression.
    The distinct count uses a separate shuffle, so no task holds all editors of a hot page.
    """
    hour = floor_to_window("event_s", HOUR).alias("event_s")
    hourly_edits = with_edit_time(edits).select(
        "edit_id", "received_at", hour, "title", "user_name", "byte_diff"
    )
    diff, zero = byte_diff_as_long(), F.lit(0)
    added = F.sum(F.greatest(diff, zero))
    removed = F.sum(F.greatest(-diff, zero))
    aggs = {
        "edits": F.count("*"),
        "editors": F.count_distinct("user_name"),
        "bytes_added": added,
        "bytes_removed": removed,
        "sum_diff": added - removed,
    }
    page_totals = aggregate_tumbling_windows(
        first_receipts(hourly_edits), HOUR, ["title"], aggs
    )
    return page_totals.withColumnRenamed("window_start", "hour_start")
