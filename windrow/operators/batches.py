"""Operators on nested log batches: size and time statistics, flattening and deduplication.

A batch is one fetch from one shard of the log service. It holds groups of logs, one group per web
server, and each log is a map of string fields.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import epoch_seconds, parse_seconds

# The columns that identify a log; sorting by them gives arrival order.
ARRIVAL_ORDER = ("batch_id", "group_pos", "log_pos")

# The deduplication key: a redelivered batch shares these columns with the original.
POSITION_COLUMNS = ("shard", "cursor_pos")

_LOG_LISTS = "log_groups.logs"


class OutOfOrderBatchError(ValueError):
    """Raised when a job that depends on arrival order receives a batch out of order."""

    def __init__(self, batch_id: int, after_batch_id: int):
        super().__init__(
            f"batch {batch_id} landed after batch {after_batch_id}; take a backlog whose files are"
            " not in batch_id order without an intake limit, or through the fetch job"
        )


def request_seconds(log: Column) -> Column:
    """Parse a log struct's ``request_time`` as epoch seconds, or return null if it is invalid."""
    return parse_seconds(log["contents"]["request_time"])


def field_count(contents: Column | str) -> Column:
    """Count the non-null fields in a log's map.

    Nulls are counted by joining the values with and without a null replacement. Filtering the
    array would need a lambda, which disables whole-stage code generation for the step.
    """
    values = F.map_values(contents)
    null_count = F.octet_length(F.array_join(values, "", "-")) - F.octet_length(
        F.array_join(values, "")
    )
    return F.coalesce(F.array_size(values) - null_count, F.lit(0))


def _sum_array(items: Column | str, value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over an array as a bigint, treating a null array or value as 0."""
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(
        items, zero, lambda acc, item: acc + F.coalesce(value_fn(item), zero)
    )
    return F.coalesce(total, zero)


def with_sizes(batches: DataFrame) -> DataFrame:
    """Add ``n_groups`` and ``n_logs``, which counts both valid and invalid logs."""
    n_groups = F.coalesce(F.array_size(_LOG_LISTS), F.lit(0))
    return batches.withColumns(
        {"n_groups": n_groups, "n_logs": _sum_array(_LOG_LISTS, F.array_size)}
    )


def batch_min_time() -> Column:
    """Return the earliest request time among the first logs of a batch's groups, in epoch seconds.

    Times are expected to ascend within a group, so only its first log is checked, regardless of
    URI. The result is null if none of those logs has a parseable time.
    """
    return F.array_min(
        F.transform(_LOG_LISTS, lambda logs: request_seconds(F.get(logs, 0)))
    )


def summarize_batches(batches: DataFrame) -> DataFrame:
    """Return each batch's raw log count, :func:`batch_min_time` and true minimum request time."""
    group_min_times = F.transform(
        _LOG_LISTS, lambda logs: F.array_min(F.transform(logs, request_seconds))
    )
    return with_sizes(batches).select(
        "batch_id",
        "shard",
        "n_groups",
        F.col("n_logs").alias("raw_log_count"),
        (batch_min_time() * 1000).alias("batch_min_ms"),
        (F.array_min(group_min_times) * 1000).alias("true_min_ms"),
    )


def compute_control_totals(batches: DataFrame) -> DataFrame:
    """Return each batch's identifiers and control totals, to verify that a load is complete."""

    def sum_over_logs(value_fn: Callable[[Column], Column]) -> Column:
        return _sum_array(
            _LOG_LISTS, lambda logs: _sum_array(logs["contents"], value_fn)
        )

    return with_sizes(batches).select(
        "batch_id",
        *POSITION_COLUMNS,
        "ingest_time",
        "n_groups",
        "n_logs",
        sum_over_logs(field_count).alias("n_fields"),
        sum_over_logs(lambda contents: F.length(contents["uri"])).alias("uri_chars"),
    )


def flatten_logs(batches: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode batches to one row per log, with its position, host, fields and other batch columns.

    Also adds the batch-level ``ingest_s`` and ``batch_min_s``. With ``keep_empty``, a batch or
    group without logs produces one row with a null ``log_pos``, so that a single pass can account
    for every batch as well as every log.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    # Project hosts and logs separately first, so that hosts are pruned when a job doesn't use them.
    batch_columns = {
        "ingest_s": epoch_seconds("ingest_time"),
        "batch_min_s": batch_min_time(),
        "hosts": F.col("log_groups.source_host"),
        "log_lists": F.col(_LOG_LISTS),
    }
    contents = F.col("log.contents")
    log_columns = {
        "source_host": F.get("hosts", "group_pos"),
        "contents": contents,
        "uri": contents["uri"],
        "request_time": contents["request_time"],
    }
    return (
        batches.withColumns(batch_columns)
        .select("*", explode("log_lists").alias("group_pos", "logs"))
        .select("*", explode("logs").alias("log_pos", "log"))
        .withColumns(log_columns)
        .drop("log_groups", "hosts", "log_lists", "logs", "log")
    )


def is_first_in_batch() -> Column:
    """Return true for exactly one row per batch of ``flatten_logs(batches, keep_empty=True)``."""
    return (F.zeroifnull("group_pos") == 0) & (F.zeroifnull("log_pos") == 0)


def position_in_batch() -> Column:
    """Pack ``group_pos`` and ``log_pos`` into a bigint, with ``log_pos`` in the lowest 31 bits."""
    return F.shiftleft(F.col("group_pos").cast("bigint"), 31) + F.col("log_pos")


def arrival_sequence_number() -> Column:
    """Encode a log's ``ARRIVAL_ORDER`` columns as a single sortable number.

    Unlike a struct, a number lets Spark find a group's first arrival without sorting the rows.
    """
    return F.col("batch_id").cast("decimal(19, 0)") * 2**62 + position_in_batch()


def get_first_deliveries(batches: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by shard and cursor, keeping the lowest ``batch_id`` and its ``columns``."""
    first_values = [F.min_by(column, "batch_id").alias(column) for column in columns]
    return batches.groupBy(*POSITION_COLUMNS).agg(
        F.min("batch_id").alias("batch_id"), *first_values
    )


def find_redeliveries(batches: DataFrame, first_deliveries: DataFrame) -> DataFrame:
    """Return the id and position of the batches not kept by :func:`get_first_deliveries`.

    The join key is the unique batch id, so a frequently redelivered position causes no skew.
    """
    return batches.select("batch_id", *POSITION_COLUMNS).join(
        first_deliveries, "batch_id", "left_anti"
    )
