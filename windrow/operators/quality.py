"""Data quality checks for logs: verdict counts, invalid records and ordering within groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import HOUR, from_seconds, parse_seconds, floor_to_window
from windrow.operators.batches import ARRIVAL_ORDER, request_seconds
from windrow.operators.hits import Target, is_invalid, is_hit, classify_logs
from windrow.operators.joins import lookup_join
from windrow.scratch import materialize

_NON_HIT_VERDICTS = ("bad_uri", "other_path", "no_key", "bad_key", "bad_time")


class FatalBatchError(ValueError):
    """Raised in strict mode when a batch contains an unparseable log."""

    def __init__(self, batch_id: int):
        super().__init__(f"batch {batch_id} holds a log that a strict job cannot read")
        self.batch_id = batch_id


def is_fatal() -> Column:
    """Return whether a classified log would fail a job in strict mode.

    The first log of every group is checked regardless of its URI, because the batch's minimum
    timestamp is derived from it.
    """
    has_invalid_time = (
        F.isnotnull("request_time") & parse_seconds("request_time").isNull()
    )
    return F.isnotnull("log_pos") & (
        is_invalid() | ((F.col("log_pos") == 0) & has_invalid_time)
    )


def validate_batches(batches: DataFrame, target: Target) -> None:
    """Raise :class:`FatalBatchError` for the first batch that would fail in strict mode, if any."""
    (batch_id,) = (
        classify_logs(batches, target).filter(is_fatal()).agg(F.min("batch_id")).first()
    )
    if batch_id is not None:
        raise FatalBatchError(batch_id)


def bad_logs(batches: DataFrame, target: Target) -> DataFrame:
    """Return the invalid logs a job must skip, with the ``reason`` and all raw fields."""
    invalid_logs = (
        classify_logs(batches, target)
        .filter(is_invalid())
        .withColumnRenamed("verdict", "reason")
    )
    raw_cols = ("uri", "request_time", "ingest_time", "source_host", "contents")
    return invalid_logs.select(*ARRIVAL_ORDER, "shard", "reason", *raw_cols)


def count_logs_by_verdict(batches: DataFrame, target: Target) -> DataFrame:
    """Count logs per ingest hour and shard, in total and by verdict."""
    non_hit_counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in _NON_HIT_VERDICTS
    ]
    return (
        classify_logs(batches, target)
        .groupBy(floor_to_window("ingest_s", HOUR).alias("hour_start"), "shard")
        .agg(
            F.count("*").alias("logs"),
            *non_hit_counts,
            F.count_if(is_hit()).alias("hits"),
        )
        .withColumn("hour_start", from_seconds("hour_start"))
    )


def summarize_fatal_batches(batches: DataFrame, target: Target) -> DataFrame:
    """Count, per shard, the batches that fail in strict mode and the logs before the first one."""
    per_batch = (
        classify_logs(batches, target, keep_empty=True)
        .groupBy("batch_id", "shard")
        .agg(F.count("log_pos").alias("logs"), F.bool_or(is_fatal()).alias("fatal"))
    )
    batch_stats = materialize(per_batch, "batches").rows
    first_fatal = (
        batch_stats.filter("fatal")
        .groupBy("shard")
        .agg(F.min("batch_id").alias("stop_id"))
    )
    first_fatal_table = materialize(first_fatal, "stops")
    is_unprocessed = F.col("batch_id") >= F.col("stop_id")
    return (
        lookup_join(
            batch_stats, first_fatal_table.rows, ["shard"], first_fatal_table.size
        )
        .groupBy("shard")
        .agg(
            F.count("*").alias("batches"),
            F.count_if("fatal").alias("fatal_batches"),
            F.min("stop_id").alias("first_fatal_batch_id"),
            F.sum(F.when(is_unprocessed, 0).otherwise(F.col("logs"))).alias(
                "logs_before"
            ),
        )
    )


def audit_group_order(batches: DataFrame) -> DataFrame:
    """Count out-of-order log groups per source host; the watermark assumes ascending times."""
    backward_steps = F.transform("times", lambda time, i: F.get("times", i - 1) - time)
    return (
        batches.select(F.inline("log_groups"))
        .filter(F.array_size("logs") > 0)
        .withColumn("stated", F.transform("logs", request_seconds))
        .withColumn("times", F.filter("stated", lambda time: time > 0))
        .withColumn("step_back", F.greatest(F.array_max(backward_steps), F.lit(0)))
        .groupBy("source_host")
        .agg(
            F.count("*").alias("n_groups"),
            F.count_if(F.col("step_back") > 0).alias("unordered_groups"),
            F.count_if(F.zeroifnull(F.get("stated", 0)) <= 0).alias(
                "untimed_first_groups"
            ),
            F.max("step_back").alias("max_step_back"),
        )
    )
