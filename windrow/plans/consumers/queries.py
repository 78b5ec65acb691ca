"""Log service consumer queries: start positions, lag, resets, rate limits and shard discovery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from windrow.jobs.catch_up import CatchUp
from windrow.jobs.consumption import (
    ConsumerGroupProgress,
    PositionTable,
    reset_positions,
)
from windrow.jobs.fetching import FetchJob
from windrow.jobs.index import REPORT_SCHEMA, IndexJob
from windrow.jobs.monitors import start_monitor
from windrow.operators import consumers
from windrow.plans.defaults import (
    CONSUMER_GROUP,
    REWIND_TIME,
    DEFAULT_TARGET,
    create_one_off_run,
)
from windrow.scratch import create_scratch_dir
from windrow.sinks.destination import FileSink
from windrow.sources.files import read_stream, read_table, get_table_source
from windrow.sources.positions import FromCheckpoint, FromTime, Latest, Earliest
from windrow.sources.replay import OrderedReplay
from windrow.streaming.pace import Pace
from windrow.streaming.run import StreamRun, finish

_LATE_START = datetime(2019, 5, 18, 3)


def consumer_offset_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed shard's position before and after rewinding the group on the first shard.

    ``time_cursor`` is each shard's cursor at the rewind time, so the result also previews a reset
    of all shards. The reset is applied to a copy of the position table.
    """
    positions = PositionTable(spark, create_scratch_dir(spark, "positions"))
    positions.copy_from(read_table(spark, data_dir, "consumer_checkpoints"))
    batches = read_table(spark, data_dir, "log_batches")
    shards = read_table(spark, data_dir, "log_shards")
    return reset_positions(batches, shards, positions, CONSUMER_GROUP, REWIND_TIME)


def start_position_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shard's volume from the earliest, latest, timestamp and checkpoint positions.

    Returns one row per start mode and shard, excluding redeliveries, to size a job before it runs.
    """
    from_checkpoint = FromCheckpoint(
        read_table(spark, data_dir, "consumer_checkpoints"), CONSUMER_GROUP
    )
    start_positions = [
        Earliest(),
        Latest(_LATE_START),
        FromTime(REWIND_TIME),
        from_checkpoint,
    ]
    return consumers.compute_volumes_by_start_mode(
        read_table(spark, data_dir, "log_batches"), start_positions
    )


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and catch-up time per shard.

    Returns one row per group and non-empty shard, excluding redeliveries. If a group has no
    position for a shard, the entire shard counts as lag.
    """
    checkpoints = read_table(spark, data_dir, "consumer_checkpoints")
    return consumers.compute_consumer_lag(
        read_table(spark, data_dir, "log_batches"), checkpoints
    )


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered batches and logs per shard, and whether they differ from the originals."""
    return consumers.audit_redeliveries(read_table(spark, data_dir, "log_batches"))


def consumer_group_commit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the committed positions before and after the live job with the hits it consumed.

    The job reads from its group's positions and advances them in a copy of the position table. Each
    consumed hit is late, published, or buffered in a window that is still open.
    """
    output_dir, runner = create_one_off_run(spark, "group")
    positions = PositionTable(spark, f"{output_dir}/positions")
    positions.copy_from(read_table(spark, data_dir, "consumer_checkpoints"))
    group = ConsumerGroupProgress(positions, CONSUMER_GROUP, runner.checkpoint)
    start_position = group.opening()
    report_sink = FileSink(f"{output_dir}/reports")
    job = IndexJob(
        DEFAULT_TARGET,
        FileSink(f"{output_dir}/index"),
        report_sink,
        runner,
        group=group,
    )
    finish(
        job.start(start_position.select(read_stream(spark, data_dir, "log_batches")))
    )
    return consumers.reconcile_consumed_hits(
        start_position.checkpoints,
        positions.read(),
        CONSUMER_GROUP,
        report_sink.published(spark, REPORT_SCHEMA),
        job.open_windows(spark),
    )


def throttled_catch_up_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly throughput per shard after processing the backlog with default rate limits.

    A static table has no upstream service to overload, so micro-batches run without a pause.
    """
    output_dir = create_scratch_dir(spark, "catch-up")
    source = get_table_source(spark, data_dir, "log_batches")
    job = CatchUp(
        source,
        f"{output_dir}/figures",
        Pace(f"{output_dir}/checkpoint", pause_seconds=0),
    )
    job.run()
    return job.throughput()


def volume_limited_fetch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each shard's backlog into fetches of 100 log groups, with no pause between them.

    A stored batch may span multiple fetches, and only a shard's last fetch may be smaller.
    """
    output_dir = create_scratch_dir(spark, "fetches")
    source = get_table_source(spark, data_dir, "log_batches")
    job = FetchJob(
        source,
        f"{output_dir}/fetches",
        Pace(f"{output_dir}/checkpoint", pause_seconds=0),
    )
    job.run()
    return job.fetches().select(
        "shard",
        "fetch_no",
        "first_batch_id",
        "first_group_pos",
        "n_groups",
        "logs",
        "batch_min_ms",
    )


def shard_discovery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shards a running job discovers in replayed batches with the shard listing.

    An ``unlisted`` shard that delivers data is new; a reset based on the listing would miss it.
    """
    output_dir = create_scratch_dir(spark, "shards")
    batches = read_table(spark, data_dir, "log_batches").drop("log_groups")
    replay = OrderedReplay(batches, "batch_id", segments=2)
    runner = StreamRun(f"{output_dir}/checkpoint", interval_seconds=0)
    activity = consumers.summarize_shard_activity(replay.source.stream())
    query, seen_shards = start_monitor(
        activity, ["shard"], f"{output_dir}/seen", runner
    )
    try:
        replay.play(query)
    finally:
        query.stop()
    return consumers.classify_shards(
        seen_shards.read(), read_table(spark, data_dir, "log_shards")
    )
