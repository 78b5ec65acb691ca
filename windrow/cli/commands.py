"""Subcommand handlers. Each handler's docstring is used as its CLI help text."""

from argparse import Namespace
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from windrow import schemas, storage
from windrow.frames import cached
from windrow.jobs import backfill, compaction, edit_streams, ingest
from windrow.jobs.catch_up import CatchUp
from windrow.jobs.consumption import (
    ConsumerGroupProgress,
    PositionTable,
    IncrementalCounts,
    reset_positions,
)
from windrow.jobs.fetching import FetchJob
from windrow.jobs.index import IndexJob
from windrow.jobs.replay import ReplayableCounts
from windrow.jobs.topic import TopicJob
from windrow.operators.consumers import compute_consumer_lag
from windrow.operators.hits import Target
from windrow.operators.quality import validate_batches
from windrow.plans.catalog import discover_queries
from windrow.settings import concurrent_file_writers
from windrow.sinks.destination import (
    Destination,
    FileSink,
    index_connector,
    topic_connector,
)
from windrow.sources import positions
from windrow.sources.files import FileSource
from windrow.sources.messages import MessageSource, RawMessageSource
from windrow.streaming.pace import Pace
from windrow.streaming.run import StreamRun, finish

_PREVIEW_ROWS = 100


class UsageError(ValueError):
    """Raised for an invalid combination of command-line arguments."""


def count_hits(spark: SparkSession, args: Namespace) -> None:
    """Stream log batches and publish each closed window's counts as index documents."""
    source = _build_stream_source(spark, args, schemas.LOG_BATCHES)
    group_progress = args.positions and ConsumerGroupProgress(
        _positions(spark, args), args.group, args.checkpoint
    )
    start = _resolve_start_position(spark, args, group_progress)
    if args.strict and args.drain:
        validate_batches(start.select(source.table()), _build_target(args))
    job = IndexJob(
        _build_target(args),
        _build_destination(args, index_connector),
        FileSink(args.reports or f"{args.checkpoint}/reports"),
        _build_stream_run(args),
        window_seconds=args.window_seconds,
        strict=args.strict,
        allow_disorder=args.allow_disorder,
        idle_seconds=args.idle_seconds,
        group=group_progress,
    )
    finish(job.start(start.select(source.stream())))


def sum_edits(spark: SparkSession, args: Namespace) -> None:
    """Stream page edits and publish each user's byte sum per window as a (user,sum) line."""
    source = _build_stream_source(spark, args, schemas.PAGE_EDITS)
    topic = _build_destination(args, topic_connector)
    runner = _build_stream_run(args)
    timing = _get_timing_options(args)
    if args.clock == "arrival":
        finish(TopicJob(topic, runner, **timing).start(source, final=args.final))
    elif args.final:
        raise UsageError("only --clock arrival takes --final")
    elif args.clock == "edit":
        finish(
            edit_streams.start_event_time_sums(
                [source.stream()], topic, runner, **timing
            )
        )
    elif args.drain or args.delay_seconds is not None:
        raise UsageError("--clock wall takes neither --drain nor --delay-seconds")
    else:
        finish(
            edit_streams.start_processing_time_sums(
                source.stream(), topic, runner, **timing
            )
        )


def sum_feed(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the raw JSON edit feed like sum-edits, quarantining invalid records."""
    source = _build_stream_source(spark, args, schemas.EDIT_FEED, RawMessageSource)
    topic = _build_destination(args, topic_connector)
    quarantine = FileSink(args.quarantine)
    job = TopicJob(
        topic,
        _build_stream_run(args),
        quarantine=quarantine,
        **_get_timing_options(args),
    )
    finish(job.start(source, final=args.final))


def reset_offsets(spark: SparkSession, args: Namespace) -> None:
    """Reset a consumer group's offsets to a timestamp and report the changes."""
    batches_df = _build_file_source(spark, args, schemas.LOG_BATCHES).checked_table()
    shards_df = FileSource(spark, args.shards, schemas.LOG_SHARDS).checked_table()
    changes_df = reset_positions(
        batches_df,
        shards_df,
        _positions(spark, args),
        args.group,
        args.time,
        all_shards=args.all_shards,
    )
    _report(changes_df.orderBy("shard"), args)


def lag(spark: SparkSession, args: Namespace) -> None:
    """Report the lag of each consumer group on each shard."""
    batches_df = _build_file_source(spark, args, schemas.LOG_BATCHES).checked_table()
    lag_df = compute_consumer_lag(batches_df, _positions(spark, args).read())
    _report(lag_df.orderBy("consumer_group", "shard"), args)


def resume(spark: SparkSession, args: Namespace) -> None:
    """Count hits in a consumer group's unread batches, then commit its new offsets."""
    source = _build_file_source(spark, args, schemas.LOG_BATCHES)
    counts = IncrementalCounts(spark, args.table, args.window_seconds)
    if not counts.run(source, _build_target(args), _positions(spark, args), args.group):
        print("nothing is unread")


def replay(spark: SparkSession, args: Namespace) -> None:
    """Recount from a timestamp, deduplicating redeliveries, and repair the backfill-hits table."""
    source = _build_file_source(spark, args, schemas.LOG_BATCHES)
    counts = ReplayableCounts(spark, args.table, args.window_seconds)
    counts.fill(source, _build_target(args))
    counts.replay(source, _build_target(args), args.time)


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process a backlog at a limited rate and report the input volume per cycle."""
    source = _build_file_source(spark, args, schemas.LOG_BATCHES)
    job = CatchUp(source, args.table, _build_pacing(args), args.batches_per_cycle)
    job.run(args.max_cycles)
    _report(job.intake().orderBy("cycle"), args)


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Forward a backlog in order using size-limited fetches and report the volume per cycle."""
    source = _build_file_source(spark, args, schemas.LOG_BATCHES)
    job = FetchJob(
        source,
        args.table,
        _build_pacing(args),
        args.groups_per_fetch,
        args.fetches_per_cycle,
    )
    job.run(args.max_cycles)
    _report(job.intake().orderBy("cycle"), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a streaming job's small files for each completed day and report the results."""
    daily_stats = compaction.Compaction(spark, args.folder, args.file_bytes).run(
        args.first_open_day
    )
    _report(spark.createDataFrame(daily_stats, compaction.REPORT_SCHEMA), args)


def backfill_hits(spark: SparkSession, args: Namespace) -> None:
    """Recompute hit counts from stored log batches into a table partitioned by day."""
    backfill.backfill_hit_counts(
        _build_file_source(spark, args, schemas.LOG_BATCHES),
        _build_target(args),
        args.table,
        window_seconds=args.window_seconds,
        days=args.days,
        arrived=args.arrived,
        strict=args.strict,
    )


def backfill_edits(spark: SparkSession, args: Namespace) -> None:
    """Recompute users' byte sums from stored edits into a table partitioned by day."""
    source = _build_file_source(spark, args, schemas.PAGE_EDITS)
    backfill.backfill_edit_sums(
        source,
        args.table,
        window_seconds=args.window_seconds,
        days=args.days,
        arrived=args.arrived,
    )


def ingest_logs(spark: SparkSession, args: Namespace) -> None:
    """Load JSON log batches from a landing directory into a table, quarantining malformed lines."""
    table = ingest.log_table(spark, args.table)
    runner = _build_stream_run(args)
    with concurrent_file_writers(spark):
        finish(
            ingest.start_log_file_ingest(
                args.source, table, runner, args.files_per_cycle
            )
        )


def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Parse the raw JSON edit feed into a table of edits, quarantining invalid records."""
    feed_df = _build_stream_source(
        spark, args, schemas.EDIT_FEED, RawMessageSource
    ).stream()
    table = ingest.feed_table(spark, args.table)
    with concurrent_file_writers(spark):
        finish(ingest.start_feed_ingest(feed_df, table, _build_stream_run(args)))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory and show a preview or write the full result."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=False)


def _report(df: DataFrame, args: Namespace) -> None:
    """Write a report (one row per shard, cycle or day) to Parquet, or print it in full."""
    if args.output:
        df.write.parquet(args.output)
    else:
        with cached(df):
            df.show(df.count(), truncate=False)


def _build_file_source(spark: SparkSession, args: Namespace, schema: str) -> FileSource:
    limits = {
        name: getattr(args, name, None)
        for name in ("files_per_cycle", "bytes_per_cycle")
    }
    return FileSource(spark, args.source, schema, args.source_format, **limits)


def _build_stream_source(
    spark: SparkSession,
    args: Namespace,
    schema: str,
    source_cls: type[MessageSource] = MessageSource,
) -> FileSource | MessageSource:
    if args.source_connector:
        return source_cls(
            spark, schema, args.source_connector, dict(args.source_option)
        )
    return _build_file_source(spark, args, schema)


def _build_target(args: Namespace) -> Target:
    return Target(args.path, args.key)


def _build_stream_run(args: Namespace) -> StreamRun:
    drain = args.drain or getattr(args, "final", False)
    return StreamRun(args.checkpoint, args.interval_seconds, drain)


def _build_pacing(args: Namespace) -> Pace:
    return Pace(args.checkpoint, args.pause_seconds)


def _get_timing_options(args: Namespace) -> dict[str, int]:
    timing = {
        "window_seconds": args.window_seconds,
        "delay_seconds": args.delay_seconds,
    }
    return {name: seconds for name, seconds in timing.items() if seconds is not None}


def _build_destination(
    args: Namespace, connector_factory: Callable[[str, Mapping[str, str]], Destination]
) -> Destination:
    return (
        connector_factory(args.connector, dict(args.option))
        if args.connector
        else FileSink(args.folder)
    )


def _positions(spark: SparkSession, args: Namespace) -> PositionTable:
    table = PositionTable(spark, args.positions)
    if args.exported_positions:
        source = FileSource(
            spark, args.exported_positions, schemas.CONSUMER_CHECKPOINTS
        )
        table.copy_from(source.checked_table())
    return table


def _resolve_start_position(
    spark: SparkSession, args: Namespace, group_progress: ConsumerGroupProgress | None
) -> positions.StartPosition:
    start = args.start or ("checkpoint" if group_progress else "oldest")
    if start == "checkpoint" and not group_progress:
        raise UsageError("--start checkpoint needs --positions")
    # Reject a changed start position: the query resumes from its checkpoint and would ignore it.
    storage.claim(spark, f"{args.checkpoint}/start", str(start))
    match start:
        case "oldest":
            return positions.Earliest()
        case "newest":
            return positions.Latest.since_first_start(spark, args.checkpoint)
        case "checkpoint":
            return group_progress.opening()
        case start_time:
            return positions.FromTime(start_time)
