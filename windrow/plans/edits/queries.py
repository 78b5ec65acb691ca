"""Queries that aggregate bytes changed by user, page and revision chain."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.times import HOUR
from windrow.jobs import edit_streams
from windrow.jobs.backfill import backfill_edit_sums
from windrow.jobs.topic import MESSAGE_SCHEMA, TopicJob
from windrow.jobs.totals import UserTotals
from windrow.models import bots
from windrow.operators import edits
from windrow.operators.chains import resolve_revision_chains
from windrow.operators.sketches import estimate_active_editors
from windrow.operators.windows import sum_by_window_and_key
from windrow.plans.defaults import run_to_final_state, create_one_off_run
from windrow.scratch import create_scratch_dir
from windrow.sinks.destination import FileSink
from windrow.sources.files import FileSource, read_stream, read_table, get_table_source
from windrow.streaming.clocks import stop_after_last_window
from windrow.streaming.run import StreamRun, finish

log = logging.getLogger(__name__)

_TRAINING_CUTOFF = datetime(2019, 5, 18, 2)


def _read_published_lines(spark: SparkSession, topic: FileSink) -> DataFrame:
    messages = topic.published(spark, MESSAGE_SCHEMA).drop("day", "cycle")
    return messages.withColumnRenamed("value", "line")


def edit_sums_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``(user,sum)`` lines published for each five-second arrival-time window.

    One row per window and user. Windows use arrival time, so no edit is late and redelivered edits
    are counted again. A missing user name is written as ``null``.
    """
    work_dir, runner = create_one_off_run(spark, "topic")
    topic = FileSink(f"{work_dir}/topic")
    finish(
        TopicJob(topic, runner).start(
            get_table_source(spark, data_dir, "page_edits"), final=True
        )
    )
    return _read_published_lines(spark, topic).drop("edits")


def edit_feed_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``(user,sum)`` lines published from the raw JSON feed.

    Sums cover five-second arrival-time windows. A valid input line is a single JSON object with a
    string ``user`` and a 32-bit integer ``byteDiff``. Other lines are quarantined with a reason.
    """
    work_dir, runner = create_one_off_run(spark, "feed-topic")
    topic = FileSink(f"{work_dir}/topic")
    job = TopicJob(topic, runner, quarantine=FileSink(f"{work_dir}/quarantine"))
    finish(job.start(get_table_source(spark, data_dir, "edit_feed"), final=True))
    return _read_published_lines(spark, topic)


def edit_sums_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines published for five-second processing-time windows.

    The job runs until the wall clock passes the end of the window containing the last edit.
    """
    work_dir = create_scratch_dir(spark, "wall-clock")
    topic = FileSink(f"{work_dir}/topic")
    runner = StreamRun(f"{work_dir}/checkpoint", interval_seconds=0)
    page_edits = read_stream(spark, data_dir, "page_edits")
    query = edit_streams.start_processing_time_sums(page_edits, topic, runner)
    stop_after_last_window(query, edits.DEFAULT_WINDOW_SECONDS)
    lines = FileSource(spark, topic.path, edit_streams.LINE_SCHEMA).table()
    return lines.withColumnRenamed("value", "line")


def edit_sums_event_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-second event-time sums emitted with a one-minute watermark delay.

    One row per window and user, for windows that end at least a minute before the latest edit.
    Redelivered edits are not deduplicated.
    """
    work_dir, runner = create_one_off_run(spark, "edit-sums")
    sink = FileSink(f"{work_dir}/sums")
    page_edits = read_stream(spark, data_dir, "page_edits")
    finish(edit_streams.start_event_time_sums([page_edits], sink, runner))
    return FileSource(spark, sink.path, edit_streams.SUM_SCHEMA).table()


def merged_feed_sums_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-second event-time sums over the union of page edits and the raw JSON feed.

    A window is emitted once both sources are a minute past its end, so rows are not dropped just
    because their source is slower.
    """
    work_dir, runner = create_one_off_run(spark, "edit-sums")
    sink = FileSink(f"{work_dir}/sums")
    page_edits = read_stream(spark, data_dir, "page_edits")
    feed_edits = edits.extract_feed_edits(read_stream(spark, data_dir, "edit_feed"))
    finish(edit_streams.start_event_time_sums([page_edits, feed_edits], sink, runner))
    return FileSource(spark, sink.path, edit_streams.SUM_SCHEMA).table()


def edit_sums_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill five-second sums of all stored edits, deduplicated, into a date-partitioned table.

    One row per event-time window and user. Edits without an edit time fall back to arrival time.
    """
    source = get_table_source(spark, data_dir, "page_edits")
    return backfill_edit_sums(source, create_scratch_dir(spark, "backfill"))


def edit_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once edit stream into a table with one row per edit.

    The first record received is kept, regardless of the lateness or content of its duplicates.
    """
    work_dir, runner = create_one_off_run(spark, "distinct-edits")
    table = edit_streams.DeduplicatedEdits(spark, f"{work_dir}/edits")
    finish(table.start(read_stream(spark, data_dir, "page_edits"), runner))
    return table.read()


def user_totals_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running byte totals per user, seeded from the topic and updated by the edit stream.

    One row per user in either source. A missing user name is treated as ``null``, as on the topic.
    """
    work_dir, runner = create_one_off_run(spark, "user-totals")
    totals = UserTotals(spark, f"{work_dir}/totals")
    totals.open_with(read_table(spark, data_dir, "topic_messages"))
    finish(totals.start(read_stream(spark, data_dir, "page_edits"), runner))
    return totals.read()


def top_editors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by bytes changed in each hour.

    Both added and removed bytes count. Edits are deduplicated, and those without a user name are
    excluded.
    """
    return edits.get_top_editors(read_table(spark, data_dir, "page_edits"))


def page_churn_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bytes added and removed per page and hour, to distinguish growth from edit wars.

    Edits are deduplicated and bucketed by edit time.
    """
    return edits.compute_page_churn(read_table(spark, data_dir, "page_edits"))


def approx_active_editors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and pages per ten-minute window of the edit stream.

    Windows use arrival time, and memory per window is bounded regardless of edit volume.
    """
    estimates = estimate_active_editors(read_stream(spark, data_dir, "page_edits"))
    return run_to_final_state(estimates, ["window_start"], "active-editors")


def revision_chain_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edit's root revision, depth and cumulative bytes changed along the chain.

    An edit is a root if its parent is missing or does not have a lower id.
    """
    return resolve_revision_chains(read_table(spark, data_dir, "page_edits"))


def bot_edit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a bot classifier on earlier edits, score later edits and log the ROC AUC.

    The only features are size, summary, minor flag and title, so the model also detects unflagged
    bots and can be used to exclude them from the sums.
    """
    page_edits = read_table(spark, data_dir, "page_edits")
    result = bots.backtest(
        page_edits, _TRAINING_CUTOFF, create_scratch_dir(spark, "bots")
    )
    log.info(
        "approximate area under the ROC curve on held-out edits: %s",
        result.area_under_roc,
    )
    return result.scores


def events_window_sums_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum a flat event stream by event type in hourly tumbling windows.

    Events may arrive out of order and are never dropped as late. Null timestamps are skipped.
    """
    events = read_stream(spark, data_dir, "events")
    sums = sum_by_window_and_key(
        events, key="event_type", time="ts", value="value", seconds=HOUR
    )
    return run_to_final_state(sums, ["window_start", "event_type"], "event-sums")
