"""Tests that the topic job loses no edits when its input is reordered, split or interrupted."""

from dataclasses import replace

import pytest

from tests import odd_rows
from tests.building import split_into_chunks, make_edit
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.failing import dying
from windrow.jobs import topic as topic_module
from windrow.jobs.topic import MESSAGE_SCHEMA, QUARANTINE_SCHEMA, TopicJob
from windrow.plans.statements import load_statements
from windrow.sinks.destination import FileSink, topic_connector
from windrow.streaming.carried import StateTable
from windrow.streaming.run import finish


@pytest.fixture
def job(tmp_path, drain):
    return TopicJob(FileSink(f"{tmp_path}/topic"), drain)


@pytest.fixture
def interleaved(landing):
    """Split the edge-case edits across three files that each span the full time range."""
    edits = odd_rows.page_edits()
    return landing("page_edits").add(edits[2::3], edits[1::3], edits[0::3])


def read_topic_lines(spark, job):
    messages_df = job.topic.published(spark, MESSAGE_SCHEMA)
    return messages_df.drop("day", "cycle").withColumnRenamed("value", "line")


def run_streaming_job(job, source):
    query = replace(job, run=replace(job.run, drain=False, interval_seconds=0)).start(
        source
    )
    query.processAllAvailable()
    query.stop()


def test_final_drain_publishes_exactly_once_with_out_of_order_files(
    spark, job, odd_dir, interleaved
):
    for _ in range(2):
        finish(job.start(interleaved, final=True))
    expected = run_sql(odd_dir, load_statements()["edit_sums_topic_job"])
    assert_same_rows(read_topic_lines(spark, job).drop("edits"), expected)


def test_streaming_keeps_windows_open_until_backlog_is_processed(
    spark, job, odd_dir, interleaved
):
    expected = run_sql(odd_dir, load_statements()["edit_sums_topic_job"])
    windows = sorted(set(expected["window_start"].to_pylist()))
    run_streaming_job(job, interleaved)
    assert collect_sorted_rows(
        read_topic_lines(spark, job).select("window_start").distinct()
    ) == list(zip(windows[:-1]))
    finish(job.start(interleaved, final=True))
    assert_same_rows(read_topic_lines(spark, job).drop("edits"), expected)


def test_streaming_publishes_to_connector_as_windows_close(
    spark, tmp_path, landing, job
):
    files = landing("page_edits")
    job = replace(job, topic=topic_connector("text", {"path": f"{tmp_path}/topic"}))
    run_streaming_job(
        job,
        files.add(
            [
                make_edit(1, 100, "a", 5),
                make_edit(2, 104, "a", -25),
                make_edit(3, 105, None, 7),
            ]
        ),
    )
    assert collect_sorted_rows(spark.read.text(f"{tmp_path}/topic")) == [("(a,-20)",)]

    finish(job.start(files.add([make_edit(4, 106, None, 1)]), final=True))
    assert collect_sorted_rows(spark.read.text(f"{tmp_path}/topic")) == [
        ("(a,-20)",),
        ("(null,8)",),
    ]


def test_drain_keeps_latest_window_open_and_emits_late_edit_separately(
    spark, landing, job
):
    files = landing("page_edits")

    def process_edits(*edits, final=False):
        finish(job.start(replace(files.add(edits), files_per_cycle=None), final=final))
        return [
            line
            for _, line in collect_sorted_rows(
                read_topic_lines(spark, job), "window_start", "line"
            )
        ]

    assert process_edits(make_edit(1, 100, diff=1)) == []
    assert process_edits(make_edit(2, 101, diff=10), make_edit(3, 106, diff=100)) == [
        "(u,11)"
    ]
    assert process_edits(make_edit(4, 102, diff=2000)) == ["(u,11)", "(u,2000)"]
    assert process_edits(final=True) == ["(u,11)", "(u,2000)", "(u,100)"]


# Failure points are patched by name, so "day_of" must match the name under which the topic module
# imports times.day_of.
@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [
        (StateTable, "add", True),
        (StateTable, "save", False),
        (topic_module, "day_of", False),
    ],
    ids=["in the backlog", "open sums unsaved", "lines unpublished"],
)
def test_restart_publishes_exactly_once_after_failure_between_writes(
    spark, landing, job, owner, step, after
):
    source = landing("page_edits").add(
        [make_edit(1, 106, diff=1)], [make_edit(2, 100, diff=2)]
    )
    with dying(owner, step, after=after):
        finish(job.start(source))
    finish(job.start(source, final=True))
    assert collect_sorted_rows(read_topic_lines(spark, job), "line") == [
        ("(u,1)",),
        ("(u,2)",),
    ]


def test_every_raw_feed_line_is_summed_or_quarantined(
    spark, tmp_path, landing, job, odd_dir
):
    feed = odd_rows.edit_feed()
    files = landing("edit_feed")
    job = replace(job, quarantine=FileSink(f"{tmp_path}/quarantine"))
    for rows, final in zip(split_into_chunks(feed, 2), (False, True), strict=True):
        finish(job.start(files.add(rows), final=final))
    assert_same_rows(
        read_topic_lines(spark, job),
        run_sql(odd_dir, load_statements()["edit_feed_topic_job"]),
    )

    rejected = collect_sorted_rows(
        job.quarantine.published(spark, QUARANTINE_SCHEMA).drop("day", "cycle")
    )
    assert len(rejected) + sum(
        n for (n,) in collect_sorted_rows(read_topic_lines(spark, job), "edits")
    ) == len(feed)
    assert all(payload == feed[line_id]["payload"] for line_id, payload, _ in rejected)
    assert {reason for _, _, reason in rejected} == {
        "malformed",
        "bad_user",
        "bad_diff",
    }
