"""End-to-end CLI tests, from argument parsing to job output."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand, odd_rows
from tests.building import (
    TARGET_PATH,
    utc_datetime,
    make_batch,
    make_edit,
    make_feed_line,
    make_hit,
    write_rows,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from windrow.cli import main
from windrow.cli.arguments import build_parser
from windrow.functions.times import DAY
from windrow.jobs.consumption import PositionTable, IncrementalCounts
from windrow.jobs.index import DOCUMENT_SCHEMA
from windrow.jobs.replay import ReplayableCounts
from windrow.operators.quality import FatalBatchError
from windrow.plans.statements import load_statements

COUNT_HITS_COMMAND = "count-hits --source logs --folder index --checkpoint checkpoint"


@pytest.fixture
def windrow(spark, tmp_path, odd_dir):
    """Return a CLI runner that expands {data} and {out} to the input and output directories."""
    return lambda command: main(
        command.format(data=odd_dir, out=tmp_path, path=TARGET_PATH).split()
    )


def test_parser_applies_defaults_and_reads_argument_file(tmp_path):
    (tmp_path / "arguments").write_text("--path\n/a path\n")
    args = build_parser().parse_args(
        [*COUNT_HITS_COMMAND.split(), f"@{tmp_path}/arguments"]
    )
    assert (args.path, args.key) == ("/a path", "id")
    assert (args.window_seconds, args.interval_seconds, args.drain) == (60, 5, False)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("", "required: --path"),
        ("--path /p --window-seconds 0", "not above 0"),
        ("--path /p --start yesterday", "--start"),
        ("--path /p --start checkpoint", "needs --positions"),
        ("--path /p --connector kafka", "not allowed with"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    windrow, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        windrow(f"{COUNT_HITS_COMMAND} {arguments}")
    assert complaint in capsys.readouterr().err


def test_count_hits_starts_from_timestamp(spark, tmp_path, windrow):
    windrow(
        "count-hits --source {data}/log_batches.parquet --path {path} --folder {out}/index --drain"
        " --start 2019-05-18T02:00+02:00 --reports {out}/reports --checkpoint {out}/checkpoint"
    )
    expected_batches = [
        row
        for row in odd_rows.log_batches()
        if row["ingest_time"] >= utc_datetime(odd_rows.MIDNIGHT)
    ]
    documents_df = spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{tmp_path}/index")
    assert collect_sorted_rows(
        documents_df, *documents_df.columns[:5]
    ) == by_hand.expected_documents(expected_batches)
    assert spark.read.parquet(f"{tmp_path}/reports").count() == len(expected_batches)


@pytest.mark.parametrize(
    ("clock", "lines"),
    [
        ("arrival", ["(u,1)", "(u,2)"]),
        ("arrival --final", ["(u,1)", "(u,2)", "(u,4)"]),
        ("edit --delay-seconds 5", ["(u,3)"]),
    ],
)
def test_sum_edits_writes_to_sink_connector(
    spark, tmp_path, landing, windrow, clock, lines
):
    edits = [
        make_edit(1, 10),
        make_edit(2, 15, diff=2, edit_time=utc_datetime(14)),
        make_edit(3, 20, diff=4),
    ]
    windrow(
        f"sum-edits --source {landing('page_edits').add(edits).path} --clock {clock}"
        " --connector text --option path={out}/topic --checkpoint {out}/checkpoint --drain"
    )
    assert collect_sorted_rows(spark.read.text(f"{tmp_path}/topic")) == [
        (line,) for line in lines
    ]


def test_sum_edits_reads_from_rate_limited_source_connector(spark, tmp_path, windrow):
    (tmp_path / "in").mkdir()
    for diff in (1, 2):
        message = {
            "received_at": "2019-05-18T00:00:00",
            "user_name": "u",
            "byte_diff": diff,
        }
        (tmp_path / "in" / str(diff)).write_text(json.dumps(message))
    windrow(
        "sum-edits --source-connector text --source-option path={out}/in --final"
        " --source-option maxFilesPerTrigger=1 --folder {out}/topic --checkpoint {out}/checkpoint"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/topic"), "value") == [
        ("(u,3)",)
    ]


def test_resume_starts_from_reset_offsets(spark, tmp_path, landing, windrow, capsys):
    logs_path = (
        landing("log_batches")
        .add([make_batch(1, [make_hit(1)]), make_batch(2, [make_hit(2)], ingest=60)])
        .path
    )
    common_args = f"--source {logs_path} --positions {{out}}/positions"
    windrow(
        f"reset-offsets {common_args} --time 1970-01-01T00:01 --shards {{data}}/log_shards.parquet"
        " --exported-positions {data}/consumer_checkpoints.parquet"
    )
    for _ in range(2):
        windrow(f"resume {common_args} --path {TARGET_PATH} --table {{out}}/counts")
    assert collect_sorted_rows(
        IncrementalCounts(spark, f"{tmp_path}/counts").read()
    ) == [(utc_datetime(0), TARGET_PATH, 1, 1, 2000)]
    assert capsys.readouterr().out.count("nothing is unread") == 1


def test_replay(spark, tmp_path, windrow, odd_dir):
    windrow(
        "replay --source {data}/log_batches.parquet --path {path} --time 2019-05-18 --table {out}"
    )
    expected = run_sql(odd_dir, load_statements()["access_log_replay_upsert"])
    assert_same_rows(ReplayableCounts(spark, str(tmp_path)).read(), expected)


@pytest.mark.parametrize(
    ("statement", "command"),
    [
        (
            "access_log_backfill",
            "backfill-hits --source {data}/log_batches.parquet --path {path}",
        ),
        ("edit_sums_backfill", "backfill-edits --source {data}/page_edits.parquet"),
    ],
)
def test_backfills(spark, tmp_path, windrow, odd_dir, statement, command):
    windrow(command + " --table {out} --days 1970-01-01 2019-05-18")
    result_df = spark.read.parquet(str(tmp_path)).drop("window_date")
    assert_same_rows(result_df, run_sql(odd_dir, load_statements()[statement]))


def test_ingest_logs_and_catch_up_read_json_files(spark, tmp_path, windrow, capsys):
    (tmp_path / "in").mkdir()
    line = '{"batch_id": 1, "shard": 2, "cursor_pos": 3, "ingest_time": "2019-05-18T00:00:00"}'
    (tmp_path / "in" / "1.json").write_text(line)
    windrow(
        "ingest-logs --source {out}/in --table {out}/logs --checkpoint {out}/loaded --drain"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/logs"), "shard", "route"
    ) == [(2, "accepted")]

    windrow(
        "catch-up --source {out}/in --source-format json --table {out}/t --checkpoint {out}/c"
    )
    assert "|1      |0       |0   |" in capsys.readouterr().out


def test_backfill_replay_and_resume_read_ingested_logs(
    spark, tmp_path, windrow, capsys
):
    rows = [
        make_batch(1, [make_hit(5)], ingest=5),
        make_batch(2, [make_hit(DAY)], ingest=DAY),
    ]
    rows.append(rows[1] | {"batch_id": 3})
    (tmp_path / "in").mkdir()
    # The last line is intentionally malformed JSON.
    lines = [
        *(json.dumps(row, default=datetime.isoformat) for row in rows),
        '{"batch_id": 4, "sh',
    ]
    (tmp_path / "in" / "1.json").write_text("\n".join(lines))
    windrow(
        "ingest-logs --source {out}/in --table {out}/logs --checkpoint {out}/loaded --drain"
    )

    windrow("backfill-hits --source {out}/logs --path {path} --table {out}/counts")
    windrow(
        "replay --source {out}/logs --path {path} --table {out}/counts --time 1970-01-02"
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts")
    assert collect_sorted_rows(counts_df, "window_start", "count") == [
        (utc_datetime(0), 1),
        (utc_datetime(DAY), 1),
    ]

    resume_command = "resume --source {out}/logs --path {path} --table {out}/resumed --positions {out}/at"
    windrow(resume_command)
    files_before = set(tmp_path.rglob("*"))
    windrow(resume_command)
    assert (
        set(tmp_path.rglob("*")) == files_before
        and "nothing is unread" in capsys.readouterr().out
    )
    assert PositionTable(spark, f"{tmp_path}/at").cursors("log-analysis") == {0: 3}


def test_fetch_count_hits_lag_and_compact_end_to_end(spark, tmp_path, landing, windrow):
    rows = [
        make_batch(seconds, [make_hit(seconds)], shard=seconds % 2)
        for seconds in (10, 11, 70, 71)
    ]
    sharded_logs_path = landing("log_batches").add(rows[0::2], rows[1::2]).path
    windrow(
        f"fetch --source {sharded_logs_path} --table {{out}}/fetches --checkpoint {{out}}/fetched"
        " --groups-per-fetch 1 --fetches-per-cycle 3 --pause-seconds 0"
    )
    common_args = "--source {out}/fetches/cycle=* --positions {out}/positions"
    count_args = "--path {path} --folder {out}/index --checkpoint {out}/counted --drain"
    windrow(f"count-hits {common_args} {count_args}")
    windrow(f"lag {common_args} --output {{out}}/lag")
    lag_df = spark.read.parquet(f"{tmp_path}/lag")
    assert collect_sorted_rows(lag_df, "shard", "pending_batches") == [(0, 0), (1, 0)]

    windrow(
        "compact --folder {out}/index --first-open-day 1970-01-02 --output {out}/merged"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/merged"), "documents", "files_after"
    ) == [(1, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/index"), "window_start", "count"
    ) == [(utc_datetime(0), 2)]


def test_strict_drain_publishes_nothing_if_any_micro_batch_would_fail(
    tmp_path, landing, windrow
):
    valid_batches = [make_batch(1, [make_hit(5)]), make_batch(2, [make_hit(70)])]
    fatal_batches = [make_batch(3, [make_hit("-")])]
    source = landing("log_batches").add(valid_batches, fatal_batches)
    with pytest.raises(FatalBatchError, match="batch 3"):
        windrow(
            f"count-hits --source {source.path} --path {TARGET_PATH} --files-per-cycle 1 --strict --drain"
            " --folder {out}/index --checkpoint {out}/checkpoint"
        )
    assert not (tmp_path / "index").exists()


def test_raw_messages_are_summed_by_sum_feed_and_rejected_by_sum_edits(
    spark, tmp_path, windrow
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1").write_text(
        '{"user":"u","byteDiff":5,"timestamp":1}\n{"user":"u"}'
    )
    common_args = "--source-connector text --source-option path={out}/in --folder {out}/topic --final"
    with pytest.raises(StreamingQueryException, match="a message has no received_at"):
        windrow(f"sum-edits {common_args} --checkpoint {{out}}/refused")
    windrow(
        f"sum-feed {common_args} --checkpoint {{out}}/checkpoint --quarantine {{out}}/misfits"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/topic"), "value") == [
        ("(u,5)",)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/misfits"), "reason") == [
        ("bad_diff",)
    ]


def test_sum_edits_reads_ingested_feed(spark, tmp_path, landing, windrow):
    lines = [make_feed_line(1, 10, diff=3, timestamp=9), make_feed_line(2, 10, user=7)]
    feed_path = landing("edit_feed").add(lines).path
    windrow(
        f"ingest-feed --source {feed_path} --table {{out}}/edits --checkpoint {{out}}/a --drain"
    )
    windrow(
        "sum-edits --source {out}/edits --folder {out}/topic --checkpoint {out}/b --final"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/topic"), "value") == [
        ("(u,3)",)
    ]


def test_printed_report_is_not_truncated(tmp_path, windrow, capsys):
    write_rows(
        tmp_path / "shards",
        "log_shards",
        [{"shard": shard} for shard in range(1000, 1150)],
    )
    windrow(
        "reset-offsets --source {data}/log_batches.parquet --shards {out}/shards"
        " --positions {out}/positions --time 2019-05-18"
    )
    assert "|1149 " in capsys.readouterr().out


def test_query(spark, tmp_path, windrow, odd_dir):
    windrow("query filter_funnel --data-dir {data} --output {out}/funnel")
    expected = run_sql(odd_dir, load_statements()["filter_funnel"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/funnel"), expected)
