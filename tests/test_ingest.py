"""Loading raw input, with quarantines and restarts. Broken lines are made up for the tests."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_rows
from tests.building import (
    TARGET_PATH,
    utc_datetime,
    make_batch,
    split_into_chunks,
    make_hit,
    write_rows,
)
from tests.comparing import collect_sorted_rows, run_sql
from windrow import schemas
from windrow.functions.times import DAY
from windrow.jobs import ingest
from windrow.operators import joins
from windrow.plans.statements import load_statements
from windrow.sinks.destination import FileSink
from windrow.sources.files import FileSource, read_table
from windrow.sources.messages import MessageSource
from windrow.streaming.run import finish


@pytest.fixture
def lines_dir(tmp_path):
    (tmp_path / "lines").mkdir()
    return tmp_path / "lines"


def as_json(row):
    return json.dumps(row, default=lambda timestamp: timestamp.isoformat())


def collect_as_dicts(batches_df):
    return [
        row.asDict(recursive=True) for row in batches_df.orderBy("batch_id").collect()
    ]


def test_ingest_preserves_valid_batches_and_quarantines_invalid_lines(
    spark, tmp_path, lines_dir, drain
):
    batches = odd_rows.log_batches()
    table = ingest.log_table(spark, f"{tmp_path}/table")
    valid_line = as_json(make_batch(1, [make_hit(5)]))
    invalid_lines = [
        "",
        valid_line[:-1],
        valid_line + valid_line,
        f"[{valid_line}]",
        valid_line.replace('"shard": 0', '"shard": "x"'),
    ]
    invalid_lines += [f'{valid_line}],"items":[{{}},{valid_line}', '{"batch_id": 1}']
    for i, chunk in enumerate(split_into_chunks(batches, 2)):
        lines = [*invalid_lines[i::2], *map(as_json, chunk)]
        (lines_dir / f"{i}.json").write_text("\n".join(lines))
        finish(ingest.start_log_file_ingest(str(lines_dir), table, drain))

    assert collect_as_dicts(table.accepted().drop("ingest_date")) == batches
    outcomes = dict.fromkeys(invalid_lines, "malformed") | {
        invalid_lines[-1]: "incomplete"
    }
    assert collect_sorted_rows(table.quarantined(), "line", "outcome") == sorted(
        outcomes.items()
    )
    partitions = sorted(path.name for path in tmp_path.glob("table/route=accepted/*"))
    assert partitions == ["ingest_date=2019-05-17", "ingest_date=2019-05-18"]


def test_archive_preserves_fields_without_duplicates_after_restart(
    spark, tmp_path, landing, drain
):
    landing_zone = landing("log_batches")
    for batch in (
        make_batch(1, [make_hit(5, agent="a")]),
        make_batch(2, [make_hit(6, agent="b")], ingest=DAY),
    ):
        finish(
            ingest.start_log_archive(
                landing_zone.add([batch]).stream(), f"{tmp_path}/archive", drain
            )
        )
    archive_df = spark.read.parquet(f"{tmp_path}/archive")
    expected = [(utc_datetime(0).date(), "a"), (utc_datetime(DAY).date(), "b")]
    assert collect_sorted_rows(archive_df, "ingest_date", "contents.agent") == expected


def test_every_feed_line_is_accepted_or_quarantined_once(
    spark, tmp_path, landing, drain, odd_dir
):
    feed = odd_rows.edit_feed()
    landing_zone = landing("edit_feed")
    table = ingest.feed_table(spark, f"{tmp_path}/table")
    for chunk in split_into_chunks(feed, 2):
        finish(ingest.start_feed_ingest(landing_zone.add(chunk).stream(), table, drain))
    reference_rows = run_sql(odd_dir, load_statements()["edit_feed_ingest"]).to_pylist()
    outcomes = sorted((row["line_id"], row["outcome"]) for row in reference_rows)
    valid_rows = [(line_id,) for line_id, outcome in outcomes if outcome == "ok"]
    invalid_rows = [
        (line_id, outcome, feed[line_id]["payload"])
        for line_id, outcome in outcomes
        if outcome != "ok"
    ]
    assert collect_sorted_rows(table.accepted(), "line_id") == valid_rows
    assert (
        collect_sorted_rows(table.quarantined(), "line_id", "outcome", "payload")
        == invalid_rows
    )


def test_invalid_topic_messages_are_quarantined_with_their_text(
    spark, tmp_path, landing, drain
):
    messages = [
        {"msg_offset": 1, "message": "(a,b,-2)"},
        {"msg_offset": 2, "message": "(a, 2)"},
    ]
    messages_df = landing("topic_messages").add(messages).stream()
    table = ingest.topic_table(spark, f"{tmp_path}/table")
    finish(ingest.start_topic_ingest(messages_df, table, drain))
    assert collect_sorted_rows(table.accepted(), "user_name", "sum_diff") == [
        ("a,b", -2)
    ]
    assert collect_sorted_rows(table.quarantined(), "msg_offset", "message") == [
        (2, "(a, 2)")
    ]


def test_rejected_documents_are_quarantined_with_their_body(spark, tmp_path, odd_dir):
    documents_df = read_table(spark, odd_dir, "index_documents")
    table = ingest.load_documents(documents_df, f"{tmp_path}/table")
    rejected_df = documents_df.join(table.accepted(), "doc_id", "left_anti")
    assert collect_sorted_rows(
        table.quarantined(), "doc_id", "body"
    ) == collect_sorted_rows(rejected_df, "doc_id", "body")


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_BYTE_LIMIT, 0])
def test_maps_each_duplicate_to_retained_document(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", broadcast_limit)

    def make_document(doc_id, indexed_s, key):
        body = json.dumps(
            {"path": TARGET_PATH, "key": key, "count": "1", "timestamp": "0"}
        )
        return {"doc_id": doc_id, "indexed_at": utc_datetime(indexed_s), "body": body}

    duplicates = [
        make_document("a", 2, "7"),
        make_document("c", 1, "07"),
        make_document("b", 1, "+7"),
    ]
    write_rows(
        tmp_path / "export",
        "index_documents",
        [*duplicates, make_document("d", 3, "8")],
    )
    export_df = spark.read.parquet(f"{tmp_path}/export")
    deduplicated_df = ingest.deduplicate_documents(
        export_df, f"{tmp_path}/kept", f"{tmp_path}/surplus"
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "copies") == [
        ("b", 3),
        ("d", 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/surplus")) == [
        ("a", "b"),
        ("c", "b"),
    ]


def test_message_source_parses_json_and_fails_on_malformed_input(
    spark, tmp_path, lines_dir, drain
):
    def run_stream():
        source = MessageSource(
            spark, schemas.LOG_BATCHES, "text", {"path": str(lines_dir)}
        )
        finish(drain.start(source.stream(), FileSink(f"{tmp_path}/read").stream_writer))

    (lines_dir / "1").write_text(as_json(make_batch(1, [make_hit(5)])))
    run_stream()
    assert collect_as_dicts(spark.read.parquet(f"{tmp_path}/read")) == [
        make_batch(1, [make_hit(5)])
    ]
    (lines_dir / "2").write_text('{"batch_id": "x"}')
    with pytest.raises(StreamingQueryException, match="MALFORMED_RECORD"):
        run_stream()


def test_checked_table_fails_on_json_schema_mismatch(spark, lines_dir):
    (lines_dir / "1").write_text('{"batch_id": "x"}')
    source = FileSource(spark, str(lines_dir), schemas.LOG_BATCHES, "json")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        source.checked_table().collect()
