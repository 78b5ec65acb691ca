"""Ingest raw input into typed tables. Invalid records are quarantined with their raw text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windrow import schemas
from windrow.functions.messages import DOCUMENT_FIELDS
from windrow.operators import decoding
from windrow.operators.batches import ARRIVAL_ORDER, field_count, flatten_logs
from windrow.operators.joins import lookup_join
from windrow.scratch import materialize
from windrow.sinks.destination import FileSink
from windrow.sinks.routed import RoutedTable
from windrow.sinks.tables import write_table
from windrow.sources.files import FileSource
from windrow.streaming.run import StreamRun

ARCHIVE_SCHEMA = """
    batch_id BIGINT, group_pos INT, log_pos INT, shard BIGINT, ingest_time TIMESTAMP_NTZ,
    source_host STRING, uri STRING, request_time STRING, n_fields INT,
    contents MAP<STRING, STRING>, ingest_date DATE
"""


def _with_ingest_date(df: DataFrame) -> DataFrame:
    return df.withColumn("ingest_date", F.col("ingest_time").cast("date"))


def log_table(spark: SparkSession, path: str) -> RoutedTable:
    """Return the table for log batches, partitioned by ingest date, and malformed lines."""
    schema = f"{schemas.LOG_BATCHES}, outcome STRING, line STRING, ingest_date DATE"
    return RoutedTable(spark, path, schema, raw="line", partition_by=("ingest_date",))


def start_log_file_ingest(
    landing_dir: str,
    table: RoutedTable,
    runner: StreamRun,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest each JSON Lines file in ``landing_dir`` once, using the declared nested schema.

    Lines are read as text and then parsed, because Spark's JSON reader would silently skip blank
    lines, ignore trailing text after an object and expand an array of objects into rows.
    """
    source = FileSource(
        table.spark, landing_dir, "line STRING", "text", files_per_trigger
    )
    batches = _with_ingest_date(decoding.decode_log_lines(source.stream()))
    return runner.start(batches, table.stream_writer)


def start_log_archive(
    batches: DataFrame, archive_dir: str, runner: StreamRun
) -> StreamingQuery:
    """Append every log, with all its fields, to a flat table partitioned by ingest date."""
    logs = flatten_logs(_with_ingest_date(batches)).select(
        *ARRIVAL_ORDER,
        "shard",
        "ingest_time",
        "source_host",
        "uri",
        "request_time",
        field_count("contents").alias("n_fields"),
        "contents",
        "ingest_date",
    )
    sink = FileSink(archive_dir)
    return runner.start(
        logs, lambda df: sink.stream_writer(df).partitionBy("ingest_date")
    )


def feed_table(spark: SparkSession, path: str) -> RoutedTable:
    """Return the table for typed edit events and rejected feed lines."""
    schema = f"""
        {schemas.EDIT_FEED}, outcome STRING,
        user_name STRING, byte_diff INT, edit_time TIMESTAMP_NTZ, title STRING
    """
    return RoutedTable(spark, path, schema, raw="payload")


def start_feed_ingest(
    feed: DataFrame, table: RoutedTable, runner: StreamRun
) -> StreamingQuery:
    """Parse a stream of raw JSON edit lines into a :func:`feed_table`."""
    return runner.start(decoding.decode_edit_feed(feed), table.stream_writer)


def topic_table(spark: SparkSession, path: str) -> RoutedTable:
    """Return the table for typed ``(user,sum)`` messages and invalid messages."""
    schema = (
        f"{schemas.TOPIC_MESSAGES}, outcome STRING, user_name STRING, sum_diff BIGINT"
    )
    return RoutedTable(spark, path, schema, raw="message")


def start_topic_ingest(
    topic: DataFrame, table: RoutedTable, runner: StreamRun
) -> StreamingQuery:
    """Parse a stream of topic messages into a :func:`topic_table`."""
    return runner.start(decoding.decode_topic_lines(topic), table.stream_writer)


def load_documents(documents: DataFrame, path: str) -> RoutedTable:
    """Write an index export using the index mapping's types, and quarantine invalid documents."""
    schema = f"""
        {schemas.INDEX_DOCUMENTS}, outcome STRING, path STRING, key INT, count INT, timestamp BIGINT
    """
    table = RoutedTable(documents.sparkSession, path, schema, raw="body")
    table.write(decoding.decode_documents(documents))
    return table


def deduplicate_documents(
    documents: DataFrame, survivors_path: str, deletions_path: str
) -> DataFrame:
    """Deduplicate documents replayed into an index without document ids; return the survivors.

    Among valid documents with equal values, the earliest indexed is kept, with ties broken by
    lowest id. Every other ``doc_id`` is written to ``deletions_path`` with its ``survivor_id``.
    Survivors are selected by aggregation, so millions of duplicates of one document are never
    shuffled to a single task.
    """
    decoded = decoding.decode_documents(documents).filter(decoding.is_accepted())
    with materialize(decoded.drop("body", "outcome"), "documents") as valid:
        groups = valid.rows.groupBy(*DOCUMENT_FIELDS).agg(
            F.min(F.struct("indexed_at", "doc_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        earliest = groups.select(
            "first.*", "path", "key", "count", "timestamp", "copies"
        )
        survivors = write_table(earliest, survivors_path)

        survivor_id = F.col("doc_id").alias("survivor_id")
        survivor_lookup = survivors.filter(F.col("copies") > 1).select(
            survivor_id, *DOCUMENT_FIELDS
        )
        matched = lookup_join(valid.rows, survivor_lookup, DOCUMENT_FIELDS)
        duplicates = matched.filter(F.col("doc_id") != F.col("survivor_id"))
        write_table(duplicates.select("doc_id", "survivor_id"), deletions_path)
    return survivors
