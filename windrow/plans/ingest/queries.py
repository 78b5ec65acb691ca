"""Queries that build typed tables from nested batches, JSON lines, documents and topic messages."""

from pyspark.sql import DataFrame, SparkSession

from windrow.jobs import ingest
from windrow.operators.decoding import is_accepted
from windrow.plans.defaults import create_one_off_run
from windrow.scratch import create_scratch_dir
from windrow.settings import concurrent_file_writers
from windrow.sources.files import FileSource, read_stream, read_table
from windrow.streaming.run import finish


def log_flatten_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten batches into an archive and return each log's position, raw URI and raw time.

    Both valid and invalid logs are stored unparsed, so downstream queries do not have to flatten
    the batches again.
    """
    work_dir, runner = create_one_off_run(spark, "archive")
    batches = read_stream(spark, data_dir, "log_batches")
    with concurrent_file_writers(spark):
        finish(ingest.start_log_archive(batches, f"{work_dir}/logs", runner))
    archive = FileSource(spark, f"{work_dir}/logs", ingest.ARCHIVE_SCHEMA).table()
    return archive.drop("contents", "ingest_date")


def edit_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw edit feed and return each line's outcome, with typed values if it is valid.

    The outcome is the first match among ``malformed``, ``bad_user``, ``bad_diff``, ``bad_time``
    and ``ok``. Rejected lines are quarantined with their payload.
    """
    work_dir, runner = create_one_off_run(spark, "feed")
    table = ingest.feed_table(spark, f"{work_dir}/edits")
    with concurrent_file_writers(spark):
        finish(
            ingest.start_feed_ingest(
                read_stream(spark, data_dir, "edit_feed"), table, runner
            )
        )
    return table.read().select(
        "line_id", "outcome", "user_name", "byte_diff", "edit_time"
    )


def topic_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message in the result topic, with the parsed user and sum if it is valid.

    User names are not escaped on the topic, so the line is split on its last comma. Invalid
    messages are quarantined with their raw text.
    """
    work_dir, runner = create_one_off_run(spark, "topic")
    table = ingest.topic_table(spark, f"{work_dir}/sums")
    messages = read_stream(spark, data_dir, "topic_messages")
    with concurrent_file_writers(spark):
        finish(ingest.start_topic_ingest(messages, table, runner))
    return table.read().select(
        "msg_offset", is_accepted().alias("valid"), "user_name", "sum_diff"
    )


def index_mapping_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index document's outcome, with typed values if it conforms to the mapping.

    The outcome is the first match among ``malformed``, ``missing_field``, ``bad_type`` and
    ``ok``. Rejected documents are quarantined with their body.
    """
    documents = read_table(spark, data_dir, "index_documents")
    table = ingest.load_documents(
        documents, f"{create_scratch_dir(spark, 'mapping')}/documents"
    )
    return table.read().select("doc_id", "outcome", "path", "key", "count", "timestamp")


def index_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid index documents and return them with their copy counts.

    An index with auto-generated ids stores a replayed document as a duplicate. The ids to delete
    are written alongside the retained documents.
    """
    work_dir = create_scratch_dir(spark, "cleanup")
    documents = read_table(spark, data_dir, "index_documents")
    deduplicated = ingest.deduplicate_documents(
        documents, f"{work_dir}/kept", f"{work_dir}/to_delete"
    )
    return deduplicated.drop("indexed_at")
