"""Declared schemas of the input tables. All timestamps are UTC, stored without a time zone."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

LOG_BATCHES = """
    batch_id BIGINT, shard BIGINT, cursor_pos BIGINT, ingest_time TIMESTAMP_NTZ,
    log_groups ARRAY<STRUCT<
        source_host: STRING,
        logs: ARRAY<STRUCT<contents: MAP<STRING, STRING>>>
    >>
"""
LOG_SHARDS = "shard BIGINT, shard_state STRING, created_at TIMESTAMP_NTZ"
CONSUMER_CHECKPOINTS = """
    consumer_group STRING, shard BIGINT, cursor_pos BIGINT, updated_at TIMESTAMP_NTZ
"""
JOB_ARGS = "job_id BIGINT, path_arg STRING, key_arg STRING"
INDEX_DOCUMENTS = "doc_id STRING, indexed_at TIMESTAMP_NTZ, body STRING"
PAGE_EDITS = """
    edit_id BIGINT, parent_id BIGINT, received_at TIMESTAMP_NTZ, edit_time TIMESTAMP_NTZ,
    user_name STRING, title STRING, byte_diff INT, summary STRING, is_minor BOOLEAN, is_bot BOOLEAN
"""
EDIT_FEED = "line_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING"
TOPIC_MESSAGES = "msg_offset BIGINT, appended_at TIMESTAMP_NTZ, message STRING"
EVENTS = """
    event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING
"""
PAGES = "page_id BIGINT, url STRING, html STRING"

SCHEMAS_BY_TABLE = {
    "log_batches": LOG_BATCHES,
    "log_shards": LOG_SHARDS,
    "consumer_checkpoints": CONSUMER_CHECKPOINTS,
    "job_args": JOB_ARGS,
    "index_documents": INDEX_DOCUMENTS,
    "page_edits": PAGE_EDITS,
    "edit_feed": EDIT_FEED,
    "topic_messages": TOPIC_MESSAGES,
    "events": EVENTS,
    "pages": PAGES,
}

# Columns that a record must have to be valid, keyed by schema.
REQUIRED_COLUMNS = {
    LOG_BATCHES: ("batch_id", "shard", "cursor_pos", "ingest_time"),
    PAGE_EDITS: ("received_at",),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the declared columns, or raise ``SchemaMismatchError`` listing every mismatch."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*expected_types)
