"""Helpers for building test input rows and files."""

import json
import os
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from windrow import schemas
from windrow.sources.files import FileSource

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_LONG = pa.int64()
_LOG_TYPE = pa.struct({"contents": pa.map_(_TEXT, _TEXT)})
_LOG_GROUPS_TYPE = pa.list_(
    pa.struct({"source_host": _TEXT, "logs": pa.list_(_LOG_TYPE)})
)

_TABLE_COLUMNS = {
    "log_batches": dict(
        batch_id=_LONG,
        shard=_LONG,
        cursor_pos=_LONG,
        ingest_time=_TIME,
        log_groups=_LOG_GROUPS_TYPE,
    ),
    "log_shards": dict(shard=_LONG, shard_state=_TEXT, created_at=_TIME),
    "consumer_checkpoints": dict(
        consumer_group=_TEXT, shard=_LONG, cursor_pos=_LONG, updated_at=_TIME
    ),
    "job_args": dict(job_id=_LONG, path_arg=_TEXT, key_arg=_TEXT),
    "index_documents": dict(doc_id=_TEXT, indexed_at=_TIME, body=_TEXT),
    "page_edits": dict(
        edit_id=_LONG,
        parent_id=_LONG,
        received_at=_TIME,
        edit_time=_TIME,
        user_name=_TEXT,
        title=_TEXT,
        byte_diff=pa.int32(),
        summary=_TEXT,
        is_minor=pa.bool_(),
        is_bot=pa.bool_(),
    ),
    "edit_feed": dict(line_id=_LONG, received_at=_TIME, payload=_TEXT),
    "topic_messages": dict(msg_offset=_LONG, appended_at=_TIME, message=_TEXT),
    "events": dict(
        event_id=_LONG,
        ts=_TIME,
        user_id=_LONG,
        event_type=_TEXT,
        value=pa.float64(),
        props=_TEXT,
    ),
    "pages": dict(page_id=_LONG, url=_TEXT, html=_TEXT),
}

TARGET_PATH = "/analysis/path"


def utc_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def make_log(uri: str | None, time: object = None, **fields: str | None) -> dict:
    """Build a log record with the given URI, request time and extra fields."""
    request_time = None if time is None else str(time)
    return {"contents": {"uri": uri, "request_time": request_time, **fields}}


def make_hit(time: object, key: int = 1, **fields: str | None) -> dict:
    """Build a log record for a request to ``TARGET_PATH``."""
    return make_log(f"{TARGET_PATH}?id={key}", time, **fields)


def make_non_target_log(time: object) -> dict:
    """Build a log record for a request to a path other than ``TARGET_PATH``."""
    return make_log("/other?id=1", time)


def make_batch(
    batch_id: int,
    *groups: list,
    shard: int = 0,
    cursor: int | None = None,
    ingest: float = 0,
) -> dict:
    """Build a log batch row from groups, each given as a list of log records."""
    return {
        "batch_id": batch_id,
        "shard": shard,
        "cursor_pos": batch_id if cursor is None else cursor,
        "ingest_time": utc_datetime(ingest),
        "log_groups": [{"source_host": "web", "logs": logs} for logs in groups],
    }


def make_edit(
    edit_id: int,
    received_seconds: float,
    user: str | None = "u",
    diff: int | None = 1,
    **overrides: object,
) -> dict:
    """Build a page edit row; unspecified columns are written as null."""
    row = {
        "edit_id": edit_id,
        "received_at": utc_datetime(received_seconds),
        "user_name": user,
        "byte_diff": diff,
    }
    return row | overrides


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(_TABLE_COLUMNS[table])), path
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table to a data directory; unspecified tables are empty."""
    for name in _TABLE_COLUMNS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


class LandingDirectory:
    """A streaming source directory whose files are read in the order they were added."""

    def __init__(self, spark: SparkSession, folder: Path, table: str):
        folder.mkdir()
        self._folder = folder
        self._table = table
        self._files = 0
        self._opened = folder.stat().st_mtime
        self.source = FileSource(
            spark, str(folder), schemas.SCHEMAS_BY_TABLE[table], files_per_cycle=1
        )

    def add(self, *row_batches: Sequence[dict]) -> FileSource:
        """Write one file per batch of rows and return the source."""
        for rows in row_batches:
            self._files += 1
            staging_path = self._folder / "_uploading"
            write_rows(staging_path, self._table, rows)
            os.utime(staging_path, (self._opened + self._files,) * 2)
            staging_path.rename(self._folder / f"{self._files:04d}.parquet")
        return self.source


def split_into_chunks(rows: Sequence[dict], num_chunks: int) -> list[Sequence[dict]]:
    """Split rows into consecutive chunks of roughly equal size."""
    boundaries = [len(rows) * i // num_chunks for i in range(num_chunks + 1)]
    return [
        rows[start:end] for start, end in zip(boundaries, boundaries[1:], strict=False)
    ]


def make_feed_line(
    line_id: int,
    received_seconds: float,
    user: object = "u",
    diff: object = 1,
    **fields,
) -> dict:
    """Build a raw edit feed row with the given fields in its JSON payload."""
    payload = json.dumps({"user": user, "byteDiff": diff, **fields})
    return {
        "line_id": line_id,
        "received_at": utc_datetime(received_seconds),
        "payload": payload,
    }
