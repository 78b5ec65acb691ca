"""Decoders that parse JSON lines, index documents and topic lines into typed rows.

Decoders never raise on invalid input. Each adds an ``outcome`` column, holding ``ok`` or an error
code, and typed columns that are null unless the outcome is ``ok``.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow import schemas
from windrow.frames import with_pushdown_barrier
from windrow.functions import json_text, messages
from windrow.functions.text import to_bigint, to_int
from windrow.functions.times import from_millis

# Epoch milliseconds have at most 13 digits; a longer value is in the wrong unit.
_MAX_FEED_TIMESTAMP_MS = 9_999_999_999_999


def is_accepted() -> Column:
    """Return whether a row was decoded successfully."""
    return F.col("outcome") == "ok"


def _any_null(*columns: str) -> Column:
    return reduce(or_, map(F.isnull, columns))


def _with_json_object(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Add ``object``, parsed from ``json_col``; null unless it holds exactly one JSON object."""
    wrapped = df.withColumn(
        "sealed", json_text.parse_wrapped_json(F.col(json_col), schema)
    )
    json_object = json_text.extract_single_object(F.col("sealed"), F.col(json_col))
    return with_pushdown_barrier(wrapped, "sealed").withColumn("object", json_object)


def _with_json_members(
    df: DataFrame, json_col: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Parse the JSON object in ``json_col`` into ``members``, nulling fields of the wrong type.

    ``members`` is null unless there is exactly one object; ``any_missing`` flags missing fields.
    Most inputs round-trip unchanged through ``from_json`` and ``to_json``, which proves they are
    valid. Only the rest fall back to strict parsing, which is several times more expensive.
    """
    schema = ", ".join(f"{name} {dtype}" for name, dtype in field_types.items())
    fast_parsed = F.col("quick")
    strict_parsed = F.col("object")
    round_trips = F.col("is_plain")
    df = (
        with_pushdown_barrier(
            df.withColumn("quick", F.from_json(json_col, schema)), "quick"
        )
        .withColumn("is_plain", F.to_json(fast_parsed) == F.col(json_col))
        .withColumn("doubtful", F.when(round_trips, None).otherwise(F.col(json_col)))
    )
    df = _with_json_object(
        df, "doubtful", ", ".join(f"{name} VARIANT" for name in field_types)
    )

    typed_fields = [
        json_text.get_typed_value(strict_parsed[name], dtype).alias(name)
        for name, dtype in field_types.items()
    ]
    members = F.when(round_trips, fast_parsed).when(
        strict_parsed.isNotNull(), F.struct(*typed_fields)
    )
    missing_flags = [
        F.isnull(f"members.{name}") & json_text.is_missing_or_null(strict_parsed[name])
        for name in field_types
    ]
    return df.withColumn("members", members).withColumn(
        "any_missing", reduce(or_, missing_flags)
    )


def _with_decode_outcome(
    source: DataFrame,
    parsed: DataFrame,
    typed_cols: Mapping[str, Column],
    error_code: Column,
) -> DataFrame:
    """Return the ``source`` columns, the outcome and ``typed_cols``, which are null on error."""
    validated = parsed.withColumns(dict(typed_cols)).withColumn(
        "outcome", F.coalesce(error_code, F.lit("ok"))
    )
    values = [F.when(is_accepted(), F.col(name)).alias(name) for name in typed_cols]
    return with_pushdown_barrier(
        validated.select(*source.columns, "outcome", *values), "outcome", *typed_cols
    )


def decode_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``line`` as a log batch, marked ``incomplete`` if a required field is null."""
    required_cols = schemas.REQUIRED_COLUMNS[schemas.LOG_BATCHES]
    typed_cols = {
        name: F.col("object")[name] for name in (*required_cols, "log_groups")
    }
    error_code = F.when(F.isnull("object"), "malformed").when(
        _any_null(*required_cols), "incomplete"
    )
    return _with_decode_outcome(
        lines,
        _with_json_object(lines, "line", schemas.LOG_BATCHES),
        typed_cols,
        error_code,
    )


def decode_edit_feed(feed: DataFrame, *, needs_time: bool = True) -> DataFrame:
    """Parse each JSON ``payload`` into ``user_name``, ``byte_diff``, ``edit_time`` and ``title``.

    Fields must have the expected JSON type; there is no coercion between strings and numbers.
    If ``needs_time`` is false, edits without a valid timestamp are also accepted.
    """
    field_types = {
        "timestamp": "BIGINT",
        "title": "STRING",
        "user": "STRING",
        "byteDiff": "BIGINT",
    }
    millis = F.col("members.timestamp")
    typed_cols = {
        "user_name": F.col("members.user"),
        "byte_diff": F.col("members.byteDiff").try_cast("int"),
        "edit_time": F.when(
            millis.between(1, _MAX_FEED_TIMESTAMP_MS), from_millis(millis)
        ),
        "title": F.col("members.title"),
    }
    error_code = (
        F.when(F.isnull("members"), "malformed")
        .when(F.isnull("user_name"), "bad_user")
        .when(F.isnull("byte_diff"), "bad_diff")
        .when(F.isnull("edit_time") & F.lit(needs_time), "bad_time")
    )
    return _with_decode_outcome(
        feed, _with_json_members(feed, "payload", field_types), typed_cols, error_code
    )


def decode_documents(documents: DataFrame) -> DataFrame:
    """Parse the string fields of each JSON ``body`` into typed ``path, key, count, timestamp``."""
    field_types = dict.fromkeys(messages.DOCUMENT_FIELDS, "STRING")
    typed_cols = {
        "path": F.col("members.path"),
        "key": to_int(F.col("members.key")),
        "count": to_int(F.col("members.count")),
        "timestamp": to_bigint(F.col("members.timestamp")),
    }
    error_code = (
        F.when(F.isnull("members"), "malformed")
        .when(F.col("any_missing"), "missing_field")
        .when(_any_null(*typed_cols), "bad_type")
    )
    return _with_decode_outcome(
        documents,
        _with_json_members(documents, "body", field_types),
        typed_cols,
        error_code,
    )


def decode_topic_lines(topic: DataFrame) -> DataFrame:
    """Parse each ``(user,sum)`` string in ``message`` into ``user_name`` and ``sum_diff``."""
    line = F.col("message")
    typed_cols = {
        "user_name": messages.parse_line_user(line),
        "sum_diff": messages.parse_line_sum(line),
    }
    return _with_decode_outcome(
        topic, topic, typed_cols, F.when(F.isnull("sum_diff"), "malformed")
    )
