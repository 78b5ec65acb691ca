"""Output message formats: search-index documents and ``(user,sum)`` topic lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrow.functions.text import to_bigint

# Sentinel timestamp (maximum BIGINT) for a document whose first batch had no minimum timestamp.
NO_TIMESTAMP = 9223372036854775807

# Document fields in serialization order. All values are strings.
DOCUMENT_FIELDS = ("path", "count", "key", "timestamp")


def format_index_document() -> Column:
    """Serialize the columns listed in ``DOCUMENT_FIELDS`` as a JSON document."""
    fields = [F.col(name).cast("string").alias(name) for name in DOCUMENT_FIELDS]
    return F.to_json(F.struct(*fields))


def format_topic_user(user: Column) -> Column:
    """Format a username for the topic, using the string ``null`` if it is missing."""
    return F.coalesce(user, F.lit("null"))


def format_topic_line(user: Column, total: Column) -> Column:
    """Format a ``(user,sum)`` line without escaping or padding."""
    return F.concat(
        F.lit("("),
        format_topic_user(user),
        F.lit(","),
        total.cast("string"),
        F.lit(")"),
    )


def parse_line_sum(line: Column) -> Column:
    """Extract the sum from a topic line, or return null if the line is invalid."""
    tail = F.substring_index(line, ",", -1)
    has_delimiters = line.startswith("(") & line.endswith(")") & line.contains(",")
    return F.when(has_delimiters, to_bigint(F.left(tail, F.length(tail) - 1)))


def parse_line_user(line: Column) -> Column:
    """Extract the user from a valid topic line.

    The line is split on the last comma because usernames may contain commas.
    """
    tail = F.substring_index(line, ",", -1)
    return F.substr(line, F.lit(2), F.length(line) - F.length(tail) - 2)
