"""Strict integer parsing that accepts only an optional sign followed by ASCII digits.

A plain cast accepts surrounding whitespace and is slow on invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_integer(text: Column) -> Column:
    """Check whether ``text`` is an integer string of any length."""
    return text.rlike(_INTEGER_PATTERN)


def to_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer, or return null if it is invalid or out of range."""
    return F.when(is_integer(text), text.try_cast("int"))


def to_bigint(text: Column) -> Column:
    """Parse a string as a 64-bit integer, or return null if it is invalid or out of range."""
    return F.when(is_integer(text), text.try_cast("bigint"))
