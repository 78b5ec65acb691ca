"""Join helpers for large tables and skewed keys.

Each function takes the ``size`` of the smaller side in bytes, and estimates it if omitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.frames import estimate_size_bytes

BROADCAST_BYTE_LIMIT = 64 * 2**20

# Number of most frequent keys to broadcast when the full lookup table is too large.
HOT_KEYS = 10_000


def is_broadcastable(df: DataFrame, size: int | None = None) -> bool:
    """Return whether a DataFrame is small enough to broadcast."""
    if size is None:
        (size,) = df.agg(estimate_size_bytes(df)).first()
    return size <= BROADCAST_BYTE_LIMIT


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df, size) else df


def lookup_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` with unique keys, handling key skew in ``rows``.

    A small table is broadcast in full. For a larger one, only the hot keys' entries are broadcast
    and the remaining rows use a shuffle join, where no key can exceed 1/10,000 of all rows.
    In that case ``rows`` is scanned more than once, so it should be materialized.
    """
    join_keys = list(join_keys)
    if is_broadcastable(table, size):
        return rows.join(F.broadcast(table), join_keys, "left")
    key_counts = rows.groupBy(*join_keys).agg(F.count("*").alias("_uses"))
    hot_keys = F.broadcast(
        key_counts.orderBy(F.desc("_uses"), *join_keys)
        .limit(HOT_KEYS)
        .select(*join_keys)
    )
    hot_entries = F.broadcast(table.join(hot_keys, join_keys, "left_semi"))
    hot_rows = rows.join(hot_keys, join_keys, "left_semi").join(
        hot_entries, join_keys, "left"
    )
    other_rows = rows.join(hot_keys, join_keys, "left_anti").join(
        table, join_keys, "left"
    )
    return hot_rows.unionByName(other_rows)
