"""Materialise intermediate results and join on skewed keys, which may hold a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.scratch import ScratchTable, materialize
from windrow.settings import session_settings

HOT_KEYS = 50_000
ROWS_PER_SALT = 64
MAX_SALTS = 4096

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}


def store(df: DataFrame, purpose: str, /, **metrics: Column) -> ScratchTable:
    """Write a DataFrame to shared storage, where it survives executor loss, and count its ``rows``.

    Its shuffle files are no longer needed afterwards, so Spark cleans them up immediately. Arrow
    batches are kept small because both the JVM and Python retain the memory of their largest batch.
    """
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, purpose, rows=F.count("*"), **metrics)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("doc_id",),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``left`` to spread them across tasks.

    Left rows are salted by a hash of their ``spread_by`` columns, and matching ``right`` rows are
    replicated for each salt. Only a key hash and a salt count are broadcast for each of at most
    ``HOT_KEYS`` keys, so no key beyond that limit holds more than ``1 / HOT_KEYS`` of the rows.
    Keys are counted in a separate pass; supply ``keys_from`` if another DataFrame has the same keys
    and is cheaper to read.
    """
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError("keys of different types would get different salts")
    key_hash = F.xxhash64(*on)
    key_source = left if keys_from is None else keys_from
    key_counts = key_source.groupBy(key_hash.alias("_slot")).agg(
        F.count("*").alias("uses")
    )
    hot_keys = key_counts.filter(F.col("uses") > ROWS_PER_SALT).orderBy(
        F.desc("uses"), "_slot"
    )
    salts_per_key = F.least(F.ceil(F.col("uses") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    salt_lookup = F.broadcast(
        hot_keys.limit(HOT_KEYS).select("_slot", salts_per_key.alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_slot", key_hash).join(salt_lookup, "_slot", "left")
        return joined.withColumn("_salt", salt).drop("_slot", "_salts")

    salted_left = with_salt(left, F.pmod(F.xxhash64(*spread_by), n_salts))
    replicated_right = with_salt(right, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def find_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return the smallest power of two that ``count`` reaches in at most ``limit`` rows.

    Counts must be positive. The threshold selects a bounded number of the most frequent entries
    without sorting the table.
    """
    bits = F.length(F.bin("count")).alias("bits")
    n_rows = 0
    for histogram_bin in sorted(counts.groupBy(bits).count().collect(), reverse=True):
        n_rows += histogram_bin["count"]
        if n_rows > limit:
            return 2 ** histogram_bin["bits"]
    return 1
