"""Plain Parquet tables, written once or overwritten by date partition."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from windrow import storage
from windrow.settings import (
    get_unset_defaults,
    session_settings,
    concurrent_file_writers,
)

# Spark sizes tasks by compressed shuffle bytes, but count data is over 10x larger in memory.
_PARTITION_SIZE_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def _partitioned_writer(df: DataFrame, *partition_by: str) -> Iterator[DataFrameWriter]:
    """Yield a partitioned writer whose per-task memory use is independent of partition size.

    A small partition is written as one file, and a large one is split across tasks. Each task
    writes rows directly to their files and only falls back to sorting if it has many partitions.
    """
    spark = df.sparkSession
    with session_settings(
        spark, get_unset_defaults(spark, _PARTITION_SIZE_CONF)
    ), concurrent_file_writers(spark):
        yield df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    if partition_by:
        with _partitioned_writer(df, *partition_by) as writer:
            writer.parquet(path)
    else:
        df.write.parquet(path)
    return _read_back(df, path)


def replace_days(df: DataFrame, path: str) -> DataFrame:
    """Overwrite only the ``window_date`` partitions for which ``df`` has rows.

    Rebalancing writes a small partition as one file and still splits a large one across tasks.
    """
    entries = storage.list_dir(df.sparkSession, path)
    if not all(entry.startswith("window_date=") for entry in entries):
        raise ValueError(f"{path} holds something other than a table of days")
    with_date = df.withColumn("window_date", F.col("window_start").cast("date"))
    with _partitioned_writer(with_date, "window_date") as writer:
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            path
        )
    return _read_back(df, path)
