"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from windrow.frames import estimate_size_bytes, alias_columns
from windrow.storage import ManagedDirectory, runs_on_one_machine

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="windrow-"))
    return sc.getCheckpointDir()


def _create_managed_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    directory = ManagedDirectory(spark, get_checkpoint_dir(spark), f"windrow-{purpose}")
    directory.remove_at_exit()
    return directory


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the checkpoint directory that is deleted on application exit."""
    return _create_managed_dir(spark, purpose).path


@dataclass(frozen=True)
class ScratchTable:
    """A materialized DataFrame, its ``size`` in bytes, and the metrics observed during the write.

    The files are deleted on application exit, by :meth:`discard` or on leaving a ``with`` block.
    """

    rows: DataFrame
    size: int
    measures: dict[str, Any]
    folder: ManagedDirectory

    def discard(self) -> None:
        """Delete the underlying files. Call this only once ``rows`` is no longer needed."""
        self.folder.remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def materialize(df: DataFrame, purpose: str, /, **metrics: Column) -> ScratchTable:
    """Write a DataFrame to scratch storage to truncate its lineage or avoid recomputing it.

    ``metrics`` are aggregates over all rows, computed during the write without an extra pass.
    """
    spark = df.sparkSession
    directory = _create_managed_dir(spark, purpose)
    observation = Observation()
    observed = df.observe(
        observation, estimate_size_bytes(df).alias("_size"), *alias_columns(metrics)
    )
    observed.write.mode("append").parquet(directory.path)
    metric_values = dict(observation.get)
    materialized = spark.read.schema(df.schema).parquet(directory.path)
    return ScratchTable(
        materialized, metric_values.pop("_size"), metric_values, directory
    )
