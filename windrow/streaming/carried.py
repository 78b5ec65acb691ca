"""State persisted between micro-batches in a directory under the job's checkpoint.

This supports cross-key logic that Spark's keyed state cannot express, such as a watermark that
advances within a micro-batch. A retried micro-batch starts from the same state.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from windrow import storage
from windrow.streaming.run import MicroBatch


class _MicroBatchState:
    def __init__(self, folder: str):
        self._folder = folder
        self._written: dict[int, storage.ManagedDirectory] = {}

    def _last_number(self, spark: SparkSession) -> int:
        names = storage.list_dir(spark, self._folder)
        return max((int(name.partition("-")[0]) for name in names), default=-1)

    def _remember(
        self, state_dir: storage.ManagedDirectory | None, batch: MicroBatch
    ) -> None:
        if state_dir:
            self._written[batch.number] = state_dir

    def _free_before(self, batch_id: int) -> None:
        """Delete state that this run wrote before ``batch_id``, which retries no longer need."""
        for expired_id in [
            written_id for written_id in self._written if written_id < batch_id
        ]:
            self._written.pop(expired_id).remove()


class StateTable(_MicroBatchState):
    """Tabular state that each micro-batch either replaces or appends to."""

    def __init__(self, folder: str, schema: str):
        super().__init__(folder)
        self._schema = schema

    def before(self, spark: SparkSession, batch: MicroBatch) -> DataFrame | None:
        """Return the state before ``batch``, or None for the first micro-batch."""
        return self._left_by(spark, batch.number - 1) if batch.number else None

    def latest(self, spark: SparkSession) -> DataFrame:
        """Return the latest state (initially empty), even if its micro-batch did not complete."""
        return self._left_by(spark, self._last_number(spark))

    def save(self, df: DataFrame, batch: MicroBatch) -> None:
        """Save ``df`` as the full state snapshot for the next micro-batch."""
        self._remember(
            storage.publish_once(df, f"{self._folder}/{batch.number}"), batch
        )
        if not storage.exists(df.sparkSession, self._additions(batch.number - 1)):
            self._free_before(batch.number - 1)

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        """Append ``df`` to the state without rewriting existing rows."""
        self._remember(storage.publish_once(df, self._additions(batch.number)), batch)

    def _left_by(self, spark: SparkSession, batch_id: int) -> DataFrame:
        paths = []
        while storage.exists(spark, self._additions(batch_id)):
            paths.append(self._additions(batch_id))
            batch_id -= 1
        if batch_id >= 0:
            paths.append(f"{self._folder}/{batch_id}")
        return spark.read.schema(self._schema).parquet(*paths)

    def _additions(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id}-added"


class StateMetadata(_MicroBatchState):
    """Small state, at most a few values per shard, read and written without a Spark job."""

    def before(self, spark: SparkSession, batch: MicroBatch) -> dict[str, Any]:
        """Return the previous micro-batch's metadata, or an empty dict if ``batch`` is first."""
        return self._read(spark, batch.number - 1)

    def latest(self, spark: SparkSession) -> dict[str, Any]:
        """Return the latest metadata, even if its micro-batch did not complete."""
        return self._read(spark, self._last_number(spark))

    def save(
        self, spark: SparkSession, metadata: dict[str, Any], batch: MicroBatch
    ) -> dict[str, Any]:
        """Save metadata for ``batch`` unless an earlier attempt did; return the stored value."""
        state_dir = storage.publish_metadata(
            spark, f"{self._folder}/{batch.number}", metadata
        )
        self._remember(state_dir, batch)
        self._free_before(batch.number - 1)
        return metadata if state_dir else self._read(spark, batch.number)

    def _read(self, spark: SparkSession, batch_id: int) -> dict[str, Any]:
        return (
            storage.read_metadata(spark, f"{self._folder}/{batch_id}")
            if batch_id >= 0
            else {}
        )
