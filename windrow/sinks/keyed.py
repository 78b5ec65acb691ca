"""Merge-on-read upserts on plain Parquet, for clusters without a table format with ``MERGE``.

Each upsert atomically adds one directory of changed rows, so its cost scales with the changes and
existing data is never overwritten. Reads merge the directories with a ``groupBy``. To keep their
number low, every 16th upsert compacts the last 16 into one, every 256th the last 256, and so on.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow import storage
from windrow.frames import alias_columns

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_DIR_NAME_PATTERN = re.compile(rf"v(\d+)-(\d+)-({_LABEL_PATTERN})")


@dataclass(frozen=True)
class _ChangeSet:
    """A directory covering versions ``first`` to ``last``, with the label of the last upsert."""

    first: int
    last: int
    label: str

    @property
    def name(self) -> str:
        return f"v{self.first:010d}-{self.last:010d}-{self.label}"


class KeyedTable:
    """A single-writer table with one row per distinct value of ``keys``.

    By default a newer row replaces an older one. ``merge`` maps columns to aggregates that combine
    their values instead. Each aggregate must be valid on its own partial results, like a sum.

    Each upsert has a label as its idempotency key and is skipped if that label is already recorded.
    After compaction, superseded directories written by this instance are deleted with their labels.
    This is safe for streams, which only replay their last micro-batch; set ``keep_history`` if
    older labels can be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Mapping[str, Column] | None = None,
        *,
        keep_history: bool = False,
        fold: int = 16,
    ):
        if fold < 2:
            raise ValueError("a fold takes at least two folders")
        self._spark = spark
        self._path = path
        self._keys = keys
        self._schema = StructType.fromDDL(f"{schema}, _version BIGINT")
        self._merge = merge or {}
        self._keep_history = keep_history
        self._fold = fold
        self._written: dict[_ChangeSet, storage.ManagedDirectory] = {}

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later upserts are not visible in it."""
        active_sets = _get_active_change_sets(self._history())
        df = self._load(active_sets)
        return (self._merged(df) if len(active_sets) > 1 else df).drop("_version")

    def claim(self, *job_args: str | int) -> None:
        """Bind the table to a job's arguments, raising if it was written with different ones."""
        storage.claim(self._spark, self._path, *job_args)

    def is_new(self) -> bool:
        """Return whether the table has no upserts yet."""
        return not self._history()

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been applied."""
        return any(change_set.label == label for change_set in self._history())

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df`` unless ``label`` is already recorded. Keys must be unique within ``df``."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(f"a label must match {_LABEL_PATTERN}, unlike {label!r}")
        history = self._history()
        if any(change_set.label == label for change_set in history):
            return
        active_sets = _get_active_change_sets(history)
        version = active_sets[0].last + 1 if active_sets else 0
        new_set = _ChangeSet(version + 1 - self._span(version + 1), version, label)

        df = df.withColumn("_version", F.lit(version)).to(self._schema)
        to_compact = [
            change_set
            for change_set in active_sets
            if change_set.first >= new_set.first
        ]
        if to_compact:
            df = self._merged(df.unionByName(self._load(to_compact)))
        directory = storage.publish_once(df, f"{self._path}/{new_set.name}")
        if to_compact:
            # Retain the just-compacted directories until the next compaction for in-flight readers.
            for change_set in self._written.keys() - active_sets:
                self._written.pop(change_set).remove()
        if directory and not self._keep_history:
            self._written[new_set] = directory

    def _span(self, num_upserts: int) -> int:
        """Return the largest power of ``fold`` that divides ``num_upserts``."""
        span = 1
        while num_upserts % (span * self._fold) == 0:
            span *= self._fold
        return span

    def _history(self) -> list[_ChangeSet]:
        matches = list(
            map(_DIR_NAME_PATTERN.fullmatch, storage.list_dir(self._spark, self._path))
        )
        if not all(matches):
            raise ValueError(
                f"{self._path} holds something other than an upserted table"
            )
        history = [
            _ChangeSet(int(match[1]), int(match[2]), match[3]) for match in matches
        ]
        if len({change_set.last for change_set in history}) < len(history):
            raise RuntimeError(
                f"two writers have upserted into {self._path} at the same time"
            )
        return history

    def _load(self, change_sets: Sequence[_ChangeSet]) -> DataFrame:
        paths = [f"{self._path}/{change_set.name}" for change_set in change_sets]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _merged(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self._schema.names if name not in self._keys]
        latest_values = {name: F.max_by(name, "_version") for name in value_columns}
        merged = df.groupBy(*self._keys).agg(
            *alias_columns({**latest_values, **self._merge})
        )
        return merged.select(*self._schema.names)


def _get_active_change_sets(history: Sequence[_ChangeSet]) -> list[_ChangeSet]:
    """Return the change sets not superseded by a later compaction, newest first."""
    active_sets: list[_ChangeSet] = []
    for change_set in sorted(
        history, key=lambda change_set: change_set.last, reverse=True
    ):
        if not active_sets or change_set.last < active_sets[-1].first:
            active_sets.append(change_set)
    return active_sets
