"""Start positions for reading log batches, applied as filters to batch or streaming DataFrames."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow import storage
from windrow.functions.times import timestamp_literal
from windrow.operators.joins import broadcast_if_small
from windrow.sources.files import FileSource
from windrow.sources.messages import MessageSource

# Maximum number of terms in a pushdown filter. Above this, adjacent shards share a term.
_MAX_FILTER_TERMS = 100
_LEAST, _GREATEST = -(2**63), 2**63 - 1


def is_unread() -> Column:
    """Return whether ``cursor_pos >= stored_pos``, treating a missing position as unread."""
    return F.coalesce(F.col("cursor_pos") >= F.col("stored_pos"), F.lit(True))


def get_group_positions(checkpoints_df: DataFrame, group: str) -> DataFrame:
    """Return the ``stored_pos`` of each shard for a consumer group, matched by exact name."""
    group_df = checkpoints_df.filter(F.col("consumer_group") == group)
    return group_df.select("shard", F.col("cursor_pos").alias("stored_pos"))


def cursor_pushdown_filter(
    cursors: Mapping[int, int | None], *, other_shards: bool
) -> Column:
    """Build a pushdown predicate from literals to skip files that end before each shard's cursor.

    It matches every batch at or above its shard's cursor and, with ``other_shards``, all batches
    from shards without a cursor. False positives are possible, so an exact filter must follow.
    """
    ranges, next_shard = [], _LEAST
    for shard, cursor in sorted(
        item for item in cursors.items() if item[1] is not None
    ):
        if other_shards and next_shard < shard:
            ranges.append((next_shard, shard - 1, _LEAST))
        ranges.append((shard, shard, cursor))
        next_shard = shard + 1
    if other_shards and next_shard <= _GREATEST:
        ranges.append((next_shard, _GREATEST, _LEAST))

    terms = ["false"]
    step = max(math.ceil(len(ranges) / _MAX_FILTER_TERMS), 1)
    for start in range(0, len(ranges), step):
        min_shards, max_shards, min_cursors = zip(
            *ranges[start : start + step], strict=True
        )
        shard_predicate = f"shard >= {min_shards[0]} AND shard <= {max_shards[-1]}"
        terms.append(f"{shard_predicate} AND cursor_pos >= {min(min_cursors)}")
    return F.expr(" OR ".join(terms))


def filter_by_ingest_time(
    df: DataFrame, since: datetime, until: datetime | None = None
) -> DataFrame:
    """Return batches ingested in ``[since, until)``, pruning date partitions where possible."""
    filtered_df = df.filter(F.col("ingest_time") >= timestamp_literal(since))
    if until:
        filtered_df = filtered_df.filter(
            F.col("ingest_time") < timestamp_literal(until)
        )
    if "ingest_date" in df.columns:
        date_bounds = (
            timestamp_literal(bound).cast("date")
            for bound in (since, until or datetime.max)
        )
        filtered_df = filtered_df.filter(F.col("ingest_date").between(*date_bounds))
    return filtered_df


class StartPosition(ABC):
    """Base class for start positions, which determine the log batches to read."""

    mode: ClassVar[str]

    def skip_files(self, df: DataFrame) -> DataFrame:
        """Apply a pushdown filter that skips batches known to precede this position."""
        return df

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the columns required by :meth:`takes`."""
        return df

    @abstractmethod
    def takes(self) -> Column:
        """Return a predicate that matches the batches to read."""

    def select(self, df: DataFrame) -> DataFrame:
        """Return the batches from this position onward."""
        return (
            self.prepare(self.skip_files(df)).filter(self.takes()).select(*df.columns)
        )


@dataclass(frozen=True)
class Earliest(StartPosition):
    """Read every batch."""

    mode = "oldest"

    def takes(self) -> Column:
        return F.lit(True)


@dataclass(frozen=True)
class Latest(StartPosition):
    """Read only batches ingested after the job started."""

    mode = "newest"
    started_at: datetime

    @classmethod
    def since_first_start(cls, spark: SparkSession, checkpoint: str) -> Self:
        """Use the job's first start time, saved in the checkpoint so that restarts skip no data."""
        marker_dir = f"{checkpoint}/first_start"
        if not storage.list_dir(spark, marker_dir):
            storage.make_dirs(
                spark, f"{marker_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            )
        return cls(datetime.fromisoformat(storage.list_dir(spark, marker_dir)[0]))

    def skip_files(self, df: DataFrame) -> DataFrame:
        return filter_by_ingest_time(df, self.started_at)

    def takes(self) -> Column:
        return F.col("ingest_time") > timestamp_literal(self.started_at)


@dataclass(frozen=True)
class FromTime(StartPosition):
    """Read batches ingested at or after a timestamp."""

    mode = "timestamp"
    moment: datetime

    def skip_files(self, df: DataFrame) -> DataFrame:
        return filter_by_ingest_time(df, self.moment)

    def takes(self) -> Column:
        return F.col("ingest_time") >= timestamp_literal(self.moment)


@dataclass(frozen=True)
class FromCheckpoint(StartPosition):
    """Resume reading from a consumer group's stored positions."""

    mode = "checkpoint"
    checkpoints: DataFrame
    group: str

    def skip_files(self, df: DataFrame) -> DataFrame:
        cursors_by_shard = dict(
            get_group_positions(self.checkpoints, self.group).collect()
        )
        return df.filter(cursor_pushdown_filter(cursors_by_shard, other_shards=True))

    def prepare(self, df: DataFrame) -> DataFrame:
        positions_df = broadcast_if_small(
            get_group_positions(self.checkpoints, self.group)
        )
        return df.join(positions_df, "shard", "left")

    def takes(self) -> Column:
        return is_unread()


def read_log_batches(
    source: FileSource | MessageSource,
    start: StartPosition | None = None,
    *,
    stream: bool = False,
) -> DataFrame:
    """Read log batches from ``start`` (earliest by default) as a batch or streaming DataFrame."""
    df = source.stream() if stream else source.table()
    return start.select(df) if start else df
