"""Small-file compaction for the closed day partitions of a streaming job's output."""

import hashlib
import math
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow import storage

MERGED_PREFIX = "merged-"
REPORT_SCHEMA = "day DATE, documents BIGINT, files_before BIGINT, files_after BIGINT"


class DayReport(NamedTuple):
    """A day partition's document count and its file counts before and after compaction."""

    day: date
    documents: int
    files_before: int
    files_after: int


class IncompleteMergeError(RuntimeError):
    """Raised when a day's compacted files do not contain exactly the rows of its source files."""


@dataclass(frozen=True)
class Compaction:
    """Compacts the ``day=.../cycle=...`` partitions of a Parquet ``folder`` into one per day.

    Each day is staged under ``_merging``, validated against its source, and swapped in with two
    renames. Readers never see duplicates, but the day is missing between the renames; the next run
    completes an interrupted swap. The original files are archived under ``_replaced``, which
    readers ignore. This job only deletes files that it wrote itself.
    """

    spark: SparkSession
    folder: str
    file_bytes: int = 256 * 2**20

    def run(self, first_open_day: date) -> list[DayReport]:
        """Compact every day partition before ``first_open_day`` that is not fully compacted."""
        if self.file_bytes < 1:
            raise ValueError("the size of a file must be above 0")
        for merge_id in storage.list_dir(self.spark, f"{self.folder}/_merging"):
            if storage.exists(self.spark, f"{self.folder}/_replaced/{merge_id}"):
                self._swap_in(merge_id)
        day_dirs = storage.list_dir(self.spark, self.folder)
        days = [date.fromisoformat(name.removeprefix("day=")) for name in day_dirs]
        return [self._compact(day) for day in days if day < first_open_day]

    def _compact(self, day: date) -> DayReport:
        path = f"{self.folder}/day={day}"
        cycle_dirs = storage.list_dir(self.spark, path)
        file_sizes = storage.get_file_sizes(self.spark, f"{path}/cycle=*/*")
        if not file_sizes:
            return DayReport(day, 0, 0, 0)
        source_df = self.spark.read.parquet(
            *(f"{path}/{cycle_dir}" for cycle_dir in cycle_dirs)
        )
        if len(cycle_dirs) == 1 and cycle_dirs[0].startswith(f"cycle={MERGED_PREFIX}"):
            return DayReport(day, source_df.count(), len(file_sizes), len(file_sizes))

        # Derive the ID from the source directories so that a retry can reuse the staged output.
        merge_id = f"{day}_{hashlib.sha256(repr(cycle_dirs).encode()).hexdigest()[:32]}"
        staging_path = f"{self.folder}/_merging/{merge_id}"
        n_files = math.ceil(sum(file_sizes) / self.file_bytes)
        written = storage.publish_once(source_df.repartition(n_files), staging_path)
        source_stats = _compute_count_and_checksum(source_df)
        is_valid = source_stats == _compute_count_and_checksum(
            self.spark.read.parquet(staging_path)
        )
        if not is_valid or cycle_dirs != storage.list_dir(self.spark, path):
            if written:
                written.remove()
            raise IncompleteMergeError(
                f"{staging_path} differs from the outputs in {path}"
            )

        files_after = len(storage.get_file_sizes(self.spark, f"{staging_path}/*"))
        storage.make_dirs(self.spark, f"{self.folder}/_replaced")
        storage.rename(self.spark, path, f"{self.folder}/_replaced/{merge_id}")
        self._swap_in(merge_id)
        return DayReport(day, source_stats[0], len(file_sizes), files_after)

    def _swap_in(self, merge_id: str) -> None:
        day, _, digest = merge_id.partition("_")
        storage.make_dirs(self.spark, f"{self.folder}/day={day}")
        output_path = f"{self.folder}/day={day}/cycle={MERGED_PREFIX}{digest}"
        storage.rename(self.spark, f"{self.folder}/_merging/{merge_id}", output_path)


def _compute_count_and_checksum(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum (the sum of the row hashes)."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())
