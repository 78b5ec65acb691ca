"""Replay stored tables to streaming jobs over multiple micro-batches.

A file stream reads whole files in arrival order, while a stored table has a few large, unordered
files. A replay rewrites the same rows into ordered segments.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from windrow import storage
from windrow.operators.running import with_range_block
from windrow.scratch import create_scratch_dir
from windrow.sources.files import FileSource


class OrderedReplay:
    """Replays a table through ``source`` in ascending ``order``, one segment at a time.

    ``order`` is a numeric column; rows with equal values stay in the same segment. The table is
    copied once, without a shuffle, and each segment has one file per input split.
    """

    def __init__(self, table: DataFrame, order: str, segments: int):
        self._spark = table.sparkSession
        scratch_dir = create_scratch_dir(self._spark, "replay")
        self._held = f"{scratch_dir}/held"
        self._released = f"{scratch_dir}/released"

        with_range_block(table, order, segments).write.partitionBy("block").parquet(
            self._held
        )
        partition_dirs = storage.list_dir(self._spark, self._held)
        self._waiting = sorted(
            int(name.removeprefix("block=")) for name in partition_dirs
        )

        storage.make_dirs(self._spark, self._released)
        self.source = FileSource(
            self._spark, f"{self._released}/*", table.schema.toDDL()
        )

    def play(self, query: StreamingQuery) -> None:
        """Publish each segment atomically and wait for the running query to process it."""
        while self._waiting:
            block = self._waiting.pop(0)
            storage.rename(
                self._spark, f"{self._held}/block={block}", f"{self._released}/{block}"
            )
            query.processAllAvailable()
