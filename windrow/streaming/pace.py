"""Process a backlog in rate-limited chunks, regardless of input file size."""

import time
from collections.abc import Callable, Generator
from contextlib import closing
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from windrow import storage
from windrow.streaming.run import MicroBatch, StreamRun, finish

# Processes one labeled chunk. Must be idempotent for a given label.
ChunkTask = Callable[[str], None]
ChunkTasks = Generator[ChunkTask, None, None]


@dataclass(frozen=True)
class Pace:
    """Processes one chunk at a time, pausing between chunks, until the backlog is drained.

    A stream can only read whole files, so each micro-batch is split into chunks. Completed chunks
    are recorded in the checkpoint, which lets a job stop and resume partway through a file.
    """

    checkpoint: str
    pause_seconds: float = 1

    def run(
        self,
        df: DataFrame,
        split_batch: Callable[[DataFrame, MicroBatch], ChunkTasks],
        max_cycles: int | None = None,
    ) -> None:
        """Drain a stream, or stop after ``max_cycles`` chunks so that the next call can resume.

        ``split_batch`` must yield the same chunks for the same input. Spark logs an early stop as
        a query failure.
        """
        if max_cycles is not None and max_cycles < 1:
            raise ValueError("a run takes at least one cycle")
        spark, completed_chunks, stopped_early = df.sparkSession, 0, False

        def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            nonlocal completed_chunks, stopped_early
            with closing(split_batch(batch_df, batch)) as chunk_tasks:
                for chunk_index, chunk_task in enumerate(chunk_tasks):
                    label = f"{batch.label}-{chunk_index:06d}"
                    if storage.exists(spark, f"{self.checkpoint}/handed_on/{label}"):
                        continue
                    if stopped_early := completed_chunks == max_cycles:
                        # Only an exception stops Spark from committing the unfinished micro-batch.
                        raise InterruptedError(
                            f"stopping as asked after {max_cycles} cycles"
                        )
                    time.sleep(self.pause_seconds if completed_chunks else 0)
                    chunk_task(label)
                    storage.make_dirs(spark, f"{self.checkpoint}/handed_on/{label}")
                    completed_chunks += 1

        try:
            finish(StreamRun(self.checkpoint, drain=True).each_cycle(df, process_batch))
        except StreamingQueryException:
            if not stopped_early:
                raise
