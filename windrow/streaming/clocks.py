"""Advance watermarks to close windows on idle streams.

Spark advances a watermark only when rows arrive, so a stream's last window would stay open. A
*heartbeat* is a timestamp-only row that advances the watermark without being counted.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windrow import storage
from windrow.functions.times import DAY
from windrow.operators.windows import aggregate_watermarked_windows, with_watermark
from windrow.sources.files import FileSource
from windrow.streaming.run import stop_when

# Whether a query closes windows using the maximum or minimum of its input watermarks.
MAX_WATERMARK_CONF = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
MIN_WATERMARK_CONF = {"spark.sql.streaming.multipleWatermarkPolicy": "min"}

# A watermark delay long enough that no window ever closes (10,000 years).
NEVER_SECONDS = 10_000 * 365 * DAY

_INTAKE = "wall_clock_intake"


def _micro_batch_time() -> Column:
    """Return the micro-batch start time, which is checkpointed and so stable across retries."""
    return F.unix_seconds(F.current_timestamp())


def with_processing_time(df: DataFrame) -> DataFrame:
    """Set ``event_s`` to the processing time of each row in a stream."""
    timestamped_df = df.withColumn("event_s", _micro_batch_time())
    return timestamped_df.observe(_INTAKE, F.max("event_s").alias("latest_s"))


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one processing-time heartbeat per second."""
    rate_df = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    return rate_df.select(_micro_batch_time().alias("event_s"))


def stop_after_last_window(query: StreamingQuery, window_seconds: int) -> None:
    """Stop a query using :func:`with_processing_time` once its latest row's window is emitted."""
    last_window_end = 0

    def is_last_window_emitted() -> bool:
        nonlocal last_window_end
        watermark = None
        for progress in query.recentProgress:
            metrics = progress.observedMetrics.get(_INTAKE)
            if metrics and metrics.latest_s is not None:
                last_window_end = (
                    metrics.latest_s // window_seconds + 1
                ) * window_seconds
            watermark = progress.eventTime.get("watermark", watermark)
        return (
            bool(watermark)
            and last_window_end <= datetime.fromisoformat(watermark).timestamp()
        )

    stop_when(query, is_last_window_emitted)


class TriggerSignalStream:
    """A stream of control rows, sent on demand to trigger a micro-batch when the input is idle."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        storage.make_dirs(spark, folder)
        self._spark, self._folder = spark, folder
        self.stream = FileSource(spark, f"{folder}/signal-*", schema, "json").stream()

    def send(self, **values: object) -> None:
        """Append one control row to the stream."""
        storage.publish_metadata(
            self._spark, f"{self._folder}/signal-{uuid.uuid4().hex}", values
        )


def aggregate_tumbling_windows(
    df: DataFrame,
    heartbeats_df: DataFrame,
    window_seconds: int,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Aggregate over tumbling windows that close once a heartbeat or data row reaches their end.

    Heartbeats are null in every column except the timestamp, so ``aggregations`` must ignore nulls.
    Start the query with ``MAX_WATERMARK_CONF``.
    """
    data_df = with_watermark(df.withColumn("is_data", F.lit(True)), 0)
    combined_df = data_df.unionByName(
        with_watermark(heartbeats_df, 0), allowMissingColumns=True
    )
    windows_df = aggregate_watermarked_windows(
        combined_df,
        window_seconds,
        keys,
        {**aggregations, "data_rows": F.count("is_data")},
    )
    return windows_df.filter(F.col("data_rows") > 0).drop("data_rows")
