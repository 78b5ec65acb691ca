"""Streaming output destinations: a directory, or a topic or index via a Spark connector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from windrow.functions.messages import DOCUMENT_FIELDS
from windrow.storage import exists, publish_once


@dataclass(frozen=True)
class FileSink:
    """An exactly-once file sink that writes the selected ``columns`` (all by default)."""

    path: str
    format: str = "parquet"
    columns: Sequence[str] = ("*",)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to the output directory."""
        return (
            df.select(*self.columns)
            .writeStream.format(self.format)
            .option("path", self.path)
        )

    def publish(self, df: DataFrame, day: date, label: str) -> None:
        """Idempotently write one micro-batch to its ``day=`` and ``cycle=`` partition.

        ``day`` must be derived from the micro-batch's input so a retry targets the same partition.
        """
        publish_once(df.select(*self.columns), self.partition(day, label), self.format)

    def partition(self, day: date, label: str) -> str:
        """Return the partition path for one micro-batch."""
        return f"{self.path}/day={day.isoformat()}/cycle={label}"

    def published(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all published rows, including the ``day`` and ``cycle`` partition columns."""
        reader = spark.read.schema(f"{schema}, day DATE, cycle STRING").format(
            self.format
        )
        return reader.load([self.path] if exists(spark, self.path) else [])


@dataclass(frozen=True)
class ConnectorSink:
    """A sink that writes ``columns`` as strings to any Spark data source on the classpath.

    Delivery is at-least-once: a micro-batch that fails after writing is written again.
    """

    format: str
    columns: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to the connector."""
        return self._sent(df).writeStream.format(self.format).options(**self.options)

    def publish(self, df: DataFrame, day: date, label: str) -> None:
        """Append one micro-batch."""
        self._sent(df).write.format(self.format).options(**self.options).mode(
            "append"
        ).save()

    def _sent(self, df: DataFrame) -> DataFrame:
        return df.select(*(F.col(name).cast("string") for name in self.columns))


Destination = FileSink | ConnectorSink


def topic_connector(format: str, options: Mapping[str, str]) -> ConnectorSink:
    """Create a topic sink that sends each line as the ``value`` of a message with no key."""
    return ConnectorSink(format, ["value"], options)


def index_connector(format: str, options: Mapping[str, str]) -> ConnectorSink:
    """Create a search index sink. Configure ``doc_id`` as the document id for idempotent writes."""
    return ConnectorSink(format, [*DOCUMENT_FIELDS, "doc_id"], options)
