"""Sources that read JSON messages through a Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow import schemas
from windrow.functions.times import from_millis


@dataclass(frozen=True)
class MessageSource:
    """Parses the ``value`` column of any connector, such as ``kafka``, using ``schema``.

    Starting offsets, rate limits and partition discovery are configured through the connector's
    ``options``. A message that does not match the schema or lacks a required field fails the job
    instead of being silently dropped.
    """

    spark: SparkSession
    schema: str
    format: str
    options: Mapping[str, str] = field(repr=False)

    # The connector controls batch size, so a backlog is not guaranteed to fit in one micro-batch.
    takes_all_at_once = False

    def table(self) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        return self._parsed(
            self.spark.read.format(self.format).options(**self.options).load()
        )

    def stream(self) -> DataFrame:
        """Read messages as a streaming DataFrame."""
        reader = self.spark.readStream.format(self.format).options(**self.options)
        return self._parsed(reader.load())

    def _parsed(self, messages_df: DataFrame) -> DataFrame:
        payload = F.col("value").cast("string")
        record = F.col("record")
        parsed_df = messages_df.withColumn(
            "record", F.from_json(payload, self.schema, {"mode": "FAILFAST"})
        )
        validated = record
        for name in schemas.REQUIRED_COLUMNS.get(self.schema, ()):
            error_message = F.concat_ws(
                ": ", F.lit(f"a message has no {name}"), payload
            )
            validated = F.when(
                F.isnull(record[name]), F.raise_error(error_message)
            ).otherwise(validated)
        return parsed_df.select(F.inline(F.array(validated)))


@dataclass(frozen=True)
class RawMessageSource(MessageSource):
    """Reads messages as raw, unparsed feed lines.

    ``line_id`` and ``received_at`` come from the connector's ``offset`` and ``timestamp`` columns.
    If those are missing, they default to null and the processing time, respectively.
    """

    def _parsed(self, messages_df: DataFrame) -> DataFrame:
        line_id = F.col("offset") if "offset" in messages_df.columns else F.lit(None)
        received_at = (
            F.col("timestamp")
            if "timestamp" in messages_df.columns
            else F.current_timestamp()
        )
        return messages_df.select(
            line_id.cast("bigint").alias("line_id"),
            from_millis(F.unix_millis(received_at)).alias("received_at"),
            F.col("value").cast("string").alias("payload"),
        )
