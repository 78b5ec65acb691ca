"""A table and its quarantine, written in one pass and committed together."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from windrow import storage
from windrow.operators.decoding import is_accepted
from windrow.settings import concurrent_file_writers


@dataclass(frozen=True)
class RoutedTable:
    """Decoded rows, partitioned into ``route=accepted`` or ``route=quarantine`` by outcome.

    ``raw`` names the column with the undecoded text, which is retained only for quarantined rows.
    """

    spark: SparkSession
    path: str
    schema: str
    raw: str
    partition_by: tuple[str, ...] = ()

    def write(self, decoded: DataFrame) -> None:
        """Write accepted and quarantined rows to a new table."""
        with concurrent_file_writers(self.spark):
            self._routed(decoded).write.partitionBy(
                "route", *self.partition_by
            ).parquet(self.path)

    def stream_writer(self, decoded: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to both routes with exactly-once semantics."""
        # Pre-create a partition so readers can discover the layout before any rows are written.
        storage.make_dirs(self.spark, f"{self.path}/route=accepted")
        writer = self._routed(decoded).writeStream.partitionBy(
            "route", *self.partition_by
        )
        return writer.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        """Read all rows, including the ``route`` partition column."""
        return self.spark.read.schema(f"{self.schema}, route STRING").parquet(self.path)

    def accepted(self) -> DataFrame:
        """Return the accepted rows without the route, outcome and raw text columns."""
        return (
            self.read()
            .filter(F.col("route") == "accepted")
            .drop("route", "outcome", self.raw)
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected rows with their raw text and outcome."""
        return self.read().filter(F.col("route") == "quarantine").drop("route")

    def _routed(self, decoded: DataFrame) -> DataFrame:
        return decoded.withColumns(
            {
                self.raw: F.when(~is_accepted(), F.col(self.raw)),
                "route": F.when(is_accepted(), "accepted").otherwise("quarantine"),
            }
        )
