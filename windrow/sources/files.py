"""File source that supports both batch and streaming reads of a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from windrow import schemas, storage

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class FileSource:
    """A file source with a declared schema and an optional file or byte limit per micro-batch.

    A stream lists the directory on every trigger, so it discovers new files and shards without a
    restart. Files are processed in arrival order, at least one per micro-batch.

    For tables written by an ingest job, only accepted rows are read, never quarantined ones. The
    ``ingest_date`` partition column is retained to allow partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    files_per_cycle: int | None = None
    bytes_per_cycle: int | None = None

    @property
    def takes_all_at_once(self) -> bool:
        """Whether a stream reads the entire backlog in a single micro-batch."""
        return self.files_per_cycle is None and self.bytes_per_cycle is None

    def table(self) -> DataFrame:
        """Read all existing files as a batch DataFrame."""
        reader = self.spark.read.schema(self._stored_schema()).format(self.format)
        return _filter_accepted(reader.load(self.path))

    def checked_table(self) -> DataFrame:
        """Like :meth:`table`, but fail if the input does not match the declared schema.

        Without validation, a missing column is read as null and a job silently counts nothing.
        Text formats have no embedded schema, so they fail on the first malformed record.
        """
        reader = self.spark.read.format(self.format)
        if self.format in _SELF_DESCRIBING_FORMATS:
            return _filter_accepted(
                schemas.enforce_schema(reader.load(self.path), self._stored_schema())
            )
        return reader.schema(self.schema).option("mode", "FAILFAST").load(self.path)

    def stream(self) -> DataFrame:
        """Stream existing files, oldest first, followed by new files as they arrive."""
        reader = self.spark.readStream.schema(self._stored_schema()).format(self.format)
        if self.files_per_cycle is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_cycle)
        elif self.bytes_per_cycle is not None:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_cycle)
        return _filter_accepted(reader.load(self._streamable_path()))

    def _stored_schema(self) -> str:
        if not storage.exists(self.spark, f"{self.path}/route=accepted"):
            return self.schema
        date_column_ddl = (
            ", ingest_date DATE" if self.schema == schemas.LOG_BATCHES else ""
        )
        return f"{self.schema}, route STRING{date_column_ddl}"

    def _streamable_path(self) -> str:
        """Convert a single-file path to a glob, since Spark only streams directories and globs."""
        if not storage.is_file(self.spark, self.path):
            return self.path
        return f"{self.path[:-1]}[{self.path[-1]}]"


def _filter_accepted(df: DataFrame) -> DataFrame:
    return (
        df.filter("route = 'accepted'").drop("route") if "route" in df.columns else df
    )


def get_table_source(spark: SparkSession, data_dir: str, name: str) -> FileSource:
    """Return a source for the file or directory ``<name>.parquet`` in ``data_dir``."""
    return FileSource(
        spark, f"{data_dir}/{name}.parquet", schemas.SCHEMAS_BY_TABLE[name]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` as a batch DataFrame."""
    return get_table_source(spark, data_dir, name).table()


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table ``name`` directly from ``data_dir``."""
    return get_table_source(spark, data_dir, name).stream()
