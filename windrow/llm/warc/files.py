"""Read and write WARC files on any file system that Spark supports."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.batches import map_rows
from windrow.llm.warc.records import RECORD_END, MalformedRecordError, read_records

_GZIP_MAGIC = b"\x1f\x8b"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` from plain or gzipped WARC files, with its ``file`` and ``number``.

    A truncated or corrupt file yields the records before the error, then one row with ``problem``
    set. A task loads one raw file at a time, which Spark limits to 2 GB, and decompresses it as a
    stream.
    """

    def parse_files(files: Iterable[tuple]) -> Iterator[tuple]:
        for name, content in files:
            stream, record_index = io.BytesIO(content), 0
            if content.startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            try:
                for header_bytes, record in read_records(stream):
                    yield name, record_index, header_bytes + record.block + RECORD_END, None
                    record_index += 1
            except (
                MalformedRecordError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                yield name, record_index, None, str(error)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_rows(
        files, parse_files, "file STRING, number BIGINT, record BINARY, problem STRING"
    )


def write_archives(records: DataFrame, output_dir: str, compress: bool = True) -> None:
    """Write the non-null values of ``record`` to a new directory, as one WARC file per task.

    Spark commits the files, so task retries leave no duplicates. A compressed file is a single
    gzip stream, so it must be read sequentially rather than by offset.
    """
    unterminated = F.substr("record", F.lit(1), F.length("record") - len(RECORD_END))
    records.filter(F.isnotnull("record")).select(
        unterminated.cast("string")
    ).write.text(
        output_dir,
        compression="gzip" if compress else "none",
        lineSep=RECORD_END.decode(),
    )
