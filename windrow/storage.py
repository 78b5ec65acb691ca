"""Directory listing and atomic write utilities for Hadoop-compatible file systems."""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_METADATA_FILE = "note.json"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether a path resolves to the ``file:`` scheme."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path points to a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted, non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_file_sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the sizes in bytes of the non-hidden files that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    files = (status for status in fs.globStatus(hadoop_path) or () if status.isFile())
    return [
        file.getLen()
        for file in files
        if not file.getPath().getName().startswith(("_", "."))
    ]


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def claim(spark: SparkSession, folder: str, *job_args: str | int | None) -> None:
    """Record a hash of the job's arguments in a checkpoint or table, failing on a mismatch.

    This prevents a job from resuming with different arguments and mixing incompatible counts.
    """
    digest = hashlib.sha256(repr(job_args).encode()).hexdigest()
    if list_dir(spark, f"{folder}/_arguments") not in ([], [digest]):
        raise ValueError(f"{folder} belongs to a job with other arguments")
    make_dirs(spark, f"{folder}/_arguments/{digest}")


class ManagedDirectory:
    """A new directory with a random name. The library never deletes any other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        make_dirs(spark, self._path)

    @property
    def path(self) -> str:
        """The directory's current path."""
        return self._path

    def move_to(self, path: str) -> None:
        """Move the directory to ``path``, which must not already exist."""
        rename(self._spark, self._path, path)
        self._path = path

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.deleteOnExit(hadoop_path)


def publish_once(
    rows: DataFrame,
    path: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> ManagedDirectory | None:
    """Atomically write ``rows`` to ``path``; skip the write and return None if it already exists.

    Data is staged in a hidden directory and then renamed, so readers never see partial output.
    Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """
    writer = rows.write.format(format).partitionBy(*partition_by).mode("append")
    return _publish(rows.sparkSession, path, writer.save)


def publish_metadata(
    spark: SparkSession, path: str, note: Any
) -> ManagedDirectory | None:
    """Like :func:`publish_once`, but write a small value as JSON without running a Spark job."""

    def write_json(staging_path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(spark, f"{staging_path}/{_METADATA_FILE}")
        with closing(fs.create(hadoop_path)) as file:
            file.write(json.dumps(note).encode())

    return _publish(spark, path, write_json)


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read the value written by :func:`publish_metadata`."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/{_METADATA_FILE}")
    with closing(fs.open(hadoop_path)) as file:
        return json.loads(file.readAllBytes())


def _publish(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> ManagedDirectory | None:
    if exists(spark, path):
        return None
    staging_dir = ManagedDirectory(spark, posixpath.dirname(path), "_pending")
    try:
        write(staging_dir.path)
        staging_dir.move_to(path)
    except Exception:
        staging_dir.remove()
        raise
    return staging_dir
