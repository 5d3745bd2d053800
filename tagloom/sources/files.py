"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

join = posixpath.join


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        map(
            posixpath.basename, _extract_status_paths(spark, fs.listStatus(hadoop_path))
        )
    )


def _extract_status_paths(spark: SparkSession, statuses: object) -> list[str]:
    # Concatenate in the JVM, because one Py4J call per path is slow for large directories.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file, such as a commit marker or model config."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_control_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small control file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def find_hidden_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield paths at or under a glob that Spark skips: names starting with ``_`` or ``.``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or []:
        if status.isFile() and status.getPath().getName().startswith(("_", ".")):
            yield status.getPath().toString()
    while fs.globStatus(_resolve_hadoop_path(spark, pattern)[1]):
        yield from _extract_status_paths(
            spark, fs.globStatus(_resolve_hadoop_path(spark, join(pattern, "[_.]*"))[1])
        )
        pattern = join(pattern, "[^_.]*")


def make_unique_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``."""
    return join(parent, f"{label}-{uuid.uuid4().hex}")


class OutputPathGuard:
    """Track an output path before it is written, allowing deletion only if it did not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        self.is_new = not self._system.exists(self._location)

    def remove(self) -> None:
        if self.is_new:
            self._system.delete(self._location, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique directory path under ``parent`` and delete the directory on exit."""
    guard = OutputPathGuard(spark, make_unique_path(parent, "temporary"))
    try:
        yield guard.path
    finally:
        guard.remove()
