"""File and directory operations using the Hadoop FileSystem API, for any path Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from lakeferry.session import default_settings

_CALLS_AT_ONCE, _ROWS_AT_ONCE = 8, 4096
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_pattern(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Iterable[str]
) -> DataFrame:
    """Load the literal ``paths``, capping listing parallelism to avoid one task per path."""
    with default_settings(
        spark, {_LISTING_TASKS: str(spark.sparkContext.defaultParallelism)}
    ):
        return reader.load(list(map(escape_pattern, paths)))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as UTF-8 using ``write_bytes``."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, never overwriting an existing file."""
    temp_path = f"{path}.partial"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fail if ``target`` exists."""
    Volume(spark, source).rename(source, target)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def for_each(paths: DataFrame, action: Callable[[Row], None]) -> None:
    """Run a file system ``action`` for each row of ``paths`` in a thread pool on the driver.

    Spark's writers choose their own file names, and only the driver can call Hadoop from Python.
    Like Spark's commit protocol, this is meant for metadata operations, not data processing.
    """
    with ThreadPoolExecutor(_CALLS_AT_ONCE) as pool:
        for rows in batched(paths.toLocalIterator(), _ROWS_AT_ONCE):
            list(pool.map(action, rows))


class Volume:
    """Wrapper around the Hadoop file system for ``root``, resolved once and reused across calls."""

    def __init__(self, spark: SparkSession, root: str):
        self._file_system, _ = _get_fs_and_path(spark, root)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._utilities = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._known_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._file_system.exists(self._path(path))

    def only_file(self, folder: str) -> str:
        """Return the path of the single file in ``folder``."""
        (status,) = self._file_system.listStatus(self._path(folder))
        return status.getPath().toString()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, creating missing parents. Fail if ``target`` exists."""
        target_path = self._path(target)
        parent = target.rpartition("/")[0]
        if parent not in self._known_folders:
            self._file_system.mkdirs(target_path.getParent())
            self._known_folders.add(parent)
        if self._file_system.exists(target_path):
            raise FileExistsError(target)
        if not self._file_system.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a small file or directory, overwriting any file at ``target``."""
        fs = self._file_system
        source_path = self._path(source)
        target_path = self._path(target)
        self._utilities.copy(
            fs, source_path, fs, target_path, False, True, fs.getConf()
        )


class TemporaryFolder:
    """A uniquely named temporary directory in ``parent``, deleted on close or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/lakeferry-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
