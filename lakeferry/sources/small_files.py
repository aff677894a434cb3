"""Distributed listing, reading and writing of many small text files on mounted storage."""

from __future__ import annotations

import codecs
import glob
import os
import stat
import sys
import uuid
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, make_valid_utf8, xxhash64

from lakeferry.sources import files
from lakeferry.sources.mounted import (
    SCHEME,
    flat_map,
    group_batches_by_key,
    is_hidden,
    local_path,
    move,
)
from lakeferry.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL_FILE_BYTES = 2**20

_FILES_PER_BATCH = 32
_COMPRESSED_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".lzo",
    ".snappy",
    ".zst",
    ".zstd",
)


def list_files(spark: SparkSession, root: str, dir_glob: str) -> DataFrame:
    """Recursively list non-empty, non-hidden files in directories matching ``root``/``dir_glob``.

    Returns ``path``, ``modified_at`` and ``is_small`` (whether ``read_files`` supports the file).
    """

    def glob_dirs(base_dir: str) -> Iterator[tuple[str]]:
        matches = glob.iglob(
            f"{glob.escape(base_dir)}/{dir_glob}".encode(), include_hidden=True
        )
        return zip(
            filter(os.path.isdir, (path.decode(errors="replace") for path in matches))
        )

    root_col = lit(local_path(root).rstrip("/"))
    dirs_df = flat_map(
        spark.range(1, numPartitions=1), glob_dirs, [root_col], "folder string"
    )
    entries_df = flat_map(
        dirs_df, lambda folder: zip(_entries(folder)), ["folder"], "entry string"
    )
    schema = "path string, modified_at timestamp_ntz, is_small boolean"
    return flat_map(entries_df, _walk_files, ["entry"], schema)


def read_files(paths: DataFrame) -> DataFrame:
    """Read each small file into a row with its ``path``, ``modified_at`` and binary ``lines``.

    As in Spark's text reader, lines end with CR, LF or CRLF, and a byte order mark is dropped.
    """

    def read_file(path: str) -> Iterator[tuple[int, list[bytes]]]:
        with open(local_path(path), "rb") as file:
            status = os.fstat(file.fileno())
            content = file.read()
        yield _modified_at(status), content.removeprefix(codecs.BOM_UTF8).splitlines()

    schema = "modified_at timestamp_ntz, lines array<binary>"
    return flat_map(paths, read_file, ["path"], schema, ["path"], _FILES_PER_BATCH)


def write_files(lines: DataFrame, root: str) -> None:
    """Implement ``text_files.write_files`` for a mounted ``root``, writing each file atomically."""
    spark = lines.sparkSession
    line = concat(coalesce("line", lit("")), lit("\n"))
    lines = lines.select(
        make_valid_utf8("path").alias("path"), "line_no", line.alias("line")
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed_df = lines.withColumn("file", xxhash64("path")).repartition(
        num_partitions, "file"
    )
    sorted_df = hashed_df.sortWithinPartitions("file", "path", "line_no")

    with closing(files.TemporaryFolder(spark, root)) as temp_dir:
        local_root = local_path(root)
        staging_dir = local_path(temp_dir.path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            os.mkdir(attempt_dir := f"{staging_dir}/{uuid.uuid4().hex}")
            for index, (path, slices) in enumerate(
                group_batches_by_key(batches, "path")
            ):
                source, (folder, name) = f"{attempt_dir}/{index}", os.path.split(
                    local_root + path
                )
                with open(source, "wb") as file:
                    for batch in slices:
                        file.write(
                            b"".join(batch["line"].to_numpy(zero_copy_only=False))
                        )
                if os.path.exists(f"{folder}/.{name}.crc"):
                    yield pa.record_batch(
                        {"source": [SCHEME + source], "target": [root + path]}
                    )
                else:
                    move(source, local_root + path)

        encoded_df = sorted_df.select("path", col("line").cast("binary"))
        pending_df = materialize(
            encoded_df.mapInArrow(write_partition, "source string, target string"),
            "checksummed",
        )
        # Files with a .crc sidecar must be overwritten through Hadoop to keep the checksum valid.
        volume = files.Volume(spark, root)
        files.for_each(pending_df.coalesce(1), lambda row: volume.copy(*row))


def _entries(folder: str) -> Iterator[str]:
    with os.scandir(folder.encode()) as entries:
        yield from (entry.path.decode(errors="replace") for entry in entries)


def _walk_files(path: str) -> Iterator[tuple[str, int, bool]]:
    try:
        status = os.stat(path)
    except FileNotFoundError:
        return
    if stat.S_ISDIR(status.st_mode):
        for entry in _entries(path):
            if not is_hidden(entry):
                yield from _walk_files(entry)
    elif status.st_size and not is_hidden(path):
        is_small = status.st_size <= SMALL_FILE_BYTES and not path.lower().endswith(
            _COMPRESSED_SUFFIXES
        )
        yield SCHEME + path, _modified_at(status), is_small


def _modified_at(status: os.stat_result) -> int:
    """Return the mtime in epoch microseconds, truncated to milliseconds like Spark's readers."""
    return status.st_mtime_ns // 10**6 * 1000
