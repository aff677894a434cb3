"""Read raw text files as numbered lines or whole documents, and write lines back to files."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    timestamp_add,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from lakeferry.functions.stored_names import uri_to_path
from lakeferry.sources import files, small_files
from lakeferry.sources.mounted import is_mounted
from lakeferry.sources.scratch import materialize


def _file_metadata_columns() -> list[Column]:
    """Return the source file's ``path`` and ``modified_at`` (UTC) columns."""
    path = uri_to_path(col("_metadata.file_path"))
    modified_at = timestamp_add(
        "MICROSECOND",
        unix_micros("_metadata.file_modification_time"),
        lit("1970-01-01").cast("timestamp_ntz"),
    )
    return [path.alias("path"), modified_at.alias("modified_at")]


def file_id() -> Column:
    """Return a deterministic ID for a file version, hashed from its path and modification time."""
    return xxhash64("path", "modified_at")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each non-empty file's ``path`` and ``modified_at`` without opening it."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.filter("length > 0").select(*_file_metadata_columns())


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each raw ``line`` of the files at ``path``, with its file metadata and block offset."""
    return _with_file_metadata(reader.text(path, recursiveFileLookup=True))


def scan_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Like ``scan_text``, but for an explicit, possibly empty, list of files."""
    return _with_file_metadata(
        files.load_paths(spark, spark.read.format("text"), paths)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file. The input must come directly from ``scan_text``.

    Large files stay split across tasks: each block is numbered independently, then offset by
    the line count of the preceding blocks.
    """
    block_key = ["path", "block"]
    lines_df = materialize(
        scan_df.withColumn("id", monotonically_increasing_id()), "lines"
    )
    blocks_df = lines_df.groupBy(*block_key).agg(
        F.min("id").alias("first_id"), count("*").alias("size")
    )
    preceding_lines = F.sum("size").over(
        Window.partitionBy("path").orderBy("block")
    ) - col("size")
    offsets_df = blocks_df.select(
        *block_key, (preceding_lines + 1 - col("first_id")).alias("shift")
    )
    return lines_df.join(offsets_df, block_key).select(
        "path", "modified_at", (col("id") + col("shift")).alias("line_no"), "line"
    )


def read_documents(spark: SparkSession, root: str, file_glob: str) -> DataFrame:
    """Read the file ``root``, or each file under it matching ``file_glob``, as one ``doc``."""
    # Globs match directories whose names start with _ or a dot, which a recursive read skips.
    dir_glob = files.escape_pattern(root)
    patterns = [] if files.matches(spark, f"{dir_glob}/*") else [dir_glob]
    while files.matches(spark, f"{dir_glob}/*"):
        patterns += [f"{dir_glob}/{file_glob}"] * files.matches(
            spark, f"{dir_glob}/{file_glob}"
        )
        dir_glob += "/*"
    text_df = spark.read.text(patterns, wholetext=True)
    return text_df.select(*_file_metadata_columns(), col("value").alias("doc"))


def write_files(lines_df: DataFrame, root: str) -> None:
    """Write each ``line``, ordered by ``line_no``, to the file at ``root`` plus its ``path``.

    Executors write temporary files through Hadoop, which are then moved to their target paths.
    Existing files are overwritten.
    """
    spark = lines_df.sparkSession
    if is_mounted(qualified_root := files.qualify_path(spark, root)):
        small_files.write_files(lines_df, qualified_root)
        return
    lines_df = materialize(lines_df.select("path", "line_no", "line"), "lines")
    lines_df = lines_df.withColumn("file", sha2("path", 256))
    volume = files.Volume(spark, root)

    with closing(files.TemporaryFolder(spark, root)) as temp_dir:

        def move_to_target(file: Row) -> None:
            source = volume.only_file(f"{temp_dir.path}/f/file={file[0]}")
            target = root + file[1]
            (volume.copy if volume.exists(target) else volume.rename)(source, target)

        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_df = lines_df.repartition(num_partitions, "file").sortWithinPartitions(
            "file", "line_no"
        )
        writer = sorted_df.select("file", "line").write.option("maxRecordsPerFile", 0)
        writer.partitionBy("file").text(f"{temp_dir.path}/f", compression="none")
        files.for_each(lines_df.select("file", "path").distinct(), move_to_target)
