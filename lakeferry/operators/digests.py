"""Compute file digests from individual lines, without reassembling the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    expr,
    row_number,
    sha2,
    substring,
    xxhash64,
)

from lakeferry.operators.joins import lookup_join
from lakeferry.sources.scratch import materialize

_LINES_PER_BLOCK = 100_000


def find_duplicate_file_candidates(lines: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_count`` and ``digest`` for files that may be duplicates.

    Files have the same digest if they have the same lines in the same order. A cheap,
    order-independent checksum first rules out most files without shuffling any lines. For the
    rest, the digest is the XOR of the first 240 bits of the SHA-256 of each line and its position.
    """
    checksum_cols = ["line_count", "checksum"]
    checksums_df = materialize(
        lines.groupBy("file_id").agg(
            count("*").alias("line_count"), bit_xor(xxhash64("line")).alias("checksum")
        ),
        "checksums",
    )
    duplicate_checksums_df = (
        checksums_df.groupBy(*checksum_cols).count().filter(col("count") > 1)
    )
    candidates_df = lookup_join(
        checksums_df, duplicate_checksums_df, checksum_cols, "left_semi"
    ).select("file_id")

    numbered_df = _with_positions(
        lookup_join(lines, candidates_df, ["file_id"], "left_semi")
    )
    hashed_df = numbered_df.select(
        "file_id", sha2(concat_ws(":", "position", "line"), 256).alias("h")
    )
    hash_words = [
        conv(substring("h", 1 + 15 * i, 15), 16, 10).cast("bigint") for i in range(4)
    ]
    return hashed_df.groupBy("file_id").agg(
        count("*").alias("line_count"), array(*map(bit_xor, hash_words)).alias("digest")
    )


def _with_positions(lines: DataFrame) -> DataFrame:
    """Add each line's consecutive ``position`` in its file, since line numbers may have gaps.

    Lines are ranked within blocks of line numbers, so a large file is split across tasks.
    """
    block_keys = ["file_id", "block"]
    lines = lines.withColumn("block", expr(f"line_no div {_LINES_PER_BLOCK}"))
    file_window = Window.partitionBy("file_id").orderBy("block")
    block_offset = F.sum("count").over(file_window) - col("count")
    offsets_df = (
        lines.groupBy(*block_keys)
        .count()
        .select(*block_keys, block_offset.alias("before"))
    )
    rank = row_number().over(Window.partitionBy(*block_keys).orderBy("line_no"))
    return lines.join(offsets_df, block_keys).withColumn(
        "position", col("before") + rank
    )
