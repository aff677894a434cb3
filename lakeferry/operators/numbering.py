"""Assign row numbers without the single-task bottleneck of an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from lakeferry.operators.joins import lookup_join
from lakeferry.sources.scratch import materialize

# Columns added by ``partition_by_range``.
RANGE, ROW_ID = "_range", "_row_id"


def partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort the rows into ranges of about equal size, at most one per shuffle partition.

    Adds a 0-based ``RANGE`` and a ``ROW_ID`` that is consecutive within each range. The result is
    materialized so that task retries can't change a row's range or ID.
    """
    return materialize(
        # Break ties by source partition so that a skewed sort key can span several ranges.
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order, "_source")
        .drop("_source")
        .sortWithinPartitions(*order)
        .withColumns(
            {RANGE: spark_partition_id(), ROW_ID: monotonically_increasing_id()}
        ),
        "sorted",
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Add a 1-based row number by ``order`` as ``output_col``. Ties get consecutive numbers.

    Rows are numbered within range partitions, then offset by the row count of earlier partitions.
    """
    partitioned_df = partition_by_range(df, order)
    sizes_df = partitioned_df.groupBy(RANGE).agg(F.min(ROW_ID), count("*"))
    offsets, rows_before = {}, 0
    for partition_id, first_id, row_count in sorted(sizes_df.collect()):
        offsets[partition_id] = rows_before + 1 - first_id
        rows_before += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number = col(ROW_ID) + expr(f"array({offsets_sql})")[col(RANGE)]
    return partitioned_df.withColumn(output_col, row_number).drop(RANGE, ROW_ID)


def with_group_positions(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each non-null group, of any size, as ``output_col``."""
    numbered_df = with_row_numbers(df, [*group, *order], "_row_no")
    starts_df = numbered_df.groupBy(*group).agg(F.min("_row_no").alias("_start"))
    position = col("_row_no") - col("_start") + 1
    return lookup_join(numbered_df, starts_df, group).select(
        *df.columns, position.alias(output_col)
    )
