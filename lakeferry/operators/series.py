"""Daily time series: per-group daily aggregates and runs of consecutive days.

Most groups have about one row per day, so grouping by day would shuffle nearly every row. These
operators group by blocks of days instead, so each block is shuffled as a single row.

The number of days in a group is bounded by the calendar, regardless of its row count. A window
over a whole group is therefore safe, both here and on the results. Input DataFrames must have a
non-null date column named ``day``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    inline,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
    unix_date,
    when,
)

# Larger arrays save little more, and each extra day costs one more comparison per row.
_DAYS_PER_ARRAY = 16
_DAYS_PER_BITMAP = 64


def _group_by_day_block(
    df: DataFrame, group_cols: Sequence[str], block_days: int
) -> GroupedData:
    """Group by ``group_cols`` and block start date ``_block``; ``_slot`` is a row's day offset."""
    with_slot = df.withColumn("_slot", pmod(unix_date("day"), lit(block_days)))
    return with_slot.groupBy(*group_cols, date_sub("day", col("_slot")).alias("_block"))


def aggregate_by_day(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    agg_func: Callable[[Column], Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate ``value_col`` by group and ``day`` with ``agg_func``, such as ``F.avg``.

    Days with a null aggregate are omitted. The result is partitioned by group, so windows over it
    need no further shuffle. Set ``num_partitions`` for large inputs: Spark sizes partitions from
    the compressed blocks, but the exploded daily rows that a window sorts are many times larger.
    """
    slots = (
        when(col("_slot") == slot, col(value_col)) for slot in range(_DAYS_PER_ARRAY)
    )
    values = array(*map(agg_func, slots)).alias("_values")
    blocks = _group_by_day_block(df, group_cols, _DAYS_PER_ARRAY).agg(values)
    partitioned = (
        blocks.repartition(num_partitions, *group_cols)
        if num_partitions
        else blocks.repartition(*group_cols)
    )
    blocks = partitioned.sortWithinPartitions(*group_cols, "_block")
    daily = blocks.select(
        *group_cols, "_block", posexplode_outer("_values").alias("_slot", value_col)
    )
    day = date_add("_block", col("_slot")).alias("day")
    return daily.filter(col(value_col).isNotNull()).select(*group_cols, day, value_col)


def find_consecutive_day_runs(
    df: DataFrame, group_cols: Sequence[str], spoils: Column | None = None
) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of each maximal run of consecutive days with data.

    A day is treated as missing if any of its rows matches the ``spoils`` condition.
    """
    day_bit = expr("shiftleft(1L, _slot)")
    bitmap = bit_or(day_bit)
    if spoils is not None:
        bitmap = bitmap.bitwiseXOR(bit_or(when(spoils, day_bit).otherwise(0)))
    blocks = _group_by_day_block(df, group_cols, _DAYS_PER_BITMAP).agg(
        bitmap.alias("_bits")
    )

    def find_boundary_days(neighbour_bits: Column) -> Column:
        boundary_bits = col("_bits").bitwiseAND(bitwise_not(neighbour_bits))
        slots = sequence(lit(0), lit(_DAYS_PER_BITMAP - 1))
        boundary_slots = F.filter(slots, lambda slot: bit_get(boundary_bits, slot) == 1)
        return transform(boundary_slots, lambda slot: date_add("_block", slot))

    first_days = find_boundary_days(shiftleft("_bits", 1)).alias("first_day")
    last_days = find_boundary_days(shiftrightunsigned("_bits", 1)).alias("last_day")
    segments = blocks.select(*group_cols, inline(arrays_zip(first_days, last_days)))

    # Gaps and islands: segments of the same run are preceded by the same number of missing days.
    length = datediff("last_day", "first_day") + 1
    cumulative_days = F.sum(length).over(
        Window.partitionBy(*group_cols).orderBy("first_day")
    )
    return (
        segments.withColumn("_run", unix_date("last_day") - cumulative_days)
        .groupBy(*group_cols, "_run")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("_run")
    )
