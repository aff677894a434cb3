"""Running aggregates over a log, for groups too large to process in a single task.

A window over a whole group sorts that group in one task. These operators range-partition the log
into partitions of similar size, then run one window within each partition and a second one over
the per-partition aggregates.

``order_cols`` must be unique within each group of ``group_cols``, and neither may contain nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when, zeroifnull

from lakeferry.operators.numbering import RANGE, partition_by_range


def with_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    /,
    **amounts: Column,
) -> DataFrame:
    """Add the sum of each of ``amounts`` over the group's preceding rows (0 for the first row)."""

    def add_partial_sums(preceding_ranges: Column, current_range: Column) -> Column:
        return zeroifnull(preceding_ranges) + zeroifnull(current_range)

    return _with_preceding_aggregates(
        df, group_cols, order_cols, amounts, F.sum, add_partial_sums
    )


def with_preceding_non_null(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    /,
    **values: Column,
) -> DataFrame:
    """Add the last non-null value of each of ``values`` among the group's preceding rows."""

    def get_latest(preceding_ranges: Column, current_range: Column) -> Column:
        return coalesce(current_range, preceding_ranges)["_value"]

    sortable = {
        name: when(value.isNotNull(), struct(*order_cols, value.alias("_value")))
        for name, value in values.items()
    }
    return _with_preceding_aggregates(
        df, group_cols, order_cols, sortable, F.max, get_latest
    )


def _with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Merge the aggregate of preceding ranges with that of preceding rows in the current range."""
    frame = (Window.unboundedPreceding, -1)
    range_window = Window.partitionBy(*group_cols).orderBy(RANGE).rowsBetween(*frame)
    row_window = (
        Window.partitionBy(*group_cols, RANGE).orderBy(*order_cols).rowsBetween(*frame)
    )

    ranges = partition_by_range(df, [*group_cols, *order_cols]).withColumns(values)
    aggs = {name: agg_func(col(name)) for name in values}
    totals = ranges.groupBy(*group_cols, RANGE).agg(
        *(aggs[name].alias(name) for name in values)
    )
    preceding = struct(*(aggs[name].over(range_window).alias(name) for name in values))
    preceding_totals = totals.select(*group_cols, RANGE, preceding.alias("_earlier"))

    within_range = ranges.withColumns(
        {name: aggs[name].over(row_window) for name in values}
    )
    merged = (
        merge_func(col("_earlier")[name], col(name)).alias(name) for name in values
    )
    return within_range.join(preceding_totals, [*group_cols, RANGE]).select(
        *df.columns, *merged
    )
