"""Iterative sigma clipping: remove outliers from each group until convergence."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    nanvl,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from lakeferry.operators.frames import union_all
from lakeferry.operators.joins import lookup_join
from lakeferry.sources.scratch import materialize

# Groups with at most this many distinct values are collected into one row and clipped there.
VALUES_PER_ROW = 100_000

# Prevents floating-point error from dropping values that lie exactly on a clipping bound.
_TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sigmas: float = 3.0,
    values_per_row: int = VALUES_PER_ROW,
) -> DataFrame:
    """Sigma-clip the finite values of each non-null group and return summary statistics.

    Returns ``kept_count``, ``dropped_count``, ``passes`` (iterations that dropped a value), and
    the ``mean`` and population ``stddev`` of the retained values.

    Values are pre-aggregated into counts, which for measurement data gives a short list per group
    regardless of row count. High-cardinality groups fall back to iterative aggregation.
    """
    values_df = df.select(*group_cols, col(value_col).alias("value")).filter(
        F.abs("value") < math.inf
    )
    counts_df = materialize(
        values_df.groupBy(*group_cols, "value").count(), "value-counts"
    )
    large_groups_df = (
        counts_df.groupBy(*group_cols)
        .count()
        .filter(col("count") > values_per_row)
        .drop("count")
    )
    if large_groups_df.isEmpty():
        clipped_df = _clip_with_arrays(counts_df, group_cols, sigmas)
    else:
        small_group_counts_df = lookup_join(
            counts_df, large_groups_df, group_cols, "left_anti"
        )
        large_group_values_df = materialize(
            lookup_join(values_df, large_groups_df, group_cols, "left_semi"), "crowded"
        )
        clipped_df = _clip_with_arrays(
            small_group_counts_df, group_cols, sigmas
        ).unionByName(
            _clip_by_aggregation(large_group_values_df, large_groups_df, sigmas)
        )
    return clipped_df.select(*group_cols, "state.*").drop("low", "high", "settled")


def _record(**fields: Column) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _initial_state() -> Column:
    """Return a group's initial state. Values between ``low`` and ``high`` are retained."""
    null_count = lit(None).cast("bigint")
    zero_count = lit(0).cast("bigint")
    return _record(
        kept_count=null_count,
        dropped_count=zero_count,
        passes=0,
        mean=0.0,
        stddev=0.0,
        low=-math.inf,
        high=math.inf,
        settled=False,
    )


def _next_state(
    state: Column, kept_count: Column, mean: Column, stddev: Column, sigmas: float
) -> Column:
    """Compute the next state from the statistics of the values within the current bounds."""
    num_dropped = coalesce(state["kept_count"] - kept_count, lit(0))
    max_deviation = sigmas * stddev + _TOLERANCE
    return _record(
        kept_count=kept_count,
        dropped_count=state["dropped_count"] + num_dropped,
        passes=state["passes"] + (num_dropped > 0).cast("int"),
        mean=mean,
        stddev=stddev,
        low=greatest(state["low"], nanvl(mean - max_deviation, lit(-math.inf))),
        high=least(state["high"], mean + max_deviation),
        settled=state["kept_count"].eqNullSafe(kept_count),
    )


def _clip_with_arrays(
    counts_df: DataFrame, group_cols: Sequence[str], sigmas: float
) -> DataFrame:
    def clip_once(state: Column, _: Column) -> Column:
        def update_moments(moments: Column, entry: Column) -> Column:
            # Weighted Welford update, which is numerically stable even with huge sentinel values.
            size = moments["size"] + entry["count"]
            delta = entry["value"] - moments["mean"]
            weight = entry["count"] / size
            updated = _record(
                size=size,
                mean=moments["mean"] + delta * weight,
                squares=moments["squares"] + moments["size"] * weight * delta * delta,
            )
            in_bounds = entry["value"].between(state["low"], state["high"])
            return when(in_bounds, updated).otherwise(moments)

        def finish(moments: Column) -> Column:
            stddev = sqrt(moments["squares"] / moments["size"])
            return _next_state(state, moments["size"], moments["mean"], stddev, sigmas)

        initial_moments = _record(size=lit(0).cast("bigint"), mean=0.0, squares=0.0)
        next_state = aggregate("entries", initial_moments, update_moments, finish)
        return when(state["settled"], state).otherwise(next_state)

    entries_df = counts_df.groupBy(*group_cols).agg(
        collect_list(struct("value", "count")).alias("entries")
    )
    # Every pass after the first drops an entry or converges, so one pass per entry is enough.
    return entries_df.select(
        *group_cols, aggregate("entries", _initial_state(), clip_once).alias("state")
    )


def _clip_by_aggregation(
    values_df: DataFrame, groups_df: DataFrame, sigmas: float
) -> DataFrame:
    group_cols = groups_df.columns
    state = col("state")
    value = col("value")
    next_state = _next_state(state, count("*"), avg(value), stddev_pop(value), sigmas)
    active_df = groups_df.withColumn("state", _initial_state())
    converged_dfs = []
    while not active_df.isEmpty():
        inliers_df = lookup_join(values_df, active_df, group_cols).filter(
            value.between(state["low"], state["high"])
        )
        states_df = inliers_df.groupBy(*group_cols, "state").agg(
            next_state.alias("following")
        )
        states_df = materialize(
            states_df.select(*group_cols, col("following").alias("state")), "clipped"
        )
        converged_dfs.append(states_df.filter(state["settled"]))
        active_df = states_df.filter(~state["settled"])
    return union_all(converged_dfs)
