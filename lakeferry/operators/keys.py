"""Key-based operations: null checks, deduplication and duplicate detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, xxhash64

from lakeferry.functions.names import column, columns
from lakeferry.operators.joins import prefilter_by_keys
from lakeferry.sources.scratch import materialize


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null, which a row needs to match in a join."""
    return reduce(and_, (column(key).isNotNull() for key in keys))


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*columns(name for name in df.columns if name not in keys))
    selected_row = agg_func(values, struct(*columns(order))).alias("_picked")
    non_null_df = df.filter(has_non_null_key(keys))
    return (
        non_null_df.groupBy(*columns(keys))
        .agg(selected_row)
        .select(*columns(keys), "_picked.*")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row by ``order`` for each non-null key.

    Partial aggregation reduces hot keys before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row by ``order`` for each non-null key."""
    return _deduplicate_by_key(df, keys, order, min_by)


def stored_keys(
    target_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the target rows (``stored_rows``) for each key of ``keys_df`` found in ``target_df``.

    Join the result to ``keys_df``: the shuffle-free prefilter may leave other target keys in.
    """
    candidates_df = prefilter_by_keys(target_df, keys_df, keys)
    return candidates_df.groupBy(*columns(keys)).agg(count("*").alias("stored_rows"))


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Return all rows whose non-null key may be duplicated within any ``group``.

    Most keys are unique and are ruled out by counting hashes, which shuffles only a few bytes per
    key. Hash collisions cause false positives, so callers must compare the actual keys.
    """
    hashed_df = df.filter(has_non_null_key(keys)).withColumn(
        "_hash", xxhash64(*columns(keys))
    )
    counts_df = hashed_df.groupBy("_hash", *columns(group)).count()
    dupes_df = materialize(
        counts_df.filter(col("count") > 1).select("_hash").distinct(), "hashes"
    )
    return hashed_df.join(dupes_df, "_hash", "left_semi").drop("_hash")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with ``row_count`` and ``version_count`` (distinct rows)."""
    candidates_df = find_duplicate_candidates(df, keys)
    versions_df = candidates_df.groupBy(*columns(df.columns)).agg(
        count("*").alias("_rows")
    )
    counts_df = versions_df.groupBy(*columns(keys)).agg(
        F.sum("_rows").alias("row_count"), count("*").alias("version_count")
    )
    return counts_df.filter(col("row_count") > 1)
