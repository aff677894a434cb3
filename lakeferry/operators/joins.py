"""Skew-tolerant joins.

These joins hash the join keys, so key types must match on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from lakeferry.functions.names import column, columns
from lakeferry.operators.bloom import BloomTable
from lakeferry.operators.frames import union_all
from lakeferry.operators.sizing import broadcast_limit, fits_broadcast

_KEY_HASH = "_key_hash"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides come directly from the join's own shuffles and nothing
    downstream relies on their partitioning. An adjacent aggregation on the same keys would reuse
    that shuffle and silently leave the hot key in one task. Adding the key hash as a join key
    gives the join a partitioning that adjacent operators cannot reuse.
    """
    key_hash = xxhash64(*columns(keys))
    left_df, right_df = (
        side.withColumn(_KEY_HASH, key_hash) for side in (df, lookup_df)
    )
    return left_df.join(right_df, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def full_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a full outer join, shuffling as little of ``df`` as the lookup's size allows.

    ``lookup_df`` must be materialized and have one row per key. Spark supports neither broadcast
    nor skew handling for full outer joins, so this unions a left join with the unmatched lookup
    rows, which are found by scanning only the key columns.

    * If the lookup can be broadcast, ``df`` is not shuffled.
    * If a Bloom filter of its keys can be broadcast, only rows that pass the filter are shuffled.
    * Otherwise, or if ``df`` is too small to justify a filter, all rows are shuffled.
    """
    keys, lookup_count = list(keys), lookup_df.count()
    if fits_broadcast(lookup_df, lookup_count):
        return _broadcast_full_join(df, lookup_df, keys)

    use_bloom_filter = df.count() >= lookup_count
    parts = (
        _split_by_bloom_filter(df, lookup_df, keys, lookup_count)
        if use_bloom_filter
        else [df]
    )
    passed_df, *other_dfs = parts
    unmatched_df = lookup_df.join(
        passed_df.select(*columns(keys)).distinct(), keys, "left_anti"
    )
    return union_all(
        [lookup_join(passed_df, lookup_df, keys, "left"), unmatched_df, *other_dfs]
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without a shuffle. False positives may remain."""
    return _split_by_bloom_filter(df, keys_df, keys, keys_df.count())[0]


def align_key_types(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the key columns of ``df`` to their types in ``reference_df``."""
    fields = reference_df.select(*columns(keys)).schema
    return df.withColumns({f.name: column(f.name).cast(f.dataType) for f in fields})


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> list[DataFrame]:
    """Split ``df`` into rows that pass a Bloom filter built from ``keys_df`` and rows that don't.

    Returns ``[df]`` if the filter is too large to broadcast.
    """
    bloom = BloomTable.build(align_key_types(keys_df, df, keys), keys, key_count)
    if bloom.byte_count > broadcast_limit(df):
        return [df]
    probed_df = replace(bloom, words=broadcast(bloom.words)).probe(df, "_passes")
    return [
        probed_df.filter(condition).drop("_passes")
        for condition in ("_passes", "NOT _passes")
    ]


def _broadcast_full_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    lookup_keys_df = broadcast(lookup_df.select(*columns(keys)))
    matched_keys_df = (
        df.select(*columns(keys)).join(lookup_keys_df, keys, "left_semi").distinct()
    )
    unmatched_df = lookup_df.join(broadcast(matched_keys_df), keys, "left_anti")
    return union_all([df.join(broadcast(lookup_df), keys, "left"), unmatched_df])
