"""Preview the effects of a multi-batch merge without modifying the target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from lakeferry.functions.names import column, columns
from lakeferry.operators.joins import lookup_join, prefilter_by_keys
from lakeferry.operators.keys import stored_keys
from lakeferry.operators.merge import STORED, UPDATE, join_target_and_updates
from lakeferry.sources.scratch import materialize


def change_feed(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the changes ``merge_latest`` would make, with each update's ``order`` columns.

    ``change_type`` is ``insert``, or ``before`` and ``after`` for each target row that changes.
    """
    update = col(UPDATE)
    value_cols = [name for name in target_df.columns if name not in keys]
    old = columns(value_cols)
    new = [update[name].alias(name) for name in value_cols]

    def to_change(change_type: str, row: Sequence[Column | str]) -> Column:
        return struct(lit(change_type).alias("change_type"), *row)

    changes = when(col(STORED).isNull(), array(to_change("insert", new))).when(
        struct(*old) != struct(*new),
        array(to_change("before", old), to_change("after", new)),
    )
    upserts_df = join_target_and_updates(target_df, updates_df, keys, order).filter(
        update.isNotNull()
    )
    changes_df = upserts_df.select(
        *(update[name].alias(name) for name in order), *columns(keys), inline(changes)
    )
    return changes_df.select(*columns([*order, "change_type", *target_df.columns]))


def value_changes(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    group: Sequence[str],
) -> DataFrame:
    """Count how ``merge_latest`` would change ``matched_rows``, per ``group`` and ``column_name``.

    Changes are ``filled`` (null to value), ``withdrawn`` (value to null) or ``corrected`` (value
    to a different value).
    """

    def count_changes(name: str) -> Column:
        old, new = column(name), col(UPDATE)[name]
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("matched_rows"),
            count_if(old.isNull() & new.isNotNull()).alias("filled"),
            count_if(old.isNotNull() & new.isNull()).alias("withdrawn"),
            count_if(old != new).alias("corrected"),
        )

    joined_df = join_target_and_updates(target_df, updates_df, keys, order)
    matched_df = joined_df.filter(col(STORED) & col(UPDATE).isNotNull())
    counts = array(
        *(count_changes(name) for name in target_df.columns if name not in keys)
    )
    counts_df = matched_df.groupBy(*columns(group)).agg(counts.alias("_counts"))
    return counts_df.select(*columns(group), inline("_counts"))


def find_near_miss_keys(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    normalized_key: Sequence[Column],
) -> DataFrame:
    """Return the keys in ``updates_df`` that match ``target_df`` only after normalization.

    ``normalized_key`` computes the canonical form of a key, with a null if that is unknown.
    Adds ``update_rows`` and ``stored``, the smallest matching target key as a struct.
    """
    normalized_cols = {f"_meaning_{i}": expr for i, expr in enumerate(normalized_key)}
    counts_df = updates_df.groupBy(*columns(keys)).agg(count("*").alias("update_rows"))
    unmatched_df = counts_df.join(
        stored_keys(target_df, updates_df, keys), list(keys), "left_anti"
    )
    unmatched_df = materialize(unmatched_df.withColumns(normalized_cols), "absent-keys")
    target_keys_df = (
        prefilter_by_keys(
            target_df.withColumns(normalized_cols), unmatched_df, list(normalized_cols)
        )
        .groupBy(*normalized_cols)
        .agg(F.min(struct(*columns(keys))).alias("stored"))
    )
    return lookup_join(unmatched_df, target_keys_df, list(normalized_cols)).drop(
        *normalized_cols
    )
