"""Keyed merges: update every column on a match, insert otherwise.

All merges here follow the same rules. Key comparison is not null-safe, so a row with a null in
its key never matches and is always inserted. An update overwrites every target row with its key,
including with null values, so the row count of an existing key never changes.

Updates are first deduplicated by key, materialized and sized. Their size determines which target
rows are shuffled: none, only candidate matches, or all, with skewed keys split across tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from lakeferry.functions.names import column, columns
from lakeferry.operators.conform import require_columns
from lakeferry.operators.frames import union_all
from lakeferry.operators.joins import full_join, lookup_join, align_key_types
from lakeferry.operators.keys import (
    earliest_per_key,
    has_non_null_key,
    latest_per_key,
    repeated_keys,
    stored_keys,
)
from lakeferry.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Columns added by ``join_target_and_updates``.
STORED, UPDATE = "_stored", "_update"


class AmbiguousMatchError(ValueError):
    """Multiple source rows in one batch match the same target row."""


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge one batch into ``target_df``. Duplicates of a new key are all inserted.

    Raises ``AmbiguousMatchError`` if the batch has duplicates of an existing key, and
    ``MissingColumnsError`` if it lacks a target column. Extra columns are logged and
    ignored.
    """
    updates_df = _cast_to_target_schema(target_df, updates_df)
    dupes_df = materialize(
        repeated_keys(updates_df, keys).select(*columns(keys)), "repeats"
    )
    example = dupes_df.join(
        stored_keys(target_df, dupes_df, keys), list(keys), "left_semi"
    ).first()
    if example is not None:
        raise AmbiguousMatchError(
            f"several updates match the stored key {example.asDict()}"
        )

    # All duplicate keys are new, so their rows can bypass the join regardless of volume.
    inserts_df = lookup_join(updates_df, dupes_df, keys, "left_semi")
    joined_df = join_target_and_updates(
        target_df, lookup_join(updates_df, dupes_df, keys, "left_anti"), keys
    )
    return _apply_updates(
        joined_df, target_df, keys, col(UPDATE).isNotNull()
    ).unionByName(inserts_df)


def merge_latest(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep_newer: bool = False,
) -> DataFrame:
    """Merge multiple batches at once, applying the latest update by ``order`` for each key.

    With ``keep_newer``, the target must also have the ``order`` columns (null for rows that did
    not come from an update), and a late-arriving older update can't overwrite a newer one. The
    result is then independent of how the updates are split across merges.
    """
    update = col(UPDATE)
    condition = update.isNotNull()
    if keep_newer:
        update_order = struct(*(update[name].alias(name) for name in order))
        condition &= col(STORED).isNull() | (update_order > struct(*columns(order)))
    return _apply_updates(
        join_target_and_updates(target_df, updates_df, keys, order),
        target_df,
        keys,
        condition,
    )


def get_rows_to_insert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return rows for an insert-only merge: the earliest per new key, plus all null-key rows."""
    earliest_df = earliest_per_key(source_df, keys, order)
    new_df = earliest_df.join(
        stored_keys(target_df, source_df, keys), list(keys), "left_anti"
    )
    return source_df.filter(~has_non_null_key(keys)).unionByName(new_df)


def ambiguous_keys(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    batch: Sequence[str] = (),
) -> DataFrame:
    """Return the target keys that occur more than once in a batch.

    Adds ``update_rows``, ``stored_rows`` and ``conflicting`` (whether the duplicates differ).
    """
    source_df = updates_df.select(*columns([*batch, *target_df.columns]))
    dupes_df = materialize(repeated_keys(source_df, [*batch, *keys]), "repeats")
    return lookup_join(dupes_df, stored_keys(target_df, dupes_df, keys), keys).select(
        *columns([*batch, *keys]),
        col("row_count").alias("update_rows"),
        "stored_rows",
        (col("version_count") > 1).alias("conflicting"),
    )


def join_target_and_updates(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Return one row per merge output row, with a ``STORED`` flag and an ``UPDATE`` struct.

    If ``order`` is given, only the latest update per key is used. Otherwise update keys must be
    unique.
    """

    def pack_values(df: DataFrame) -> DataFrame:
        values = columns(name for name in updates_df.columns if name not in keys)
        return df.select(*columns(keys), struct(*values).alias(UPDATE))

    updates_df = align_key_types(updates_df, target_df, keys)
    unique_df = (
        latest_per_key(updates_df, keys, order)
        if order
        else updates_df.filter(has_non_null_key(keys))
    )
    packed_df = materialize(pack_values(unique_df), "updates")
    joined_df = full_join(target_df.withColumn(STORED, lit(True)), packed_df, keys)
    return union_all(
        [joined_df, pack_values(updates_df.filter(~has_non_null_key(keys)))]
    )


def _apply_updates(
    joined_df: DataFrame, target_df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Select the target columns, using the update's values where ``condition`` is true."""

    def merge_column(name: str) -> Column:
        return when(condition, col(UPDATE)[name]).otherwise(column(name)).alias(name)

    return joined_df.select(
        *(column(n) if n in keys else merge_column(n) for n in target_df.columns)
    )


def _cast_to_target_schema(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    require_columns(updates_df, target_df.columns)
    extra_cols = {c.lower() for c in updates_df.columns} - {
        c.lower() for c in target_df.columns
    }
    if extra_cols:
        logger.warning("ignoring columns that the target lacks: %s", sorted(extra_cols))
    return updates_df.select(
        *(column(f.name).cast(f.dataType).alias(f.name) for f in target_df.schema)
    )
