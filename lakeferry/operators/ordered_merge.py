"""Compute the result of sequential batch merges for all batches at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lakeferry.functions.names import column, columns
from lakeferry.operators.frames import union_all
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.keys import (
    has_non_null_key,
    latest_per_key,
    find_duplicate_candidates,
    stored_keys,
)
from lakeferry.operators.merge import merge_latest
from lakeferry.operators.refusals import MAX_REPLAYED_CLAIMS, find_rejected_batches
from lakeferry.operators.running import with_preceding_sum
from lakeferry.sources.scratch import materialize


class OrderedMerge:
    """Upsert batches of ``updates_df`` in order, each into its table within ``target``.

    ``table`` lists the columns that identify a table. A batch is a table's updates with the same
    values in the ``order`` columns, which must be non-null, and is merged on ``key``. A batch with
    duplicates of a key that already exists at that point is rejected entirely; later batches are
    still processed.

    The constructor computes the rejected batches (``refused``) before any output is written.
    """

    def __init__(
        self,
        target: DataFrame,
        updates_df: DataFrame,
        table: Sequence[str],
        key: str,
        order: Sequence[str],
        replayed_claims: int = MAX_REPLAYED_CLAIMS,
    ):
        self._target, self._updates = target, updates_df
        self._table = list(table)
        self._order = list(order)
        self._keys = [*table, key]
        self._batch = [*table, *order]
        self._turns = {f"_turn_{i}": column(name) for i, name in enumerate(order)}

        # Only keys duplicated within a batch can cause a rejection, and those are rare.
        self._contested = materialize(
            find_duplicate_candidates(updates_df, self._keys, order), "contested"
        )
        self._claims = materialize(self._claims_on_contested_keys(), "claims")
        rejected_df = find_rejected_batches(
            self._claims, table, key, order, replayed_claims
        )
        self.refused = materialize(rejected_df, "refused")

    def refused_rows(self) -> DataFrame:
        """Return all rows of the rejected batches."""
        rejected_df = lookup_join(self._updates, self.refused, self._batch, "left_semi")
        return rejected_df.select(*columns(self._updates.columns))

    def merged(self) -> DataFrame:
        """Return the target rows after merging all accepted batches.

        An accepted batch can only have duplicates of a key that it introduces. Adding those rows
        to the target first reduces the merge to applying the latest update per key.
        """
        if self._target.isEmpty():
            return self.rewritten()
        seeded_df = union_all([self._target, self._seeds()])
        order_cols = list(self._turns)
        updates_df = self._in_turn(self._accepted(self._updates))
        return merge_latest(
            seeded_df, updates_df, self._keys, order_cols, keep_newer=True
        ).drop(*order_cols)

    def rewritten(self) -> DataFrame:
        """Return the same rows as ``merged``, optimized for a full rewrite of the target.

        Avoiding a shuffle of the target gains little in that case, so target rows and updates are
        combined in one aggregation. Only keys that end up with multiple rows go through a join.
        """
        keys, order_cols = self._keys, list(self._turns)
        updates_df = self._in_turn(self._accepted(self._updates))
        seeds_df = self._seeds()
        candidates_df = self._in_turn(self._accepted(self._contested))
        if not self._target.isEmpty():
            target_dupes_df = materialize(
                find_duplicate_candidates(self._target, keys), "twins"
            )
            dupe_keys_df = target_dupes_df.select(*columns(keys)).distinct()
            seeds_df = union_all([seeds_df, target_dupes_df])
            candidates_df = union_all(
                [
                    candidates_df,
                    lookup_join(updates_df, dupe_keys_df, keys, "left_semi"),
                ]
            )
        dupes_df = materialize(self._overwritten(seeds_df, candidates_df), "repeated")

        combined_df = union_all([self._target, updates_df])
        flagged_df = combined_df.withColumn("_repeated", lit(False))
        flagged_df = flagged_df.unionByName(dupes_df.withColumn("_repeated", lit(True)))
        flagged_df = flagged_df.withColumn("_place", self._sort_place())
        latest_df = latest_per_key(
            flagged_df, ["_place", *keys], ["_repeated", *order_cols]
        )
        parts = [
            latest_df.filter("NOT _repeated"),
            dupes_df,
            combined_df.filter(~has_non_null_key(keys)),
        ]
        return union_all(part.select(*columns(self._target.columns)) for part in parts)

    def ledger(self) -> DataFrame:
        """Return one row per batch with its ``outcome`` (created, merged or refused) and counts."""
        count_cols = ["source_rows", "rows_updated", "rows_inserted"]
        batch_sizes_df = self._updates.groupBy(*self._batch).agg(
            count("*").alias("source_rows")
        )
        rejected_df = batch_sizes_df.join(self.refused, self._batch, "left_semi")
        batches_df = union_all(
            [self._effects(), rejected_df.withColumn("_refused", lit(True))]
        )
        batches_df = materialize(batches_df.fillna(0, count_cols), "batches")
        rows_inserted = col("rows_inserted")
        batches_df = with_preceding_sum(
            batches_df, self._table, self._order, _added=rows_inserted
        )

        table_sizes_df = self._target.groupBy(*self._table).agg(
            count("*").alias("_stored")
        )
        rows_before = zeroifnull("_stored") + col("_added")
        outcome = (
            when(col("_refused"), "refused")
            .when(rows_before == 0, "created")
            .otherwise("merged")
        )
        return lookup_join(batches_df, table_sizes_df, self._table, "left").select(
            *self._batch,
            outcome.alias("outcome"),
            *count_cols,
            (rows_before + rows_inserted).alias("rows_after"),
        )

    def _claims_on_contested_keys(self) -> DataFrame:
        keys = columns(self._keys)
        existing_df = self._target.select(*keys).distinct()
        existing_df = existing_df.join(
            self._contested.select(*keys).distinct(), self._keys, "left_semi"
        )
        by_key_and_batch = self._contested.groupBy(*keys, *columns(self._order))
        return union_all(
            [
                by_key_and_batch.agg((count("*") > 1).alias("repeated")),
                existing_df.select(*keys, lit(False).alias("repeated")),
            ]
        )

    def _in_turn(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._turns).select(
            *columns([*self._target.columns, *self._turns])
        )

    def _seeds(self) -> DataFrame:
        """Return the rows whose key is duplicated within their accepted batch."""
        dupes_df = self._accepted(self._claims.filter("repeated"))
        join_keys = [*self._keys, *self._order]
        return self._in_turn(
            lookup_join(self._contested, dupes_df, join_keys, "left_semi")
        )

    def _overwritten(self, seeds_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Replace each row of ``seeds_df`` with the latest update for its key, if that is newer."""
        keys = self._keys
        order_cols = list(self._turns)
        row = struct(*columns(seeds_df.columns))
        latest_df = latest_per_key(updates_df, keys, order_cols).select(
            *columns(keys), row.alias("_latest")
        )
        is_newer = struct(*(f"_latest.{name}" for name in order_cols)) > struct(
            *order_cols
        )
        final_row = when(is_newer, col("_latest")).otherwise(row)
        return lookup_join(seeds_df, latest_df, keys, "left").select(
            inline(array(final_row))
        )

    def _sort_place(self) -> Column:
        """Build a numeric sort prefix that keeps each table's rows together.

        Sorting is only fast if the first sort column has high cardinality, which table names lack.
        """
        table_hash = xxhash64(*columns(self._table), lit(0))
        key_hash = xxhash64(*columns(self._keys))
        return table_hash.bitwiseXOR(shiftrightunsigned(key_hash, 40))

    def _accepted(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.refused, self._batch, "left_anti")

    def _effects(self) -> DataFrame:
        """Count the source, updated and inserted rows for each accepted batch."""
        keys = self._keys
        batch_order = struct(*self._order)
        key_counts = self._accepted(self._updates).groupBy(*keys, *self._order)
        key_counts = key_counts.agg(count("*").alias("_rows"))
        first_seen_df = (
            key_counts.filter(has_non_null_key(keys))
            .groupBy(*keys)
            .agg(
                F.min(batch_order).alias("_first"),
                min_by("_rows", batch_order).alias("_first_rows"),
            )
        )
        first_seen_df = first_seen_df.join(
            stored_keys(self._target, self._updates, keys), keys, "left"
        )
        match_count = coalesce(
            "stored_rows", when(batch_order > col("_first"), col("_first_rows"))
        )
        return (
            lookup_join(key_counts, first_seen_df, keys, "left")
            .groupBy(*self._batch)
            .agg(
                F.sum("_rows").alias("source_rows"),
                F.sum(match_count).alias("rows_updated"),
                F.sum(when(match_count.isNull(), col("_rows"))).alias("rows_inserted"),
            )
        )
