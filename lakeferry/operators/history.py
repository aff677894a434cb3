"""Build slowly changing dimension (SCD) Type 2 history from a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, max_by, row_number, struct

from lakeferry.operators.joins import lookup_join
from lakeferry.operators.keys import has_non_null_key
from lakeferry.operators.numbering import with_group_positions, with_row_numbers
from lakeferry.operators.sizing import hot_keys
from lakeferry.sources.scratch import materialize


def version_history(
    updates: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    time_col: str,
    sequence_col: str,
) -> DataFrame:
    """Collapse each key's consecutive updates with equal ``value_cols`` into one version.

    Updates are deduplicated by key and ``time_col``, keeping the highest ``sequence_col``. Adds a
    1-based ``version_no``, ``valid_from``, and ``valid_to``, which is null for the current version.
    """
    deduped_df = (
        updates.filter(has_non_null_key(keys))
        .groupBy(*keys, col(time_col).alias("valid_from"))
        .agg(
            struct(
                *(max_by(name, sequence_col).alias(name) for name in value_cols)
            ).alias("_values")
        )
    )
    hot_keys_df = materialize(
        hot_keys(updates.filter(has_non_null_key(keys)), keys), "hot-keys"
    )
    if hot_keys_df.isEmpty():
        versions_df = _versions_by_window(deduped_df, keys)
    else:
        non_skewed_df = lookup_join(deduped_df, hot_keys_df, keys, "left_anti")
        skewed_df = lookup_join(deduped_df, hot_keys_df, keys, "left_semi")
        versions_df = _versions_by_window(non_skewed_df, keys).unionByName(
            _versions_by_join(skewed_df, keys)
        )
    version_no = col("version_no").cast("int")
    return versions_df.select(*keys, version_no, "_values.*", "valid_from", "valid_to")


def _versions_by_window(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("valid_from")
    changes_df = _filter_changed_rows(
        updates.withColumn("_previous", lag("_values").over(window))
    )
    return changes_df.withColumns(
        {
            "version_no": row_number().over(window),
            "valid_to": lead("valid_from").over(window),
        }
    )


def _versions_by_join(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build versions with self-joins on row number, for hot keys too large for a window."""

    def with_shifted_column(
        df: DataFrame, index_col: str, offset: int, value_col: str, output_col: str
    ) -> DataFrame:
        shifted_df = df.select(
            *keys,
            (col(index_col) - offset).alias(index_col),
            col(value_col).alias(output_col),
        )
        return df.join(shifted_df, [*keys, index_col], "left")

    numbered_df = with_row_numbers(updates, [*keys, "valid_from"], "_no")
    changes_df = _filter_changed_rows(
        with_shifted_column(numbered_df, "_no", -1, "_values", "_previous")
    ).drop("_no")
    versions_df = with_group_positions(changes_df, keys, ["valid_from"], "version_no")
    return with_shifted_column(versions_df, "version_no", 1, "valid_from", "valid_to")


def _filter_changed_rows(updates: DataFrame) -> DataFrame:
    return updates.filter(~col("_values").eqNullSafe(col("_previous"))).drop(
        "_previous"
    )
