"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    split,
    struct,
    translate,
    xxhash64,
)

from lakeferry.operators.joins import lookup_join
from lakeferry.operators.sizing import fits_broadcast


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_uniform(*values: Column) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / 2.0**52


def long_array(values) -> Column:
    """Build a non-empty constant bigint array from a single literal, not one per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df``, adding the matching row as the struct ``output_col``, or null.

    ``lookup_df`` must be materialized and unique on its first column, which is matched against
    ``join_key``. It is broadcast if small enough; otherwise the join splits hot keys to handle
    skew. The columns of ``df`` may have any names.
    """
    left_df = df.select(join_key.alias("key"), struct("*").alias("row"))
    right_df = lookup_df.select(lookup_df[0].alias("key"), struct("*").alias("found"))
    if fits_broadcast(lookup_df, lookup_df.count()):
        joined_df = left_df.join(broadcast(right_df), "key", "left")
    else:
        joined_df = lookup_join(left_df, right_df, ["key"], "left")
    return joined_df.select("row.*", col("found").alias(output_col))
