"""Utilities for composing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_columns_once(df: DataFrame, /, **exprs: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that references it, which
    would parse the same text repeatedly. Wrapping the expressions in a generator prevents this.
    """
    record = struct(*(expr.alias(name) for name, expr in exprs.items()))
    wrapped_df = df.withColumn("_once", array(record))
    return wrapped_df.select("*", inline_outer("_once")).drop("_once")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
