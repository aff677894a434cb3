"""Size estimates for choosing an execution strategy. They never affect query results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.functions.names import column, columns

# Session config keys: the maximum broadcast size, the row count threshold for a hot key, and
# the target number of rows to sort per task.
BROADCAST_BYTES = "spark.lakeferry.broadcastBytes"
HOT_KEY_ROWS = "spark.lakeferry.hotKeyRows"
TASK_ROWS = "spark.lakeferry.taskRows"
_DEFAULTS = {BROADCAST_BYTES: 64 * 2**20, HOT_KEY_ROWS: 100_000, TASK_ROWS: 1_000_000}

_FIELD_BYTES = 8
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def _get_int_setting(df: DataFrame, key: str) -> int:
    return int(df.sparkSession.conf.get(key, str(_DEFAULTS[key])))


def broadcast_limit(df: DataFrame) -> int:
    """Return the maximum broadcast size in bytes for the session of ``df``."""
    return _get_int_setting(df, BROADCAST_BYTES)


def hot_key_limit(df: DataFrame) -> int:
    """Return the minimum row count of a hot key for the session of ``df``."""
    return _get_int_setting(df, HOT_KEY_ROWS)


def task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to use every core and bound the rows per task.

    This triggers a count of ``df``, which reads only the file footers for a plain Parquet scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(df.count() / _get_int_setting(df, TASK_ROWS)))


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``df``, which has ``row_count`` rows, is small enough to broadcast.

    Unless the row count alone rules it out, this scans the data to measure its values, because
    compressed file size is a poor estimate of in-memory size.
    """
    remaining_bytes = broadcast_limit(df) - row_count * _FIELD_BYTES * (
        len(df.columns) + 1
    )
    if remaining_bytes < 0:
        return False
    sizes = (
        _variable_length_bytes(column(field.name), field.dataType)
        for field in df.schema
    )
    return df.agg(zeroifnull(F.sum(sum(sizes, lit(0))))).first()[0] <= remaining_bytes


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the bytes ``value`` uses beyond its fixed-width slot, including nested slots."""
    zero = lit(0).cast("bigint")
    if isinstance(data_type, _FIXED_WIDTH):
        return zero
    if isinstance(data_type, StructType):
        sizes = (
            _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        return sum(sizes, zero + _FIELD_BYTES * (len(data_type) + 1))
    if isinstance(data_type, ArrayType):

        def add_element_size(acc: Column, element: Column) -> Column:
            return (
                acc
                + _FIELD_BYTES
                + _variable_length_bytes(element, data_type.elementType)
            )

        return coalesce(
            aggregate(value, zero + 2 * _FIELD_BYTES, add_element_size), zero
        )
    content = value if isinstance(data_type, BinaryType) else value.cast("string")
    return coalesce(octet_length(content), zero)


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the skewed keys of ``df``: those with too many rows for a single task."""
    counts = df.groupBy(*columns(keys)).agg(count("*").alias("_rows"))
    return counts.filter(col("_rows") >= hot_key_limit(df)).drop("_rows")
