"""Profile a typed table and check it against its declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, inline, length, lit, struct
from pyspark.sql.types import StringType, StructField

from lakeferry.functions.names import column


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type, null count and max string length, in a single pass."""

    def profile_field(ordinal: int, field: StructField) -> Column:
        value = column(field.name)
        is_string = isinstance(field.dataType, StringType)
        max_length = F.max(length(value)) if is_string else lit(None).cast("int")
        return struct(
            lit(ordinal).alias("ordinal"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count(value).alias("value_count"),
            (count("*") - count(value)).alias("null_count"),
            max_length.alias("max_length"),
        )

    profiles = array(
        *(profile_field(i, field) for i, field in enumerate(df.schema, start=1))
    )
    return df.agg(profiles.alias("columns")).select(inline("columns"))


def exceeds_lengths(limits: Mapping[str, int]) -> Column:
    """Return whether any string in a row exceeds its column's length limit. Never null.

    Spark doesn't enforce ``VARCHAR(n)`` when reading files.
    """
    too_long = (length(column(name)) > limit for name, limit in limits.items())
    return coalesce(reduce(or_, too_long, lit(False)), lit(False))
