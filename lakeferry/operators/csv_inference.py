"""Infer the column types of many CSV files in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    collect_list,
    count,
    get,
    length,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeferry.functions import csv_fields
from lakeferry.functions.text_types import compatible_type_mask, preferred_type
from lakeferry.operators.csv_rows import data_lines, headers
from lakeferry.operators.frames import with_columns_once
from lakeferry.operators.joins import lookup_join
from lakeferry.sources.scratch import materialize

# At this sample size, a type that fails on 5% of a column has a 1 in 5 million chance of passing.
MIN_SAMPLE_VALUES = 300


def _field_statistics(lines: DataFrame) -> DataFrame:
    """Compute compatible types (``fitting``), counts and ``max_length`` per file and field."""
    fields_df = lines.select(
        "file_id",
        posexplode(csv_fields.split_raw_fields(col("line"))).alias("index", "raw"),
    )
    value = col("value")
    return (
        fields_df.withColumn("value", csv_fields.field_value(col("raw")))
        .select(
            "file_id",
            "index",
            compatible_type_mask(value).alias("fits"),
            length(value).alias("n"),
        )
        .groupBy("file_id", "index")
        .agg(
            bit_and("fits").alias("fitting"),
            count("n").alias("value_count"),
            F.max("n").alias("max_length"),
            count("*").alias("row_count"),
        )
    )


def with_inferred_columns(headers_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``row_count`` and ``columns`` to ``headers_df``, which has ``file_id`` and ``names``.

    ``lines`` holds the files' data lines. ``columns`` has one struct per header name, in order,
    with ``name``, ``type``, ``fitting`` (compatible types), ``value_count`` and ``max_length``.

    Values are aggregated before the join with the headers, so no lines are shuffled, and the array
    collected per file is bounded by the field count of its widest line.
    """
    field_stats = struct("index", "fitting", "value_count", "max_length")
    file_stats_df = (
        _field_statistics(lines)
        .groupBy("file_id")
        .agg(
            sort_array(collect_list(field_stats)).alias("_fields"),
            F.max("row_count").alias("row_count"),
        )
    )

    def describe_column(name: Column, index: Column) -> Column:
        field = get("_fields", index)
        return struct(
            name.alias("name"),
            preferred_type(field["fitting"]).alias("type"),
            field["fitting"].alias("fitting"),
            coalesce(field["value_count"], lit(0)).alias("value_count"),
            field["max_length"].alias("max_length"),
        )

    joined_df = headers_df.join(file_stats_df, "file_id", "left").fillna(
        0, ["row_count"]
    )
    return joined_df.withColumn("columns", transform("names", describe_column)).drop(
        "_fields"
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the schema of every file that has a header. See ``with_inferred_columns``."""
    return with_inferred_columns(headers(lines), data_lines(lines))


def infer_types_from_sample(
    lines: DataFrame, fraction: float, min_sample_values: int = MIN_SAMPLE_VALUES
) -> DataFrame:
    """Infer the ``data_type`` for each ``header`` and ``ordinal`` from a sample of the rows.

    Sampling is deterministic, based on a hash of each row's position. A single scan reads both the
    headers and the sample. Only columns with fewer than ``min_sample_values`` sampled values are
    rescanned across all rows.
    """
    is_header = col("line_no") == 1
    value = col("value")
    hash_fraction = pmod(xxhash64("file_id", "line_no"), lit(2**32)) / 2**32
    is_sampled = (col("line_no") > 1) & (hash_fraction < fraction)
    fields = posexplode(csv_fields.split_raw_fields(col("line"))).alias("index", "raw")
    type_mask = when(~is_header, compatible_type_mask(value)).alias("fits")
    sample_stats_df = (
        lines.filter(is_header | is_sampled)
        .select("*", fields)
        .withColumn("value", csv_fields.field_value(col("raw")))
        .select(
            "file_id", "index", when(is_header, col("line")).alias("line"), type_mask
        )
        .groupBy("file_id", "index")
        .agg(
            F.max("line").alias("header"),
            bit_and("fits").alias("fits"),
            count("fits").alias("n"),
        )
    )
    sample_stats_df = materialize(
        sample_stats_df.filter(col("header").isNotNull()), "sampled-types"
    )

    keys = ["header", "index"]
    undersampled_df = (
        sample_stats_df.groupBy(*keys)
        .sum("n")
        .filter(col("sum(n)") < min_sample_values)
    )
    rescan_df = lookup_join(
        sample_stats_df.select("file_id", *keys), undersampled_df, keys, "left_semi"
    )
    rescan_df = materialize(rescan_df, "thin-columns")
    field = csv_fields.field_value(
        get(csv_fields.split_raw_fields(col("line")), "index")
    )
    values_df = with_columns_once(
        lookup_join(data_lines(lines), rescan_df, ["file_id"]), value=field
    )
    type_masks_df = sample_stats_df.select(*keys, "fits").union(
        values_df.select(*keys, compatible_type_mask(value))
    )
    return (
        type_masks_df.groupBy(*keys)
        .agg(preferred_type(bit_and("fits")).alias("data_type"))
        .select(
            "header",
            (col("index") + 1).alias("ordinal"),
            get(csv_fields.parse_header_names(col("header")), "index").alias(
                "column_name"
            ),
            "data_type",
        )
    )
