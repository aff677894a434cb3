"""Parse lines from many CSV files, using each file's own header.

``lines`` always has the columns ``file_id``, ``line_no`` and ``line``. Line 1 is a file's
header, and all subsequent non-empty lines are data rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, size, struct, transform, when

from lakeferry.functions import csv_fields
from lakeferry.functions.names import column
from lakeferry.functions.text_types import convert, is_decimal
from lakeferry.operators.frames import with_columns_once
from lakeferry.operators.joins import lookup_join
from lakeferry.sources.scratch import materialize


def headers(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Return each file's ``header``, ``names``, normalized names (``folded``) and ``width``."""
    headers_df = lines.filter(col("line_no") == 1).select(
        "file_id", col("line").alias("header")
    )
    parsed_df = with_columns_once(
        headers_df, names=csv_fields.parse_header_names(col("header"), delimiter)
    )
    return with_columns_once(
        parsed_df, folded=csv_fields.normalize_names(col("names")), width=size("names")
    )


def with_unique_names(headers_df: DataFrame) -> DataFrame:
    """Replace empty and duplicate header names with unique, valid column names."""
    renamed_df = headers_df.withColumn(
        "names", csv_fields.make_names_unique(col("names"))
    )
    return renamed_df.withColumn("folded", csv_fields.normalize_names(col("names")))


def materialize_headers(lines: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``file_id`` and ``cols`` from the parsed headers and materialize the result.

    This gives the planner an accurate size, so it can join the headers to the lines without a
    shuffle as long as they are small enough to broadcast.
    """
    return materialize(headers(lines).select("file_id", *cols), "headers")


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines after each file's header."""
    return lines.filter((col("line_no") > 1) & (col("line") != ""))


def parse_data_rows(lines: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join data lines to ``headers_df`` and split each line into raw ``fields``."""
    return parse_lines_after_header(data_lines(lines), headers_df)


def parse_lines_after_header(
    lines: DataFrame, headers_df: DataFrame, delimiter: str = ","
) -> DataFrame:
    """Parse all lines after the header like ``parse_data_rows``, but include empty lines."""
    joined_df = lookup_join(lines.filter(col("line_no") > 1), headers_df, ["file_id"])
    return with_columns_once(
        joined_df, fields=csv_fields.split_raw_fields(col("line"), delimiter)
    )


def field_at(index: Column) -> Column:
    """Return the field value at the 0-based ``index``, or null if empty or out of bounds."""
    return csv_fields.field_value(get("fields", index))


def row_shape_error() -> Column:
    """Check a row against its ``header`` and ``width``; return an error code, or null if valid."""
    return (
        when(col("line") == "", "empty_line")
        .when(col("line") == col("header"), "repeated_header")
        .when(size("fields") < col("width"), "too_few_fields")
        .when(size("fields") > col("width"), "too_many_fields")
    )


def field_indexes(names: Column) -> Column:
    """Return the first header index of each of the lowercase ``names``, or -1 if missing."""
    return transform(names, lambda name: csv_fields.index_of(col("folded"), name))


def with_declared_values(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add the ``schema`` columns by casting the fields at each row's ``indexes``.

    Values that fail to cast become null and are counted in the row's ``bad_values``.
    """
    raw_cols = {name: f"_text_{i}" for i, name in enumerate(schema)}
    raw_values = {
        raw_col: field_at(col("indexes")[i])
        for i, raw_col in enumerate(raw_cols.values())
    }
    typed_values = {
        name: convert(col(raw_col), schema[name]) for name, raw_col in raw_cols.items()
    }
    cast_failures = [
        col(raw_col).isNotNull() & column(name).isNull()
        for name, raw_col in raw_cols.items()
    ]
    return (
        df.withColumns(raw_values)
        .withColumns(typed_values)
        .withColumn("bad_values", sum(failure.cast("int") for failure in cast_failures))
        .drop(*raw_cols.values())
    )


def conform(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse all rows into the given ``schema``, matching column names case-insensitively.

    Missing columns are null. A row is ``ragged`` if its field count differs from its header's.
    """
    indexes = field_indexes(lit([name.lower() for name in schema]))
    headers_df = materialize_headers(lines, "width", indexes.alias("indexes"))
    return with_declared_values(parse_data_rows(lines, headers_df), schema).select(
        "file_id",
        "line_no",
        *map(column, schema),
        "bad_values",
        (size("fields") != col("width")).alias("ragged"),
    )


def validate_rows(lines: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Return all data rows with a rejection ``reason``, which is null for valid rows.

    Every field in ``numeric_cols`` must be a number. For rows with no other error, ``bad_column``
    names the leftmost column that fails this check.
    """
    indexed_fields = transform(
        "folded", lambda name, i: struct(name.alias("name"), i.alias("index"))
    )
    numeric_fields = F.filter(
        indexed_fields, lambda field: field["name"].isin(*numeric_cols)
    )
    headers_df = materialize_headers(
        lines, "header", "width", numeric_fields.alias("checked")
    )

    def is_invalid_number(field: Column) -> Column:
        return ~is_decimal(field_at(field["index"]))

    parsed_df = parse_data_rows(lines, headers_df).withColumn(
        "fault", row_shape_error()
    )
    bad_column = when(
        col("fault").isNull(), get(F.filter("checked", is_invalid_number), 0)["name"]
    )
    reason = coalesce("fault", when(col("bad_column").isNotNull(), "bad_number"))
    return with_columns_once(parsed_df, bad_column=bad_column).select(
        "file_id", "line_no", reason.alias("reason"), "bad_column", "line"
    )
