"""Profiling and validation of landed CSV files before loading.

Line 1 of a file is the header, and subsequent non-empty lines are data rows. Fields are split on
commas outside double quotes, unquoted and never trimmed. Empty fields are null.

A column's inferred type is the first of int, bigint, double, date, timestamp and boolean that
fits all its values. It falls back to string if none fits or there are no values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    exists,
    get,
    inline,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    replace,
    size,
    struct,
    when,
)

from lakeferry import readings
from lakeferry.functions import csv_fields
from lakeferry.functions.dates import has_date_prefix
from lakeferry.functions.declarations import (
    PUBLISHED_TEXT_LENGTH,
    type_differences,
    types_by_name,
)
from lakeferry.functions.text_types import is_decimal, preferred_type
from lakeferry.lake.runs import LANDING_ORDER_COLUMNS, resolve_runs
from lakeferry.operators import csv_rows
from lakeferry.operators.csv_inference import (
    infer_file_schemas,
    infer_types_from_sample,
)
from lakeferry.operators.digests import find_duplicate_file_candidates
from lakeferry.operators.joins import lookup_join
from lakeferry.sources.scratch import materialize
from lakeferry.sources.store import Partitioning, Replace, TableStore
from lakeferry.sources.tables import read_table


def _read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines")


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _normalized_parameters() -> Column:
    """Return a struct of the path prefix and file name, with nulls replaced by empty strings."""
    params = (
        coalesce(name, lit("")).alias(name)
        for name in ("input_path_prefix", "file_name")
    )
    return struct(*params).alias("parameters")


def _join_earliest_file(
    files: DataFrame, group: list[str], *extra_cols: str
) -> DataFrame:
    """Join each group's earliest file to its later files as the struct column ``first``."""
    earliest = min_by(
        struct("file_id", *extra_cols), struct(*LANDING_ORDER_COLUMNS)
    ).alias("first")
    joined = lookup_join(files, files.groupBy(*group).agg(earliest), group)
    return joined.filter(col("file_id") != col("first.file_id"))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from a full scan and profile its columns."""
    columns = infer_file_schemas(_read_landed_lines(spark, data_dir)).select(
        "file_id", "row_count", posexplode("columns").alias("index", "column")
    )
    return columns.select(
        "file_id",
        (col("index") + 1).alias("ordinal"),
        col("column.name").alias("column_name"),
        col("column.type").alias("data_type"),
        "column.value_count",
        (col("row_count") - col("column.value_count")).alias("null_count"),
        "column.max_length",
    )


def sampled_schema_inference(
    spark: SparkSession, data_dir: str, fraction: float = 0.05
) -> DataFrame:
    """Infer column types for each distinct header from a sample of its data rows.

    Only a ``fraction`` of the rows is parsed, so rare values may not fit the inferred type.
    Columns with too few sampled values for reliable inference are scanned in full.
    """
    return infer_types_from_sample(_read_landed_lines(spark, data_dir), fraction)


def csv_dataset_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a common schema for each dataset that fits all its files.

    Inferred types vary between files, for example when a measure has only integers or nulls in
    one file. Declare these common types instead. Columns are matched by name, ignoring case.
    """
    datasets = resolve_runs(_read_landed_files(spark, data_dir)).select(
        "file_id", "dataset"
    )

    def is_first_occurrence(column: Column, index: Column) -> Column:
        return csv_fields.index_of(col("folded"), lower(column["name"])) == index

    files = infer_file_schemas(_read_landed_lines(spark, data_dir)).join(
        datasets, "file_id"
    )
    columns = files.select("dataset", inline(F.filter("columns", is_first_occurrence)))
    return columns.groupBy("dataset", lower("name").alias("column_name")).agg(
        preferred_type(bit_and("fitting")).alias("data_type"),
        count("*").alias("file_count"),
        F.sum("value_count").alias("value_count"),
    )


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each file and the earliest file with the same parameters.

    A table is registered only once, so these changes would otherwise go unnoticed.
    """
    schemas = infer_file_schemas(_read_landed_lines(spark, data_dir)).join(
        _read_landed_files(spark, data_dir), "file_id"
    )
    types = types_by_name(col("columns")).alias("types")
    files = materialize(
        schemas.select(*LANDING_ORDER_COLUMNS, _normalized_parameters(), types),
        "file-types",
    )
    differences = _join_earliest_file(files, ["parameters"], "types").select(
        "file_id",
        col("first.file_id").alias("first_file_id"),
        inline(type_differences(col("first.types"), col("types"))),
    )
    return differences.select(
        "file_id",
        col("name").alias("column_name"),
        "first_file_id",
        col("before").alias("first_type"),
        col("after").alias("file_type"),
    )


def csv_conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all files to the weather schema and count the values that fail to cast.

    No rows are dropped. Columns are matched by name, ignoring case, and missing columns are null.
    """
    return csv_rows.conform(_read_landed_lines(spark, data_dir), readings.CSV_COLUMNS)


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split rows into ``accepted`` and ``quarantine`` partitions and return the quarantined rows.

    A row is quarantined, with a reason and its raw text, if it repeats the header, has a different
    field count from the header, or has a non-numeric measure. Both partitions belong to the
    ``screened_rows`` table, so each line is read and written once.
    """
    store = TableStore(spark, output_dir)
    validated = csv_rows.validate_rows(
        _read_landed_lines(spark, data_dir), readings.MEASURES
    )
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantine")
    partitioning = Partitioning("verdict", verdict, rebalance=False)
    store.commit({"screened_rows": Replace(validated, partitioning)})
    return store.read("screened_rows", {"quarantine"})


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each header against the weather schema. Extra columns don't block a merge."""
    headers = csv_rows.headers(_read_landed_lines(spark, data_dir))
    files = _read_landed_files(spark, data_dir).join(headers, "file_id", "left")
    actual = coalesce("folded", array())
    expected = lit(list(readings.CSV_COLUMNS))
    header_diffs = files.select(
        "file_id",
        csv_fields.missing_names(actual, expected).alias("missing_columns"),
        csv_fields.duplicate_names(actual, expected).alias("repeated_columns"),
        csv_fields.extra_names(actual, expected).alias("extra_columns"),
    )
    error_count = size("missing_columns") + size("repeated_columns")
    return header_diffs.withColumn("mergeable", error_count == 0)


def csv_dialect_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's likely delimiter and whether it has a header.

    This helps diagnose files with valid data that are rejected for missing columns. The first line
    is treated as data if any field is numeric or starts with a date. ``ragged_rows`` counts later
    lines whose field count differs from the first line's, using the detected delimiter. A file
    without a first line has no header, delimiter or fields.
    """
    lines = _read_landed_lines(spark, data_dir)
    header = col("header")
    delimiter = col("delimiter")
    files = csv_rows.materialize_headers(
        lines, header, csv_fields.detect_delimiter(header).alias("delimiter")
    ).withColumn("field_count", csv_fields.field_count(header, delimiter))

    is_ragged = csv_fields.field_count(col("line"), delimiter) != col("field_count")
    counts = (
        lookup_join(csv_rows.data_lines(lines), files, ["file_id"], "left")
        .groupBy("file_id")
        .agg(count("*").alias("row_count"), count_if(is_ragged).alias("ragged_rows"))
    )
    names = csv_fields.parse_header_names(replace(header, delimiter, lit(",")))
    is_data = exists(array_compact(names), lambda n: is_decimal(n) | has_date_prefix(n))
    dialects = files.select(
        "file_id", delimiter, "field_count", (~is_data).alias("has_header")
    )
    all_files = (
        _read_landed_files(spark, data_dir)
        .select("file_id")
        .join(dialects, "file_id", "left")
    )
    return all_files.join(counts, "file_id", "left").fillna(0).fillna(False)


def csv_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file's merge keys to check whether loading it is idempotent.

    All keys must be unique and non-null. On replay, a null key would be inserted again, and a
    duplicate key would make the merge ambiguous.
    """
    lines = _read_landed_lines(spark, data_dir)
    key_index = csv_fields.index_of(col("folded"), "time").alias("key_index")
    files = csv_rows.materialize_headers(lines, key_index).filter(col("key_index") >= 0)
    key = csv_rows.field_at(col("key_index")).alias("key")
    key_counts = csv_rows.parse_data_rows(lines, files).groupBy("file_id", key).count()

    has_key = col("key").isNotNull()
    row_count = col("count")
    key_stats = key_counts.groupBy("file_id").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(~has_key, row_count)).alias("null_keys"),
        count("key").alias("distinct_keys"),
        count_if(has_key & (row_count > 1)).alias("repeated_keys"),
    )
    file_stats = files.select("file_id").join(key_stats, "file_id", "left").fillna(0)
    return file_stats.withColumn(
        "replay_safe", col("null_keys") + col("repeated_keys") == 0
    )


def csv_overlong_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed the maximum length of published text columns."""
    lines = _read_landed_lines(spark, data_dir)
    # A field can't have more characters than its line has bytes, so only split long lines.
    long_lines = csv_rows.data_lines(lines).filter(
        octet_length("line") > PUBLISHED_TEXT_LENGTH
    )
    fields = long_lines.select(
        "file_id",
        "line_no",
        posexplode(csv_fields.split_raw_fields(col("line"))).alias("index", "raw"),
    ).withColumn("field_length", length(csv_fields.field_value(col("raw"))))
    overlong = fields.filter(col("field_length") > PUBLISHED_TEXT_LENGTH)
    return lookup_join(overlong, csv_rows.headers(lines), ["file_id"]).select(
        "file_id",
        "line_no",
        (col("index") + 1).alias("ordinal"),
        get("names", "index").alias("column_name"),
        "field_length",
    )


def csv_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of previously landed files so that replays can be skipped.

    Each result references the earliest file with the same lines in the same order. If
    ``same_parameters`` is false, the two files may target different tables.
    """
    candidates = find_duplicate_file_candidates(
        _read_landed_lines(spark, data_dir)
    ).join(_read_landed_files(spark, data_dir), "file_id")
    files = candidates.select(
        *LANDING_ORDER_COLUMNS, "line_count", "digest", _normalized_parameters()
    )
    duplicates = _join_earliest_file(
        materialize(files, "digests"), ["line_count", "digest"], "parameters"
    )
    return duplicates.select(
        "file_id",
        col("first.file_id").alias("first_file_id"),
        "line_count",
        (col("parameters") == col("first.parameters")).alias("same_parameters"),
    )
