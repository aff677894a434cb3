"""Jobs that read and write JSON table registration messages.

A result message is an object with the string fields ``schema_name``, ``table_name``, ``location``
and ``query``, the DDL that creates the table. Redelivered messages are deduplicated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lower,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from lakeferry.catalog.messages import (
    DECLARED_LENGTHS,
    MESSAGE_SCHEMA,
    keys_longer_than,
    parse_messages,
)
from lakeferry.catalog.model import Catalog, collect_ordered_columns
from lakeferry.functions.declarations import (
    declared_columns,
    has_column_list,
    type_differences,
    types_by_name,
)
from lakeferry.functions.text import is_non_empty, split_lines
from lakeferry.sources.scratch import scratch_path
from lakeferry.sources.tables import read_table


def _read_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the messages; a redelivery is an exact duplicate row."""
    return read_table(spark, data_dir, "result_messages").distinct()


def message_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each message as raw text, one row per line, whether or not it is valid JSON."""
    lines = posexplode(split_lines(col("doc"))).alias("line_no", "line")
    numbered = _read_distinct_messages(spark, data_dir).select("message_id", lines)
    return numbered.withColumn("line_no", col("line_no") + 1)


def message_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message, flagging malformed ones and values that exceed the SQL length limits."""
    return parse_messages(_read_distinct_messages(spark, data_dir)).select(
        "message_id",
        "status",
        "schema_name",
        "table_name",
        "location",
        "creation_query",
        keys_longer_than(DECLARED_LENGTHS).alias("too_long"),
    )


def message_ddl_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the column names and types from each message's DDL."""
    exploded = posexplode(declared_columns(col("creation_query"))).alias(
        "index", "column"
    )
    columns = parse_messages(_read_distinct_messages(spark, data_dir)).select(
        "message_id", exploded
    )
    return columns.select(
        "message_id",
        (col("index") + 1).alias("ordinal"),
        col("column.name").alias("column_name"),
        col("column.type").alias("sql_type"),
    )


def message_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each table's first and latest message.

    Only the first message creates the table, so these changes never reached the SQL database.
    """
    keys = ["schema_name", "table_name"]
    ddl = col("creation_query")
    messages = parse_messages(_read_distinct_messages(spark, data_dir)).filter(
        is_non_empty(col("schema_name"))
        & is_non_empty(col("table_name"))
        & has_column_list(ddl)
    )
    arrival_order = struct("received_at", "message_id")
    ddl_pairs = messages.groupBy(*(lower(key).alias(key) for key in keys)).agg(
        min_by(ddl, arrival_order).alias("first"),
        max_by(ddl, arrival_order).alias("last"),
    )
    first_types, last_types = (
        types_by_name(declared_columns(col(c))) for c in ("first", "last")
    )
    changed = ddl_pairs.filter(col("first") != col("last"))
    change_type = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .otherwise("retyped")
    )
    return changed.select(
        *keys, inline(type_differences(first_types, last_types))
    ).select(
        *keys,
        col("name").alias("column_name"),
        change_type.alias("change_type"),
        col("before").alias("first_type"),
        col("after").alias("last_type"),
    )


def message_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog as one JSON message per table, and read the messages back.

    Each export writes a new folder of JSON Lines files. Each line holds a table's id and message.
    """
    folder = (
        f"{output_dir or scratch_path(spark, 'exports')}/export-{uuid.uuid4().hex[:12]}"
    )
    columns = collect_ordered_columns(
        read_table(spark, data_dir, "table_columns"), col("spark_type")
    )
    entries = Catalog.read(spark, data_dir).entries().join(columns, "table_id", "left")
    message = struct(
        "schema_name",
        "table_name",
        "location",
        coalesce("columns", array()).alias("columns"),
    )
    entries.select("table_id", message.alias("message")).write.json(folder)

    # Declaring the nested object as a string makes Spark read it as raw JSON text.
    exported = spark.read.schema("table_id bigint, message string").json(folder)
    return exported.withColumn("said", from_json("message", MESSAGE_SCHEMA)).select(
        "table_id",
        "said.schema_name",
        "said.table_name",
        "said.location",
        size("said.columns").alias("column_count"),
        "message",
    )
