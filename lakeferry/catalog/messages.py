"""Result messages: JSON payloads that describe a loaded table to the SQL catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    length,
    size,
    struct,
    to_json,
    transform,
    when,
)

from lakeferry.catalog.model import Catalog, to_requests
from lakeferry.functions import json_values as J
from lakeferry.functions.declarations import build_create_table_ddl, inferred_sql_type
from lakeferry.functions.text import is_non_empty
from lakeferry.operators.frames import with_columns_once
from lakeferry.operators.json_shred import OVERSIZED, parse_documents
from lakeferry.sources.scratch import materialize, scratch_scope
from lakeferry.sources.store import Append, Change, TableStore
from lakeferry.sources.text_files import file_id, read_documents

QUARANTINE_TABLE = "quarantined_messages"

# Maps each message key to the column it is parsed into.
_KEY_TO_COLUMN = {
    "schema_name": "schema_name",
    "table_name": "table_name",
    "location": "location",
    "query": "creation_query",
}

# Maximum value lengths, as declared by the SQL consumer and as supported by its catalog.
DECLARED_LENGTHS = {
    "schema_name": 255,
    "table_name": 255,
    "location": 512,
    "query": 1024,
}
CATALOG_LENGTHS = {"schema_name": 128, "table_name": 128, "location": 512}

# Schema of the JSON produced by ``build_table_message``.
MESSAGE_SCHEMA = (
    "schema_name string, table_name string, location string, query string,"
    " columns array<struct<name: string, type: string>>"
)


def build_table_message(
    dataset: Column, table_name: Column, location: Column, columns: Column
) -> Column:
    """Build the JSON message for a table. ``columns`` is an array of (name, SQL type) structs.

    The message includes the columns both as structured data and as a DDL statement.
    """
    return to_json(
        struct(
            dataset.alias("schema_name"),
            table_name.alias("table_name"),
            location.alias("location"),
            build_create_table_ddl(dataset, table_name, location, columns).alias(
                "query"
            ),
            columns.alias("columns"),
        )
    )


def build_result_message() -> Column:
    """Build a run's table message, mapping the inferred CSV types in ``columns`` to SQL types."""
    sql_columns = transform(
        "columns",
        lambda c: struct(
            c["name"].alias("name"), inferred_sql_type(c["type"]).alias("type")
        ),
    )
    return build_table_message(
        col("dataset"), col("table_name"), col("location"), sql_columns
    )


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Read each JSON file at or under ``root`` as a message, with its mtime as ``received_at``."""
    return read_documents(spark, root, "*.json").select(
        file_id().alias("message_id"), col("modified_at").alias("received_at"), "doc"
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Extract the string fields of each ``doc`` and add a ``status``: malformed, incomplete or ok.

    Valid JSON that exceeds the 128 MiB variant limit gets the status oversized.
    """
    document = col("_document")
    raw_values = {
        f"_{key}": J.get_value_at_path(document, f"$.{key}") for key in _KEY_TO_COLUMN
    }
    string_values = {
        name: J.as_string(col(f"_{key}")) for key, name in _KEY_TO_COLUMN.items()
    }
    parsed = parse_documents(messages, "doc", "_document").withColumns(raw_values)
    extracted = with_columns_once(
        parsed, _is_object=J.is_object(document), **string_values
    )
    is_complete = reduce(and_, (is_non_empty(col(name)) for name in string_values))
    status = (
        when(col(OVERSIZED), "oversized")
        .when(~col("_is_object"), "malformed")
        .when(is_complete, "ok")
        .otherwise("incomplete")
    )
    return extracted.withColumn("status", status).drop(
        "_document", "_is_object", OVERSIZED, *raw_values
    )


def keys_longer_than(limits: Mapping[str, int]) -> Column:
    """Return the keys of a parsed message whose values exceed their length ``limits``."""
    violations = (
        when(length(_KEY_TO_COLUMN[key]) > limit, key) for key, limit in limits.items()
    )
    return array_compact(array(*violations))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse the messages and add a rejection ``reason``, which is null for valid messages."""
    is_too_long = size(keys_longer_than(CATALOG_LENGTHS)) > 0
    reason = when(col("status") != "ok", col("status")).when(is_too_long, "too_long")
    return parse_messages(messages).withColumn("reason", reason)


def get_valid_requests(validated: DataFrame) -> DataFrame:
    """Convert the messages that passed validation to catalog requests."""
    return to_requests(
        validated.filter(col("reason").isNull()), "received_at", "message_id"
    )


def split_valid_and_quarantined(
    store: TableStore, messages: DataFrame
) -> tuple[DataFrame, dict[str, Change]]:
    """Return valid messages as requests, and a change that quarantines the rest, deduplicated."""
    is_invalid = col("reason").isNotNull()
    validated = validate_messages(messages).withColumn(
        "doc", when(is_invalid, col("doc"))
    )
    validated = materialize(validated, "messages")
    rejects = validated.filter(is_invalid).select(
        "message_id", "received_at", "reason", "doc"
    )
    existing_rejects = store.read_or_empty(QUARANTINE_TABLE, rejects.schema)
    new_rejects = rejects.distinct().join(existing_rejects, "message_id", "left_anti")
    return get_valid_requests(validated), {QUARANTINE_TABLE: Append(new_rejects)}


def register_messages(store: TableStore, messages: DataFrame) -> None:
    """Create each message's schema and table in the store's catalog if they do not exist.

    ``messages`` has ``message_id``, ``received_at`` and the JSON string ``doc``. The earliest
    valid message for a table takes precedence, so reprocessing the same messages is idempotent.
    """
    with scratch_scope(store.spark):
        requests, quarantine = split_valid_and_quarantined(store, messages)
        store.commit(
            {**Catalog.stored(store).additions(requests).as_addition(), **quarantine}
        )


def get_registered_tables(catalog: Catalog) -> DataFrame:
    """Return each table with lowercase names and the id of the message that created it, if any."""
    return catalog.standing().select(
        col("schema_key").alias("schema_name"),
        col("table_key").alias("table_name"),
        "location",
        col("created_by").alias("message_id"),
    )
