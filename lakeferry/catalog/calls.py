"""Replay the log of procedure calls that create and drop schemas and tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    localtimestamp,
    lower,
    min_by,
    struct,
    when,
)

from lakeferry.catalog.model import (
    TABLE_KEY_COLUMNS,
    AUDIT_COLUMNS,
    Catalog,
    to_requests,
)
from lakeferry.functions.declarations import parse_location
from lakeferry.functions.text import is_non_empty
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.running import with_preceding_non_null
from lakeferry.sources.scratch import materialize, scratch_scope
from lakeferry.sources.store import Append, TableStore

# Supported procedure names.
CREATE_SCHEMA = "create_schema"
CREATE_TABLE = "create_external_table"
DROP_SCHEMA = "drop_schema_cascade"
RECREATE_SCHEMA = "recreate_schema"
PROCEDURES = (CREATE_SCHEMA, CREATE_TABLE, DROP_SCHEMA, RECREATE_SCHEMA)

FAILED_CALLS = "failed_calls"

_CALL_ORDER_COLUMNS = ["called_at", "call_id"]
_REPORT_COLUMNS = ["call_id", "called_at", "proc_name", "schema_name", "table_name"]


def apply_calls(store: TableStore, calls: DataFrame) -> None:
    """Apply calls to the store's catalog in order, and append failures to ``failed_calls``."""
    catalog = Catalog.stored(store)
    requests = calls_to_requests(calls)
    with scratch_scope(store.spark):
        failed = Append(failed_calls(catalog, requests))
        store.commit(
            {**replay_calls(catalog, requests).as_replacement(), FAILED_CALLS: failed}
        )


def call(
    store: TableStore,
    proc_name: str,
    schema_name: str,
    table_name: str | None = None,
    creation_query: str | None = None,
) -> str | None:
    """Apply one call to the store's catalog now. Return the failure reason, or None on success."""
    call_df = store.spark.range(1).select(
        lit(store.version + 1).cast("bigint").alias("call_id"),
        localtimestamp().alias("called_at"),
        lit(proc_name).alias("proc_name"),
        lit(schema_name).alias("schema_name"),
        lit(table_name).cast("string").alias("table_name"),
        lit(creation_query).cast("string").alias("creation_query"),
    )
    apply_calls(store, call_df)
    failure = store.read_last_written(FAILED_CALLS).first()
    return failure["reason"] if failure else None


def calls_to_requests(calls: DataFrame) -> DataFrame:
    """Convert calls to requests. A ``valid`` call has a known procedure and the required names."""
    procedure = col("proc_name")
    is_valid = is_non_empty(col("schema_name")) & (
        procedure.isin(CREATE_SCHEMA, DROP_SCHEMA, RECREATE_SCHEMA)
        | ((procedure == CREATE_TABLE) & is_non_empty(col("table_name")))
    )
    return to_requests(calls, "called_at", "call_id").withColumns(
        {"valid": is_valid, "location": parse_location(col("creation_query"))}
    )


def filter_valid_calls(requests: DataFrame, *procedures: str) -> DataFrame:
    """Filter the output of ``calls_to_requests`` to valid calls of the given ``procedures``."""
    return requests.filter(col("valid") & col("proc_name").isin(*procedures))


def replay_calls(catalog: Catalog, requests: DataFrame) -> Catalog:
    """Return the catalog after applying all calls in order, using set-based operations.

    Dropping or recreating a schema resets it, so only calls from its last reset onward matter.
    Among those, a table creation takes effect only if the schema exists at that point.
    """
    call_order = struct(*AUDIT_COLUMNS)
    resets = filter_valid_calls(requests, DROP_SCHEMA, RECREATE_SCHEMA)
    last_resets = resets.groupBy("schema_key").agg(F.max(call_order).alias("reset"))
    schema_calls = filter_valid_calls(requests, CREATE_SCHEMA, RECREATE_SCHEMA)
    calls_since_reset = lookup_join(
        schema_calls, last_resets, ["schema_key"], "left"
    ).filter(col("reset").isNull() | (call_order >= col("reset")))
    retained = catalog.without(resets)
    new_schemas = materialize(retained.new_schemas(calls_since_reset), "new-schemas")

    creation_order = new_schemas.select(
        lower("name").alias("schema_key"), call_order.alias("birth")
    )
    table_calls = lookup_join(
        filter_valid_calls(requests, CREATE_TABLE),
        creation_order,
        ["schema_key"],
        "left",
    )
    table_calls = table_calls.filter(
        col("birth").isNull() | (call_order > col("birth"))
    )
    updated = Catalog(retained.schemas.unionByName(new_schemas), retained.tables)
    return Catalog(
        updated.schemas, updated.tables.unionByName(updated.new_tables(table_calls))
    )


def failed_calls(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return the calls that fail on replay, with a ``reason`` of ``invalid`` or ``no_schema``."""
    no_schema_calls = _with_schema_state(catalog, requests).filter(_is_schema_missing())
    failures = no_schema_calls.select(
        *_REPORT_COLUMNS, lit("no_schema").alias("reason")
    )
    return failures.unionByName(_get_invalid_calls(requests, "reason"))


def get_call_outcomes(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return every replayed call with its ``outcome``.

    The outcome is a failure reason, ``created``, ``exists``, ``dropped`` or ``recreated``.
    """
    procedure = col("proc_name")
    valid_calls = materialize(_with_schema_state(catalog, requests), "calls")

    # After a reset, the first call for a table creates it. Before any reset, it may already exist.
    first_calls = (
        valid_calls.filter((procedure == CREATE_TABLE) & col("has_schema"))
        .groupBy(*TABLE_KEY_COLUMNS, "last_reset")
        .agg(min_by("call_id", struct(*_CALL_ORDER_COLUMNS)).alias("call_id"))
    )
    existing_keys = (
        catalog.entries().select(*TABLE_KEY_COLUMNS, lit(True).alias("held")).distinct()
    )
    creates_table = col("last_reset").isNotNull() | col("held").isNull()
    creation_flags = first_calls.join(existing_keys, TABLE_KEY_COLUMNS, "left").select(
        "call_id", creates_table.alias("creates")
    )

    outcome = (
        when(_is_schema_missing(), "no_schema")
        .when(~col("has_schema") | col("creates"), "created")
        .when(procedure == DROP_SCHEMA, "dropped")
        .when(procedure == RECREATE_SCHEMA, "recreated")
        .otherwise("exists")
    )
    valid_outcomes = valid_calls.join(creation_flags, "call_id", "left").select(
        *_REPORT_COLUMNS, outcome.alias("outcome")
    )
    return valid_outcomes.unionByName(_get_invalid_calls(requests, "outcome"))


def _with_schema_state(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return valid calls with their schema's state at call time: ``has_schema``, ``last_reset``."""
    procedure = col("proc_name")
    states = with_preceding_non_null(
        requests.filter("valid").select(*_REPORT_COLUMNS, *TABLE_KEY_COLUMNS),
        ["schema_key"],
        _CALL_ORDER_COLUMNS,
        schema_was_left=when(procedure != CREATE_TABLE, procedure != DROP_SCHEMA),
        last_reset=when(procedure.isin(DROP_SCHEMA, RECREATE_SCHEMA), col("call_id")),
    )
    has_schema = coalesce("schema_was_left", col("schema_id").isNotNull())
    joined = lookup_join(states, catalog.schema_keys(), ["schema_key"], "left")
    return joined.select(
        *_REPORT_COLUMNS,
        *TABLE_KEY_COLUMNS,
        has_schema.alias("has_schema"),
        "last_reset",
    )


def _is_schema_missing() -> Column:
    return col("proc_name").isin(CREATE_TABLE, DROP_SCHEMA) & ~col("has_schema")


def _get_invalid_calls(requests: DataFrame, output_col: str) -> DataFrame:
    return requests.filter(~col("valid")).select(
        *_REPORT_COLUMNS, lit("invalid").alias(output_col)
    )
