"""Jobs that create and drop schemas and external tables in the SQL catalog.

Names are compared in lower case, and requests are applied in order of timestamp, then id.
Jobs that modify the catalog write the result to its store. They never touch a table's data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, lower, when

from lakeferry.catalog import calls
from lakeferry.catalog.messages import register_messages, get_registered_tables
from lakeferry.catalog.model import SCHEMAS, TABLES, Catalog, open_catalog_store
from lakeferry.operators.frames import union_all
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.numbering import with_group_positions
from lakeferry.sources.scratch import scratch_scope
from lakeferry.sources.store import Append, Replace, TableStore
from lakeferry.sources.tables import read_table


def _read_call_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.calls_to_requests(read_table(spark, data_dir, "catalog_calls"))


def _with_created_flag(requests: DataFrame, store: TableStore, table: str) -> DataFrame:
    """Add a ``created`` flag for calls that created an entry in the last write to ``table``."""
    created_flags = store.read_last_written(table).select(
        "created_by", lit(True).alias("created")
    )
    return requests.join(created_flags, "created_by", "left")


def register_from_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create each result message's schema and table if absent, and return the full catalog.

    Each table is created from its earliest valid message, whose statement is stored with the entry.
    Malformed, incomplete and overlong messages go to ``quarantined_messages`` with a reject reason.
    """
    store = open_catalog_store(spark, data_dir, output_dir)
    register_messages(store, read_table(spark, data_dir, "result_messages"))
    return get_registered_tables(Catalog.stored(store))


def create_schemas_if_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create each missing schema from its earliest request, and return every request's outcome."""
    store = open_catalog_store(spark, data_dir, output_dir)
    requests = _read_call_requests(spark, data_dir).filter(
        col("proc_name") == calls.CREATE_SCHEMA
    )
    store.commit(
        {SCHEMAS: Append(Catalog.stored(store).new_schemas(requests.filter("valid")))}
    )

    outcome = (
        when(~col("valid"), "invalid")
        .when(col("created"), "created")
        .otherwise("exists")
    )
    flagged_requests = _with_created_flag(requests, store, SCHEMAS)
    return flagged_requests.select("call_id", "schema_name", outcome.alias("outcome"))


def create_tables_if_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create each missing table from its earliest request, and return every request's outcome."""
    store = open_catalog_store(spark, data_dir, output_dir)
    catalog = Catalog.stored(store)
    requests = _read_call_requests(spark, data_dir).filter(
        col("proc_name") == calls.CREATE_TABLE
    )
    store.commit({TABLES: Append(catalog.new_tables(requests.filter("valid")))})

    outcome = (
        when(~col("valid"), "invalid")
        .when(col("schema_id").isNull(), "no_schema")
        .when(col("created"), "created")
        .otherwise("exists")
    )
    flagged_requests = _with_created_flag(requests, store, TABLES)
    with_schema_id = lookup_join(
        flagged_requests, catalog.schema_keys(), ["schema_key"], "left"
    )
    return with_schema_id.select(
        "call_id", "schema_name", "table_name", outcome.alias("outcome")
    )


def drop_schemas_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop the requested schemas and their tables, and return the ``drop_steps`` work table.

    The steps for each schema list its tables in name order, followed by the schema itself.
    """
    store = open_catalog_store(spark, data_dir, output_dir)
    catalog = Catalog.stored(store)
    requests = calls.filter_valid_calls(
        _read_call_requests(spark, data_dir), calls.DROP_SCHEMA
    )
    schemas = catalog.requested_schemas(requests).select("schema_id", "schema_name")
    table_names = catalog.tables.select("schema_id", "table_id", "name")
    tables = lookup_join(table_names, schemas, ["schema_id"])

    order_cols = [lower("name").asc_nulls_last(), "table_id"]
    with scratch_scope(spark):
        numbered = with_group_positions(
            union_all([tables, schemas]), ["schema_id"], order_cols, "step"
        )
        steps = numbered.select(
            "schema_id",
            "step",
            when(col("table_id").isNull(), "schema").otherwise("table").alias("kind"),
            concat_ws(".", "schema_name", "name").alias("object_name"),
        )
        store.commit(
            {"drop_steps": Replace(steps), **catalog.without(requests).as_replacement()}
        )
    return store.read("drop_steps")


def recreate_schemas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recreate the requested schemas as empty, and return the outcome for every schema."""
    store = open_catalog_store(spark, data_dir, output_dir)
    original = Catalog.stored(store)
    requests = calls.filter_valid_calls(
        _read_call_requests(spark, data_dir), calls.RECREATE_SCHEMA
    )
    remaining = original.without(requests)
    schemas = remaining.schemas.unionByName(remaining.new_schemas(requests))
    store.commit(Catalog(schemas, remaining.tables).as_replacement())

    def count_tables(catalog: Catalog, count_col: str) -> DataFrame:
        return catalog.sized_schemas().select(
            "schema_key", col("table_count").alias(count_col)
        )

    requested = requests.select("schema_key", lit(True).alias("requested"))
    stats = union_all(
        [
            count_tables(original, "before"),
            count_tables(Catalog.stored(store), "after"),
            requested,
        ]
    )
    outcome = (
        when(count("requested") == 0, "kept")
        .when(count("before") == 0, "created")
        .otherwise("recreated")
    )
    return stats.groupBy(col("schema_key").alias("schema_name")).agg(
        outcome.alias("outcome"),
        (coalesce(F.sum("before"), lit(0)) - F.sum("after")).alias("tables_dropped"),
        F.sum("after").alias("tables_left"),
    )


def catalog_replay_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the full call log in order, and return each final table with the call that created it.

    Calls that are invalid or reference a missing schema are reported in ``failed_calls``.
    """
    store = open_catalog_store(spark, data_dir, output_dir)
    calls.apply_calls(store, read_table(spark, data_dir, "catalog_calls"))
    return (
        Catalog.stored(store)
        .standing()
        .select(
            col("schema_key").alias("schema_name"),
            col("table_key").alias("table_name"),
            col("created_by").alias("call_id"),
        )
    )


def catalog_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a replay of the full call log in order, and return each call's outcome."""
    outcomes = calls.get_call_outcomes(
        Catalog.read(spark, data_dir), _read_call_requests(spark, data_dir)
    )
    return outcomes.drop("called_at")
