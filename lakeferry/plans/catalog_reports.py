"""Reports on the SQL catalog.

Names are compared in lower case. A *folder* is a location without trailing slashes, and is
case-sensitive. Only result messages that pass registration validation are considered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    forall,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lakeferry.catalog.messages import validate_messages, get_valid_requests
from lakeferry.catalog.model import (
    TABLE_KEY_COLUMNS,
    AUDIT_COLUMNS,
    Catalog,
    collect_ordered_columns,
)
from lakeferry.functions.declarations import (
    build_create_table_ddl,
    has_column_list,
    lake_type_name,
    sql_type_name,
    type_differences,
    types_by_name,
    parse_unquoted_columns,
)
from lakeferry.functions.paths import strip_trailing_slashes
from lakeferry.operators.components import connected_components
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.keys import latest_per_key
from lakeferry.operators.numbering import with_row_numbers
from lakeferry.sources.scratch import materialize
from lakeferry.sources.store import Replace, TableStore
from lakeferry.sources.tables import read_table


def _read_registration_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_requests(
        validate_messages(read_table(spark, data_dir, "result_messages"))
    )


def _read_requested_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = strip_trailing_slashes(col("location")).alias("folder")
    return _read_registration_requests(spark, data_dir).select(
        *TABLE_KEY_COLUMNS, *AUDIT_COLUMNS, folder
    )


def schema_table_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_name: str = "WEATHER",
) -> DataFrame:
    """Write a schema's table list to the ``schema_tables`` work table, and read it back."""
    store = TableStore(spark, output_dir)
    entries = Catalog.read(spark, data_dir).entries_in(schema_name)
    store.commit({"schema_tables": Replace(entries.select("table_id", "table_name"))})
    return store.read("schema_tables")


def schema_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tables per schema, with catalog-wide totals of all tables and orphaned tables."""
    catalog = Catalog.read(spark, data_dir)
    known_schemas = catalog.schemas.select("schema_id", lit(True).alias("known"))
    counts = (
        catalog.tables.groupBy("schema_id")
        .count()
        .join(known_schemas, "schema_id", "left")
    )
    totals = struct(
        zeroifnull(F.sum("count")).alias("catalog_total"),
        zeroifnull(F.sum(when(col("known").isNull(), col("count")))).alias(
            "orphan_total"
        ),
    )
    return (
        catalog.sized_schemas()
        .withColumn("totals", counts.agg(totals).scalar())
        .withColumn("is_empty", col("table_count") == 0)
        .select("schema_id", "schema_name", "table_count", "is_empty", "totals.*")
    )


def table_at_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, middle and last tables of the catalog in name order."""
    tables = read_table(spark, data_dir, "catalog_tables").select("table_id", "name")
    table_count = tables.count()
    ranked = with_row_numbers(tables, [lower("name"), "table_id"])
    return ranked.filter(
        col("row_no").isin(1, (table_count + 1) // 2, table_count)
    ).select(
        "row_no",
        "table_id",
        "name",
        lit(table_count).cast("bigint").alias("table_count"),
    )


def table_column_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each table's Spark schema to column definitions for the SQL database and the lake.

    Tables with unsupported types get null column lists and a count of the unsupported columns.
    """

    def build_column_ddl(type_mapper: Callable[[Column], Column]) -> Column:
        return concat("column_name", lit(" "), type_mapper(col("spark_type")))

    columns = read_table(spark, data_dir, "table_columns").withColumns(
        {
            "sql": build_column_ddl(sql_type_name),
            "lake": build_column_ddl(lake_type_name),
        }
    )
    tables = columns.groupBy("table_id").agg(
        count("*").alias("column_count"),
        count_if(col("sql").isNull()).alias("unsupported_count"),
        sort_array(collect_list(struct("ordinal", "sql", "lake"))).alias("columns"),
    )
    is_supported = col("unsupported_count") == 0
    column_lists = {
        f"{dialect}_columns": when(is_supported, array_join(f"columns.{dialect}", ", "))
        for dialect in ("sql", "lake")
    }
    return tables.withColumns(column_lists).drop("columns")


def external_table_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the DDL to recreate each catalog table, for example on another server.

    The statement is null for tables with no column metadata or a type with no SQL equivalent.
    """
    columns = read_table(spark, data_dir, "table_columns")
    column_defs = collect_ordered_columns(columns, sql_type_name(col("spark_type")))
    entries = (
        Catalog.read(spark, data_dir).entries().join(column_defs, "table_id", "left")
    )
    statement = build_create_table_ddl(
        col("schema_name"), col("table_name"), col("location"), col("columns")
    )
    is_supported = forall("columns", lambda column: column["type"].isNotNull())
    return entries.select(
        "table_id",
        "schema_name",
        "table_name",
        when(is_supported, statement).alias("statement"),
    )


def shared_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders shared by multiple tables, as a check before moving or clearing one."""
    tables = read_table(spark, data_dir, "catalog_tables")
    folders = tables.groupBy(
        strip_trailing_slashes(col("location")).alias("folder")
    ).agg(
        count("*").alias("table_count"),
        count_distinct("schema_id").alias("schema_count"),
        F.min("table_id").alias("first_table_id"),
    )
    return folders.filter(col("table_count") > 1)


def stale_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose registered folder differs from the one in their latest message.

    Registration never updates an existing entry, so these tables miss newly loaded data.
    """
    latest = latest_per_key(
        _read_requested_folders(spark, data_dir), TABLE_KEY_COLUMNS, AUDIT_COLUMNS
    )
    joined = lookup_join(
        Catalog.read(spark, data_dir).entries(), latest, TABLE_KEY_COLUMNS
    ).select(
        "table_id",
        latest["created_by"].alias("message_id"),
        strip_trailing_slashes(col("location")).alias("catalog_folder"),
        col("folder").alias("message_folder"),
    )
    return joined.filter(col("catalog_folder") != col("message_folder"))


def declared_column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between a table's latest CREATE statement and its stored schema.

    Recreating such a table from its message would omit a column or read it with the wrong type.
    Names and types are compared in lower case, and the type is null on the side missing the column.
    Brackets that quote an identifier are ignored.
    """
    query = col("creation_query")
    requests = _read_registration_requests(spark, data_dir).filter(
        has_column_list(query)
    )
    declared = latest_per_key(
        requests.select(*TABLE_KEY_COLUMNS, *AUDIT_COLUMNS, query),
        TABLE_KEY_COLUMNS,
        AUDIT_COLUMNS,
    ).select(
        *TABLE_KEY_COLUMNS,
        col("created_by").alias("message_id"),
        types_by_name(parse_unquoted_columns(query)).alias("declared"),
    )
    stored_type = coalesce(sql_type_name(col("spark_type")), lit("unsupported"))
    stored = collect_ordered_columns(
        read_table(spark, data_dir, "table_columns"), stored_type
    )

    tables = lookup_join(
        Catalog.read(spark, data_dir).entries(), declared, TABLE_KEY_COLUMNS
    )
    differences = type_differences(col("declared"), types_by_name(col("columns")))
    return tables.join(stored, "table_id").select(
        "table_id",
        "message_id",
        inline(differences).alias("column_name", "declared_type", "stored_type"),
    )


def table_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of tables and folders linked by aliases and location changes.

    A component contains everything that dropping or moving one of its members can affect. Each
    table is represented by its first folder in sort order, so only tables with multiple folders
    add edges to the graph.
    """
    entries = Catalog.read(spark, data_dir).entries()
    registered = entries.select(
        *TABLE_KEY_COLUMNS, strip_trailing_slashes(col("location")).alias("folder")
    )
    requested = _read_requested_folders(spark, data_dir).select(
        *TABLE_KEY_COLUMNS, "folder"
    )
    links = materialize(registered.unionByName(requested).distinct(), "links")
    table_nodes = links.groupBy(*TABLE_KEY_COLUMNS).agg(F.min("folder").alias("node"))

    edges = lookup_join(links, table_nodes, TABLE_KEY_COLUMNS).selectExpr(
        "folder AS a", "node AS b"
    )
    labels = connected_components(edges)
    folder_stats = labels.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )

    labelled_tables = lookup_join(table_nodes, labels, ["node"], "left")
    labelled_tables = labelled_tables.select(
        *TABLE_KEY_COLUMNS, coalesce("component", "node").alias("component")
    )
    groups = (
        labelled_tables.groupBy("component")
        .count()
        .join(folder_stats, "component", "left")
    )
    return lookup_join(labelled_tables, groups, ["component"]).select(
        col("schema_key").alias("schema_name"),
        col("table_key").alias("table_name"),
        coalesce("first", "component").alias("group_folder"),
        col("count").alias("table_count"),
        coalesce("size", lit(1)).alias("folder_count"),
    )
