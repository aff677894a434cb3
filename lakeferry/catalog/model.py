"""A catalog of schemas and external tables, stored as two tables and updated by set operations.

Names are compared in Unicode lowercase without trimming; ``schema_key`` and ``table_key`` hold
these normalized names. Changes are expressed as *requests*: rows from ``to_requests`` with a
``schema_name`` and, for a table, ``table_name``, ``location`` and ``creation_query``. Catalog
changes are metadata-only and never modify the tables' data directories.

A new entry's id is a 64-bit hash of its name. This avoids a counter shared across tasks and
gives a retried or duplicate request the same id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    sort_array,
    struct,
    xxhash64,
)

from lakeferry.operators.joins import lookup_join
from lakeferry.operators.keys import earliest_per_key
from lakeferry.sources.store import Append, Change, Link, Replace, TableStore
from lakeferry.sources.tables import SCHEMAS as INPUT_SCHEMAS
from lakeferry.sources.tables import table_path

SCHEMAS = "catalog_schemas"
TABLES = "catalog_tables"
TABLE_KEY_COLUMNS = ["schema_key", "table_key"]

# When and by which request an entry was created; null for entries in the initial catalog.
AUDIT_COLUMNS = ["created_at", "created_by"]

_AUDIT_COLUMNS_DDL = "created_at timestamp_ntz, created_by bigint"
_TABLE_DDL = {
    SCHEMAS: f"{INPUT_SCHEMAS[SCHEMAS]}, {_AUDIT_COLUMNS_DDL}",
    TABLES: f"{INPUT_SCHEMAS[TABLES]}, creation_query string, {_AUDIT_COLUMNS_DDL}",
}


def to_requests(df: DataFrame, timestamp_col: str, id_col: str) -> DataFrame:
    """Convert rows to requests, applied in order of ``timestamp_col``, then a unique ``id_col``."""
    return df.withColumns(
        {
            "schema_key": lower("schema_name"),
            "table_key": lower("table_name"),
            "created_at": col(timestamp_col),
            "created_by": col(id_col),
        }
    )


def open_catalog_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TableStore:
    """Open the store in ``output_dir``, initializing its catalog from ``data_dir`` if missing."""
    store = TableStore(spark, output_dir)
    store.create_if_absent(
        {
            name: Link(table_path(data_dir, name), ddl)
            for name, ddl in _TABLE_DDL.items()
        }
    )
    return store


@dataclass(frozen=True)
class Catalog:
    """A set of ``schemas`` and the ``tables`` that reference them by ``schema_id``."""

    schemas: DataFrame
    tables: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalog:
        """Read the catalog from the input tables in ``data_dir``."""
        return cls(
            *(
                spark.read.schema(ddl).parquet(table_path(data_dir, name))
                for name, ddl in _TABLE_DDL.items()
            )
        )

    @classmethod
    def stored(cls, store: TableStore) -> Catalog:
        """Read the catalog from ``store``, or return an empty one if none exists yet."""
        return cls(
            *(store.read_or_empty(name, ddl) for name, ddl in _TABLE_DDL.items())
        )

    def as_replacement(self) -> dict[str, Change]:
        """Return the changes that overwrite a store's catalog with this one."""
        return {SCHEMAS: Replace(self.schemas), TABLES: Replace(self.tables)}

    def as_addition(self) -> dict[str, Change]:
        """Return the changes that append these entries to a store's catalog."""
        return {SCHEMAS: Append(self.schemas), TABLES: Append(self.tables)}

    def named_schemas(self) -> DataFrame:
        """Return the ``schema_id``, ``schema_name`` and ``schema_key`` of every schema."""
        return self.schemas.select(
            "schema_id",
            col("name").alias("schema_name"),
            lower("name").alias("schema_key"),
        )

    def sized_schemas(self) -> DataFrame:
        """Return ``named_schemas`` with a ``table_count`` for each schema."""
        counts = self.tables.groupBy("schema_id").agg(count("*").alias("table_count"))
        return (
            self.named_schemas()
            .join(counts, "schema_id", "left")
            .fillna(0, ["table_count"])
        )

    def schema_keys(self) -> DataFrame:
        """Return each distinct ``schema_key`` with its lowest ``schema_id``."""
        return (
            self.named_schemas()
            .groupBy("schema_key")
            .agg(F.min("schema_id").alias("schema_id"))
        )

    def entries(self) -> DataFrame:
        """Return the tables that have a matching schema, with the names and keys of both."""
        tables = self.tables.withColumnRenamed("name", "table_name")
        joined = lookup_join(tables, self.named_schemas(), ["schema_id"])
        return joined.withColumn("table_key", lower("table_name"))

    def entries_in(self, schema_name: str) -> DataFrame:
        """Return the entries whose schema matches ``schema_name``, case-insensitively."""
        return self.entries().filter(col("schema_key") == lower(lit(schema_name)))

    def standing(self) -> DataFrame:
        """Deduplicate entries by schema and table key, keeping the lowest ``table_id``."""
        return earliest_per_key(
            self.entries().select(
                *TABLE_KEY_COLUMNS, "table_id", "location", "created_by"
            ),
            TABLE_KEY_COLUMNS,
            ["table_id"],
        )

    def new_schemas(self, requests: DataFrame) -> DataFrame:
        """Return the schemas that ``requests`` add, keeping the earliest request's casing."""
        requested = requests.select(
            "schema_key", col("schema_name").alias("name"), *AUDIT_COLUMNS
        )
        earliest = earliest_per_key(requested, ["schema_key"], AUDIT_COLUMNS)
        missing = earliest.join(self.schema_keys(), "schema_key", "left_anti")
        return missing.withColumn("schema_id", _new_schema_id()).select(
            *self.schemas.columns
        )

    def new_tables(self, requests: DataFrame) -> DataFrame:
        """Return the tables that ``requests`` add, ignoring requests whose schema is missing."""
        return self._absent_tables(requests, "inner")

    def additions(self, requests: DataFrame) -> Catalog:
        """Return the entries to register: new schemas, and new tables in existing or new ones."""
        return Catalog(
            self.new_schemas(requests), self._absent_tables(requests, "left")
        )

    def _absent_tables(self, requests: DataFrame, schema_join_type: str) -> DataFrame:
        requested = requests.select(
            *TABLE_KEY_COLUMNS,
            col("table_name").alias("name"),
            "location",
            "creation_query",
            *AUDIT_COLUMNS,
        )
        existing_keys = self.entries().select(*TABLE_KEY_COLUMNS).distinct()
        missing = earliest_per_key(requested, TABLE_KEY_COLUMNS, AUDIT_COLUMNS).join(
            existing_keys, TABLE_KEY_COLUMNS, "left_anti"
        )
        joined = lookup_join(
            missing, self.schema_keys(), ["schema_key"], schema_join_type
        )
        schema_id = coalesce("schema_id", _new_schema_id())
        id_columns = {"schema_id": schema_id, "table_id": xxhash64(*TABLE_KEY_COLUMNS)}
        return joined.withColumns(id_columns).select(*self.tables.columns)

    def without(self, requests: DataFrame) -> Catalog:
        """Return the catalog with the requested schemas and all their tables dropped."""
        dropped_ids = self.requested_schemas(requests).select("schema_id")
        tables = lookup_join(self.tables, dropped_ids, ["schema_id"], "left_anti")
        return Catalog(
            self.schemas.join(dropped_ids, "schema_id", "left_anti"),
            tables.select(*self.tables.columns),
        )

    def requested_schemas(self, requests: DataFrame) -> DataFrame:
        """Filter ``named_schemas`` to the schemas referenced by ``requests``."""
        requested_keys = requests.select("schema_key").distinct()
        return lookup_join(
            self.named_schemas(), requested_keys, ["schema_key"], "left_semi"
        )

    def tables_in_any_order(self, requests: DataFrame) -> DataFrame:
        """Return all tables after registering ``requests``, which may arrive out of order.

        A late-arriving request replaces a table created by a more recent request.
        """
        is_from_request = col("created_by").isNotNull()
        initial = Catalog(self.schemas, self.tables.filter(~is_from_request))
        candidates = self.tables.filter(is_from_request).unionByName(
            initial.additions(requests).tables
        )
        candidates = candidates.withColumn("table_key", lower("name"))
        earliest = earliest_per_key(
            candidates, ["schema_id", "table_key"], AUDIT_COLUMNS
        )
        return initial.tables.unionByName(earliest.drop("table_key"))


def _new_schema_id() -> Column:
    return xxhash64("schema_key")


def collect_ordered_columns(table_columns: DataFrame, type_name: Column) -> DataFrame:
    """Collect ``columns`` per ``table_id`` as an array of (name, type), sorted by ordinal."""
    column = struct(col("column_name").alias("name"), type_name.alias("type"))
    sorted_columns = sort_array(collect_list(struct("ordinal", column.alias("column"))))
    return table_columns.groupBy("table_id").agg(
        sorted_columns["column"].alias("columns")
    )
