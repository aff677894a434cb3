"""Register and query external (unmanaged) tables in the Spark catalog."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.functions.names import quote_identifier, string_literal
from lakeferry.sources import files
from lakeferry.sources.scratch import scratch_path

logger = logging.getLogger(__name__)


def is_valid_catalog_name(name: str) -> bool:
    """Return whether ``name`` is a valid database or table name in the Spark catalog."""
    return re.fullmatch(r"\w+", name, re.ASCII) is not None


@dataclass(frozen=True)
class Database:
    """A database in the session catalog. Spark resolves its identifiers case-insensitively."""

    spark: SparkSession
    name: str

    @classmethod
    def create_if_absent(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> Database:
        """Get the database ``name``, creating it at ``location`` or in the warehouse if needed."""
        location_clause = f"LOCATION {string_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} {location_clause}"
        )
        return cls(spark, name)

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str) -> Database:
        """Get or create a database named by a hash of ``folder``, to isolate jobs by folder."""
        digest = hashlib.sha256(files.qualify_path(spark, folder).encode()).hexdigest()[
            :12
        ]
        return cls.create_if_absent(
            spark, f"lake_{digest}", scratch_path(spark, "database")
        )

    def declare_table(
        self, table: str, schema_ddl: str, folder: str, owner: str = "lakeferry"
    ) -> None:
        """Create or update ``table`` as an external table over the Parquet files in ``folder``.

        Only the original ``owner``, recorded in the table comment, can update the table. Spark
        can't alter a column's type, so the table is dropped and recreated if its schema changed.
        """
        name = quote_identifier(self.name, table)
        location = string_literal(files.qualify_path(self.spark, folder))
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING PARQUET LOCATION {location}"
                f" COMMENT {string_literal(owner)}"
            )
        elif self.spark.catalog.getTable(name).description != owner:
            logger.warning(
                "%s is taken by another table, so %s stays unregistered", name, folder
            )
        elif self._has_columns(table, schema_ddl):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            self.drop_table(table)
            self.declare_table(table, schema_ddl, folder, owner)

    def declare_partitions(
        self,
        table: str,
        schema_ddl: str,
        root: str,
        partition_col: str,
        folders: Mapping[str, str],
    ) -> None:
        """Create ``table`` if needed and add missing partitions from a value-to-folder mapping."""
        name = quote_identifier(self.name, table)
        quoted_col = quote_identifier(partition_col)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}, {quoted_col} string) USING PARQUET"
            f" PARTITIONED BY ({quoted_col}) LOCATION {string_literal(root)}"
        )
        partition_specs = " ".join(
            f"PARTITION ({quoted_col} = {string_literal(value)}) LOCATION {string_literal(folder)}"
            for value, folder in folders.items()
        )
        if partition_specs:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")

    def declare_view(self, view: str, query: str) -> None:
        """Create or replace ``view`` as ``query``, with schema evolution enabled."""
        name = quote_identifier(self.name, view)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} WITH SCHEMA EVOLUTION AS {query}"
        )

    def __contains__(self, table: str) -> bool:
        return self.spark.catalog.tableExists(quote_identifier(self.name, table))

    def drop_table(self, table: str) -> None:
        """Drop an external table, keeping its files. Raise ``ValueError`` for other table types."""
        name = quote_identifier(self.name, table)
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        self.spark.sql(f"DROP TABLE {name}")

    def table(self, table: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(quote_identifier(self.name, table))

    def tables(self) -> DataFrame:
        """Return the ``table_name`` of each table and non-temporary view."""
        tables_df = self.spark.sql(f"SHOW TABLES IN {quote_identifier(self.name)}")
        return tables_df.filter("NOT isTemporary").selectExpr("tableName AS table_name")

    def _has_columns(self, table: str, schema_ddl: str) -> bool:
        actual = self.spark.sql(
            f"DESCRIBE TABLE {quote_identifier(self.name, table)}"
        ).collect()
        expected = [
            (f.name, f.dataType.simpleString()) for f in StructType.fromDDL(schema_ddl)
        ]
        return [row[:2] for row in actual] == expected
