"""Input tables, each stored as a ``NAME.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_READING_SCHEMA = (
    "station string, time string, tavg double, tmin double, tmax double, prcp double"
)

SCHEMAS = {
    "lake_readings": _READING_SCHEMA,
    "reading_updates": f"update_id bigint, arrived_at timestamp_ntz, {_READING_SCHEMA}",
    "landed_files": (
        "file_id bigint, landed_at timestamp_ntz, storage_account string,"
        " input_path_prefix string, file_name string"
    ),
    "landed_lines": "file_id bigint, line_no bigint, line string",
    "result_messages": "message_id bigint, received_at timestamp_ntz, doc string",
    "people_docs": "doc_id bigint, received_at timestamp_ntz, doc string",
    "catalog_schemas": "schema_id bigint, name string",
    "catalog_tables": "table_id bigint, name string, schema_id bigint, location string",
    "table_columns": "table_id bigint, ordinal bigint, column_name string, spark_type string",
    "catalog_calls": (
        "call_id bigint, called_at timestamp_ntz, proc_name string, schema_name string,"
        " table_name string, creation_query string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a job to read Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)
