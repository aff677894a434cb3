"""Resolve runs: landed files with the target table and paths derived from their parameters."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from lakeferry.functions import paths
from lakeferry.functions.text import default_if_empty

# The case-sensitive key that identifies a lake table, and the sort key for loading files.
TABLE = ["container", "dataset", "table_name"]
LANDING_ORDER_COLUMNS = ["landed_at", "file_id"]


def resolve_runs(files: DataFrame) -> DataFrame:
    """Apply defaults to each file's parameters, and derive its names and paths.

    A run is not ``valid`` if its container, dataset or table name is empty.
    """
    prefix = default_if_empty(col("input_path_prefix"), paths.DEFAULT_INPUT_PATH_PREFIX)
    file_name = default_if_empty(col("file_name"), paths.DEFAULT_FILE_NAME)
    runs = files.select(
        *LANDING_ORDER_COLUMNS,
        default_if_empty(col("storage_account"), paths.DEFAULT_STORAGE_ACCOUNT).alias(
            "account"
        ),
        paths.container_of(prefix).alias("container"),
        paths.dataset_of(prefix).alias("dataset"),
        paths.table_name_of(file_name).alias("table_name"),
        file_name.alias("file_name"),
    )
    container, dataset, table_name = map(col, TABLE)
    return runs.withColumns(
        {
            "staging_path": paths.storage_path(
                container, paths.STAGING_AREA, dataset, col("file_name")
            ),
            "location": paths.storage_path(
                container, paths.LAKE_AREA, dataset, table_name
            ),
            "valid": (container != "") & (dataset != "") & (table_name != ""),
        }
    )


def get_valid_runs(files: DataFrame) -> DataFrame:
    """Return the runs that resolve to a target table."""
    return resolve_runs(files).filter("valid")


@dataclass(frozen=True)
class RunParameters:
    """Input parameters for one run. Missing or empty values fall back to their defaults."""

    input_path_prefix: str | None = None
    file_name: str | None = None
    storage_account: str | None = None

    def as_columns(self) -> dict[str, Column]:
        """Return the parameters as literal columns matching a landed file's metadata."""
        return {name: lit(value).cast("string") for name, value in asdict(self).items()}

    def resolve(self, spark: SparkSession) -> Row:
        """Return the names and paths that ``resolve_runs`` derives from these parameters."""
        null_landing_columns = dict.fromkeys(LANDING_ORDER_COLUMNS, lit(None))
        return resolve_runs(
            spark.range(1).withColumns(self.as_columns() | null_landing_columns)
        ).first()

    def select(self, files: DataFrame) -> DataFrame:
        """Filter ``files`` to those matching this run's storage account and staging path."""
        run = self.resolve(files.sparkSession)
        matching_runs = resolve_runs(files).filter(
            (col("account") == run["account"])
            & (col("staging_path") == run["staging_path"])
        )
        return files.join(matching_runs, "file_id", "left_semi")
