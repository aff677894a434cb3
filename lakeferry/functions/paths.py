"""Naming conventions for deriving table names and storage paths from run parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    rtrim,
    substring_index,
    translate,
)

# Defaults for null or empty run parameters.
DEFAULT_INPUT_PATH_PREFIX = "weather-external/staging/weather"
DEFAULT_FILE_NAME = "Bangalore.csv"
DEFAULT_STORAGE_ACCOUNT = "your-storage-account-name"

# Paths within a container for landed files, lake tables and saved results.
STAGING_AREA = "staging"
LAKE_AREA = "output/delta"
RESULT_AREA = "output/schema"
RESULT_FILE_NAME = "result.json"


def container_of(prefix: Column) -> Column:
    """Return the first segment of an input path prefix."""
    return substring_index(prefix, "/", 1)


def dataset_of(prefix: Column) -> Column:
    """Return the last segment of an input path prefix."""
    return substring_index(prefix, "/", -1)


def table_name_of(file_name: Column) -> Column:
    """Strip the extension and replace other dots with underscores. Return "" if there is no dot."""
    return translate(regexp_extract(file_name, r"(?s)\A(.*)\.", 1), ".", "_")


def storage_path(container: Column, area: str, dataset: Column, name: Column) -> Column:
    """Build the path ``/container/area/dataset/name``."""
    slash = lit("/")
    return concat(slash, container, lit(f"/{area}/"), dataset, slash, name)


def strip_trailing_slashes(location: Column) -> Column:
    """Strip trailing slashes so that equivalent folder paths compare equal."""
    return rtrim(location, lit("/"))
