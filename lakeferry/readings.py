"""Key and measure columns for weather readings, with shared validation and merge logic."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    trim,
    when,
    xxhash64,
)

from lakeferry.functions.dates import parse_date_prefix, month_label, parse_timestamp
from lakeferry.operators.frames import with_columns_once
from lakeferry.operators.merge import merge_latest
from lakeferry.operators.series import aggregate_by_day
from lakeferry.operators.sizing import task_count
from lakeferry.sources.store import (
    Change,
    Link,
    Partitioning,
    Replace,
    ReplacePartitions,
    TableStore,
)
from lakeferry.sources.tables import SCHEMAS, read_table, table_path

READINGS = "readings"

_BUCKETS, _MOST_BUCKETS = "station buckets", 1024
_ORIGIN_COLUMNS = ("arrived_at timestamp_ntz", "update_id bigint")

KEY = ("station", "time")
MEASURES = ("tavg", "tmin", "tmax", "prcp")
COLUMNS = (*KEY, *MEASURES)

# Columns that order updates by arrival.
ARRIVAL = ("arrived_at", "update_id")

# Schema of a weather CSV file. The time key stays a string in its source format.
CSV_COLUMNS = {"time": "string", **dict.fromkeys(MEASURES, "double")}

# Declared length of the time key in hand-written external table DDL.
DECLARED_TIME_LENGTH = 20

# Physically plausible ranges: temperatures in degrees Celsius, daily precipitation in mm.
_PLAUSIBLE_RANGES = {
    "tavg": (-90, 60),
    "tmin": (-90, 60),
    "tmax": (-90, 60),
    "prcp": (0, 2000),
}


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing readings from the lake."""
    return read_table(spark, data_dir, "lake_readings")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming updates that have yet to be merged."""
    return read_table(spark, data_dir, "reading_updates")


def readings_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    further_columns: Sequence[str] = (),
) -> TableStore:
    """Open the store in ``output_dir``, seeding its readings from ``data_dir`` if absent.

    ``further_columns`` holds DDL for additional columns, which are null in the seed rows.
    """
    store = TableStore(spark, output_dir)
    schema = ", ".join([SCHEMAS["lake_readings"], *further_columns])
    store.create_if_absent(
        {READINGS: Link(table_path(data_dir, "lake_readings"), schema)}
    )
    return store


def incremental_readings_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    buckets: int | None = None,
) -> TableStore:
    """Open a ``readings_store`` for frequent small merges, tracking each row's source update.

    The first merge partitions the table by month and station hash bucket. By default, ``buckets``
    grows with the square root of the row count, balancing partition count and write amplification.
    """
    store = readings_store(spark, data_dir, output_dir, _ORIGIN_COLUMNS)
    if _BUCKETS not in store.marks:
        default_buckets = min(
            math.isqrt(store.read(READINGS).count() // 25_000) + 1, _MOST_BUCKETS
        )
        store.commit({}, {_BUCKETS: buckets or default_buckets})
    return store


def by_month() -> Partitioning:
    """Return a partitioning by the month of the ``time`` key."""
    return Partitioning("month", month_label(col("time")))


def _by_month_and_station(buckets: int) -> Partitioning:
    bucket = pmod(xxhash64("station"), lit(buckets))
    return Partitioning("part", concat_ws("_", by_month().value, bucket), writers=1)


def merge_into_months(store: TableStore, updates: DataFrame) -> dict[str, Change]:
    """Build the change that upserts ``updates`` into readings partitioned ``by_month``."""
    return _merge_affected_partitions(store, updates, by_month(), keep_newer=False)


def merge_in_any_order(store: TableStore, updates: DataFrame) -> dict[str, Change]:
    """Build an upsert for an ``incremental_readings_store``, ignoring stale late arrivals."""
    partitioning = _by_month_and_station(store.marks[_BUCKETS])
    if store.partition_column(READINGS):
        return _merge_affected_partitions(store, updates, partitioning, keep_newer=True)
    merged_df = merge_latest(
        store.read(READINGS), updates, KEY, ARRIVAL, keep_newer=True
    )
    return {READINGS: Replace(merged_df, partitioning)}


def _merge_affected_partitions(
    store: TableStore, updates: DataFrame, partitioning: Partitioning, keep_newer: bool
) -> dict[str, Change]:
    """Build an upsert that reads and rewrites only the partitions affected by ``updates``."""
    existing_df = store.read(READINGS, partitioning.touched_by(updates))
    merged_df = merge_latest(existing_df, updates, KEY, ARRIVAL, keep_newer)
    return {READINGS: ReplacePartitions(merged_df, partitioning)}


def observed_at() -> Column:
    """Parse ``time`` as a timestamp in any supported format, or return null if it is invalid."""
    return parse_timestamp(trim("time"))


def plausible(measure: str) -> Column:
    """Return ``measure`` with sentinel and other out-of-range values replaced by null."""
    return when(col(measure).between(*_PLAUSIBLE_RANGES[measure]), col(measure))


def is_empty() -> Column:
    """Return a predicate that is true when all of a row's measures are null."""
    return coalesce(*MEASURES).isNull()


def with_day(readings: DataFrame) -> DataFrame:
    """Add a ``day`` column parsed from the date prefix of ``time``; null if it is invalid."""
    return with_columns_once(readings, day=parse_date_prefix(col("time")))


def dated(readings: DataFrame) -> DataFrame:
    """Add the ``day`` column and drop rows where it is null."""
    return with_day(readings).filter(col("day").isNotNull())


def filter_valid_readings(readings: DataFrame, measure: str) -> DataFrame:
    """Return the rows with a valid ``day`` and an in-range value for ``measure``."""
    return dated(readings.filter(col(measure).between(*_PLAUSIBLE_RANGES[measure])))


def aggregate_daily_measure(
    readings: DataFrame, measure: str, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``agg_func`` to the valid values of ``measure``, grouped by station and day."""
    return aggregate_by_day(
        filter_valid_readings(readings, measure),
        ["station"],
        measure,
        agg_func,
        task_count(readings),
    )
