"""Micro-batch merge functions for the streaming jobs. Results don't depend on batch order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nanvl, to_date, trunc

from lakeferry import readings
from lakeferry.catalog.messages import split_valid_and_quarantined
from lakeferry.catalog.model import SCHEMAS, TABLES, Catalog
from lakeferry.functions.dates import truncate_to_hour
from lakeferry.readings import COLUMNS, MEASURES
from lakeferry.sources.scratch import materialize
from lakeferry.sources.store import Append, Change, Partitioning, Replace, TableStore

ARCHIVE = "archive"
HOURS = "hours"
SENDERS = "senders"


def unseen_readings(updates: DataFrame) -> DataFrame:
    """Deduplicate a stream of readings. Unlike in a merge, nulls compare as equal."""
    # The state store compares keys as bytes, so normalize -0.0 and NaN first.
    normalized = {name: nanvl(col(name) + 0.0, lit(math.nan)) for name in MEASURES}
    return updates.select(*COLUMNS).withColumns(normalized).dropDuplicates()


def archive_readings(store: TableStore, unseen: DataFrame) -> dict[str, Change]:
    """Append a batch from ``unseen_readings`` without reading the existing archive."""
    return {ARCHIVE: Append(unseen)}


def count_deliveries(store: TableStore, updates: DataFrame) -> dict[str, Change]:
    """Add a batch to the counts per arrival hour.

    Distinct counts aren't additive, so the stations seen in each hour are stored as well.
    """
    key_cols = ["window_start", "station"]
    partitioning = Partitioning(
        "month", trunc(to_date("window_start"), "month"), rebalance=False
    )
    windowed_df = updates.withColumn(
        "window_start", truncate_to_hour(col("arrived_at"))
    )
    counts_df = windowed_df.groupBy(*key_cols).agg(
        count("*").alias("row_count"),
        count_if(col("time").isNull()).alias("null_time_rows"),
        count_if(readings.is_empty()).alias("empty_rows"),
    )
    counts_df = materialize(counts_df, "senders")
    affected_partitions = partitioning.touched_by(counts_df) if SENDERS in store else ()
    seen_df = store.read_or_empty(
        SENDERS, counts_df.select(*key_cols).schema, affected_partitions
    )
    counts_df = counts_df.join(seen_df.withColumn("known", lit(True)), key_cols, "left")

    is_new = col("known").isNull()
    count_cols = ["row_count", "station_count", "null_time_rows", "empty_rows"]
    increments_df = counts_df.withColumn("station_count", is_new.cast("bigint")).select(
        "window_start", *count_cols
    )
    by_hour = increments_df.unionByName(
        store.read_or_empty(HOURS, increments_df.schema)
    ).groupBy("window_start")
    return {
        HOURS: Replace(by_hour.agg(*(F.sum(name).alias(name) for name in count_cols))),
        SENDERS: Append(counts_df.filter(is_new).select(*key_cols), partitioning),
    }


def register_tables(store: TableStore, messages: DataFrame) -> dict[str, Change]:
    """Create missing schemas and tables. The earliest message takes precedence, even if late."""
    requests_df, quarantine_changes = split_valid_and_quarantined(store, messages)
    catalog = Catalog.stored(store)
    return {
        SCHEMAS: Append(catalog.new_schemas(requests_df)),
        TABLES: Replace(catalog.tables_in_any_order(requests_df)),
        **quarantine_changes,
    }
