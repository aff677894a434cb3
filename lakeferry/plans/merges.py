"""Jobs that upsert incoming updates into the lake readings.

The merge key is (station, time), compared as exact strings. An update overwrites all measures,
even with nulls, in every matching target row, or is inserted if there is no match. An update with
a null time is always inserted. A *batch* (or delivery) is the set of updates for one station that
arrived together. Updates are ordered by arrival time, then by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, lower

from lakeferry.lake.monthly import MonthlyLoader
from lakeferry.operators import merge, merge_preview
from lakeferry.operators.frames import union_all
from lakeferry.operators.history import version_history
from lakeferry.operators.ordered_merge import OrderedMerge
from lakeferry.readings import (
    ARRIVAL,
    COLUMNS,
    KEY,
    MEASURES,
    READINGS,
    by_month,
    incremental_readings_store,
    merge_into_months,
    observed_at,
    read_lake,
    read_updates,
    readings_store,
)
from lakeferry.sources.scratch import materialize, scratch_scope
from lakeferry.sources.store import Append, Replace, TableStore


def upsert_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """Upsert the latest pending update per key in a single merge and return the updated table.

    The previous table version stays readable while the new one is written.
    """
    store = readings_store(spark, data_dir, output_dir)
    target = store.read(READINGS)
    updates = read_updates(spark, data_dir)
    with scratch_scope(spark):
        store.commit(
            {READINGS: Replace(merge.merge_latest(target, updates, keys, ARRIVAL))}
        )
    return store.read(READINGS)


def _build_ordered_merge(target: DataFrame, updates: DataFrame) -> OrderedMerge:
    return OrderedMerge(
        target, updates, table=["station"], key="time", order=["arrived_at"]
    )


def upsert_batches_in_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the batches as if applied sequentially and return the updated table.

    A batch with multiple rows for an existing key is ambiguous, so the entire batch is rejected
    and written to ``refused_updates``.
    """
    store = readings_store(spark, data_dir, output_dir)
    with scratch_scope(spark):
        batch_merge = _build_ordered_merge(
            store.read(READINGS), read_updates(spark, data_dir)
        )
        merged = Replace(batch_merge.merged())
        rejected = Append(batch_merge.refused_rows())
        store.commit({READINGS: merged, "refused_updates": rejected})
    return store.read(READINGS)


def upsert_batch_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit log of each batch's outcome and affected row counts in a sequential merge.

    A batch creates its station's table, merges into it, or is rejected as ambiguous, so the
    ``ledger`` table accounts for every change in a station's row count.
    """
    store = TableStore(spark, output_dir)
    with scratch_scope(spark):
        batch_merge = _build_ordered_merge(
            read_lake(spark, data_dir), read_updates(spark, data_dir)
        )
        store.commit({"ledger": Replace(batch_merge.ledger())})
    return store.read("ledger")


def upsert_ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List existing keys that are duplicated within a batch, as a pre-merge check.

    Each would cause its batch to be rejected. Unless the rows are ``conflicting``, the producer
    only needs to deduplicate them.
    """
    target = read_lake(spark, data_dir)
    updates = read_updates(spark, data_dir)
    return merge.ambiguous_keys(target, updates, KEY, batch=["arrived_at"]).select(
        "station", "arrived_at", "time", "update_rows", "stored_rows", "conflicting"
    )


def upsert_near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List update keys that match an existing key only after normalization, as a pre-merge check.

    The merge compares exact strings, so a difference in station case, time padding or date format
    prevents a match and inserts a duplicate reading.
    """
    target = read_lake(spark, data_dir)
    updates = read_updates(spark, data_dir)
    normalized_key = [lower("station"), observed_at()]
    return merge_preview.find_near_miss_keys(
        target, updates, KEY, normalized_key
    ).select(
        *KEY,
        "update_rows",
        col("stored.station").alias("stored_station"),
        col("stored.time").alias("stored_time"),
    )


def upsert_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the merge would fill, set to null or change, per station and measure.

    A match overwrites every column, so a producer that stops populating one erases its values.
    """
    target = read_lake(spark, data_dir)
    updates = read_updates(spark, data_dir)
    changes = merge_preview.value_changes(
        target, updates, KEY, ARRIVAL, group=["station"]
    )
    return changes.withColumnRenamed("column_name", "measure")


def upsert_rerun_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per station across two identical merges; the rerun reinserts null keys."""
    target = read_lake(spark, data_dir)
    updates = read_updates(spark, data_dir)
    merged_once = materialize(
        merge.merge_latest(target, updates, KEY, ARRIVAL), "merged-once"
    )
    merged_twice = merge.merge_latest(merged_once, updates, KEY, ARRIVAL)

    snapshots = [target, merged_once, merged_twice]
    merge_count = col("merges")
    combined = union_all(
        df.withColumn("merges", lit(i)) for i, df in enumerate(snapshots)
    )
    return combined.groupBy("station").agg(
        count_if(merge_count == 0).alias("rows_before"),
        count_if(merge_count == 1).alias("rows_after_first"),
        count_if(merge_count == 2).alias("rows_after_second"),
        count_if((merge_count == 2) & col("time").isNull()).alias("null_time_rows"),
    )


def insert_if_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the earliest update for each new key, leaving existing rows unchanged.

    Inserted rows include their ``update_id``.
    """
    store = readings_store(
        spark, data_dir, output_dir, further_columns=["update_id bigint"]
    )
    inserts = merge.get_rows_to_insert(
        store.read(READINGS), read_updates(spark, data_dir), KEY, ARRIVAL
    )
    store.commit({READINGS: Append(inserts.select(*COLUMNS, "update_id"))})
    return store.read(READINGS)


def upsert_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merge's change data feed: inserts, plus before and after images of updated rows.

    No-op updates are omitted. A consumer keeps its replica in sync by deleting the ``before``
    rows and inserting the others.
    """
    store = TableStore(spark, output_dir)
    target = read_lake(spark, data_dir)
    updates = read_updates(spark, data_dir)
    with scratch_scope(spark):
        feed = merge_preview.change_feed(target, updates, KEY, ARRIVAL)
        store.commit({"changes": Replace(feed.drop("arrived_at"))})
    return store.read("changes")


def upsert_partition_rewrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge into readings partitioned by month, reading and rewriting only affected partitions.

    Returns each partition's row count before and after the merge, counted from its stored files.
    """
    store = TableStore(spark, output_dir)
    store.create_if_absent({READINGS: Replace(read_lake(spark, data_dir), by_month())})

    def count_by_month(alias: str) -> DataFrame:
        return (
            store.read_with_partition(READINGS)
            .groupBy("month")
            .agg(count("*").alias(alias))
        )

    counts_before = count_by_month("rows_before")
    old_folders = store.partitions(READINGS)
    with scratch_scope(spark):
        store.commit(merge_into_months(store, read_updates(spark, data_dir)))
    counts_after = count_by_month("rows_after")
    new_folders = store.partitions(READINGS)

    rewritten = [
        month for month in new_folders if new_folders[month] != old_folders.get(month)
    ]
    counts = counts_before.join(counts_after, "month", "right").fillna(0)
    return counts.withColumn("rewritten", col("month").isin(rewritten))


def ingest_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load updates month by month with a simulated crash, and return row counts per station.

    This exercises crash recovery. The first run stops with a load written but not committed, the
    second completes all loads, and the third is a no-op. The runs share only persisted state, and
    the result matches an uninterrupted run. This also holds if the job is rerun on the same
    ``output_dir`` after more updates are logged, however late they arrive.
    """
    path = incremental_readings_store(spark, data_dir, output_dir).path

    def create_loader() -> MonthlyLoader:
        return MonthlyLoader(TableStore(spark, path), read_updates(spark, data_dir))

    create_loader().write_next_load()
    create_loader().run()
    loader = create_loader()
    loader.run()

    by_station = loader.table().groupBy("station")
    row_counts = by_station.agg(
        count("*").alias("row_count"),
        count_if(col("time").isNull()).alias("null_time_rows"),
        count("tavg").alias("tavg_count"),
    )
    load_counts = (
        loader.loads().groupBy("station").agg(count_distinct("month").alias("loads"))
    )
    return row_counts.join(load_counts, "station", "left").fillna(0)


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the updates, with a validity interval for each version.

    This preserves the earlier values that a merge overwrites. Resending unchanged measures does
    not create a new version, but reverting to earlier values does.
    """
    return version_history(read_updates(spark, data_dir), KEY, MEASURES, *ARRIVAL)
