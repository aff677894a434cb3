"""Incremental loading of readings, batched by calendar month of arrival."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    bit_xor,
    col,
    count,
    lit,
    to_date,
    trunc,
    xxhash64,
)

from lakeferry.functions.names import columns, quote_identifier
from lakeferry.readings import COLUMNS, READINGS, merge_in_any_order
from lakeferry.sources.external import Database
from lakeferry.sources.scratch import materialize, scratch_scope
from lakeferry.sources.store import Append, Partitioning, TableStore

LOADS, LOADED_UPDATES = "loads", "loaded_updates"


class MonthlyLoader:
    """Merge ``updates`` into an ``incremental_readings_store``, applying each exactly once.

    Each load is staged, committed and then registered in Spark's catalog. If it is interrupted
    between steps, a new loader on the same store resumes from that point.

    If a month receives more updates after it was loaded, only the new ones are loaded. These
    late-arriving updates never overwrite values from a newer update.
    """

    def __init__(self, store: TableStore, updates: DataFrame):
        self._store, self._updates = store, updates
        self._database = Database.for_folder(store.spark, store.path)
        updates_by_month = updates.groupBy(trunc(to_date("arrived_at"), "month"))
        digests = updates_by_month.agg(bit_xor(xxhash64("update_id")))
        self._digests: dict[datetime.date, int] = dict(sorted(digests.collect()))

    def run(self) -> None:
        """Resume any interrupted load, then run the remaining loads, oldest first."""
        self._register()
        while draft := self.write_next_load():
            self._store.publish(draft)
            self._register()

    def write_next_load(self) -> str | None:
        """Return the oldest pending load's draft, staging it unless a complete one exists."""
        if drafts := self._store.drafts():
            return drafts[0]
        for month, digest in self._digests.items():
            checkpoint_key = f"updates of {month:%Y-%m}"
            if self._store.marks.get(checkpoint_key) != digest:
                with scratch_scope(self._store.spark):
                    return self._store.stage(
                        self._load(month), {checkpoint_key: digest}
                    )
        return None

    def table(self) -> DataFrame:
        """Return the readings table from Spark's catalog."""
        return self._database.table(READINGS)

    def loads(self) -> DataFrame:
        """Return one row per committed load and station with updates in that load."""
        return self._store.read_or_empty(
            LOADS, "station string, update_rows bigint, month date"
        )

    def _load(self, month_start: datetime.date) -> dict:
        month = lit(month_start)
        arrived_at = col("arrived_at")
        start, end = (
            day.cast("timestamp_ntz") for day in (month, add_months(month, 1))
        )
        month_updates = self._updates.filter((arrived_at >= start) & (arrived_at < end))
        loaded_ids = self._store.read_or_empty(
            LOADED_UPDATES, "update_id bigint", {str(month_start)}
        )
        new_updates = materialize(
            month_updates.join(loaded_ids, "update_id", "left_anti"), "new-updates"
        )
        station_counts = new_updates.groupBy("station").agg(
            count("*").alias("update_rows")
        )
        partitioning = Partitioning("month", month, rebalance=False)
        return {
            **merge_in_any_order(self._store, new_updates),
            LOADS: Append(station_counts.withColumn("month", month)),
            LOADED_UPDATES: Append(new_updates.select("update_id"), partitioning),
        }

    def _register(self) -> None:
        """Register this version's folders as a table, then atomically point the view at it."""
        store, database = self._store, self._database
        table, previous_table = (
            f"{READINGS}_{store.version - offset}" for offset in (0, 1)
        )
        folders = {
            partition: folder
            for partition, (folder,) in store.partitions(READINGS).items()
        }
        schema = store.schema(READINGS).toDDL()
        partition_column = store.partition_column(READINGS)
        if partition_column:
            database.declare_partitions(
                table, schema, store.path, partition_column, folders
            )
        else:
            database.declare_table(table, schema, *folders.values())
        query = f"SELECT {', '.join(columns(COLUMNS))} FROM {quote_identifier(database.name, table)}"
        database.declare_view(READINGS, query)
        if previous_table in database:
            database.drop_table(previous_table)
