"""Streaming jobs.

Each job replays an input table as several micro-batches, stopping after every batch and
resuming from the checkpoint. It returns the final stored table, which is independent of batch
boundaries and row order. A rerun on the same ``output_dir`` streams only the rows added to the
input table since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry import people, readings
from lakeferry.catalog.messages import get_registered_tables
from lakeferry.catalog.model import Catalog, open_catalog_store
from lakeferry.lake.layouts import WEATHER_LAYOUT
from lakeferry.lake.loader import Lake
from lakeferry.lake.runs import TABLE
from lakeferry.operators.frames import union_all
from lakeferry.operators.joins import lookup_join
from lakeferry.sources.store import Change, TableStore
from lakeferry.sources.tables import read_table
from lakeferry.streaming import merges
from lakeferry.streaming.runner import replay


def stream_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of updates into the readings table, recording each row's ``update_id``.

    Each batch is merged into only the affected months and station buckets. A late-arriving
    older update never overwrites a newer one, and a replayed batch inserts no duplicates.
    """
    store = readings.incremental_readings_store(spark, data_dir, output_dir)
    updates_df = readings.read_updates(spark, data_dir)
    store = replay(updates_df, "update_id", store, readings.merge_in_any_order)
    return store.read(readings.READINGS).drop("arrived_at")


def stream_drop_resent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered readings and archive each distinct reading once."""
    updates_df = readings.read_updates(spark, data_dir)
    store = TableStore(spark, output_dir)
    store = replay(
        updates_df, "update_id", store, merges.archive_readings, merges.unseen_readings
    )
    return store.read(merges.ARCHIVE)


def stream_load_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows, distinct stations, null keys and empty rows per arrival hour."""
    updates_df = readings.read_updates(spark, data_dir)
    store = replay(
        updates_df, "update_id", TableStore(spark, output_dir), merges.count_deliveries
    )
    return store.read(merges.HOURS)


def stream_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each landed weather file into its table on arrival; the latest file takes precedence.

    A batch contains whole files, one row per line, and rewrites only their target tables.
    """
    files_df = read_table(spark, data_dir, "landed_files")
    lines_df = read_table(spark, data_dir, "landed_lines")

    def merge_batch(store: TableStore, batch_df: DataFrame) -> dict[str, Change]:
        metadata_df = batch_df.select(*files_df.columns).distinct()
        return Lake(store, WEATHER_LAYOUT).newest_wins(
            metadata_df, batch_df.select(*lines_df.columns)
        )

    source_df = union_all([files_df, lookup_join(lines_df, files_df, ["file_id"])])
    store = replay(
        source_df, "file_id", TableStore(spark, output_dir), merge_batch, together=True
    )
    result_df = Lake(store, WEATHER_LAYOUT).rows()
    return result_df.select(*TABLE, *readings.CSV_COLUMNS, "file_id", "line_no")


def stream_register_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register external tables from possibly late or duplicate messages and return the catalog.

    Each table is defined by its earliest valid message. Invalid messages are quarantined.
    """
    messages_df = read_table(spark, data_dir, "result_messages")
    store = open_catalog_store(spark, data_dir, output_dir)
    store = replay(messages_df, "message_id", store, merges.register_tables)
    return get_registered_tables(Catalog.stored(store))


def stream_people_skills(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten a stream of JSON documents into person and skill rows.

    Documents are deduplicated within and across batches, and invalid ones are quarantined.
    """
    documents_df = read_table(spark, data_dir, "people_docs")
    store = replay(
        documents_df, "doc_id", TableStore(spark, output_dir), people.append_skills
    )
    return store.read(people.SKILLS)
