"""Write a stream to a table store, or replay a table as a stream."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lakeferry.operators.joins import lookup_join
from lakeferry.session import default_settings
from lakeferry.sources import files
from lakeferry.sources.scratch import scratch_scope
from lakeferry.sources.store import Change, TableStore

# Takes a store and a micro-batch, and returns the changes that merge the batch into the store.
BatchMerge = Callable[[TableStore, DataFrame], Mapping[str, Change]]

LAST_BATCH = "last batch"

# Streaming state is unbounded without a watermark, so keep it on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader with effectively no file age limit.

    By default, Spark ignores files more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def start_merging(
    stream_df: DataFrame,
    store_path: str,
    merge_batch: BatchMerge,
    trigger_interval: str | None = None,
    after_commit: Callable[[TableStore], None] = lambda store: None,
) -> StreamingQuery:
    """Start merging ``stream_df`` into a store, resuming from the store's checkpoint.

    The query stops after processing all available data unless a ``trigger_interval``, such as
    ``"1 minute"``, is given. A store supports one stream and holds that stream's checkpoint.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, store_path)
        if batch_id > store.marks.get(LAST_BATCH, -1):
            with scratch_scope(store.spark):
                store.commit(merge_batch(store, batch_df), {LAST_BATCH: batch_id})
        else:
            # Spark replays a batch if it stopped between the store commit and the checkpoint.
            # The rows are already stored, but must be consumed for Spark to save streaming state.
            batch_df.write.format("noop").mode("append").save()
        after_commit(store)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    with default_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        return writer.option("checkpointLocation", f"{store_path}/_progress").start()


def replay(
    source_df: DataFrame,
    id_col: str,
    store: TableStore,
    merge_batch: BatchMerge,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    together: bool = False,
    num_parts: int = 3,
) -> TableStore:
    """Stream the unprocessed rows of ``source_df`` into ``store`` and return the updated store.

    New rows are identified by ``id_col`` and split into ``num_parts`` parts regardless of event
    time. If ``together`` is set, rows with the same ID go to the same part. Parts are moved into
    the stream's input directory one at a time. The query stops after each and resumes from its
    checkpoint, so a replay can be interrupted at any point and rerun when the source has new rows.

    ``transform`` is applied to the stream before its batches are merged, and may be stateful.
    """
    spark = source_df.sparkSession
    feed_dir = f"{store.path}/feed"
    input_dir = f"{feed_dir}/inbox"
    pending_dir = f"{feed_dir}/waiting"
    files.create_folder(spark, input_dir)

    def read_input(reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.schema(source_df.schema)
            .option("recursiveFileLookup", True)
            .parquet(input_dir)
        )

    def process_available() -> None:
        start_merging(
            transform(read_input(file_stream_reader(spark))), store.path, merge_batch
        ).awaitTermination()

    def process_pending_parts() -> None:
        for run_id in files.list_names(spark, pending_dir):
            for part in files.list_names(spark, f"{pending_dir}/{run_id}"):
                if part.startswith("part="):
                    files.rename(
                        spark,
                        f"{pending_dir}/{run_id}/{part}",
                        f"{input_dir}/{run_id}/{part}",
                    )
                    process_available()

    unprocessed_df = source_df
    process_pending_parts()
    if files.list_names(spark, input_dir):
        process_available()
        processed_ids_df = read_input(spark.read).select(id_col).distinct()
        unprocessed_df = lookup_join(source_df, processed_ids_df, [id_col], "left_anti")

    # Stage the parts first so the pending directory never contains a partial write.
    run_id = uuid.uuid4().hex
    split_key = id_col if together else monotonically_increasing_id()
    partitioned_df = unprocessed_df.withColumn("part", pmod(split_key, lit(num_parts)))
    partitioned_df.write.partitionBy("part").parquet(f"{feed_dir}/cutting/{run_id}")
    files.rename(spark, f"{feed_dir}/cutting/{run_id}", f"{pending_dir}/{run_id}")
    process_pending_parts()

    store = TableStore(spark, store.path)
    if LAST_BATCH not in store.marks:
        # An empty source produces no batches, but readers still expect the output tables to exist.
        store.commit(merge_batch(store, transform(source_df)))
    return store
