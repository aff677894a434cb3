"""Tests that table commits are atomic and scratch tables use shared storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from lakeferry.lake.monthly import MonthlyLoader
from lakeferry.plans.merges import ingest_restart
from lakeferry.readings import incremental_readings_store, read_updates
from lakeferry.sources.files import exists
from lakeferry.sources.scratch import materialize, scratch_scope, shared_folder
from lakeferry.sources.store import (
    Append,
    Partitioning,
    Replace,
    ReplacePartitions,
    TableStore,
)
from tests.support import assert_same_rows, at, get_parquet_mtimes, write_tables


def test_reads_have_snapshot_isolation(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit({"t": Replace(spark.range(2))})
    snapshot_df = store.read("t")

    store.commit({"t": Replace(snapshot_df.selectExpr("id + 10 AS id"))}, {"load": 7})
    store.commit({"t": Append(spark.range(1))})

    reopened = TableStore(spark, str(tmp_path))
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(reopened.read("t"), [(10,), (11,), (0,)])
    assert_same_rows(reopened.read_last_written("t"), [(0,)])
    assert reopened.marks == {"load": 7}


def test_failed_write_rolls_back_entire_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit({"t": Replace(spark.range(1))})
    failing_df = spark.range(1).select(raise_error("lost").cast("int").alias("id"))

    with pytest.raises(Exception, match="lost"):
        store.commit(
            {"t": Replace(spark.range(5)), "u": Append(failing_df)}, {"load": 1}
        )

    reopened = TableStore(spark, str(tmp_path))
    assert_same_rows(reopened.read("t"), [(0,)])
    assert ("u" in reopened, reopened.marks, reopened.drafts()) == (False, {}, [])


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit({}, {"writer": 1})

    with pytest.raises(FileExistsError):
        second_writer.commit({}, {"writer": 2})
    assert TableStore(spark, str(tmp_path)).marks == {"writer": 1}


def test_incremental_writes_must_match_existing_schema_and_partitioning(spark):
    store = TableStore(spark)
    store.commit({"t": Replace(spark.range(1))})

    with pytest.raises(ValueError, match="columns and partitioning"):
        store.commit({"t": Append(spark.range(1).toDF("other"))})
    with pytest.raises(ValueError, match="columns and partitioning"):
        store.commit(
            {"t": ReplacePartitions(spark.range(1), Partitioning("odd", col("id") % 2))}
        )


def test_supports_dynamic_partition_overwrite_and_full_overwrite(spark):
    store = TableStore(spark)
    parity = Partitioning("odd", col("id") % 2)
    store.commit({"t": Replace(spark.range(4), parity)})

    store.commit({"t": ReplacePartitions(spark.range(5, 6), parity)})
    assert_same_rows(store.read("t"), [(0,), (2,), (5,)])

    store.commit({"t": Replace(spark.range(7, 8), parity)})
    assert_same_rows(store.read("t"), [(7,)])


def test_store_opens_at_latest_version(spark):
    store = TableStore(spark)
    for version in range(10):
        assert TableStore(spark, store.path).version == version
        store.commit({})


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = materialize(spark.range(1), "probe").inputFiles()

    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    (unscoped_file,) = materialize(
        spark.range(1, numPartitions=1), "probe"
    ).inputFiles()

    with scratch_scope(spark):
        (scoped_file,) = materialize(
            spark.range(1, numPartitions=1), "probe"
        ).inputFiles()
        assert exists(spark, scoped_file)

    assert (exists(spark, unscoped_file), exists(spark, scoped_file)) == (True, False)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_monthly_loads_apply_exactly_once_across_restarts(spark, tmp_path):
    null_key_row = ("s", None, 1.0, None, None, None)
    updates = [(1, at(0), *null_key_row), (2, at(24 * 31), *null_key_row)]
    input_dir = write_tables(
        tmp_path / "tables", lake_readings=[null_key_row], reading_updates=updates
    )
    path = incremental_readings_store(spark, input_dir, str(tmp_path / "store")).path

    def create_loader() -> MonthlyLoader:
        return MonthlyLoader(TableStore(spark, path), read_updates(spark, input_dir))

    draft = create_loader().write_next_load()
    assert TableStore(spark, path).read("readings").count() == 1
    assert create_loader().write_next_load() == draft

    TableStore(spark, path).publish(draft)
    create_loader().run()
    mtimes_before_rerun = get_parquet_mtimes(path)
    loader = create_loader()
    loader.run()
    assert (loader.table().count(), loader.loads().count()) == (3, 2)
    assert get_parquet_mtimes(path) == mtimes_before_rerun


def test_late_updates_merge_once_and_rewrite_only_affected_partitions(spark, tmp_path):
    def make_update(update_id: int, hour: int, time: str | None) -> tuple:
        return (update_id, at(hour), "s0", time, float(update_id), None, None, None)

    days = ("01-01-2020", "01-02-2020")
    stored = [(f"s{i}", day, 0.0, None, None, None) for i in range(8) for day in days]
    on_time = [make_update(1, 5, days[0]), make_update(2, 24 * 31, days[0])]
    late = [make_update(3, 9, days[0]), make_update(4, 9, None)]
    initial_dir, updated_dir = (
        write_tables(
            tmp_path / str(len(updates)), lake_readings=stored, reading_updates=updates
        )
        for updates in (on_time, on_time + late)
    )
    store = incremental_readings_store(
        spark, initial_dir, str(tmp_path / "store"), buckets=3
    )

    ingest_restart(spark, initial_dir, store.path)
    old_partitions = TableStore(spark, store.path).partitions("readings")
    counts_df = ingest_restart(spark, updated_dir, store.path)

    reopened = TableStore(spark, store.path)
    station_df = (
        reopened.read("readings").filter("station = 's0'").select("time", "tavg")
    )
    assert_same_rows(station_df, [(days[0], 2.0), (days[1], 0.0), (None, 4.0)])
    assert_same_rows(counts_df.filter("station = 's0'"), [("s0", 3, 1, 3, 2)])
    rewritten = [
        p
        for p in old_partitions
        if old_partitions[p] != reopened.partitions("readings")[p]
    ]
    assert len(old_partitions) > 2 and len(rewritten) == 1
