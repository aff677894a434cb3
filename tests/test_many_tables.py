"""In lakes with many tables, file I/O runs on executors and output matches Spark's own writers."""

from __future__ import annotations

import pytest

from lakeferry.jobs import JOBS
from lakeferry.lake import folders
from lakeferry.lake.loader import Lake
from lakeferry.session import default_settings
from lakeferry.sources import files
from lakeferry.sources.scratch import materialize
from lakeferry.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    at,
    get_parquet_mtimes,
    collect_rows,
    write_tables,
)

HEADER = "time,tavg,tmin,tmax,prcp"
TABLE_NAMES = [f"T{number}" for number in range(330)]


def _write_landed_tables(folder, lines_by_table: dict[str, list[str]]) -> str:
    numbered = list(enumerate(lines_by_table.items()))
    return write_tables(
        folder,
        landed_files=[
            (i, at(i), None, "box/many", f"{name}.csv") for i, (name, _) in numbered
        ],
        landed_lines=[
            (i, *line)
            for i, (_, lines) in numbered
            for line in enumerate(lines, start=1)
        ],
    )


@pytest.fixture
def on_many_tables(spark, tmp_path, monkeypatch):
    """Return a job runner using one file per ``TABLE_NAMES`` entry; fail on per-file driver I/O."""
    driver_calls = []
    rename = files.Volume.rename
    escape = files.escape_pattern
    monkeypatch.setattr(
        files.Volume, "rename", lambda *args: driver_calls.append(args) or rename(*args)
    )
    monkeypatch.setattr(
        files, "escape_pattern", lambda path: driver_calls.append(path) or escape(path)
    )

    def run_job(job_name: str, *columns: str) -> list[tuple]:
        input_dir = _write_landed_tables(
            tmp_path, {name: [HEADER, f"{name},1,,2,", ",3,,,"] for name in TABLE_NAMES}
        )
        rows = collect_rows(JOBS[job_name](spark, input_dir).select(*columns))
        assert len(driver_calls) < len(TABLE_NAMES) / 2
        return rows

    return run_job


def test_stream_landed_files_runs_file_io_on_executors(on_many_tables):
    rows = on_many_tables(
        "stream_landed_files", "table_name", "time", "tavg", "line_no"
    )

    assert_same_rows(
        rows, [row for n in TABLE_NAMES for row in [(n, n, 1, 2), (n, None, 3, 3)]]
    )


def test_tables_match_on_mounted_and_non_mounted_storage(spark, tmp_path):
    (tmp_path / "other").mkdir()
    mount_key = "fs.viewfs.mounttable.lakes.link./other"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        mount_key, (tmp_path / "other").as_uri()
    )
    wide = ["true,1999-01-01,1,7,3000000000,1.0E21,2024-03-31 02:30:00,é", ",,,8,,,,"]
    long = list(map(str, range(120)))
    lines_by_table = {
        "a:é": ["on,d,n,TIME,big,x,t,y.z", *wide],
        "Empty": ["time,v"],
        "Long": ["v", *long],
    }
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        JOBS["ingest_first_load"](
            spark, _write_landed_tables(tmp_path, lines_by_table), f"{tmp_path}/mounted"
        )
    lake = Lake(TableStore(spark, f"{tmp_path}/mounted"))
    tables_df = lake.tables()
    rows_df = materialize(lake.rows(), "rows")

    viewfs_folders = folders.open_table_folders(
        spark, "viewfs://lakes/other", lake.layout
    )
    viewfs_folders.stage(tables_df, rows_df, with_origins=False)
    viewfs_folders.place(tables_df, lake.store.version)

    assert_same_rows(rows_df, collect_rows(viewfs_folders.read(tables_df)))
    assert_same_rows(rows_df.selectExpr("array_join(texts, ',', '')"), zip(wide + long))
    assert len(get_parquet_mtimes(tmp_path / "mounted/box/output/delta/many/Long")) > 1


def test_backfill_runs_file_io_on_executors(on_many_tables):
    rows = on_many_tables("csv_ingest", "table_name", "row_count", "files_loaded")

    assert_same_rows(rows, [(name, 2, 1) for name in TABLE_NAMES])


def test_staging_ingest_runs_file_io_on_executors(on_many_tables):
    rows = on_many_tables(
        "ingest_staging_runs", "table_name", "row_count", "tmax_count"
    )

    assert_same_rows(rows, [(name, 2, 1) for name in TABLE_NAMES])


def test_first_load_runs_file_io_on_executors(on_many_tables):
    rows = on_many_tables(
        "ingest_first_load", "table_name", "row_count", "column_types"
    )

    assert_same_rows(
        rows,
        [(n, 2, ["string", "int", "string", "int", "string"]) for n in TABLE_NAMES],
    )


def test_inferred_schema_load_runs_file_io_on_executors(on_many_tables):
    rows = on_many_tables(
        "ingest_inferred_tables", "table_name", "row_count", "column_names"
    )

    assert_same_rows(rows, [(name, 2, HEADER.split(",")) for name in TABLE_NAMES])


def test_published_table_counts_runs_file_io_on_executors(on_many_tables):
    rows = on_many_tables(
        "published_table_counts", "location", "folder_rows", "name_rows"
    )

    assert_same_rows(
        rows, [(f"/box/output/delta/many/{name}", 2, 2) for name in TABLE_NAMES]
    )


def test_outcome_reporting_runs_file_io_on_executors(on_many_tables):
    rows = on_many_tables("ingest_file_outcomes", "table_name", "outcome", "good_rows")

    assert_same_rows(rows, [(name, "created", 2) for name in TABLE_NAMES])


def test_full_lake_scan_runs_file_io_on_executors(on_many_tables):
    rows = on_many_tables("ingest_landed_files", "table_name", "time", "tmax")

    assert_same_rows(
        rows, [row for n in TABLE_NAMES for row in [(n, n, 2), (n, None, None)]]
    )
