"""Bulk loading landed files gives the same result as loading them sequentially."""

from __future__ import annotations

import datetime
import json

import pyarrow.parquet as pq
import pytest

from lakeferry.catalog.messages import register_messages, get_registered_tables
from lakeferry.catalog.model import Catalog
from lakeferry.lake.landing import load_landing_area
from lakeferry.lake.layouts import WEATHER_LAYOUT, InferredLayout
from lakeferry.lake.loader import Lake, LayoutError, UnknownTableError
from lakeferry.plans import ingest
from lakeferry.sources.files import Volume
from lakeferry.sources.store import TableStore
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    get_parquet_mtimes,
    read_rows,
    collect_rows,
    write_tables,
)

HEADER = "time,tavg,tmin,tmax,prcp"


def write_landed_tables(folder, *files: tuple, **extra_tables) -> str:
    """Write input tables for ``files`` in box/gauges, each given as ``(id, name, *lines)``."""
    return write_tables(
        folder,
        landed_files=[
            (i, at(24 * 20 * i), None, "box/gauges", name) for i, name, *_ in files
        ],
        landed_lines=[
            (i, *line) for i, _, *lines in files for line in enumerate(lines, start=1)
        ],
        **extra_tables,
    )


@pytest.fixture(scope="module")
def one_by_one(data_dir) -> brute_force.Lake:
    return brute_force.Lake(data_dir, inferred=False)


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lake"))
    result_df = ingest.ingest_landed_files(spark, data_dir, folder)
    return Lake(TableStore(spark, folder), WEATHER_LAYOUT), result_df


def test_weather_files_load_in_landing_order(loaded, one_by_one):
    expected = [
        (*name, *row)
        for name, table in one_by_one.tables.items()
        for row in table.rows()
    ]

    assert_same_rows(loaded[1], expected)


def test_reingestion_keeps_one_outcome_per_file(spark, data_dir, loaded, one_by_one):
    store = loaded[0].store

    assert_same_rows(
        ingest.ingest_file_outcomes(spark, data_dir, store.path), one_by_one.outcomes
    )
    assert TableStore(spark, store.path).version == store.version


def test_quarantine_contains_all_rejected_files_and_bad_lines(loaded, one_by_one):
    quarantine = collect_rows(loaded[0].quarantine())

    files = [
        (entry.file_id, entry.reason) for entry in quarantine if entry.line_no is None
    ]
    lines = [
        (entry.file_id,)
        for entry in quarantine
        if entry.line is not None and entry.reason
    ]
    assert_same_rows(
        files, [(i, reason) for i, *_, reason, _, _ in one_by_one.outcomes if reason]
    )
    assert_same_rows(
        lines, [(i,) for i, *_, num_bad in one_by_one.outcomes for _ in range(num_bad)]
    )


def test_conflicting_name_resolves_to_first_created_table(loaded, one_by_one):
    lake = loaded[0]
    tables_by_name = {}
    duplicate_names = []
    for container, dataset, table_name in one_by_one.tables:
        name = (dataset.upper(), table_name.upper())
        duplicate_names += [name] * (name in tables_by_name)
        tables_by_name.setdefault(
            name, one_by_one.tables[container, dataset, table_name]
        )

    for name in (duplicate_names[0], min(tables_by_name)):
        assert_same_rows(lake.table(*name), tables_by_name[name].rows())
    assert_same_rows(
        lake.databases(), {(dataset.lower(),) for dataset, _ in tables_by_name}
    )
    with pytest.raises(UnknownTableError):
        lake.table("weather", "never landed")


def test_resolves_table_by_location(loaded, one_by_one):
    container, dataset, name = max(
        one_by_one.tables, key=lambda t: len(one_by_one.tables[t])
    )

    table_df = loaded[0].table_at(f"/{container}/output/delta/{dataset}/{name}/")

    assert_same_rows(table_df, one_by_one.tables[container, dataset, name].rows())


def test_published_folder_has_only_table_data_and_is_unchanged_by_other_loads(
    spark, tmp_path
):
    root = tmp_path / "lake"
    dataset_dir = tmp_path / "lake/box/output/delta/gauges"
    first_batch = [
        (1, "Weir.csv", HEADER, "k,1,,,", "", "m,2,,,"),
        (2, "_Dry é.csv", HEADER),
    ]
    first_batch += [(3, "Pier.csv", HEADER, "k,3,,,")]
    ingest.ingest_landed_files(
        spark, write_landed_tables(tmp_path / "first", *first_batch), str(root)
    )
    mtimes_before = get_parquet_mtimes(dataset_dir / "Pier") | get_parquet_mtimes(
        dataset_dir / "_Dry é"
    )

    second_batch = [
        (4, "Weir.csv", HEADER, "k,4,,,"),
        (5, "Pier.csv", HEADER, "k,5,,,", "k,6,,,"),
    ]
    ingest.ingest_landed_files(
        spark, write_landed_tables(tmp_path / "later", *second_batch), str(root)
    )

    weir, dry = (
        pq.read_table(list(get_parquet_mtimes(dataset_dir / name)))
        for name in ("Weir", "_Dry é")
    )
    assert weir.column_names == dry.column_names == HEADER.split(",") and not len(dry)
    assert_same_rows(
        spark.read.parquet(str(dataset_dir / "Weir")),
        [("k", 4, *[None] * 3), ("m", 2, *[None] * 3)],
    )
    assert mtimes_before == get_parquet_mtimes(
        dataset_dir / "Pier"
    ) | get_parquet_mtimes(dataset_dir / "_Dry é")
    assert_same_rows(
        Lake(TableStore(spark, str(root))).quarantine(),
        [(1, 3, "empty_line", ""), (5, None, "ambiguous_keys", None)],
    )


def test_load_recovers_from_failure_between_renames(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "lake")
    original_rename = Volume.rename
    ingest.ingest_landed_files(
        spark, write_landed_tables(tmp_path / "a", (1, "A.csv", HEADER, "k,1,,,")), root
    )
    updates_dir = write_landed_tables(
        tmp_path / "b", (2, "A.csv", HEADER, ",2,,,"), (3, "B.csv", HEADER, "k,3,,,")
    )

    def fail_on_staged_rename(volume: Volume, source: str, target: str) -> None:
        if "/_staged/" in source:
            raise OSError("power cut")
        original_rename(volume, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Volume, "rename", fail_on_staged_rename)
        ingest.ingest_landed_files(spark, updates_dir, root)

    result_df = ingest.ingest_landed_files(spark, updates_dir, root).select(
        "table_name", "tavg"
    )
    assert_same_rows(result_df, [("A", 1), ("A", 2), ("B", 3)])


def test_load_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    unmanaged_file = tmp_path / "lake/box/output/delta/gauges/A/notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("mine")

    with pytest.raises(FileExistsError):
        input_dir = write_landed_tables(tmp_path / "tables", (1, "A.csv", HEADER))
        ingest.ingest_landed_files(spark, input_dir, str(tmp_path / "lake"))

    assert (
        unmanaged_file.exists()
        and Lake(TableStore(spark, str(tmp_path / "lake"))).tables().isEmpty()
    )


def test_staging_runs_report_monthly_table_counts(
    spark, data_dir, tmp_path, one_by_one
):
    months = {
        f.file_id: f"{f.landed_at:%Y-%m}" for f in read_rows(data_dir, "landed_files")
    }
    expected = {}
    for file_id, *table, _, reason, _, _ in one_by_one.outcomes:
        if not reason:
            run_key, rows = (months[file_id], *table), one_by_one.rows_after[file_id]
            counts = len(rows), sum(row[3] is not None for row in rows)
            expected[run_key] = (expected.get(run_key, [0])[0] + 1, *counts)

    counts_df = ingest.ingest_staging_runs(spark, data_dir, str(tmp_path))

    assert_same_rows(
        counts_df, [(*run_key, *counts) for run_key, counts in expected.items()]
    )
    contents = [
        file.read_text() for file in sorted(tmp_path.glob("box/staging/odd/*/A_B.csv"))
    ]
    assert contents == [
        f"{HEADER}\nk,1,1,1,1\nm,2,2,2,2\n",
        f"{HEADER}\nm,2,2,2,2\nk,1,1,1,1\n",
    ]
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert load_landing_area(Lake(TableStore(spark, str(tmp_path))), str(tmp_path)) == 0
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_published_names_resolve_to_first_registered_location(spark, tmp_path):
    base_path = "/box/output/delta/gauges"
    input_dir = write_landed_tables(
        tmp_path,
        (1, "Weir.csv", HEADER, "k,1,,,"),
        (2, "WEIR.csv", HEADER, "k,1,,,", "m,1,,,"),
        (3, "Moved.csv", HEADER),
        (4, "Alias.csv", HEADER, "k,1,,,"),
        catalog_schemas=[(1, "Gauges")],
        catalog_tables=[
            (1, "moved", 1, "/elsewhere//"),
            (2, "ALIAS", 1, f"{base_path}/WEIR/"),
        ],
    )

    counts_df = ingest.published_table_counts(spark, input_dir, table="GAUGES.alias")

    assert_same_rows(
        counts_df,
        [
            (f"{base_path}/Weir", 1, f"{base_path}/Weir", 1),
            (f"{base_path}/WEIR", 2, f"{base_path}/Weir", 1),
            (f"{base_path}/Moved", 0, "/elsewhere", None),
            (f"{base_path}/Alias", 1, f"{base_path}/WEIR", 2),
        ],
    )
    assert spark.sql("SELECT COUNT(*) FROM gauges.ALIAS").first()[0] == 2


def test_csv_ingest_matches_columns_by_name_and_widens_types(spark, tmp_path):
    input_dir = write_landed_tables(
        tmp_path / "tables",
        (1, "Weir.csv", "time,tmin,tmax", "2020-01-01,1,30", "2020-01-02,2,31"),
        (
            2,
            "Weir.csv",
            "tmax,TIME,tmin",
            "30.5,2020-01-02 00:00:00,3000000000",
            "9,2020-01-01",
        ),
        (3, "Weir.csv", "time,tmin,tmax", "2020-01-01,1,2,3", "2020-01-01,NA,2"),
    )

    (summary,) = collect_rows(
        ingest.csv_ingest(spark, input_dir, str(tmp_path / "lake"))
    )

    lake = Lake(TableStore(spark, str(tmp_path / "lake")))
    day = datetime.datetime(2020, 1, 1)
    assert summary[5:] == (["timestamp", "bigint", "double"], 2, 3, 0, 3)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/lake{summary.location}"),
        [(day, 1, 30.0), (day.replace(day=2), 3_000_000_000, 30.5)],
    )
    assert "[tmax] float" in lake.messages().filter("message_id = 2").first()["doc"]
    assert_same_rows(
        lake.quarantine().select("reason"),
        zip(["too_few_fields", "too_many_fields", "bad_value"]),
    )


def test_generated_column_names_are_unique(spark, tmp_path):
    files = [(1, "A.csv", "time,t,t,t1", "k,1,2,3"), (2, "B.csv", ",_c0,time", "1,2,k")]
    input_dir = write_landed_tables(tmp_path / "tables", *files)

    assert (
        ingest.ingest_first_load(spark, input_dir, str(tmp_path / "lake")).count() == 2
    )

    lake = Lake(TableStore(spark, str(tmp_path / "lake")))
    assert lake.table("gauges", "a").first().asDict() == {
        "time": "k",
        "t_1": 1,
        "t2": 2,
        "t1": 3,
    }
    assert lake.table("gauges", "b").first().asDict() == {
        "_c__0": 1,
        "_c0": 2,
        "time": "k",
    }


def test_lake_validates_layout_on_open(spark, loaded):
    assert Lake(loaded[0].store).layout == WEATHER_LAYOUT
    with pytest.raises(LayoutError, match="not InferredLayout"):
        Lake(loaded[0].store, InferredLayout())
    with pytest.raises(LayoutError, match="no lake"):
        Lake(TableStore(spark))


def test_run_parameters_filter_landed_files(spark, tmp_path):
    parameters = [
        (None, None, None),
        ("", "weather-external/other/weather", "Bangalore.csv"),
        ("elsewhere", None, None),
        (None, None, "Other.csv"),
    ]
    input_dir = write_tables(
        tmp_path,
        landed_files=[
            (i, at(i), *run_params) for i, run_params in enumerate(parameters)
        ],
        landed_lines=[
            (i, line_no, line)
            for i in range(len(parameters))
            for line_no, line in enumerate(
                ["time,tavg,tmin,tmax,prcp", f"k{i},,,,"], start=1
            )
        ],
    )

    df = ingest.ingest_landed_files(spark, input_dir, file_name="Bangalore.csv")

    assert_same_rows(
        df.select("table_name", "time"), [("Bangalore", "k0"), ("Bangalore", "k1")]
    )
    assert spark.sql("SELECT COUNT(*) FROM WEATHER.BANGALORE").first()[0] == 2


def test_result_messages_register_tables_in_sql_catalog(spark, loaded, one_by_one):
    messages_df = loaded[0].messages()
    store = TableStore(spark)

    register_messages(store, messages_df)

    names = {
        (dataset.lower(), table.lower()) for _, dataset, table in one_by_one.tables
    }
    registered_df = get_registered_tables(Catalog.stored(store)).select(
        "schema_name", "table_name"
    )
    assert_same_rows(
        registered_df, [name for name in names if max(map(len, name)) <= 128]
    )
    assert messages_df.count() == sum(
        outcome[4] != "refused" for outcome in one_by_one.outcomes
    )


def test_files_are_conformed_to_inferred_table_schemas(spark, data_dir, tmp_path):
    expected = brute_force.Lake(data_dir, inferred=True)

    summaries = collect_rows(
        ingest.ingest_inferred_tables(spark, data_dir, str(tmp_path))
    )

    assert {
        t[:3]: list(zip(t.column_names, t.column_types)) for t in summaries
    } == expected.columns
    for table in summaries:
        outcomes = [
            outcome for outcome in expected.outcomes if outcome[1:4] == table[:3]
        ]
        assert table.row_count == len(expected.tables[table[:3]])
        assert table.files_refused == sum(
            outcome[4] == "refused" for outcome in outcomes
        )
        assert table.files_loaded == len(outcomes) - table.files_refused
        assert table.lines_quarantined == sum(outcome[-1] for outcome in outcomes)

    stored_df = Lake(TableStore(spark, str(tmp_path)), InferredLayout()).rows()
    rows = collect_rows(stored_df)
    types = {t[:3]: list(map(brute_force.widest, t.column_types)) for t in summaries}
    assert_same_rows(
        [
            (*row[:3], *map(brute_force.read_value, row.texts, types[row[:3]]))
            for row in rows
        ],
        [
            (*name, *row)
            for name, table in expected.tables.items()
            for row in table.rows()
        ],
    )


def test_first_load_keeps_all_rows_infers_types_and_is_not_overwritten(spark, tmp_path):
    def run_first_load(file_id: int, *lines: str):
        input_dir = write_tables(
            tmp_path / f"tables-{file_id}",
            landed_files=[(file_id, at(-file_id), None, "box/gauges", "Weir.csv")],
            landed_lines=[
                (file_id, line_no, line) for line_no, line in enumerate(lines, start=1)
            ],
        )
        return ingest.ingest_first_load(spark, input_dir, str(tmp_path / "lake"))

    run_first_load(
        1, "time,n,N,", "2020-01-01,1,true", "2020-01-01,3000000000,FALSE,x,y", ",2"
    )
    report_df = run_first_load(2, "time", "earlier")

    table_df = Lake(TableStore(spark, str(tmp_path / "lake"))).table("GAUGES", "weir")
    day = datetime.date(2020, 1, 1)
    types = ["date", "bigint", "boolean", "string"]
    assert_same_rows(report_df, [("box", "gauges", "Weir", 1, 3, types)])
    assert table_df.dtypes == list(zip(["time", "n1", "N2", "_c3"], types))
    assert_same_rows(
        table_df,
        [(day, 1, True, None), (day, 3_000_000_000, False, "x"), (None, 2, None, None)],
    )


def test_rerun_does_not_publish_duplicate_messages(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "tables",
        landed_files=[(1, at(0), None, "box/gauges", "It's.csv")],
        landed_lines=[(1, 1, "time,load max"), (1, 2, "a,1.5")],
    )
    for _ in range(2):
        ingest.ingest_result_messages(spark, input_dir, str(tmp_path / "store"))

    (entry,) = collect_rows(TableStore(spark, str(tmp_path / "store")).read("manifest"))
    assert entry.published_at is not None
    assert json.loads(entry.message)["query"].startswith(
        "CREATE EXTERNAL TABLE [gauges].[It's] ([time] varchar(4096), [load max] float)"
        " WITH (LOCATION = '/box/output/delta/gauges/It''s',"
    )


def test_result_files_are_overwritten_and_stay_within_root(spark, tmp_path):
    root = tmp_path / "saved results"
    for name in ("Old.csv", "New.csv"):
        files = [(1, at(0), None, "box/é d", name), (2, at(0), None, "../..", name)]
        input_dir = write_tables(tmp_path / name, landed_files=files)
        saved_df = ingest.save_result_files(spark, input_dir, str(root))

    text = (root / "box/output/schema/é d/result.json").read_text()
    assert json.loads(text)["table_name"] == "New"
    assert all(line.startswith('  "') for line in text.splitlines()[1:-1])
    assert [root in path.parents for path in tmp_path.rglob("result.json")] == [
        True,
        True,
    ]
    assert_same_rows(
        saved_df.select("schema_name", "table_name"), [("é d", "New"), ("..", "New")]
    )


def test_result_paths_match_file_locations_on_any_file_system(spark, tmp_path):
    (tmp_path / "saved").mkdir()
    mount_key = "fs.viewfs.mounttable.results.link./saved"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        mount_key, (tmp_path / "saved").as_uri()
    )
    existing_file = tmp_path / "saved/old/output/schema/kept/result.json"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text('{"path": "/wrong", "table_name": "Kept"}')
    input_dir = write_tables(
        tmp_path / "tables", landed_files=[(1, at(0), None, "c/_raw", "T.csv")]
    )

    saved_df = ingest.save_result_files(spark, input_dir, "viewfs://results/saved")

    assert (tmp_path / "saved/c/output/schema/_raw/result.json").is_file()
    paths = ["/c/output/schema/_raw/result.json", "/old/output/schema/kept/result.json"]
    assert_same_rows(saved_df.select("path", "table_name"), zip(paths, ["T", "Kept"]))
