"""Tests for the state that catalog jobs persist, in addition to the results they return."""

from __future__ import annotations

import json

import pytest

from lakeferry.catalog.messages import QUARANTINE_TABLE
from lakeferry.catalog.model import Catalog
from lakeferry.cli import main
from lakeferry.plans import catalog_changes, lake_checks
from lakeferry.sources.external import Database
from lakeferry.sources.store import TableStore
from tests import brute_force
from tests.support import assert_same_rows, at, collect_rows, write_tables

CREATE_TABLE_SQL = "CREATE EXTERNAL TABLE x (a int) WITH (LOCATION = '/it''s')"


def _build_message(**overrides) -> str:
    defaults = {
        "schema_name": "New",
        "table_name": "T",
        "location": "/t",
        "query": CREATE_TABLE_SQL,
    }
    return json.dumps(defaults | overrides)


@pytest.fixture
def apply(spark, tmp_path):
    """Provide a function that runs a job on a small catalog and returns its output store."""
    calls = [
        ("create_schema", "Fresh", None, None),
        ("create_schema", "FRESH", None, None),
        ("create_external_table", "KEPT", "Added", CREATE_TABLE_SQL),
        ("drop_schema_cascade", "gone", None, None),
        ("recreate_schema", "GONE", None, None),
    ]
    messages = [
        _build_message(),
        _build_message(location="/later"),
        "{",
        _build_message(table_name="x" * 129),
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        catalog_schemas=[(1, "Kept"), (2, "Gone")],
        catalog_tables=[(1, "a", 1, "/a"), (2, "b", 2, "/b"), (3, "orphan", 3, "/c")],
        catalog_calls=[(i, at(i), *call) for i, call in enumerate(calls)],
        result_messages=[(i, at(i), doc) for i, doc in enumerate(messages)] * 2,
    )

    def run_job(job) -> TableStore:
        job(spark, input_dir, str(tmp_path / "store"))
        return TableStore(spark, str(tmp_path / "store"))

    return run_job


def _get_schema_and_table_names(store: TableStore) -> tuple[list[str], list[str]]:
    catalog = Catalog.stored(store)
    return tuple(
        sorted(row.name for row in collect_rows(df))
        for df in (catalog.schemas, catalog.tables)
    )


def test_catalog_changes_persist_across_jobs(apply):
    assert _get_schema_and_table_names(apply(catalog_changes.create_schemas_if_absent))[
        0
    ] == ["Fresh", "Gone", "Kept"]
    apply(catalog_changes.create_tables_if_absent)
    store = apply(catalog_changes.drop_schemas_cascade)

    entries = Catalog.stored(store).entries()
    assert _get_schema_and_table_names(store) == (
        ["Fresh", "Kept"],
        ["Added", "a", "orphan"],
    )
    assert_same_rows(
        entries.select("schema_name", "table_name", "location", "creation_query"),
        [("Kept", "a", "/a", None), ("Kept", "Added", "/it's", CREATE_TABLE_SQL)],
    )


def test_recreated_schema_exists_and_is_empty(apply):
    assert _get_schema_and_table_names(apply(catalog_changes.recreate_schemas)) == (
        ["GONE", "Kept"],
        ["a", "orphan"],
    )


def test_message_processing_is_idempotent(apply):
    apply(catalog_changes.register_from_messages)
    store = apply(catalog_changes.register_from_messages)

    created_tables = (
        Catalog.stored(store).entries_in("NEW").select("location", "creation_query")
    )
    assert _get_schema_and_table_names(store) == (
        ["Gone", "Kept", "New"],
        ["T", "a", "b", "orphan"],
    )
    assert_same_rows(created_tables, [("/t", CREATE_TABLE_SQL)])
    assert_same_rows(
        store.read(QUARANTINE_TABLE).select("message_id", "reason"),
        [(2, "malformed"), (3, "too_long")],
    )


def test_replay_matches_sequential_execution(spark, data_dir, tmp_path):
    schemas, outcomes = brute_force.replay_calls(data_dir)
    failed_calls = [
        call for call in outcomes.items() if call[1] in ("invalid", "no_schema")
    ]

    tables = catalog_changes.catalog_replay_calls(spark, data_dir, str(tmp_path))

    store = TableStore(spark, str(tmp_path))
    expected = [(name, *table) for name in schemas for table in schemas[name].items()]
    assert_same_rows(tables, expected)
    assert sorted(
        name.lower() for name in _get_schema_and_table_names(store)[0]
    ) == sorted(schemas)
    assert_same_rows(
        store.read("failed_calls").select("call_id", "reason"), failed_calls
    )


def test_dry_run_reports_outcome_of_each_call(spark, data_dir):
    _, outcomes = brute_force.replay_calls(data_dir)

    result = catalog_changes.catalog_call_outcomes(spark, data_dir)

    assert len(set(outcomes.values())) == 6
    assert_same_rows(result.select("call_id", "outcome"), outcomes.items())


def test_cli_registers_message_files_and_applies_single_calls(spark, tmp_path):
    catalog_dir = str(tmp_path / "catalog")
    message_path = tmp_path / "results [1]/new/result.json"
    message_path.parent.mkdir(parents=True)
    message_path.write_text(json.dumps(json.loads(_build_message()), indent=2))

    main(["register", str(tmp_path / "results [1]"), catalog_dir])
    main(
        ["call", catalog_dir, "create_external_table", "NEW", "Added", CREATE_TABLE_SQL]
    )
    assert _get_schema_and_table_names(TableStore(spark, catalog_dir)) == (
        ["New"],
        ["Added", "T"],
    )

    for _ in range(2):
        main(["call", catalog_dir, "drop_schema_cascade", "new"])
    with pytest.raises(SystemExit, match="no_schema"):
        main(
            [
                "call",
                catalog_dir,
                "create_external_table",
                "new",
                "Late",
                CREATE_TABLE_SQL,
            ]
        )
    assert _get_schema_and_table_names(TableStore(spark, catalog_dir)) == ([], [])


def test_dropping_external_table_preserves_shared_location(spark, tmp_path):
    valid_row, overlong_row = (
        ("s", "é" * length, 1.0, None, None, None) for length in (20, 21)
    )
    input_dir = write_tables(
        tmp_path / "tables", lake_readings=[valid_row, overlong_row]
    )

    result = lake_checks.external_table_scan(
        spark, input_dir, str(tmp_path / "the store")
    )

    store = TableStore(spark, str(tmp_path / "the store"))
    database = Database.for_folder(spark, store.path)
    assert_same_rows(result, [valid_row])
    assert_same_rows(store.read("overlong_rows"), [overlong_row])
    assert_same_rows(database.tables(), [("readings",), ("readings_reporting",)])
    for name in ("Readings", "readings_REPORTING"):
        assert_same_rows(database.table(name), [valid_row, overlong_row])
