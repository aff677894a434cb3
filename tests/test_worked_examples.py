"""Jobs on a few rows, against results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import inspect
import json
from datetime import date, datetime

import pytest

from lakeferry.jobs import JOBS
from lakeferry.sources.store import TableStore
from tests.support import assert_same_rows, at, write_tables

N, BLANKS = None, (None,) * 3
MEASURES = ["tavg", "tmin", "tmax", "prcp"]
FEBRUARY = at(24 * 31)
BORN = datetime(1987, 6, 19)


def day(day_of_month: int) -> date:
    return date(2020, 1, day_of_month)


LAKE_ROWS = [
    *[("A", "01-01-2020", 10.0, 5.0, 15.0, 0.0)] * 2,
    ("A", "2020-01-02", 12.0, N, 20.0, 0.0),
    ("A", "05-01-2020", 18.0, 19.0, 20.0, 3.0),
    ("A", "2020-01-05", N, *BLANKS),
    ("A", N, -999.0, *BLANKS),
    ("b", "x" * 21, 1.0, *BLANKS),
]
CORRECTED_READING = ("A", "01-01-2020", 9.0, N, 15.0, 0.0)
RESPELLED, RESENT = (("A", "02-01-2020", tavg, *BLANKS) for tavg in (12.0, 13.0))
KEYLESS = ("A", N, 1.0, *BLANKS)
NEW = ("C", "2024-01-31", 7.0, *BLANKS)
UPDATES = [
    (1, at(0), "A", "01-01-2020", 11.0, 5.0, 15.0, 0.0),
    (2, at(0), *CORRECTED_READING),
    (3, at(24), *RESPELLED),
    (4, at(24), *KEYLESS),
    (5, FEBRUARY, *RESENT),
    (6, FEBRUARY, *NEW),
]

READING_RESULTS = {
    "upsert_merge": [
        CORRECTED_READING,
        CORRECTED_READING,
        *LAKE_ROWS[2:],
        RESENT,
        KEYLESS,
        NEW,
    ],
    "upsert_ambiguous_keys": [("A", at(0), "01-01-2020", 2, 2, True)],
    "upsert_near_miss_keys": [("A", "02-01-2020", 2, "A", "2020-01-02")],
    "upsert_value_changes": [
        ("A", "tavg", 2, 0, 0, 2),
        ("A", "tmin", 2, 0, 2, 0),
        ("A", "tmax", 2, 0, 0, 0),
        ("A", "prcp", 2, 0, 0, 0),
    ],
    "upsert_rerun_growth": [("A", 6, 8, 9, 3), ("b", 1, 1, 1, 0), ("C", 0, 1, 1, 0)],
    "insert_if_absent": [
        *((*row, N) for row in LAKE_ROWS),
        (*RESPELLED, 3),
        (*KEYLESS, 4),
        (*NEW, 6),
    ],
    "upsert_change_feed": [
        *[(2, "before", *LAKE_ROWS[0]), (2, "after", *CORRECTED_READING)] * 2,
        (4, "insert", *KEYLESS),
        (5, "insert", *RESENT),
        (6, "insert", *NEW),
    ],
    "upsert_partition_rewrite": [
        ("2020-01", 5, 6, True),
        ("2024-01", 0, 1, True),
        ("none", 2, 3, True),
    ],
    "ingest_restart": [("A", 8, 2, 7, 2), ("b", 1, 0, 1, 0), ("C", 1, 0, 1, 1)],
    "reading_history": [
        ("A", "01-01-2020", 1, 9.0, N, 15.0, 0.0, at(0), N),
        ("A", "02-01-2020", 1, 12.0, *BLANKS, at(24), FEBRUARY),
        ("A", "02-01-2020", 2, 13.0, *BLANKS, FEBRUARY, N),
        ("C", "2024-01-31", 1, 7.0, *BLANKS, FEBRUARY, N),
    ],
    "external_table_scan": LAKE_ROWS[:6],
    "registered_table_counts": [
        ("a", 6, 5, True),
        ("b", 1, 1, False),
        ("zed", 0, 0, True),
    ],
    "lake_rekey": [
        ("A", datetime(2020, 1, 1), 10, 5, 15, 0, 2),
        ("A", datetime(2020, 1, 2), 12, N, 20, 0, 1),
        ("A", datetime(2020, 1, 5), 18, 19, 20, 3, 2),
    ],
    "lake_schema_profile": [
        (1, "station", "string", 7, 7, 0, 1),
        (2, "time", "string", 7, 6, 1, 21),
        (3, "tavg", "double", 7, 6, 1, N),
        (4, "tmin", "double", 7, 3, 4, N),
        (5, "tmax", "double", 7, 4, 3, N),
        (6, "prcp", "double", 7, 4, 3, N),
    ],
    "lake_length_check": [("b", "x" * 21, 21, 20, 1)],
    "lake_duplicate_keys": [("A", "01-01-2020", 2, 1)],
    "lake_row_numbers": [
        (n, *LAKE_ROWS[i]) for n, i in enumerate([5, 0, 1, 3, 2, 4, 6], start=1)
    ],
    "reading_quality_checks": [("A", 6, 1, 0, 1, 1, 1), ("b", 1, 0, 1, 0, 0, 0)],
    "delivery_freshness": [
        ("A", day(5), day(2), 4, 1461, 1491),
        ("C", N, date(2024, 1, 31), 1, 1, 1),
    ],
    "monthly_climate": [("A", day(1), 3, 40 / 3, 5.0, 20.0, 3.0)],
    "calendar_gaps": [("A", day(3), day(4), 2)],
    "daily_gap_fill": [("A", day(n), 8.0 + 2 * n, n in (3, 4)) for n in range(1, 6)],
    "temperature_anomalies": [
        ("A", day(1), 10.0, 10.0, 1, 40 / 3, -10 / 3),
        ("A", day(2), 12.0, 11.0, 2, 40 / 3, -4 / 3),
        ("A", day(5), 18.0, 40 / 3, 3, 40 / 3, 14 / 3),
    ],
    "dry_spells": [("A", day(1), day(2), 2, 1)],
    "hottest_days": [("A", 1, day(2), 20), ("A", 2, day(5), 20), ("A", 3, day(1), 15)],
}

OVERSIZED_STRING = "y" * 4097
FILES = {
    (1, at(1), N, N, N): ["time,tavg,tmin,tmax,prcp", "k,1,2,3,4", "k,NA,,,", "", ",1"],
    (2, at(2), "coast", "box/x/tides", "A.B.csv"): ["time,n", "2020-01-01,1"],
    (3, at(3), "coast", "box/x/tides", "A.B.csv"): [
        "Time,N",
        f"{OVERSIZED_STRING},1.5",
    ],
    (4, at(4), "coast", "box/tides", "a_b.csv"): ["time,n", "2020-01-01,1"],
    (5, at(5), "coast", "box", "nodot"): [],
}
BANGALORE = "/weather-external/output/delta/weather/Bangalore"
TIDES = "/box/output/delta/tides"
VARCHAR_TYPE = "varchar(4096)"

FILE_RESULTS = {
    "resolve_run_paths": [
        (1, "your-storage-account-name", "weather-external", "weather", "Bangalore")
        + ("/weather-external/staging/weather/Bangalore.csv", BANGALORE, True),
        (
            2,
            "coast",
            "box",
            "tides",
            "A_B",
            "/box/staging/tides/A.B.csv",
            f"{TIDES}/A_B",
            True,
        ),
        (
            3,
            "coast",
            "box",
            "tides",
            "A_B",
            "/box/staging/tides/A.B.csv",
            f"{TIDES}/A_B",
            True,
        ),
        (
            4,
            "coast",
            "box",
            "tides",
            "a_b",
            "/box/staging/tides/a_b.csv",
            f"{TIDES}/a_b",
            True,
        ),
        (
            5,
            "coast",
            "box",
            "box",
            "",
            "/box/staging/box/nodot",
            "/box/output/delta/box/",
            False,
        ),
    ],
    "csv_infer_schema": [
        (1, 1, "time", "string", 2, 1, 1),
        (1, 2, "tavg", "string", 3, 0, 2),
        *(
            (1, ordinal, name, "int", 1, 2, 1)
            for ordinal, name in enumerate(MEASURES[1:], 3)
        ),
        *((file_id, 1, "time", "date", 1, 0, 10) for file_id in (2, 4)),
        *((file_id, 2, "n", "int", 1, 0, 1) for file_id in (2, 4)),
        (3, 1, "Time", "string", 1, 0, 4097),
        (3, 2, "N", "double", 1, 0, 3),
    ],
    "csv_dataset_schema": [
        ("weather", "time", "string", 1, 2),
        ("weather", "tavg", "string", 1, 3),
        *(("weather", name, "int", 1, 1) for name in MEASURES[1:]),
        ("tides", "time", "string", 3, 3),
        ("tides", "n", "double", 3, 3),
    ],
    "csv_schema_drift": [
        (3, "time", 2, "date", "string"),
        (3, "n", 2, "int", "double"),
    ],
    "csv_conform_types": [
        (1, 2, "k", 1, 2, 3, 4, 0, False),
        (1, 3, "k", N, *BLANKS, 1, False),
        (1, 5, N, 1, *BLANKS, 0, True),
        *((file_id, 2, "2020-01-01", N, *BLANKS, 0, False) for file_id in (2, 4)),
        (3, 2, OVERSIZED_STRING, N, *BLANKS, 0, False),
    ],
    "csv_quarantine": [
        (1, 3, "bad_number", "tavg", "k,NA,,,"),
        (1, 5, "too_few_fields", N, ",1"),
    ],
    "csv_header_check": [
        (1, [], [], [], True),
        *((file_id, MEASURES, [], ["n"], False) for file_id in (2, 3, 4)),
        (5, ["time", *MEASURES], [], [], False),
    ],
    "csv_dialect_check": [
        (1, ",", 5, True, 3, 1),
        *((file_id, ",", 2, True, 1, 0) for file_id in (2, 3, 4)),
        (5, N, 0, False, 0, 0),
    ],
    "csv_key_audit": [
        (1, 3, 1, 1, 1, False),
        *((file_id, 1, 0, 1, 0, True) for file_id in (2, 3, 4)),
    ],
    "csv_overlong_fields": [(3, 2, 1, "Time", 4097)],
    "csv_repeated_files": [(4, 2, 2, False)],
    "ingest_first_load": [
        (
            "weather-external",
            "weather",
            "Bangalore",
            1,
            3,
            ["string"] * 2 + ["int"] * 3,
        ),
        ("box", "tides", "A_B", 2, 1, ["date", "int"]),
        ("box", "tides", "a_b", 4, 1, ["date", "int"]),
    ],
    "ingest_result_messages": [
        (
            1,
            "weather",
            "Bangalore",
            BANGALORE,
            ["time", *MEASURES],
            [VARCHAR_TYPE] * 2 + ["int"] * 3,
        ),
        (2, "tides", "A_B", f"{TIDES}/A_B", ["time", "n"], ["date", "int"]),
        (3, "tides", "A_B", f"{TIDES}/A_B", ["Time", "N"], [VARCHAR_TYPE, "float"]),
        (4, "tides", "a_b", f"{TIDES}/a_b", ["time", "n"], ["date", "int"]),
    ],
    "save_result_files": [
        (
            "/weather-external/output/schema/weather/result.json",
            "weather",
            "Bangalore",
            BANGALORE,
        ),
        ("/box/output/schema/tides/result.json", "tides", "a_b", f"{TIDES}/a_b"),
    ],
    "landing_to_catalog": [
        ("weather", "bangalore", 1, BANGALORE, False),
        ("tides", "a_b", 2, f"{TIDES}/A_B", True),
    ],
    "target_name_collisions": [("tides", "a_b", 2, 2, 3, f"{TIDES}/A_B")],
}

CALLS = [
    ("create_schema", "New", N),
    ("create_schema", "NEW", N),
    ("create_external_table", "new", "t"),
    ("create_external_table", "weather", "A"),
    ("create_external_table", "weather", "b"),
    ("drop_schema_cascade", "OLD", N),
    ("recreate_schema", "old", N),
    ("create_schema", "", N),
    ("create_external_table", "gone", "t"),
]
MESSAGE_FIELDS = {
    1: ("weather", "A", "/p", "T (order int, gone bit)"),
    2: ("WEATHER", "a", "/q/", "T (order date, [load max] decimal(12,3))"),
    3: ("Fresh", "f", "/f", "no list"),
}
MESSAGES = {
    message_id: json.dumps(
        dict(zip(["schema_name", "table_name", "location", "query"], fields))
    )
    for message_id, fields in MESSAGE_FIELDS.items()
}
CREATE_TABLE_SQL = (
    "CREATE EXTERNAL TABLE [Weather].[a] ([order] bigint, [load max] decimal(12,3))"
    " WITH (LOCATION = '/p/', DATA_SOURCE = LAKE_STORE, FILE_FORMAT = LAKE_FILES)"
)

CATALOG_RESULTS = {
    "create_schemas_if_absent": [
        (1, "New", "created"),
        (2, "NEW", "exists"),
        (8, "", "invalid"),
    ],
    "create_tables_if_absent": [
        (3, "new", "t", "no_schema"),
        (4, "weather", "A", "exists"),
        (5, "weather", "b", "created"),
        (9, "gone", "t", "no_schema"),
    ],
    "drop_schemas_cascade": [(2, 1, "table", "old.t"), (2, 2, "schema", "old")],
    "recreate_schemas": [
        ("weather", "kept", 0, 2),
        ("old", "recreated", 1, 0),
        ("void", "kept", 0, 0),
    ],
    "catalog_replay_calls": [
        ("weather", "a", N),
        ("weather", "zed", N),
        ("weather", "b", 5),
        ("new", "t", 3),
    ],
    "schema_table_list": [(10, "a"), (11, "Zed")],
    "schema_table_counts": [
        (1, "Weather", 2, False, 4, 1),
        (2, "old", 1, False, 4, 1),
        (3, "void", 0, True, 4, 1),
    ],
    "table_at_rank": [(1, 10, "a", 4), (2, 13, "lost", 4), (4, 11, "Zed", 4)],
    "table_column_lists": [
        (
            10,
            2,
            0,
            "order bigint, load max decimal(12,3)",
            "order BIGINT, load max DECIMAL(12,3)",
        ),
        (11, 1, 1, N, N),
    ],
    "external_table_statements": [
        (10, "Weather", "a", CREATE_TABLE_SQL),
        (11, "Weather", "Zed", N),
        (12, "old", "t", N),
    ],
    "shared_locations": [("/p", 2, 2, 10)],
    "stale_locations": [(10, 2, "/p", "/q")],
    "declared_column_mismatches": [(10, 2, "order", "date", "bigint")],
    "table_alias_groups": [
        *(
            (*name, "/p", 3, 2)
            for name in [("weather", "a"), ("weather", "zed"), ("old", "t")]
        ),
        ("fresh", "f", "/f", 1, 1),
    ],
    "register_from_messages": [
        ("weather", "a", "/p/", N),
        ("weather", "zed", "/q", N),
        ("old", "t", "/p", N),
        ("fresh", "f", "/f", 3),
    ],
    "message_text_lines": [
        *((n, 1, doc) for n, doc in MESSAGES.items()),
        (4, 1, "{"),
        (4, 2, ""),
    ],
    "message_unpack": [
        *(
            (message_id, "ok", *fields, [])
            for message_id, fields in MESSAGE_FIELDS.items()
        ),
        (4, "malformed", N, N, N, N, []),
    ],
    "message_ddl_columns": [
        (1, 1, "order", "int"),
        (1, 2, "gone", "bit"),
        (2, 1, "order", "date"),
        (2, 2, "[load max]", "decimal(12,3)"),
    ],
    "message_schema_changes": [
        ("weather", "a", "order", "retyped", "int", "date"),
        ("weather", "a", "gone", "removed", "bit", N),
        ("weather", "a", "[load max]", "added", N, "decimal(12,3)"),
    ],
}

SKILLS = ["Maps", " maps ", "Hydrology"]
PEOPLE = [
    {"id": 7, "info": {"name": "Ila", "skills": SKILLS}, "age": 30},
    {"age": 1},
    5,
]

PEOPLE_RESULTS = {
    "people_shred": [(1, 1, 7, "Ila", N, 30, N, SKILLS), (2, 1, 7, N, N, N, BORN, N)],
    "people_skills": [
        *(
            (1, 1, ordinal, 7, "Ila", N, 30, N, skill)
            for ordinal, skill in enumerate(SKILLS, 1)
        ),
        (2, 1, 0, 7, N, N, N, BORN, N),
    ],
    "people_strict_rejects": [
        (1, 2, "missing_id"),
        (1, 3, "not_object"),
        (3, 0, "bad_document"),
    ],
    "people_length_check": [(1, 1, "skill", 3, "Hydrology", 9)],
    "people_upsert": [(7, N, N, N, BORN, 2, 2)],
    "people_skill_counts": [("maps", 2, 1), ("hydrology", 1, 1)],
    "json_path_profile": [
        ("$", "object", 3, 2),
        ("$", "number", 1, 1),
        ("$.id", "number", 1, 1),
        ("$.id", "string", 1, 1),
        ("$.age", "number", 2, 1),
        ("$.dob", "string", 1, 1),
        ("$.info", "object", 1, 1),
        ("$.info.name", "string", 1, 1),
        ("$.info.skills", "array", 1, 1),
        ("$.info.skills[*]", "string", 3, 1),
    ],
}

EXPECTED_RESULTS = READING_RESULTS | FILE_RESULTS | CATALOG_RESULTS | PEOPLE_RESULTS

# Expected contents of the tables each job writes, as (table, column, expected values).
SCHEMAS = ["Weather", "old", "void"]
TABLES = ["a", "Zed", "t", "lost"]
EXPECTED_STORED_VALUES = {
    "upsert_change_feed": [("changes", "update_id", [2, 2, 2, 2, 4, 5, 6])],
    "ingest_restart": [("loads", "update_rows", [4, 1, 1])],
    "external_table_scan": [("overlong_rows", "time", ["x" * 21])],
    "lake_rekey": [
        ("unreadable_rows", "tavg", [-999, 1]),
        ("repaired", "tavg", [10, 12, 18]),
    ],
    "ingest_first_load": [("databases", "name", ["weather", "tides"])],
    "ingest_result_messages": [("manifest", "file_id", [1, 2, 3, 4])],
    "landing_to_catalog": [
        ("silent_files", "reason", ["no_table_name"]),
        ("catalog_schemas", "name", [*SCHEMAS, "tides"]),
        ("catalog_tables", "name", [*TABLES, "Bangalore", "A_B"]),
    ],
    "create_schemas_if_absent": [("catalog_schemas", "name", [*SCHEMAS, "New"])],
    "create_tables_if_absent": [
        ("catalog_tables", "creation_query", [N, N, N, N, "query 5"])
    ],
    "drop_schemas_cascade": [
        ("catalog_schemas", "name", ["Weather", "void"]),
        ("catalog_tables", "name", ["a", "Zed", "lost"]),
    ],
    "recreate_schemas": [
        ("catalog_schemas", "name", SCHEMAS),
        ("catalog_tables", "name", ["a", "Zed", "lost"]),
    ],
    "catalog_replay_calls": [
        ("catalog_schemas", "name", [*SCHEMAS, "New"]),
        ("failed_calls", "call_id", [8, 9]),
    ],
    "schema_table_list": [("schema_tables", "table_id", [10, 11])],
    "register_from_messages": [
        ("quarantined_messages", "reason", ["malformed"]),
        ("catalog_schemas", "name", [*SCHEMAS, "Fresh"]),
        ("catalog_tables", "creation_query", [N, N, N, N, "no list"]),
    ],
    "people_strict_rejects": [
        ("quarantined_elements", "json_text", ['{"age":1}', "5", "[{"])
    ],
    "people_upsert": [("people", "id", [7])],
}


@pytest.fixture(scope="module")
def examples(tmp_path_factory) -> str:
    documents = [json.dumps(PEOPLE), '{"id": "7", "dob": "1987-06-19"}', "[{"]
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        lake_readings=LAKE_ROWS,
        reading_updates=UPDATES,
        landed_files=FILES,
        landed_lines=[
            (file[0], *line) for file in FILES for line in enumerate(FILES[file], 1)
        ],
        catalog_schemas=enumerate(SCHEMAS, start=1),
        catalog_tables=zip(
            range(10, 14), TABLES, [1, 1, 2, 9], ["/p/", "/q", "/p", "/r"]
        ),
        table_columns=[
            (10, 2, "load max", "DecimalType(12,3)"),
            (10, 1, "order", "LongType()"),
            (11, 1, "x", "NullType"),
        ],
        catalog_calls=[
            (i, at(i), *call, f"query {i}") for i, call in enumerate(CALLS, start=1)
        ],
        result_messages=[
            *((i, at(i), MESSAGES[i]) for i in (1, 2, 3, 3)),
            (4, at(4), "{\r\n\n"),
        ],
        people_docs=[(i, at(i), documents[i - 1]) for i in (1, 1, 2, 3)],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_and_writes_expected_rows(spark, examples, tmp_path, name):
    accepts_output_dir = "output_dir" in inspect.signature(JOBS[name]).parameters

    result_df = JOBS[name](spark, examples, *[str(tmp_path)] * accepts_output_dir)

    assert_same_rows(result_df, EXPECTED_RESULTS[name], tolerance=1e-9)
    for table, column, values in EXPECTED_STORED_VALUES.get(name, []):
        assert_same_rows(
            TableStore(spark, str(tmp_path)).read(table).select(column), zip(values)
        )


def test_message_write_orders_columns_by_ordinal(spark, examples, tmp_path):
    first_row, *other_rows = sorted(
        JOBS["message_write"](spark, examples, str(tmp_path)).collect()
    )

    expected_columns = [("order", "LongType()"), ("load max", "DecimalType(12,3)")]
    assert json.loads(first_row.message) == {
        "schema_name": "Weather",
        "table_name": "a",
        "location": "/p/",
        "columns": [
            {"name": name, "type": data_type} for name, data_type in expected_columns
        ],
    }
    assert [row[1:5] for row in other_rows] == [
        ("Weather", "Zed", "/q", 1),
        ("old", "t", "/p", 0),
    ]
    assert list(tmp_path.rglob("*.json"))
