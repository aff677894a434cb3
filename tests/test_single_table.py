"""Tests for incrementally loading CSV files into a single table."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

import pytest

from lakeferry.cli import main
from lakeferry.lake.single_table import (
    BAD_LINES,
    MANIFEST,
    DuplicateKeyError,
    SingleTable,
)
from lakeferry.operators.conform import MissingColumnsError
from lakeferry.operators.merge import AmbiguousMatchError
from lakeferry.sources.store import TableStore
from tests.support import assert_same_rows


@pytest.fixture
def csv_file(tmp_path_factory):
    """Return a factory that writes lines to a new CSV file and returns its path."""

    def write_csv(*lines: str) -> str:
        path = tmp_path_factory.mktemp("delivery") / "rows.csv"
        path.write_text("\n".join(lines))
        return str(path)

    return write_csv


def test_incremental_loads_are_conformed_and_merged_or_rejected(
    spark, tmp_path, csv_file
):
    table = SingleTable(TableStore(spark, str(tmp_path)), "Rivers", "Weir")

    table.load(
        csv_file("time,level", "2020-01-01,1.5", "2020-01-01,2.5", "2020-01-02,3.5")
    )
    table.load(csv_file("LEVEL,note,Time", ",x,2020-01-01", "NA,y,2020-01-02", "7,z,"))
    with pytest.raises(AmbiguousMatchError):
        table.load(csv_file("time,level", "2020-01-02,8", "2020-01-02,9"))
    with pytest.raises(MissingColumnsError, match="level"):
        table.load(csv_file("time", "2020-01-03"))

    jan_1 = datetime.date(2020, 1, 1)
    jan_2 = datetime.date(2020, 1, 2)
    assert_same_rows(
        spark.table("RIVERS.WEIR"),
        [(jan_1, None), (jan_1, None), (jan_2, 3.5), (None, 7.0)],
    )
    bad_lines_df = table.store.read(BAD_LINES).drop("source")
    assert_same_rows(bad_lines_df, [(3, "bad_value", "NA,y,2020-01-02")])
    assert_same_rows(table.store.read(MANIFEST).select("good_rows"), [(3,), (2,)])


def test_inferred_types_widen_on_incremental_load(spark, csv_file):
    table = SingleTable(TableStore(spark), "rivers", "growing")
    header = "time,level,flow,gates"

    table.load(csv_file(header, "2020-01-01,30,1,2", "2020-01-02,31,1,2"))
    new_lines = [
        "2020-01-01 06:00:00,30.5,5000000000,",
        "2020-01-02,32,1,3",
        "2020-01-03,NA,1,0.5",
    ]
    message = json.loads(table.load(csv_file(header, *new_lines)))

    stored_df = spark.table("rivers.growing")
    day = datetime.datetime(2020, 1, 1)
    assert [dtype for _, dtype in stored_df.dtypes] == [
        "timestamp_ntz",
        "double",
        "bigint",
        "int",
    ]
    assert_same_rows(
        stored_df,
        [
            (day, 30.0, 1, 2),
            (day.replace(hour=6), 30.5, 5_000_000_000, None),
            (day.replace(day=2), 32.0, 1, 3),
        ],
    )
    assert_same_rows(table.store.read(BAD_LINES).select("line"), [(new_lines[2],)])
    assert "[flow] bigint" in message["query"]


def test_declared_types_are_not_widened(spark, csv_file):
    table = SingleTable(TableStore(spark), "rivers", "fixed")

    table.load(csv_file("time,level", "a,30"), "time string, level int")
    table.load(csv_file("time,level", "b,30.5"))

    assert_same_rows(table.rows(), [("a", 30)])
    assert_same_rows(table.store.read(BAD_LINES).select("line"), [("b,30.5",)])


def test_unique_keys_option_is_enforced_on_initial_load(spark, csv_file):
    table = SingleTable(TableStore(spark), "rivers", "strict", unique_keys=True)

    with pytest.raises(DuplicateKeyError, match="'twice'"):
        table.load(csv_file("time,level", "twice,1", "twice,1"))
    table.load(csv_file("time,level", "once,1", ",2", ",2"))

    assert_same_rows(table.rows(), [("once", 1), (None, 2), (None, 2)])


def test_declared_schema_maps_to_sql_types_in_external_table_ddl(spark, csv_file):
    table = SingleTable(TableStore(spark), "tide gauges", "Pier", keys=["site", "at"])
    schema = "site tinyint, at timestamp_ntz, `max.level` decimal(12,3)"
    path = csv_file("site;at;max.level", "7;2024-03-31 02:30:00;1.25")

    message = json.loads(table.load(path, schema, delimiter=";"))

    assert_same_rows(
        table.rows(), [(7, datetime.datetime(2024, 3, 31, 2, 30), Decimal("1.25"))]
    )
    assert message["query"].startswith(
        "CREATE EXTERNAL TABLE [tide gauges].[Pier]"
        " ([site] smallint, [at] datetime2, [max.level] decimal(12,3))"
    )


def test_name_conflict_keeps_first_registered_table(spark, csv_file, caplog):
    for key in ("first", "second"):
        SingleTable(TableStore(spark), "rivers", "contested").load(
            csv_file("time", key)
        )

    assert_same_rows(spark.table("rivers.contested"), [("first",)])
    assert "stays unregistered" in caplog.text


def test_load_uses_per_file_headers_and_quarantines_malformed_lines(
    spark, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text("time,tmin,tmax\na,1,9\na,2.0\n")
    (tmp_path / "in/2.csv").write_text("time,tmax,tmin\nb,9,1\nb,2,5,9,5\n")
    cli_args = ["load-table", str(tmp_path / "table"), "tides", "quay"]

    main([*cli_args, str(tmp_path / "in")])

    location = json.loads(capsys.readouterr().out)["location"]
    assert_same_rows(spark.read.parquet(location), [("a", 1, 9), ("b", 1, 9)])
    assert_same_rows(
        TableStore(spark, str(tmp_path / "table"))
        .read(BAD_LINES)
        .select("reason", "line"),
        [("too_few_fields", "a,2.0"), ("too_many_fields", "b,2,5,9,5")],
    )
    with pytest.raises(SystemExit, match="nothing to read at .*Absent.csv"):
        main([*cli_args, str(tmp_path / "Absent.csv")])
