"""Tests for the rows that a load passes to its table write tasks."""

from __future__ import annotations

from pyspark.sql.functions import struct, to_json

from lakeferry.lake import table_files
from lakeferry.plans import ingest
from tests.support import assert_same_rows, at, write_tables


def test_write_task_rows_omit_table_path_and_column_names(spark, tmp_path, monkeypatch):
    captured = []
    original_write_pieces = table_files.write_pieces

    def spy_write_pieces(df, *args):
        captured.extend(
            row_json for (row_json,) in df.select(to_json(struct("*"))).collect()
        )
        return original_write_pieces(df, *args)

    monkeypatch.setattr(table_files, "write_pieces", spy_write_pieces)
    input_dir = write_tables(
        tmp_path / "tables",
        landed_files=[(1, at(0), None, "box/gauges", "Weir.csv")],
        landed_lines=[(1, 1, "time,tavg,tmin,tmax,prcp"), (1, 2, "k,1,,3,4")],
    )

    outcomes_df = ingest.ingest_file_outcomes(spark, input_dir, f"{tmp_path}/far/away")

    assert (
        len(captured) == 1
        and "far/away" not in captured[0]
        and "tmax" not in captured[0]
    )
    assert_same_rows(outcomes_df.select("outcome", "good_rows"), [("created", 1)])
    stored_row = spark.read.parquet(
        f"{tmp_path}/far/away/box/output/delta/gauges/Weir"
    ).first()
    assert stored_row.asDict() == {
        "time": "k",
        "tavg": 1,
        "tmin": None,
        "tmax": 3,
        "prcp": 4,
    }
