"""Tests for CLI and streaming ingestion of CSV files from a landing area."""

from __future__ import annotations

import gzip
import json
import os
import re
from pathlib import Path

import pytest

from lakeferry.cli import main
from lakeferry.jobs import JOBS
from lakeferry.lake.landing import load_landing_area
from lakeferry.lake.layouts import WEATHER_LAYOUT
from lakeferry.lake.loader import Lake
from lakeferry.sources.store import TableStore
from lakeferry.sources.text_files import number_lines, scan_text
from lakeferry.streaming.landing import watch_landing_area
from tests.support import assert_same_rows, get_parquet_mtimes, read_rows

HEADER = "time,tavg,tmin,tmax,prcp"


def write_landing_file(root: Path, path: str, mtime_days: int, *lines: str) -> None:
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("\r\n".join(lines) + "\r\n")
    os.utime(file, (mtime_days * 86400, mtime_days * 86400))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f'"line, {number}"' if number % 7 else "" for number in range(1, 500)]
    write_landing_file(tmp_path, "a+b é.txt", 1, *lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = scan_text(session.read, str(tmp_path))

    numbered_df = number_lines(lines_df)

    assert lines_df.rdd.getNumPartitions() > 1
    assert_same_rows(numbered_df.select("line_no", "line"), enumerate(lines, start=1))
    assert numbered_df.first()["path"].endswith("/a+b é.txt")


def test_load_file_creates_table_upserts_and_rejects_ambiguous_keys(
    spark, tmp_path, capsys
):
    path = "your-storage-account-name/weather-external/staging/weather/Bangalore.csv"
    load_args = [
        "load-file",
        str(tmp_path / "lake"),
        f"{tmp_path}/{{account}}/{{container}}",
    ]

    write_landing_file(
        tmp_path,
        path,
        1,
        HEADER,
        "01-01-1990,22.9,19.1,28.4,",
        "02-01-1990,21.7,,26.5,0.0",
    )
    main(load_args)
    message = json.loads(capsys.readouterr().out)
    write_landing_file(
        tmp_path,
        path,
        2,
        HEADER,
        "02-01-1990,,16.0,26.5,0.0",
        "03-01-1990,21,16.4,26.5,1.2",
    )
    main(
        [
            *load_args,
            "--file-name",
            "",
            "--input-path-prefix",
            "weather-external/any/weather",
        ]
    )
    write_landing_file(
        tmp_path, path, 3, HEADER, "01-01-1990,1,1,1,1", "01-01-1990,2,2,2,2"
    )
    with pytest.raises(SystemExit, match="ambiguous_keys"):
        main(load_args)
    main(["show-table", str(tmp_path / "lake"), "WEATHER", "BANGALORE"])

    assert message["location"] == "/weather-external/output/delta/weather/Bangalore"
    assert [column["type"] for column in message["columns"]] == [
        "varchar(4096)",
        *["float"] * 4,
    ]
    assert capsys.readouterr().out.endswith("3 rows\n")
    assert_same_rows(
        spark.sql("SELECT * FROM WEATHER.BANGALORE"),
        [
            ("01-01-1990", 22.9, 19.1, 28.4, None),
            ("02-01-1990", None, 16.0, 26.5, 0.0),
            ("03-01-1990", 21.0, 16.4, 26.5, 1.2),
        ],
    )


def test_streaming_and_batch_loads_share_landing_area(spark, tmp_path, capsys):
    def open_lake() -> Lake:
        return Lake(TableStore(spark, str(tmp_path / "lake")), WEATHER_LAYOUT)

    landing_dir = tmp_path / "area"
    write_landing_file(
        landing_dir, "box/staging/weather/A_B.csv", 400, HEADER, "k,2,,,", ",2,,,"
    )
    write_landing_file(
        landing_dir, "box/staging/weather/Other.csv", 400, HEADER, "k,3,,,"
    )
    watch_landing_area(open_lake(), str(landing_dir)).awaitTermination()
    write_landing_file(
        landing_dir, "box/staging/weather/A.B.csv", 1, HEADER, "k,1,,,", "m,1,,,"
    )
    main(["watch-area", str(tmp_path / "lake"), str(landing_dir)])
    mtimes_before = get_parquet_mtimes(tmp_path / "lake/box/output/delta/weather/A_B")

    write_landing_file(
        landing_dir, "box/staging/weather/Other.csv", 401, HEADER, "k,4,,,"
    )
    main(["load-area", str(tmp_path / "lake"), str(landing_dir), "--weather"])

    assert "| loaded|    1|" in capsys.readouterr().out
    assert (
        mtimes_before
        and mtimes_before.items() <= get_parquet_mtimes(tmp_path / "lake").items()
    )
    assert_same_rows(
        open_lake().rows().select("table_name", "time", "tavg"),
        [("A_B", "k", 2.0), ("A_B", None, 2.0), ("A_B", "m", 1.0), ("Other", "k", 4.0)],
    )

    result_args = ["--result-dir", str(tmp_path / "registered.parquet")]
    main(["announce", str(tmp_path / "lake"), str(tmp_path / "catalog"), *result_args])
    assert sorted(row.table_name for row in read_rows(tmp_path, "registered")) == [
        "a_b",
        "other",
    ]


def test_already_loaded_files_are_not_reread(spark, tmp_path):
    lake = Lake(TableStore(spark), WEATHER_LAYOUT)
    landing_dir = tmp_path / "area"
    old_file = landing_dir / "box/staging/weather/Old.gz"
    write_landing_file(landing_dir, "box/staging/weather/Old.gz", 1)
    old_file.write_bytes(gzip.compress(f"{HEADER}\nk,1,,,\n".encode()))
    os.utime(old_file, (86400, 86400))
    load_landing_area(lake, str(landing_dir))

    # Deliberately corrupt the file: plain text with a .gz extension would fail if read again.
    write_landing_file(
        landing_dir, "box/staging/weather/Old.gz", 1, "no longer compressed"
    )
    write_landing_file(landing_dir, "box/staging/weather/New.csv", 2, HEADER, "k,2,,,")
    assert [load_landing_area(lake, str(landing_dir)) for _ in range(2)] == [1, 0]

    assert_same_rows(
        lake.rows().select("table_name", "tavg"), [("Old", 1.0), ("New", 2.0)]
    )


def test_jobs_can_be_listed_and_run(spark, data_dir, tmp_path, capsys):
    main(["jobs"])
    main(
        [
            "run",
            "resolve_run_paths",
            data_dir,
            "--result-dir",
            str(tmp_path / "runs.parquet"),
        ]
    )

    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert len(read_rows(tmp_path, "runs")) == len(read_rows(data_dir, "landed_files"))
    with pytest.raises(SystemExit, match="--result-dir"):
        main(["run", "resolve_run_paths", data_dir, "--output-dir", str(tmp_path)])


def test_every_job_is_documented():
    text = (Path(__file__).parents[1] / "docs/jobs.md").read_text()

    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(JOBS)


def test_job_parameters_can_be_set(spark, data_dir, tmp_path):
    run_args = [
        "run",
        "hottest_days",
        data_dir,
        "--result-dir",
        str(tmp_path / "hottest.parquet"),
    ]

    main([*run_args, "--set", "places=2"])

    assert {row.place for row in read_rows(tmp_path, "hottest")} == {1, 2}
    with pytest.raises(SystemExit, match="places"):
        main([*run_args, "--set", "days=2"])
