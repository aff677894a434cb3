"""Tests that listing, reading and writing text files in tasks matches Spark's built-in I/O."""

from __future__ import annotations

from pyspark.sql.functions import posexplode

from lakeferry.sources import files, small_files, text_files
from tests.support import assert_same_rows, create_dataframe, collect_rows

# The invalid UTF-8 is synthetic test data.
FILE_CONTENTS = {
    "box/staging/d/a+b é%20.csv": b"\xef\xbb\xbfone\r\ntwo\rthree\n\n\xff\x0b\xc2\x85\r\r\nlast",
    "_box/staging/.d/_sub/deep/k=v/b.csv": b"\n",
    "box/staging/d/_k=v.csv": b"seen\n",
    "box/staging/d/sub/_skipped/c.csv": b"hidden\n",
    "box/staging/d/.c.csv": b"hidden\n",
    "box/staging/d/c.csv._COPYING_": b"hidden\n",
    "box/staging/d/empty.csv": b"",
    "box/staging/loose.csv": b"outside\n",
}


def test_small_file_listing_and_reading_match_spark(spark, tmp_path):
    for path, content in FILE_CONTENTS.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    expected = collect_rows(text_files.list_files(spark, f"{tmp_path}/*/staging/*/*"))
    scanned_df = text_files.number_lines(
        text_files.scan_files(spark, [f.path for f in expected])
    )

    files_df = small_files.list_files(spark, f"file:{tmp_path}", "*/staging/*").filter(
        "is_small"
    )
    lines_df = small_files.read_files(files_df).select(
        "path", "modified_at", posexplode("lines")
    )

    assert_same_rows(files_df.drop("is_small"), expected)
    expected_lines_df = scanned_df.selectExpr(
        "path", "modified_at", "line_no - 1", "binary(line)"
    )
    assert_same_rows(lines_df, collect_rows(expected_lines_df))


def test_checksummed_file_is_readable_after_overwrite(spark, tmp_path):
    files.write_text(spark, f"{tmp_path}/old.txt", "earlier")
    rows = [("/old.txt", 2, "b"), ("/old.txt", 1, "a"), ("/new.txt", 1, None)]
    lines_df = create_dataframe(spark, "path string, line_no int, line string", rows)

    text_files.write_files(lines_df, str(tmp_path))

    assert_same_rows(
        spark.read.text(str(tmp_path), wholetext=True), [("a\nb\n",), ("\n",)]
    )
