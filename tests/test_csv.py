"""Tests for CSV parsing, type inference and validation."""

from __future__ import annotations

import itertools
from collections import defaultdict

from pyspark.sql.functions import col, transform

from lakeferry.functions import csv_fields, text_types
from lakeferry.plans import csv_checks
from lakeferry.sources.store import TableStore
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    read_rows,
    collect_rows,
    write_tables,
)


def _generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_field_splitting_matches_reference_parser(spark):
    lines = [*_generate_all_strings('a," ', 6), '"a,b"' * 20_000 + ",c"]

    parsed_df = create_dataframe(spark, "line string", zip(lines)).select(
        "line",
        transform(csv_fields.split_raw_fields(col("line")), csv_fields.field_value),
    )

    assert_same_rows(
        parsed_df, [(line, brute_force.split_fields(line)) for line in lines]
    )


def test_type_conversion_and_inference_are_consistent(spark):
    int_boundaries = [
        str(limit + offset)
        for limit in (2**31, 2**63, -(2**31), -(2**63))
        for offset in (-1, 0)
    ]
    timestamps = [
        "2020-02-29",
        "2021-02-29",
        "2020-02-29 23:59:59",
        "2020-02-29 24:00:00",
        "2020-2-9",
    ]
    texts = [
        *_generate_all_strings("1-.e ", 5)[1:],
        *int_boundaries,
        *timestamps,
        "tRuE",
        "false ",
        "NaN",
        "1\n",
    ]
    text_col = col("text")

    typed_df = create_dataframe(spark, "text string", zip(texts)).select(
        text_col,
        text_types.preferred_type(text_types.compatible_type_mask(text_col)).alias(
            "preferred"
        ),
        *(
            text_types.convert(text_col, data_type).alias(data_type)
            for data_type in text_types.TYPES
        ),
    )

    def build_expected_row(text: str) -> tuple:
        values = (
            brute_force.read_value(text, data_type) for data_type in text_types.TYPES
        )
        return (text, brute_force.infer_type([text]), *values)

    assert_same_rows(typed_df, map(build_expected_row, texts))


def test_every_row_is_either_accepted_or_quarantined(spark, data_dir, tmp_path):
    lines = read_rows(data_dir, "landed_lines")
    files_with_header = {line.file_id for line in lines if line.line_no == 1}

    quarantined_df = csv_checks.csv_quarantine(spark, data_dir, str(tmp_path)).drop(
        "reason", "bad_column"
    )

    expected = [
        line
        for line in lines
        if line.file_id in files_with_header and line.line_no > 1 and line.line
    ]
    accepted_df = TableStore(spark, str(tmp_path)).read("screened_rows", {"accepted"})
    assert_same_rows(
        accepted_df.select(*quarantined_df.columns).unionByName(quarantined_df),
        expected,
    )


def test_first_line_with_date_or_number_is_not_detected_as_header(spark, tmp_path):
    first_lines = ["01-01-2024,,,,", "2024/01/01 10:00;NA", "k\t1.5", "time|level 2"]
    input_dir = write_tables(
        tmp_path,
        landed_files=[(i, at(i), None, None, None) for i in range(5)],
        landed_lines=[(i, 1, line) for i, line in enumerate(first_lines)],
    )

    dialects = csv_checks.csv_dialect_check(spark, input_dir).select(
        "delimiter", "has_header"
    )

    expected = [(",", False), (";", False), ("\t", False), ("|", True), (None, False)]
    assert_same_rows(dialects, expected)


def test_only_sparse_columns_are_scanned_beyond_the_sample(spark, tmp_path):
    lines = ["dense,thin", "NA,2020-01-01", *(f"{i}," for i in range(10_000))]
    input_dir = write_tables(
        tmp_path, landed_lines=[(1, *line) for line in enumerate(lines, 1)]
    )

    inferred_columns = csv_checks.sampled_schema_inference(spark, input_dir).drop(
        "header"
    )

    assert_same_rows(inferred_columns, [(1, "dense", "int"), (2, "thin", "date")])


def test_sampled_schema_parses_nearly_all_values_and_covers_sparse_columns(
    spark, data_dir, tmp_path
):
    dense_lines = [
        "n,x",
        *(f"{i},{i}.5" if i % 1000 else "NA,1" for i in range(20_000)),
    ]
    sparse_lines = ["n,rare,blank", "1,2020-01-01,", *(f"{i},," for i in range(20_000))]
    lines = [
        *read_rows(data_dir, "landed_lines"),
        *((-10, line_no, line) for line_no, line in enumerate(dense_lines, start=1)),
        *((-11, line_no, line) for line_no, line in enumerate(sparse_lines, start=1)),
    ]
    headers = {file_id: line for file_id, line_no, line in lines if line_no == 1}
    rows_by_header = defaultdict(list)
    for file_id, line_no, line in lines:
        if line_no > 1 and line:
            rows_by_header[headers.get(file_id)].append(brute_force.split_fields(line))

    input_dir = write_tables(tmp_path, landed_lines=lines)
    inferred_columns = collect_rows(
        csv_checks.sampled_schema_inference(spark, input_dir)
    )

    column_names = {
        header: brute_force.split_fields(header) for header in headers.values()
    }
    assert_same_rows(
        [column[:3] for column in inferred_columns],
        {
            (header, *column)
            for header in column_names
            for column in enumerate(column_names[header], start=1)
        },
    )
    for header, ordinal, _, data_type in inferred_columns:
        values = [
            text
            for row in rows_by_header[header]
            for text in row[ordinal - 1 : ordinal]
            if text
        ]
        parsed_count = sum(
            brute_force.read_value(text, data_type) is not None for text in values
        )
        full_scan_type = brute_force.infer_type(values)
        assert parsed_count >= 0.95 * len(values)
        assert text_types.TYPES.index(data_type) <= text_types.TYPES.index(
            full_scan_type
        )
        assert values or data_type == "string"
