"""Tests that tasks batch the files of small tables while tracking each row's source file."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from lakeferry.lake import table_files


def test_files_with_same_schema_share_bounded_batches(tmp_path):
    contents = [[1, 2], [3], [4, 5, 6], [7], [0.5], [1.5] * 25_000]
    paths = [f"{tmp_path}/{i}.parquet" for i in range(len(contents))]
    for path, values in zip(paths, contents):
        pq.write_table(pa.table({"v": values}), path)
    files = pa.record_batch(
        {table_files.COLUMNS: list("aaabbb"), table_files._FILE: paths}
    )

    batches = [
        (columns, list(file_indices), rows["v"].to_pylist())
        for columns, file_indices, rows in table_files._read_file_batches(files)
    ]

    assert batches == [
        ("a", [0, 0, 1, 2, 2, 2], [1, 2, 3, 4, 5, 6]),
        ("b", [3], [7]),
        ("b", [4] + [5] * 10_000, [0.5] + [1.5] * 10_000),
        ("b", [5] * 10_000, [1.5] * 10_000),
        ("b", [5] * 5_000, [1.5] * 5_000),
    ]
