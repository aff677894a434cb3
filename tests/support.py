"""Helpers for writing input tables, querying them with DuckDB and comparing results."""

from __future__ import annotations

import datetime
import math
from collections import Counter, namedtuple
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def at(hours: float) -> datetime.datetime:
    """Return the timestamp at an offset of ``hours`` from 2024-01-01 00:00."""
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=hours)


def _build_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    rows = list(rows)
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python workers."""
    return spark.createDataFrame(_build_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _build_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str | Path, table_name: str) -> list[tuple]:
    """Read an input table as a list of named tuples."""
    return collect_rows(pq.read_table(f"{folder}/{table_name}.parquet"))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of named tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    Row = namedtuple("Row", table.column_names, rename=True)
    return [
        Row(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


def run_sql(folder: str | Path, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{pattern}'")
        return connection.sql(statement).to_arrow_table()


def _normalize_nan(value):
    if isinstance(value, dict):
        return _normalize_nan(list(value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_nan, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 0.0,
) -> None:
    """Assert rows match in any order, counting duplicates, with floats within ``tolerance``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_counts, expected_counts = (
        Counter(map(_normalize_nan, rows)) for rows in (actual, expected)
    )
    extra, missing = (
        sorted(c.elements(), key=_sort_key)
        for c in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing), f"surplus {extra[:4]}, lacking {missing[:4]}"

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=0, abs=tolerance)
            if isinstance(value, float)
            else value
        )

    for row, expected_row in zip(extra, missing):
        assert list(row) == list(
            map(approx_if_float, expected_row)
        ), f"got {row}, expected {expected_row}"


def get_parquet_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``folder`` to its modification time in nanoseconds."""
    files = Path(str(folder).removeprefix("file:")).rglob("*.parquet")
    return {path: path.stat().st_mtime_ns for path in files}
