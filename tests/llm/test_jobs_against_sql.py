"""Check that each corpus job with a SQL equivalent matches that query's result in DuckDB."""

import duckdb
import pytest

from lakeferry.llm import jobs_sql
from lakeferry.llm.jobs import JOBS
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "name", [name for name in JOBS if hasattr(jobs_sql, name.upper())]
)
def test_job_matches_its_sql(spark, samples, name):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table()

    actual = JOBS[name](spark, str(data_dir)).toArrow()

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))
