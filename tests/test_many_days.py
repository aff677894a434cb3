"""Windows over daily series scale by adding partitions, keeping partition size bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from lakeferry.jobs import JOBS
from lakeferry.readings import aggregate_daily_measure, read_lake
from tests.support import at, write_tables

STATIONS, DAYS, TASK_ROWS = 600, 10, 200


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.lakeferry.taskRows", str(TASK_ROWS))
    return session


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    readings = [
        (f"s{station}", f"{at(24 * day):%Y-%m-%d}", day, None, None, day % 2)
        for station in range(STATIONS)
        for day in range(DAYS)
    ]
    return write_tables(tmp_path_factory.mktemp("readings"), lake_readings=readings)


def _get_partition_sizes(df: DataFrame) -> list[int]:
    sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    return [size for _, size, _ in sizes_df.collect()]


def test_rain_training_data_is_partitioned_by_row_count(session, tables):
    sizes = _get_partition_sizes(
        aggregate_daily_measure(read_lake(session, tables), "prcp", F.max)
    )

    assert sum(sizes) == STATIONS * DAYS and max(sizes) < 2 * TASK_ROWS
    assert JOBS["rain_next_day"](session, tables).count() == STATIONS * (DAYS - 1)


def test_temperature_anomalies_have_bounded_partition_sizes(session, tables):
    sizes = _get_partition_sizes(JOBS["temperature_anomalies"](session, tables))

    assert sum(sizes) == STATIONS * DAYS and max(sizes) < 2 * TASK_ROWS
