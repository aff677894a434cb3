"""Shared fixtures for the Spark session and the input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lakeferry.operators.sizing import BROADCAST_BYTES, HOT_KEY_ROWS
from lakeferry.session import build_session
from tests import odd_rows
from tests.support import read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow one retry per task, as on a cluster that loses an executor.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a zone with daylight saving to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
            # The tests run thousands of short queries, for which the C1 JIT compiler is fastest.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that forces shuffle joins and skew handling even on small tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(BROADCAST_BYTES, "0")
    session.conf.set(HOT_KEY_ROWS, "1000")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Return a directory of the smallest samples plus edge cases, or ``TEST_TABLES`` if set."""
    if "TEST_TABLES" in os.environ:
        return str(samples / os.environ["TEST_TABLES"])
    tables = {
        name: [*read_rows(samples / "sf0.001", name), *rows]
        for name, rows in odd_rows.TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)
