"""Tests for order-dependent operators against plain Python reference implementations."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date

from lakeferry.operators.history import version_history
from lakeferry.operators.running import with_preceding_non_null, with_preceding_sum
from lakeferry.operators.series import find_consecutive_day_runs, aggregate_by_day
from lakeferry.operators.sizing import HOT_KEY_ROWS
from tests.support import assert_same_rows, at, create_dataframe

EPOCH = datetime.date(1970, 1, 1)


def _date_from_epoch_day(epoch_day: int) -> datetime.date:
    return EPOCH + datetime.timedelta(epoch_day)


@pytest.fixture(scope="module")
def readings() -> list[tuple[str, int, int]]:
    """Return (station, epoch day, value) rows spanning the epoch, from sparse to gap-free."""
    rng = random.Random(5)
    return [
        (str(density), day, rng.choice([0] * 30 + [1, 2]))
        for density in (0.01, 0.3, 0.9, 1.0)
        for day in range(-200, 200)
        for _ in range(2)
        if rng.random() < density
    ]


def _create_readings_df(spark, readings):
    df = create_dataframe(spark, "station string, day int, value int", readings)
    return df.withColumn("day", date_from_unix_date("day"))


def test_aggregate_by_day_sums_per_station_and_day(spark, readings):
    totals = defaultdict(int)
    for station, day, value in readings:
        totals[station, _date_from_epoch_day(day)] += value

    daily_df = aggregate_by_day(
        _create_readings_df(spark, readings), ["station"], "value", F.sum
    )

    assert_same_rows(daily_df, [(*key, total) for key, total in totals.items()])


@pytest.mark.parametrize("limit", [None, 0])
def test_consecutive_day_runs_span_blocks_and_break_at_excluded_days(
    spark, readings, limit
):
    excluded_days = {
        row[:2] for row in readings if limit is not None and row[2] > limit
    }
    days = sorted({row[:2] for row in readings} - excluded_days)
    starts = [
        (station, _date_from_epoch_day(day))
        for station, day in days
        if (station, day - 1) not in days
    ]
    ends = [
        _date_from_epoch_day(day)
        for station, day in days
        if (station, day + 1) not in days
    ]

    exclude_condition = None if limit is None else col("value") > limit
    runs_df = find_consecutive_day_runs(
        _create_readings_df(spark, readings), ["station"], exclude_condition
    )

    assert_same_rows(
        runs_df, [(*start, end) for start, end in zip(starts, ends, strict=True)]
    )


@pytest.mark.parametrize(
    "hot_key_rows", [100, 100_000], ids=["hot keys", "no hot keys"]
)
def test_version_history_starts_new_version_on_value_change(spark, hot_key_rows):
    rng = random.Random(2)
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, hot_key_rows)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = ["hot"] * 10 + ["warm"] * 8 + [None, *"abcdefgh"]
    updates = [
        (rng.choice(keys), rng.choice([None, 1]), at(rng.randrange(150)), update_id)
        for update_id in range(900)
    ]
    updates_by_key, expected = defaultdict(dict), []
    for key, value, time, _ in updates:
        updates_by_key[key][time] = value
    for key in updates_by_key.keys() - {None}:
        runs = itertools.groupby(sorted(updates_by_key[key]), updates_by_key[key].get)
        values, starts = zip(*((value, next(times)) for value, times in runs))
        periods = zip(values, starts, [*starts[1:], None])
        expected += [
            (key, version, *period) for version, period in enumerate(periods, start=1)
        ]

    updates_df = create_dataframe(
        session, "k string, v int, t timestamp_ntz, n int", updates
    )

    assert_same_rows(version_history(updates_df, ["k"], ["v"], "t", "n"), expected)


def test_running_aggregates_carry_across_range_partitions(cluster_like):
    rng = random.Random(4)
    rows = [
        (rng.choice("hhhab"), n, rng.choice([None] * 20 + [1, 5])) for n in range(600)
    ]
    seen, expected = defaultdict(list), []
    for group, row_id, value in rows:
        expected.append(
            (row_id, sum(seen[group]), seen[group][-1] if seen[group] else None)
        )
        seen[group] += [value] if value else []

    df = create_dataframe(cluster_like, "g string, n int, v int", rows)
    df = with_preceding_sum(df, ["g"], ["n"], total=col("v"))
    df = with_preceding_non_null(df, ["g"], ["n"], last=col("v"))

    assert_same_rows(df.select("n", "total", "last"), expected)
