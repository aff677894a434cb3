"""Tests for keyed merge semantics, using handwritten and randomized data."""

from __future__ import annotations

import random

import pytest

from lakeferry.operators.merge import AmbiguousMatchError, merge_latest, upsert
from lakeferry.operators.merge_preview import change_feed
from lakeferry.operators.ordered_merge import OrderedMerge
from lakeferry.operators.sizing import BROADCAST_BYTES
from lakeferry.plans import merges
from lakeferry.sources.store import TableStore
from lakeferry.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    get_parquet_mtimes,
    create_dataframe,
    read_rows,
    collect_rows,
    write_tables,
)

SCHEMA = "k string, v int, w int"


def test_upsert_updates_matched_and_inserts_unmatched_rows(spark):
    target_df = create_dataframe(
        spark, SCHEMA, [("a", 1, 1), ("b", 2, 2), ("b", 3, 3), (None, 9, 9)]
    )
    updates_df = create_dataframe(
        spark, SCHEMA, [("b", 7, None), ("c", 8, 8), ("c", 8, 9), (None, 5, 5)]
    )

    unchanged = [("a", 1, 1), (None, 9, 9)]
    updated = [("b", 7, None)] * 2
    inserted = [("c", 8, 8), ("c", 8, 9), (None, 5, 5)]
    assert_same_rows(
        upsert(target_df, updates_df, ["k"]), unchanged + updated + inserted
    )


def test_upsert_rejects_multiple_updates_for_existing_key(spark):
    target_df = create_dataframe(spark, SCHEMA, [("a", 1, 1)])

    with pytest.raises(AmbiguousMatchError, match="'k': 'a'"):
        upsert(
            target_df,
            create_dataframe(spark, SCHEMA, [("a", 2, 2), ("a", 2, 2)]),
            ["k"],
        )


def test_upsert_matches_columns_by_name(spark, caplog):
    target_df = create_dataframe(spark, "k string, v double", [("a", 1.5)]).toDF(
        "the.key", "max `v`"
    )
    updates_df = create_dataframe(spark, "w int, v int, k string", [(0, 2, "a")]).toDF(
        "w", "MAX `V`", "the.key"
    )

    assert_same_rows(upsert(target_df, updates_df, ["the.key"]), [("a", 2.0)])
    assert "['w']" in caplog.text
    with pytest.raises(ValueError, match="lack the columns"):
        upsert(target_df, updates_df.select("w", "`the.key`"), ["the.key"])


def test_merge_latest_is_the_same_with_and_without_broadcast(spark, cluster_like):
    target_rows = [
        ("a", 1, None),
        ("a", 2, None),
        ("", 3, None),
        ("z", 4, 8),
        (None, 5, None),
    ]
    update_rows = [
        ("a", 6, 1),
        ("a", None, 2),
        ("", 7, 3),
        ("A", 8, 4),
        ("z", 9, 5),
        (None, 5, 6),
    ]
    unchanged = [("z", 4, 8), (None, 5, None)]
    expected = [
        ("a", None, 2),
        ("a", None, 2),
        ("", 7, 3),
        ("A", 8, 4),
        (None, 5, 6),
        *unchanged,
    ]

    for session in (spark, cluster_like):
        target_df = create_dataframe(session, SCHEMA, target_rows)
        updates_df = create_dataframe(session, SCHEMA, update_rows)
        assert_same_rows(
            merge_latest(target_df, updates_df, ["k"], ["w"], keep_newer=True), expected
        )


@pytest.mark.parametrize(
    "settings",
    [
        pytest.param({}, id="broadcast"),
        pytest.param({BROADCAST_BYTES: "1200"}, id="filtered"),
        pytest.param({BROADCAST_BYTES: "0"}, id="shuffled"),
    ],
)
def test_merge_and_change_feed_are_consistent_across_join_strategies(spark, settings):
    rng = random.Random(11)
    session = spark.newSession()
    for setting in settings.items():
        session.conf.set(*setting)

    def generate_rows(keys: range) -> list[tuple]:
        choices = [None] * 9 + ["hot"] * 20 + [str(key) for key in keys]
        return [(rng.choice(choices), rng.choice([None, 1]), seq) for seq in range(150)]

    target_rows = [row[:2] for row in generate_rows(range(60))]
    update_rows = generate_rows(range(30, 90))
    latest = {key: value for key, value, _ in update_rows if key is not None}
    expected = [
        *((key, latest.get(key, value)) for key, value in target_rows),
        *(
            (key, value)
            for key, value in latest.items()
            if key not in dict(target_rows)
        ),
        *((key, value) for key, value, _ in update_rows if key is None),
    ]
    target_df = create_dataframe(session, "k string, v int", target_rows)
    updates_df = create_dataframe(session, SCHEMA, update_rows)

    changes = collect_rows(change_feed(target_df, updates_df, ["k"], ["w"]))

    removed = [(row.k, row.v) for row in changes if row.change_type == "before"]
    added = [(row.k, row.v) for row in changes if row.change_type != "before"]
    assert_same_rows(merge_latest(target_df, updates_df, ["k"], ["w"]), expected)
    assert_same_rows(target_rows + added, expected + removed)
    assert not set(removed) & set(added)


def _build_ordered_merge(spark, target_rows, update_rows, **options) -> OrderedMerge:
    target_df = create_dataframe(spark, SCHEMAS["lake_readings"], target_rows)
    updates_df = create_dataframe(spark, SCHEMAS["reading_updates"], update_rows)
    return OrderedMerge(
        target_df, updates_df, ["station"], "time", ["arrived_at"], **options
    )


def test_ordered_merge_matches_sequential_merge_on_random_batches(spark):
    rng = random.Random(7)

    def generate_reading(station: int) -> tuple:
        key = rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"[: 3 + station % 24]])
        return (str(station), key, rng.random(), None, None, None)

    target_rows = [
        generate_reading(station) for station in range(0, 200, 2) for _ in range(2)
    ]
    batches = [
        (at(batch / 3), station) for station in range(200) for batch in range(12)
    ]
    rows = [
        (arrival, *generate_reading(station))
        for arrival, station in batches
        for _ in range(5)
    ]
    updates = [(i, *row) for i, row in enumerate(rows)]
    expected_rows, expected_ledger = brute_force.merge_deliveries(target_rows, updates)

    merge = _build_ordered_merge(spark, target_rows, updates, replayed_claims=4)

    assert_same_rows(merge.merged(), expected_rows)
    assert_same_rows(merge.ledger(), expected_ledger)


def test_ordered_merge_resolves_long_chain_of_dependent_batches(spark):
    num_batches = 700
    keys = [
        (batch, key)
        for batch in range(num_batches)
        for key in (batch, batch, batch + 1)
    ]
    updates = [
        (i, at(batch), "s", str(key), *[0.0] * 4) for i, (batch, key) in enumerate(keys)
    ]

    rejected_df = _build_ordered_merge(spark, [], updates).refused

    assert_same_rows(
        rejected_df, [("s", at(batch)) for batch in range(1, num_batches, 2)]
    )


def test_batches_merge_in_order_and_rejected_updates_are_stored(
    spark, data_dir, tmp_path
):
    updates = read_rows(data_dir, "reading_updates")
    rows, ledger = brute_force.merge_deliveries(
        read_rows(data_dir, "lake_readings"), updates
    )
    rejected_batches = {entry[:2] for entry in ledger if entry[2] == "refused"}

    assert_same_rows(
        merges.upsert_batches_in_order(spark, data_dir, str(tmp_path)), rows
    )
    assert_same_rows(merges.upsert_batch_ledger(spark, data_dir), ledger)
    assert rejected_batches
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read("refused_updates"),
        [
            update
            for update in updates
            if (update.station, update.arrived_at) in rejected_batches
        ],
    )


@pytest.fixture
def two_months(tmp_path) -> str:
    return write_tables(
        tmp_path / "tables",
        lake_readings=[
            ("s", day, 1.0, None, None, None) for day in ("01-01-2020", "01-02-2020")
        ],
        reading_updates=[
            (1, at(0), "s", "01-02-2020", 2.0, None, None, None),
            (2, at(0), "t", "2020-03-01", 3.0, None, None, None),
        ],
    )


def test_upsert_rewrites_only_affected_month_partitions(spark, two_months, tmp_path):
    merges.upsert_partition_rewrite(spark, two_months, str(tmp_path / "store"))

    folders = TableStore(spark, str(tmp_path / "store")).folders("readings")
    versions = {
        folder.split("=")[-1]: int(folder.split("/")[-2][:8]) for folder in folders
    }
    assert versions == {"2020-01": 1, "2020-02": 2, "2020-03": 2}


def test_insert_if_absent_writes_only_new_rows_and_is_idempotent(
    spark, two_months, tmp_path
):
    input_mtimes = get_parquet_mtimes(two_months)
    for _ in range(2):
        result_df = merges.insert_if_absent(spark, two_months, str(tmp_path / "store"))

    assert_same_rows(
        result_df.select("tavg", "update_id"), [(1.0, None), (1.0, None), (3.0, 2)]
    )
    assert (
        spark.read.parquet(*map(str, get_parquet_mtimes(tmp_path / "store"))).count()
        == 1
    )
    assert get_parquet_mtimes(two_months) == input_mtimes


def test_merge_key_is_configurable(spark, two_months):
    merged_df = merges.upsert_merge(spark, two_months, keys=["station"])

    expected = [
        ("s", "01-02-2020", 2.0),
        ("s", "01-02-2020", 2.0),
        ("t", "2020-03-01", 3.0),
    ]
    assert_same_rows(merged_df.select("station", "time", "tavg"), expected)
