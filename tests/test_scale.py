"""Operator scalability tests: skewed keys are split and query plans avoid bottlenecks."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    spark_partition_id,
    when,
    xxhash64,
)

from lakeferry.jobs import JOBS
from lakeferry.operators.components import connected_components
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.merge import merge_latest, upsert
from lakeferry.operators.numbering import with_row_numbers
from lakeferry.operators.sizing import BROADCAST_BYTES, fits_broadcast
from lakeferry.plans import climate, csv_checks, messages, people
from lakeferry.readings import ARRIVAL, KEY, read_lake, read_updates
from lakeferry.sources.scratch import shared_folder
from tests.support import get_parquet_mtimes, create_dataframe, collect_rows

NUM_ROWS = 90_000


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count_json_parses(df: DataFrame) -> int:
    """Count JSON parses in the optimized plan; the physical plan string omits some expressions."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def _create_skewed_df(session) -> DataFrame:
    """Create a DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return session.range(NUM_ROWS, numPartitions=12).select(
        key.alias("k"), xxhash64("id").alias("v")
    )


def _get_max_partition_size(df: DataFrame) -> int:
    sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in sizes_df.collect())


def test_lookup_join_splits_skewed_key_when_joining_an_aggregate(cluster_like):
    skewed_df = _create_skewed_df(cluster_like)
    counts_df = skewed_df.groupBy("k").count()

    assert _get_max_partition_size(skewed_df.join(counts_df, "k")) >= NUM_ROWS / 3
    assert (
        _get_max_partition_size(lookup_join(skewed_df, counts_df, ["k"])) < NUM_ROWS / 6
    )


def test_merge_splits_skewed_target_key_across_partitions(cluster_like):
    updates_df = _create_skewed_df(cluster_like).withColumn("turn", col("v"))

    merged_df = merge_latest(
        _create_skewed_df(cluster_like), updates_df, ["k"], ["turn"]
    )

    assert _get_max_partition_size(merged_df) < NUM_ROWS / 6


def test_upsert_splits_skewed_new_key_across_partitions(cluster_like):
    updates_df = _create_skewed_df(cluster_like)

    merged_df = upsert(updates_df.filter("k % 2 = 1"), updates_df, ["k"])

    assert merged_df.count() == NUM_ROWS
    assert _get_max_partition_size(merged_df) < NUM_ROWS / 6


def test_merge_deduplicates_updates_once_and_avoids_full_outer_join(
    cluster_like, samples
):
    input_dir = str(samples / "sf0.001")
    target_df = read_lake(cluster_like, input_dir)
    updates_df = read_updates(cluster_like, input_dir)

    plan = _get_physical_plan(merge_latest(target_df, updates_df, KEY, ARRIVAL))

    assert "LeftOuter" in plan and "LeftAnti" in plan
    assert "FullOuter" not in plan and "max_by" not in plan


def test_merge_broadcasts_small_updates(spark, samples):
    input_dir = str(samples / "sf0.001")

    merged_df = merge_latest(
        read_lake(spark, input_dir), read_updates(spark, input_dir), KEY, ARRIVAL
    )

    assert re.search(
        r"BroadcastHashJoin .* LeftOuter, BuildRight", _get_physical_plan(merged_df)
    )


def test_merge_prefilters_target_before_shuffle_for_larger_updates(spark):
    session = spark.newSession()
    # The updates exceed this broadcast threshold, but a filter built from their keys fits.
    session.conf.set(BROADCAST_BYTES, "30000")
    target_df = session.range(NUM_ROWS, numPartitions=3).selectExpr("id AS k", "0 AS v")
    updates_df = session.range(0, NUM_ROWS + 50, 50).selectExpr(
        "int(id) AS k", "1 AS v"
    )

    merged_df = merge_latest(target_df, updates_df, ["k"], ["v"])

    partition_stats = (
        merged_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("v")).collect()
    )
    assert sum(size for _, size, _ in partition_stats) == NUM_ROWS + 1
    assert sum(num_updated for *_, num_updated in partition_stats) == updates_df.count()
    assert (
        sum(size for _, size, num_updated in partition_stats if num_updated)
        < NUM_ROWS / 20
    )


def test_row_numbering_splits_duplicate_rows_across_tasks(cluster_like):
    numbered_df = with_row_numbers(_create_skewed_df(cluster_like).select("k"), ["k"])

    rows = sorted(
        collect_rows(numbered_df.select("row_no", "k", input_file_name().alias("file")))
    )
    assert [row.row_no for row in rows] == list(range(1, NUM_ROWS + 1))
    assert [row.k for row in rows] == sorted(row.k for row in rows)
    assert len({row.file for row in rows if row.k == 0}) > 1


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = [f"n{i}" for i in range(1500)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:800]
    star = nodes[800:1400]
    pairs = list(zip(nodes[1400::2], nodes[1401::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
    ]

    labels_df = connected_components(
        create_dataframe(spark, "a string, b string", edges)
    )

    components = defaultdict(list)
    for node, component in collect_rows(labels_df):
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_json_is_parsed_once_and_scans_are_pruned(spark, data_dir):
    assert _count_json_parses(people.people_shred(spark, data_dir)) == 1
    assert _count_json_parses(messages.message_unpack(spark, data_dir)) == 1
    assert "EqualTo(line_no,1)" in _get_physical_plan(
        csv_checks.csv_header_check(spark, data_dir)
    )

    hottest_days_plan = _get_physical_plan(climate.hottest_days(spark, data_dir))
    assert (
        "ReadSchema: struct<station:string,time:string,tmax:double>"
        in hottest_days_plan
    )
    assert "WindowGroupLimit" in hottest_days_plan


@pytest.mark.parametrize(
    ("value", "fits"),
    [
        ("array_repeat(1L, 100)", True),
        ("array_repeat(1L, 200)", False),
        ("struct(array_repeat('', 200))", False),
        ("struct(repeat('é', 400), CAST(NULL AS array<int>))", True),
        ("struct(repeat('é', 600), CAST(NULL AS array<int>))", False),
    ],
)
def test_fits_broadcast_uses_in_memory_size_of_nested_values(spark, value, fits):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "10000")
    assert fits_broadcast(session.range(10).selectExpr(f"{value} AS value"), 10) == fits


@pytest.mark.parametrize(
    "name", ["people_upsert", "landing_to_catalog", "catalog_replay_calls"]
)
def test_job_cleans_up_scratch_tables_after_commit(spark, data_dir, tmp_path, name):
    mtimes_before = get_parquet_mtimes(shared_folder(spark))
    result_df = JOBS[name](spark, data_dir, str(tmp_path))
    assert get_parquet_mtimes(shared_folder(spark)) == mtimes_before
    assert result_df.count() > 0
