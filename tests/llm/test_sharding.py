import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from lakeferry.llm import jobs
from lakeferry.llm.sharding import (
    assign_shards,
    equal_weight_shards,
    rendezvous_shard,
    write_shards,
)
from tests.llm import corpus
from tests.support import assert_same_rows, collect_rows


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert_same_rows([(row.shard, row.slot) for row in rows], expected_slots)


def test_shard_sizes_follow_weights_and_resharding_minimizes_movement(spark):
    layouts = [{0: 1, 1: 2, 5: 5}, {0: 1, 1: 2, 5: 5, 9: 2}, {0: 1, 5: 5}]
    shard_columns = (rendezvous_shard(col("id"), layout) for layout in layouts)
    assignments = collect_rows(spark.range(20_000).select(*shard_columns))
    for column, weights in zip(zip(*assignments), layouts):
        for shard, count in Counter(column).items():
            assert count == pytest.approx(
                20_000 * weights[shard] / sum(weights.values()), abs=300
            )
    assert all(
        after_scale_out in (shard, 9) for shard, after_scale_out, _ in assignments
    )
    assert all(
        after_scale_in == shard
        for shard, _, after_scale_in in assignments
        if shard != 1
    )


def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, cluster_like, tmp_path
):
    rows = [(i if i % 3 else 7, f"text {i}", None, None) for i in range(1500)]
    rows += corpus.edge_case_documents()
    sharded_df, reordered_df = (
        assign_shards(
            docs.withColumn("slot", lit("stale")),
            equal_weight_shards(4),
            spread_by=["text"],
        )
        for docs in (
            corpus.documents(spark, rows),
            corpus.documents(cluster_like, rows[::-1]),
        )
    )
    assert sharded_df.count() == len(rows)
    assert_same_rows(sharded_df, collect_rows(reordered_df))
    corpus.assert_conflicting_columns_preserved(sharded_df)
    corpus.assert_no_python_udfs(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_contiguous_slots(collect_rows(spark.read.parquet(str(tmp_path / "shards"))))


def test_slot_assignment_for_skewed_key_is_distributed_across_tasks(cluster_like):
    skewed_key = when(col("id") % 3 > 0, col("id")).alias("doc_id")
    docs = cluster_like.range(30_000, numPartitions=12).select(skewed_key)
    sharded_df = assign_shards(
        corpus.with_conflicting_columns(docs), equal_weight_shards(4)
    )
    rows = collect_rows(
        sharded_df.select("doc_id", "shard", "slot", spark_partition_id().alias("task"))
    )
    assert (
        len(rows) == 30_000 and max(Counter(row.task for row in rows).values()) < 5000
    )
    assert_contiguous_slots(rows)
    (shard, first_slot), *_, last_assignment = sorted(
        (row.shard, row.slot) for row in rows if row.doc_id is None
    )
    assert last_assignment == (shard, first_slot + 9999)
    corpus.assert_conflicting_columns_preserved(sharded_df)
    corpus.assert_no_python_udfs(sharded_df)


def test_job_reports_sizes_and_checksums(spark, tmp_path):
    rows = corpus.edge_case_documents()
    corpus.documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_rows(jobs.document_shards(spark, str(tmp_path)))
    contents = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (i, len(content) + 1, zlib.crc32(content), "key") for i, content in contents
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert_contiguous_slots(result)
    assert all(row.grown_shard in (row.shard, 16) for row in result)


def test_accepts_empty_input_and_rejects_empty_shard_layout(spark):
    assert (
        assign_shards(corpus.documents(spark, []), equal_weight_shards(3)).count() == 0
    )
    with pytest.raises(ValueError):
        assign_shards(corpus.documents(spark, []), {})
