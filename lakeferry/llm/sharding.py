"""Assign records to weighted shards using rendezvous hashing.

Each shard gets a score that depends only on the key and that shard, and the key is assigned to the
highest-scoring shard. Adding a shard therefore moves records only into it, and removing one moves
only its own records. See Schindelhauer and Schomaker, "Weighted distributed hash tables"
(SPAA 2005).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    lit,
    log,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lakeferry.functions.names import column, columns
from lakeferry.llm.columns import hash_uniform
from lakeferry.operators.numbering import with_row_numbers
from lakeferry.operators.sizing import hot_key_limit
from lakeferry.sources.scratch import materialize

# Use enough hash buckets (lanes) to distribute rows evenly across the shuffle partitions.
_LANES_PER_PARTITION = 16

_LANE = ["shard", "lane"]
_ORDER = ["order", "key"]


def equal_weight_shards(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column, shards: Mapping[int, float]) -> Column:
    """Return the shard id for ``key``, distributing keys in proportion to the ``shards`` weights.

    Keys are hashed as strings, so widening an integer key's type does not change its shard. Null is
    a valid key.
    """
    if not shards or min(shards.values()) <= 0:
        raise ValueError("there must be a shard, and all weights must be positive")

    def score_shard(shard: Column, weight: Column) -> Column:
        score = log(hash_uniform(key.cast("string"), shard)) / weight
        return struct(score.alias("amount"), shard.alias("shard"))

    weights = [float(weight) for weight in shards.values()]
    return array_max(zip_with(lit(list(shards)), lit(weights), score_shard))["shard"]


def assign_shards(
    df: DataFrame,
    shards: Mapping[int, float],
    key: str = "doc_id",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and the ``spread_by`` columns, which gives each shard a
    deterministic pseudorandom order. The hash's leading bits split every shard into buckets (the
    ``lane`` column) that are numbered in parallel, each offset by the row count of the preceding
    buckets. A bucket skewed by a hot key is split across multiple tasks.

    Duplicate rows get consecutive slots in the same shard, existing ``shard`` or ``slot`` columns
    are replaced, and empty input gives an empty result. ``df`` is scanned more than once, first to
    count its rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(
        1, (_LANES_PER_PARTITION * num_partitions // max(len(shards), 1)).bit_length()
    )
    bucketed_df = df.select(
        struct(*columns(df.drop("shard", "slot").columns)).alias("row"),
        column(key).alias("key"),
        xxhash64(column(key).cast("string"), *columns(spread_by)).alias("order"),
        rendezvous_shard(column(key), shards).alias("shard"),
    ).withColumn("lane", shiftrightunsigned("order", 64 - bucket_bits))

    offset = _count_preceding_rows(Window.partitionBy("shard").orderBy("lane"))
    # The bucket count is bounded by the shard and partition counts, regardless of input size.
    buckets = materialize(
        bucketed_df.groupBy(*_LANE).count().withColumn("start", offset), "lanes"
    )
    total_rows, max_bucket_rows = buckets.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    skew_threshold = max(hot_key_limit(df), total_rows // num_partitions)

    non_skewed_df = bucketed_df.join(
        broadcast(buckets.filter(col("count") < skew_threshold)), _LANE
    )
    bucket_window = Window.partitionBy(*_LANE).orderBy(*_ORDER)
    numbered_df = non_skewed_df.withColumn("place", row_number().over(bucket_window))
    if max_bucket_rows >= skew_threshold:
        # Skewed buckets share one row number sequence, so subtract the rows of the preceding ones.
        offset = col("start") - _count_preceding_rows(Window.orderBy(*_LANE))
        skewed_buckets = buckets.filter(col("count") >= skew_threshold).withColumn(
            "start", offset
        )
        skewed_df = bucketed_df.join(broadcast(skewed_buckets), _LANE)
        numbered_df = numbered_df.unionByName(
            with_row_numbers(skewed_df, [*_LANE, *_ORDER], "place")
        )
    return numbered_df.select(
        "row.*", "shard", (col("start") + col("place") - 1).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - col("count")
