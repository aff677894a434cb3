"""Sketch-based estimates for planning merges and setting validation thresholds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lakeferry.operators.bloom import BloomTable
from lakeferry.operators.keys import has_non_null_key
from lakeferry.readings import KEY, MEASURES, read_lake, read_updates

# 2**13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
_SKETCH_BITS = 13

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key counts per station for the lake, the updates and the merged result.

    The merged count uses the union of two HyperLogLog sketches, which avoids shuffling keys.
    """

    def build_sketches(df: DataFrame, alias: str) -> DataFrame:
        # Hash the key because the sketch ignores empty strings, which are valid keys.
        key_hash = when(has_non_null_key(KEY), xxhash64("time"))
        return df.groupBy("station").agg(
            hll_sketch_agg(key_hash, _SKETCH_BITS).alias(alias)
        )

    def estimate_cardinality(sketch: Column) -> Column:
        return zeroifnull(hll_sketch_estimate(sketch))

    lake = read_lake(spark, data_dir)
    updates = read_updates(spark, data_dir)
    sketches = build_sketches(lake, "stored").join(
        build_sketches(updates, "delivered"), "station", "full"
    )
    stored_hll = col("stored")
    update_hll = col("delivered")
    merged_hll = coalesce(hll_union(stored_hll, update_hll), stored_hll, update_hll)
    return sketches.select(
        "station",
        estimate_cardinality(stored_hll).alias("stored_keys"),
        estimate_cardinality(update_hll).alias("update_keys"),
        estimate_cardinality(merged_hll).alias("merged_keys"),
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each measure's finite values per station.

    These help set thresholds for range checks. Each estimate is an observed value with a
    relative rank error of at most 0.05%.
    """

    def summarize_measure(measure: str) -> Column:
        finite_value = when(F.abs(measure) < math.inf, col(measure))
        quantiles = percentile_approx(
            finite_value, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        return struct(
            lit(measure).alias("measure"),
            count(finite_value).alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )

    by_station = read_lake(spark, data_dir).groupBy("station")
    summaries = by_station.agg(
        array(*map(summarize_measure, MEASURES)).alias("summaries")
    )
    return summaries.select("station", inline("summaries")).filter(
        col("value_count") > 0
    )


def approx_match_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming keys as definite inserts or possible matches.

    Uses a Bloom filter of the stored keys, so there are no false negatives. The false positive
    rate is at most about 0.5%.
    """
    lake = read_lake(spark, data_dir)
    bloom_filter = BloomTable.build(
        lake.filter(has_non_null_key(KEY)), KEY, expected_keys=lake.count()
    )
    updates_by_key = (
        read_updates(spark, data_dir).filter(has_non_null_key(KEY)).groupBy(*KEY)
    )
    return bloom_filter.probe(
        updates_by_key.agg(count("*").alias("update_rows")), "maybe_stored"
    )
