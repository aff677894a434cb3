"""Find the batches that a sequence of merges would reject, without running the merges.

A batch is rejected if it has duplicates of a key that already exists, either in the original table
or from an earlier accepted batch. Each batch's status therefore depends on earlier batches. Only
keys duplicated within some batch matter, and a (batch, key) pair for such a key is called a
*claim*. Two steps alternate over the claims until every batch is resolved:

* replay a bounded number of each table's earliest claims in order, within a single row;
* for tables with more claims, use joins to resolve batches that depend on no unresolved batch.

The first step resolves nearly every table in one pass and shortens long dependency chains by
hundreds of batches at a time. The second distributes a skewed table across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_overlap,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from lakeferry.functions.names import column, columns
from lakeferry.operators.frames import union_all
from lakeferry.operators.joins import lookup_join
from lakeferry.sources.scratch import materialize

# Up to this rank, Spark applies the window group limit before the shuffle as well as after it.
MAX_REPLAYED_CLAIMS = 1000

_BATCH = ["table", "batch"]
_KEY = ["table", "key"]


def find_rejected_batches(
    claims_df: DataFrame,
    table: Sequence[str],
    key: str,
    order: Sequence[str],
    replayed_claims: int = MAX_REPLAYED_CLAIMS,
) -> DataFrame:
    """Return the ``table`` and ``order`` columns of every rejected batch.

    ``claims_df`` has those columns, the ``key``, and a ``repeated`` flag for keys duplicated in
    the batch. Existing target rows count as an initial batch with a null order and no duplicates.
    ``replayed_claims`` limits the work per task and does not affect the result.
    """
    claims_df = claims_df.select(
        struct(*columns(table)).alias("table"),
        struct(*columns(order)).alias("batch"),
        column(key).alias("key"),
        "repeated",
    )
    threshold = int(
        claims_df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    replayed_claims = max(1, min(replayed_claims, threshold))
    rejected_dfs = []
    while True:
        replayed_df = materialize(
            _replay_earliest(claims_df, replayed_claims), "replayed"
        )
        rejected_dfs.append(
            replayed_df.select("table", explode("refused").alias("batch"))
        )
        pending_df = replayed_df.filter(col("resume_at").isNotNull()).select(
            "table", "resume_at"
        )
        if pending_df.isEmpty():
            return union_all(rejected_dfs).select("table.*", "batch.*")

        remaining_df = lookup_join(claims_df, pending_df, ["table"]).drop("resume_at")
        remaining_df = lookup_join(remaining_df, rejected_dfs[-1], _BATCH, "left_anti")
        classified_df = materialize(
            _classify_claims(materialize(remaining_df, "claims")), "judged"
        )
        rejected_dfs.append(classified_df.filter("refused").select(*_BATCH).distinct())
        claims_df = classified_df.filter(~col("refused")).drop("refused")
        dupe_keys_df = claims_df.filter("repeated").select(*_KEY).distinct()
        claims_df = lookup_join(claims_df, dupe_keys_df, _KEY, "left_semi")


def _replay_earliest(claims_df: DataFrame, limit: int) -> DataFrame:
    """Replay each table's earliest batches, returning the rejected ones and any resume point."""
    row_number = F.row_number().over(Window.partitionBy("table").orderBy("batch"))
    batches_df = (
        claims_df.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .groupBy(*_BATCH)
        .agg(
            collect_list("key").alias("keys"),
            collect_list(when(col("repeated"), col("key"))).alias("repeats"),
            (F.max("place") == limit).alias("cut_off"),
        )
    )
    complete_batch = when(~col("cut_off"), struct("batch", "keys", "repeats"))
    tables_df = batches_df.groupBy("table").agg(
        sort_array(collect_list(complete_batch)).alias("batches"),
        F.max(when(col("cut_off"), col("batch"))).alias("resume_at"),
    )

    def build_state(existing_keys: Column, rejected: Column) -> Column:
        return struct(existing_keys.alias("stored"), rejected.alias("refused"))

    def merge(acc: Column, batch: Column) -> Column:
        existing_keys = acc["stored"]
        rejected = acc["refused"]
        return when(
            arrays_overlap(batch["repeats"], existing_keys),
            build_state(existing_keys, array_append(rejected, batch["batch"])),
        ).otherwise(build_state(concat(existing_keys, batch["keys"]), rejected))

    def empty_array(name: str) -> Column:
        return array().cast(ArrayType(claims_df.schema.toNullable()[name].dataType))

    result = aggregate(
        "batches", build_state(empty_array("key"), empty_array("batch")), merge
    )
    return tables_df.select("table", result["refused"].alias("refused"), "resume_at")


def _find_conflicting_batches(
    claims_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Return batches with duplicates of a key found in an earlier batch of ``reference_df``."""
    first_seen_df = reference_df.groupBy(*_KEY).agg(F.min("batch").alias("first"))
    dupes_df = lookup_join(claims_df.filter("repeated"), first_seen_df, _KEY)
    return dupes_df.filter(col("batch") > col("first")).select(*_BATCH).distinct()


def _classify_claims(claims_df: DataFrame) -> DataFrame:
    """Return the claims of rejected and unresolved batches, flagging the former as ``refused``.

    A batch is accepted if no earlier batch contains any of its duplicate keys, and rejected if an
    earlier accepted batch does. After this step, accepted batches can't affect unresolved ones.
    """
    conflicts_df = _find_conflicting_batches(claims_df, claims_df)
    accepted_df = lookup_join(claims_df, conflicts_df, _BATCH, "left_anti")
    rejected_df = _find_conflicting_batches(claims_df, accepted_df).withColumn(
        "refused", lit(True)
    )
    status_df = conflicts_df.join(rejected_df, _BATCH, "left").fillna(
        False, ["refused"]
    )
    return lookup_join(claims_df, status_df, _BATCH)
