"""Exact top-k inner product search, with vectors bucketed by L2 norm.

An inner product is bounded by the product of the two norms. Once a query has k results, a bucket
can only improve them if its cosine similarity to the query meets a local threshold. A threshold
above 1 skips the bucket, a high one enables coordinate pruning, and a low one prunes by norm only.
The remaining candidates are scored exactly. See Teflioudi, Gemulla and Mykytiuk, "LEMP: fast
retrieval of large entries in a matrix product" (SIGMOD 2015).

The same bound reduces shuffle volume. Items are sorted by norm and split into blocks. Each query
gets an initial score threshold from the highest-norm items and is sent only to the blocks that
could meet that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from lakeferry.llm.columns import long_array
from lakeferry.llm.workers import ship_package
from lakeferry.operators.numbering import with_row_numbers
from lakeferry.sources.scratch import materialize

# Start a new bucket when norms fall below this fraction of the bucket's maximum, or it is full.
_LENGTH_RATIO, _BUCKET_ROWS = 0.9, 1024
# At or above this cosine threshold, a query's largest coordinates prune more than norms do.
_COORDINATE_COSINE, _FOCUS_COORDINATES = 0.75, 4
# Above this candidate density, one matrix multiplication is cheaper than per-pair dot products.
_DENSE_SHARE = 1 / 32
# Widen bounds by more than any rounding error so valid results and ties are never pruned.
_SLACK = 1e-6
# Maximum vector components per task, applied separately to items and queries (16 MiB each).
_TILE_COMPONENTS = 2**21
_QUERIES_AT_ONCE = 512
_LONG = np.iinfo(np.int64)


def top_k_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    block_rows: int = 2**15,
    queries_per_task: int = 2**15,
) -> DataFrame:
    """Return the top ``k`` items by inner product for each query, or all if there are fewer.

    Both inputs have ``vec_id`` and an integer array ``vector``. The result has ``query_id``, a
    1-based ``rank``, ``vec_id`` and the exact ``score``, clamped to the int64 range. Ties go to the
    smaller ID, and items with the same ID as the query are excluded. Each task processes at most
    ``block_rows`` items and about ``queries_per_task`` queries, or fewer if vectors are wide or
    other tasks would be idle. Larger tiles mean each vector is shuffled fewer times.

    Rows with a null ID, vector or component are ignored. Vectors with fewer dimensions are
    zero-padded. Duplicate items are ranked separately. Queries are deduplicated by ID, keeping the
    lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(items.sparkSession)
    sorted_df = with_row_numbers(
        _prepare_vectors(items), [desc("length"), "vec_id"], "place"
    )
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    item_count, width = sorted_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    max_tile_rows = max(_TILE_COMPONENTS // (width or 1), 1)
    block_rows = min(block_rows, max_tile_rows, item_count // num_partitions + 1)
    queries_per_task = min(queries_per_task, max_tile_rows)
    sorted_df = sorted_df.withColumn(
        "block", expr(f"CAST((place - 1) DIV {block_rows} AS int)")
    )
    max_norm_rows = sorted_df.groupBy("block").agg(F.max("length")).collect()
    block_norms = np.array([norm for _, norm in sorted(max_norm_rows)])
    seed_items = sorted_df.filter(col("place") <= 8 * k).toArrow()

    deduped_df = (
        _prepare_vectors(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    seeded_df = materialize(
        _with_initial_thresholds(deduped_df, seed_items, block_norms, k), "queries"
    )
    queries_per_block = np.zeros(len(block_norms) + 1, np.int64)
    for num_blocks, count in seeded_df.groupBy("blocks").count().collect():
        queries_per_block[:num_blocks] += count
    num_salts = long_array(-(-queries_per_block // queries_per_task))[col("block")]

    query_tiles = (
        seeded_df.filter(col("blocks") > 0)
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("lane", pmod(xxhash64("vec_id"), num_salts))
    )
    item_salt = explode(when(num_salts > 0, sequence(lit(0), num_salts - 1)))
    item_tiles = sorted_df.select("vec_id", "vector", "block", item_salt.alias("lane"))

    def search_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        block = _Vectors.of(item_table)
        return pa.concat_tables(
            _TopKSearch(_Vectors.of(batch), batch["threshold"].to_numpy(), k)
            .scan(block)
            .results()
            for batch in _iter_query_batches(query_table)
        )

    tiles = query_tiles.groupBy("block", "lane").cogroup(
        item_tiles.groupBy("block", "lane")
    )
    scores_df = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _iter_query_batches(
    queries: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield one or more query batches, each small enough to score a bucket in one matrix."""
    for start in range(0, max(len(queries), 1), _QUERIES_AT_ONCE):
        yield queries.slice(start, _QUERIES_AT_ONCE)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(is_valid).select(
        col("vec_id").cast("bigint"),
        col("vector").cast("array<bigint>"),
        sqrt(squared_norm).alias("length"),
    )


def _with_initial_thresholds(
    queries: DataFrame, seed_items: pa.Table, block_norms: np.ndarray, k: int
) -> DataFrame:
    """Add an initial top-k ``threshold`` and the number of leading ``blocks`` that may meet it."""
    broadcast_data = queries.sparkSession.sparkContext.broadcast(
        (seed_items, block_norms)
    )

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Vectors.of(broadcast_data.value[0])
        norms = broadcast_data.value[1]
        for batch in chain.from_iterable(map(_iter_query_batches, batches)):
            search = _TopKSearch(
                _Vectors.of(batch), np.full(len(batch), -np.inf), k
            ).scan(items)
            block_counts = np.searchsorted(
                -norms, -search.least_lengths(), side="right"
            )
            batch = batch.append_column("threshold", pa.array(search.thresholds))
            yield batch.append_column("blocks", pa.array(block_counts, pa.int32()))

    schema = "vec_id bigint, vector array<bigint>, threshold double, blocks int"
    return queries.mapInArrow(add_thresholds, schema)


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> _Vectors:
        sizes = np.asarray(pc.list_value_length(batch["vector"]))
        values = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
        values[np.arange(values.shape[1]) < sizes[:, None]] = pc.list_flatten(
            batch["vector"]
        )
        return cls(
            np.asarray(batch["vec_id"]),
            values,
            np.linalg.norm(values.astype(float), axis=1),
        )

    def __getitem__(self, indices: np.ndarray) -> _Vectors:
        return _Vectors(self.ids[indices], self.values[indices], self.lengths[indices])

    def with_width(self, width: int) -> _Vectors:
        """Truncate or zero-pad to ``width`` dimensions, preserving the original norms."""
        padding = max(0, width - self.values.shape[1])
        values = np.pad(self.values[:, :width], ((0, 0), (0, padding)))
        return _Vectors(self.ids, values, self.lengths)

    def axis_angles(self) -> np.ndarray:
        return np.arccos(
            np.clip(self.values / np.maximum(self.lengths, 1)[:, None], -1, 1)
        )

    def buckets(self) -> Iterator[_Vectors]:
        """Yield buckets of vectors with similar norms, in descending norm order."""
        order = np.lexsort((self.ids, -self.lengths))
        while len(order):
            norms = self.lengths[order[:_BUCKET_ROWS]]
            size = np.count_nonzero(norms >= _LENGTH_RATIO * norms[0])
            yield self[order[:size]]
            order = order[size:]


class _TopKSearch:
    """Track the running top-k items and score thresholds for a batch of queries."""

    def __init__(self, queries: _Vectors, thresholds: np.ndarray, k: int):
        self.queries = queries
        self.thresholds = thresholds.astype(float)
        self.k = k
        # Rows: query index, item ID, score.
        self._best = np.empty((3, 0), np.int64)
        # Rows: ID and score of each query's k-th item.
        self._last = np.full((2, len(thresholds)), _LONG.max)

    def least_lengths(self) -> np.ndarray:
        """Return the minimum item norm needed to meet each query's threshold."""
        return self.thresholds / np.maximum(self.queries.lengths, 1) * (1 - _SLACK)

    def scan(self, items: _Vectors) -> _TopKSearch:
        for bucket in items.with_width(self.queries.values.shape[1]).buckets():
            min_norms = self.least_lengths()
            min_cosines = min_norms / max(bucket.lengths[0], 1)
            active_idx = np.flatnonzero(min_cosines <= 1)
            if not len(active_idx):
                break
            candidates = bucket.lengths >= min_norms[active_idx, None]
            should_prune = min_cosines[active_idx] >= _COORDINATE_COSINE
            if should_prune.any():
                prune_idx = active_idx[should_prune]
                candidates[should_prune] &= _coordinate_pruning_mask(
                    self.queries[prune_idx], bucket, min_cosines[prune_idx]
                )
            candidates &= self.queries.ids[active_idx, None] != bucket.ids
            queries = self.queries[active_idx]
            thresholds = self.thresholds[active_idx]
            query_idx, item_idx, scores = _products(
                queries, bucket, candidates, thresholds
            )
            self._admit(np.stack([active_idx[query_idx], bucket.ids[item_idx], scores]))
        return self

    def results(self) -> pa.Table:
        query_idx, ids, scores = self._best
        return pa.table(
            {"query_id": self.queries.ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _admit(self, matches: np.ndarray) -> None:
        # Duplicate vectors can produce thousands of ties, so drop losing ties before sorting.
        kth_ids, kth_scores = self._last[:, matches[0]]
        loses_tie = (matches[2] == kth_scores) & (matches[1] > kth_ids)
        merged = np.hstack([self._best, matches[:, ~loses_tie]])
        merged = merged[:, np.lexsort((merged[1], ~merged[2], merged[0]))]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        self._best = merged[:, ranks < self.k]
        query_idx, ids, scores = merged[:, ranks == self.k - 1]
        self.thresholds[query_idx], self._last[:, query_idx] = scores, (ids, scores)


def _coordinate_pruning_mask(
    queries: _Vectors, bucket: _Vectors, min_cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of the query-item pairs that pass coordinate pruning.

    Two vectors' angles to any axis differ by at most the angle between the vectors.
    """
    max_angles = np.arccos(min_cosines)[:, None] + _SLACK
    query_angles = queries.axis_angles()
    item_angles = bucket.axis_angles().T
    mask = np.ones((len(queries.ids), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(query_angles - math.pi / 2))[
        :, :_FOCUS_COORDINATES
    ].T:
        query_axis_angles = query_angles[np.arange(len(axes)), axes]
        mask &= np.abs(item_angles[axes] - query_axis_angles[:, None]) <= max_angles
    return mask


def _products(
    queries: _Vectors, bucket: _Vectors, candidates: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, item indices and exact scores of candidates meeting their threshold.

    Doubles are exact as long as no partial sum can exceed 2 ** 53.
    """
    dtype = float if queries.lengths.max() * bucket.lengths[0] < 2**52 else object
    left = queries.values.astype(dtype)
    right = bucket.values.astype(dtype)
    if np.count_nonzero(candidates) > _DENSE_SHARE * candidates.size:
        matrix = left @ right.T
        if dtype is float:
            candidates = candidates & (matrix >= thresholds[:, None])
        query_idx, item_idx = np.divmod(np.flatnonzero(candidates), len(right))
        products = matrix[query_idx, item_idx]
    else:
        query_idx, item_idx = np.nonzero(candidates)
        products = np.einsum("ij,ij->i", left[query_idx], right[item_idx])
    scores = np.clip(products, _LONG.min, _LONG.max).astype(np.int64)
    meets_threshold = scores >= thresholds[query_idx]
    return (
        query_idx[meets_threshold],
        item_idx[meets_threshold],
        scores[meets_threshold],
    )
