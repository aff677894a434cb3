"""Connected components by graph contraction.

Each iteration merges every node into its lowest-ranked neighbour (possibly itself), producing a
smaller graph, until no edges remain. Ranking by node value contracts stars and dense clusters
immediately, but can be slow on chains. After an iteration that fails to halve the edge count, nodes
are instead ranked by a newly seeded hash. This removes a constant fraction of nodes in expectation
and keeps the iteration count logarithmic. See Boegeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from lakeferry.operators.joins import lookup_join
from lakeferry.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``edges`` with non-null columns ``a`` and ``b``.

    Returns ``node`` and ``component``, a representative node of its component. Nodes that only
    have self-loops are excluded.
    """
    edges = materialize(_normalize_edges(edges), "edges")
    contractions = []
    edge_count = edges.count()
    seed = None
    while edge_count:
        representatives_df = materialize(
            _select_representatives(edges, seed), "leaders"
        )
        contractions.append(representatives_df)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives_df), "b", representatives_df
        )
        edges = materialize(_normalize_edges(edges), "edges")
        prev_edge_count = edge_count
        edge_count = edges.count()
        seed = None if 2 * edge_count <= prev_edge_count or seed else len(contractions)

    labels_df = contractions.pop() if contractions else edges.toDF("node", "component")
    for representatives_df in reversed(contractions):
        labels_df = _relabel_nodes(representatives_df, "component", labels_df)
    return materialize(labels_df, "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_df = edges.filter(col("a") != col("b"))
    return non_loop_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int | None) -> DataFrame:
    def rank_by_hash(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    representative = (
        F.min("a")
        if seed is None
        else F.min(least(rank_by_hash("a"), rank_by_hash("b")))["node"]
    )
    endpoints_df = edges.withColumn("node", explode(array("a", "b")))
    return endpoints_df.groupBy("node").agg(representative.alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component label, if it has one."""
    lookup_df = labels_df.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    joined_df = lookup_join(df, lookup_df, [node_col], "left")
    return joined_df.withColumn(node_col, coalesce("_label", node_col)).select(
        *df.columns
    )
