"""Group near-duplicate documents using MinHash LSH with tensored banding.

A signature is a small collection of half-keys, and every pair of half-keys is the key of one hash
table. So 24 half-keys of 4 minhashes give 276 tables with 8 minhashes per key, using 96 minhashes
instead of 2,208. See Andoni and Indyk, "E2LSH 0.1 user manual" (2005), and Christiani, "Fast
locality-sensitive hashing frameworks for approximate near neighbor search" (SISAP 2019).

Two shingle sets match if they meet the Jaccard similarity threshold. The algorithm finds matches
without materializing all candidate pairs or truncating buckets:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Table keys are built only from half-keys shared with another set, as no others can collide.
3. Each bucket's pivot is the member whose half-keys are most frequent. Buckets with the same pivot
   merge into a neighbourhood, so every colliding pair shares one and each set is in only a few.
4. Each neighbourhood is partitioned into blocks of bounded size. One task compares the full shingle
   sets of a block and the pivot, and returns a spanning forest.
5. Members still not connected to the pivot are unmatched. Boilerplate text can skew a neighbourhood
   with many of them, in which case it is split by rare shingles into candidate groups such that no
   match spans two groups.
6. Unmatched members are compared with every block of their candidate group, as in step 4.
7. The connected components of the forests are the near-duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeferry.llm.batches import lengths_to_offsets, offsets_to_run_ids, slice_by_bytes
from lakeferry.llm.columns import join_lookup, unique_column_name
from lakeferry.llm.shingles import half_keys, find_component_roots, compute_shingle_sets
from lakeferry.llm.workers import ship_package
from lakeferry.operators.components import connected_components
from lakeferry.operators.joins import lookup_join, prefilter_by_keys
from lakeferry.sources.scratch import materialize

# Fixed cost per set, in shingles, when sizing blocks. Also bounds the small sets per block.
_SET_OVERHEAD = 512


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for MinHash near-duplicate detection.

    Documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent.

    A block holds about ``block_shingles`` shingles, and a neighbourhood is treated as skewed if its
    unmatched members fill more than ``crowd_blocks`` blocks. These two settings only control
    partitioning; neither causes a match between colliding sets to be missed.
    """

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 24
    hashes_per_half: int = 4
    block_shingles: int = 2**19
    crowd_blocks: int = 4
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in no hash table.

        With the default settings, this is 6e-5 at 0.8 and 4e-10 at 0.9.
        """
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** (self.half_keys - 1) * (
            1 - match_prob + self.half_keys * match_prob
        )


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    has one shingle; a text that is null or has no words has none and matches nothing.
    ``component_id`` is the smallest id reachable through matches, and a document is kept if that is
    its own id.

    Rows that share an id count as one document, but each is returned. A row with a null id matches
    nothing and is kept. Other columns are ignored, and empty input gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    signatures = materialize(_compute_signatures(texts, settings), "signatures")
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    unique_signatures = (
        signatures.filter(is_eligible)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            *(first(c).alias(c) for c in ("n_shingles", "halves")),
        )
    )
    unique_signatures = materialize(unique_signatures, "originals")
    members = materialize(_build_neighbourhoods(unique_signatures), "neighbourhoods")
    labels = connected_components(_find_verified_edges(members, texts, settings))

    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    groups = unique_signatures.join(
        lookup_join(labels, min_ids, ["component"]), "node", "left"
    )
    groups = groups.select("digest", coalesce("smallest", "node").alias("smallest"))
    component_id = when(is_eligible, col("smallest")).otherwise(col("doc_id"))
    return lookup_join(signatures, groups, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` marks as kept, unchanged.

    Rows that share an id are deduplicated to one with the maximum text, regardless of input order.
    """
    duplicates = (
        near_duplicate_groups(docs, settings)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter(col("doc_id").isNotNull() & (~col("kept") | (col("rows") > 1)))
    )
    duplicates = materialize(duplicates, "duplicates")
    lookup_col = unique_column_name(docs, "exception")
    flagged_docs = join_lookup(
        docs, col("doc_id").cast("bigint"), duplicates, lookup_col
    )
    unique_docs = flagged_docs.filter(col(lookup_col).isNull()).drop(lookup_col)
    if duplicates.filter("kept").isEmpty():
        return unique_docs
    duplicate_id_groups = (
        flagged_docs.filter(col(lookup_col)["kept"]).drop(lookup_col).groupBy("doc_id")
    )
    deduplicated = duplicate_id_groups.agg(
        max_by(struct("*"), struct("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def find_rare_shingle_edges(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return candidate edges that connect every matching pair in ``texts`` (``node``, ``text``).

    Shingles are ordered by descending document frequency. Matching sets share at least ``percent``
    percent of each set, so their last shared shingle is at least that far into both. For every
    shingle from that position on, a set is connected to the smallest node containing it, giving at
    most one edge per shingle. This is the prefix filter of Chaudhuri, Ganti and Kaushik, "A
    primitive operator for similarity joins in data cleaning" (ICDE 2006).
    """
    shingles = _explode_shingles(texts, settings)
    doc_frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("first")
    )
    shared_shingles = lookup_join(
        shingles, doc_frequencies.filter(col("holders") > 1), ["shingle"]
    )
    runs = shared_shingles.groupBy("node", "n_shingles", "holders", "first").count()
    frequency_window = Window.partitionBy("node", "n_shingles").orderBy(
        desc("holders"), "first"
    )
    runs = runs.withColumn("depth", F.sum("count").over(frequency_window))
    rare_runs = runs.filter(100 * col("depth") >= settings.percent * col("n_shingles"))
    return rare_runs.select(col("node").alias("a"), col("first").alias("b"))


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice] for row_slice in slice_by_bytes(batch["text"])
            ):
                shingle_sets = compute_shingle_sets(
                    rows["text"], settings.shingle_words
                )
                keys = half_keys(
                    shingle_sets,
                    settings.half_keys,
                    settings.hashes_per_half,
                    settings.seed,
                )
                offsets = np.arange(0, keys.size + 1, settings.half_keys, np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "n_shingles": list(map(len, shingle_sets)),
                        "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                        "halves": pa.ListArray.from_arrays(offsets, keys.reshape(-1)),
                    }
                )

    schema = "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>"
    return texts.mapInArrow(hash_batches, schema)


def _build_neighbourhoods(signatures: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``node`` in its LSH buckets, including itself."""
    node_half_keys = signatures.select(
        "node", "n_shingles", explode("halves").alias("half")
    )
    shared_half_keys = node_half_keys.groupBy("half").count().filter(col("count") > 1)
    candidates = (
        lookup_join(node_half_keys, shared_half_keys, ["half"])
        .groupBy("node", "n_shingles")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("typical"),
        )
    )
    remaining_half_keys = F.slice("halves", col("pos") + 2, size("halves"))
    entries = (
        candidates.select("*", posexplode("halves").alias("pos", "first"))
        .withColumn("second", explode(remaining_half_keys))
        .select(
            xxhash64("first", "second").alias("key"), "typical", "node", "n_shingles"
        )
    )
    buckets = entries.groupBy("key").agg(
        F.max(struct("typical", "node"))["node"].alias("pivot"),
        count("*").alias("size"),
    )
    members = lookup_join(entries, buckets.filter(col("size") > 1), ["key"])
    return members.select("pivot", "node", "n_shingles").distinct()


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return spanning forest edges for the verified matches within each neighbourhood."""
    texts = _get_member_texts(members, texts)
    block_counts = members.groupBy("pivot").agg(_block_count(settings).alias("blocks"))
    members = lookup_join(members, block_counts, ["pivot"])
    is_pivot = col("node") == col("pivot")
    block_ids = when(is_pivot, _all_block_ids("blocks")).otherwise(
        array(_block_id("blocks"))
    )
    tile_id = explode(block_ids).alias("tile")
    tiles = members.select("pivot", "node", is_pivot.alias("settled"), tile_id)
    forests = materialize(_build_spanning_forests(tiles, texts, settings), "forests")

    matched = forests.filter(col("root") == col("pivot")).distinct()
    multi_block_members = members.filter(col("blocks") > 1).join(
        matched, ["pivot", "node"], "left"
    )
    multi_block_members = multi_block_members.filter(~is_pivot).withColumn(
        "settled", col("root").isNotNull()
    )
    multi_block_members = materialize(multi_block_members, "large-neighbourhoods")
    if not multi_block_members.filter(~col("settled")).isEmpty():
        tiles = _build_unmatched_tiles(
            _with_candidate_groups(multi_block_members, texts, settings), settings
        )
        forests = forests.union(_build_spanning_forests(tiles, texts, settings))
    return forests.select(col("node").alias("a"), col("root").alias("b"))


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the ``text`` of each ``node``, deduplicating rows to avoid oversized tiles."""
    member_ids = members.select(col("node").alias("doc_id"))
    texts = prefilter_by_keys(texts, member_ids, ["doc_id"]).withColumnRenamed(
        "doc_id", "node"
    )
    texts = materialize(texts, "candidate-texts")
    if texts.groupBy("node").count().filter(col("count") > 1).isEmpty():
        return texts
    return materialize(texts.distinct(), "different-texts")


def _block_count(settings: MinHashSettings, strays_only: bool = False) -> Column:
    weight = col("n_shingles") + _SET_OVERHEAD
    effective_weight = (
        when(col("settled"), 0).otherwise(weight) if strays_only else weight
    )
    return ceil(F.sum(effective_weight) / settings.block_shingles)


def _block_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), count_col)


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _with_candidate_groups(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the ``members`` that may have a match, with their candidate group id in ``circle``.

    Matching members share a group. A neighbourhood that is not skewed stays a single group, because
    comparing its members is cheaper than splitting it.
    """
    is_skewed = _block_count(settings, strays_only=True) > settings.crowd_blocks
    skew_flags = materialize(
        members.groupBy("pivot").agg(is_skewed.alias("crowded")), "crowds"
    )
    if skew_flags.filter("crowded").isEmpty():
        return members.withColumn("circle", col("pivot"))

    members = lookup_join(members, skew_flags, ["pivot"])
    skewed_texts = lookup_join(
        texts, members.filter("crowded").select("node").distinct(), ["node"]
    )
    groups = connected_components(
        find_rare_shingle_edges(materialize(skewed_texts, "crowd-texts"), settings)
    )
    group_id = when(col("crowded"), col("component")).otherwise(col("pivot"))
    grouped_members = lookup_join(members, groups, ["node"], "left").withColumn(
        "circle", group_id
    )
    return materialize(
        grouped_members.dropna(subset="circle").drop("crowded", "component"), "circles"
    )


def _explode_shingles(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice] for row_slice in slice_by_bytes(batch["text"])
            ):
                shingle_sets = compute_shingle_sets(
                    rows["text"], settings.shingle_words
                )
                sizes = np.array([len(shingles) for shingles in shingle_sets])
                row_ids = offsets_to_run_ids(lengths_to_offsets(sizes))
                columns = [
                    rows["node"].take(row_ids),
                    sizes[row_ids],
                    np.concatenate(shingle_sets).view("i8"),
                ]
                yield pa.record_batch(columns, ["node", "n_shingles", "shingle"])

    return texts.mapInArrow(
        explode_batches, "node bigint, n_shingles bigint, shingle bigint"
    )


def _build_unmatched_tiles(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Build one tile per (unmatched block, member block) pair within each candidate group."""
    block_counts = members.groupBy("pivot", "circle").agg(
        _block_count(settings).alias("blocks"),
        _block_count(settings, strays_only=True).alias("stray_blocks"),
    )

    def make_tile_id(unmatched_block: Column, member_block: Column) -> Column:
        return xxhash64("circle", unmatched_block, member_block)

    member_tiles = transform(
        _all_block_ids("stray_blocks"), lambda b: make_tile_id(b, _block_id("blocks"))
    )
    unmatched_tiles = transform(
        _all_block_ids("blocks"), lambda b: make_tile_id(_block_id("stray_blocks"), b)
    )
    tile_ids = when(col("settled"), member_tiles).otherwise(
        array_union(member_tiles, unmatched_tiles)
    )
    groups_with_unmatched = block_counts.filter(col("stray_blocks") > 0)
    candidates = lookup_join(
        members.drop("blocks"), groups_with_unmatched, ["pivot", "circle"]
    )
    return candidates.select(
        "pivot", "node", "settled", explode(tile_ids).alias("tile")
    )


def _build_spanning_forests(
    tiles: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Map each unmatched ``node`` to its ``root`` in the tile, which is the pivot if reachable."""

    def build_forest(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        is_matched = tile["settled"].to_numpy()
        shingle_sets = compute_shingle_sets(
            tile["text"].combine_chunks(), settings.shingle_words
        )
        roots = find_component_roots(shingle_sets, is_matched, settings.percent)
        root_nodes = np.where(roots < 0, tile["pivot"][0].as_py(), nodes[roots])
        edges = pa.table({"pivot": tile["pivot"], "node": nodes, "root": root_nodes})
        return edges.filter(pa.array(~is_matched & (root_nodes != nodes)))

    non_blank_texts = texts.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    grouped_tiles = lookup_join(tiles, non_blank_texts, ["node"]).groupBy(
        "pivot", "tile"
    )
    return grouped_tiles.applyInArrow(
        build_forest, "pivot bigint, node bigint, root bigint"
    )
