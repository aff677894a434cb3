"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's target determines the expected number of copies of each of its documents, e.g. 1.4. The
integer part is always included, and the fractional parts are rounded in pairs: mass (expected word
count) moves randomly between two documents, preserving both expectations, until one is rounded up
or down. The other is then paired with the next document. Each node of a reduction tree processes a
bounded group this way and passes its one undecided document to its parent. Every step preserves the
total mass, so a source deviates from its target by at most half a document. See Deville and Tille,
"Unequal probability sampling without replacement through a splitting method" (Biometrika 1998).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lakeferry.llm.columns import join_lookup, hash_uniform, unique_column_name
from lakeferry.operators.frames import union_all
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.numbering import with_row_numbers
from lakeferry.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"

_INITIAL_PIVOTAL_STATE = (
    "named_struct('held', named_struct('unit', 0L, 'size', 0D, 'mass', 0D),"
    " 'winners', CAST(array() AS array<bigint>))"
)


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Return an expression that maps each source to its weight, or 0 if it is not listed."""
    weight = lit(0.0)
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return weight


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    index = ((col("place") - 1) % len(weights)).cast("int")
    return lit([float(value) for value in weights])[index]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Compute how many copies to sample of each row of ``docs`` (``doc_id``, ``source``, ``text``).

    A budget of ``share`` times the total word count is allocated to the sources by ``weight``, an
    expression over ``source``, ``source_size`` (word count) and ``place`` (1-based rank in code
    point order). Null or negative weights count as 0. Each target is capped at ``max_copies`` times
    the source's word count, and the excess is redistributed to the other sources by weight.

    Returns one row per input row with ``doc_id``, ``source``, ``size`` (word count), the source's
    ``source_size`` and ``target``, ``copies``, ``taken`` (sampled word count) and ``unit``
    (sampling unit ID).

    The result is deterministic for a given ``seed``, regardless of row order or partitioning. Null
    is treated as a separate source. Text that is null or has no words is never sampled. Rows with
    the same source and ID all count and share one sampling decision; the text is used as the key
    when the ID is null. Empty input returns an empty plan.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = zeroifnull(regexp_count("text", lit(_WORD))).cast("bigint")
    doc_sizes = docs.select(
        "doc_id", "source", word_count.alias("size"), _sampling_unit_id().alias("unit")
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    targets = materialize(
        _compute_source_targets(doc_sizes, weight, share, max_copies), "targets"
    )
    doc_rates = join_lookup(doc_sizes, _source_key(), targets, "of").select(
        "*", "of.source_size", "of.target", "of.rate"
    )

    leaf_id = pmod("unit", ceil(col("of.rows") / fan_in))
    fractional_units = (
        doc_rates.filter((col("size") > 0) & (col("rate") % 1 > 0))
        .groupBy("source", leaf_id.alias("node"), "unit", "rate")
        .agg(F.sum("size").cast("double").alias("size"))
        .withColumn("mass", col("rate") % 1 * col("size"))
    )
    max_source_rows = targets.agg(F.max("rows")).first()[0] or 0
    rounded_up_units = _select_units_to_round_up(
        fractional_units, max_source_rows, fan_in, seed
    ).withColumn("won", lit(1))

    rounded_rate = floor("rate") + zeroifnull("won")
    copies = when(col("size") > 0, rounded_rate).otherwise(0).cast("int")
    return lookup_join(doc_rates, rounded_up_units, ["unit"], "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "unit",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` as many times as its ``plan_mix`` plan says, with all columns."""
    unit_copies = plan.filter(col("copies") > 0).select("unit", "copies").distinct()
    temp_col = unique_column_name(docs, "mix")
    non_blank_docs = docs.filter(col("text").rlike(_WORD))
    joined = join_lookup(
        non_blank_docs,
        _sampling_unit_id(),
        materialize(unit_copies, "copies"),
        temp_col,
    )
    exploded_copies = explode(array_repeat(lit(0), f"{temp_col}.copies"))
    return joined.withColumn(temp_col, exploded_copies).drop(temp_col)


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _sampling_unit_id() -> Column:
    return xxhash64(_source_key(), "doc_id", when(col("doc_id").isNull(), col("text")))


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its ``target`` word count and sampling ``rate``.

    Source cardinality can be very high (e.g. one per website), so the sources are never moved to a
    single partition.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    sources = with_row_numbers(
        sources, [asc_nulls_last("source")], "place"
    ).withColumns(
        {
            "weight": greatest(weight, lit(0.0)),
            "limit": col("source_size") * float(max_copies),
        }
    )
    scale = _words_per_weight(sources, share)
    target = when(col("weight") > 0, least("limit", col("weight") * scale)).otherwise(
        0.0
    )
    return (
        sources.withColumn("target", target)
        .withColumn("rate", zeroifnull(try_divide("target", "source_size")))
        .select(
            _source_key().alias("source_key"), "source_size", "rows", "target", "rate"
        )
    )


def _words_per_weight(sources: DataFrame, share: float) -> float:
    """Return the words per unit of ``weight`` for uncapped sources, or infinity if none remain.

    Each iteration redistributes the excess from sources capped at their ``limit``, which raises the
    scale for the rest (water-filling). This is Newton's method on a concave, piecewise linear sum,
    and it converges exactly in a few iterations.
    """
    scale = 0.0
    while True:
        is_capped = col("limit") <= col("weight") * scale
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, col("limit")))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        next_scale = (share * total_words - capped_words) / uncapped_weight
        if next_scale <= scale:
            return scale
        scale = next_scale


def _select_units_to_round_up(
    fractional_units: DataFrame, max_source_rows: int, fan_in: int, seed: int
) -> DataFrame:
    """Select the units that get an extra copy, running pivotal sampling at each tree level."""
    selected_dfs, depth = [], 0
    while depth == 0 or fan_in**depth < max_source_rows:
        random_draw = hash_uniform(col("unit"), lit(seed), lit(depth)).alias("coin")
        candidates = sort_array(
            collect_list(struct("unit", "size", "mass", random_draw))
        )
        final_state = aggregate(
            candidates, expr(_INITIAL_PIVOTAL_STATE), _pivotal_sampling_step
        )
        nodes = materialize(
            fractional_units.groupBy("source", "node").agg(final_state.alias("end")),
            "duels",
        )
        selected_dfs.append(nodes.select(explode("end.winners").alias("unit")))
        parent_id = expr(f"node DIV {fan_in}").alias("node")
        fractional_units = nodes.select("source", parent_id, "end.held.*")
        depth += 1
    rounded_up_residuals = fractional_units.filter(
        2 * col("mass") > col("size")
    ).select("unit")
    return union_all([*selected_dfs, rounded_up_residuals]).distinct()


def _pivotal_sampling_step(state: Column, entrant: Column) -> Column:
    """Run one pivotal sampling step between the pending unit and the next unit, ``entrant``.

    One of the two is randomly chosen to receive the other's mass, capped at its own size.
    """
    pending = state["held"]
    max_gain = least(pending["size"] - pending["mass"], entrant["mass"])
    max_loss = least(pending["mass"], entrant["size"] - entrant["mass"])
    total_mass = pending["mass"] + entrant["mass"]

    def build_state(unit: Column, remaining_mass: Column, selected: Column) -> Column:
        fields = (unit[name].alias(name) for name in ("unit", "size"))
        next_pending = struct(*fields, remaining_mass.alias("mass"))
        return struct(next_pending.alias("held"), selected.alias("winners"))

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        selected = state["winners"]
        rounded_up_state = build_state(
            donor,
            total_mass - receiver["size"],
            concat(selected, array(receiver["unit"])),
        )
        return when(total_mass >= receiver["size"], rounded_up_state).otherwise(
            build_state(receiver, total_mass, selected)
        )

    pending_is_receiver = entrant["coin"] * (max_gain + max_loss) < max_loss
    return when(pending_is_receiver, transfer_mass(pending, entrant)).otherwise(
        transfer_mass(entrant, pending)
    )
