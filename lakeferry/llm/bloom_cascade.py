"""Exact set membership without a join, by a cascade of Bloom filters.

The first level holds the listed keys. The second holds the unlisted keys of the universe that pass
the first, the third the listed keys that pass the second, and so on until a level lets no wrong key
pass. A key of the universe is listed just if it passes an odd number of levels in a row. See
Larisch et al., "CRLite: a scalable system for pushing all TLS revocations to all browsers" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lakeferry.llm.columns import long_array
from lakeferry.sources.scratch import materialize

# Each level costs a few jobs, so the deeper ones spend more bits per key than the least possible.
_DEEP_HASHES = 6

# With the 40 hashes that a trillion keys call for, a cascade of this many takes under 10 MB.
KEYS_PER_CASCADE = 1_000_000


@dataclass(frozen=True)
class BloomFilter:
    """One Bloom filter, about half full, as 64-bit ``words``."""

    seed: int
    hashes: int
    words: list[int]

    @classmethod
    def build(cls, keys: DataFrame, count: int, hashes: int, seed: int) -> BloomFilter:
        """The filter of ``count`` values of ``key``; others pass it once in ``2 ** hashes``."""
        words = [0] * math.ceil(count * hashes / math.log(2) / 64)
        probes = keys.select("key", explode(lit(list(range(hashes)))).alias("probe"))
        bits = probes.select(
            _bit_index(col("key"), col("probe"), seed, len(words)).alias("bit")
        )
        filled = bits.groupBy(shiftright("bit", 6)).agg(
            expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int)))")
        )
        for index, word in filled.collect():
            words[index] = word
        return cls(seed, hashes, words)

    def passes(self, key: Column) -> Column:
        """Whether all the bits of ``key`` are set."""

        def is_set(probe: Column) -> Column:
            bit = _bit_index(key, probe, self.seed, len(self.words))
            word = get(long_array(self.words), shiftright(bit, 6).cast("int"))
            return getbit(word, (bit % 64).cast("int")) == 1

        return forall(lit(list(range(self.hashes))), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """Levels that hold listed and unlisted keys in turn."""

    levels: list[BloomFilter]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> BloomCascade:
        """The cascade of the distinct ``listed`` keys that is exact for all of ``universe``.

        Both have the one column ``key``. The first level is sized to let about as many wrong keys
        pass as there are listed ones, so only those few of the universe are ever shuffled.
        """
        count = listed.count()
        if not count:
            return cls([])
        hashes = max(1, math.ceil(math.log2(1 + universe.count() / count)))
        levels = [BloomFilter.build(listed, count, hashes, seed=0)]
        held = listed
        wrong = universe.filter(levels[0].passes(col("key"))).subtract(listed)
        while count := (wrong := materialize(wrong, "false-positives")).count():
            levels.append(
                BloomFilter.build(wrong, count, _DEEP_HASHES, seed=len(levels))
            )
            held, wrong = wrong, held.filter(levels[-1].passes(col("key")))
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Whether ``key``, which must belong to the universe, is listed."""
        answer = lit(False)
        for level in reversed(self.levels):
            answer = level.passes(key) & ~answer
        return answer


def filter_listed_keys(
    rows: DataFrame,
    name: str,
    listed: DataFrame,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Reduce the array of keys ``name`` in every row to those that ``listed`` has as ``key``.

    A cascade travels with the plan, so a list of more than ``keys_per_cascade`` is split by hash
    and applied part by part, the rows being stored in between.
    """
    listed = materialize(listed.select("key").dropna().distinct(), "listed")
    parts = max(1, math.ceil(listed.count() / keys_per_cascade))
    for part in range(parts):
        stored = materialize(rows, "screened") if part else rows
        rows = _filter_key_partition(stored, name, listed, part, parts)
    return rows


def _filter_key_partition(
    rows: DataFrame, name: str, listed: DataFrame, part: int, parts: int
) -> DataFrame:
    def in_part(key: Column) -> Column:
        return pmod(F.hash(key), lit(parts)) == part

    universe = rows.select(explode(name).alias("key"))
    cascade = BloomCascade.build(
        *(keys.filter(in_part(col("key"))) for keys in (listed, universe))
    )
    return rows.withColumn(
        name, F.filter(name, lambda key: ~in_part(key) | cascade.contains(key))
    )


def _bit_index(key: Column, probe: Column, seed: int, word_count: int) -> Column:
    return pmod(xxhash64(lit(seed), probe, key), lit(64 * word_count))
