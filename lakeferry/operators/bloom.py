"""A distributed Bloom filter, stored as a DataFrame so it scales to any number of keys.

Each key sets a few bits within one 64-bit word. Building the filter is an integer aggregation and
probing it is a join on one integer key, so no single node has to hold the whole filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

from lakeferry.functions.names import columns

# Two bytes of storage and five set bits per key give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5

# All-zero words are not stored, so a filter with few keys can be sparse and nearly exact.
_MIN_WORDS = 2**18
_WORD_BYTES = 16


def _with_bit_positions(
    df: DataFrame, keys: Sequence[str], word_count: int
) -> DataFrame:
    """Add each key's word index (``_word``) and its bitmask within that word (``_key_bits``)."""
    bit_offsets = (
        f"int(shiftright(xxhash64(_hash), {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bitmask = expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
    hashed_df = df.withColumn("_hash", xxhash64(*columns(keys)))
    word_index = pmod("_hash", lit(word_count))
    return hashed_df.withColumns({"_word": word_index, "_key_bits": bitmask}).drop(
        "_hash"
    )


@dataclass(frozen=True)
class BloomTable:
    """A Bloom filter of ``word_count`` words.

    Only non-zero words are stored, using at most ``byte_count`` bytes.
    """

    words: DataFrame
    word_count: int
    byte_count: int
    keys: Sequence[str]

    @classmethod
    def build(
        cls, df: DataFrame, keys: Sequence[str], expected_keys: int
    ) -> BloomTable:
        """Build a filter from ``df``, which should contain at most ``expected_keys`` keys."""
        word_count = max(expected_keys // _KEYS_PER_WORD, _MIN_WORDS)
        byte_count = min(expected_keys, word_count) * _WORD_BYTES
        by_word = _with_bit_positions(df, keys, word_count).groupBy("_word")
        return cls(
            by_word.agg(bit_or("_key_bits").alias("_bits")),
            word_count,
            byte_count,
            keys,
        )

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether the filter might contain each row's key.

        Unless the filter is broadcast, keys should be distinct to avoid skew, since all rows with
        the same key go to one task.
        """
        joined_df = _with_bit_positions(df, self.keys, self.word_count).join(
            self.words, "_word", "left"
        )
        might_contain = expr("(_bits & _key_bits) <=> _key_bits")
        return joined_df.select(*columns(df.columns), might_contain.alias(output_col))
