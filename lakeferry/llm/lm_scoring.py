"""Train a GRU language model on a full corpus and use it to score documents.

Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-document token appended.
The network has a fixed number of symbols. The most frequent tokens get dedicated symbols, and the
rest are hashed to shared symbols by their leading and trailing bytes. A shared symbol's probability
is split among its words by smoothed count, with one extra share reserved for unseen words. This
keeps the network size fixed, while the vocabulary is a table that grows with the corpus.

Each epoch makes one pass over the documents, split into phases. In each phase, tasks run gradient
descent on their own partitions from the same initial parameters, and the results are averaged,
weighted by token count (federated averaging). See McMahan et al., "Communication-efficient learning
of deep networks from decentralized data" (AISTATS 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lakeferry.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    slice_by_bytes,
    split_words,
)
from lakeferry.llm.columns import hash_uniform
from lakeferry.llm.gru import END_SYMBOL, Network, NetworkShape, Trainer
from lakeferry.llm.workers import ship_package
from lakeferry.operators.joins import lookup_join
from lakeferry.sources.scratch import materialize

# (fraction of documents, learning rate) for each phase.
TRAINING_PHASES = ((0.1, 0.01), (0.25, 0.006), (0.65, 0.002))

_SMOOTHING = 0.5
# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_WORD = b""
_MAX_COMMON_WORD_LENGTH = 64
_SCORE_COLUMNS = ["n_tokens", "n_known", "base_score", "score"]
_PARTIAL_SCORES_SCHEMA = "n_tokens bigint, n_common bigint, log_counts double, log_shares double, rare array<binary>"


@dataclass(frozen=True)
class Lexicon:
    """A size-limited subset of the vocabulary that is broadcast to tasks.

    ``words`` holds the end token followed by the most frequent words. ``masses`` holds the total
    smoothed count of the words mapped to each symbol.
    """

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank (-1 if it is not in the lexicon) and symbol."""
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        has_dedicated_symbol = (ranks >= 0) & (ranks < len(self.masses) // 2)
        symbols = np.where(
            has_dedicated_symbol,
            ranks,
            _hash_to_shared_symbols(words, len(self.masses)),
        )
        return ranks, symbols.astype(np.uint16)

    def stream(self, texts: pa.Array) -> np.ndarray:
        """Encode ``texts`` as a single symbol array, with ``END_SYMBOL`` after each text."""
        streams = []
        for words in (split_words(texts[chunk]) for chunk in slice_by_bytes(texts)):
            _, symbols = self.look_up(words.distinct)
            streams.append(
                np.insert(symbols[words.codes], words.offsets[1:], END_SYMBOL)
            )
        return np.concatenate(streams)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds the ``count`` of each ``word`` seen in training."""

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Broadcast[Lexicon]
    shape: NetworkShape
    parameters: np.ndarray


def train_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    phases: Sequence[tuple[float, float]] = TRAINING_PHASES,
    epochs: int = 1,
    common_words: int = 2**17,
    seed: int = 0,
) -> LanguageModel:
    """Build a vocabulary and train a model on the ``text`` column of ``docs``.

    Rows are not deduplicated, and null text is treated as empty. ``common_words`` caps the size of
    the broadcast lexicon; counts for all other words are looked up with a join. Empty input gives
    a model with a uniform distribution over symbols.
    """
    spark = docs.sparkSession
    num_symbols = shape.classes * shape.members
    if not 2 <= num_symbols <= 2**16:
        raise ValueError("a network has from 2 to 65,536 symbols")
    ship_package(spark)
    texts = docs.select("text")
    vocabulary = materialize(_count_words(texts, num_symbols), "vocabulary")
    symbol_stats = (
        vocabulary.groupBy("symbol").agg(F.sum("count"), count("*")).collect()
    )
    token_counts, distinct_counts = np.zeros((2, num_symbols), np.int64)
    for symbol, token_count, word_count in symbol_stats:
        token_counts[symbol], distinct_counts[symbol] = token_count, word_count
    lexicon = _build_lexicon(vocabulary, token_counts, distinct_counts, common_words)
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    network = Network.initial(shape, lexicon.masses, seed)
    phase_bounds = lengths_to_offsets(
        np.array([round(fraction * 1e6) for fraction, _ in phases])
    )
    for epoch in range(epochs):
        split_key = hash_uniform(col("text"), lit(seed + epoch)) * int(phase_bounds[-1])
        for (_, learning_rate), low, high in zip(
            phases, phase_bounds.tolist(), phase_bounds[1:].tolist()
        ):
            phase_texts = texts.filter((split_key >= low) & (split_key < high))
            network = _train_phase(
                phase_texts, broadcast_lexicon, network, learning_rate
            )
    totals = int(token_counts.sum()), int(distinct_counts.sum())
    return LanguageModel(
        vocabulary.drop("symbol"), *totals, broadcast_lexicon, shape, network.flat
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``docs``, replacing ``text`` with the score columns.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (from a unigram model
    with add-0.5 smoothing) and ``score`` (from the network). Both scores are log10 probabilities of
    the full text. Null text is treated as empty. Existing columns with these names are overwritten.
    """
    ship_package(docs.sparkSession)
    # Materialize the rows with their generated IDs so that task retries cannot reassign them.
    partial_scores = _compute_partial_scores(docs, model).withColumn(
        "number", monotonically_increasing_id()
    )
    partial_scores = materialize(partial_scores, "partial-scores")
    rare_words = partial_scores.select("number", explode("rare").alias("word"))
    log_count = log10(col("count") + _SMOOTHING)
    rare_word_stats = (
        lookup_join(rare_words, model.vocabulary, ["word"])
        .groupBy("number")
        .agg(count("*").alias("n_rare"), F.sum(log_count).alias("logs"))
    )
    n_known = col("n_common") + zeroifnull("n_rare")
    oov_log_counts = (col("n_tokens") - n_known) * math.log10(_SMOOTHING)
    log_counts = col("log_counts") + zeroifnull("logs") + oov_log_counts
    log_total = math.log10(model.tokens + _SMOOTHING * (model.distinct_tokens + 1))
    scored = partial_scores.join(rare_word_stats, "number", "left").select(
        "row.*",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_shares")).alias("score"),
    )
    return scored.drop("text")


def _hash_to_shared_symbols(words: pa.Array, num_symbols: int) -> np.ndarray:
    """Hash each word's first two bytes and last byte into the upper half of the symbol range."""
    data, offsets = flatten_to_bytes(words)
    data = np.append(data, np.uint8(0))
    lengths = np.diff(offsets)
    hash_keys = np.zeros(len(words), np.uint32)
    for positions, min_length in (
        (offsets[:-1], 1),
        (offsets[:-1] + 1, 2),
        (offsets[1:] - 1, 1),
    ):
        hash_keys = (
            hash_keys << 8 | data[np.where(lengths >= min_length, positions, -1)]
        )
    num_dedicated = num_symbols // 2
    return num_dedicated + ((hash_keys * np.uint32(0x9E3779B1)) >> 12).astype(
        np.int32
    ) % (num_symbols - num_dedicated)


def _count_words(texts: DataFrame, num_symbols: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            partial_counts = [
                pa.table({"word": pa.array([_END_WORD]), "count": [len(batch)]})
            ]
            for words in (
                split_words(batch["text"][chunk])
                for chunk in slice_by_bytes(batch["text"])
            ):
                distinct_words = words.distinct.cast(pa.binary())
                partial_counts.append(
                    pa.table(
                        {"word": distinct_words, "count": np.bincount(words.codes)}
                    )
                )
            grouped = pa.concat_tables(partial_counts).group_by(
                "word", use_threads=False
            )
            for rows in grouped.aggregate([("count", "sum")]).to_batches():
                columns = [
                    rows["word"],
                    _hash_to_shared_symbols(rows["word"], num_symbols),
                    rows["count_sum"],
                ]
                yield pa.record_batch(columns, ["word", "symbol", "n"])

    counts = texts.mapInArrow(count_partition, "word binary, symbol int, n bigint")
    return counts.groupBy("word", "symbol").agg(F.sum("n").alias("count"))


def _build_lexicon(
    vocabulary: DataFrame,
    token_counts: np.ndarray,
    distinct_counts: np.ndarray,
    max_words: int,
) -> Lexicon:
    """Collect the most frequent words and assign dedicated symbols to the top-ranked ones."""
    is_end = col("word") == _END_WORD
    # At most 32 * max_words words can reach this threshold, which keeps the sort small.
    is_frequent = col("count") >= int(token_counts.sum()) / (32 * max_words)
    eligible = vocabulary.filter(
        is_end | (is_frequent & (length("word") <= _MAX_COMMON_WORD_LENGTH))
    )
    top_words = (
        eligible.orderBy(is_end.desc(), desc("count"), "word")
        .limit(max_words)
        .toArrow()
    )
    counts = top_words["count"].to_numpy()

    masses = token_counts + _SMOOTHING * (distinct_counts + 1)
    dedicated_masses = counts[: len(masses) // 2] + _SMOOTHING
    np.subtract.at(
        masses,
        top_words["symbol"].to_numpy()[: len(dedicated_masses)],
        dedicated_masses,
    )
    masses[: len(dedicated_masses)] = dedicated_masses
    return Lexicon(
        top_words["word"].combine_chunks().cast(pa.large_binary()), counts, masses
    )


def _train_phase(
    texts: DataFrame,
    lexicon: Broadcast[Lexicon],
    initial_network: Network,
    learning_rate: float,
) -> Network:
    shape = initial_network.shape
    parameters = initial_network.flat

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Network(shape, parameters.copy()), learning_rate)
        num_tokens = 0
        for batch in filter(len, batches):
            stream = lexicon.value.stream(batch["text"])
            trainer.learn(stream)
            num_tokens += len(stream)
        if num_tokens:
            values = trainer.network.flat.astype(np.float64)
            indices = np.arange(len(values))
            weights = np.full(len(values), num_tokens)
            yield pa.record_batch(
                {"place": indices, "value": values, "tokens": weights}
            )

    partition_params = texts.mapInArrow(
        train_partition, "place bigint, value double, tokens bigint"
    )
    weighted_mean = F.sum(col("value") * col("tokens")) / F.sum("tokens")
    averaged = (
        partition_params.groupBy("place")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return (
        Network(shape, np.array(averaged["value"], np.float32))
        if len(averaged)
        else initial_network
    )


def _compute_partial_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each ``row``'s network and lexicon score terms, and list its ``rare`` words."""
    broadcast_lexicon = model.lexicon
    shape = model.shape
    parameters = model.parameters

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scores = _score_batch(
                batch["text"], broadcast_lexicon.value, Network(shape, parameters)
            )
            yield pa.record_batch({"row": batch["row"], **scores})

    row_struct = struct("*").withField("text", lit(True)).alias("row")
    input_df = docs.drop(*_SCORE_COLUMNS).select(row_struct, "text")
    schema = StructType(
        [input_df.schema["row"], *StructType.fromDDL(_PARTIAL_SCORES_SCHEMA)]
    )
    return input_df.mapInArrow(score_partition, schema)


def _score_batch(texts: pa.Array, lexicon: Lexicon, network: Network) -> dict:
    end_rank = 0 if len(lexicon.counts) else -1
    streams, ranks, rare_word_lists = [], [], []
    for words in (split_words(texts[chunk]) for chunk in slice_by_bytes(texts)):
        word_ranks, symbols = (
            values[words.codes] for values in lexicon.look_up(words.distinct)
        )
        streams.append(np.insert(symbols, words.offsets[1:], END_SYMBOL))
        ranks.append(np.insert(word_ranks, words.offsets[1:], end_rank))
        rare_positions = np.flatnonzero(word_ranks < 0)
        rare_words = words.distinct.take(words.codes[rare_positions]).cast(pa.binary())
        rare_offsets = np.searchsorted(rare_positions, words.offsets).astype(np.int32)
        rare_word_lists.append(pa.ListArray.from_arrays(rare_offsets, rare_words))
    stream = np.concatenate(streams)
    ranks = np.concatenate(ranks)
    offsets = np.concatenate([[0], np.flatnonzero(stream == END_SYMBOL) + 1])

    def sum_per_text(values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1], dtype=dtype)

    symbol_log_probs = sum_per_text(network.log_probabilities(stream)) / math.log(10)
    return {
        "n_tokens": np.diff(offsets),
        "n_common": sum_per_text(ranks >= 0, np.int64),
        "log_counts": sum_per_text(
            np.append(np.log10(lexicon.counts + _SMOOTHING), 0)[ranks]
        ),
        "log_shares": symbol_log_probs - sum_per_text(np.log10(lexicon.masses)[stream]),
        "rare": pa.concat_arrays(rare_word_lists),
    }
