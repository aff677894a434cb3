"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

Each text is represented by the mean embedding of its words' character n-grams. The model is trained
with stochastic gradient descent on a bounded sample and applied to full texts without a shuffle.
See Joulin et al., "Bag of tricks for efficient text classification" (EACL 2017).

Calibration on held-out texts determines how confidence scales with length, the score threshold that
meets the target precision, and the fraction of known n-grams below which a text is treated as an
unseen language.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    struct,
    when,
)

from lakeferry.llm.batches import (
    EncodedWords,
    flatten_to_bytes,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_positions,
    slice_by_bytes,
    split_words,
)
from lakeferry.llm.columns import hash_uniform, unique_column_name
from lakeferry.llm.workers import ship_package

logger = logging.getLogger(__name__)

UNDETERMINED_LANGUAGE = "und"

_LETTER = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_EXAMPLES, _LEARNING_RATE = 64, 1.0
# Train on spans of at most this many words, since short texts are the hardest to classify.
_MAX_SPAN_WORDS = 32
_CALIBRATION_EVERY, _CALIBRATION_RUNS = 5, 4000
# Search grid for calibration.
_INVERSE_TEMPERATURES = [2 ** (step / 2) for step in range(-12, 3)]
_LENGTH_POWERS = (0.25, 0.5, 0.75)
_NOISE_SHARES = (0.001, 0.01, 0.03, 0.1, 0.2, 0.4)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained and calibrated classifier whose size is independent of the corpus size."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    known: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    least_score: float = 0.5
    least_known_share: float = 0.0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, its probability and a rejection flag."""
        table = self.bucket_table()
        chunks = (
            _Subwords.of(texts[rows], len(self.embeddings))
            for rows in slice_by_bytes(texts, 2**21)
        )
        sums = np.hstack([table[:, :0], *(chunk.text_sums(table) for chunk in chunks)])
        counts = sums[0]
        known_counts = sums[1]
        logits = self.logits(sums[2:])
        probs = _scaled_probabilities(
            logits, counts, self.sharpness, self.length_power
        ) * (counts > 0)
        probs = np.vstack([np.zeros(len(texts)), probs])
        scores = probs.max(axis=0)
        rejected = (scores < self.least_score) | (
            known_counts < self.least_known_share * counts
        )
        names = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
            probs.argmax(axis=0)
        )
        fields = [names, pa.array(scores), pa.array(rejected)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])

    def bucket_table(self) -> np.ndarray:
        """Build the per-bucket lookup table: a count of 1, a seen-in-training flag and features.

        The output layer is linear, so it can be applied before or after summing. The features are
        logits or embeddings, whichever is smaller, to bound the cost for any number of languages.
        """
        features = (
            self.embeddings if self._sums_embeddings else self.embeddings @ self.output
        )
        return np.vstack([np.ones_like(self.known), self.known, features.T])

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the summed logits for each column of summed features."""
        return self.output.T @ features if self._sums_embeddings else features

    @property
    def _sums_embeddings(self) -> bool:
        return len(self.output) < len(self.languages)


def train_language_id(
    docs: DataFrame,
    sample_bytes: int = 2**23,
    precision: float = 0.99,
    n_buckets: int = 2**17,
    embedding_dim: int = 16,
    steps: int = 1500,
    seed: int = 0,
) -> LanguageIdModel:
    """Train a classifier to predict ``lang`` from ``text``.

    Rows with a null label or no letters are ignored. The ``sample_bytes`` budget is split equally
    across languages and filled with distinct full texts; each language exceeds its quota by at most
    one text. Rejection is calibrated so that the expected precision of accepted predictions is
    ``precision``. With no training examples, the model rejects every text.
    """
    sample = _sample_by_language(docs, sample_bytes, seed)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    output = rng.normal(size=(embedding_dim, len(languages))).astype(np.float32)
    embeddings = np.zeros((n_buckets, embedding_dim), np.float32)
    model = LanguageIdModel(
        languages.tolist(), embeddings, output, np.zeros(n_buckets, bool)
    )
    if not len(labels):
        return model

    subwords = _Subwords.of(sample["text"].combine_chunks(), n_buckets)
    held_out = sample["place"].to_numpy() % _CALIBRATION_EVERY == 0
    _run_gradient_descent(
        model, subwords, np.flatnonzero(~held_out), labels, steps, rng
    )
    calibration_ids = np.flatnonzero(held_out if held_out.any() else ~held_out)
    return _calibrate(model, subwords, calibration_ids, labels, precision, rng)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns based on each row's full ``text``.

    Rejected texts still report their most likely language. Null texts and texts without letters are
    labelled ``und``, scored 0 and rejected. Ties are broken by language name. Each input row yields
    one output row, and existing columns with these names are overwritten. Invalid UTF-8 bytes are
    treated as symbols in both training and inference.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    tmp_col = unique_column_name(docs, "prediction")
    fields = {
        field: col(tmp_col)[field] for field in ("lang_pred", "score", "rejected")
    }
    return (
        docs.withColumn(tmp_col, predict(make_valid_utf8("text")))
        .withColumns(fields)
        .drop(tmp_col)
    )


def drop_rejected(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Filter out rows whose language prediction is rejected, leaving the rest unchanged.

    A model with no languages would reject the entire corpus, so in that case only null texts and
    texts without letters are dropped.
    """
    if not model.languages:
        logger.warning("no language was learned, so all texts with a letter are kept")
        return docs.filter(col("text").rlike(_LETTER))
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    return predictions.filter(~col("rejected")).select("row.*")


def _sample_by_language(docs: DataFrame, sample_bytes: int, seed: int) -> pa.Table:
    """Sample distinct texts per language in hash order, with their row number in ``place``."""
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER)).select(
        col("lang").cast("string"),
        "text",
        hash_uniform(col("text"), lit(seed)).alias("draw"),
    )
    size = octet_length("text")
    stats = (
        labelled.groupBy("lang").agg(avg(size), approx_count_distinct("draw")).collect()
    )
    byte_quota = sample_bytes / max(len(stats), 1)
    # Prefilter with oversampling so that only about twice the sample size is shuffled.
    rate = when(col("lang").isNull(), 0.0)
    for language, mean_size, n_texts in stats:
        rate = rate.when(
            col("lang") == language, (2 * byte_quota / mean_size + 32) / n_texts
        )
    window = Window.partitionBy("lang").orderBy("draw", "text")
    return (
        labelled.filter(col("draw") < rate)
        .distinct()
        .withColumns(
            {
                "place": row_number().over(window),
                "taken": F.sum(size).over(window) - size,
            }
        )
        .filter(col("taken") < byte_quota)
        .withColumn("text", make_valid_utf8("text"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )


@dataclass(frozen=True)
class _Subwords:
    """Tokenized texts with each distinct word's n-gram ``buckets``, delimited by ``offsets``."""

    words: EncodedWords
    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> _Subwords:
        """Hash the character n-grams of each distinct word into buckets.

        Words are lowercased and space-padded, and each run of non-letters becomes a space.
        """
        words = split_words(texts)
        vocab = words.distinct.view(pa.large_string()).cast(pa.string())
        padded = pc.binary_join_element_wise(" ", vocab, " ", "")
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(padded, r"[^\p{L}\p{M}]+", " ")
        )
        normalized = pc.if_else(
            pc.match_substring_regex(vocab, _LETTER), normalized, ""
        )
        joined = flatten_to_bytes(normalized)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        bounds = lengths_to_offsets(pc.utf8_length(normalized).to_numpy())

        remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(code_points))
        remaining = np.minimum(remaining, _MAX_NGRAM_LENGTH).astype(np.int8)
        is_valid = remaining[:, None] > np.arange(_MAX_NGRAM_LENGTH)
        is_valid[:, 0] = code_points != ord(" ")
        offsets = lengths_to_offsets(remaining - ~is_valid[:, 0])[bounds]
        ngram_buckets = np.empty(is_valid.shape, np.uint32)
        rolling_hash = np.uint32(0)
        for shift in range(_MAX_NGRAM_LENGTH):
            rolling_hash = (
                rolling_hash + np.roll(code_points, -shift)
            ) * _NGRAM_HASH_MULTIPLIER
            rolling_hash ^= rolling_hash >> 15
            ngram_buckets[:, shift] = rolling_hash % np.uint32(n_buckets)
        return cls(words, ngram_buckets[is_valid], offsets)

    def random_runs(
        self, text_ids: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample the start and end of one word span per text, favouring short spans."""
        word_counts = np.diff(self.words.offsets)[text_ids]
        lengths = np.minimum(
            word_counts, (_MAX_SPAN_WORDS ** rng.random(len(text_ids))).astype(int)
        )
        starts = self.words.offsets[text_ids] + rng.integers(
            0, word_counts - lengths + 1
        )
        return starts, starts + lengths

    def run_sums(
        self, table: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Sum each row of ``table``, indexed by bucket, over the n-grams of each word span."""
        codes = self.words.codes[run_positions(starts, ends - starts)]
        word_sums = (
            _segment_sums(values[self.buckets], self.offsets) for values in table
        )
        span_offsets = lengths_to_offsets(ends - starts)
        return np.array(
            [_segment_sums(values[codes], span_offsets) for values in word_sums]
        )

    def text_sums(self, table: np.ndarray) -> np.ndarray:
        return self.run_sums(table, self.words.offsets[:-1], self.words.offsets[1:])

    def bags(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets in the spans and their relative frequencies in each span."""
        codes = self.words.codes[run_positions(starts, ends - starts)]
        counts = self.offsets[codes + 1] - self.offsets[codes]
        ngram_buckets = self.buckets[run_positions(self.offsets[codes], counts)]
        bucket_ids, columns = np.unique(ngram_buckets, return_inverse=True)
        freqs = np.zeros((len(starts), len(bucket_ids)), np.float32)
        indices = (
            np.repeat(offsets_to_run_ids(lengths_to_offsets(ends - starts)), counts)
            * len(bucket_ids)
            + columns
        )
        np.add.at(freqs.reshape(-1), indices, np.float32(1))
        return bucket_ids, freqs / np.maximum(freqs.sum(axis=1, keepdims=True), 1)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the segments of ``values`` delimited by ``offsets``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Return the column-wise softmax of ``logits``."""
    exp_logits = np.exp(logits - logits.max(axis=0, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=0)


def _scaled_probabilities(
    sums: np.ndarray, counts: np.ndarray, inv_temperature: float, power: float
) -> np.ndarray:
    """Return the softmax of the mean logits scaled by ``inv_temperature * counts ** power``."""
    return _softmax(sums * inv_temperature * np.maximum(counts, 1) ** (power - 1))


def _run_gradient_descent(
    model: LanguageIdModel,
    subwords: _Subwords,
    text_ids: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy on sampled word spans, decaying the learning rate linearly to zero."""
    for learning_rate in np.linspace(
        _LEARNING_RATE, 0, steps, endpoint=False, dtype=np.float32
    ):
        batch = rng.choice(text_ids, _BATCH_EXAMPLES)
        bucket_ids, freqs = subwords.bags(*subwords.random_runs(batch, rng))
        model.known[bucket_ids] = True
        hidden = freqs @ model.embeddings[bucket_ids]
        d_logits = _softmax((hidden @ model.output).T).T
        d_logits[np.arange(len(batch)), labels[batch]] -= 1
        model.embeddings[bucket_ids] -= learning_rate * (
            freqs.T @ (d_logits @ model.output.T)
        )
        model.output[:] -= learning_rate / len(batch) * (hidden.T @ d_logits)


def _calibrate(
    model: LanguageIdModel,
    subwords: _Subwords,
    text_ids: np.ndarray,
    labels: np.ndarray,
    precision: float,
    rng: np.random.Generator,
) -> LanguageIdModel:
    """Fit the temperature on full texts and sampled spans, and the thresholds on full texts only.

    Labels are noisy, especially for spans from quoted passages. The noise rate is fitted jointly
    with the temperature so that wrong labels neither deflate scores nor cause confident predictions
    to be rejected.
    """
    table = model.bucket_table()
    sampled_ids = rng.choice(text_ids, _CALIBRATION_RUNS)
    text_sums = subwords.text_sums(table)[:, text_ids]
    sums = np.hstack(
        [text_sums, subwords.run_sums(table, *subwords.random_runs(sampled_ids, rng))]
    )
    logits = model.logits(sums[2:])
    targets = labels[np.concatenate([text_ids, sampled_ids])]

    def compute_loss(params: tuple[float, float]) -> float:
        p_true = _scaled_probabilities(logits, sums[0], *params)[
            targets, np.arange(len(targets))
        ]
        p_uniform = 1 / len(model.languages)
        return min(
            -np.log(p_true + noise * (p_uniform - p_true)).mean()
            for noise in _NOISE_SHARES
        )

    inv_temperature, power = min(
        product(_INVERSE_TEMPERATURES, _LENGTH_POWERS), key=compute_loss
    )
    probs = _scaled_probabilities(
        logits[:, : len(text_ids)], text_sums[0], inv_temperature, power
    )
    scores = np.sort(probs.max(axis=0))[::-1]
    meets_precision = np.cumsum(scores) >= precision * np.arange(1, len(scores) + 1)
    threshold = (
        0.0 if meets_precision.all() else scores[meets_precision].min(initial=precision)
    )
    return replace(
        model,
        sharpness=inv_temperature,
        length_power=power,
        least_score=max(model.least_score, float(threshold)),
        least_known_share=float(
            np.quantile(text_sums[1] / np.maximum(text_sums[0], 1), 0.01) / 2
        ),
    )
