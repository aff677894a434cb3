"""Save and load trained models for reuse across corpora and applications.

A model's bounded-size components are stored in a single NumPy archive that contains no executable
code. Existing files are never overwritten.
"""

from __future__ import annotations

import io
from dataclasses import asdict, astuple

import numpy as np
from pyspark.sql import SparkSession

from lakeferry.llm.batches import binary_array, flatten_to_bytes
from lakeferry.llm.gru import NetworkShape
from lakeferry.llm.language_id import LanguageIdModel
from lakeferry.llm.lm_scoring import LanguageModel, Lexicon
from lakeferry.sources import files

_VOCABULARY = "vocabulary"
_NETWORK = "network.npz"


def save_language_id(spark: SparkSession, model: LanguageIdModel, path: str) -> None:
    """Save a language ID classifier and its calibration to a new file at ``path``."""
    _write_arrays(spark, path, **asdict(model))


def load_language_id(spark: SparkSession, path: str) -> LanguageIdModel:
    """Load a classifier saved to ``path`` by ``save_language_id``."""
    saved = _read_arrays(spark, path)
    arrays = {name: saved.pop(name) for name in ("embeddings", "output", "known")}
    return LanguageIdModel(
        **arrays, **{name: value.tolist() for name, value in saved.items()}
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a language model to a new directory at ``path``, writing the vocabulary table first."""
    model.vocabulary.write.parquet(f"{path}/{_VOCABULARY}")
    lexicon = model.lexicon.value
    word_bytes, offsets = flatten_to_bytes(lexicon.words)
    _write_arrays(
        spark,
        f"{path}/{_NETWORK}",
        totals=[model.tokens, model.distinct_tokens],
        shape=astuple(model.shape),
        parameters=model.parameters,
        spellings=word_bytes,
        offsets=offsets,
        counts=lexicon.counts,
        masses=lexicon.masses,
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a language model saved to ``path`` by ``save_language_model``."""
    saved = _read_arrays(spark, f"{path}/{_NETWORK}")
    words = binary_array(saved["spellings"], saved["offsets"])
    return LanguageModel(
        spark.read.parquet(files.escape_pattern(f"{path}/{_VOCABULARY}")),
        *saved["totals"].tolist(),
        spark.sparkContext.broadcast(Lexicon(words, saved["counts"], saved["masses"])),
        NetworkShape(*saved["shape"].tolist()),
        saved["parameters"],
    )


def _write_arrays(spark: SparkSession, path: str, **arrays) -> None:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    files.write_bytes(spark, path, buffer.getvalue())


def _read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(files.read_bytes(spark, path))) as archive:
        return dict(archive)
