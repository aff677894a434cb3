"""Vectorized helpers for processing Arrow batches of text within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

_ASCII_LOWER = bytes(range(256)).lower()


def slice_by_bytes(texts: pa.Array, byte_limit: int = 2**22) -> Iterator[slice]:
    """Split a batch between texts into slices of about ``byte_limit`` bytes, to bound memory."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    starts = np.flatnonzero(np.diff(byte_offsets // byte_limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of every position before the last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class EncodedWords:
    """The words of several texts, dictionary-encoded so each distinct word is processed once.

    The words of text ``i`` are the entries of ``distinct`` at ``codes[offsets[i]:offsets[i + 1]]``.
    ``starts`` and ``ends`` are each word's byte offsets in the output of ``flatten_to_bytes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> EncodedWords:
    """Split on runs of the ASCII ``separators`` and lowercase A-Z. A null text has no words."""
    data, text_offsets = flatten_to_bytes(texts)
    # Insert a separator before each text and after the last, so words cannot span texts.
    delimited = np.insert(data, text_offsets, separators[0]).tobytes()
    is_word_byte = np.ones(256, np.uint8)
    is_word_byte[list(separators)] = 0
    word_mask = np.frombuffer(delimited.translate(is_word_byte.tobytes()), np.bool_)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(
        boundaries[::2], text_offsets + np.arange(len(text_offsets))
    )
    starts = boundaries[::2] - offsets_to_run_ids(offsets)
    words = binary_array(
        delimited.translate(_ASCII_LOWER, separators), lengths_to_offsets(lengths)
    )
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts,
        starts + lengths,
    )
