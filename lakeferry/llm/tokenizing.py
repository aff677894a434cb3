"""Tokenize batches of texts, caching token ids to avoid re-encoding repeated pieces.

A byte-level BPE token never spans a visible character and the whitespace after it. Texts can
therefore be split at those boundaries into pieces, mostly single words, that are encoded
independently and cached. This gives the same ids as encoding full texts, at a fraction of the cost.
Other tokenizer types fall back to encoding full texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakeferry.llm.batches import binary_array, flatten_to_bytes, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

_REMEMBERED_PIECES = 600_000
_LONGEST_REMEMBERED = 32
_ENCODE_BATCH_SIZE = 128


class BatchEncoder:
    """Encodes texts with a tokenizer loaded from a JSON ``definition``, adding no special tokens."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        # Cache of pieces and their token ids. Flat arrays use far less memory than a dict.
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating null texts as empty."""
        if self._token_bytes is None:
            return self._encode_whole(texts.fill_null(""))
        data, text_offsets = flatten_to_bytes(texts)
        is_split_point = _split_point_mask(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        encoded, piece_offsets = flatten_to_bytes(
            self._recall(binary_array(data, split_points))
        )
        offsets = (
            piece_offsets[np.searchsorted(split_points, text_offsets)]
            // ID_TYPE.itemsize
        )
        return encoded.view(ID_TYPE), offsets

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE, offsets[-1]), offsets

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes, encoding only the cache misses.

        Frequent pieces tend to appear early, so cache entries are never evicted.
        """
        dict_encoded = pieces.dictionary_encode()
        # Probe the batch with the cached pieces, so only the batch's pieces need a hash table.
        batch_indices = pc.index_in(self._pieces, dict_encoded.dictionary)
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_encoded.dictionary)), hit_indices)
        new_pieces = dict_encoded.dictionary.take(miss_indices)
        new_ids = self._encode_pieces(new_pieces)
        ids = pa.concat_arrays([self._ids.filter(batch_indices.is_valid()), new_ids])
        self._remember(new_pieces, new_ids)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices]))).take(
            dict_encoded.indices
        )

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        cacheable_indices = np.flatnonzero(
            pc.binary_length(pieces).to_numpy() <= _LONGEST_REMEMBERED
        )
        indices_to_cache = cacheable_indices[: _REMEMBERED_PIECES - len(self._pieces)]
        if len(indices_to_cache):
            self._pieces = pa.concat_arrays(
                [self._pieces, pieces.take(indices_to_cache)]
            )
            self._ids = pa.concat_arrays([self._ids, ids.take(indices_to_cache)])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces concatenated at safe split points, then split the ids by byte offset."""
        data, offsets = flatten_to_bytes(pieces)
        is_batch_boundary = ~_split_point_mask(data)[offsets]
        is_batch_boundary[::_ENCODE_BATCH_SIZE] = True
        ids, _ = self._encode_whole(
            binary_array(data, offsets[is_batch_boundary]).cast(pa.large_string())
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return binary_array(ids, token_offsets * ID_TYPE.itemsize)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> BatchEncoder:
    """Return this worker process's shared encoder, so that later tasks reuse its cache."""
    return BatchEncoder(definition)


def _split_point_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or newline follows a visible character.

    The mask has an extra entry for the end offset. Only characters known to be visible count:
    printable non-space ASCII and two-byte UTF-8 characters from U+00C0 onward.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return is_split_point


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if splitting texts is unsafe."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        definition["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or sum(len(token) == 1 for token in model["vocab"]) != 256
        or any(
            t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]]
            for t in added_tokens
        )
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )
