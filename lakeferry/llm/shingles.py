"""Executor-side helpers for word shingling, MinHash signatures and clustering within a tile."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from lakeferry.llm.batches import (
    lengths_to_offsets,
    offsets_to_run_ids,
    slice_by_bytes,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048
# Sketch cells per shingle of an average-sized set. Four keeps the false positive rate low.
_CELLS_PER_SHINGLE = 4


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer words yields one shingle of all its words, or none if it has no words.
    """
    shingle_sets = []
    for row_slice in slice_by_bytes(texts):
        words = split_words(texts[row_slice])
        vocabulary = words.distinct.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        words_left = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
            len(word_hashes)
        )
        ngrams = word_hashes
        for step in range(1, width):
            ngrams = np.where(
                words_left > step,
                _combine_hash(ngrams, np.roll(word_hashes, -step)),
                ngrams,
            )
        for start, stop in pairwise(words.offsets.tolist()):
            shingles = np.sort(
                ngrams[start : max(stop - width + 1, min(start + 1, stop))]
            )
            shingle_sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
    return shingle_sets


def half_keys(
    shingle_sets: list[np.ndarray], num_keys: int, hashes_per_key: int, seed: int
) -> np.ndarray:
    """Return ``num_keys`` half-keys per set, each hashing its own ``hashes_per_key`` minhashes."""
    shape = (2, num_keys * hashes_per_key, 1)
    multipliers, increments = (
        np.random.default_rng(seed).integers(0, 2**32, shape, np.uint32) | 1
    )
    minhashes = np.full((len(shingle_sets), len(multipliers)), 2**32 - 1, np.uint32)
    for signature, shingles in zip(minhashes, shingle_sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            permuted += increments
            np.minimum(signature, permuted.min(axis=1), out=signature)
    keys = np.arange(num_keys, dtype=np.uint64)
    for column in range(hashes_per_key):
        keys = _combine_hash(keys, minhashes[:, column::hashes_per_key])
    return keys.view(np.int64)


def find_component_roots(
    shingle_sets: list[np.ndarray], is_matched: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the index of each set's connected component root. All sets must be non-empty.

    Sets flagged in ``is_matched`` are known to form one component, whose root is reported as -1.
    The search builds a spanning forest, so a pair is verified only if it could merge two components.
    """
    unmatched_indices = np.flatnonzero(~is_matched)
    is_candidate = _find_candidate_pairs(shingle_sets, unmatched_indices, threshold_pct)
    roots = np.where(is_matched, -1, np.arange(len(shingle_sets)))
    unvisited = np.ones(len(unmatched_indices), bool)

    def expand_component(frontier: list[int]) -> None:
        while frontier and unvisited.any():
            node = frontier.pop()
            for column in np.flatnonzero(is_candidate[node] & unvisited):
                candidate = unmatched_indices[column]
                if _meets_jaccard_threshold(
                    shingle_sets[node], shingle_sets[candidate], threshold_pct
                ):
                    unvisited[column], roots[candidate] = False, roots[node]
                    frontier.append(candidate)

    expand_component(np.flatnonzero(is_matched).tolist())
    for column, node in enumerate(unmatched_indices):
        if unvisited[column]:
            unvisited[column] = False
            expand_component([node])
    return roots


def _combine_hash(acc: np.ndarray, value: np.ndarray) -> np.ndarray:
    return (acc ^ (acc >> np.uint64(29))) * _HASH_MULTIPLIER + value


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold_pct: int
) -> bool:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= threshold_pct * (
        len(left) + len(right) - intersection_size
    )


def _find_candidate_pairs(
    shingle_sets: list[np.ndarray], target_indices: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return a candidate mask of all sets against ``target_indices``, with no false negatives.

    Each set's sketch stores the parity of its shingle count in each hash cell. Two sketches can
    differ only in cells containing a shingle from the sets' symmetric difference, so their Hamming
    distance is a lower bound on its size.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    num_cells = int(_CELLS_PER_SHINGLE * sizes.mean())
    cell_ids = offsets_to_run_ids(lengths_to_offsets(sizes)) * num_cells + (
        np.concatenate(shingle_sets) % num_cells
    ).astype(np.int64)
    sketches = np.ones(
        len(shingle_sets) * num_cells, np.float32 if num_cells < 2**24 else np.float64
    )
    np.multiply.at(sketches, cell_ids, sketches.dtype.type(-1))
    sketches = sketches.reshape(len(shingle_sets), num_cells)
    min_distance = (
        num_cells - (sketches @ sketches[target_indices].T).astype(np.int64)
    ) // 2
    min_distance = np.maximum(
        min_distance, np.abs(sizes[:, None] - sizes[target_indices])
    )
    return min_distance * (100 + threshold_pct) <= (
        sizes[:, None] + sizes[target_indices]
    ) * (100 - threshold_pct)
