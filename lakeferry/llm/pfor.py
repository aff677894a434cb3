"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Each block of 256 values is stored as deltas from its minimum, bit-packed at a width that fits most
of them. The rest are exceptions: their positions and high bits are stored separately and patched in
when decoding. See Zukowski et al., "Super-scalar RAM-CPU cache compression" (ICDE 2006).

Binary layout, little-endian throughout:

=============  ===========================================================================
header         number of values (u32), bit width of the exceptions' high bits (u32)
index          per block, plus an end entry: minimum, word and exception offsets (3 u32)
words          the bit-packed blocks (u32); a block of bit width w takes 8 * w words
positions      each exception's position in its block (u8)
high bits      each exception's bits above its block's width, as one bit stream (u32)
=============  ===========================================================================
"""

from __future__ import annotations

import math
import struct

import numpy as np

from lakeferry.llm.batches import lengths_to_offsets, offsets_to_run_ids

BLOCK_SIZE = 256

_HEADER = struct.Struct("<II")
_WORD = np.dtype("<u4")
_WORDS_PER_BIT = BLOCK_SIZE // 32


def encode(values: np.ndarray, percentile: float = 0.9) -> bytes:
    """Encode ``values``, sizing each block's bit width to fit the ``percentile`` fraction of it."""
    blocks = np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
    blocks = blocks.astype(_WORD).reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    rank = max(math.ceil(percentile * BLOCK_SIZE), 1) - 1
    widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])[1].astype(np.int64)
    masks = ((1 << widths) - 1).astype(_WORD)[:, None]

    exception_blocks, exception_positions = np.divmod(
        np.flatnonzero(deltas > masks), BLOCK_SIZE
    )
    high_bits = (
        deltas[exception_blocks, exception_positions] >> widths[exception_blocks]
    ).astype(_WORD)
    high_width = int(high_bits.max(initial=0)).bit_length()

    word_offsets = lengths_to_offsets(widths * _WORDS_PER_BIT)
    words = np.empty(word_offsets[-1], _WORD)
    for width, block_ids, word_indices in _group_blocks_by_width(word_offsets):
        words[word_indices] = _pack(deltas[block_ids] & masks[block_ids], width)

    exception_offsets = lengths_to_offsets(
        np.bincount(exception_blocks, minlength=len(blocks))
    )
    index = np.column_stack(
        [np.append(minima, 0), word_offsets, exception_offsets]
    ).astype(_WORD)
    high_words = _pack(np.pad(high_bits, (0, -len(high_bits) % 32)), high_width)
    sections = (index, words, exception_positions.astype(np.uint8), high_words)
    return b"".join(
        [_HEADER.pack(len(values), high_width), *(s.tobytes() for s in sections)]
    )


def decode(
    data: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    count, high_width = _HEADER.unpack_from(data)
    start, stop, _ = slice(start, stop).indices(count)
    if start >= stop:
        return np.empty(0, _WORD)
    index = np.frombuffer(
        data, _WORD, 3 * (math.ceil(count / BLOCK_SIZE) + 1), _HEADER.size
    )
    words = np.frombuffer(data, _WORD, index[-2], _HEADER.size + index.nbytes)
    positions_offset = _HEADER.size + index.nbytes + words.nbytes
    exception_positions = np.frombuffer(data, np.uint8, index[-1], positions_offset)
    high_words = np.frombuffer(
        data[positions_offset + len(exception_positions) :], _WORD
    )

    entries = index.reshape(-1, 3)[
        start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1
    ].astype(np.int64)
    minima, word_offsets, exception_offsets = entries.T
    blocks = np.empty((len(entries) - 1, BLOCK_SIZE), _WORD)
    for width, block_ids, word_indices in _group_blocks_by_width(word_offsets):
        blocks[block_ids] = _unpack(
            words[word_indices], width, len(block_ids) * BLOCK_SIZE
        ).reshape(-1, BLOCK_SIZE)

    first, end = exception_offsets[[0, -1]]
    first_group = first // 32
    end_group = math.ceil(end / 32)
    high_bits = _unpack(
        high_words[first_group * high_width : end_group * high_width],
        high_width,
        32 * (end_group - first_group),
    )
    exception_blocks = offsets_to_run_ids(exception_offsets)
    shifts = (np.diff(word_offsets) // _WORDS_PER_BIT).astype(_WORD)[exception_blocks]
    blocks[exception_blocks, exception_positions[first:end]] |= (
        high_bits[first % 32 :][: end - first] << shifts
    )
    blocks += minima[:-1, None].astype(_WORD)
    return blocks.reshape(-1)[start % BLOCK_SIZE :][: stop - start]


def _group_blocks_by_width(word_offsets: np.ndarray):
    """Yield ``(bit width, block ids, word indices)`` for each distinct bit width."""
    sizes = np.diff(word_offsets)
    for size in np.unique(sizes).tolist():
        block_ids = np.flatnonzero(sizes == size)
        word_indices = word_offsets[block_ids, None] + np.arange(size)
        yield size // _WORDS_PER_BIT, block_ids, word_indices.reshape(-1)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` words, vectorized across groups."""
    lanes = np.ascontiguousarray(values.reshape(-1, 32).T)
    words = np.zeros((width + 1, lanes.shape[1]), _WORD)
    for lane, lane_values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= lane_values << shift
        if shift + width > 32:
            words[word + 1] |= lane_values >> (32 - shift)
    return words[:width].T.reshape(-1)


def _unpack(packed: np.ndarray, width: int, count: int) -> np.ndarray:
    lanes = np.zeros((32, count // 32), _WORD)
    words = np.ascontiguousarray(packed.reshape(count // 32, width).T)
    for lane in range(32 if width else 0):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    lanes &= (1 << width) - 1
    return lanes.T.reshape(-1)
