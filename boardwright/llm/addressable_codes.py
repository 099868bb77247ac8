"""Directly addressable codes: variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes"
(2013). The first level stores the low bits of every value and a continuation bitmap marking the
values with more bits. Each later level stores the next bits of only those values. A value's index
in the next level is its rank (the number of set bits before its own), which a two-level rank
directory provides in constant time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_WORDS_PER_BLOCK = 1024

# Overhead of the continuation bitmap and its rank directory, in bits per value.
_CONTINUATION_BITS = 1.25


class Level(NamedTuple):
    """One bit-packed chunk per value stored at this level. The last level has an empty bitmap."""

    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray


# The dtypes of a level's four arrays.
LEVEL_TYPES = ("u1", "<u8", "<i8", "<u2")


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit values into levels that minimise the total size."""
    levels = []
    for width in optimal_chunk_widths(values):
        high_bits = values >> width
        has_more = high_bits > 0
        bitmap = _words(has_more) if has_more.any() else np.empty(0, "<u8")
        levels.append(
            Level(
                width, _pack_bits(values, width), bitmap, *_build_rank_directory(bitmap)
            )
        )
        values = high_bits.compress(has_more)
    return levels


def decode_values_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the values at ``positions``. Each takes at most four reads per level it spans."""
    level, *remaining_levels = levels
    bit_offsets = positions * level.width
    unaligned_words = np.ndarray(len(level.chunks) - 7, "<i8", level.chunks, strides=1)
    values = (
        unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << level.width) - 1
    )
    if remaining_levels:
        # Shift each value's continuation bit to the top, leaving only the preceding bits below it.
        bits = level.bitmap[positions >> 6] << (~positions & 63).view(np.uint64)
        continued_idx = np.flatnonzero(bits.view(np.int64) < 0)
        word_idx = positions[continued_idx] >> 6
        ranks = (
            level.block_ranks[word_idx // _WORDS_PER_BLOCK] + level.word_ranks[word_idx]
        )
        ranks += np.bitwise_count(bits[continued_idx]) - 1
        values[continued_idx] |= (
            decode_values_at(remaining_levels, ranks) << level.width
        )
    return values


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise the total size, by dynamic programming over the bits."""
    num_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {num_bits: (0.0, [])}
    for low in reversed(range(num_bits)):
        num_values = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                num_values * (high - low + _CONTINUATION_BITS * (high < num_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, num_bits + 1)
        )
    return best[0][1]


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value, padded to allow an 8-byte read at any value."""
    # Eight values fill exactly ``width`` bytes, so every eighth value has the same in-byte offset.
    packed = np.zeros((len(values) // 8 + 1) * width + 8, np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        chunks = (values[lane::8] & (1 << width) - 1).astype(np.uint64) << shift
        for step in range((shift + width + 7) // 8):
            packed[byte + step :: width][: len(chunks)] |= (chunks >> 8 * step).astype(
                np.uint8
            )
    return packed


def _words(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8")


def _build_rank_directory(bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the set bits before each block of words, and before each word within its block."""
    popcounts = np.bitwise_count(bitmap)
    ranks = np.cumsum(popcounts, dtype=np.int64) - popcounts
    block_ranks = ranks[::_WORDS_PER_BLOCK].astype("<i8")
    return block_ranks, (
        ranks - block_ranks.repeat(_WORDS_PER_BLOCK)[: len(ranks)]
    ).astype("<u2")
