"""Helpers for vectorised processing of variable-length values as flat NumPy arrays with offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# Storage format of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the string offsets."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.binary())
    _validity, offsets, data = strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap the buffer of ``values`` as a binary array, split at ``offsets`` (in elements)."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_token_ids(token_bytes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of a binary column as a flat array, and the row offsets."""
    data, offsets = flatten_bytes(token_bytes)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def to_bytes_list(strings: pa.Array) -> list[bytes]:
    """Convert strings to a list of bytes, several times faster than ``to_pylist``."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and zero-based position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - lengths_to_offsets(counts)[group_idx]


def concat_by_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the strings between each pair of consecutive ``offsets``."""
    data, byte_offsets = flatten_bytes(strings)
    return to_binary_array(data, byte_offsets[offsets])


def byte_matrix(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Gather a row of ``width`` bytes at each start, zero-padded past the end of ``data``."""
    min_start = starts.min(initial=len(data))
    max_start = starts.max(initial=0)
    padded = np.concatenate(
        [data[min_start : max_start + width], np.zeros(width, np.uint8)]
    )
    return sliding_window_view(padded, width)[starts - min_start]


def length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Build a mask with ``width`` columns, true for the first ``lengths[i]`` cells of row ``i``."""
    prefix_masks = sliding_window_view(np.arange(2 * width) < width, width)
    return prefix_masks[width - lengths]


def substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Extract many short, possibly overlapping substrings of ``data``."""
    width = int(lengths.max(initial=1))
    flat_bytes = byte_matrix(data, starts, width)[length_mask(lengths, width)]
    return to_binary_array(flat_bytes, lengths_to_offsets(lengths))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row at which ``column`` reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cum_bytes = np.cumsum(byte_lengths(batch[column]))
            num_rows = min(
                int(np.searchsorted(cum_bytes, remaining_bytes)) + 1, len(batch)
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cum_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                pending = [pa.concat_batches(pending)]
                remaining_bytes = target_bytes
                yield pending.pop()
    if pending:
        yield pa.concat_batches(pending)
