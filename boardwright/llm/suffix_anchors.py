"""Selection of the sparse set of suffixes needed to find every repeated window of a given length.

Each window has an anchor: the start of its *key*, the short substring with the smallest hash (a
minimizer; Roberts et al., 2004). The anchor depends only on the window's bytes, so identical
windows are anchored at the same offset. Adjacent windows usually share an anchor and are
represented by a single row. It holds the ``suffix`` from the anchor to the end of the last window,
the bytes ``before`` the anchor back to the start of the first window, the ``key`` hash, and the
anchor's ``position`` in the document identified by ``id`` and ``checksum``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boardwright.llm.arrays import (
    byte_matrix,
    flatten_bytes,
    byte_lengths,
    expand_counts,
    substrings,
)

MAX_LENGTH = 4096

# An offset within a block must fit in the low 16 bits of a uint32.
_BLOCK_BYTES = 1 << 16
_NARROWING_FACTOR = 6
_HASH_MULTIPLIER = np.uint32(2654435761)
_BYTE_WEIGHTS = np.random.default_rng(0).integers(0, 2**64, MAX_LENGTH, np.uint64)


def anchor_position_counts(length: int) -> list[int]:
    """Count a window's candidate anchor positions, initially and after each :func:`refine_anchors`."""
    key_length = 1 << max(length // 6, 1).bit_length() - 1
    position_counts = [length - key_length + 1]
    while position_counts[-1] > 1:
        position_counts.append(-(-position_counts[-1] // _NARROWING_FACTOR))
    return position_counts


def generate_anchored_suffixes(
    docs: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield suffix rows that cover every window exactly once, one batch per block of bytes."""
    data, offsets = flatten_bytes(docs["text"])
    n_positions = anchor_position_counts(length)[0]
    # Offsets at which windows start or stop fitting within a single document.
    doc_bounds = np.union1d(offsets, offsets - length + 1)
    for start in range(0, len(data) - length + 1, _BLOCK_BYTES - length + 1):
        block = data[start : start + _BLOCK_BYTES]
        minimizers = _find_minimizers(block, length - n_positions + 1, n_positions)
        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_boundary[
            doc_bounds[
                slice(*np.searchsorted(doc_bounds, [start, start + len(minimizers)]))
            ]
            - start
        ] = True
        bounds = np.flatnonzero(is_boundary)
        doc_indices = np.searchsorted(offsets, start + bounds[:-1], "right") - 1
        fits_in_doc = start + bounds[:-1] + length <= offsets[doc_indices + 1]
        first_starts = bounds[:-1][fits_in_doc]
        last_starts = bounds[1:][fits_in_doc] - 1
        doc_indices = doc_indices[fits_in_doc]
        anchors = minimizers[first_starts].astype(np.int64)
        columns = _build_suffix_columns(
            block, first_starts, anchors, last_starts + length, length - n_positions + 1
        )
        yield _add_document_positions(
            columns, docs, doc_indices, start + anchors - offsets[doc_indices]
        )


def refine_anchors(
    rows: pa.RecordBatch, length: int, n_positions: int
) -> pa.RecordBatch:
    """Re-anchor the same windows with longer keys to split up the rows of a hot key.

    Each anchor shifts left in steps of ``n_positions``, as far as its window allows.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(rows["before"], rows["suffix"], b"")
    )
    # Range of distances from a row's window starts to its anchor.
    min_distance = length - byte_lengths(rows["suffix"])
    max_distance = byte_lengths(rows["before"])
    row_indices, steps = expand_counts(
        max_distance // n_positions - min_distance // n_positions + 1
    )
    shifts = (min_distance[row_indices] // n_positions + steps) * n_positions
    anchors = offsets[row_indices] + max_distance[row_indices] - shifts
    starts = np.maximum(anchors - n_positions + 1, offsets[row_indices])
    ends = np.minimum(anchors + length, offsets[row_indices + 1])
    columns = _build_suffix_columns(
        data, starts, anchors, ends, length - n_positions + 1
    )
    return _add_document_positions(
        columns, rows, row_indices, rows["position"].to_numpy()[row_indices] - shifts
    )


def _find_minimizers(
    block: np.ndarray, key_length: int, n_positions: int
) -> np.ndarray:
    """Return the offset of each window's minimizer, choosing the leftmost key on ties.

    Both the key hashes and the sliding-window minimum are computed by doubling.
    """
    hashes, width = block.astype(np.uint32), 1
    while width < key_length:
        mixed = hashes[:-width] * _HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> 15) + hashes[width:]
        width = 2 * width
    minima = hashes * _HASH_MULTIPLIER & 0xFFFF0000 | np.arange(
        len(hashes), dtype=np.uint32
    )
    width = 1
    while step := min(width, n_positions - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & 0xFFFF


def _build_suffix_columns(
    data: np.ndarray,
    starts: np.ndarray,
    anchors: np.ndarray,
    ends: np.ndarray,
    key_length: int,
) -> dict[str, pa.Array]:
    key_hashes = byte_matrix(data, anchors, key_length) @ _BYTE_WEIGHTS[:key_length]
    return {
        "suffix": substrings(data, anchors, ends - anchors),
        "before": substrings(data, starts, anchors - starts),
        "key": pa.array((key_hashes >> 8).view(np.int64)),
    }


def _add_document_positions(
    columns: dict[str, pa.Array],
    source: pa.RecordBatch,
    row_indices: np.ndarray,
    positions: np.ndarray,
) -> pa.RecordBatch:
    doc_key_columns = {
        name: source[name].take(row_indices) for name in ("id", "checksum")
    }
    return pa.record_batch(
        {**columns, **doc_key_columns, "position": positions.astype(np.int32)}
    )
