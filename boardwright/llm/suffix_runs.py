"""Building, encoding and merging sorted runs of anchored suffixes, and finding repeats in them.

Rows follow the schema in :mod:`boardwright.llm.suffix_anchors`. Repeats are returned as spans: a
document's ``id`` and ``checksum``, with ``start`` and ``end`` byte offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from boardwright.llm.arrays import (
    byte_matrix,
    flatten_bytes,
    byte_lengths,
    to_bytes_list,
    substrings,
)
from boardwright.llm.loser_tree import merge_sorted_runs
from boardwright.llm.suffix_anchors import anchor_position_counts

# Runs make up nearly all shuffle data. Higher levels cost much more and save only about 1%.
_COMPRESSION_LEVEL = 4
_DICTIONARY_BYTES = 128 << 10

_DOCUMENT_KEY_FIELDS = {"id": pa.int64(), "checksum": pa.int32()}

SPAN_SCHEMA = pa.schema(
    {**_DOCUMENT_KEY_FIELDS, "start": pa.int64(), "end": pa.int64()}
)

# Serialized runs are front-coded: each suffix omits the prefix ``shared`` with the previous one.
_RUN_SCHEMA = pa.schema(
    {"suffix": pa.binary(), "before": pa.binary(), "key": pa.int64()}
    | _DOCUMENT_KEY_FIELDS
    | {"position": pa.int32(), "shared": pa.int16()}
)


def sort_and_deduplicate(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Sort and deduplicate rows by ``suffix`` and ``before``.

    Returns the distinct rows and spans that fully cover every occurrence of a duplicated row.
    """
    rows = rows.sort_by([("suffix", "ascending"), ("before", "ascending")])
    equals_previous = np.zeros(len(rows) + 1, bool)
    if len(rows):
        column_matches = (
            pc.equal(rows[name][1:], rows[name][:-1]) for name in ("suffix", "before")
        )
        equals_previous[1:-1] = pc.and_(*column_matches).to_numpy(zero_copy_only=False)
    has_duplicate = equals_previous[:-1] | equals_previous[1:]
    spans = _build_spans(
        rows, byte_lengths(rows["before"]), byte_lengths(rows["suffix"]) * has_duplicate
    )
    return rows.filter(~equals_previous[:-1]), spans


def encode_runs(
    rows: pa.RecordBatch, task_ids: np.ndarray, dictionary: bytes = b""
) -> Iterator[tuple[int, bytes]]:
    """Partition sorted rows by ``task_ids`` and yield one compressed run per task."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, compression_dict)
    for task_id, run in _serialize_runs(rows, task_ids):
        yield task_id, compressor.compress(run)


def train_run_dictionary(rows: pa.RecordBatch, task_ids: np.ndarray) -> bytes:
    """Train a Zstandard dictionary so that short runs compress almost as well as long ones.

    Returns empty bytes if there are too few runs to train on.
    """
    runs = [run.to_pybytes() for _task_id, run in _serialize_runs(rows, task_ids)]
    try:
        # Fixing the segment size (k) and d-mer size (d) skips the parameter search.
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, runs, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def decode_and_merge_runs(
    runs: Sequence[bytes], dictionary: bytes = b""
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the rows of all runs in suffix order, with their longest common prefix (LCP) array."""
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    front_coded = [
        pa.ipc.read_record_batch(decompressor.decompress(run), _RUN_SCHEMA)
        for run in runs
    ]
    streams = [
        zip(run["shared"].to_numpy().tolist(), to_bytes_list(run["suffix"]))
        for run in front_coded
    ]
    run_indices, lcp, suffixes = zip(*merge_sorted_runs(streams))
    order = np.argsort(np.argsort(run_indices, kind="stable"))
    rows = pa.concat_batches(
        [run.drop_columns(["suffix", "shared"]) for run in front_coded]
    ).take(order)
    return rows.add_column(0, "suffix", pa.array(suffixes, pa.binary())), np.array(lcp)


def find_repeats(rows: pa.RecordBatch, lcp: np.ndarray, length: int) -> pa.RecordBatch:
    """Return spans where two sorted rows match for at least ``length`` bytes around their anchors.

    Suffixes that share a prefix form a contiguous LCP interval. Sorting an interval by reversed
    left context makes the rows with the longest left matches adjacent, so each interval is checked
    in a single pass without comparing all pairs.
    """
    key_length = length - anchor_position_counts(length)[0] + 1
    has_key_match = (lcp >= key_length) | (np.append(lcp[1:], 0) >= key_length)
    rows = rows.filter(has_key_match)
    lcp = lcp[has_key_match]
    reversed_contexts = pc.binary_reverse(rows["before"])
    context_order = pc.sort_indices(reversed_contexts).to_numpy().astype(np.int64)
    context_lengths = byte_lengths(reversed_contexts)

    left_extents, right_extents = np.zeros((2, len(rows)), np.int64)
    for right_length in np.unique(lcp[lcp >= key_length]):
        interval_ids = np.cumsum(lcp < right_length)
        is_branching = np.zeros(len(rows) + 1, bool)
        is_branching[interval_ids[lcp == right_length]] = True
        is_candidate = is_branching[interval_ids] & (
            context_lengths + right_length >= length
        )
        candidates = context_order[is_candidate[context_order]]
        candidates = candidates[np.argsort(interval_ids[candidates], kind="stable")]
        adjacent_pairs = np.stack([candidates[:-1], candidates[1:]])[
            :, np.diff(interval_ids[candidates]) == 0
        ]
        left_lengths = common_prefix_lengths(reversed_contexts, *adjacent_pairs)
        is_match = left_lengths + right_length >= length
        for match_indices in adjacent_pairs[:, is_match]:
            left_extents[match_indices] = np.maximum(
                left_extents[match_indices], left_lengths[is_match]
            )
            right_extents[match_indices] = right_length
    return _build_spans(rows, left_extents, right_extents)


def common_prefix_lengths(
    strings: pa.Array, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes for each index pair. Intended for short strings."""
    data, offsets = flatten_bytes(strings)
    lengths = np.diff(offsets)
    min_lengths = np.minimum(lengths[left_indices], lengths[right_indices])
    width = int(min_lengths.max(initial=0)) + 1
    mismatches = byte_matrix(data, offsets[left_indices], width) != byte_matrix(
        data, offsets[right_indices], width
    )
    mismatches[:, -1] = True
    return np.minimum(mismatches.argmax(axis=1), min_lengths)


def _serialize_runs(
    rows: pa.RecordBatch, task_ids: np.ndarray
) -> Iterator[tuple[int, pa.Buffer]]:
    order = np.argsort(task_ids, kind="stable")
    target_tasks, run_starts, counts = np.unique(
        task_ids[order], return_index=True, return_counts=True
    )
    lcp = common_prefix_lengths(rows["suffix"], np.roll(order, 1), order)
    lcp[run_starts] = 0
    data, offsets = flatten_bytes(rows["suffix"])
    suffix_tails = substrings(data, offsets[order] + lcp, np.diff(offsets)[order] - lcp)
    other_fields = rows.drop_columns("suffix").take(order)
    front_coded = pa.record_batch(
        [suffix_tails, *other_fields.columns, lcp], schema=_RUN_SCHEMA
    )
    for task_id, start, count in zip(target_tasks.tolist(), run_starts, counts):
        yield task_id, front_coded.slice(start, count).serialize()


def _build_spans(
    rows: pa.RecordBatch, left_extents: np.ndarray, right_extents: np.ndarray
) -> pa.RecordBatch:
    """Build a span around each anchor with a nonzero right extent, and merge them per document."""
    match_indices = np.flatnonzero(right_extents)
    ids, checksums, positions = (
        rows[name].to_numpy() for name in [*_DOCUMENT_KEY_FIELDS, "position"]
    )
    match_indices = match_indices[
        np.lexsort([checksums[match_indices], ids[match_indices]])
    ]
    is_new_doc = np.ones(len(match_indices), bool)
    is_new_doc[1:] = (np.diff(ids[match_indices]) != 0) | (
        np.diff(checksums[match_indices]) != 0
    )
    # Offset each document into a disjoint range so starts and ends can be sorted independently.
    doc_offsets = np.cumsum(is_new_doc) << 32
    starts = np.sort(doc_offsets + (positions - left_extents)[match_indices])
    ends = np.sort(doc_offsets + (positions + right_extents)[match_indices])
    is_gap = np.ones(len(match_indices) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    is_span_start = is_gap[:-1]
    is_span_end = is_gap[1:]
    doc_key_columns = [
        ids[match_indices[is_span_start]],
        checksums[match_indices[is_span_start]],
    ]
    bounds = [(starts - doc_offsets)[is_span_start], (ends - doc_offsets)[is_span_end]]
    return pa.record_batch([*doc_key_columns, *bounds], schema=SPAN_SCHEMA)
