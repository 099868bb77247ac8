"""Pack documents into training windows using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts the
open windows at each fill level and places each document to minimize the sum of the squared counts.
This keeps gaps of all sizes available, so later documents tend to fit exactly. It is an online
algorithm, so each partition is packed independently without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwright.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    flatten_token_ids,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from boardwright.llm.documents import BATCH_BYTES, map_batches, text_bytes
from boardwright.llm.tokenizing import build_document_encoder

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_bytes binary"
)
_INFEASIBLE_COST = 1 << 40


class Piece(NamedTuple):
    """A contiguous span of one document's tokens."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 1024,
    max_padding: int = 8,
    tokens_per_round: int = 8_000_000,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack the tokens into fixed-size windows.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``offset`` in the window ``sequence_id``, and its ids as ``token_bytes``
    (32-bit little-endian). Every token belongs to exactly one piece. Sequence ids are unique but
    not consecutive, and the layout is deterministic for a given partitioning.

    Each task flushes its windows every ``tokens_per_round`` tokens to bound memory usage. At most
    one window per round needs more than ``max_padding`` padding tokens. Set ``max_padding`` to
    ``window`` to split only documents that are longer than a window.

    A null or empty text yields only ``end_id``. Duplicate rows and null ids are packed like any
    others, and extra columns are ignored.
    """
    if window < 1 or max_padding < 0:
        raise ValueError("the window must be positive, and the padding not negative")
    encode = build_document_encoder(docs.sparkSession, tokenizer_file, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            batch.set_column(0, "ids", encode(batch["text"])) for batch in batches
        )
        num_emitted = 0
        for doc_batch in rebatch_by_bytes(
            encoded, "ids", tokens_per_round * TOKEN_ID_DTYPE.itemsize
        ):
            doc_lengths = np.diff(flatten_token_ids(doc_batch["ids"])[1]).tolist()
            windows = fill_window_gaps(
                pack_sum_of_squares(doc_lengths, window), window, max_padding
            )
            pieces = _build_piece_batch(
                doc_batch, windows, (doc_batch["task"][0].as_py() << 32) + num_emitted
            )
            yield from rebatch_by_bytes([pieces], "token_bytes", BATCH_BYTES)
            num_emitted += len(windows)

    # Sort within partitions so that task retries produce the same output.
    sorted_docs = docs.select(
        text_bytes().alias("text"), F.col("doc_id").cast("bigint")
    )
    sorted_docs = sorted_docs.sortWithinPartitions("doc_id", "text")
    return map_batches(
        sorted_docs.withColumn("task", F.spark_partition_id()),
        pack_partition,
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per window with its padded ``token_bytes``, ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_bytes"))
    )
    tokens = F.aggregate(
        "parts.token_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(tokens, window * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "token_bytes"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def pack_sum_of_squares(doc_lengths: Sequence[int], capacity: int) -> list[list[Piece]]:
    """Pack documents in input order, breaking ties in favor of the highest fill level.

    A long document is split into full windows, and its remainder is packed like a short document.
    """
    windows: list[list[Piece]] = []
    windows_by_level: dict[int, list[list[Piece]]] = defaultdict(list)
    # Change in the sum of squares when a window exits or enters a level (zero if new or full).
    exit_costs = np.full(capacity + 1, _INFEASIBLE_COST)
    entry_costs = np.ones(capacity + 1, np.int64)
    exit_costs[0] = entry_costs[capacity] = 0

    for doc_index, length in enumerate(doc_lengths):
        remainder = length % capacity
        windows += [
            [Piece(doc_index, start, capacity)]
            for start in range(0, length - remainder, capacity)
        ]
        if not remainder:
            continue
        costs = exit_costs[: capacity - remainder + 1] + entry_costs[remainder:]
        level = capacity - remainder - int(costs[::-1].argmin())
        if not level:
            windows.append([])
        target_window = windows_by_level[level].pop() if level else windows[-1]
        target_window.append(Piece(doc_index, length - remainder, remainder))
        windows_by_level[level + remainder].append(target_window)
        for changed_level in (level, level + remainder):
            if 0 < changed_level < capacity:
                count = len(windows_by_level[changed_level])
                exit_costs[changed_level] = 1 - 2 * count if count else _INFEASIBLE_COST
                entry_costs[changed_level] = 1 + 2 * count
    return windows


def fill_window_gaps(
    windows: list[list[Piece]], capacity: int, max_padding: int
) -> list[list[Piece]]:
    """Fill gaps larger than ``max_padding`` by moving tokens from the emptiest windows."""

    def free_space(pieces: list[Piece]) -> int:
        return capacity - sum(piece.length for piece in pieces)

    underfilled = deque(
        sorted(
            (pieces for pieces in windows if free_space(pieces) > max_padding),
            key=free_space,
        )
    )
    while len(underfilled) > 1:
        fullest = underfilled[0]
        emptiest = underfilled[-1]
        doc_index, start, length = emptiest.pop()
        num_moved = min(length, free_space(fullest))
        fullest.append(Piece(doc_index, start, num_moved))
        if num_moved < length:
            emptiest.append(Piece(doc_index, start + num_moved, length - num_moved))
        if free_space(fullest) <= max_padding:
            underfilled.popleft()
        if not emptiest:
            underfilled.pop()
    return [pieces for pieces in windows if pieces]


def _build_piece_batch(
    doc_batch: pa.RecordBatch, windows: list[list[Piece]], first_sequence_id: int
) -> pa.RecordBatch:
    placements = []
    for sequence_id, pieces in enumerate(windows, first_sequence_id):
        offset = 0
        for piece in pieces:
            placements.append((*piece, sequence_id, offset))
            offset += piece.length
    # Sorted by document and start, the pieces cover the flattened token ids contiguously.
    doc_indices, starts, lengths, sequence_ids, offsets = np.array(sorted(placements)).T
    ids, doc_offsets = flatten_token_ids(doc_batch["ids"])
    return pa.record_batch(
        {
            "doc_id": doc_batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "token_bytes": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
    )
