from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from boardwright.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_sum_of_squares,
    fill_window_gaps,
)
from boardwright.llm.token_jobs import packing_layout
from boardwright.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_rows,
    get_executed_plan,
)

CAPACITY = 12
SIZES = st.lists(st.integers(1, 3 * CAPACITY), max_size=60)


def brute_force_fill_levels(sizes):
    """Return sorted fill levels, recomputing the sum of squares for every candidate placement."""

    def sum_of_squares(levels):
        return sum(n**2 for level, n in Counter(levels).items() if 0 < level < CAPACITY)

    levels = []
    for full_windows, remainder in (divmod(size, CAPACITY) for size in sizes):
        levels += [CAPACITY] * full_windows + [0]
        candidates = [
            (
                sum_of_squares([*levels[:i], level + remainder, *levels[i + 1 :]]),
                -level,
                i,
            )
            for i, level in enumerate(levels)
            if level + remainder <= CAPACITY
        ]
        levels[min(candidates)[2]] += remainder
    return sorted(filter(None, levels))


def window_fill_levels(windows):
    return sorted(sum(piece.length for piece in pieces) for pieces in windows)


@given(SIZES)
@settings(deadline=None, database=None)
def test_sum_of_squares_packing_matches_brute_force(sizes):
    assert window_fill_levels(
        pack_sum_of_squares(sizes, CAPACITY)
    ) == brute_force_fill_levels(sizes)


@given(SIZES, st.integers(0, CAPACITY))
@settings(deadline=None, database=None)
def test_gap_filling_preserves_tokens_and_leaves_at_most_one_underfilled_window(
    sizes, tolerance
):
    windows = fill_window_gaps(
        pack_sum_of_squares(sizes, CAPACITY), CAPACITY, tolerance
    )
    tokens = [
        (doc, start + i)
        for pieces in windows
        for doc, start, n in pieces
        for i in range(n)
    ]
    assert sorted(tokens) == [
        (doc, i) for doc, size in enumerate(sizes) for i in range(size)
    ]
    assert all(
        CAPACITY - tolerance <= level <= CAPACITY
        for level in window_fill_levels(windows)[1:]
    )


def test_packed_pieces_cover_each_token_once_and_are_contiguous(spark):
    rows = edge_case_rows()
    vocabulary = resolve_vocabulary_path("byte_bpe_50k.json")
    packed_df = pack_documents(
        documents(spark, rows), vocabulary, 7, 64, tokens_per_round=500
    )
    pieces = packed_df.collect()

    expected = Counter(
        (doc_id, len(ids) + 1, *token)
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(vocabulary, [text for _, text in rows])
        )
        for token in enumerate([*ids, 7])
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece.token_bytes, "<u4").tolist(), piece.start
        )
    )

    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert len(sequences[piece.sequence_id]) == 4 * piece.offset
        assert len(piece.token_bytes) == 4 * piece.length
        sequences[piece.sequence_id] += piece.token_bytes
    assembled_df = assemble_sequences(packed_df, 64, pad_id=9).select(
        "sequence_id", "token_bytes"
    )
    padded = {
        key: ids + b"\x09\0\0\0" * (64 - len(ids) // 4)
        for key, ids in sequences.items()
    }
    assert dict(assembled_df.collect()) == padded


def test_sample_packs_with_high_utilization_and_no_shuffle(spark, sample):
    layout_df = packing_layout(spark, sample)
    assert "Exchange" not in get_executed_plan(layout_df)
    assert (
        layout_df.selectExpr(
            "sum(length) / count(DISTINCT sequence_id) / 1024"
        ).first()[0]
        > 0.995
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), resolve_vocabulary_path("byte_bpe_50k.json"), 0
    ).isEmpty()
