"""Byte-level BPE encoding and decoding from a rank file, matching the output of ``tiktoken``.

A rank file has one line per token: its Base64-encoded bytes and its rank, which is also its id.
Texts are pre-tokenized with a split pattern, and :mod:`boardwright.llm.pair_merging` merges the
bytes of each match. All operations are narrow transformations and require no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwright.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    byte_matrix,
    flatten_bytes,
    flatten_token_ids,
    concat_by_offsets,
    byte_lengths,
    lengths_to_offsets,
    to_bytes_list,
    length_mask,
)
from boardwright.llm.documents import add_batch_columns, cache_per_worker, text_bytes
from boardwright.llm.pair_merging import NO_TOKEN, merge_piece, merge_pieces
from boardwright.llm.tokenizing import (
    CachingPartEncoder,
    serialize_token_ids,
    split_words,
)

# The pre-tokenization pattern used by GPT-2 and compatible vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CELLS_PER_FOREST = 1 << 16
_MIN_VECTORIZED_PIECES = 16


def encode_texts(
    docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode each full text into a ``token_ids`` column, without special tokens.

    A null or empty text yields an empty list. Pairs of equal rank are merged leftmost first. Only
    ``text`` is read, so duplicate rows and nulls in other columns have no effect.
    """
    get_codec = _broadcast_codec(docs, rank_file, pattern)
    return add_batch_columns(
        docs,
        text_bytes(),
        lambda texts: [get_codec().encode(texts)],
        token_ids="array<int>",
    )


def decode_ids(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded`` bytes. Null lists count as empty; unknown ids raise."""
    get_codec = _broadcast_codec(df, rank_file, SPLIT_PATTERN)
    return add_batch_columns(
        df, F.col("token_ids"), lambda ids: [get_codec().decode(ids)], decoded="binary"
    )


def encode_and_decode(
    docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one pass for round-trip checks."""
    get_codec = _broadcast_codec(docs, rank_file, pattern)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)]

    return add_batch_columns(
        docs, text_bytes(), round_trip, token_ids="array<int>", decoded="binary"
    )


class Codec:
    """Batch encoder and decoder for a byte-level BPE vocabulary."""

    def __init__(self, rank_data: bytes, pattern: str = SPLIT_PATTERN) -> None:
        fields = rank_data.split()
        self._ranks = ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._merged = np.array([*pair_ranks.values(), NO_TOKEN])
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must have no capturing groups")
        self._words = CachingPartEncoder(self._encode_matches)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        # The default pattern never matches across words, so they can be encoded independently.
        encode_by_word = self._pattern.pattern == SPLIT_PATTERN
        encoded = (
            self._words.encode(*split_words(texts))
            if encode_by_word
            else self._encode_matches(texts)
        )
        ids, offsets = flatten_token_ids(encoded)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.view("<i4"))

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        return concat_by_offsets(
            tokens, lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        )

    def _encode_matches(self, texts: pa.Array) -> pa.BinaryArray:
        find_all = self._pattern.findall
        matches_per_text = [
            find_all(text.decode("utf-8", "surrogateescape"))
            for text in to_bytes_list(texts)
        ]
        pieces = [
            match.encode("utf-8", "surrogateescape")
            for matches in matches_per_text
            for match in matches
        ]
        encoded = self._encode_pieces(pa.array(pieces, pa.binary()))
        return concat_by_offsets(
            encoded, lengths_to_offsets(list(map(len, matches_per_text)))
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Look up in-vocabulary pieces directly, and merge the rest in length-bucketed batches."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        widths = np.where(
            vocab_ids < 0, 1 << np.frexp(byte_lengths(pieces))[1].astype(np.int64), 0
        )
        ids = vocab_ids[vocab_ids >= 0].astype(TOKEN_ID_DTYPE)
        encoded = [to_binary_array(ids, np.arange(len(ids) + 1))]
        for width in np.unique(widths[vocab_ids < 0]).tolist():
            bucket = pieces.filter(widths == width)
            batch_size = max(_CELLS_PER_FOREST // width, 1)
            for batch_start in range(0, len(bucket), batch_size):
                encoded.append(
                    self._merge(bucket.slice(batch_start, batch_size), width)
                )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    def _merge(self, pieces: pa.BinaryArray, width: int) -> pa.BinaryArray:
        if len(pieces) < _MIN_VECTORIZED_PIECES:
            return serialize_token_ids(
                [merge_piece(piece, self._ranks) for piece in to_bytes_list(pieces)]
            )
        data, offsets = flatten_bytes(pieces)
        byte_ids = self._byte_ids[byte_matrix(data, offsets[:-1], width)]
        byte_ids[~length_mask(np.diff(offsets), width)] = NO_TOKEN
        tokens = merge_pieces(byte_ids, self._pair_ranks)
        token_mask = tokens != NO_TOKEN
        return to_binary_array(
            tokens[token_mask].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(token_mask.sum(axis=1)),
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]


def _broadcast_codec(
    df: DataFrame, rank_file: str, pattern: str
) -> Callable[[], Codec]:
    rank_data = Path(rank_file).read_bytes()
    return cache_per_worker(
        df.sparkSession, lambda data: Codec(data, pattern), rank_data
    )
