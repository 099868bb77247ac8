"""Text tokenisation with a per-worker cache that avoids re-encoding repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import batched, chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from boardwright.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    flatten_bytes,
    concat_by_offsets,
    lengths_to_offsets,
    to_bytes_list,
)
from boardwright.llm.documents import cache_per_worker

# Maps strings to their token ids, with each row packed as little-endian 32-bit integers.
Encoder = Callable[[pa.Array], pa.BinaryArray]

_MAX_CACHE_BYTES = 48 << 20
_STRINGS_PER_CALL = 2048

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]

# Covers every kind of split_words boundary, between characters of every class.
_PROBE_TEXT = "".join(
    map(
        "".join,
        product("aB7é語.'", [*' \n!"#$%&()*+,-./', "  ", "\n\n", " \n"], "sB7é語.'"),
    )
)


def resolve_vocabulary_path(name: str, vocabulary_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``vocabulary_dir``, which defaults to ``$TOKENIZER_DIR``."""
    vocabulary_dir = vocabulary_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(vocabulary_dir, name)


def build_document_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Encoder:
    """Build an executor-side encoder that tokenises each text and appends ``end_id``.

    The ids match the ``tokenizers`` library's output for the whole text. No other special tokens
    are added, and special token strings in the input are treated as plain text. The tokenizer
    file is read on the driver and broadcast, so executors don't need a local copy.
    """
    get_encoder = cache_per_worker(
        spark, build_tokenizer_encoder, Path(tokenizer_path).read_bytes()
    )
    end_id_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    return lambda texts: pc.binary_join_element_wise(
        get_encoder()(texts), end_id_bytes, b""
    )


def build_tokenizer_encoder(definition: bytes) -> Encoder:
    """Build an encoder from tokenizer JSON, caching by word if words tokenise independently."""
    # Spark runs one task per core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: pa.Array) -> pa.BinaryArray:
        encoded_batches = [serialize_token_ids([])]
        for batch in batched(to_bytes_list(strings), _STRINGS_PER_CALL):
            texts = [string.decode(errors="replace") for string in batch]
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            encoded_batches.append(
                serialize_token_ids([encoding.ids for encoding in encodings])
            )
        return pa.concat_arrays(encoded_batches)

    if not _splits_on_word_boundaries(tokenizer):
        return encode
    word_encoder = CachingPartEncoder(encode)
    return lambda texts: word_encoder.encode(*split_words(texts))


def serialize_token_ids(token_id_lists: list[list[int]]) -> pa.BinaryArray:
    """Serialise lists of token ids to the binary format that an :data:`Encoder` returns."""
    token_ids = np.fromiter(chain.from_iterable(token_id_lists), TOKEN_ID_DTYPE)
    return to_binary_array(
        token_ids, lengths_to_offsets(list(map(len, token_id_lists)))
    )


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts losslessly, returning the words and each text's offset into the word array.

    A word ends where a space or line feed follows a non-whitespace character, and where
    one of ``!"#$%&()*+,-./`` follows a letter from a to z.
    """
    data, offsets = flatten_bytes(texts)
    left, right = data[:-1], data[1:]
    is_whitespace = (right == ord(" ")) | (right == ord("\n"))
    is_punctuation = (right >= ord("!")) & (right <= ord("/")) & (right != ord("'"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace & (left > ord(" ")) | is_punctuation & (
        left >= ord("a")
    ) & (left <= ord("z"))

    multibyte_boundaries = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80)) + 2
    suffixes = (
        data[multibyte_boundaries - 2].astype(np.int32) << 8
        | data[multibyte_boundaries - 1]
    )
    is_boundary[multibyte_boundaries[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = (
        False
    )

    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class CachingPartEncoder:
    """Encodes rows made up of independent parts, using a size-bounded cache of encoded parts."""

    def __init__(
        self, encoder: Encoder, max_cache_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self._encode_new = encoder
        self._remembered_bytes = max_cache_bytes
        self._known = pa.schema({"part": pa.binary(), "ids": pa.binary()}).empty_table()

    def encode(self, parts: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
        """Encode ``parts`` and concatenate their token ids into rows delimited by ``offsets``."""
        if self._known.nbytes > self._remembered_bytes:
            self._known = self._known.schema.empty_table()
        dict_array = parts.dictionary_encode()
        codes = pc.index_in(self._known["part"], dict_array.dictionary)
        cached_codes = codes.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(codes.is_valid())

        new_codes = np.delete(np.arange(len(dict_array.dictionary)), cached_codes)
        new_parts = dict_array.dictionary.take(new_codes)
        new_ids = self._encode_new(new_parts)
        if len(new_parts):
            new_entries = pa.table([new_parts, new_ids], self._known.column_names)
            self._known = pa.concat_tables([self._known, new_entries])
        if self._known["part"].num_chunks > 256:
            self._known = self._known.combine_chunks()

        token_ids = pa.concat_arrays([*cached_ids.chunks, new_ids])
        ids_by_code = token_ids.take(
            np.argsort(np.concatenate([cached_codes, new_codes]))
        )
        return concat_by_offsets(ids_by_code.take(dict_array.indices), offsets)


def _splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check whether pre-tokenising word by word gives the same result as for the whole text."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or not all(
        token.special for token in added_tokens
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _span in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    words, _offsets = split_words(pa.array([_PROBE_TEXT]))
    return pre_tokenize(_PROBE_TEXT) == [
        piece for word in to_bytes_list(words) for piece in pre_tokenize(word.decode())
    ]
