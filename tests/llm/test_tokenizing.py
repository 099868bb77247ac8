from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from boardwright.llm.arrays import concat_by_offsets, rebatch_by_bytes
from boardwright.llm.tokenizing import (
    CachingPartEncoder,
    serialize_token_ids,
    build_tokenizer_encoder,
    split_words,
    resolve_vocabulary_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXTS = st.lists(st.text(" \n\t\r\x1c\x85  　'stA7é́.,!<語", max_size=25))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    encode = build_tokenizer_encoder(Path(resolve_vocabulary_path(name)).read_bytes())

    @given(TEXTS)
    @example(EDGE_CASE_TEXTS)
    @settings(deadline=None, database=None)
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts, pa.string())) == serialize_token_ids(expected)

    assert_matches_tokenizer()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "one, two.\nthree"
    encoded = build_tokenizer_encoder(tokenizer.to_str().encode())(pa.array([text]))
    assert encoded == serialize_token_ids([tokenizer.encode(text).ids])


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_is_lossless(texts):
    strings = pa.array(["sliced off", *texts], pa.binary())[1:]
    assert concat_by_offsets(*split_words(strings)) == strings


@pytest.mark.parametrize("memory, calls", [(1000, 3), (0, 5)])
def test_word_is_reencoded_only_after_cache_eviction(memory, calls):
    cache_misses = []
    encoder = CachingPartEncoder(
        lambda words: cache_misses.extend(words) or words, memory
    )
    for text in (b" a b a", b" b c a"):
        assert encoder.encode(*split_words(pa.array([text]))).to_pylist() == [text]
    assert len(cache_misses) == calls


def test_rebatching_is_independent_of_input_batch_boundaries():
    rows = pa.record_batch({"value": [b"x" * size for size in (2, 2, 9, 0, 1, 3, 1)]})
    for batches in ([rows], [rows[:1], rows[1:1], rows[1:5], rows[5:]]):
        assert [len(batch) for batch in rebatch_by_bytes(batches, "value", 4)] == [
            2,
            1,
            3,
            1,
        ]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path("any.json")
