import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from boardwright.llm.byte_pairs import SPLIT_PATTERN, Codec, decode_ids, encode_texts
from boardwright.llm.token_jobs import byte_pair_digests
from boardwright.llm.tokenizing import resolve_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
)


def build_reference_encoding(
    rank_lines: bytes, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_lines.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def rank_file():
    return resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    return build_reference_encoding(Path(rank_file).read_bytes())


@pytest.fixture(scope="module")
def codec(rank_file):
    return Codec(Path(rank_file).read_bytes())


@given(
    st.lists(st.text(st.characters(max_codepoint=0x52F) | st.sampled_from(" \n's語😀")))
)
@example(EDGE_CASE_TEXTS)
@example(
    [
        "a" * 20_001,
        " " * 3000 + "x",
        random_text(0, 3000).replace(" ", ""),
        random_text(1, 20_000),
    ]
)
@settings(deadline=None, database=None)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@given(
    st.lists(st.text("ab ", min_size=2, max_size=5), unique=True), st.integers(0, 99)
)
@settings(deadline=None, database=None, max_examples=40)
def test_matches_tiktoken_with_ties_arbitrary_ranks_and_custom_pattern(tokens, seed):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    rank_lines = b"\n".join(
        b"%s %d" % (base64.b64encode(t), rank) for rank, t in enumerate(vocabulary)
    )
    texts = [random_text(seed + n, 1 + n % 4, "aab") for n in range(90)] + [
        random_text(seed, 99, "ab")
    ]
    expected = list(
        map(build_reference_encoding(rank_lines, ".+").encode_ordinary, texts)
    )
    assert Codec(rank_lines, ".+").encode(pa.array(texts)).to_pylist() == expected


def test_invalid_utf8_round_trips(codec):
    # Synthetic input with deliberately invalid UTF-8.
    invalid_utf8 = pa.array([b"caf\xe9 \xff\xfe ok \xe2\x80"])
    assert codec.decode(codec.encode(invalid_utf8)) == invalid_utf8


def test_decode_treats_null_list_as_empty_and_rejects_invalid_ids(codec):
    list_type = pa.list_(pa.int32())
    assert codec.decode(pa.array([None, []], list_type)).to_pylist() == [b"", b""]
    for invalid_id in (-1, 10**6, None):
        with pytest.raises((IndexError, ValueError)):
            codec.decode(pa.array([[invalid_id]], list_type))


def test_digests_match_reference_for_edge_cases(spark, library):
    def expected_digests(doc_id, text):
        ids = library.encode_ordinary(text or "")
        hash_inputs = (",".join(map(str, ids)), text or "")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    actual = byte_pair_digests(spark, {"documents": documents(spark, edge_case_rows())})
    assert_same_rows(actual, [expected_digests(*row) for row in edge_case_rows()])


def test_separate_encode_and_decode_steps_round_trip(spark, rank_file):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)), partitions=1)
    decoded = decode_ids(encode_texts(docs, rank_file), rank_file)
    assert [row.decoded.decode() for row in decoded.collect()] == EDGE_CASE_TEXTS
    assert_other_columns_preserved(decoded, "token_ids", "decoded")
    assert encode_texts(documents(spark, []), rank_file).collect() == []
