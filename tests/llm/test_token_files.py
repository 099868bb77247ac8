from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardwright.llm.addressable_codes import (
    optimal_chunk_widths,
    encode,
    decode_values_at,
)
from boardwright.llm.token_files import (
    TokenFile,
    read_token_files,
    tokens_at,
    write_token_files,
)
from boardwright.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import documents, reference_token_ids, edge_case_rows

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("tokens") / "with space")
    docs_df = documents(spark, edge_case_rows())
    write_token_files(
        docs_df,
        corpus_dir,
        resolve_vocabulary_path(VOCABULARY),
        end_id=2,
        tokens_per_file=150,
    )
    return corpus_dir


@pytest.fixture(scope="module")
def stored(spark, corpus):
    return sorted(read_token_files(spark, corpus).collect(), key=lambda row: row.start)


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
@settings(deadline=None, database=None)
def test_encode_decode_round_trip(values):
    levels = encode(np.array(values, np.uint32))
    assert (
        decode_values_at(levels, np.arange(len(values))[::-1]).tolist() == values[::-1]
    )


def test_random_access_across_many_directory_blocks():
    rng = np.random.default_rng(0)
    values = np.minimum(rng.zipf(1.2, 300_000), 2**32 - 1).astype(np.uint32)
    levels = encode(values)
    positions = rng.integers(0, len(values), 5000)
    assert len(levels) > 2 and len(levels[1].block_ranks) > 1
    assert (decode_values_at(levels, positions) == values[positions]).all()


def test_optimal_chunk_widths_minimize_encoded_size():
    values = np.minimum(np.random.default_rng(1).zipf(1.5, 2000), 1023).astype(
        np.uint32
    )

    def count_bits(boundaries):
        level_counts = [
            len(values),
            *((values >> boundary > 0).sum() for boundary in boundaries),
        ]
        widths = [
            high - low + 1.25 * (high < 10)
            for low, high in pairwise([0, *boundaries, 10])
        ]
        return np.dot(level_counts, widths)

    min_bits = min(
        count_bits(boundaries)
        for n in range(10)
        for boundaries in combinations(range(1, 10), n)
    )
    assert count_bits(np.cumsum(optimal_chunk_widths(values))[:-1]) == min_bits


def test_documents_round_trip_in_doc_id_order(stored):
    doc_ids, texts = zip(*edge_case_rows())
    token_ids = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(resolve_vocabulary_path(VOCABULARY), texts)
    ]
    expected = zip(doc_ids, map(np.ndarray.tobytes, token_ids))
    assert Counter((row.doc_id, row.token_bytes) for row in stored) == Counter(expected)
    assert [row.doc_id for row in stored] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored])[:-1],
    ]


def test_token_lookup_by_position(spark, corpus, stored):
    token_ids = np.frombuffer(
        b"".join(row.token_bytes for row in stored), "<u4"
    ).tolist()
    in_range = [0, 0, *range(1, len(token_ids), 97), len(token_ids) - 1]
    out_of_range = [None, -1, len(token_ids)]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in in_range + out_of_range], "position bigint"
    )
    expected = [(pos, token_ids[pos]) for pos in in_range] + [
        (pos, None) for pos in out_of_range
    ]
    assert Counter(map(tuple, tokens_at(positions_df, corpus).collect())) == Counter(
        expected
    )


def test_rejects_corrupt_files_and_out_of_range_positions(corpus):
    content = next(Path(corpus).glob("tokens/*.dac")).read_bytes()
    with pytest.raises(IndexError):
        TokenFile(content).tokens_at([10**9])
    # Simulate a truncated file and a corrupt header.
    for corrupted in (content[:-8], b"x" + content[1:]):
        with pytest.raises(ValueError):
            TokenFile(corrupted)


def test_existing_corpus_is_not_overwritten(spark, corpus):
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), corpus, resolve_vocabulary_path(VOCABULARY), 2
        )


def test_empty_input_writes_empty_corpus(spark, output):
    write_token_files(
        documents(spark, []), output, resolve_vocabulary_path(VOCABULARY), 2
    )
    assert read_token_files(spark, output).isEmpty()
