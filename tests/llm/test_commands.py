import zlib

import numpy as np

from boardwright.cli import main
from boardwright.llm import jobs
from boardwright.llm.token_files import read_token_files
from boardwright.llm.tokenizing import resolve_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, reference_token_ids


def test_command_saves_result_and_retains_token_files(spark, tmp_path):
    source_dir, tokens_dir, index_dir = (
        str(tmp_path / name) for name in ("source", "tokens", "index")
    )
    documents(spark, [(8, "Hello, world"), (5, None)]).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    main(
        ["token_file_index", source_dir, "--output", tokens_dir, "--save", index_dir],
        jobs,
    )

    [ids] = reference_token_ids(
        resolve_vocabulary_path("word_bpe_49k.json"), ["Hello, world"]
    )
    checksums = [
        zlib.crc32(np.array([*doc_tokens, 2], "<u4")) for doc_tokens in ([], ids)
    ]
    expected = [(5, 0, 1, checksums[0]), (8, 1, len(ids) + 1, checksums[1])]
    assert_same_rows(spark.read.parquet(index_dir), expected)
    assert read_token_files(spark, tokens_dir).count() == 2
