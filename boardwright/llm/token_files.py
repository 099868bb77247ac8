"""Store a tokenised corpus as binary files that support random access to individual tokens.

A corpus folder contains ``tokens/*.dac`` and a Parquet ``manifest`` that lists each file's
``path``, ``n_documents``, ``n_tokens`` and ``start`` offset in the corpus. The manifest is written
last, and files that it doesn't list are not part of the corpus.

Files are little-endian. The header is :data:`MAGIC`, followed by the section count and each
section's size in bytes, as 64-bit integers. Every section is padded to a multiple of eight bytes:

1. the document ids (64 bits each);
2. the null mask (one byte per document, 1 if its id is null);
3. the token offsets of the document boundaries (64 bits each);
4. the chunk width of each level (one byte each);
5. and onwards, the four arrays of each :class:`~boardwright.llm.addressable_codes.Level`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.llm.addressable_codes import (
    LEVEL_TYPES,
    Level,
    encode,
    decode_values_at,
)
from boardwright.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    flatten_token_ids,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from boardwright.llm.documents import map_batches, text_bytes
from boardwright.llm.tokenizing import build_document_encoder
from boardwright.operators.joins import lookup_join
from boardwright.operators.ordered import add_running_totals
from boardwright.sources.file_tree import (
    open_folder,
    repartition_paths,
    write_file_atomically,
)
from boardwright.sources.folder import Folder
from boardwright.sources.workspace import materialize

MAGIC = b"BWDAC\x00\x00\x01"

_FILE_SCHEMA = (
    "task int, number bigint, path string, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"
_TOKENS_PER_READ = 1 << 14
_TOKENS_PER_BLOCK = 1 << 20


def write_token_files(
    documents_df: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 4_000_000,
) -> None:
    """Tokenise each text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Files roll over at the first document boundary at or after ``tokens_per_file``. They are named
    by content hash and written atomically, so task retries are idempotent. Raises
    ``FileExistsError`` if ``corpus_dir`` already contains a corpus.

    A null or empty text encodes to just ``end_id``. Null document ids sort first. Rows with
    duplicate ids are all written, ordered by a hash of their text. Other columns are ignored.
    """
    spark = documents_df.sparkSession
    target = Folder(spark, corpus_dir)
    if target.exists("manifest"):
        raise FileExistsError(f"{corpus_dir} holds a corpus already")
    uri = target.uri
    tokenize = build_document_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(uri)
        encoded_batches = (
            batch.set_column(0, "ids", tokenize(batch["text"])) for batch in batches
        )
        file_batches = rebatch_by_bytes(
            encoded_batches, "ids", tokens_per_file * TOKEN_ID_DTYPE.itemsize
        )
        for file_index, file_batch in enumerate(file_batches):
            token_ids, offsets = flatten_token_ids(file_batch["ids"])
            content = serialize_token_file(file_batch["doc_id"], token_ids, offsets)
            path = f"tokens/{xxhash.xxh3_128_hexdigest(content)}.dac"
            write_file_atomically(filesystem, f"{root}/{path}", content)
            entry = [
                file_batch["task"][:1],
                [file_index],
                [path],
                [len(file_batch)],
                [len(token_ids)],
            ]
            yield pa.record_batch(
                entry, ["task", "number", "path", "n_documents", "n_tokens"]
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    written_files_df = materialize(
        documents_df.select(text_bytes().alias("text"), F.col("doc_id").cast("bigint"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("task", F.spark_partition_id())
        .transform(map_batches, write_partition, _FILE_SCHEMA)
    )
    manifest_df = add_running_totals(
        written_files_df, [], ["task", "number"], ["n_tokens"]
    ).selectExpr(
        "path", "n_documents", "n_tokens", "running_n_tokens - n_tokens AS start"
    )
    manifest_df.write.parquet(f"{corpus_dir}/manifest")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``token_bytes``.

    ``token_bytes`` holds the token ids as little-endian 32-bit integers.
    """
    uri = Folder(spark, corpus_dir).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenFile.open(f"{uri}/{entry['path']}").documents(
                    entry["start"]
                )

    return repartition_paths(spark.read.parquet(f"{corpus_dir}/manifest")).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def tokens_at(positions_df: DataFrame, corpus_dir: str) -> DataFrame:
    """Look up the ``token_id`` at each corpus ``position``, returning null if it is out of range."""
    spark = positions_df.sparkSession
    uri = Folder(spark, corpus_dir).uri

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
            for file_batch in (
                batch[start:stop] for start, stop in pairwise([0, *run_ends])
            ):
                token_ids = pa.nulls(len(file_batch), pa.int64())
                if path := file_batch["path"][0].as_py():
                    token_ids = TokenFile.open(f"{uri}/{path}").tokens_at(
                        file_batch["place"].to_numpy()
                    )
                yield pa.record_batch(
                    {"position": file_batch["position"], "token_id": token_ids}
                )

    block_range_sql = (
        f"start DIV {_TOKENS_PER_BLOCK}, (start + n_tokens - 1) DIV {_TOKENS_PER_BLOCK}"
    )
    manifest_df = spark.read.parquet(f"{corpus_dir}/manifest")
    file_positions_df = lookup_join(
        positions_df.selectExpr(
            "bigint(position)", f"position DIV {_TOKENS_PER_BLOCK} AS block"
        ),
        manifest_df.selectExpr("*", f"explode(sequence({block_range_sql})) AS block"),
        ["block"],
        condition=F.expr("position >= start AND position < start + n_tokens"),
    )
    return (
        file_positions_df.selectExpr("position", "path", "position - start AS place")
        .hint("rebalance", "path")
        .sortWithinPartitions("path")
        .mapInArrow(look_up_tokens, "position bigint, token_id bigint")
    )


def serialize_token_file(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    """Serialise documents to the binary token file format."""
    levels = encode(token_ids)
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        offsets.astype("<i8"),
        np.array([level.width for level in levels], np.uint8),
        *(array for _width, *arrays in levels for array in arrays),
    ]
    header = np.array([len(sections), *(section.nbytes for section in sections)], "<i8")
    padded_sections = (
        section.tobytes() + bytes(-section.nbytes % 8) for section in sections
    )
    return b"".join([MAGIC, header.tobytes(), *padded_sections])


class TokenFile:
    """In-place reader for one token file. It doesn't need Spark, so training loops can use it."""

    def __init__(self, content: bytes | pa.Buffer) -> None:
        data = np.frombuffer(content, np.uint8)
        if data[:8].tobytes() != MAGIC:
            raise ValueError("not a token file")
        num_sections = int(data[8:16].view("<i8")[0])
        sizes = data[16 : 16 + 8 * num_sections].view("<i8")
        starts = 16 + 8 * num_sections + lengths_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(data):
            raise ValueError(
                f"the token file has {len(data)} bytes instead of {starts[-1]}"
            )
        doc_ids, is_null, offsets, widths, *arrays = (
            data[start:][:size] for start, size in zip(starts, sizes)
        )
        self.doc_ids = pa.array(doc_ids.view("<i8"), mask=is_null.view(bool))
        self.offsets = offsets.view("<i8")
        self.levels = [
            Level(width, *map(np.ndarray.view, level_arrays, LEVEL_TYPES))
            for width, level_arrays in zip(
                widths.tolist(), batched(arrays, len(LEVEL_TYPES))
            )
        ]

    @classmethod
    def open(cls, uri: str) -> TokenFile:
        """Memory-map a local file, or read a remote one into memory."""
        filesystem, path = open_folder(uri)
        opener = (
            pa.memory_map
            if isinstance(filesystem, LocalFileSystem)
            else filesystem.open_input_file
        )
        with opener(path) as stream:
            return cls(stream.read_buffer())

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``, relative to the start of the file."""
        positions = np.asarray(positions, np.int64)
        if (
            len(positions)
            and not 0 <= positions.min() <= positions.max() < self.offsets[-1]
        ):
            raise IndexError(f"the file has {self.offsets[-1]} tokens")
        return decode_values_at(self.levels, positions)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``."""
        token_ids = np.empty(stop - start, TOKEN_ID_DTYPE)
        for offset in range(0, len(token_ids), _TOKENS_PER_READ):
            chunk = token_ids[offset : offset + _TOKENS_PER_READ]
            chunk[:] = self.tokens_at(
                np.arange(start + offset, start + offset + len(chunk))
            )
        return token_ids

    def documents(self, file_start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents as record batches with the schema of :func:`read_token_files`."""
        batch_starts = np.unique(
            self.offsets[:-1] // _TOKENS_PER_BLOCK, return_index=True
        )[1]
        for start, stop in pairwise([*batch_starts, len(self.doc_ids)]):
            offsets = self.offsets[start : stop + 1]
            token_ids = self.tokens(offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start:stop],
                    "start": file_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_bytes": to_binary_array(token_ids, offsets - offsets[0]),
                }
            )
