"""Jobs that tokenise the ``documents`` table and return checksums of their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.llm.byte_pairs import encode_and_decode
from boardwright.llm.packing import pack_documents
from boardwright.llm.token_files import read_token_files, write_token_files
from boardwright.llm.tokenizing import resolve_vocabulary_path
from boardwright.sources.tables import Source, read_raw_table
from boardwright.sources.workspace import new_output_path


def packing_layout(
    spark: SparkSession,
    source: Source,
    vocabularies: str | None = None,
    window: int = 1024,
) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's sequence and offset."""
    chunks_df = pack_documents(
        read_raw_table(spark, source, "documents"),
        resolve_vocabulary_path("byte_bpe_50k.json", vocabularies),
        end_id=0,
        window=window,
    )
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_file_index(
    spark: SparkSession,
    source: Source,
    vocabularies: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back and return one index row for each."""
    corpus_dir = output or new_output_path(spark)
    write_token_files(
        read_raw_table(spark, source, "documents"),
        corpus_dir,
        resolve_vocabulary_path("word_bpe_49k.json", vocabularies),
        end_id=2,
    )
    return read_token_files(spark, corpus_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def byte_pair_digests(
    spark: SparkSession, source: Source, vocabularies: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    round_trip_df = encode_and_decode(
        read_raw_table(spark, source, "documents"),
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", vocabularies),
    )
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
