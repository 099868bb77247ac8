"""Clean raw documents and pack them into training windows.

Usage: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``

Each stage's full output is materialized as Parquet and read by the next stage. Only the five
``documents`` columns are passed on; extra columns are dropped regardless of name. Nulls in
``doc_id``, ``source`` and ``n_chars`` don't affect filtering. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.llm.documents import DOCUMENT_COLUMNS
from boardwright.llm.exact_duplicates import ascii_lower, mark_exact_duplicates
from boardwright.llm.language_id import identify_languages, train_language_model
from boardwright.llm.packing import pack_documents
from boardwright.llm.repeated_spans import remove_repeated_spans
from boardwright.llm.simhash import drop_near_duplicates
from boardwright.llm.tokenizing import resolve_vocabulary_path
from boardwright.session import build_session
from boardwright.sources.tables import read_raw_table
from boardwright.sources.workspace import materialize, temporary_results

# Low enough to accept bilingual texts, high enough to reject texts unlike any trained language.
MIN_LANGUAGE_SCORE = 0.45


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the documents and drop those with no recognized language.

    Null texts and texts without letters are dropped too. A null ``lang`` is set to the prediction.
    """
    identified = identify_languages(docs, train_language_model(docs))
    accepted = identified.where(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row per group, with the largest ID."""
    marked = mark_exact_duplicates(
        docs.select(*DOCUMENT_COLUMNS), ascii_lower, keep="largest"
    )
    return marked.where("kept").select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash. Keep one row per cluster, with the smallest ID."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and drop documents left blank as a result.

    Texts without repeated spans, including null and empty ones, pass through unchanged.
    """
    deduped = remove_repeated_spans(docs.select(*DOCUMENT_COLUMNS), length=200)
    is_unchanged = F.size("spans") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("kept_text"))
    return (
        deduped.where(is_unchanged | F.col("kept_text").rlike(r"\S"))
        .withColumns({"text": F.col("kept_text"), "n_chars": n_chars})
        .select(*DOCUMENT_COLUMNS)
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token windows: one row per segment, with token IDs and a checksum.

    Every row is packed; a null or empty text contributes only the end-of-text token.
    """
    segments = pack_documents(
        docs, resolve_vocabulary_path("byte_bpe_50k.json"), end_id=0, window=1024
    )
    return segments.withColumn("ids_crc32", F.crc32("token_bytes"))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_raw_table(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and remove its intermediate tables afterwards."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("source", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with temporary_results():
        run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
