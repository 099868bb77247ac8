"""Deduplication jobs for ``documents``: exact duplicates, near-duplicates and repeated spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.llm.documents import text_bytes
from boardwright.llm.exact_duplicates import ascii_lower, mark_exact_duplicates
from boardwright.llm.repeated_spans import remove_repeated_spans
from boardwright.llm.simhash import near_duplicate_groups
from boardwright.sources.tables import Source, read_raw_table


def exact_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    docs = read_raw_table(spark, source, "documents").select(
        "doc_id", "text", F.sha2(ascii_lower(text_bytes()), 256).alias("text_sha256")
    )
    return mark_exact_duplicates(docs, ascii_lower, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Group texts whose SimHash fingerprints (four-word shingles) are within Hamming distance 4."""
    groups = near_duplicate_groups(read_raw_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Remove all repeated spans of at least 200 bytes and report removal statistics per document."""
    deduplicated = remove_repeated_spans(read_raw_table(spark, source, "documents"))
    original_size = F.length(text_bytes()).cast("bigint")
    return deduplicated.select(
        "doc_id",
        original_size.alias("n_bytes"),
        (original_size - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
