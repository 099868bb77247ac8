"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles.

Grouping scans the texts once and never shuffles them. Fingerprints are deduplicated before
:mod:`boardwright.llm.bk_trees` links those within the Hamming distance threshold.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from boardwright.llm.arrays import to_bytes_list
from boardwright.llm.bk_trees import find_hamming_edges
from boardwright.llm.documents import (
    add_batch_columns,
    document_key,
    text_bytes,
    unique_column_name,
)
from boardwright.llm.findings import join_findings
from boardwright.operators.graphs import connected_components
from boardwright.operators.joins import lookup_join
from boardwright.sources.workspace import materialize

SHINGLE_SEED = 42

# Small enough that the per-bit counts of a batch fit in a uint16.
_SHINGLES_PER_COUNT = 1 << 15
_KEY_ROW_BYTES = 64


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, signed ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the resulting connected component.

    Text without words, including null, has fingerprint zero and is linked like any other. Duplicate
    rows and ids each produce an output row. ``component_id`` is null only if every id in the group
    is null. Extra columns are ignored.
    """
    grouped_df = _assign_representatives(docs, shingle_words, max_distance)
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns.

    The row with the smallest ``doc_id`` is kept. Ties are broken arbitrarily.
    """
    join_key = unique_column_name(docs, "key")
    duplicate_keys_df = materialize(
        _assign_representatives(docs, shingle_words, max_distance)
        .groupBy(
            F.col("key").alias(join_key), F.expr("key = leader.key").alias("leads")
        )
        .count()
        .where("NOT leads OR count > 1")
    )
    keyed_df = docs.withColumn(join_key, document_key())

    def filter_by_keys(keys_df: DataFrame, how: str) -> DataFrame:
        return join_findings(
            keyed_df, keys_df.select(join_key), join_key, how, F.lit(_KEY_ROW_BYTES)
        )

    deduplicated_df = filter_by_keys(duplicate_keys_df, "left_anti")
    if not (tied_representatives_df := duplicate_keys_df.where("leads")).isEmpty():
        deduplicated_df = deduplicated_df.union(
            materialize(
                filter_by_keys(tied_representatives_df, "left_semi")
            ).dropDuplicates([join_key])
        )
    return deduplicated_df.drop(join_key)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    The text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``fingerprint`` and group representative (``leader``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        fingerprints = [
            compute_simhash(text, shingle_words) for text in to_bytes_list(texts)
        ]
        return [pa.array(fingerprints, pa.int64())]

    fingerprinted_df = add_batch_columns(
        docs, text_bytes(), compute_fingerprints, fingerprint="bigint"
    )
    keyed_df = materialize(
        fingerprinted_df.select("doc_id", document_key().alias("key"), "fingerprint")
    )
    min_doc = F.min(F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "key"))
    distinct_df = materialize(
        keyed_df.groupBy("fingerprint").agg(min_doc.alias("first"))
    )

    components_df = connected_components(find_hamming_edges(distinct_df, max_distance))
    members_df = distinct_df.join(
        components_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members_df = members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives_df = members_df.groupBy("root").agg(F.min("first").alias("leader"))
    lookup_df = lookup_join(members_df, representatives_df, ["root"], "inner").select(
        "fingerprint", "leader"
    )
    return lookup_join(keyed_df, lookup_df, ["fingerprint"], "inner")
