"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Only hashes are shuffled to find the groups. Texts are shuffled only if their hash is duplicated.
Each is compared with one representative per hash, so a group of any size can span many tasks.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.llm.documents import text_bytes, configure_arrow_batch_size
from boardwright.llm.findings import join_findings
from boardwright.operators.joins import lookup_join
from boardwright.sources.workspace import materialize

_KEY_ROW_BYTES = 64

# One character per byte, so arbitrary bytes round-trip even if they are not valid UTF-8.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def ascii_lower(content: Column) -> Column:
    """Lowercase ASCII letters in a binary column. Unlike ``lower``, leave other letters unchanged.

    Uses only built-in Spark functions, since streaming full texts through Python can stall a task.
    """
    text = content.cast("string")
    is_ascii = (F.length(text) == F.octet_length(text)) & F.is_valid_utf8(text)
    latin1_text = F.decode(content, _SINGLE_BYTE_CHARSET)
    lowered = F.translate(latin1_text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text).cast("binary")).otherwise(
        F.encode(lowered, _SINGLE_BYTE_CHARSET)
    )


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest as binary."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lambda content: content,
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Add each row's duplicate ``group_size``, the retained id ``keep_id``, and a ``kept`` flag.

    Texts are duplicates if their UTF-8 bytes are equal after ``normalize``. Distinct texts with
    colliding hashes form separate groups. Exactly one row per group is marked as kept: the one
    with the smallest or largest ``doc_id``, depending on ``keep``. Ties are broken arbitrarily.

    Null text is treated as empty. A null id is kept only if its group has no non-null id.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def compute_hash(content: Column) -> Column:
        return F.coalesce(content_hash(content), F.lit(b"")).alias("hash")

    configure_arrow_batch_size(docs.sparkSession)
    keyed_docs = docs.drop("keep_id", "group_size", "kept").select(
        F.struct("*").alias("row"), F.xxhash64(text_bytes()).alias("key")
    )
    content = normalize(text_bytes("row.text"))
    hashes = materialize(keyed_docs.select("key", compute_hash(content)))
    duplicate_hashes = hashes.groupBy("hash").count().where("count > 1").select("hash")
    # Later scans join on the cheaper xxhash64 key. False positives end up in singleton groups.
    candidate_keys = lookup_join(
        hashes, duplicate_hashes, ["hash"], "left_semi"
    ).select("key")
    candidate_keys = materialize(candidate_keys.distinct())

    candidates = join_findings(
        keyed_docs, candidate_keys, "key", "left_semi", F.lit(_KEY_ROW_BYTES)
    )
    row_id = F.monotonically_increasing_id().alias("number")
    candidates = materialize(candidates.select("row", content.alias("content"), row_id))
    members = _assign_representatives(
        candidates.select("*", compute_hash(F.col("content"))), keep
    )
    group_sizes = members.groupBy("leader").agg(F.count("*").alias("group_size"))

    unique_docs = join_findings(
        keyed_docs, candidate_keys, "key", "left_anti", F.lit(_KEY_ROW_BYTES)
    ).selectExpr("row.*", "row.doc_id AS keep_id", "1L AS group_size", "true AS kept")
    grouped_docs = lookup_join(members, group_sizes, ["leader"], "inner").selectExpr(
        "row.*", "keep_id", "group_size", "number = leader AS kept"
    )
    return unique_docs.union(grouped_docs)


def _assign_representatives(candidates: DataFrame, keep: str) -> DataFrame:
    """Assign each row a byte-identical representative (``leader``) and its doc id (``keep_id``).

    Rows that differ from their hash's representative are collisions and go to the next iteration.
    """
    doc_id = F.col("row.doc_id")
    agg_fn, null_order_fn = (
        (F.min, F.isnull) if keep == "smallest" else (F.max, F.isnotnull)
    )
    sort_key = F.struct(
        null_order_fn(doc_id).alias("precedence"), doc_id, "number", "content"
    )
    matched_dfs = []
    while not matched_dfs or not candidates.isEmpty():
        representatives = candidates.groupBy("hash").agg(agg_fn(sort_key).alias("best"))
        compared = materialize(
            lookup_join(candidates, representatives, ["hash"], "inner").selectExpr(
                "row",
                "hash",
                "number",
                "best.number AS leader",
                "best.doc_id AS keep_id",
                "content = best.content AS is_copy",
                "nullif(content, best.content) AS content",
            )
        )
        matched_dfs.append(compared.where("is_copy"))
        candidates = compared.where("NOT is_copy")
    return reduce(DataFrame.union, matched_dfs)
