"""Join results for a subset of documents back to the corpus while minimizing shuffled text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.llm.documents import (
    BROADCAST_BYTES,
    is_broadcast_enabled,
    unique_column_name,
)
from boardwright.operators.joins import lookup_join

# Spark's bitmap functions use 4 KB pages. The full bitmap is capped at 32 MB.
_PAGE_BITS = 1 << 15
_MAX_BITS = 1 << 28

# The false positive rate is about 3% at 32 bits per key, and exceeds 39% below 2 bits per key.
_MAX_BITS_PER_KEY = 32
_MIN_BITS_PER_KEY = 2


def join_findings(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str, row_bytes: Column
) -> DataFrame:
    """Perform a ``left``, ``left_semi`` or ``left_anti`` join against a materialized lookup table.

    ``lookup_df`` should have few rows per key. Its size affects the join strategy, not the result:

    - up to :data:`BROADCAST_BYTES`, it is broadcast and no rows are shuffled;
    - up to 134 million keys, a bitmap of its key hashes is broadcast. ``rows`` is then scanned
      twice, and only rows whose bit is set are shuffled;
    - beyond that, or if broadcast joins are disabled, all rows are shuffled once.
    """
    if how not in ("left", "left_semi", "left_anti"):
        raise ValueError(f"{how!r} is no left join")
    count, total_bytes = lookup_df.agg(F.count("*"), F.sum(row_bytes)).first()
    if (
        not is_broadcast_enabled(rows.sparkSession)
        or count * _MIN_BITS_PER_KEY > _MAX_BITS
    ):
        return lookup_join(rows, lookup_df, [key], how)
    if (total_bytes or 0) <= BROADCAST_BYTES:
        return lookup_join(rows, F.broadcast(lookup_df), [key], how)

    candidates, unmatched = split_by_key_filter(
        rows, lookup_df, key, min(count * _MAX_BITS_PER_KEY, _MAX_BITS)
    )
    # The optimizer eliminates a join with an empty relation, so these rows are not shuffled.
    unmatched_result = lookup_join(unmatched, lookup_df.limit(0), [key], how)
    return lookup_join(candidates, lookup_df, [key], how).union(unmatched_result)


def split_by_key_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str, num_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches with a Bloom filter on ``key``."""
    page_col = unique_column_name(rows, "page")
    bitmap_col = unique_column_name(rows, "bitmap")
    bit_index = F.pmod(F.xxhash64(key), num_bits)
    page_number = F.floor(bit_index / _PAGE_BITS)
    bit_offset = (bit_index % _PAGE_BITS).cast("int")
    pages = lookup_df.groupBy(page_number.alias(page_col)).agg(
        F.bitmap_construct_agg(bit_offset).alias(bitmap_col)
    )
    joined = rows.join(F.broadcast(pages), page_number == F.col(page_col), "left")

    byte = F.conv(
        F.hex(F.substring(bitmap_col, F.shiftright(bit_offset, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = F.getbit(byte, bit_offset % 8).eqNullSafe(1)
    return joined.where(is_set).drop(page_col, bitmap_col), joined.where(~is_set).drop(
        page_col, bitmap_col
    )
