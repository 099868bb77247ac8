"""Join helpers that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 100_000
MEMBERS_PER_BLOCK = 256


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, allowing Spark to split hot keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which a lookup just aggregated by ``keys`` does not. Also joining on a hash of the
    keys forces that shuffle. A lookup that turns out to be small is still broadcast.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    predicates = [F.col(key) == F.col(lookup_keys[key]) for key in keys]
    predicates.append(F.hash(*keys) == F.hash(*lookup_keys.values()))
    if condition is not None:
        predicates.append(condition)
    return rows.join(lookup.withColumnsRenamed(lookup_keys), predicates, how).drop(
        *lookup_keys.values()
    )


def in_key_range(rows: DataFrame, key: str) -> Column:
    """Check whether ``key`` lies between its minimum and maximum values in ``rows``.

    Keys outside this range cannot match ``rows``, so it is safe to prefilter the other side of a
    join. Ids increase over time, so the scan can skip old files when only recent rows are needed.
    The bounds are collected eagerly because predicate pushdown is only guaranteed for literals.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).collect()[0]
    return F.col(key).between(min_key, max_key)


def on_or_after_min_date(rows: DataFrame, timestamp_col: str) -> Column:
    """Check whether ``day`` is on or after the earliest ``timestamp_col`` date in ``rows``.

    Logs have a date column because Spark can skip Parquet files by date but not by TIMESTAMP_NTZ.
    """
    return F.col("day") >= rows.agg(F.to_date(F.min(timestamp_col))).scalar()


def filter_by_incoming_keys(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Filter a large history table with few rows per ``key`` to the keys in an incoming batch."""
    candidates = stored.where(in_key_range(incoming, key))
    return candidates.join(incoming.select(key).distinct(), key, "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    predicates = [F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys]
    return left.join(right.withColumnsRenamed(right_keys), predicates, how).drop(
        *right_keys.values()
    )


def replicate_rows(
    rows: DataFrame, num_copies: Column, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row ``num_copies`` times, in balanced partitions clustered by ``cluster_by``.

    Each row is shuffled once per chunk of copies, so a very large count is spread across tasks.
    """
    offsets = F.sequence(F.lit(0).cast("bigint"), num_copies - 1, F.lit(ROWS_PER_CHUNK))
    chunk_size = F.least(num_copies - F.col("_start"), F.lit(ROWS_PER_CHUNK))
    return (
        rows.withColumn("_start", F.explode(offsets))
        .hint("rebalance", *cluster_by, "_start")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size.cast("int"))))
        .drop("_start", "_copy")
    )


def block_join(
    left: DataFrame,
    right: DataFrame,
    group_col: str,
    member_col: str,
    group_size_col: str,
) -> DataFrame:
    """Run a salted join on ``group_col``, hashing right-side rows into blocks by ``member_col``.

    Both sides must have ``group_size_col``. Each left row is replicated to every block of its group
    and matches about :data:`MEMBERS_PER_BLOCK` rows per block, spreading large groups across tasks.
    """
    num_blocks = F.ceil(F.col(group_size_col) / MEMBERS_PER_BLOCK)
    replicated_left = left.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    salted_right = right.withColumn(
        "_block", F.pmod(F.xxhash64(member_col), num_blocks)
    ).drop(group_size_col)
    return replicated_left.join(salted_right, [group_col, "_block"]).drop("_block")
