"""Incrementally update stored logs and aggregates from new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwright.functions.money import zero_fill
from boardwright.operators.joins import (
    in_key_range,
    filter_by_incoming_keys,
    null_safe_join,
)
from boardwright.operators.sales import count_order_copies, revenue_by
from boardwright.sources.store import Transaction
from boardwright.sources.task_sizes import with_sized_shuffle_partitions

ORDER_LEDGER = "order_ledger"

# Spark sizes tasks by shuffle bytes, but matching a ledger entry takes many times that in memory.
ENTRIES_PER_TASK = 200_000


def append_new_rows(
    txn: Transaction, table: str, rows: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Append the ``rows`` whose ``key`` is not yet in the log table, and return them as written.

    The log scan is limited to the key range of ``batch``, from which ``rows`` are derived.
    """
    if table in txn:
        rows = rows.join(
            txn.read(table).where(in_key_range(batch, key)), key, "left_anti"
        )
    return txn.append(table, rows)


def upsert_totals(
    txn: Transaction,
    table: str,
    increments: DataFrame,
    keys: Sequence[str],
    maxima: Sequence[str] = (),
) -> None:
    """Add ``increments`` (one row per key) to the stored totals without rewriting other keys.

    Columns in ``maxima`` keep the larger value instead of being summed. Nulls are ignored.
    """

    def merge_measure(name: str) -> Column:
        new, old = F.col(name), F.col(f"stored.{name}")
        return (
            F.greatest(new, old) if name in maxima else F.coalesce(new + old, new, old)
        )

    measures = dict(increments.drop(*keys).dtypes)
    stored = txn.read(table, increments.limit(0)).select(
        *keys, F.struct(*measures).alias("stored")
    )
    merged_cols = [
        merge_measure(name).cast(dtype).alias(name) for name, dtype in measures.items()
    ]
    totals = null_safe_join(increments, stored, keys, "left").select(
        *keys, *merged_cols
    )
    txn.upsert(table, totals, keys)


def merge_into_summary(
    txn: Transaction,
    table: str,
    orders: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    batch_size: int | None = None,
) -> None:
    """Merge new orders and lines into ``lines``, ``orders`` and ``revenue`` by order ``keys``.

    An order and its lines may arrive in different batches, in either order. A ledger therefore
    tracks each batch's contribution per order id, and only ids in the new batch are recomputed.

    ``batch_size`` is the approximate number of orders and lines, used to size shuffle partitions.
    Passing it avoids a count.
    """
    if batch_size is None:
        batch_size = orders.select("order_id").union(lines.select("order_id")).count()
    entries = count_order_copies(orders, keys).unionByName(
        revenue_by(lines, ["order_id"]), allowMissingColumns=True
    )
    old_entries = txn.read(ORDER_LEDGER) if ORDER_LEDGER in txn else None
    entries = with_sized_shuffle_partitions(entries, batch_size)
    new_entries = txn.append(ORDER_LEDGER, entries.where(F.col("order_id").isNotNull()))
    history = new_entries.withColumn("is_old", F.lit(False))
    if old_entries is not None:
        affected = filter_by_incoming_keys(old_entries, new_entries, "order_id")
        history = history.unionByName(affected.withColumn("is_old", F.lit(True)))
    new_count = new_entries.count()
    by_order = history.repartition(new_count // ENTRIES_PER_TASK + 1, "order_id")
    old_count = 0 if old_entries is None else old_entries.count()
    increments = with_sized_shuffle_partitions(
        _compute_summary_deltas(by_order, keys), old_count + new_count
    )
    upsert_totals(txn, table, increments, keys)


def _compute_summary_deltas(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each order's current minus previous contribution, aggregated by ``keys``."""

    def sum_current_and_old(name: str) -> list[Column]:
        old_sum = F.sum(F.when(F.col("is_old"), F.col(name)))
        return [
            zero_fill(F.sum(name)).alias(name),
            zero_fill(old_sum).alias(f"old_{name}"),
        ]

    order_window = Window.partitionBy("order_id")
    line_measures = ("lines", "old_lines", "revenue", "old_revenue")
    return (
        history.groupBy("order_id", *keys)
        .agg(
            *sum_current_and_old("copies"),
            *sum_current_and_old("lines"),
            *sum_current_and_old("revenue"),
        )
        .withColumns({name: F.sum(name).over(order_window) for name in line_measures})
        .where("copies * lines > old_copies * old_lines")
        .groupBy(*keys)
        .agg(
            F.expr("sum(copies * lines - old_copies * old_lines) AS lines"),
            F.expr("count_if(old_copies * old_lines = 0) AS orders"),
            F.expr("sum(copies * revenue - old_copies * old_revenue) AS revenue"),
        )
    )
