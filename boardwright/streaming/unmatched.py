"""Alerts for order lines with no matching order, whose revenue is missing from the dashboard.

Each stream must arrive in ``loaded_at`` order, but one may lag the other. A line stays pending
until the orders watermark is a day past it, and an order is evicted once the lines watermark is a
day past it. A watermarked stream-stream join would be equivalent, but would process all rows for
an order in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boardwright.functions.money import line_revenue
from boardwright.operators.joins import lookup_join
from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.tables import Source
from boardwright.streaming.feeds import DEFAULT_BATCHES, Replay, union_orders_and_lines
from boardwright.streaming.sinks import commit_batches

MATCH_WINDOW = "INTERVAL 24 HOURS"

_ALERTS_TABLE = "unmatched_lines"
_OPEN_LINES_TABLE = "open_lines"
_RECENT_ORDERS_TABLE = "recent_orders"


def maintain_unmatched_lines(
    orders: DataFrame, lines: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Append lines to ``unmatched_lines`` if their order isn't loaded within 24 hours of them."""
    return commit_batches(
        union_orders_and_lines(orders.select("order_id", "loaded_at"), lines),
        store,
        _merge,
    )


def flush_pending_lines(store: TableStore) -> None:
    """Emit alerts for all remaining pending lines. Call after both streams have ended."""
    with store.transaction() as pending:
        flushed_lines = pending.append(_ALERTS_TABLE, _read_pending_lines(pending))
        pending.clear(_OPEN_LINES_TABLE, flushed_lines.schema)


def stream_unmatched_lines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay orders and lines, and return an alert for each line with no order in its match window.

    An order matches if it is loaded at most 24 hours before or after the line. Alerts contain the
    line's keys, ``loaded_at`` and ``line_revenue``, and are never retracted.
    """
    store = TableStore(spark, output)
    replay = Replay(spark, source, store.root, batches)
    orders = replay.stream("sales_orders")
    lines = replay.stream("order_details")
    replay.run(maintain_unmatched_lines(orders, lines, store))
    flush_pending_lines(store)
    return store.read(_ALERTS_TABLE)


def _merge(batch: DataFrame, pending: Transaction) -> None:
    revenue = line_revenue().cast("double").alias("line_revenue")
    lines = batch.where("NOT is_order").select(
        "order_id", "product_id", "loaded_at", revenue
    )
    orders = _daily_order_intervals(batch.where("is_order"))
    if _OPEN_LINES_TABLE in pending:
        lines = lines.unionByName(_read_pending_lines(pending))
        orders = orders.unionByName(pending.read(_RECENT_ORDERS_TABLE))
    _advance_watermarks(batch, pending)

    window = F.expr(MATCH_WINDOW)
    in_window = F.col("loaded_at").between(
        F.col("first_at") - window, F.col("last_at") + window
    )
    unmatched = lookup_join(lines, orders, ["order_id"], "left_anti", in_window)
    open_lines = pending.replace(_OPEN_LINES_TABLE, unmatched)
    pending.append(
        _ALERTS_TABLE,
        open_lines.where(_is_match_window_expired(pending, "orders", "loaded_at")),
    )
    pending.replace(
        _RECENT_ORDERS_TABLE,
        orders.where(~_is_match_window_expired(pending, "lines", "last_at")),
    )


def _daily_order_intervals(orders: DataFrame) -> DataFrame:
    """Return the first and last ``loaded_at`` per order and day.

    Match windows of same-day rows always overlap, so they merge into one contiguous interval.
    """
    return orders.groupBy("order_id", F.to_date("loaded_at").alias("day")).agg(
        F.min("loaded_at").alias("first_at"), F.max("loaded_at").alias("last_at")
    )


def _advance_watermarks(batch: DataFrame, pending: Transaction) -> None:
    """Advance each stream's watermark to the latest ``loaded_at`` seen so far."""
    feed = F.when(F.col("is_order"), "orders").otherwise("lines")
    for name, batch_max in (
        batch.groupBy(feed).agg(F.max("loaded_at").cast("string")).collect()
    ):
        pending.progress[name] = max(batch_max, pending.progress.get(name, batch_max))


def _is_match_window_expired(
    pending: Transaction, feed: str, timestamp_col: str
) -> Column:
    """Return whether the watermark of ``feed`` has passed the match window of ``timestamp_col``."""
    watermark = F.lit(pending.progress.get(feed)).cast("timestamp_ntz")
    return F.coalesce(
        F.col(timestamp_col) + F.expr(MATCH_WINDOW) < watermark, F.lit(False)
    )


def _read_pending_lines(pending: Transaction) -> DataFrame:
    return pending.read(_OPEN_LINES_TABLE).where(
        ~_is_match_window_expired(pending, "orders", "loaded_at")
    )
