"""Maintain daily order counts, deduplicating resent orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boardwright.functions.money import zero_fill
from boardwright.operators.incremental import upsert_totals
from boardwright.operators.joins import in_key_range
from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.tables import Source
from boardwright.streaming.feeds import DEFAULT_BATCHES, Replay
from boardwright.streaming.sinks import append_to_folder, commit_batches

DAYS_UNTIL_LATE = 3

_GROUP_KEY = ["day", "ship_country"]
_COUNTED_ORDERS_TABLE = "counted_orders"


def maintain_daily_orders(
    orders: DataFrame, store: TableStore
) -> list[DataStreamWriter]:
    """Maintain ``daily_orders`` by day and country, and quarantine rows with a null ID or date.

    Duplicates are detected using ``counted_orders``, a stored log of each order's contribution to
    the counts. Each batch reads only its own ID range from the log, and the stream is stateless.
    """
    is_valid = F.col("order_id").isNotNull() & F.col("order_date").isNotNull()
    valid_orders = orders.where(is_valid).select(
        F.to_date("order_date").alias("day"),
        "ship_country",
        "order_id",
        (F.datediff("loaded_at", "order_date") > DAYS_UNTIL_LATE).alias("is_late"),
    )
    return [
        commit_batches(valid_orders, store, _count_new_orders),
        append_to_folder(orders.where(~is_valid), store, "rejected_orders"),
    ]


def stream_daily_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay orders and return total and late order counts by day and country.

    An order is late if it first arrived more than three days after its order date (``day``).
    Rows with a null ID or date are written to the ``rejected_orders`` folder in ``output``.
    """
    store = TableStore(spark, output)
    replay = Replay(spark, source, store.root, batches)
    replay.run(*maintain_daily_orders(replay.stream("sales_orders"), store))
    return store.read("daily_orders")


def _count_new_orders(batch: DataFrame, pending: Transaction) -> None:
    """Count each order once, and retract its late count if an on-time duplicate appears."""
    empty_log = batch.selectExpr(
        *_GROUP_KEY, "order_id", "0L AS orders", "0L AS late_orders"
    ).limit(0)
    counted_orders = pending.read(_COUNTED_ORDERS_TABLE, empty_log).where(
        in_key_range(batch, "order_id")
    )
    order_deltas = (
        batch.unionByName(counted_orders, allowMissingColumns=True)
        .groupBy(*_GROUP_KEY, "order_id")
        .agg(
            F.bool_and("is_late").alias("is_late"),
            zero_fill(F.sum("orders")).alias("was_counted"),
            zero_fill(F.sum("late_orders")).alias("was_late"),
        )
        .where("was_counted = 0 OR was_late = 1 AND NOT is_late")
        .selectExpr(
            *_GROUP_KEY,
            "order_id",
            "1 - was_counted AS orders",
            "int(is_late) - was_late AS late_orders",
        )
    )
    daily_deltas = (
        pending.append(_COUNTED_ORDERS_TABLE, order_deltas)
        .groupBy(_GROUP_KEY)
        .agg(F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders"))
    )
    upsert_totals(pending, "daily_orders", daily_deltas, _GROUP_KEY)
