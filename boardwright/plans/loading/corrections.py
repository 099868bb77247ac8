"""Deduplicate resent and corrected orders into one current row per order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.operators.joins import filter_by_incoming_keys
from boardwright.plans.loading.loads import split_into_loads
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source, read_table


def merge_order_corrections(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 1, 1),),
) -> DataFrame:
    """Incrementally merge orders into ``current_orders``, keeping one row per order id.

    The most recently loaded row is kept, with ties broken by the later date and then the greater
    country. ``corrected`` flags orders with conflicting rows. The input is split into loads at the
    ``cutoffs`` dates, which do not affect the result.
    """
    store = TableStore(spark, output)
    orders = read_table(spark, source, "sales_orders")
    for load in split_into_loads(orders, cutoffs):
        merge_order_load(store, load.rows_of(orders))
    return store.read("current_orders")


def merge_order_load(store: TableStore, orders: DataFrame) -> None:
    """Upsert one load of order rows. The upsert is idempotent, and loads may arrive in any order.

    Rows with a null order id are deduplicated and written to ``rejected_orders``.
    """
    has_id = F.col("order_id").isNotNull()
    incoming = orders.where(has_id).withColumns(
        {"first_loaded_at": F.col("loaded_at"), "corrected": F.lit(False)}
    )
    rejected = orders.where(~has_id).distinct()
    with store.transaction() as txn:
        if "current_orders" not in txn:
            txn.replace("current_orders", _merge_rows_by_id(incoming))
            txn.replace("rejected_orders", rejected)
            return
        existing = filter_by_incoming_keys(
            txn.read("current_orders"), incoming, "order_id"
        )
        txn.upsert(
            "current_orders",
            _merge_rows_by_id(existing.unionByName(incoming)),
            ["order_id"],
        )
        txn.append("rejected_orders", rejected.subtract(txn.read("rejected_orders")))


def _merge_rows_by_id(orders: DataFrame) -> DataFrame:
    """Aggregate by order id. The output can be re-aggregated, so incremental merges are exact."""
    attributes = F.struct("order_date", "ship_country")
    return (
        orders.groupBy("order_id")
        .agg(
            F.max(F.struct("loaded_at", "order_date", "ship_country")).alias("latest"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            (F.bool_or("corrected") | (F.min(attributes) != F.max(attributes))).alias(
                "corrected"
            ),
        )
        .select(
            "order_id",
            "latest.order_date",
            "latest.ship_country",
            "latest.loaded_at",
            "first_loaded_at",
            "corrected",
        )
    )
