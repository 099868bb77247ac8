"""Data marts that dashboards query instead of joining the sales tables directly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.money import as_double, line_revenue
from boardwright.operators.incremental import ORDER_LEDGER, merge_into_summary
from boardwright.operators.joins import lookup_join, replicate_rows
from boardwright.operators.sales import count_order_copies, order_month
from boardwright.plans.loading.loads import WATERMARKS_TABLE, IncrementalFeed
from boardwright.sources.shares import SalesTables
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source
from boardwright.sources.workspace import materialize

SUMMARY_KEYS = ["month", "ship_country"]

_SUMMARY_TABLE = "revenue_summary"


def build_sales_fact(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join order lines to their orders and categories, and write ``sales_fact`` by month partition.

    No line is dropped: unmatched lines get nulls, and undated lines go to their own partition.
    """
    sales = SalesTables(spark, source)
    line_amounts = sales.lines.select(
        "order_id", "product_id", line_revenue().cast("double").alias("line_revenue")
    )
    order_headers = count_order_copies(sales.orders, [order_month(), "ship_country"])
    known_categories = sales.categories.withColumn("has_category", F.lit(True))
    product_dim = materialize(
        sales.products.join(known_categories, "category_id", "left")
        .groupBy("product_id", "category_name", "has_category")
        .agg(F.count("*").alias("listings"))
    )
    joined = lookup_join(
        lookup_join(line_amounts, order_headers, ["order_id"]),
        product_dim,
        ["product_id"],
    )
    fanout = F.expr("coalesce(copies, 1) * coalesce(listings, 1)")
    fact = replicate_rows(joined, fanout, cluster_by=["month"]).select(
        "order_id",
        "product_id",
        "month",
        "ship_country",
        "category_name",
        F.col("copies").isNotNull().alias("has_order"),
        F.col("has_category").isNotNull().alias("has_category"),
        "line_revenue",
    )
    return (
        TableStore(spark, output)
        .save("sales_fact", fact, ["month"])
        .select(fact.columns)
    )


def refresh_revenue_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 1, 1), date(2024, 3, 1)),
) -> DataFrame:
    """Incrementally refresh the stored ``revenue_summary`` by month and country.

    Rows loaded since the last run are split into loads at the ``cutoffs`` dates and merged into
    ``output``. Each load rewrites only the affected groups and records its progress in the same
    commit, so reruns and restarts never double-count.

    Either source table may lag behind the other. If one receives rows older than its watermark,
    the summary is fully rebuilt.
    """
    store = TableStore(spark, output)
    sales = SalesTables(spark, source)
    stops = sorted({datetime.combine(day, time.min) for day in (*cutoffs, date.max)})
    feeds = IncrementalFeed(store, "orders", sales.orders, stops), IncrementalFeed(
        store, "lines", sales.lines, stops
    )
    missing_watermarks = (
        _SUMMARY_TABLE in store and WATERMARKS_TABLE not in store.progress
    )
    if missing_watermarks or any(feed.was_backdated() for feed in feeds):
        with store.transaction(loads=[], **{WATERMARKS_TABLE: {}}) as txn:
            for table in (_SUMMARY_TABLE, ORDER_LEDGER):
                txn.clear(table, txn.read(table).schema)
    for stop in stops:
        if _SUMMARY_TABLE in store and not any(
            feed.has_rows_before(stop) for feed in feeds
        ):
            continue
        max_load_rows = sum(feed.most_rows_before(stop) for feed in feeds)
        with store.transaction() as txn:
            orders, lines = (feed.take(txn, stop) for feed in feeds)
            dated_orders = orders.select("*", order_month())
            merge_into_summary(
                txn, _SUMMARY_TABLE, dated_orders, lines, SUMMARY_KEYS, max_load_rows
            )
            completed_loads = txn.progress.get("loads", [])
            txn.progress["loads"] = [
                *completed_loads,
                txn.progress.get(WATERMARKS_TABLE, {}),
            ]
    return store.read(_SUMMARY_TABLE).select(
        *SUMMARY_KEYS, "lines", "orders", as_double("revenue")
    )
