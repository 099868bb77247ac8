"""Incrementally maintain the dashboard's three panels without dropping late data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boardwright.operators.dashboard import (
    aggregate_by_country,
    compute_overall_kpis,
    build_monthly_series,
    revenue_in_millions,
)
from boardwright.operators.incremental import upsert_totals, merge_into_summary
from boardwright.operators.joins import in_key_range
from boardwright.operators.sales import (
    category_totals,
    is_first_of_order,
    order_month,
    order_revenue,
    revenue_by,
)
from boardwright.plans import REPORTING_DATE
from boardwright.sources.shares import SalesTables
from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.tables import Source
from boardwright.streaming.feeds import DEFAULT_BATCHES, Replay, union_orders_and_lines
from boardwright.streaming.sinks import commit_batches

_REVENUE_COLUMNS = ["unit_price", "quantity", "discount"]
_LINE_COLUMNS = ["order_id", *_REVENUE_COLUMNS]


def maintain_sales_kpis(
    lines: DataFrame, orders: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain the single-row ``sales_kpis`` table from streaming ``lines`` and static ``orders``.

    Distinct counts are exact because ``order_log`` records the orders already counted and
    ``country_totals`` has one row per country seen. Each batch reads only its own ID range from the
    orders and the log.
    """
    new_order_flag = (
        is_first_of_order(["ship_country"]) & F.col("counted").isNull()
    ).cast("bigint")

    def merge_batch(batch: DataFrame, pending: Transaction) -> None:
        in_batch_range = in_key_range(batch, "order_id")
        revenue_by_order = order_revenue(
            orders.where(in_batch_range), batch, ["ship_country"]
        )
        order_log = pending.read(
            "order_log", revenue_by_order.withColumn("total_orders", F.lit(0)).limit(0)
        )
        counted_orders = order_log.where(in_batch_range & (F.col("total_orders") == 1))
        flagged_orders = revenue_by_order.join(
            counted_orders.selectExpr("order_id", "true AS counted"), "order_id", "left"
        )
        log_entries = flagged_orders.withColumn("total_orders", new_order_flag).drop(
            "counted", "lines"
        )
        deltas = pending.append("order_log", log_entries).drop("order_id")
        totals_with_deltas = pending.read(
            "country_totals", deltas.limit(0)
        ).unionByName(deltas)
        country_totals = pending.replace(
            "country_totals", aggregate_by_country(totals_with_deltas)
        )
        pending.replace("sales_kpis", compute_overall_kpis(country_totals))

    return commit_batches(lines.select(_LINE_COLUMNS), store, merge_batch)


def maintain_monthly_revenue(
    orders: DataFrame, lines: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain exact ``monthly_totals``, whether orders or their lines arrive first."""

    def merge_batch(batch: DataFrame, pending: Transaction) -> None:
        new_orders = batch.where("is_order")
        new_lines = batch.where("NOT is_order")
        merge_into_summary(pending, "monthly_totals", new_orders, new_lines, ["month"])

    order_months = orders.dropna(subset="order_date").select("order_id", order_month())
    return commit_batches(
        union_orders_and_lines(order_months, lines.select(_LINE_COLUMNS)),
        store,
        merge_batch,
    )


def maintain_category_revenue(
    lines: DataFrame, products: DataFrame, categories: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain ``category_revenue`` from streaming ``lines``, upserting only changed categories.

    Each batch is aggregated by product, joined to the dimension tables and added to the exact
    ``category_totals``. Its cost is therefore independent of earlier batches, and each line stays
    in the category that its product had at processing time.
    """

    def merge_batch(batch: DataFrame, pending: Transaction) -> None:
        deltas = category_totals(
            revenue_by(batch, ["product_id"]), products, categories
        )
        upsert_totals(pending, "category_totals", deltas, ["category_name"])
        totals = pending.read("category_totals")
        category_revenue = totals.select(
            "category_name", "lines", revenue_in_millions(1)
        )
        changed_categories = category_revenue.subtract(
            pending.read("category_revenue", category_revenue.limit(0))
        )
        pending.upsert("category_revenue", changed_categories, ["category_name"])

    return commit_batches(
        lines.select("product_id", *_REVENUE_COLUMNS), store, merge_batch
    )


def stream_sales_kpis(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay order lines and return the sales KPIs.

    The result matches ``sales_kpis`` regardless of how the lines are split into ``batches``.
    """
    store = TableStore(spark, output)
    replay = Replay(spark, source, store.root, batches)
    orders = SalesTables(spark, source).orders
    replay.run(maintain_sales_kpis(replay.stream("order_details"), orders, store))
    return store.read("sales_kpis")


def stream_monthly_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    as_of: date | None = REPORTING_DATE,
) -> DataFrame:
    """Replay orders and lines and return the trailing monthly revenue series.

    The result matches ``monthly_revenue`` regardless of the delay between the arrival of an order
    and its lines.
    """
    store = TableStore(spark, output)
    replay = Replay(spark, source, store.root, batches)
    orders = replay.stream("sales_orders")
    lines = replay.stream("order_details")
    replay.run(maintain_monthly_revenue(orders, lines, store))
    return build_monthly_series(store.read("monthly_totals"), as_of)


def stream_category_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay order lines and return revenue by category.

    Totals are not rounded between batches, so ``revenue_m`` matches ``category_revenue``.
    """
    store = TableStore(spark, output)
    replay = Replay(spark, source, store.root, batches)
    sales = SalesTables(spark, source)
    lines = replay.stream("order_details")
    replay.run(
        maintain_category_revenue(lines, sales.products, sales.categories, store)
    )
    return store.read("category_revenue")
