"""Deterministic samples of the sales tables for prototyping dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.money import zero_fill
from boardwright.operators.joins import null_safe_join
from boardwright.operators.sales import order_category_revenue
from boardwright.sources.shares import SalesTables
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source

_HASH_BUCKETS = 10**9


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a predicate that samples each ``order_id`` with probability ``fraction``.

    Sampling is hash-based, so it is consistent across tables and independent of row order.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "order_id"), F.lit(_HASH_BUCKETS))
    return F.col("order_id").isNotNull() & (bucket < round(fraction * _HASH_BUCKETS))


def sampled_dashboard_preview(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Save a sample of orders with all their lines, and estimate category revenue from it.

    ``sales_orders`` and ``order_details`` are sampled on the same ids, so they still join and
    authors can test queries on them cheaply. The same ``seed`` always selects the same orders.
    """
    sales = SalesTables(spark, source)
    in_sample = is_sampled(fraction, seed)
    with TableStore(spark, output).transaction() as txn:
        txn.replace("sales_orders", sales.orders.where(in_sample))
        sampled_lines = txn.replace("order_details", sales.lines.where(in_sample))
    sample_totals = (
        order_category_revenue(sampled_lines, sales.products, sales.categories)
        .groupBy("category_name")
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    category_names = sales.categories.select("category_name").distinct()
    return null_safe_join(
        category_names, sample_totals, ["category_name"], "left"
    ).select(
        "category_name",
        zero_fill("orders").alias("sampled_orders"),
        (zero_fill("revenue") * (1 / fraction)).alias("revenue_estimate"),
    )
