"""Approximate distinct counts, quantiles and heavy hitters from bounded-size sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.calendar import calendar_months_between, trailing_months
from boardwright.functions.money import zero_fill
from boardwright.operators.dashboard import kpi_columns
from boardwright.operators.sales import (
    join_order_lines,
    order_month,
    order_revenue,
    revenue_by,
)
from boardwright.operators.timeseries import explode_series
from boardwright.plans import REPORTING_DATE
from boardwright.sources.shares import SalesTables
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source
from boardwright.sources.workspace import materialize

# 2**15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6%.
HLL_PRECISION = 15

# Skew threshold: roughly this many rows with one order id are too many to join in a single task.
CROWDED_ORDER_ROWS = 30_000

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sized to fill a table of 2**18 counters, keeping the count error below 1/70,000 of all lines.
TRACKED_PRODUCTS = 190_000
TASKS_PER_MERGE = 1_000


def approx_country_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact revenue and a HyperLogLog estimate of the order count per country.

    ``orders_estimate`` has a standard error of 0.6%, and ``avg_order_value`` is derived from it.
    The sketch ignores duplicates, which avoids the aggregation and shuffle that the exact KPIs need
    to deduplicate orders. Orders are deduplicated only if a sample reveals a skewed order id.
    """
    sales = SalesTables(spark, source)
    if _has_skewed_order_id(sales.orders):
        joined = order_revenue(sales.orders, sales.lines, ["ship_country"])
    else:
        joined = join_order_lines(
            sales.orders, revenue_by(sales.lines, ["order_id"]).hint("merge")
        )
    orders_estimate = _distinct_estimate(F.hll_sketch_agg("order_id", HLL_PRECISION))
    return (
        joined.groupBy("ship_country")
        .agg(
            F.sum("revenue").alias("revenue"), orders_estimate.alias("orders_estimate")
        )
        .select("ship_country", *kpi_columns("orders_estimate"))
    )


def approx_trailing_products(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = REPORTING_DATE,
    months: int = 12,
) -> DataFrame:
    """Estimate distinct products sold per country for each month and its trailing 12 months.

    Saves one sketch per country and month as ``product_sketches``, and estimates from those alone.
    """
    sales = SalesTables(spark, source)
    orders = sales.orders.select("order_id", "ship_country", order_month()).dropna(
        subset="month"
    )
    sketches = (
        join_order_lines(orders.distinct(), sales.lines.dropna(subset="product_id"))
        .groupBy("ship_country", "month")
        .agg(F.hll_sketch_agg("product_id", HLL_PRECISION).alias("sketch"))
    )
    stored_sketches = TableStore(spark, output).save("product_sketches", sketches)
    return trailing_product_counts(stored_sketches, as_of, months)


def trailing_product_counts(
    sketches: DataFrame, as_of: date | None = None, months: int = 12
) -> DataFrame:
    """Merge stored ``product_sketches`` into monthly and trailing 12-month distinct estimates."""
    months_since_sale = calendar_months_between("sold_in", "month")

    def estimate_product_count(span: int) -> Column:
        merged = F.hll_union_agg(
            F.when(months_since_sale.between(0, span - 1), F.col("sketch")), True
        )
        return zero_fill(_distinct_estimate(merged))

    return (
        sketches.withColumnRenamed("month", "sold_in")
        .transform(explode_series, trailing_months(as_of, months))
        .groupBy("ship_country", "month")
        .agg(
            estimate_product_count(1).alias("month_products"),
            estimate_product_count(12).alias("trailing_products"),
        )
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month, without a full sort.

    The ``orders`` count is exact. Each quantile is the value of an actual order, with a rank error
    of at most 0.05% of the month's orders.
    """
    sales = SalesTables(spark, source)
    dated_orders = sales.orders.dropna(subset="order_date")
    quantiles = F.percentile_approx(
        F.col("revenue").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        order_revenue(dated_orders, sales.lines, [order_month()])
        .dropna(subset="revenue")
        .groupBy("month")
        .agg(
            F.count("*").alias("orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, limit: int = 100
) -> DataFrame:
    """Estimate the most frequently ordered products, using a fixed number of counters per task.

    The per-task sketches are merged in two stages, so no single task has to merge all of them.
    """
    product_ids = SalesTables(spark, source).lines.select("product_id").dropna()
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {TRACKED_PRODUCTS})")
    summary = materialize(
        product_ids.withColumn(
            "tasks", F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
        )
        .groupBy("tasks")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS}) AS sketch"
            ),
            F.count("*").alias("lines"),
        )
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("total_lines"))
        .selectExpr(
            f"approx_top_k_estimate(sketch, {limit:d}) AS leaders", "total_lines"
        )
    )
    if summary.where(F.size("leaders") == limit).isEmpty():
        summary = _pad_top_products(summary, product_ids, limit)
    # Negate the counts to sort by count descending, breaking ties by ascending product id.
    sort_keys = F.expr(
        "transform(leaders, top -> struct(-top.count AS negated, top.item AS id))"
    )
    ranked = F.posexplode(F.sort_array(sort_keys)).alias("index", "leader")
    return summary.select(ranked, "total_lines").selectExpr(
        "index + 1 AS position",
        "leader.id AS product_id",
        "-leader.negated AS lines_estimate",
        "total_lines",
    )


def _has_skewed_order_id(orders: DataFrame) -> bool:
    threshold = min(CROWDED_ORDER_ROWS, 30)
    sample = (
        orders.select("order_id")
        .dropna()
        .sample(threshold / CROWDED_ORDER_ROWS, seed=0)
    )
    return (
        not sample.groupBy("order_id")
        .count()
        .where(F.col("count") >= threshold)
        .isEmpty()
    )


def _distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of input order and partitioning.

    The estimate of an unmerged sketch depends on insertion order. A union with itself makes the
    estimate depend only on its registers.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _pad_top_products(
    summary: DataFrame, product_ids: DataFrame, limit: int
) -> DataFrame:
    """Pad the top-k list up to ``limit`` with other sold products, each with a count of 1.

    The sketch omits products whose count is below its error bound, so any of them is valid padding.
    """
    candidates = product_ids.distinct().orderBy("product_id").limit(limit)
    min_count = F.lit(1).cast("bigint").alias("count")
    padding = F.transform(
        F.array_except("others", "leaders.item"),
        lambda x: F.struct(x.alias("item"), min_count),
    )
    return summary.withColumn(
        "others", candidates.agg(F.sort_array(F.collect_list("product_id"))).scalar()
    ).withColumn("leaders", F.slice(F.concat("leaders", padding), 1, limit))
