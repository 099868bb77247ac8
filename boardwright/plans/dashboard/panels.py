"""Dashboard panels, computed individually or refreshed together."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boardwright.operators import dashboard
from boardwright.operators.sales import filter_recent_sales
from boardwright.plans import REPORTING_DATE
from boardwright.sources.shares import SalesTables
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source


def sales_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time revenue, order count, average order value and country count as one row.

    Orders without lines and lines without an order are excluded. Both distinct counts are exact,
    and the average is computed per order from unrounded revenue. If there are no sales, the
    amounts are null and the counts are 0.
    """
    sales = SalesTables(spark, source)
    return dashboard.sales_kpis(sales.orders, sales.lines)


def monthly_revenue(
    spark: SparkSession,
    source: Source,
    as_of: date | None = REPORTING_DATE,
    months: int = 12,
) -> DataFrame:
    """Return revenue in millions for each trailing month, oldest first, with 0 for empty months.

    The result always has ``months`` rows and ends with the full calendar month of ``as_of``. Each
    row has a sortable ``month``, a display ``label`` and ``revenue_m`` rounded to two decimals.
    """
    sales = SalesTables(spark, source)
    orders, lines = filter_recent_sales(sales.orders, sales.lines, as_of, months)
    return dashboard.monthly_revenue(orders, lines, as_of, months)


def category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time revenue in millions per category name, in descending order.

    Categories with the same name are combined, and those without sales are omitted. Lines without
    an order are included but lines without a category are not, so the total may differ from the
    revenue KPI; ``revenue_reconciliation`` explains the difference.
    """
    sales = SalesTables(spark, source)
    return dashboard.category_revenue(sales.lines, sales.products, sales.categories)


def sales_dashboard(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = REPORTING_DATE,
) -> DataFrame:
    """Refresh the KPI tiles, monthly line chart and category bar chart, with their display text.

    All are saved in a single ``panels`` table, so readers never see a mix of two refreshes.
    The tiles and the monthly chart share one scan of the order lines.
    """
    sales = SalesTables(spark, source)
    panels = dashboard.build_dashboard_panels(
        dashboard.sales_kpis(sales.orders, sales.lines),
        dashboard.monthly_revenue(sales.orders, sales.lines, as_of),
        dashboard.category_revenue(sales.lines, sales.products, sales.categories),
    )
    return TableStore(spark, output).save("panels", panels)
