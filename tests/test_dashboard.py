"""Dashboard tests on a small sales dataset with hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from boardwright import jobs
from boardwright.operators import dashboard, sales
from boardwright.sources.shares import SalesTables
from boardwright.sources.store import TableStore
from tests.compare import rows_of
from tests.tables import make_order_line, make_order


@pytest.fixture(scope="module")
def shop(make_source):
    return make_source(
        sales_orders=[
            make_order(1, "2023-03-31 23:59:59", "DE"),
            make_order(2, "2023-04-01", "DE"),
            make_order(3, "2024-02-29 12:00", "FR"),
            make_order(4, "2024-03-31 23:59:59", None),
            make_order(5, "2024-04-01", "US"),
            make_order(6, "2024-01-10", "JP"),
            make_order(7, None, "FR"),
            make_order(8, "2023-12-05", "BR"),
        ],
        order_details=[
            make_order_line(1, 10, 100000, 10),
            make_order_line(2, 10, 100500, 10),
            make_order_line(3, 20, 250000, 4, 0.25),
            make_order_line(3, 20, 250000, 4, 0.25),
            make_order_line(4, 30, 200000, 1, 0.5),
            make_order_line(5, 99, 300000),
            make_order_line(7, 40, 50000),
            make_order_line(8, 50, 100, 1, None),
            make_order_line(42, 20, 400000),
        ],
        products=[
            (product_id, product_id // 10, None) for product_id in (10, 20, 30, 40, 50)
        ],
        categories=list(
            enumerate(["Drinks", "Dairy", "Drinks", None, "Grains", "Unsold"], 1)
        ),
    )


def test_kpis_count_only_orders_with_lines(spark, shop):
    assert rows_of(jobs.sales_kpis(spark, shop)) == [(3955000.0, 7, 565000.0, 4)]


def test_monthly_revenue_returns_ordered_full_months_and_zero_fills_gaps(spark, shop):
    series = rows_of(jobs.monthly_revenue(spark, shop))
    assert series[0] == ("2023-04", "Apr 2023", 1.01)
    assert [value for _, _, value in series[1:10]] == [0.0] * 9
    assert series[10:] == [("2024-02", "Feb 2024", 1.5), ("2024-03", "Mar 2024", 0.1)]


def test_monthly_revenue_supports_custom_window(spark, shop):
    assert rows_of(jobs.monthly_revenue(spark, shop, date(2023, 3, 31), months=2)) == [
        ("2023-02", "Feb 2023", 0.0),
        ("2023-03", "Mar 2023", 1.0),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        jobs.monthly_revenue(spark, shop, months=0)


def test_monthly_revenue_ends_at_current_month_by_default(spark, shop):
    tables = SalesTables(spark, shop)
    series_df = dashboard.monthly_revenue(tables.orders, tables.lines)
    last_row = series_df.withColumn(
        "now", F.date_format(F.current_date(), "yyyy-MM")
    ).collect()[-1]
    assert last_row.month == last_row.now


def test_category_revenue_groups_by_name_and_sorts_null_revenue_last(spark, shop):
    expected = [("Drinks", 2.1), ("Dairy", 1.9), (None, 0.1), ("Grains", None)]
    assert rows_of(jobs.category_revenue(spark, shop)) == expected


def test_refresh_formats_values_and_replaces_panels_atomically(
    spark, shop, empty, output
):
    jobs.sales_dashboard(spark, empty, output)
    old_snapshot = TableStore(spark, output)
    jobs.sales_dashboard(spark, shop, output)

    def read_panel(store, panel):
        points_df = (
            store.read("panels").where(F.col("panel") == panel).orderBy("position")
        )
        return rows_of(points_df.select("label", "display"))

    new_snapshot = TableStore(spark, output)
    assert [text for _, text in read_panel(old_snapshot, "kpi")] == [
        "$0",
        "0",
        "$0",
        "0",
    ]
    assert [text for _, text in read_panel(new_snapshot, "kpi")] == [
        "$4.0M",
        "7",
        "$565K",
        "4",
    ]
    assert read_panel(new_snapshot, "monthly")[10] == ("Feb 2024", "$1.50M")
    assert read_panel(new_snapshot, "category")[2:] == [
        ("null", "$0.1M"),
        ("Grains", "$0.0M"),
    ]


def test_order_line_joins_and_total_revenue(spark, shop):
    tables = SalesTables(spark, shop)
    assert sales.join_order_lines(tables.orders, tables.lines).count() == 8
    assert sales.left_join_order_lines(tables.orders, tables.lines).count() == 9
    assert rows_of(sales.total_revenue(tables.lines)) == [(9, Decimal(4355000))]


def write_tables_with_string_keys(spark, source_dir, output_dir, key_format):
    for table in ("sales_orders", "order_details", "products", "categories"):
        df = spark.read.parquet(f"{source_dir}/{table}.parquet")
        if table == "order_details":
            join_keys = ("order_id", "product_id")
            df = df.withColumns(
                {key: F.format_string(key_format, key) for key in join_keys}
            )
        df.write.parquet(f"{output_dir}/{table}.parquet")
    return output_dir


def test_line_keys_can_be_stored_as_strings(spark, shop, output):
    string_key_source = write_tables_with_string_keys(spark, shop, output, " %03d.0")
    assert sorted(rows_of(jobs.sales_dashboard(spark, string_key_source))) == sorted(
        rows_of(jobs.sales_dashboard(spark, shop))
    )


def test_non_numeric_line_key_fails_even_without_ansi_mode(
    spark, settings, shop, output
):
    settings({"spark.sql.ansi.enabled": "false"})
    string_key_source = write_tables_with_string_keys(spark, shop, output, "K-%d")
    for job in (jobs.sales_kpis, jobs.monthly_revenue, jobs.category_revenue):
        with pytest.raises(PySparkException, match="not a 64-bit key"):
            job(spark, string_key_source).collect()
