"""Test that sketch and sample estimates are within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from boardwright import jobs
from boardwright.definitions import get_sql_definition
from boardwright.plans.estimates import sketches
from boardwright.sources.store import TableStore
from boardwright.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of, sql_rows

ORDER_PAIRS_SUBQUERY = f"({get_sql_definition('order_pairs')})"


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_country_order_counts(spark, source):
    exact = {
        row[0]: row[1:3]
        for row in sql_rows(source, get_sql_definition("country_kpi_tiles"))
    }
    estimates = rows_of(jobs.approx_country_kpis(spark, source))
    assert len(estimates) == len(exact)
    for country, revenue, order_count, avg_order_value in estimates:
        assert revenue == exact[country][0] and is_close(order_count, exact[country][1])
        assert avg_order_value == pytest.approx(revenue / order_count, abs=0.51)


@pytest.mark.parametrize("name", ["approx_country_kpis", "approx_trailing_products"])
def test_distinct_estimates_are_independent_of_partitioning(
    spark, settings, large_sample, name
):
    results = []
    for num_partitions in ("1", "7"):
        settings(
            {
                "spark.sql.shuffle.partitions": num_partitions,
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
        results.append(rows_of(getattr(jobs, name)(spark, large_sample)))
    assert_same_rows(*results)


def test_trailing_product_counts(spark, source):
    exact = sql_rows(
        source,
        f"""
        SELECT ship_country, m.month,
               count(DISTINCT product_id) FILTER (p.month = m.month),
               count(DISTINCT product_id)
                   FILTER (date_diff('month', p.month, m.month) BETWEEN 0 AND 11)
        FROM {ORDER_PAIRS_SUBQUERY} p, ({get_sql_definition("trailing_months")}) m
        WHERE product_id IS NOT NULL AND p.month IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row[2:]
        for row in rows_of(jobs.approx_trailing_products(spark, source))
    }
    assert len(estimates) == len(exact)
    assert all(all(map(is_close, estimates[row[:2]], row[2:])) for row in exact)


def test_order_value_quantiles(spark, source):
    totals_sql = f"SELECT month, sum(amount) AS total FROM {ORDER_PAIRS_SUBQUERY} GROUP BY month, order_id"
    exact = dict(
        sql_rows(
            source,
            f"SELECT month, list(total ORDER BY total) FROM ({totals_sql})"
            " WHERE month IS NOT NULL AND total IS NOT NULL GROUP BY month",
        )
    )
    estimates = rows_of(jobs.approx_order_value_quantiles(spark, source))
    assert len(estimates) == len(exact)
    for month, order_count, *quantiles in estimates:
        sorted_totals = [float(value) for value in exact[month]]
        assert order_count == len(sorted_totals) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(sorted_totals, estimate)
                <= (probability + 0.005) * order_count + 1
            )
            assert (
                bisect_right(sorted_totals, estimate)
                >= (probability - 0.005) * order_count - 1
            )


def test_frequent_products(spark, source):
    query = "SELECT product_id, count(*) FROM order_details WHERE product_id NOT NULL GROUP BY 1"
    exact = dict(sql_rows(source, query))
    total = sum(exact.values())
    top_products = rows_of(jobs.approx_frequent_products(spark, source))
    assert [row[0] for row in top_products] == list(range(1, min(100, len(exact)) + 1))
    assert top_products == sorted(top_products, key=lambda row: (-row[2], row[1]))
    top_ids = {product_id for _, product_id, _, _ in top_products}
    max_excluded = max(
        (count for key, count in exact.items() if key not in top_ids), default=0
    )
    for _, product_id, estimate, total_lines in top_products:
        assert (
            total_lines == total and abs(estimate - exact[product_id]) <= total / 20_000
        )
        assert max_excluded - exact[product_id] <= total / 10_000


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, empty, monkeypatch
):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    total = 2_000_000
    ids_df = spark.range(total, numPartitions=8).selectExpr(
        "if(id % 4 = 0, -1, id) AS product_id"
    )
    lines_df = ids_df.unionByName(
        read_table(spark, empty, "order_details"), allowMissingColumns=True
    )
    top, *others = jobs.approx_frequent_products(
        spark, {"order_details": lines_df}
    ).collect()
    assert (
        top.product_id == -1 and abs(top.lines_estimate - total / 4) <= total / 20_000
    )
    assert len({row.product_id for row in others} - {-1}) == 99
    assert all(abs(row.lines_estimate - 1) <= total / 20_000 for row in others)


def test_sample_keeps_complete_orders_and_estimates_category_revenue(
    spark, source, output
):
    preview_df = jobs.sampled_dashboard_preview(spark, source, output)
    estimates = {row[0]: row[1:] for row in preview_df.collect()}
    assert len(estimates) == len(
        sql_rows(source, "SELECT DISTINCT category_name FROM categories")
    )
    per_order_sql = f"""
        SELECT category_name, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total
        FROM ({get_sql_definition("filed_lines")})
        WHERE order_id NOT NULL GROUP BY category_name, order_id
    """
    exact_sql = f"""
        SELECT category_name, count(*), sum(total), sum(total ^ 2) FROM ({per_order_sql}) GROUP BY 1
    """
    for category, order_count, revenue, sum_of_squares in sql_rows(source, exact_sql):
        sampled_orders, estimate = estimates[category]
        assert abs(sampled_orders - order_count / 10) <= 2 * order_count**0.5 + 2
        assert abs(estimate - revenue) <= 21 * sum_of_squares**0.5

    store = TableStore(spark, output)
    tables = ("sales_orders", "order_details")
    order_ids_df, line_order_ids_df = (
        store.read(table).select("order_id") for table in tables
    )
    sampled_ids_df = order_ids_df.union(line_order_ids_df)
    for table in tables:
        expected_df = read_table(spark, source, table).join(
            sampled_ids_df, "order_id", "left_semi"
        )
        assert store.read(table).count() == expected_df.count()


def test_sample_depends_on_seed_but_not_partitioning(spark, sample):
    tables = ("sales_orders", "order_details", "products", "categories")
    repartitioned = {
        name: read_table(spark, sample, name).repartition(5) for name in tables
    }
    baseline = rows_of(jobs.sampled_dashboard_preview(spark, sample))
    assert_same_rows(jobs.sampled_dashboard_preview(spark, repartitioned), baseline)
    assert set(rows_of(jobs.sampled_dashboard_preview(spark, sample, seed=1))) != set(
        baseline
    )
