"""Tests that physical plans scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from boardwright import jobs
from boardwright.operators import incremental
from boardwright.operators.joins import lookup_join, on_or_after_min_date
from boardwright.operators.ordered import assign_sorted_slices
from boardwright.plans.breakdowns import baskets
from boardwright.plans.estimates import sketches
from boardwright.sources import task_sizes
from boardwright.sources.store import TableStore
from boardwright.sources.tables import read_table
from tests.compare import assert_matches_definition, assert_same_rows, rows_of
from tests.tables import make_order_line


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and lower AQE thresholds to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture
def lopsided(spark):
    """Return skewed sales tables where one order and one product each have a third of the lines."""
    ids_df = spark.range(120_000, numPartitions=8)
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01'"
    return {
        "order_details": ids_df.selectExpr(
            "if(id % 3 = 0, 0, id) AS order_id",
            "if(id % 3 = 1, 0, id) AS product_id",
            "id AS unit_price",
            "1 AS quantity",
            "0 AS discount",
            f"{timestamp_expr} AS loaded_at",
        ),
        "sales_orders": ids_df.selectExpr(
            "id AS order_id",
            f"{timestamp_expr} AS order_date",
            "CAST(id % 7 AS STRING) AS ship_country",
            f"{timestamp_expr} AS loaded_at",
        ),
        "products": ids_df.selectExpr(
            "id AS product_id", "id % 5 AS category_id", "'' product_name"
        ),
        "categories": spark.range(5).selectExpr(
            "id AS category_id", "id AS category_name"
        ),
    }


def test_join_with_own_aggregate_splits_skewed_partition(as_if_large, lopsided):
    lines_df = lopsided["order_details"]
    line_counts_df = lines_df.groupBy("order_id").count()
    max_df = lookup_join(lines_df, line_counts_df, ["order_id"]).agg(
        F.max("count"), F.max("unit_price")
    )
    assert rows_of(max_df) == [(40_000, 119_999)]
    assert "skew=true" in get_physical_plan(max_df)


@pytest.mark.parametrize("name", ["top_products_by_country", "revenue_reconciliation"])
def test_line_level_joins_split_skewed_partition(spark, as_if_large, lopsided, name):
    result_df = getattr(jobs, name)(spark, lopsided)
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_skewed_group_is_sorted_across_multiple_slices(as_if_large, lopsided):
    sliced_df = assign_sorted_slices(
        lopsided["order_details"], ["order_id"], ["unit_price"]
    )
    assert sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0] < 8_000


def test_oversized_baskets_avoid_pair_explosion(spark, empty):
    """Two baskets contain 50,000 products each, which would expand to over a billion pairs."""
    products_df = spark.range(50_000)
    oversized_df = products_df.selectExpr(
        "explode(array(-1L, -2L)) AS order_id", "id AS product_id"
    )
    small_df = products_df.selectExpr("greatest(id, 1) AS order_id", "id AS product_id")
    lines_df = oversized_df.union(small_df).unionByName(
        read_table(spark, empty, "order_details"), True
    )
    pairs_df = jobs.product_pairs(spark, {"order_details": lines_df})
    assert_same_rows(pairs_df, [(0, 1, 3, 3, 3, 3 * 50_001 / 9)])


@pytest.mark.parametrize("ordinary_lines", [0, 8])
def test_product_pairs_are_independent_of_basket_size_threshold(
    spark, awkward, monkeypatch, ordinary_lines
):
    monkeypatch.setattr(baskets, "ORDINARY_BASKET_LINES", ordinary_lines)
    assert_matches_definition(
        jobs.product_pairs(spark, awkward), "product_pairs", awkward
    )


def test_monthly_revenue_pushes_down_filters_and_prunes_columns(
    spark, settings, sample
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(jobs.monthly_revenue(spark, sample))
    assert "GreaterThanOrEqual(order_date,2023-04-01" in plan
    assert "LessThan(order_date,2024-04-01" in plan
    assert re.search(
        r"GreaterThanOrEqual\(order_id,\d+\), LessThanOrEqual\(order_id,\d+\)", plan
    )
    assert not re.search(r"ReadSchema: .*(ship_country|product_id|loaded_at)", plan)


def test_log_scan_skips_data_before_batch_min_date(spark, settings, output):
    settings({"spark.sql.adaptive.enabled": "false"})
    days_df = spark.range(1_000, numPartitions=10).selectExpr(
        "DATE '2020-01-01' + int(id) AS day"
    )
    days_df.write.parquet(output)
    batch_df = spark.sql("SELECT TIMESTAMP_NTZ '2022-08-08 12:00:00' AS edited_at")
    recent_df = spark.read.parquet(output).where(
        on_or_after_min_date(batch_df, "edited_at")
    )
    assert len(recent_df.collect()) == 50
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


def test_top_products_applies_window_group_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(jobs.top_products_by_country(spark, sample)),
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet during a test."""
    plans = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            plans.append(get_physical_plan(writer._df)),
            write_parquet(writer, path),
        ),
    )
    return plans


def test_order_partition_count_scales_with_batch_size(
    spark, lopsided, written_plans, monkeypatch
):
    monkeypatch.setattr(incremental, "ENTRIES_PER_TASK", 1_000, raising=False)
    tables = "sales_orders", "order_details"
    for order_count in (900, 9_300):
        batch = {
            name: lopsided[name].where(f"order_id < {order_count}") for name in tables
        }
        summary_df = jobs.refresh_revenue_summary(spark, batch, cutoffs=())
        assert summary_df.agg(F.sum("orders")).first()[0] == order_count * 2 // 3 + 1
    partition_pattern = r"hashpartitioning\(order_id#\w+, (\d+)\), REPARTITION_BY_NUM"
    assert re.findall(partition_pattern, "".join(written_plans)) == ["2", "16"]


def test_partition_count_scales_with_product_pair_count(
    spark, make_source, written_plans, monkeypatch
):
    """The same 120 lines produce 1,140 pairs in six baskets and 2,340 pairs in three."""
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 100)
    original_conf = spark.conf.getAll
    for basket_size in (20, 40):
        source = make_source(
            order_details=[make_order_line(*divmod(i, basket_size)) for i in range(120)]
        )
        pairs_df = jobs.product_pairs(spark, source)
        assert pairs_df.count() == basket_size * (basket_size - 1) // 2
    partition_pattern = r"hashpartitioning\(product_a#\w+, part#\w+, (\d+)\)"
    assert re.findall(partition_pattern, "".join(written_plans)) == ["12", "24"]
    assert pairs_df.sparkSession is spark and spark.conf.getAll == original_conf


@pytest.mark.parametrize("parts", [1, 100])
def test_pair_counts_sum_across_parts_and_oversized_baskets_with_nulls_and_duplicates(
    spark, settings, make_source, monkeypatch, parts
):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(baskets, "PARTS_PER_TASK", parts)
    monkeypatch.setattr(baskets, "ORDINARY_BASKET_LINES", 4)
    orders = {
        1: [1, 2, 2, 3],
        2: [1, 2, None],
        3: [1, 2, 3, 4, 5],
        4: [3],
        5: [None],
        None: [1, 3],
    }
    lines = [
        make_order_line(order, product)
        for order, products in orders.items()
        for product in products
    ]
    pairs_df = jobs.product_pairs(spark, make_source(order_details=lines))
    assert_same_rows(pairs_df, [(1, 2, 3, 3, 3, 4 / 3)])


def test_lines_with_null_keys_produce_no_pairs(spark, make_source):
    source = make_source(
        order_details=[make_order_line(None, 1), make_order_line(1, None)]
    )
    assert jobs.product_pairs(spark, source, min_baskets=1).isEmpty()


def test_large_ledger_write_limits_rows_per_task(spark, lopsided, output, monkeypatch):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 5_000)
    shifted_loaded_at = F.expr("loaded_at - make_interval(0, 0, 0, int(order_id % 2))")
    lopsided["sales_orders"] = lopsided["sales_orders"].withColumn(
        "loaded_at", shifted_loaded_at
    )
    original_conf = spark.conf.getAll
    summary_df = jobs.refresh_revenue_summary(spark, lopsided, output)
    totals_df = summary_df.agg(F.sum("lines"), F.sum("orders"), F.sum("revenue"))
    assert rows_of(totals_df) == [(120_000, 80_001, sum(range(120_000)))]
    ledger_df = TableStore(spark, output).read(incremental.ORDER_LEDGER)
    rows_per_file_df = (
        ledger_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= 5_000
    assert spark.conf.getAll == original_conf


def test_validation_does_not_shuffle_source_text(spark, sample, written_plans):
    jobs.validate_manifests(spark, sample)
    assert (
        "max(raw_manifest" in written_plans[0] and "max(source" not in written_plans[0]
    )


@pytest.mark.parametrize("name", ["publish_changed_reports", "stream_deployments"])
def test_files_are_filtered_to_pending_folders_before_cleaning_or_shuffle(
    spark, awkward, written_plans, name
):
    getattr(jobs, name)(spark, awkward)
    nodes = [node for plan in written_plans for node in plan.splitlines()]
    scan_indices = [
        i
        for i, node in enumerate(nodes)
        if re.search(r"FileScan .*path#.*content#", node)
    ]
    assert scan_indices and any("REQUIRED_DATABASES" in node for node in nodes)
    for scan_index in scan_indices:
        downstream_plan = "\n".join(reversed(nodes[:scan_index]))
        assert (
            re.search("LeftSemi|Exchange|REQUIRED_DATABASES", downstream_plan)[0]
            == "LeftSemi"
        )


def test_approx_kpis_use_fewer_shuffles_unless_orders_are_skewed(
    spark, sample, monkeypatch
):
    def count_shuffles(df):
        return get_physical_plan(df).count("Exchange hashpartitioning")

    approx_df = jobs.approx_country_kpis(spark, sample)
    exact_df = jobs.country_kpi_tiles(spark, sample)
    monkeypatch.setattr(sketches, "CROWDED_ORDER_ROWS", 2)
    preaggregated_df = jobs.approx_country_kpis(spark, sample)
    assert (
        count_shuffles(approx_df)
        < count_shuffles(exact_df)
        == count_shuffles(preaggregated_df)
    )
    assert_same_rows(approx_df, rows_of(preaggregated_df))


def test_new_checkout_is_read_without_directory_listing(spark, awkward):
    plan = get_physical_plan(jobs.read_text_files(spark, awkward))
    assert plan.count("MapInArrow") == 1 and "Range" not in plan


def test_exported_content_is_not_shuffled_or_sorted_after_read(spark, awkward):
    plan = get_physical_plan(jobs.export_reports(spark, awkward))
    downstream_plan, upstream_plan = plan.split("MapInArrow")
    assert not re.search(r"Exchange|Sort \[", downstream_plan)
    assert "description" not in upstream_plan


def test_duplicate_detection_hashes_before_shuffle(
    spark, as_if_large, sample, written_plans
):
    jobs.duplicate_titles(spark, sample)
    [plan] = written_plans
    assert plan.index("Exchange") < plan.index("sha2(")


def test_tables_bucketed_by_order_id_join_without_shuffle(spark, sample, output):
    bucketed_tables = {}
    for table in ("sales_orders", "order_details"):
        writer = read_table(spark, sample, table).write.bucketBy(4, "order_id")
        writer.saveAsTable(f"bucketed_{table}", path=f"{output}/{table}")
        bucketed_tables[table] = spark.table(f"bucketed_{table}")
    kpis_df = jobs.sales_kpis(spark, bucketed_tables)
    assert_matches_definition(kpis_df, "sales_kpis", sample)
    assert "Exchange hashpartitioning(order_id" not in get_physical_plan(kpis_df)
