"""Test that loads are applied exactly once, regardless of load order or crashes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from boardwright import jobs
from boardwright.plans.loading.corrections import merge_order_load
from boardwright.sources.store import TableStore
from boardwright.sources.tables import read_table
from tests.compare import assert_matches_definition, assert_same_rows, rows_of, sql_rows
from tests.stops import crash_at_commit
from tests.tables import make_order_line, make_order

FIRST_BATCH = [
    (1, *make_order_line(" 7 ", "1.0")),
    (1, *make_order_line(" 7 ", "1.0")),
    (2, *make_order_line("n/a", "1")),
]
SECOND_BATCH = [
    (3, *make_order_line("7", "x", loaded="2024-01-11")),
    (4, *make_order_line(None, "2", loaded="2024-01-11")),
]


def test_strict_cast_raises_on_invalid_key(spark, make_source):
    valid_source = make_source(staged_details=FIRST_BATCH[:2])
    assert rows_of(jobs.cast_line_keys(spark, valid_source, strict=True)) == [
        (1, 7, 1, None)
    ]
    with pytest.raises(PySparkException, match="not a 64-bit key: 'n/a'"):
        jobs.cast_line_keys(
            spark, make_source(staged_details=FIRST_BATCH), strict=True
        ).collect()


def test_batches_are_appended_exactly_once_across_crashes_and_reruns(
    spark, make_source, output
):
    existing = [make_order_line(7, 1)]
    initial_source = make_source(order_details=existing, staged_details=FIRST_BATCH)
    full_source = make_source(
        order_details=existing, staged_details=FIRST_BATCH + SECOND_BATCH
    )
    jobs.load_staged_lines(spark, initial_source, output)
    with crash_at_commit(output, 2):
        jobs.load_staged_lines(spark, full_source, output)
    for _ in range(2):
        load_summary_df = jobs.load_staged_lines(spark, full_source, output)
    assert_matches_definition(load_summary_df, "load_staged_lines", full_source)

    store = TableStore(spark, output)
    lines_df = store.read("order_details").select("order_id", "product_id")
    assert_same_rows(lines_df, [(7, 1), (7, 1), (None, 2)])
    rejected_df = store.read("rejected_lines").select(
        "raw_order_id", "raw_product_id", "error"
    )
    assert_same_rows(rejected_df, [("n/a", "1", "order_id"), ("7", "x", "product_id")])


def test_join_rejects_only_lines_with_invalid_order_key(spark, make_source, output):
    source = make_source(
        sales_orders=[make_order(7)], staged_details=FIRST_BATCH + SECOND_BATCH
    )
    assert_same_rows(
        jobs.join_staged_lines(spark, source, output).select("row_id"), [(1,), (3,)]
    )
    assert rows_of(
        TableStore(spark, output).read("rejected_lines").select("row_id")
    ) == [(2,)]


def test_merge_handles_out_of_order_and_duplicate_loads(spark, awkward, output):
    orders_df = read_table(spark, awkward, "sales_orders")
    store = TableStore(spark, output)
    for bucket in (2, 0, 2, 1):
        merge_order_load(
            store, orders_df.where(f"pmod(hash(loaded_at, order_date), 3) = {bucket}")
        )
    assert_matches_definition(
        store.read("current_orders"), "merge_order_corrections", awkward
    )
    null_id_rows = sql_rows(
        awkward, "SELECT DISTINCT * FROM sales_orders WHERE order_id IS NULL"
    )
    assert_same_rows(store.read("rejected_orders"), null_id_rows)


def test_summary_does_not_double_count_loads_after_crash(spark, awkward, output):
    with crash_at_commit(output, 2):
        jobs.refresh_revenue_summary(spark, awkward, output)
    for _ in range(2):
        summary_df = jobs.refresh_revenue_summary(spark, awkward, output)
    assert_matches_definition(summary_df, "refresh_revenue_summary", awkward)
    assert TableStore(spark, output).version == 3


def test_summary_processes_only_new_rows_regardless_of_cutoffs(spark, awkward, output):
    initial_source = {
        table: read_table(spark, awkward, table).where("loaded_at <= '2024-01-01'")
        for table in ("sales_orders", "order_details")
    }
    jobs.refresh_revenue_summary(
        spark, initial_source, output, cutoffs=[date(2030, 1, 1)]
    )
    summary_df = jobs.refresh_revenue_summary(
        spark, awkward, output, cutoffs=[date(2023, 6, 1)]
    )
    assert_matches_definition(summary_df, "refresh_revenue_summary", awkward)


def test_summary_includes_late_arriving_rows(spark, make_source, output):
    orders = [make_order(1, loaded="2024-03-10")]
    lines = []
    # Lines lag the orders feed, followed by a duplicate with the same timestamp and a backdated row.
    for loaded_at in ("2024-03-08", "2024-03-09", "2024-03-09", "2024-03-02"):
        lines.append(make_order_line(1, loaded=loaded_at))
        source = make_source(sales_orders=orders, order_details=lines)
        summary_df = jobs.refresh_revenue_summary(spark, source, output, cutoffs=[])
        assert_matches_definition(summary_df, "refresh_revenue_summary", source)
        assert (
            len(TableStore(spark, output).progress["loads"]) == (len(lines) - 1) % 3 + 1
        )


def test_summary_keeps_accumulating_after_source_purges_old_rows(
    spark, make_source, output
):
    initial_source = make_source(
        sales_orders=[make_order(1)],
        order_details=[make_order_line(1), make_order_line(1)],
    )
    jobs.refresh_revenue_summary(spark, initial_source, output, cutoffs=[])
    purged_source = make_source(order_details=[make_order_line(1, loaded="2024-02-01")])
    summary_df = jobs.refresh_revenue_summary(spark, purged_source, output, cutoffs=[])
    assert rows_of(summary_df.select("lines", "orders")) == [(3, 1)]


def test_fact_table_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, make_source, output
):
    source = make_source(
        sales_orders=[make_order(1, "2024-02-29")],
        order_details=[make_order_line(1), make_order_line(2)],
    )
    for _ in range(2):
        fact_df = jobs.build_sales_fact(spark, source, output)
    assert_same_rows(
        fact_df.select("order_id", "month"), [(1, date(2024, 2, 1)), (2, None)]
    )
    assert {Path(file).parent.name for file in fact_df.inputFiles()} == {
        "month=2024-02-01",
        "month=__HIVE_DEFAULT_PARTITION__",
    }
