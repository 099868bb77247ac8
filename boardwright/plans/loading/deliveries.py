"""Load nightly deliveries of order lines, which have string keys and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwright.functions.keys import parse_key, try_parse_key
from boardwright.functions.money import as_double, line_revenue
from boardwright.operators.incremental import append_new_rows
from boardwright.operators.sales import join_order_lines
from boardwright.sources.schemas import LINE_KEYS, SCHEMAS
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source, read_table


def convert_deliveries(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate staged rows, count their ``copies`` and parse their keys as integers.

    The original strings are kept in ``raw_order_id`` and ``raw_product_id``, and ``error`` names
    the invalid keys. With ``strict``, the job fails on the first invalid key instead.
    """
    parse = parse_key if strict else try_parse_key
    invalid_order_id, invalid_product_id = map(_is_invalid_key, LINE_KEYS)
    error = (
        F.when(invalid_order_id & invalid_product_id, "both")
        .when(invalid_order_id, "order_id")
        .when(invalid_product_id, "product_id")
    )
    return (
        staged.groupBy(staged.columns)
        .agg(F.count("*").alias("copies"))
        .withColumnsRenamed({key: f"raw_{key}" for key in LINE_KEYS})
        .withColumns({key: parse(F.col(f"raw_{key}")) for key in LINE_KEYS})
        .withColumn("error", error)
    )


def cast_line_keys(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Cast the keys of each staged line to integers and flag the invalid ones.

    Surrounding spaces, a sign, leading zeros and a fractional part are accepted. Any other key
    becomes null and is named in ``error``, so no line is dropped. With ``strict``, the job fails
    instead.
    """
    staged = read_table(spark, source, "staged_details").select("row_id", *LINE_KEYS)
    return convert_deliveries(staged, strict).select("row_id", *LINE_KEYS, "error")


def join_staged_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join staged lines to their orders so that a delivery can be inspected before it is loaded.

    Duplicate rows count once. Lines with an invalid order key are written to ``rejected_lines``,
    since the join would otherwise drop them silently.
    """
    staged = read_table(spark, source, "staged_details")
    invalid_order_id = (
        F.col("order_id").isNotNull() & try_parse_key("order_id").isNull()
    )
    TableStore(spark, output).save(
        "rejected_lines", convert_deliveries(staged.where(invalid_order_id))
    )
    orders = read_table(spark, source, "sales_orders")
    return join_order_lines(orders, convert_deliveries(staged)).select(
        "row_id",
        "order_id",
        "order_date",
        "ship_country",
        line_revenue().cast("double").alias("line_revenue"),
    )


def load_staged_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append deduplicated staged rows to the order lines, and return load metrics per delivery.

    Writes ``order_details``, ``rejected_lines`` and a ``load_log`` of all processed row ids to
    ``output``. All three are committed atomically, so a rerun appends only new rows.
    """
    store = TableStore(spark, output)
    staged = read_table(spark, source, "staged_details")
    parsed = convert_deliveries(staged).withColumn("delivery", F.to_date("loaded_at"))
    with store.transaction() as txn:
        if "order_details" not in txn:
            initial_lines = txn.append(
                "order_details", read_table(spark, source, "order_details")
            )
            txn.progress["initial_rows"] = initial_lines.count()
        new_lines = append_new_rows(txn, "load_log", parsed, staged, "row_id")
        valid_lines = new_lines.where("error IS NULL").select(
            SCHEMAS["order_details"].names
        )
        txn.append("order_details", valid_lines)
        txn.append("rejected_lines", new_lines.where("error IS NOT NULL"))
    return _summarize_deliveries(
        staged, store.read("load_log"), store.progress["initial_rows"]
    )


def _summarize_deliveries(
    staged: DataFrame, load_log: DataFrame, initial_rows: int
) -> DataFrame:
    received_counts = staged.groupBy(F.to_date("loaded_at").alias("delivery")).agg(
        F.count("*").alias("received")
    )
    cumulative_appended = F.sum("appended").over(Window.orderBy("delivery"))
    return (
        load_log.groupBy("delivery")
        .agg(
            F.count("error").alias("rejected"),
            F.count_if(F.col("error").isNull()).alias("appended"),
            F.sum(F.when(F.col("error").isNull(), line_revenue())).alias("revenue"),
        )
        .withColumn("table_rows", cumulative_appended + initial_rows)
        .join(received_counts, "delivery")
        .select(
            "delivery",
            "received",
            F.expr("received - rejected - appended AS repeats"),
            "rejected",
            "appended",
            as_double("revenue"),
            "table_rows",
        )
    )


def _is_invalid_key(key: str) -> Column:
    return F.col(f"raw_{key}").isNotNull() & F.col(key).isNull()
