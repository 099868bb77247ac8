"""Count data quality violations that silently distort the dashboard's metrics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.money import zero_fill
from boardwright.sources.schemas import check_schema
from boardwright.sources.shares import SalesTables
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source, read_raw_table

# Row-level rules by table. Each predicate matches the rows that violate the rule.
ROW_RULES = {
    "sales_orders": {
        "null_id": "order_id IS NULL",
        "null_date": "order_date IS NULL",
        "null_country": "ship_country IS NULL",
    },
    "order_details": {
        "null_factor": "unit_price IS NULL OR quantity IS NULL OR discount IS NULL",
        "negative_factor": "unit_price < 0 OR quantity < 0",
        "discount_range": "discount < 0 OR discount > 1",
    },
    "products": {"null_id": "product_id IS NULL"},
    "categories": {"null_id": "category_id IS NULL"},
}

# Each entry is (key, parent table, child table, rule for orphaned child rows,
# optional rule for unreferenced parent rows).
FOREIGN_KEYS = (
    ("order_id", "sales_orders", "order_details", "no_order", "no_lines"),
    ("product_id", "products", "order_details", "no_product", None),
    ("category_id", "categories", "products", "no_category", None),
)


def sales_quality_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the schemas of the four sales tables and save violation counts per rule.

    The ``audit`` table has one row per table and rule, including rules with no violations, with
    ``failed`` and ``checked`` row counts. The rules cover null and duplicate ids, referential
    integrity, and missing or out-of-range amounts.
    """
    for name in ROW_RULES:
        check_schema(name, read_raw_table(spark, source, name).schema)
    sales = SalesTables(spark, source)
    tables = dict(
        zip(ROW_RULES, (sales.orders, sales.lines, sales.products, sales.categories))
    )

    results = [
        _count_violations(
            tables[name],
            [(name, rule, "1", predicate) for rule, predicate in rules.items()],
        )
        for name, rules in ROW_RULES.items()
    ]
    results += [
        _check_foreign_key(tables, *foreign_key) for foreign_key in FOREIGN_KEYS
    ]
    return TableStore(spark, output).save(
        "audit", reduce(DataFrame.unionByName, results)
    )


def _check_foreign_key(
    tables: Mapping[str, DataFrame],
    key: str,
    parent: str,
    child: str,
    orphan_rule: str,
    unreferenced_rule: str | None,
) -> DataFrame:
    """Check key uniqueness and referential integrity, using one per-key count to avoid a join."""
    parents = tables[parent].selectExpr(f"{key} AS id", "1 AS parents", "0 AS children")
    children = tables[child].selectExpr(f"{key} AS id", "0 AS parents", "1 AS children")
    key_counts = (
        parents.unionByName(children)
        .groupBy("id")
        .agg(F.sum("parents").alias("parents"), F.sum("children").alias("children"))
    )
    rules = [
        (parent, "repeated_id", "parents", "id IS NOT NULL AND parents > 1"),
        (child, orphan_rule, "children", "id IS NULL OR parents = 0"),
    ]
    if unreferenced_rule:
        rules.append(
            (parent, unreferenced_rule, "parents", "id IS NULL OR children = 0")
        )
    return _count_violations(key_counts, rules)


def _count_violations(
    df: DataFrame, rules: list[tuple[str, str, str, str]]
) -> DataFrame:
    """Count failed and checked rows per (table, name, row weight, violation predicate) rule."""
    results = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            zero_fill(F.sum(F.when(F.expr(predicate), F.expr(weight)))).alias("failed"),
            zero_fill(F.sum(F.expr(weight))).alias("checked"),
        )
        for table, rule, weight, predicate in rules
    ]
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))
