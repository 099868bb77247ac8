"""Joins and totals over orders, their lines, products and categories.

No key is assumed to be unique: repeated rows all count and multiply their matches, and a null key
matches nothing. Instead of forming those matches one by one, each table is first reduced to one
row per key with a count, and the counts weight the sums. A hot key is thus a single row by the
time it is joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from boardwright.functions.calendar import in_trailing_months, truncate_to_month
from boardwright.functions.money import line_revenue
from boardwright.operators.joins import in_key_range, lookup_join
from boardwright.sources.tables import cast_columns
from boardwright.sources.workspace import materialize

Keys = Sequence[Column | str]


def order_month() -> Column:
    """The ``month`` in which an order was placed."""
    return truncate_to_month("order_date").alias("month")


def is_first_of_order(attributes: Sequence[str], per: Sequence[str] = ()) -> Column:
    """True for one row per order and ``per``, among rows that differ in ``attributes``.

    Counting these marks gives exact distinct order counts without another shuffle of the ids.
    """
    return (
        F.row_number().over(Window.partitionBy("order_id", *per).orderBy(*attributes))
        == 1
    )


def filter_recent_sales(
    orders: DataFrame, lines: DataFrame, as_of: date | None = None, months: int = 12
) -> tuple[DataFrame, DataFrame]:
    """The orders of the trailing months, and the lines that may be theirs, from pruned scans."""
    recent = orders.where(in_trailing_months("order_date", as_of, months))
    return recent, lines.where(in_key_range(recent, "order_id"))


def revenue_by(lines: DataFrame, keys: Keys) -> DataFrame:
    """The number of ``lines`` and their exact ``revenue`` per key; null if no line has any."""
    return lines.groupBy(*keys).agg(
        F.count("*").alias("lines"), F.sum(line_revenue()).alias("revenue")
    )


def total_revenue(lines: DataFrame) -> DataFrame:
    """One row with the number of all ``lines`` and their exact ``revenue``."""
    return revenue_by(lines, [])


def roll_up(totals: DataFrame, keys: Keys) -> DataFrame:
    """Add up ``lines`` and ``revenue`` to coarser keys."""
    return totals.groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )


def count_order_copies(orders: DataFrame, attributes: Keys = ()) -> DataFrame:
    """The number of ``copies`` of each combination of ``order_id`` and ``attributes``."""
    return orders.groupBy("order_id", *attributes).agg(F.count("*").alias("copies"))


def count_product_listings(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per product and category name, the number of ``listings`` that file it there."""
    names = categories.groupBy("category_id", "category_name").agg(
        F.count("*").alias("copies")
    )
    return (
        products.join(names, "category_id")
        .groupBy("product_id", "category_name")
        .agg(F.sum("copies").alias("listings"))
    )


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair orders and lines by ``order_id``, which the lines may store as text."""
    return orders.join(cast_columns(lines, {"order_id": LongType()}), "order_id")


def left_join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Like :func:`join_order_lines`, but an order without lines stays."""
    return orders.join(
        cast_columns(lines, {"order_id": LongType()}), "order_id", "left"
    )


def join_categories(
    lines: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    measure_first: bool = False,
) -> DataFrame:
    """Each line once per ``category_name`` of its product, standing for ``listings`` matches.

    For single lines rather than totals, pass ``measure_first``. The listings are then written out
    beforehand, and if they turn out small, the lines are never shuffled.
    """
    keyed = cast_columns(lines, {"product_id": LongType()})
    listings = count_product_listings(products, categories)
    if measure_first:
        listings = materialize(listings)
    return lookup_join(keyed, listings, ["product_id"], "inner")


def apply_weight(totals: DataFrame, weight: str) -> DataFrame:
    """Count ``lines`` and ``revenue`` as often as the column ``weight`` says, and drop it."""
    scaled = {name: F.col(name) * F.col(weight) for name in ("lines", "revenue")}
    return totals.withColumns(scaled).drop(weight)


def order_revenue(
    orders: DataFrame, lines: DataFrame, attributes: Keys, keep_empty: bool = False
) -> DataFrame:
    """``lines`` and ``revenue`` of the pairs of each ``order_id`` and its ``attributes``.

    With ``keep_empty``, orders without lines stay and have null in both. Both sides have a row per
    order and are shuffled anyway, so neither is broadcast, however well its files compress.
    """
    join = left_join_order_lines if keep_empty else join_order_lines
    per_order = revenue_by(cast_columns(lines, {"order_id": LongType()}), ["order_id"])
    return apply_weight(
        join(count_order_copies(orders, attributes), per_order.hint("merge")), "copies"
    )


def category_totals(
    per_product: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll ``lines`` and ``revenue`` per product up to category names."""
    filed = apply_weight(join_categories(per_product, products, categories), "listings")
    return roll_up(filed, ["category_name"])


def order_category_revenue(
    lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """``lines`` and ``revenue`` per ``order_id`` and ``category_name``."""
    amounts = lines.withColumns({"lines": F.lit(1), "revenue": line_revenue()})
    filed = join_categories(amounts, products, categories, measure_first=True)
    return roll_up(apply_weight(filed, "listings"), ["order_id", "category_name"])


def category_month_revenue(
    orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """``revenue`` per ``category_name`` and order ``month``."""
    per_product = (
        join_order_lines(count_order_copies(orders, [order_month()]), lines)
        .groupBy("product_id", "month")
        .agg(F.sum(line_revenue() * F.col("copies")).alias("revenue"))
    )
    return (
        join_categories(per_product, products, categories)
        .groupBy("category_name", "month")
        .agg(F.sum(F.col("revenue") * F.col("listings")).alias("revenue"))
    )
