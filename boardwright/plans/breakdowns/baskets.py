"""Market basket analysis: find products that are frequently ordered together.

A regular basket fits in one row. Each product is shuffled with an array of the products that sort
after it, so pairs are counted within a task and infrequent ones are pruned without being shuffled.
A large basket keeps one row per product. Only its potentially frequent pairs are generated, and
the work is spread across many tasks. Both paths give exact counts.

Pairs far outnumber baskets, and a task holds every pair it counts in memory. Partitions are
therefore sized by the pair count, which is computed up front, rather than by input bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.operators.joins import block_join, lookup_join
from boardwright.operators.ordered import top_n_per_group
from boardwright.sources.shares import SalesTables
from boardwright.sources.tables import Source
from boardwright.sources.task_sizes import (
    transfer_to_session,
    with_sized_shuffle_partitions,
    estimate_partition_count,
)
from boardwright.sources.workspace import materialize

# Orders with more lines than this are treated as large baskets.
ORDINARY_BASKET_LINES = 1_000

# Hot products are salted into parts, sized so that this many parts fill one task.
PARTS_PER_TASK = 4

# Roughly this many pairs, stored as array elements, use as much memory as one row.
_LISTED_PAIRS_PER_ROW = 4


def product_pairs(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their lift.

    A ``lift`` above 1 means the products are ordered together more often than expected by chance.
    """
    if min_baskets < 1:
        raise ValueError(f"min_baskets must be at least 1, not {min_baskets}")
    lines = SalesTables(spark, source).lines.select("order_id", "product_id").dropna()
    regular_baskets, large_items = _split_baskets(lines)

    items = regular_baskets.select(
        F.explode("products").alias("product_id")
    ).unionByName(large_items.select("product_id"))
    is_frequent = F.col("baskets") >= min_baskets
    frequent_products = materialize(
        items.groupBy("product_id")
        .agg(F.count("*").alias("baskets"))
        .where(is_frequent)
    )

    large_basket_count = large_items.select("order_id").distinct().count()
    size = F.array_size("products").cast("bigint")
    totals = regular_baskets.agg(
        F.count("*"), F.sum(size), F.sum(F.floor(size * (size - 1) / 2))
    ).first()
    regular_basket_count, item_count, pair_count = (total or 0 for total in totals)

    # Lower the pruning threshold, since large baskets may still bring a pair up to min_baskets.
    min_support = min_baskets - large_basket_count
    candidates = _count_regular_basket_pairs(
        regular_baskets, item_count, pair_count, frequent_products, min_support
    )
    pair_support = _count_pair_baskets(
        candidates, pair_count, large_items, frequent_products, min_baskets
    )
    # Once materialized, the pairs no longer depend on the session settings used to count them.
    pairs = transfer_to_session(materialize(pair_support.where(is_frequent)), spark)
    for side in "ab":
        product_counts = frequent_products.toDF(f"product_{side}", f"baskets_{side}")
        pairs = lookup_join(pairs, product_counts, [f"product_{side}"], "inner")

    basket_count = regular_basket_count + large_basket_count
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = (F.col("baskets") * float(basket_count) / lift_denominator).alias("lift")
    return pairs.select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift
    )


def _split_baskets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return regular baskets as sorted ``products`` arrays and large ones as a row per product."""
    order_sizes = lines.groupBy("order_id").agg(F.count("*").alias("size"))
    # Keep one row per large order, and aggregate all other orders into one row with a null id.
    large_id = F.when(F.col("size") > ORDINARY_BASKET_LINES, F.col("order_id")).alias(
        "order_id"
    )
    totals = materialize(order_sizes.groupBy(large_id).agg(F.sum("size").alias("size")))
    large_orders = totals.where("order_id IS NOT NULL")
    regular_line_count = (
        totals.where("order_id IS NULL").agg(F.sum("size")).first()[0] or 0
    )
    regular_baskets = (
        lookup_join(lines, large_orders, ["order_id"], "left_anti")
        .repartition(
            estimate_partition_count(lines.sparkSession, regular_line_count), "order_id"
        )
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    )
    large_items = lookup_join(lines, large_orders, ["order_id"], "inner").distinct()
    return materialize(regular_baskets), materialize(large_items)


def _count_pair_baskets(
    candidates: DataFrame,
    pair_count: int,
    large_items: DataFrame,
    frequent_products: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Count ``baskets`` per pair. Counts are exact for every pair that reaches ``min_baskets``.

    ``candidates`` holds the counts from regular baskets and has at most ``pair_count`` rows.

    Among its large baskets, each product skips the ``min_baskets - 1`` largest and anchors pairs
    only in the rest. A frequent pair must share at least one unskipped basket (prefix filtering:
    Chaudhuri et al., 2006). Baskets skipped by both are counted by intersecting two short arrays.
    """
    if large_items.isEmpty():
        return with_sized_shuffle_partitions(_sum_pair_counts(candidates), pair_count)
    items = lookup_join(large_items, frequent_products, ["product_id"], "left_semi")
    largest = top_n_per_group(
        items, ["product_id"], [F.desc("size"), "order_id"], min_baskets - 1
    )
    skipped_baskets = materialize(
        largest.groupBy("product_id").agg(F.collect_list("order_id").alias("aside"))
    )
    flagged_items = materialize(_flag_pair_anchors(items, skipped_baskets))
    pairs = _sum_pair_counts(
        candidates.unionByName(_generate_large_basket_pairs(flagged_items))
    )
    for side in "ab":
        join_key = f"product_{side}"
        pairs = lookup_join(
            pairs, skipped_baskets.toDF(join_key, f"aside_{side}"), [join_key]
        )
    skipped_count = F.coalesce(
        F.array_size(F.array_intersect("aside_a", "aside_b")), F.lit(0)
    )
    pairs = pairs.select(
        "product_a", "product_b", (F.col("baskets") + skipped_count).alias("baskets")
    )
    max_large_pairs = _max_large_basket_pairs(flagged_items)
    return with_sized_shuffle_partitions(
        pairs, pair_count + max_large_pairs, merge=max_large_pairs == 0
    )


def _count_regular_basket_pairs(
    baskets: DataFrame,
    item_count: int,
    pair_count: int,
    frequent_products: DataFrame,
    min_support: int,
) -> DataFrame:
    """Count ``baskets`` per pair, with one partial count per salt if ``product_a`` is a hot key.

    Unsalted pairs are pruned if they occur in fewer than ``min_support`` baskets.
    """
    spark = baskets.sparkSession
    num_partitions = estimate_partition_count(spark, pair_count)
    baskets_per_part = item_count // (num_partitions * PARTS_PER_TASK) + 1
    parts = F.ceil(F.col("baskets") / baskets_per_part).alias("parts")
    hot_products = materialize(
        frequent_products.select(F.col("product_id").alias("product_a"), parts).where(
            "parts > 1"
        )
    )
    anchors = (
        baskets.where("size(products) > 1")
        .repartition(
            estimate_partition_count(spark, pair_count // _LISTED_PAIRS_PER_ROW),
            "order_id",
        )
        .selectExpr(
            "order_id", "products", "posexplode(products) AS (place, product_a)"
        )
        .where("place + 1 < size(products)")
        .selectExpr(
            "order_id",
            "product_a",
            "slice(products, place + 2, size(products)) AS later",
        )
    )
    return (
        lookup_join(anchors, hot_products, ["product_a"])
        .selectExpr("product_a", "pmod(xxhash64(order_id), parts) AS part", "later")
        .repartition(num_partitions, "product_a", "part")
        .selectExpr("product_a", "part", "explode(later) AS product_b")
        .groupBy("product_a", "part", "product_b")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("part").isNotNull() | (F.col("baskets") >= min_support))
        .drop("part")
    )


def _flag_pair_anchors(items: DataFrame, skipped_baskets: DataFrame) -> DataFrame:
    """Add a ``starts_pairs`` flag, which is true unless the product skips that large basket."""
    is_anchor = F.expr("aside IS NULL OR NOT array_contains(aside, order_id)")
    flagged_items = lookup_join(items, skipped_baskets, ["product_id"]).withColumn(
        "starts_pairs", is_anchor
    )
    return flagged_items.drop("aside")


def _max_large_basket_pairs(items: DataFrame) -> int:
    """Return an upper bound on the row count of :func:`_generate_large_basket_pairs`."""
    per_basket = items.groupBy("order_id").agg(
        F.expr("count_if(starts_pairs) * count(*) AS pairs")
    )
    return per_basket.agg(F.sum("pairs")).first()[0] or 0


def _generate_large_basket_pairs(items: DataFrame) -> DataFrame:
    """Generate each pair once per large basket in which at least one product is an anchor."""
    anchors = items.where("starts_pairs").selectExpr(
        "order_id", "size", "product_id AS starter"
    )
    return (
        block_join(anchors, items, "order_id", "product_id", "size")
        .where("starter < product_id OR NOT starts_pairs")
        .select(
            F.least("starter", "product_id").alias("product_a"),
            F.greatest("starter", "product_id").alias("product_b"),
            F.lit(1).alias("baskets"),
        )
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product_a", "product_b").agg(
        F.sum("baskets").alias("baskets")
    )
