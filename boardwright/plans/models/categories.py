"""Classify products into categories by the words in their names (naive Bayes).

The model is a table of counts, so training is an aggregation and scoring is a join. Subtracting a
product's own counts yields exactly the model trained without it, which allows leave-one-out
cross-validation of every labelled product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwright.operators.joins import lookup_join
from boardwright.sources.shares import SalesTables
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source
from boardwright.sources.workspace import materialize

# Pseudo-count that smooths each word's category distribution towards the overall prior.
SMOOTHING = 2.0

# Sentinel token added to every name, so that the most frequent categories are always candidates.
_ANY_NAME = ""


def predict_product_category(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict every product's category from its name, and save the ``category_model``.

    Products without a ``known_category_id`` are missing from the category bar chart, and the
    prediction suggests a category for them. Labelled products get leave-one-out predictions, which
    evaluate the model. ``confidence`` is the probability of the predicted category.
    """
    sales = SalesTables(spark, source)
    products = materialize(labelled_products(sales.products, sales.categories))
    model = TableStore(spark, output).save(
        "category_model", train_category_model(products)
    )
    return predict_categories(model, products)


def labelled_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one name per product, with a ``known_category_id`` if its category exists."""
    labels = categories.selectExpr(
        "category_id", "category_id AS known_category_id"
    ).distinct()
    return (
        lookup_join(products.dropna(subset="product_id"), labels, ["category_id"])
        .groupBy("product_id")
        .agg(
            *(F.min(name).alias(name) for name in ("product_name", "known_category_id"))
        )
    )


def train_category_model(products: DataFrame) -> DataFrame:
    """Train the model by counting labelled products.

    ``with_word`` is the count per word and category, ``in_category`` the count per category and
    ``in_all`` the total.
    """
    word_counts = (
        _words(products.dropna(subset="known_category_id"))
        .groupBy("word", F.col("known_category_id").alias("category_id"))
        .agg(F.count("*").alias("with_word"))
    )
    category_counts = word_counts.where(F.col("word") == _ANY_NAME)
    # Two are enough: leaving one product out can lower the top category by only one rank.
    top_categories = category_counts.orderBy(F.desc("with_word"), "category_id").limit(
        2
    )
    feature_counts = word_counts.where(F.col("word") != _ANY_NAME).unionByName(
        top_categories
    )
    return lookup_join(
        feature_counts,
        category_counts.selectExpr("category_id", "with_word AS in_category"),
        ["category_id"],
    ).withColumn("in_all", products.agg(F.count("known_category_id")).scalar())


def predict_categories(model: DataFrame, products: DataFrame) -> DataFrame:
    """Predict the category of each ``product_id`` from its ``product_name``, with a probability.

    Products with a ``known_category_id`` are assumed to be in the training set, so their own counts
    are subtracted before scoring (leave-one-out).
    """
    if "known_category_id" not in products.columns:
        products = products.withColumn("known_category_id", F.lit(None).cast("bigint"))
    own_count = F.col("category_id").eqNullSafe(F.col("known_category_id")).cast("int")
    training_count = F.col("in_all") - F.col("known_category_id").isNotNull().cast(
        "int"
    )
    lift = F.log1p((F.col("with_word") - own_count) / (F.col("prior") * SMOOTHING))
    scores = (
        lookup_join(_words(products), model, ["word"], "inner")
        .where(F.col("in_category") > own_count)
        .withColumn("prior", (F.col("in_category") - own_count) / training_count)
        .groupBy("product_id", "category_id", "prior")
        .agg(F.sum(F.when(F.col("word") != _ANY_NAME, lift).otherwise(0)).alias("lift"))
        .withColumn("score", F.round(F.ln("prior") + F.col("lift"), 9))
        .withColumn("best", F.max("score").over(Window.partitionBy("product_id")))
    )
    # Categories that match none of the name's words still contribute their prior.
    normalizer = F.expr(
        "sum(exp(score - best)) + greatest(1 - sum(prior), 0) * exp(-max(best))"
    )
    predictions = scores.groupBy("product_id").agg(
        F.expr("min(category_id) FILTER (WHERE score = best) AS predicted_category_id"),
        (1 / normalizer).alias("confidence"),
    )
    return products.select("product_id", "known_category_id").join(
        predictions, "product_id", "left"
    )


def _words(products: DataFrame) -> DataFrame:
    name = F.lower(F.upper(F.coalesce("product_name", F.lit(""))))
    words = F.array_distinct(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]+"), 0))
    return products.select(
        "product_id",
        "known_category_id",
        F.explode(F.array_append(words, _ANY_NAME)).alias("word"),
    )
