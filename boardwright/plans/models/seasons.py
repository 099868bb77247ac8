"""Cluster products into segments by sales seasonality (k-means)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.money import zero_fill
from boardwright.operators.sales import join_order_lines, count_order_copies
from boardwright.sources.shares import SalesTables
from boardwright.sources.tables import Source
from boardwright.sources.workspace import materialize

MIN_LINES = 24
_MONTHS = range(1, 13)
_ROUNDING_TOLERANCE = 1e-12


def product_season_segments(
    spark: SparkSession, source: Source, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each regularly sold product's peak month, segment and distance to the centroid.

    Products with at least 24 order lines are clustered by the distribution of those lines across
    calendar months. A large ``distance`` indicates an outlier that fits no segment well.
    """
    sales = SalesTables(spark, source)
    profiles = materialize(season_profiles(sales.orders, sales.lines))
    return segment_profiles(profiles, segments, seed).select(
        "product_id", "lines", "peak_month", "segment", "distance"
    )


def season_profiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each product's ``profile``: its fraction of lines per month, January to December."""
    order_months = count_order_copies(
        orders.dropna(subset="order_date"), [F.month("order_date").alias("month")]
    )
    monthly_counts = [
        zero_fill(F.sum(F.when(F.col("month") == m, F.col("copies")))) for m in _MONTHS
    ]
    return (
        join_order_lines(order_months, lines.dropna(subset="product_id"))
        .groupBy("product_id")
        .agg(F.sum("copies").alias("lines"), F.array(*monthly_counts).alias("counts"))
        .where(F.col("lines") >= MIN_LINES)
        .select(
            "product_id",
            "lines",
            F.array_position("counts", F.array_max("counts"))
            .cast("int")
            .alias("peak_month"),
            F.transform("counts", lambda count: count / F.col("lines")).alias(
                "profile"
            ),
        )
    )


def segment_profiles(profiles: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Assign each ``profile`` a ``segment`` (1 to ``segments``) and its centroid ``distance``."""
    if profiles.select("profile").distinct().limit(2).count() < 2:
        return profiles.withColumns({"segment": F.lit(1), "distance": F.lit(0.0)})
    features = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=segments, seed=seed, maxIter=50, predictionCol="segment").fit(
        features
    )
    clustered = (
        model.transform(features)
        .withColumn("segment", F.col("segment") + 1)
        .drop("features")
    )
    nonempty_segments = {
        segment
        for segment, size in enumerate(model.summary.clusterSizes, start=1)
        if size
    }
    for empty_segment in sorted(set(range(1, segments + 1)) - nonempty_segments):
        clustered = split_off_outlier(clustered, empty_segment)
    return _with_distance(clustered)


def split_off_outlier(clustered: DataFrame, segment: int) -> DataFrame:
    """Reassign the profile farthest from its centroid to a segment that k-means left empty."""
    candidates = _with_distance(clustered).where(
        F.col("distance") > _ROUNDING_TOLERANCE
    )
    outlier = candidates.agg(
        F.max_by("profile", F.struct("distance", "profile"))
    ).scalar()
    new_segment = F.when(F.col("profile") == outlier, segment).otherwise(
        F.col("segment")
    )
    return materialize(clustered.withColumn("segment", new_segment))


def _with_distance(clustered: DataFrame) -> DataFrame:
    mean = F.array(*(F.avg(F.element_at("profile", month)) for month in _MONTHS))
    centroids = F.broadcast(clustered.groupBy("segment").agg(mean.alias("mean")))
    squared_diffs = F.zip_with("profile", "mean", lambda x, y: F.pow(x - y, 2))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        clustered.join(centroids, "segment")
        .withColumn("distance", distance)
        .drop("mean")
    )
