"""Filtering jobs for ``documents``: language identification, quality scoring and quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.llm.language_id import identify_languages, train_language_model
from boardwright.llm.quality_classifier import score_quality, train_quality_model
from boardwright.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    build_quality_metrics,
    passes_policy,
)
from boardwright.sources.tables import Source, read_raw_table


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id``, as a string, maps to ``fold``. Null ids never do."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out from training."""
    docs = read_raw_table(spark, source, "documents")
    is_held_out = in_fold(2, 4)
    model = train_language_model(docs.where(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(
    spark: SparkSession, source: Source, threshold: float = 0.3
) -> DataFrame:
    """Score the quality of every document, with a fifth of the labels held out from training."""
    docs = read_raw_table(spark, source, "documents")
    labels = read_raw_table(spark, source, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    is_held_out = in_fold(0, 5)
    model = train_quality_model(docs, labels.where(~is_held_out))
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def rule_verdicts(
    spark: SparkSession, source: Source, metrics_path: str | None = None
) -> DataFrame:
    """Compute quality metrics per document and evaluate the base and current policies on them."""
    return apply_policy(
        build_quality_metrics(read_raw_table(spark, source, "documents"), metrics_path)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes_policy(BASE_POLICY)).alias("base_failed"),
        "kept",
        "failures",
    )
