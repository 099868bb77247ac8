"""Validate and deduplicate pending edits to the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwright.functions.keys import try_parse_uuid
from boardwright.operators.joins import lookup_join
from boardwright.operators.registry import CONTENT_FIELDS, METADATA_FIELDS

FIELDS_BY_KIND = {"content": CONTENT_FIELDS, "metadata": METADATA_FIELDS}


def filter_valid_edits(edits: DataFrame, kind: str) -> DataFrame:
    """Return edits of the given kind with a well-formed ``report_id``, lowercased into ``id``."""
    parsed = edits.withColumn("id", try_parse_uuid(F.col("report_id")))
    return parsed.where((F.col("kind") == kind) & F.col("id").isNotNull())


def get_latest_edits(edits: DataFrame, kind: str) -> DataFrame:
    """Return the fields set by the latest edit of the given kind for each report ``id``.

    ``edit`` holds that edit's sort key, a struct of ``edited_at`` and ``edit_id``.
    """
    sort_key = F.struct("edited_at", "edit_id")
    return (
        filter_valid_edits(edits, kind)
        .groupBy("id")
        .agg(
            F.max_by(
                F.struct(*FIELDS_BY_KIND[kind], sort_key.alias("edit")), sort_key
            ).alias("last")
        )
        .select("id", "last.*")
    )


def classify_edits(edits: DataFrame, registry: DataFrame) -> DataFrame:
    """Deduplicate edits and add the parsed report ``uuid`` and its validation ``status``."""
    deduplicated = edits.select("edit_id", "kind", "report_id").distinct()
    parsed = deduplicated.withColumn("uuid", try_parse_uuid(F.col("report_id")))
    known_ids = registry.select(F.col("id").alias("uuid"), F.lit(True).alias("known"))
    status = (
        F.when(F.col("report_id").isNull(), "missing")
        .when(F.col("uuid").isNull(), "malformed")
        .when(F.col("known"), "known")
        .otherwise("unknown")
    )
    return (
        lookup_join(parsed, known_ids, ["uuid"])
        .withColumn("status", status)
        .drop("known")
    )


def get_rejected_edits(edits: DataFrame, registry: DataFrame) -> DataFrame:
    """Return edits that match no published report, with the reason in ``status``."""
    return classify_edits(edits, registry).where("status <> 'known'")
