"""Lookups and checks on titles, the join key between folders and published reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import PREVIEW_SUFFIX, fingerprint
from boardwright.operators.joins import lookup_join
from boardwright.operators.manifests import (
    FOLDER_KEY,
    build_incoming_contents,
    build_incoming_reports,
    extract_manifests,
)
from boardwright.operators.registry import count_incoming_title_matches
from boardwright.sources.tables import Source, read_branch, scan_registry
from boardwright.sources.workspace import materialize

# Fields compared between a published report and its folder, mapped to their drift flag columns.
_DRIFT_FLAGS = {
    "content": "content_differs",
    "description": "description_differs",
    "required_resources": "resources_differ",
}


def lookup_by_title(spark: SparkSession, source: Source) -> DataFrame:
    """Return the published reports matching each title on the main branch, or a null id if none.

    Titles must match exactly. Publishing creates a report when ``matches`` is 0 and updates it
    when ``matches`` is 1. It rejects a title when ``matches`` or ``folders`` is greater than 1.
    """
    registry = scan_registry(spark, source).select("title", "id")
    counts = materialize(
        count_incoming_title_matches(
            registry, extract_manifests(read_branch(spark, source))
        )
    )
    unambiguous = counts.where("matches <= 1").withColumn("id", F.col("matched_id"))
    ambiguous = lookup_join(registry, counts.where("matches > 1"), ["title"], "inner")
    return unambiguous.unionByName(ambiguous).selectExpr(
        "title", "id", "matches", "claims AS folders"
    )


def duplicate_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reports whose duplicate titles block publishing.

    ``copies`` counts the reports with the title and ``variants`` counts the distinct ones.
    Identical reports share a ``same_as`` id, so a report whose ``same_as`` differs from its own id
    can be deleted without data loss.
    """
    registry = scan_registry(spark, source)
    duplicates = (
        registry.groupBy("title").agg(F.count("*").alias("copies")).where("copies > 1")
    )
    variant_hash = fingerprint(
        "description", "content", "api_version", "required_resources"
    )
    report_hashes = registry.select("id", "title", variant_hash.alias("variant"))
    reports = materialize(lookup_join(report_hashes, duplicates, ["title"], "inner"))
    variants = reports.groupBy("title", "variant").agg(F.min("id").alias("same_as"))
    variant_counts = variants.groupBy("title").agg(F.count("*").alias("variants"))
    return lookup_join(
        lookup_join(reports, variant_counts, ["title"]), variants, ["title", "variant"]
    ).drop("variant")


def registry_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the main branch with the registry by title, without publishing anything.

    Each title's ``status`` is ``conflict`` (not unique), ``unpublished`` (no report), ``unmanaged``
    (no folder), ``changed`` or ``in_sync``. Three flags indicate which fields differ. Previews are
    excluded.
    """
    files = read_branch(spark, source)
    field_hashes = F.struct(*_DRIFT_FLAGS)
    folders = (
        _hash_compared_fields(build_incoming_reports(files))
        .join(_hash_compared_fields(build_incoming_contents(files)), list(FOLDER_KEY))
        .select("title", field_hashes.alias("folder"))
    )
    reports = _hash_compared_fields(scan_registry(spark, source)).select(
        "title", field_hashes.alias("report")
    )

    def has_drift(field: str) -> Column:
        is_different = F.col("folder")[field] != F.col("report")[field]
        return F.when((F.col("folders") == 1) & (F.col("reports") == 1), is_different)

    status = (
        F.when(F.greatest("folders", "reports") > 1, "conflict")
        .when(F.col("reports") == 0, "unpublished")
        .when(F.col("folders") == 0, "unmanaged")
        .when(F.col("folder") != F.col("report"), "changed")
        .otherwise("in_sync")
    )
    return (
        folders.unionByName(reports, allowMissingColumns=True)
        .where(~F.col("title").endswith(PREVIEW_SUFFIX))
        .groupBy("title")
        .agg(
            F.count("folder").alias("folders"),
            F.count("report").alias("reports"),
            F.max("folder").alias("folder"),
            F.max("report").alias("report"),
        )
        .select(
            "title",
            "folders",
            "reports",
            *(has_drift(field).alias(flag) for field, flag in _DRIFT_FLAGS.items()),
            status.alias("status"),
        )
    )


def _hash_compared_fields(df: DataFrame) -> DataFrame:
    """Replace the compared fields with their hashes to avoid shuffling long strings."""
    fields_to_hash = [field for field in _DRIFT_FLAGS if field in df.columns]
    return df.withColumns({field: fingerprint(field) for field in fields_to_hash})
