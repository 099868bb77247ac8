"""Validate the report folders on all branches before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions import reports
from boardwright.operators.manifests import extract_manifests, build_report_folders
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source, read_table


def validate_manifests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return whether each folder can be published, with the validation error if it can't.

    Rejected folders are written to ``refused_folders`` with their error and raw manifest.
    """
    folders = build_report_folders(
        read_table(spark, source, "report_files")
    ).selectExpr(
        "branch",
        "name",
        "error IS NULL AS valid",
        "error",
        "if(error IS NULL, NULL, raw_manifest) AS raw_manifest",
    )
    with TableStore(spark, output).transaction() as txn:
        results = txn.replace("verdicts", folders)
        txn.replace("refused_folders", results.where("NOT valid").drop("valid"))
    return results.drop("raw_manifest")


def normalize_resources(spark: SparkSession, source: Source) -> DataFrame:
    """Return each manifest's shares in order, skipping manifests with any invalid entry.

    The result has one row per ``branch``, folder ``name`` and ``position``, with ``url`` and
    ``alias`` exactly as publishing would write them to the registry.
    """
    manifests = extract_manifests(read_table(spark, source, "report_files"))
    entries = F.posexplode("required_resources").alias("index", "entry")
    return manifests.select("branch", "name", entries).selectExpr(
        "branch", "name", "index + 1 AS position", "entry.url", "entry.alias"
    )


def strip_declaration(spark: SparkSession, source: Source) -> DataFrame:
    """Strip the local database declaration from each source file and flag any that remain.

    A published report must not redeclare its databases. ``removed`` counts the stripped lines, and
    ``marker_left`` flags files that would still fail, such as one that ends in a declaration with
    no trailing newline.
    """
    files = read_table(spark, source, "report_files")
    stripped = reports.strip_declaration("content")
    return files.where(F.col("path").endswith(reports.SOURCE_SUFFIX)).select(
        "branch",
        "path",
        stripped.alias("content"),
        reports.count_declarations("content").alias("removed"),
        stripped.contains(reports.DECLARATION_MARKER).alias("marker_left"),
    )


def declaration_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shares declared in a report's source file or its manifest, but not both.

    Local preview uses the source file while the published report uses the manifest, so a mismatch
    makes them behave differently.
    """
    files = read_table(spark, source, "report_files")
    folders = build_report_folders(
        files, source=reports.extract_declared_shares("content")
    )
    differences = F.create_map(
        F.lit("manifest"),
        F.array_except("required_resources", "source"),
        F.lit("source"),
        F.array_except("source", "required_resources"),
    )
    return (
        folders.where("error IS NULL")
        .select("branch", "name", F.explode(differences).alias("only_in", "shares"))
        .select("branch", "name", F.inline("shares"), "only_in")
    )
