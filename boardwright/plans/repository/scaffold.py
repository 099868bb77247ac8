"""Generate draft manifests for report folders that lack one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import (
    extract_declared_shares,
    extract_folder_name,
    manifest_path,
    format_manifest_json,
)
from boardwright.operators.manifests import FOLDER_KEY, is_manifest, is_source
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source, read_table


def scaffold_manifests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Draft a manifest for each folder with a source file but no manifest, so it can be published.

    Each draft has an empty id and description, the folder name as its title, and the shares
    declared in the source file. It is ``publishable`` if it has at least one share. Drafts are
    written to ``drafted_files`` with the ``path``, ``branch`` and ``content`` of each file to add.
    """
    files = read_table(spark, source, "report_files").withColumn(
        "name", extract_folder_name("path")
    )
    shares = F.array_distinct(F.coalesce(extract_declared_shares("content"), F.array()))
    drafts = (
        files.where(is_source())
        .select(*FOLDER_KEY, shares.alias("shares"))
        .join(files.where(is_manifest()), list(FOLDER_KEY), "left_anti")
        .select(
            manifest_path("name").alias("path"),
            "branch",
            format_manifest_json(
                F.lit(""), F.col("name"), F.lit(""), F.col("shares")
            ).alias("content"),
            (F.size("shares") > 0).alias("publishable"),
        )
    )
    return TableStore(spark, output).save("drafted_files", drafts)
