"""Export published reports to files for version control."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import (
    SOURCE_SUFFIX,
    extract_folder_name,
    manifest_path,
    format_manifest_json,
    format_resources,
    source_path,
)
from boardwright.operators.manifests import is_manifest, is_source
from boardwright.operators.selection import filter_by_names
from boardwright.plans.stored_registry import read_current_registry
from boardwright.sources.file_tree import read_files, repartition_paths, write_files
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source

_MANIFEST_SCHEMA = (
    "id string, title string, description string,"
    " requiredResources array<struct<url: string, alias: string>>"
)


def export_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    links: Sequence[str] = (),
) -> DataFrame:
    """Write published reports to ``reports/ID/`` in ``output``, then read back and return them.

    Folders are named by id because titles are not unique. Reports with null content are listed in
    ``skipped_reports``. To export a subset, pass report URLs or bare ids as ``links``.
    """
    store = TableStore(spark, output)
    ids = [PurePosixPath(urlsplit(link).path).name.lower() for link in links]
    registry = filter_by_names(read_current_registry(store, source), F.col("id"), ids)
    files = _build_report_files(registry.where("content IS NOT NULL"))
    write_files(files, store.root)
    store.save(
        "skipped_reports", registry.where("content IS NULL").select("id", "title")
    )
    columns = {"manifest_path": "manifest", "source_path": "content"}
    return _parse_report_folders(
        read_files(_paths_by_folder(files), store.root, columns)
    )


def _build_report_files(reports: DataFrame) -> DataFrame:
    manifest = format_manifest_json(
        *map(F.col, ("id", "title", "description", "required_resources"))
    )
    # Escape the id to prevent path traversal. UUIDs are unaffected.
    folder_name = F.replace(F.url_encode("id"), F.lit("."), F.lit("%2E"))
    path = F.explode(F.array(source_path(folder_name), manifest_path(folder_name)))
    content = F.when(F.col("path").endswith(SOURCE_SUFFIX), F.col("content")).otherwise(
        manifest
    )
    return reports.withColumn("path", path).select("path", content.alias("content"))


def _paths_by_folder(files: DataFrame) -> DataFrame:
    """Pair each folder's manifest and source paths before reading, to avoid shuffling contents."""
    path = F.col("path")
    paths = repartition_paths(
        files.select(extract_folder_name(path).alias("folder"), path), "folder"
    )
    return paths.groupBy("folder").agg(
        F.max(F.when(is_manifest(), path)).alias("manifest_path"),
        F.max(F.when(is_source(), path)).alias("source_path"),
    )


def _parse_report_folders(folders: DataFrame) -> DataFrame:
    return folders.withColumn(
        "manifest", F.from_json("manifest", _MANIFEST_SCHEMA)
    ).select(
        "manifest.id",
        "manifest.title",
        "manifest.description",
        "content",
        format_resources("manifest.requiredResources"),
    )
