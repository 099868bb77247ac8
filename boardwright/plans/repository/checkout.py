"""Check out a branch to a directory tree and read reports from a checkout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import (
    MAIN_BRANCH,
    REPORTS_FOLDER,
    extract_folder_name,
)
from boardwright.operators.manifests import is_manifest, is_source, extract_manifests
from boardwright.operators.selection import filter_by_names
from boardwright.sources import file_tree
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source, read_branch
from boardwright.sources.workspace import new_output_path, materialize


def check_out(spark: SparkSession, source: Source, branch: str = MAIN_BRANCH) -> str:
    """Write a branch's files to a new shared directory and return its root path."""
    root = new_output_path(spark)
    file_tree.write_files(read_branch(spark, source, branch), root)
    return root


def read_checkout(
    spark: SparkSession, tree: str, branch: str = MAIN_BRANCH, names: Sequence[str] = ()
) -> DataFrame:
    """Read the report folders in ``tree`` as files of ``branch``, optionally filtered by ``names``.

    The tree is listed once, and only source files and manifests are read, once each. Every step of
    a job therefore sees the same snapshot, even if the tree changes during the run.
    """
    listing = materialize(file_tree.list_files(spark, tree, REPORTS_FOLDER))
    paths = filter_by_names(listing, extract_folder_name("path"), names)
    should_read = F.coalesce(is_source() | is_manifest(), F.lit(False))
    files = file_tree.read_files(
        file_tree.repartition_paths(paths.where(should_read)), tree
    ).unionByName(paths.where(~should_read), allowMissingColumns=True)
    return materialize(files).withColumn("branch", F.lit(branch))


def read_text_files(
    spark: SparkSession, source: Source, tree: str | None = None
) -> DataFrame:
    """Read each report's source file from ``tree`` (default: a checkout of the main branch).

    Returns the ``path``, ``name``, ``size_bytes`` and byte-for-byte ``content`` of each
    ``reports/NAME/NAME.tsx``, including empty files and names that start with ``_`` or ``.``.
    """
    return _read_tree(spark, source, tree, is_source()).select(
        "path",
        extract_folder_name("path").alias("name"),
        "content",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
    )


def read_manifests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Read each report's manifest from ``tree`` (default: a checkout of the main branch).

    Results are written to ``manifests``, with the raw text of any manifest that fails to parse.
    """
    manifests = extract_manifests(_read_tree(spark, source, tree, is_manifest()))
    corrupt_record = F.when(~F.col("parsed"), F.col("raw_manifest"))
    stored = TableStore(spark, output).save(
        "manifests", manifests.withColumn("raw_manifest", corrupt_record)
    )
    return stored.select(
        "name", "parsed", "id", "title", "description", "resource_count"
    )


def _read_tree(
    spark: SparkSession, source: Source, tree: str | None, path_filter: Column
) -> DataFrame:
    """Read files matching ``path_filter``. Skip listing a new checkout, as its paths are known."""
    if tree:
        return file_tree.read_text_files(spark, tree, REPORTS_FOLDER, path_filter)
    paths = read_branch(spark, source).where(path_filter).select("path")
    return file_tree.read_files(
        file_tree.repartition_paths(paths), check_out(spark, source)
    )
