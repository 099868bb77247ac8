"""Publish report folders as live reports or previews, and remove stale previews."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.calendar import timestamp_ntz_literal
from boardwright.functions.reports import (
    MAIN_BRANCH,
    extract_folder_name,
    is_preview_branch,
    format_markdown_link_row,
    format_resources,
)
from boardwright.operators import registry as registry_changes
from boardwright.operators.events import get_deleted_branches, get_released_folders
from boardwright.operators.joins import lookup_join
from boardwright.operators.manifests import (
    FOLDER_KEY,
    filter_files_by_folder,
    build_incoming_contents,
    build_incoming_reports,
)
from boardwright.operators.selection import filter_by_names
from boardwright.plans.repository.checkout import read_checkout
from boardwright.plans.stored_registry import read_current_registry, write_registry
from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.tables import Source, read_branch, read_table
from boardwright.sources.workspace import materialize

OUTCOMES_TABLE = "outcomes"


def publish_folders(
    txn: Transaction,
    registry: DataFrame,
    files: DataFrame,
    as_previews: Column | bool = False,
    outcomes_table: str = OUTCOMES_TABLE,
    due: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Publish ``files`` to the registry, and return the updated registry and per-folder outcomes.

    Manifests are parsed once, and report sources are read only at write time. For previews,
    Markdown table rows are also written to ``preview_links``. If ``due`` is given, only the folders
    it lists are parsed, cleaned and published.
    """
    if due is not None:
        files = filter_files_by_folder(files, due)
    updated_registry, outcomes = registry_changes.upsert_by_title(
        registry,
        materialize(build_incoming_reports(files, as_previews)),
        build_incoming_contents(files),
        record=partial(txn.replace, outcomes_table),
    )
    if as_previews is not False:
        link = format_markdown_link_row("title", "id").alias("markdown")
        previews = outcomes.dropna(subset="id").where(F.lit(as_previews))
        txn.replace("preview_links", previews.select(*FOLDER_KEY, link))
    return write_registry(txn, updated_registry, F.col("change") != "none"), outcomes


def remove_stale_previews(
    txn: Transaction, registry: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove previews of deleted branches, and return the written registry and the removed rows."""
    updated_registry, removed = registry_changes.delete_previews(
        registry,
        get_deleted_branches(events),
        record=partial(txn.replace, "removed_previews"),
    )
    return write_registry(txn, updated_registry, F.lit(False), removed), removed


def publish_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tree: str | None = None,
    preview_branch: str | None = None,
    names: Sequence[str] = (),
) -> DataFrame:
    """Validate, clean and upsert one branch's reports by title, and return the updated registry.

    Publishes the main branch by default, or ``preview_branch`` as previews. Files are read from the
    ``tree`` directory if one is given. With ``names``, only those folders are published, and they
    must exist. Each folder's outcome, id and rejection reason are written to ``outcomes``, in the
    same commit as the registry and any ``preview_links``.
    """
    store = TableStore(spark, output)
    branch = preview_branch or MAIN_BRANCH
    if tree:
        files = read_checkout(spark, tree, branch, names)
    else:
        files = filter_by_names(
            read_branch(spark, source, branch), extract_folder_name("path"), names
        )
    with store.transaction() as txn:
        registry, _ = publish_folders(
            txn,
            read_current_registry(store, source),
            files,
            as_previews=bool(preview_branch),
        )
    return registry.fillna({"change": "none"}).select(
        F.when(F.col("change") != "create", F.col("id")).alias("old_id"),
        "title",
        "id",
        "change",
        "description",
        "content",
        "api_version",
        format_resources(),
    )


def publish_changed_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Publish only the folders changed by merges into the main branch, and return their outcomes.

    If ``since`` is given (a UTC timestamp, such as the last run time), merge events received before
    it are ignored. A folder that no longer exists gets the outcome ``missing``.
    """
    store = TableStore(spark, output)
    events = read_table(spark, source, "repo_events")
    if since:
        events = events.where(F.col("received_at") >= timestamp_ntz_literal(since))
    changed_folders = materialize(get_released_folders(events)).withColumn(
        "branch", F.lit(MAIN_BRANCH)
    )
    files = read_branch(spark, source)
    with store.transaction() as txn:
        _, outcomes = publish_folders(
            txn, read_current_registry(store, source), files, due=changed_folders
        )
        missing = changed_folders.join(outcomes, list(FOLDER_KEY), "left").where(
            "outcome IS NULL"
        )
        txn.append(OUTCOMES_TABLE, missing.fillna({"outcome": "missing"}))
    return store.read(OUTCOMES_TABLE).select(
        "name", "outcome", "title", "matches", "matched_id"
    )


def publish_previews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish all preview branches under branch-specific titles, leaving live reports unchanged.

    Writes one Markdown table row per published preview to ``preview_links``.
    """
    store = TableStore(spark, output)
    files = read_table(spark, source, "report_files").where(is_preview_branch())
    with store.transaction() as txn:
        registry, outcomes = publish_folders(
            txn, read_current_registry(store, source), files, as_previews=True
        )
    previews = registry.where("change <> 'none'").select("id", "content")
    return lookup_join(outcomes, previews, ["id"]).select(
        "branch",
        "name",
        F.col("title").alias("preview_title"),
        "outcome",
        "matched_id",
        "content",
    )


def delete_previews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Remove the previews of deleted branches, and return the updated registry.

    Removed previews are recorded in ``removed_previews``. A branch that is pushed to again after
    being deleted keeps its previews.
    """
    store = TableStore(spark, output)
    events = read_table(spark, source, "repo_events")
    with store.transaction() as txn:
        registry, _ = remove_stale_previews(
            txn, read_current_registry(store, source), events
        )
    return registry.select("*", format_resources()).drop("required_resources")
