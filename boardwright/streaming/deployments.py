"""Continuous deployment: update the registry from a stream of repository events.

A push publishes its changed folders as previews, a merge into the main branch releases them, and a
branch delete removes the branch's previews. Events are ordered by event time, so a late push never
restores a deleted preview, and a late delete preserves the folders pushed after it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boardwright.functions.reports import (
    MAIN_BRANCH,
    is_preview_branch,
    extract_preview_branch,
    format_preview_title,
    format_resources,
)
from boardwright.operators.events import (
    DELETE_EVENT,
    MERGE_EVENT,
    PUSH_EVENT,
    is_release,
    is_event_type,
)
from boardwright.operators.joins import lookup_join
from boardwright.operators.manifests import (
    FOLDER_KEY,
    filter_files_by_folder,
    build_incoming_contents,
    build_incoming_reports,
)
from boardwright.operators.registry import (
    REGISTRY_COLUMNS,
    delete_previews,
    upsert_by_title,
)
from boardwright.plans.stored_registry import REGISTRY_TABLE, write_registry
from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.tables import Source, read_table, scan_registry
from boardwright.sources.workspace import materialize
from boardwright.streaming.event_log import (
    to_log_entries,
    append_new_events,
    get_newly_deleted_branches,
    pushes_to_apply,
)
from boardwright.streaming.feeds import DEFAULT_BATCHES, Replay
from boardwright.streaming.sinks import commit_batches

_TITLES_TABLE = "folder_titles"


def maintain_deployments(
    events: DataFrame, source: Source, store: TableStore
) -> DataStreamWriter:
    """Deploy to the stored registry, initializing it from ``source`` if it does not exist.

    Each batch rereads the source's ``report_files``, so a push publishes the branch's contents as
    of processing time. ``deployments`` logs each folder's outcome per ``batch``, in the same
    transaction as the registry update.

    All of a branch's manifests are parsed on its first deploy. Later batches parse only the folders
    referenced by their events and use ``folder_titles`` to detect title conflicts.
    """
    if REGISTRY_TABLE not in store:
        store.save(REGISTRY_TABLE, scan_registry(store.spark, source))
    deploy_events = to_log_entries(
        events.where(is_event_type(PUSH_EVENT, DELETE_EVENT) | is_release())
    )
    return commit_batches(deploy_events, store, partial(_deploy, source))


def stream_deployments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay repository events as previews, releases and cleanups, and return the reports.

    Only folders referenced by an event are published. A folder is rejected if another on its branch
    has the same title, so the result does not depend on how events are split into ``batches``.
    Report IDs are available in the stored registry.
    """
    store = TableStore(spark, output)
    replay = Replay(spark, source, store.root, batches)
    replay.run(maintain_deployments(replay.stream("repo_events"), source, store))
    reports = store.read(REGISTRY_TABLE)
    return reports.select(
        "title", "description", "content", "api_version", format_resources()
    )


def _deploy(source: Source, batch: DataFrame, pending: Transaction) -> None:
    """Remove the previews of newly deleted branches, then publish the batch's changed folders."""

    def log_outcomes(outcomes: DataFrame) -> DataFrame:
        log_entries = outcomes.withColumn(
            "batch", F.lit(pending.progress["batch"]).cast("bigint")
        )
        return pending.append("deployments", log_entries)

    new_events = append_new_events(batch, pending)
    registry = pending.read(REGISTRY_TABLE).select(REGISTRY_COLUMNS)
    remaining_reports, deleted_previews = delete_previews(
        registry, get_newly_deleted_branches(new_events)
    )
    files = read_table(pending.spark, source, "report_files")
    target_folders = materialize(_find_folders_to_deploy(new_events, pending))
    contents = build_incoming_contents(filter_files_by_folder(files, target_folders))
    updated_registry, _ = upsert_by_title(
        remaining_reports,
        _with_conflicting_folders(files, target_folders, pending),
        contents,
        record=log_outcomes,
    )
    write_registry(
        pending, updated_registry, F.col("change") != "none", deleted_previews
    )


def _find_folders_to_deploy(new_events: DataFrame, pending: Transaction) -> DataFrame:
    """Return the ``branch`` and ``name`` of each folder to deploy for ``new_events``."""
    previews = pushes_to_apply(new_events, pending).where(is_preview_branch())
    releases = new_events.where(is_event_type(MERGE_EVENT)).withColumn(
        "branch", F.lit(MAIN_BRANCH)
    )
    return (
        previews.unionByName(releases)
        .selectExpr("branch", "explode(names) AS name")
        .distinct()
    )


def _with_conflicting_folders(
    files: DataFrame, target_folders: DataFrame, pending: Transaction
) -> DataFrame:
    """Return the reports for ``target_folders``, plus any other folders with the same titles."""
    branches = target_folders.select("branch").distinct()
    files_to_parse = lookup_join(files, branches, ["branch"], "left_semi")
    if _TITLES_TABLE in pending:
        new_branches = branches.subtract(
            pending.read(_TITLES_TABLE).select("branch").distinct()
        )
        files_to_parse = lookup_join(
            files, new_branches, ["branch"], "left_semi"
        ).union(filter_files_by_folder(files, target_folders))
    reports = materialize(_with_preview_titles(build_incoming_reports(files_to_parse)))
    folder_titles = reports.select(
        *FOLDER_KEY, F.when(F.isnull("error"), F.col("title")).alias("title")
    )
    pending.upsert(_TITLES_TABLE, folder_titles, FOLDER_KEY, deleted=target_folders)

    target_titles = (
        folder_titles.join(target_folders, list(FOLDER_KEY), "left_semi")
        .select("title")
        .distinct()
    )
    matching_folders = lookup_join(
        pending.read(_TITLES_TABLE), target_titles, ["title"], "left_semi"
    )
    conflicting_folders = matching_folders.join(
        target_folders, list(FOLDER_KEY), "left_anti"
    )
    target_reports = reports.join(target_folders, list(FOLDER_KEY), "left_semi")
    return materialize(
        target_reports.unionByName(conflicting_folders, allowMissingColumns=True)
    )


def _with_preview_titles(reports: DataFrame) -> DataFrame:
    """Format preview titles, and reject any report that deleting another branch would remove."""
    preview_branch = F.when(is_preview_branch(), F.col("branch"))
    has_branch_mismatch = ~extract_preview_branch("title").eqNullSafe(preview_branch)
    return reports.withColumn(
        "title", format_preview_title(F.col("title"), preview_branch)
    ).withColumn(
        "error",
        F.coalesce("error", F.when(has_branch_mismatch, "title_of_another_branch")),
    )
