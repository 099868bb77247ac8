"""Maintain the registry from a stream of edits that may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boardwright.functions.reports import format_resources
from boardwright.operators.edits import get_latest_edits, get_rejected_edits
from boardwright.operators.incremental import append_new_rows
from boardwright.operators.joins import on_or_after_min_date
from boardwright.operators.registry import (
    REGISTRY_COLUMNS,
    update_content,
    update_metadata,
)
from boardwright.plans.stored_registry import REGISTRY_TABLE
from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.tables import Source, scan_registry
from boardwright.streaming.feeds import DEFAULT_BATCHES, Replay
from boardwright.streaming.sinks import commit_batches

_APPLIED_EDITS_TABLE = "applied_edits"
_REJECTED_EDITS_TABLE = "rejected_edits"


def maintain_registry(
    edits: DataFrame, initial_registry: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Merge ``edits`` into the stored registry, creating it from ``initial_registry`` if missing.

    Applied edits are logged in ``applied_edits`` and can only be superseded by a later edit of the
    same report and kind. Edits for unknown reports are written to ``rejected_edits``.
    """
    if REGISTRY_TABLE not in store:
        store.save(REGISTRY_TABLE, initial_registry)
    return commit_batches(edits, store, _merge)


def stream_registry_edits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay pending edits and return the registry with each report's latest applied edit IDs.

    Conflicts are resolved per report and kind using last-write-wins on edit time, regardless of
    arrival order. The result matches applying both ``update_content`` and ``update_metadata``.
    """
    store = TableStore(spark, output)
    replay = Replay(spark, source, store.root, batches)
    edits = replay.stream("registry_edits")
    replay.run(maintain_registry(edits, scan_registry(spark, source), store))
    latest_edit_ids = (
        store.read(_APPLIED_EDITS_TABLE)
        .groupBy("id")
        .agg(_latest_edit_id("content"), _latest_edit_id("metadata"))
    )
    reports = store.read(REGISTRY_TABLE).select(
        "id", "title", "description", "content", "api_version", format_resources()
    )
    return reports.join(latest_edit_ids, "id", "left")


def _merge(batch: DataFrame, pending: Transaction) -> None:
    registry = pending.read(REGISTRY_TABLE).select(REGISTRY_COLUMNS)
    rejected_edits = get_rejected_edits(batch, registry)
    append_new_rows(pending, _REJECTED_EDITS_TABLE, rejected_edits, batch, "edit_id")

    content_edits, metadata_edits = (
        _get_latest_unapplied_edits(batch, pending, kind)
        for kind in ("content", "metadata")
    )
    log_entries = content_edits.selectExpr(
        "id", "'content' AS kind", "edit"
    ).unionByName(metadata_edits.selectExpr("id", "'metadata' AS kind", "edit"))
    logged_edits = pending.append(
        _APPLIED_EDITS_TABLE, log_entries.withColumn("day", F.to_date("edit.edited_at"))
    )
    # Filter by the logged IDs first to avoid shuffling the content of unaffected reports.
    affected_reports = registry.join(logged_edits, "id", "left_semi")
    updated_reports = update_metadata(
        update_content(affected_reports, content_edits.drop("edit")),
        metadata_edits.drop("edit"),
    )
    pending.upsert(REGISTRY_TABLE, updated_reports, ["id"])


def _get_latest_unapplied_edits(
    batch: DataFrame, pending: Transaction, kind: str
) -> DataFrame:
    """Return each report's latest edit of ``kind``, unless already applied or superseded.

    The log scan skips edits older than the batch's earliest, since they cannot supersede any in it.
    """
    latest_edits = get_latest_edits(batch, kind)
    if _APPLIED_EDITS_TABLE not in pending:
        return latest_edits
    is_recent = on_or_after_min_date(batch, "edited_at")
    applied_edits = pending.read(_APPLIED_EDITS_TABLE).where(
        (F.col("kind") == kind) & is_recent
    )
    is_stale = (latest_edits["id"] == applied_edits["id"]) & (
        latest_edits["edit"] <= applied_edits["edit"]
    )
    return latest_edits.join(applied_edits, is_stale, "left_anti")


def _latest_edit_id(kind: str) -> Column:
    latest_edit = F.max(F.when(F.col("kind") == kind, F.col("edit")))
    return latest_edit["edit_id"].alias(f"{kind}_edit_id")
