"""Validate and apply pending registry edits, and record their history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import format_resources
from boardwright.operators import registry as registry_changes
from boardwright.operators.edits import (
    filter_valid_edits,
    classify_edits,
    get_latest_edits,
    get_rejected_edits,
)
from boardwright.operators.joins import lookup_join
from boardwright.operators.ordered import build_version_history
from boardwright.operators.registry import METADATA_FIELDS
from boardwright.plans.stored_registry import read_current_registry, write_registry
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source, read_table, scan_registry
from boardwright.sources.workspace import materialize


def parse_edit_ids(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Classify each edit's report id as missing, malformed, unknown or known.

    Edits without a known id are written to ``rejected_edits``.
    """
    store = TableStore(spark, output)
    edits = read_table(spark, source, "registry_edits")
    statuses = materialize(classify_edits(edits, read_current_registry(store, source)))
    store.save("rejected_edits", statuses.where("status <> 'known'"))
    return statuses.select("edit_id", "uuid", "status")


def update_content(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update each report's content and resources from its latest content edit.

    The latest edit is chosen by event time rather than arrival time, and may set a field to null.
    Returns the full registry with the applied ``edit_id``. Edits that match no known report are
    written to ``rejected_edits``.
    """
    registry = _commit_edits(
        TableStore(spark, output), source, "content", registry_changes.update_content
    )
    return registry.select(
        "id",
        "title",
        "description",
        "content",
        "api_version",
        format_resources(),
        "edit_id",
    )


def update_metadata(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update each report's title and description from its latest metadata edit.

    ``title_copies`` greater than 1 indicates a duplicate title after the update.
    """
    store = TableStore(spark, output)
    registry = _commit_edits(
        store, source, "metadata", registry_changes.update_metadata
    )
    title_counts = registry.groupBy("title").agg(F.count("*").alias("title_copies"))
    return lookup_join(
        registry.select("id", *METADATA_FIELDS, "edit_id"), title_counts, ["title"]
    )


def registry_metadata_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each report's title and description to ``metadata_history``.

    A renamed report no longer matches its folder; use the history to look up its previous titles.
    """
    initial = scan_registry(spark, source).select("id", *METADATA_FIELDS)
    edits = filter_valid_edits(
        read_table(spark, source, "registry_edits"), "metadata"
    ).select("id", *METADATA_FIELDS, "edit_id", F.col("edited_at").alias("valid_from"))
    matched_edits = edits.distinct().join(initial.select("id"), "id", "left_semi")
    states = initial.unionByName(matched_edits, allowMissingColumns=True)
    history = build_version_history(
        states, "id", METADATA_FIELDS, tie_break="edit_id"
    ).select("id", "version", *METADATA_FIELDS, "edit_id", "valid_from", "valid_to")
    return TableStore(spark, output).save("metadata_history", history)


def _commit_edits(
    store: TableStore,
    source: Source,
    kind: str,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Atomically commit the updated registry and ``rejected_edits``; return the stored registry."""
    registry = read_current_registry(store, source)
    edits = read_table(store.spark, source, "registry_edits").where(
        F.col("kind") == kind
    )
    latest_edits = (
        get_latest_edits(edits, kind).select("*", "edit.edit_id").drop("edit")
    )
    with store.transaction() as txn:
        txn.replace("rejected_edits", get_rejected_edits(edits, registry))
        return write_registry(
            txn, update_fn(registry, latest_edits), F.col("edit_id").isNotNull()
        )
