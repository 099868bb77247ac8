"""Read and write the registry stored in a job's output directory.

A job reads the registry from its output directory, falling back to the source if there is none.
Jobs that share an output directory therefore see each other's changes, and a rerun sees the
results of its earlier runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from boardwright.operators.registry import REGISTRY_COLUMNS
from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.tables import Source, scan_registry

REGISTRY_TABLE = "report_registry"


def read_current_registry(store: TableStore, source: Source) -> DataFrame:
    """Read the current registry, excluding the metadata columns from its last change."""
    if REGISTRY_TABLE in store:
        return store.read(REGISTRY_TABLE).select(REGISTRY_COLUMNS)
    return scan_registry(store.spark, source)


def write_registry(
    txn: Transaction,
    registry: DataFrame,
    is_changed: Column,
    deleted_ids: DataFrame | None = None,
) -> DataFrame:
    """Write the updated ``registry`` and return the stored table, including any extra columns.

    The first job in an output directory writes every report. Later jobs upsert the rows matching
    ``is_changed`` and delete ``deleted_ids``; the extra columns are then null for unchanged rows.
    """
    if REGISTRY_TABLE not in txn:
        return txn.replace(REGISTRY_TABLE, registry)
    changed = registry.where(is_changed)
    txn.upsert(REGISTRY_TABLE, changed.select(REGISTRY_COLUMNS), ["id"], deleted_ids)
    extra_cols = [name for name in registry.columns if name not in REGISTRY_COLUMNS]
    stored = txn.read(REGISTRY_TABLE)
    return (
        stored.join(changed.select("id", *extra_cols), "id", "left")
        if extra_cols
        else stored
    )
