"""Backfill the ids of published reports into their manifests."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import MAIN_BRANCH
from boardwright.operators.manifests import is_manifest, extract_manifests
from boardwright.plans.publishing.publish import publish_folders
from boardwright.plans.stored_registry import read_current_registry
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source, read_table

_PUNCTUATION = re.compile(r"\s*[:,]?\s*")


def fill_manifest_ids(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the main branch, and write the report id into each manifest that lacks one.

    Reports are matched by title only. A manifest's ``action`` is ``filled``, ``kept`` (id already
    correct), ``mismatch`` (id differs and is left unchanged) or ``skipped`` (not published).

    The registry is committed together with ``manifest_actions`` and the updated ``report_files``,
    in which only those ids change. Returns the manifests read back from that table. Rerunning on
    the updated files, e.g. with ``--after OUTPUT``, creates no reports and fills no ids.
    """
    store = TableStore(spark, output)
    files = read_table(spark, source, "report_files")
    on_main = F.col("branch") == MAIN_BRANCH
    action = (
        F.when(F.isnull("published_id"), "skipped")
        .when(F.coalesce("old_id", F.lit("")) == "", "filled")
        .when(F.lower("old_id") == F.col("published_id"), "kept")
        .otherwise("mismatch")
    )
    with store.transaction() as txn:
        main_files = files.where(on_main)
        _, outcomes = publish_folders(
            txn, read_current_registry(store, source), main_files
        )
        published = outcomes.selectExpr(
            "name", "outcome", "matched_id", "id AS published_id"
        )
        actions = txn.replace(
            "manifest_actions",
            extract_manifests(main_files)
            .selectExpr(
                "name", "path", "branch", "id AS old_id", "raw_manifest AS content"
            )
            .join(published, "name")
            .withColumn("action", action),
        )
        filled_content = F.arrow_udf(_with_ids, "string")("content", "published_id")
        updated_files = txn.replace(
            "report_files",
            files.where(~(on_main & is_manifest()).eqNullSafe(True))
            .union(actions.where("action <> 'filled'").select(files.columns))
            .union(
                actions.where("action = 'filled'").select(
                    "path", "branch", filled_content
                )
            ),
        )
    stored_manifests = extract_manifests(updated_files.where(on_main)).select(
        "name", "id", "raw_manifest"
    )
    return actions.join(stored_manifests, "name").selectExpr(
        "name",
        "outcome",
        "action",
        "old_id",
        "matched_id",
        "id",
        "raw_manifest AS manifest",
    )


def with_id(manifest: str, report_id: str) -> str:
    """Set the top-level ``id`` of a JSON object, preserving all other text and formatting."""
    decode = json.JSONDecoder(parse_int=str).raw_decode
    body_start = pos = _PUNCTUATION.match(manifest, manifest.index("{") + 1).end()
    id_spans = []
    while manifest[pos] != "}":
        key, pos = decode(manifest, pos)
        start = _PUNCTUATION.match(manifest, pos).end()
        end = decode(manifest, start)[1]
        pos = _PUNCTUATION.match(manifest, end).end()
        if key == "id":
            id_spans.append((start, end))
    if not id_spans:
        separator = (
            "," + manifest[manifest.index("{") + 1 : body_start]
            if pos > body_start
            else ""
        )
        return f'{manifest[:body_start]}"id": {json.dumps(report_id)}{separator}{manifest[body_start:]}'
    for start, end in reversed(id_spans):
        manifest = manifest[:start] + json.dumps(report_id) + manifest[end:]
    return manifest


def _with_ids(manifests: pa.Array, ids: pa.Array) -> pa.Array:
    return pa.array(map(with_id, manifests.to_pylist(), ids.to_pylist()), pa.string())
