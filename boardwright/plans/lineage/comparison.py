"""Compare a preview's query results with those of the live report it would replace."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import strip_preview_suffix
from boardwright.operators.joins import lookup_join
from boardwright.operators.registry import get_previews, count_incoming_title_matches
from boardwright.plans.lineage.execution import (
    QUERY_RESULTS,
    UNTESTED_STATUSES,
    run_queries,
)
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source, scan_registry
from boardwright.sources.workspace import materialize

_PAIR_COLUMNS = ["branch", "preview_id", "live_id"]


def preview_result_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    mounts: Mapping[str, Source] | None = None,
) -> DataFrame:
    """Run the queries of each preview and its live report, and compare their results.

    A source diff can't show whether rewritten SQL still returns the same rows. Queries are matched
    on ``query_number``, and ``change`` is ``added``, ``removed``, ``same_rows``, ``other_rows`` or:

    - ``broken``: the preview query has a new error; ``still_broken``: both have the same error;
    - ``repaired``: the preview query succeeds and the live query has an error;
    - ``not_run``: either query couldn't be tested, for example because its share isn't mounted.

    Previews that don't match exactly one live report are excluded. See ``run_report_queries`` for
    ``mounts`` and the output tables.
    """
    registry = scan_registry(spark, source)
    pairs = materialize(_match_previews_to_live_reports(registry))
    report_ids = pairs.select(
        F.explode(F.array("preview_id", "live_id")).alias("id")
    ).distinct()
    store = TableStore(spark, output)
    runs = run_queries(
        store, source, registry.join(report_ids, "id", "left_semi"), mounts
    )
    runs = lookup_join(runs, _checksums(store.read(QUERY_RESULTS)), ["statement_id"])
    status = F.col("status")
    # Ignore a failed query's message: it has details, such as positions, that change with any edit.
    detail = F.when(status != "failed", F.col("error"))
    error = F.when(
        ~status.isin("ok", *UNTESTED_STATUSES), F.concat_ws(" ", status, detail)
    )
    run = F.struct(
        (status == "ok").alias("ran"), error.alias("fault"), "result_rows", "checksum"
    )

    def get_runs(side: str) -> DataFrame:
        side_runs = runs.select(
            F.col("id").alias(f"{side}_id"), "query_number", run.alias(side)
        )
        return pairs.join(side_runs, f"{side}_id")

    preview, live = F.col("preview"), F.col("live")
    change = (
        F.when(live.isNull(), "added")
        .when(preview.isNull(), "removed")
        .when(preview["fault"] == live["fault"], "still_broken")
        .when(preview["fault"].isNotNull(), "broken")
        .when(preview["ran"] & live["fault"].isNotNull(), "repaired")
        .when(~preview["ran"] | ~live["ran"], "not_run")
        .when(preview == live, "same_rows")
        .otherwise("other_rows")
    )
    joined = get_runs("preview").join(
        get_runs("live"), [*_PAIR_COLUMNS, "query_number"], "full"
    )
    return joined.select(
        *_PAIR_COLUMNS,
        "query_number",
        change.alias("change"),
        preview["result_rows"].alias("preview_rows"),
        live["result_rows"].alias("live_rows"),
    )


def _match_previews_to_live_reports(registry: DataFrame) -> DataFrame:
    previews = get_previews(registry).select(
        "branch", "id", strip_preview_suffix("title").alias("title")
    )
    unique_matches = count_incoming_title_matches(registry, previews).where(
        "matches = 1"
    )
    matched = lookup_join(previews, unique_matches, ["title"], "inner")
    return matched.select("branch", "id", "matched_id").toDF(*_PAIR_COLUMNS)


def _checksums(results: DataFrame) -> DataFrame:
    """Compute an order-independent checksum per statement by summing 64-bit row hashes."""
    row_hash = F.xxhash64("row").cast("decimal(28,0)")
    return results.groupBy("statement_id").agg(F.sum(row_hash).alias("checksum"))
