"""Lineage between reports and the shared databases they depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.report_sql import resolve_declared_table, extract_table_names
from boardwright.functions.reports import (
    extract_preview_branch,
    extract_resource_urls,
    format_resources,
)
from boardwright.operators import registry as registry_changes
from boardwright.operators.graphs import connected_components
from boardwright.operators.joins import lookup_join
from boardwright.operators.report_sql import with_table_status
from boardwright.plans.stored_registry import read_current_registry, write_registry
from boardwright.sources.shares import SALES_SHARE_URL
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source, read_table, scan_registry
from boardwright.sources.workspace import materialize


def share_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the reports and previews that depend on each share, and flag unused or withdrawn ones.

    An ``unused`` share can be retired. A ``withdrawn`` share no longer exposes any tables, so
    reports that still reference it are broken.
    """
    registry = scan_registry(spark, source)
    report_type = F.when(extract_preview_branch("title").isNull(), "reports").otherwise(
        "previews"
    )
    usages = registry.select(
        F.explode(extract_resource_urls()).alias("url"), report_type.alias("counts_as")
    )
    aliases = registry.select(F.inline("required_resources")).dropna().distinct()
    tables = read_table(spark, source, "share_tables")
    count_columns = ("reports", "previews", "aliases", "table_count")
    status = (
        F.when(F.col("table_count") == 0, "withdrawn")
        .when(F.col("reports") + F.col("previews") == 0, "unused")
        .otherwise("used")
    )
    return (
        usages.unionByName(aliases.selectExpr("url", "'aliases' AS counts_as"))
        .unionByName(tables.selectExpr("url", "'table_count' AS counts_as"))
        .groupBy("url")
        .agg(
            *(
                F.count_if(F.col("counts_as") == name).alias(name)
                for name in count_columns
            )
        )
        .withColumn("status", status)
    )


def repoint_share(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    old_url: str = SALES_SHARE_URL,
    new_url: str = f"{SALES_SHARE_URL}-v2",
) -> DataFrame:
    """Migrate all published reports, including previews, from ``old_url`` to ``new_url``.

    Only entries that match ``old_url`` exactly are updated. Aliases are preserved, so report
    sources need no edits. Returns each report's new ``resources`` and its ``replaced`` entry count.
    """
    store = TableStore(spark, output)
    repointed = registry_changes.repoint_share(
        read_current_registry(store, source), old_url, new_url
    )
    with store.transaction() as txn:
        registry = write_registry(txn, repointed, F.col("replaced") > 0)
    return registry.fillna({"replaced": 0}).select(
        "id", "title", format_resources(), "replaced"
    )


def resolve_table_references(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each table referenced by a published report to its share, or give the failure reason.

    The ``status`` is ``ok``, ``undeclared_alias`` (the report does not declare the alias),
    ``unknown_share`` (the share does not exist) or ``unknown_table`` (the share lacks the table).
    """
    references = scan_registry(spark, source).select(
        "id",
        "required_resources",
        F.explode(extract_table_names("content")).alias("name"),
    )
    tables = (
        references.groupBy("id", resolve_declared_table(F.col("name")).alias("table"))
        .agg(F.count("*").cast("int").alias("mentions"))
        .select("id", "table.*", "mentions")
    )
    return with_table_status(tables, read_table(spark, source, "share_tables")).select(
        "id", "alias", "schema_name", "table_name", "mentions", "url", "status"
    )


def report_share_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group reports that are connected through shares and must therefore be migrated together.

    Groups are connected components of a graph whose nodes are shares. Each report adds edges from
    its smallest URL to its other URLs, so a share with millions of reports is still a single node,
    and a report with one share adds no edge.
    """
    reports = scan_registry(spark, source).select(
        "id", extract_resource_urls().alias("urls")
    )
    reports = reports.withColumn("node", F.array_min("urls"))
    edges = reports.select("node", F.explode("urls").alias("url")).where("node <> url")
    components = connected_components(edges)
    members = materialize(
        lookup_join(reports, components, ["node"]).select(
            "id", F.coalesce("root", "node").alias("root")
        )
    )
    groups = (
        members.unionByName(components, allowMissingColumns=True)
        .groupBy("root")
        .agg(
            F.min("id").alias("group_id"),
            F.count("id").alias("group_reports"),
            (F.count("node") + 1).alias("group_shares"),
        )
    )
    return lookup_join(members, groups, ["root"]).selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_reports, 1) AS group_reports",
        "coalesce(group_shares, 0) AS group_shares",
    )
