"""Column-level lineage from share columns to report output columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwright.operators.column_mentions import (
    to_query_templates,
    extract_column_references,
)
from boardwright.operators.joins import lookup_join
from boardwright.operators.report_sql import (
    QUERY_KEY,
    TABLE_KEY,
    offered_columns,
    extract_report_queries,
    with_table_status,
)
from boardwright.sources.tables import Source, read_optional_table, read_table
from boardwright.sources.workspace import materialize


def report_column_lineage(
    spark: SparkSession, source: Source, reports: str = "report_registry"
) -> DataFrame:
    """Trace each output column of every report's queries back to the share columns it reads.

    Names are resolved and ``*`` is expanded using ``share_columns``. A table with no columns listed
    there is assumed to have those that a query references. Columns used only to join, filter or
    group get a null ``output_position``, and a table with no columns read gets a null
    ``column_name``. Besides ``ok`` and the table-level errors, ``status`` may be:

    - ``constant``: the output reads no column; ``derived``: it reads another output;
    - ``unknown_column``: no table has the column; ``ambiguous``: multiple tables have it;
    - ``unsettled``: the query is not a single simple SELECT. It gets one row per table, since it
      may read any of that table's columns, and one row per listed column that it references;
    - ``not_literal``: the report builds the query dynamically when it is opened.
    """
    templates = to_query_templates(
        extract_report_queries(read_table(spark, source, reports))
    )
    queries = materialize(templates.select(*QUERY_KEY, "tables", "tokens", "query_id"))
    refs = extract_column_references(
        queries.select("query_id", "tokens").dropna().distinct()
    )
    candidates = _find_candidate_tables(
        lookup_join(queries.drop("tokens"), refs, ["query_id"])
    )
    catalog = offered_columns(read_optional_table(spark, source, "share_columns"))
    share_tables = read_table(spark, source, "share_tables")
    return _resolve_candidates(
        with_table_status(lookup_join(candidates, catalog, TABLE_KEY), share_tables)
    )


def studio_column_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``report_column_lineage`` for the hand-written reports in ``studio_reports``."""
    return report_column_lineage(spark, source, "studio_reports")


def share_column_usage(
    spark: SparkSession, source: Source, reports: str = "report_registry"
) -> DataFrame:
    """For each share column, count the reports that would break if it were dropped or renamed.

    The ``reports`` count is conservative: an ``unsettled`` query is assumed to read every known
    column of its tables. ``certain_reports`` counts only reports known to read the column.
    """
    lineage = report_column_lineage(spark, source, reports)
    reads = materialize(lineage.where("status IN ('ok', 'ambiguous', 'unsettled')"))
    column_reads = reads.dropna(subset="column_name")
    catalog = offered_columns(read_optional_table(spark, source, "share_columns"))
    known_columns = (
        catalog.select(*TABLE_KEY, F.explode("columns").alias("column_name"))
        .union(column_reads.select(*TABLE_KEY, "column_name"))
        .distinct()
    )
    unresolved = reads.where("column_name IS NULL AND status = 'unsettled'").drop(
        "column_name"
    )
    return (
        column_reads.unionByName(
            lookup_join(unresolved, known_columns, TABLE_KEY, "inner")
        )
        .groupBy(*TABLE_KEY, "column_name", "id")
        .agg(
            F.expr("count(output_position) AS outputs"),
            F.expr("any(status = 'ok') is_certain"),
        )
        .groupBy(*TABLE_KEY, "column_name")
        .agg(
            F.count("*").alias("reports"),
            F.sum("outputs").alias("output_columns"),
            F.count_if("is_certain").alias("certain_reports"),
        )
    )


def _find_candidate_tables(queries: DataFrame) -> DataFrame:
    """Pair each column reference with its candidate tables; add a null-reference row per table."""
    is_candidate = """
        CASE
            WHEN mention IS NULL THEN item IS NULL
            WHEN mention.qualifier IS NULL OR NOT is_settled THEN true
            ELSE mention.qualifier = coalesce(nullif(get(short_names, n), ''), tables[n].table_name)
        END"""
    table_indexes = f"filter(transform(tables, (table, n) -> n), n -> {is_candidate})"
    return (
        queries.selectExpr("*", "inline_outer(array_append(mentions, NULL))")
        .where("is_settled IS NOT FALSE OR mention.is_star IS NOT TRUE")
        .withColumn("item", F.expr("if(is_settled, item, NULL)"))
        .withColumn("table_number", F.explode_outer(F.expr(table_indexes)))
        .withColumn("table", F.get("tables", "table_number"))
        .select("*", "table.*", "mention.*")
        .drop("mentions", "tables", "table", "short_names")
    )


def _resolve_candidates(candidates: DataFrame) -> DataFrame:
    """Resolve each reference to the candidate tables that have the column, or to all if none do."""
    by_query = Window.partitionBy(*QUERY_KEY)
    is_listed = "nvl(array_contains(columns, name), is_settled)"
    has_column = f"table_number IS NOT NULL AND (is_star OR {is_listed})"
    match_count = F.count_if("has_it").over(
        Window.partitionBy(*QUERY_KEY, "item", "mention")
    )
    is_output_alias = (
        "holders = 0 AND qualifier IS NULL AND array_contains(aliases, name)"
    )
    table_ref_count = F.count("mention").over(
        Window.partitionBy(*QUERY_KEY, "table_number")
    )
    status = """
        CASE
            WHEN is_settled IS NULL THEN 'not_literal'
            WHEN is_output THEN 'derived'
            WHEN table_number IS NOT NULL AND status <> 'ok' THEN status
            WHEN NOT is_settled OR is_star AND columns IS NULL THEN 'unsettled'
            WHEN mention IS NULL THEN if(item IS NULL, 'ok', 'constant')
            WHEN holders = 0 THEN 'unknown_column'
            WHEN holders > 1 AND NOT (is_star OR array_contains(join_keys, name)) THEN 'ambiguous'
            ELSE 'ok'
        END"""
    output_window = by_query.orderBy(
        F.asc_nulls_last("item"), F.expr("if(is_star, table_number, 0)"), "nth"
    )
    return (
        candidates.repartition(*QUERY_KEY)
        .withColumn("has_it", F.expr(has_column))
        .withColumn("holders", match_count)
        .withColumn("is_output", F.expr(f"({is_output_alias}) IS TRUE"))
        .where("mention IS NULL OR has_it OR is_settled AND holders = 0")
        .where("item IS NOT NULL OR NOT is_output")
        .withColumn(
            "is_unread", F.col("table_number").isNotNull() & (table_ref_count == 0)
        )
        .where(
            "item IS NOT NULL OR mention IS NOT NULL OR is_unread OR is_settled IS NOT TRUE"
        )
        .withColumn("read", F.expr("if(is_star, columns, array(name))"))
        .selectExpr("*", "posexplode_outer(read) AS (nth, column_name)")
        .select(
            *QUERY_KEY,
            F.when(F.isnotnull("item"), F.dense_rank().over(output_window)).alias(
                "output_position"
            ),
            F.expr(
                "nvl2(item, if(is_star, nvl(column_name, '*'), title), NULL) AS output_name"
            ),
            *(F.when(~F.col("is_output"), F.col(key)).alias(key) for key in TABLE_KEY),
            "column_name",
            F.expr(status).alias("status"),
        )
        .distinct()
    )
