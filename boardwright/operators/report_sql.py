"""Extract SQL queries from published reports and validate them against shared tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.functions.report_sql import (
    ascii_lower,
    resolve_declared_table,
    extract_embedded_queries,
    is_table_name,
    tokenize_sql,
)
from boardwright.operators.joins import lookup_join

QUERY_KEY = ["id", "query_number"]
TABLE_KEY = ["url", "schema_name", "table_name"]


def extract_report_queries(registry: DataFrame) -> DataFrame:
    """Return one row per query call, with ``query_number`` and the :func:`with_tokens` columns."""
    queries = F.posexplode(extract_embedded_queries("content")).alias("index", "sql")
    query_calls = registry.select("id", "required_resources", queries)
    return with_tokens(
        query_calls.withColumn("query_number", F.col("index") + 1).drop("index")
    )


def with_tokens(queries: DataFrame) -> DataFrame:
    """Tokenize ``sql`` into ``tokens`` and add the referenced ``tables`` with their shares.

    Both columns are null when ``sql`` is null, i.e. when the report builds its SQL at runtime.
    """
    table_names = F.filter("tokens", is_table_name)
    # Use a generator: unlike a projection, it isn't inlined into every expression that uses it.
    return queries.withColumn(
        "tokens", F.explode(F.array(tokenize_sql("sql")))
    ).withColumn(
        "tables",
        F.transform(table_names, lambda name: resolve_declared_table(F.lower(name))),
    )


def with_lowercase_names(df: DataFrame) -> DataFrame:
    """Lowercase the ASCII letters in ``schema_name`` and ``table_name``."""

    def to_lowercase(col_name: str) -> Column:
        """Use the built-in ``lower`` for ASCII values, where it is equivalent and much faster."""
        is_ascii = F.octet_length(col_name) == F.length(col_name)
        return F.when(is_ascii, F.lower(col_name)).otherwise(ascii_lower(col_name))

    return df.withColumns(
        {name: to_lowercase(name) for name in ("schema_name", "table_name")}
    )


def normalize_share_tables(share_tables: DataFrame) -> DataFrame:
    """Return the distinct tables of each share, with lowercase names."""
    return with_lowercase_names(share_tables).select(TABLE_KEY).distinct()


def offered_columns(share_columns: DataFrame) -> DataFrame:
    """Collect each table's distinct lowercase column names into ``columns``, sorted by position."""
    column = F.struct(
        "position", "column_name", ascii_lower("column_name").alias("name")
    )
    col_names = F.array_distinct(F.sort_array(F.collect_list(column))["name"])
    return (
        with_lowercase_names(share_columns)
        .groupBy(TABLE_KEY)
        .agg(col_names.alias("columns"))
    )


def with_table_status(tables: DataFrame, share_tables: DataFrame) -> DataFrame:
    """Add a validation ``status`` to rows that have the fields of ``resolve_declared_table``.

    The table catalog is never broadcast. Its files compress so well that Spark's size estimate
    stays small even when the data no longer fits in memory.
    """
    catalog = normalize_share_tables(share_tables).withColumn(
        "table_exists", F.lit(True)
    )
    shares = (
        share_tables.select("url").distinct().withColumn("share_exists", F.lit(True))
    )
    status = (
        F.when(F.col("table_exists"), "ok")
        .when(F.col("share_exists"), "unknown_table")
        .when(F.col("declared"), "unknown_share")
        .otherwise("undeclared_alias")
    )
    return (
        lookup_join(tables, shares.hint("merge"), ["url"])
        .transform(lookup_join, catalog.hint("merge"), TABLE_KEY)
        .withColumn("status", status)
        .drop("declared", "share_exists", "table_exists")
    )
