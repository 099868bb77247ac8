"""Extract candidate column references from queries, to be joined with shared tables' columns.

Column lineage is only resolved (``is_settled``) for a single SELECT over joined tables, where a
reference's position determines its output column. For other queries, only the names are collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.functions.report_sql import is_table_name
from boardwright.operators.sql_words import (
    BASIC_KEYWORDS,
    BASIC_SYMBOLS,
    collect_in_token_order,
    last_where,
    token_at_offset,
    running_token_window,
    explode_sql_tokens,
    starts_clause,
)


def to_query_templates(queries_df: DataFrame) -> DataFrame:
    """Replace table names in ``tokens`` with a placeholder and hash the result as ``query_id``.

    Previews, copies and reports that run the same query on different tables share one template.
    """
    masked_tokens = F.transform(
        "tokens",
        lambda token: F.when(is_table_name(token), '"t"."t"."t"').otherwise(token),
    )
    has_select = F.exists("tokens", lambda token: F.lower(token) == "select")
    tokens = F.when(has_select, masked_tokens).otherwise(
        F.concat(F.lit(["select", "*"]), masked_tokens)
    )
    templates_df = queries_df.withColumn("tokens", tokens)
    return templates_df.withColumn("query_id", F.sha2(F.to_json("tokens"), 256))


def extract_column_references(templates_df: DataFrame) -> DataFrame:
    """Extract column references, returning one row per distinct template.

    Each row has ``is_settled`` (whether lineage can be resolved), ``short_names`` (table aliases,
    with an empty string for an unaliased table), ``aliases`` (output aliases), ``join_keys`` (USING
    columns) and ``mentions`` (column references). Each reference has a ``name`` or star, an optional
    ``qualifier``, and the position (``item``) and output name (``title``) of its select list item.
    An item that references no column has a single null mention.
    """
    token = F.col("word")
    kind = F.col("kind")
    item = F.col("item")
    is_top_level = F.col("level") == 1
    is_star = (token == "*") & token_at_offset(-1).isin(
        "select", "distinct", "all", ",", "."
    )
    reference = F.struct(
        F.when(token_at_offset(-1) == ".", token_at_offset(-2, "name")).alias(
            "qualifier"
        ),
        F.col("name"),
        is_star.alias("is_star"),
    )
    table_alias = (
        F.when(token_at_offset(1, "kind") == "alias", token_at_offset(1, "name"))
        .when(token_at_offset(1) == "as", token_at_offset(2, "name"))
        .otherwise("")
    )
    in_select_list = (
        last_where(is_top_level & starts_clause(), "word").over(running_token_window())
        == "select"
    )
    is_separator = is_top_level & token.isin("select", "distinct", "all", ",", ")")
    comma_count = F.count_if(
        is_top_level & (token == ",") & (F.col("clause") == "select")
    ).over(running_token_window())
    tokens_df = explode_sql_tokens(templates_df).withColumns(
        {
            "item": F.when(in_select_list & ~is_separator, comma_count + 1),
            "mention": F.when((kind == "column") | is_star, reference),
            "short_name": F.when(kind == "table", table_alias),
            "is_plain": _is_simple_select_token(is_star),
            "is_star": is_star,
        }
    )

    output_alias = F.max(
        F.when((kind == "alias") & is_top_level & item.isNotNull(), F.col("name"))
    )
    is_bare_column = F.bool_and(kind.isin("column", "qualifier") | (token == "."))
    joined_tokens = F.array_join(collect_in_token_order(token), " ")
    expression = F.regexp_replace(joined_tokens, r" ?(::|[(.]) ?| ([),])", "$1$2")
    items_df = tokens_df.groupBy("query_id", "item").agg(
        F.coalesce(
            output_alias, F.when(is_bare_column, F.max("mention.name")), expression
        ).alias("title"),
        output_alias.alias("alias"),
        F.collect_set("mention").alias("mentions"),
        collect_in_token_order(F.col("short_name")).alias("short_names"),
        F.collect_set(F.when(F.col("caller") == "using", F.col("mention.name"))).alias(
            "join_keys"
        ),
        F.bool_and("is_plain").alias("is_plain"),
        F.bool_or("is_star").alias("has_star"),
    )
    join_keys = F.flatten(F.collect_list("join_keys"))
    # USING changes star expansion by removing the duplicate join key columns.
    is_resolvable = F.bool_and("is_plain") & ~(
        F.bool_or("has_star") & (F.size(join_keys) > 0)
    )
    references = F.transform(
        F.expr("if(item IS NOT NULL AND size(mentions) = 0, array(NULL), mentions)"),
        lambda ref: F.struct(item, F.col("title"), ref.alias("mention")),
    )
    return items_df.groupBy("query_id").agg(
        is_resolvable.alias("is_settled"),
        F.flatten(F.collect_list("short_names")).alias("short_names"),
        F.collect_list("alias").alias("aliases"),
        join_keys.alias("join_keys"),
        F.flatten(F.collect_list(references)).alias("mentions"),
    )


def _is_simple_select_token(is_star: Column) -> Column:
    """Check whether a token is allowed in a single SELECT that reads only shared tables."""
    token = F.col("word")
    kind = F.col("kind")
    level = F.col("level")
    is_source = (
        (level == 1)
        & (F.col("clause") == "from")
        & token_at_offset(-1).isin("from", "join", ",")
    )
    return (
        F.when(F.col("place") == 1, token.isin("select", "from"))
        .when(is_source | (kind == "table"), is_source & (kind == "table"))
        .when(
            token.isin("select", "from"), (level == 1) | (F.col("caller") == "extract")
        )
        .when(token == ")", (level == 1) == (token_at_offset(1) == ""))
        .when(
            is_star,
            (level == 1)
            & (
                (token_at_offset(1, "kind") == "keyword")
                | token_at_offset(1).isin(",", ")")
            ),
        )
        .when(token == "distinct", token_at_offset(1) != "on")
        .when(
            kind == "keyword",
            token.isin(*BASIC_KEYWORDS, "over", "filter") | token.contains(" "),
        )
        .when(kind == "symbol", token.isin(BASIC_SYMBOLS))
        # Reject struct field access, method calls on values and column alias lists on tables.
        .when(
            kind == "qualifier",
            (token_at_offset(-1) != ".") & (token_at_offset(2, "kind") != "function"),
        ).otherwise(
            (kind != "function")
            | (token_at_offset(-1) != "as") & (token_at_offset(-1, "kind") != "table")
        )
        & ~((token == "from") & (token_at_offset(-1) == "distinct"))
    )
