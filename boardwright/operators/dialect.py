"""Translate the compatible subset of report SQL (DuckDB dialect) to Spark SQL.

Many valid constructs have different semantics in Spark, e.g. ``log``, ``concat``, ``^`` and
``dayofweek``. A query therefore runs only if every token is allowlisted here, and is flagged as
``unsupported`` otherwise. A few tokens are rewritten to their Spark equivalents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwright.functions.report_sql import (
    extract_unqualified_table,
    resolve_declared_table,
    is_table_name,
    extract_table_alias,
)
from boardwright.operators.report_sql import TABLE_KEY
from boardwright.operators.sql_words import (
    NESTING_KEYWORDS,
    BASIC_KEYWORDS,
    BASIC_SYMBOLS,
    collect_in_token_order,
    token_at_offset,
    explode_sql_tokens,
)

# Maps strftime format codes to Spark datetime patterns.
DATE_FORMAT_CODES = {
    "%Y": "yyyy",
    "%y": "yy",
    "%B": "MMMM",
    "%b": "MMM",
    "%m": "MM",
    "%d": "dd",
    "%A": "EEEE",
    "%a": "EEE",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
}

_SUPPORTED_FUNCTIONS = (
    "abs avg coalesce count day dense_rank max min month nullif rank round row_number strftime sum"
    " year"
).split()
_RENAMED_FUNCTIONS = {"unnest": "explode", "generate_series": "sequence"}
_PERIODS = "'year' 'quarter' 'month' 'week' 'day' 'hour' 'minute'".split()
_SEPARATE_PLAN_KEYWORDS = [
    "order by",
    *"limit offset over left right full union except intersect".split(),
]

# Spark's integer cast truncates fractions and rejects fractional strings. Report SQL rounds them.
_SPARK_CAST_TYPES = {
    "bigint": "DECIMAL(38, 0) :: BIGINT",
    "varchar": "STRING",
    "double": "DOUBLE",
}

VIEW_NAME_PATTERN = "shared_[0-9a-f]{32}"


def view_name(*table_key: Column | str) -> Column:
    """Return the view name for the table identified by URL, schema and table name."""
    return F.concat(F.lit("shared_"), F.md5(F.concat_ws("/", *table_key)))


def bind_to_views(queries: DataFrame) -> DataFrame:
    """Bind each entry of ``tables`` to a ``view`` named after its share, not the report's alias.

    Reports that run the same query on the same data then have the same ``tokens`` and ``query_id``.
    """

    def get_view_name(table: Column) -> Column:
        return view_name(*(table[field] for field in TABLE_KEY))

    def bind_token(token: Column) -> Column:
        table = resolve_declared_table(F.lower(token))
        name = F.format_string(
            '"%s"."view"."%s"', get_view_name(table), table["table_name"]
        )
        return F.when(is_table_name(token), name).otherwise(token)

    tables = F.transform(
        "tables", lambda table: table.withField("view", get_view_name(table))
    )
    bound = queries.withColumns(
        {"tokens": F.transform("tokens", bind_token), "tables": tables}
    )
    return bound.withColumn("query_id", F.sha2(F.to_json("tokens"), 256))


def translate_to_spark_sql(queries: DataFrame) -> DataFrame:
    """Translate each distinct bound query to a Spark SQL ``statement``.

    ``unsupported`` holds the first unsupported token, if any. Unless ``own_plan`` is true, a single
    plan can run the query against many tables at once.
    """
    error_token = F.when(F.col("word") == ")", F.col("caller")).otherwise(
        F.col("token")
    )
    return (
        explode_sql_tokens(queries)
        .select(
            "query_id",
            "place",
            _translate_token(),
            F.when(~_is_compatible_token(), error_token),
            _needs_separate_plan(),
        )
        .toDF("query_id", "place", "text", "offence", "own_plan")
        .groupBy("query_id")
        .agg(
            F.array_join(collect_in_token_order(F.col("text")), " ").alias("statement"),
            F.get(collect_in_token_order(F.col("offence")), 0).alias("unsupported"),
            F.bool_or("own_plan").alias("own_plan"),
        )
    )


def _needs_separate_plan() -> Column:
    """Check whether a token implies unnamed columns or ordering, or is unsuited to lateral joins."""
    word = F.col("word")
    precedes_table = token_at_offset(1, "kind") == "table"
    is_star = (
        (word == "*")
        & ~token_at_offset(-1, "kind").isin("column", "constant")
        & (token_at_offset(-1) != ")")
    )
    is_count_arg = (token_at_offset(-2) == "count") & (token_at_offset(-1) == "(")
    is_passthrough = (
        (token_at_offset(1) == "from")
        & (token_at_offset(2, "kind") != "table")
        & (token_at_offset(3) == ")")
    )
    starts_query = F.col("clause") != "select"
    in_expression = ~F.col("caller").isin("", "(", "from", "join", "as")
    is_grouped = F.bool_or(word == "group by").over(
        Window.partitionBy("query_id", "level")
    )
    has_joins = (
        F.count_if(F.col("kind") == "table").over(Window.partitionBy("query_id")) > 1
    )
    return (
        is_star & ~is_count_arg & ~is_passthrough
        | (word == "from")
        & starts_query
        & ~(precedes_table & (token_at_offset(2) == "select"))
        | (word == "select") & in_expression
        | word.isin("avg", "count", "max", "min", "sum") & has_joins & ~is_grouped
        | word.isin(_SEPARATE_PLAN_KEYWORDS)
        | (F.col("kind") != "table") & word.rlike(VIEW_NAME_PATTERN)
    )


def _is_compatible_token() -> Column:
    """Check whether a token is known to have the same semantics in DuckDB and Spark."""
    word = F.col("word")
    kind = F.col("kind")
    query_window = Window.partitionBy("query_id")
    # The engines differ in how they format floating-point numbers and how they round ties.
    has_floats = F.bool_or(word.rlike(r"\A(/|avg|double|[\d.]+e.*)\z")).over(
        query_window
    )
    # In addition, || has the same precedence as + and - only in Spark.
    is_concat_safe = ~has_floats & ~F.bool_or(word.isin("+", "-")).over(query_window)
    aliases = F.collect_set(F.when(kind == "alias", F.col("name"))).over(query_window)
    casts_literal_or_column = token_at_offset(-2).rlike(r"\A('|[\d.]+\z)") | (
        (token_at_offset(-2, "kind") == "column")
        & ~F.array_contains(aliases, token_at_offset(-2, "name"))
    )
    # Spark's sequence descends when start > stop, and steps differently from a month-end date.
    is_supported_series = (
        (token_at_offset(2) == "date_trunc") & token_at_offset(4).isin(_PERIODS[:3])
        | token_at_offset(2).rlike(r"\A(date|timestamp) ?'\d+-\d+-([01]\d|2[0-8])\b")
        | (
            token_at_offset(2).try_cast("bigint")
            <= token_at_offset(4).try_cast("bigint")
        )
        & (token_at_offset(5) == ")")
    )
    is_supported_format = token_at_offset(-1, "token").rlike(
        rf"\A'([^%]|{'|'.join(DATE_FORMAT_CODES)})*+\z"
    )
    is_compatible = (
        F.when(
            word == "like",
            token_at_offset(1).rlike(r"\A'[^\\]*\z") & (token_at_offset(2) != "||"),
        )
        .when(
            kind == "keyword",
            word.isin(BASIC_KEYWORDS + NESTING_KEYWORDS + ["over", "filter"]),
        )
        .when(
            (word == ")") & (F.col("caller") == "strftime"),
            is_supported_format & (token_at_offset(-2) == ","),
        )
        .when(
            kind == "symbol",
            word.isin(BASIC_SYMBOLS) & ((word != "||") | is_concat_safe),
        )
        .when(kind == "constant", word.rlike(r"\A([a-z].*|[\d.]+(e[+-]?\d+)?)\z"))
        .when(kind == "text", token_at_offset(1, "kind") != "text")
        .when(
            (kind == "type")
            & ~(word.isin(*_SPARK_CAST_TYPES) & (token_at_offset(-1) == "::")),
            False,
        )
        .when(
            kind == "type", (word == "double") | ~has_floats | casts_literal_or_column
        )
        .when(kind != "function", ~word.contains("${"))
        .when(word == "date_trunc", token_at_offset(2).isin(_PERIODS))
        .when(
            word == "unnest",
            (token_at_offset(2) == "generate_series") & (F.col("clause") == "select"),
        )
        .when(
            word == "generate_series",
            (token_at_offset(-2) == "unnest") & is_supported_series,
        )
        .otherwise(word.isin(_SUPPORTED_FUNCTIONS))
    )
    is_multiword_keyword = (kind == "keyword") & word.contains(" ")
    return F.coalesce(is_compatible | is_multiword_keyword, F.lit(False))


def _translate_token() -> Column:
    """Translate a token to Spark SQL, defaulting any ORDER BY item it terminates to NULLS LAST."""
    token = F.col("token")
    word = F.col("word")
    kind = F.col("kind")

    def map_token(replacements: dict[str, str]) -> Column:
        mapping = F.create_map(
            *(F.lit(part) for pair in replacements.items() for part in pair)
        )
        return F.coalesce(F.try_element_at(mapping, word), token)

    def requote(
        old_quote: str, new_quote: str, escape_pattern: str, replacement: str
    ) -> Column:
        unquoted = F.replace(
            F.regexp_replace(token, r"(?s)\A.|.\z", ""),
            F.lit(2 * old_quote),
            F.lit(old_quote),
        )
        return F.concat(
            F.lit(new_quote),
            F.regexp_replace(unquoted, escape_pattern, replacement),
            F.lit(new_quote),
        )

    has_alias = (token_at_offset(1) == "as") | (token_at_offset(1, "kind") == "alias")
    precedes_avg_arg = (
        (F.col("caller") == "avg")
        & word.isin("(", "distinct")
        & (token_at_offset(1) != "distinct")
    )
    translated = (
        F.when((token_at_offset(-1) == "") | (token_at_offset(1) == ""), "")
        .when((kind == "table") & has_alias, extract_table_alias(word))
        .when(
            kind == "table",
            F.format_string(
                "%s AS `%s`", extract_table_alias(word), extract_unqualified_table(word)
            ),
        )
        .when(kind == "text", requote("'", "'", r"[\\'{]", r"\\$0"))
        .when(word.startswith('"'), requote('"', "`", "`", "``"))
        .when(kind == "type", map_token(_SPARK_CAST_TYPES))
        .when(kind == "function", map_token(_RENAMED_FUNCTIONS))
        # Division and avg must return doubles, even for decimal inputs.
        .when(word == "/", "* 1D /")
        .when(precedes_avg_arg, F.concat(token, F.lit(" 0D +")))
        .otherwise(token)
    )
    # Spark defaults to NULLS FIRST in ascending sorts, which also affects limits and windows.
    ends_sort_item = word.rlike(r"\A([,)]|limit|offset|(rows|range) .*)\z")
    needs_nulls_last = (
        (F.col("clause") == "order by")
        & ends_sort_item
        & ~token_at_offset(-1).startswith("nulls ")
    )
    return F.concat_ws(" ", F.when(needs_nulls_last, "NULLS LAST"), translated)
