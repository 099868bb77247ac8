"""Explode SQL queries into one row per token for other operators to filter, group and join.

This is not a parser: tokens are classified by their neighbours and parenthesis depth. Callers
accept a short allowlist of simple constructs and flag any query that uses something else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boardwright.functions.report_sql import ascii_lower, is_table_name

# The keywords and symbols of a single SELECT over joined tables.
BASIC_KEYWORDS = (
    "all and as asc between case current_date desc distinct else end false from full having in"
    " inner is join left like limit not null offset on or outer right select then true using when"
    " where"
).split()
BASIC_SYMBOLS = "( ) , . :: + - * / % || = <> != < <= > >=".split()

# Keywords for set operations, subqueries and CTEs.
NESTING_KEYWORDS = "except exists intersect union with".split()

# Other keywords of either dialect, which must not be classified as identifiers.
_OTHER_KEYWORDS = (
    "anti any array asof at by collate cross current_time current_timestamp current_user div escape"
    " fetch glob ilike interval into isnull lambda lateral natural notnull pivot positional qualify"
    " recursive rlike semi session_user similar some table tablesample unpivot user values window"
).split()


def explode_sql_tokens(queries: DataFrame) -> DataFrame:
    """Wrap the ``tokens`` of each ``query_id`` in parentheses and return one row per token.

    - ``word`` is the lowercase token, and ``name`` is ``word`` without enclosing double quotes.
    - ``level`` is the nesting depth. A parenthesis belongs to the level it opens or closes.
    - ``caller`` is the word before the innermost ``(``, and ``clause`` the latest clause within it.
    - ``kind`` is ``table``, ``text``, ``constant``, ``keyword`` or ``symbol``. For identifiers it
      is ``function``, ``qualifier``, ``type``, ``alias`` or ``column``.
    """
    word, kind = F.col("word"), F.col("kind")
    tokens = F.concat(F.lit(["("]), "tokens", F.lit([")"]))
    lowered = ascii_lower("token")
    is_keyword = (
        word.isin(BASIC_KEYWORDS + NESTING_KEYWORDS + _OTHER_KEYWORDS)
        & ~token_at_offset(-1).isin(".", "as")
        | word.isin("over", "filter")
        & (token_at_offset(-1) == ")")
        & (token_at_offset(1) == "(")
        | word.rlike(r"\A\w+ ")
    )
    lexical_kind = (
        F.when(is_table_name(word), "table")
        .when(word.rlike(r"(?s)\A'."), "text")
        .when(word.rlike(r"\A(\.?\d|(date|timestamp|interval)[ '])"), "constant")
        .when(
            is_keyword & ~(word.isin("left", "right") & (token_at_offset(1) == "(")),
            "keyword",
        )
        .when(word.rlike(r'(?s)\A([\p{L}_]|".)'), "name")
        .otherwise("symbol")
    )
    open_count = F.count_if(word == "(").over(running_token_window())
    close_count = F.count_if(word == ")").over(running_token_window(last=-1))
    follows_value = token_at_offset(-1, "kind").isin(
        "name", "table", "text", "constant"
    ) | token_at_offset(-1).isin(")", "end", "null", "true", "false", "current_date")
    is_type_name = (token_at_offset(-1) == "::") | (
        token_at_offset(1, "kind") == "text"
    )
    is_type_name |= F.col("caller").isin("cast", "try_cast") & (
        token_at_offset(-1) == "as"
    )
    is_type_name |= (F.col("caller") == "extract") & (token_at_offset(-1) == "(")
    resolved_kind = (
        F.when(kind != "name", kind)
        .when(is_type_name, "type")
        .when(token_at_offset(1) == "(", "function")
        .when(token_at_offset(1) == ".", "qualifier")
        .when((token_at_offset(-1) == "as") | follows_value, "alias")
        .otherwise("column")
    )
    unquoted = F.replace(
        F.regexp_replace(word, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return (
        queries.repartition("query_id")
        .select("query_id", F.posexplode(tokens).alias("place", "token"))
        .withColumn(
            "word",
            F.when(lowered.rlike(r"\A\W"), lowered).otherwise(
                _normalize_whitespace(lowered)
            ),
        )
        .withColumns(
            {
                "kind": lexical_kind,
                "level": open_count - close_count,
                "before": token_at_offset(-1),
            }
        )
        .withColumn(
            "caller",
            last_where(word == "(", "before").over(running_token_window("level")),
        )
        .withColumn(
            "clause",
            last_where(starts_clause(), "word").over(
                running_token_window("level", last=-1)
            ),
        )
        .withColumns({"kind": resolved_kind, "name": unquoted})
        .drop("before")
    )


def starts_clause() -> Column:
    """Check whether a token is an opening parenthesis or starts a clause or window frame."""
    pattern = r"\(|select|from|where|having|limit|offset|\w+ by|(rows|range) .*"
    return F.col("word").rlike(rf"\A({pattern})\z")


def token_at_offset(offset: int, column: str = "word") -> Column:
    """Return ``column`` of the token at a relative ``offset``, or ``""`` if out of bounds."""
    return F.lead(column, offset, "").over(
        Window.partitionBy("query_id").orderBy("place")
    )


def running_token_window(
    *partition_cols: str, last: int = Window.currentRow
) -> WindowSpec:
    """Return a running window per query and ``partition_cols``, ending at row offset ``last``."""
    window = Window.partitionBy("query_id", *partition_cols).orderBy("place")
    return window.rowsBetween(Window.unboundedPreceding, last)


def last_where(condition: Column, column: str) -> Column:
    """Return the last non-null ``column`` value among a window's tokens that meet ``condition``."""
    return F.last(F.when(condition, F.col(column)), ignorenulls=True)


def collect_in_token_order(value: Column) -> Column:
    """Aggregate a group's non-null values into an array sorted by token position."""
    indexed_value = F.when(value.isNotNull(), F.struct("place", value.alias("value")))
    return F.sort_array(F.collect_list(indexed_value))["value"]


def _normalize_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"\s+", " ")
