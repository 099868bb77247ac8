"""Expressions for extracting embedded SQL and shared table references from report source code."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

TABLE_NAME_PATTERN = r'"\w+"\."\w+"\."\w+"'

# The function that report source code calls to run a query.
QUERY_FUNCTION_NAME = "useRows"

_COMMENT_PATTERN = r"//.*|/\*[\s\S]*?\*/"
_WHITESPACE_OR_COMMENT_PATTERN = rf"(?:\s|{_COMMENT_PATTERN})*+"
_STRING_PATTERN = r""""(?:[^"\\\n]++|\\\r?[\s\S])*+"|'(?:[^'\\\n]++|\\\r?[\s\S])*+'"""
_TEMPLATE_TEXT_PATTERN = r"(?:[^`\\$]++|\\[\s\S]|\$(?!\{))*+"
_QUERY_CALL_PATTERN = (
    rf"(?<![\w$]|function ){QUERY_FUNCTION_NAME}\s*(?:<[^()]*>)?\({_WHITESPACE_OR_COMMENT_PATTERN}"
    rf"(?:({_STRING_PATTERN}|`{_TEMPLATE_TEXT_PATTERN}`){_WHITESPACE_OR_COMMENT_PATTERN}[,)])?"
)
# An unmatched backtick must not pair with a query's opening backtick.
_NON_QUERY_TEMPLATE_PATTERN = (
    rf"`(?:(?!{QUERY_FUNCTION_NAME}\s*\(\s*`)(?:[^`\\]|\\[\s\S]))*+`"
)
# The one-character lookahead avoids trying every alternative at most positions in the source.
_CALL_OR_TEXT_PATTERN = rf"""(?=[{QUERY_FUNCTION_NAME[0]}/"'`])(?:({_QUERY_CALL_PATTERN})|{_COMMENT_PATTERN}|{_STRING_PATTERN}|{_NON_QUERY_TEMPLATE_PATTERN})"""
_TEXT_OR_ESCAPE_PATTERN = r"[^\\]++|(?:\\u\p{XDigit}{4}|\\x\p{XDigit}{2})++|\\[\s\S]"

_INTERVAL_UNIT_PATTERN = r"(?:year|month|day|hour|minute|second)s?\b"
_FRAME_BOUND_PATTERN = (
    r"(?:current\s+row|(?:unbounded|\d+)\s+(?:preceding|following))\b"
)
_SQL_TOKEN_PATTERNS = (
    r"--.*|/\*[\s\S]*?\*/",
    TABLE_NAME_PATTERN,
    r"""(?:'[^']*+')++|(?:"[^"]*+")++""",
    rf"(?:date|timestamp)\s*'[\d :.-]+'|interval\s*(?:'\d+ {_INTERVAL_UNIT_PATTERN}'|(?:'\d+'|\s\d+)\s+{_INTERVAL_UNIT_PATTERN})",
    r"(?:order|group|partition)\s+by\b|nulls\s+(?:first|last)\b",
    rf"(?:rows|range)\s+(?:between\s+{_FRAME_BOUND_PATTERN}\s+and\s+)?{_FRAME_BOUND_PATTERN}",
    r"(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?\w*|[\p{L}\w]+",
    r"::|[<>=!]+|\|\||//|\*\*|->|\S",
)


def ascii_lower(name: Column | str) -> Column:
    """Lowercase only the letters A to Z, matching how SQL compares identifiers."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def extract_embedded_queries(source: Column | str) -> Column:
    """Extract the SQL argument of each query call, in order; null where it isn't a plain literal.

    Calls inside comments or strings are ignored.
    """
    calls = _find_all(source, _CALL_OR_TEXT_PATTERN, 1)
    literals = F.transform(
        F.array_remove(calls, ""),
        lambda call: F.regexp_extract(call, _QUERY_CALL_PATTERN, 1),
    )
    return F.transform(
        literals, lambda literal: F.when(literal != "", _unquote_literal(literal))
    )


def tokenize_sql(sql: Column | str) -> Column:
    """Split a query into identifiers, literals, keyword phrases and symbols.

    Comments and a trailing ``;`` are dropped.
    """
    matches = _find_all(sql, rf"(?i)(?=\S)(?:{'|'.join(_SQL_TOKEN_PATTERNS)})")
    tokens = F.filter(
        matches, lambda token: ~token.startswith("--") & ~token.startswith("/*")
    )

    def drop_trailing_semicolon(token_array: Column) -> Column:
        has_semicolon = F.try_element_at(token_array, F.lit(-1)).eqNullSafe(";")
        return F.slice(token_array, 1, F.size(token_array) - has_semicolon.cast("int"))

    return F.transform(F.array(tokens), drop_trailing_semicolon)[0]


def is_table_name(token: Column) -> Column:
    """Check whether a token from :func:`tokenize_sql` has the form ``"alias"."schema"."table"``."""
    return token.startswith('"') & token.rlike(rf"\A{TABLE_NAME_PATTERN}\z")


def extract_table_names(text: Column | str) -> Column:
    """Extract every ``"alias"."schema"."table"`` reference, in order and lowercased."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(TABLE_NAME_PATTERN), 0), F.lower
    )


def extract_table_alias(name: Column) -> Column:
    """Extract the alias from ``"alias"."schema"."table"``."""
    return _extract_name_part(name, 1)


def extract_unqualified_table(name: Column) -> Column:
    """Extract the table name from ``"alias"."schema"."table"``."""
    return _extract_name_part(name, 3)


def resolve_declared_table(
    name: Column, resources: Column | str = "required_resources"
) -> Column:
    """Split a lowercase table name into parts and look up the ``url`` declared for its alias.

    Uses the first resource with that alias, ignoring ASCII case. ``declared`` is true on a match.
    """
    alias = extract_table_alias(name)
    resource = F.get(
        F.filter(resources, lambda entry: ascii_lower(entry["alias"]) == alias), 0
    )
    return F.struct(
        alias.alias("alias"),
        _extract_name_part(name, 2).alias("schema_name"),
        extract_unqualified_table(name).alias("table_name"),
        resource["url"].alias("url"),
        resource.isNotNull().alias("declared"),
    )


def _extract_name_part(name: Column, position: int) -> Column:
    """Extract the unquoted identifier at the 1-based ``position`` of a qualified name."""
    return F.substring_index(F.substring_index(name, '"', 2 * position), '"', -1)


def _unquote_literal(literal: Column) -> Column:
    """Strip the quotes from a string or template literal and decode its escape sequences."""

    def unescape(segment: Column) -> Column:
        as_json = F.concat(
            F.lit('["'), F.replace(segment, F.lit(r"\x"), F.lit(r"\u00")), F.lit('"]')
        )
        return (
            F.when(~segment.startswith("\\"), segment)
            .when(
                segment.rlike(r"\A.[bfnrtux]"),
                F.nvl(F.get_json_object(as_json, "$[0]"), segment),
            )
            .otherwise(F.regexp_replace(segment, r"\A.\n?", ""))
        )

    body = F.regexp_replace(literal, r"(?s)\A.|.\z|\r(?=\n)", "")
    return F.array_join(
        F.transform(_find_all(body, _TEXT_OR_ESCAPE_PATTERN), unescape), ""
    )


def _find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)
