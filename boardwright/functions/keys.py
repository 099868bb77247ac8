"""Expressions for parsing integer keys and report ids from strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def try_parse_key(text: Column | str) -> Column:
    """Parse a plain decimal string as a bigint, rounding half away from zero; null if invalid."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_NUMBER_PATTERN),
        trimmed.try_cast("decimal(38,0)").try_cast("bigint"),
    )


def parse_key(text: Column) -> Column:
    """Like :func:`try_parse_key`, but an invalid key fails the job instead of dropping a row."""
    return _raise_if_unparsed(try_parse_key(text), text, "not a 64-bit key")


def try_parse_uuid(text: Column) -> Column:
    """Return the UUID in lowercase, or null if it is malformed."""
    return F.when(text.rlike(_UUID_PATTERN), F.lower(text))


def parse_uuid(text: Column) -> Column:
    """Like :func:`try_parse_uuid`, but a malformed id fails the job."""
    return _raise_if_unparsed(try_parse_uuid(text), text, "not a UUID")


def name_based_uuid(name: Column) -> Column:
    """Generate a name-based (version 3) UUID, which is deterministic across task retries."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def _raise_if_unparsed(parsed: Column, text: Column, error_prefix: str) -> Column:
    message = F.concat(F.lit(f"{error_prefix}: '"), text, F.lit("'"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(message)))
