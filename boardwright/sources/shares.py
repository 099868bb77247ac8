"""Shared databases, which reports attach under an alias and read as ``alias.schema.table``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from boardwright.sources.schemas import SCHEMAS
from boardwright.sources.tables import Source, is_folder, read_raw_table, read_table

DEFAULT_SCHEMA = "main"
SALES_SHARE_URL = "share:trade/core"
SALES_SHARE_ALIAS = "trade"

_THREE_PART_NAME = re.compile(r'"?(\w+)"?\."?(\w+)"?\."?(\w+)"?', re.ASCII)


@dataclass(frozen=True)
class Share:
    """A declared resource and the storage location of its tables."""

    url: str
    alias: str
    location: Source


def scan_table(spark: SparkSession, shares: Sequence[Share], name: str) -> DataFrame:
    """Read ``alias.schema.table`` from the first declared share with that alias."""
    share, schema, table = resolve_name(shares, name)
    return read_shared(spark, share.url, share.location, schema, table)


def resolve_name(shares: Sequence[Share], name: str) -> tuple[Share, str, str]:
    """The share, schema and table that ``alias.schema.table`` stands for.

    Names may be double-quoted, and their case doesn't matter.
    """
    match = _THREE_PART_NAME.fullmatch(name)
    if not match:
        raise ValueError(
            f"expected a name of the form alias.schema.table, not {name!r}"
        )
    alias, schema, table = (part.lower() for part in match.groups())
    for share in shares:
        if share.alias.lower() == alias:
            return share, schema, table
    raise LookupError(f"no share is declared under the alias {alias!r}")


def read_shared(
    spark: SparkSession, url: str, location: Source, schema: str, table: str
) -> DataFrame:
    """Read a table from a share. Schemas other than ``main`` are subfolders of the share's folder.

    The declared table schemas apply only to the sales share. Any other table is read with its
    stored schema, even if it has the same name as a sales table.
    """
    if (url, schema) == (SALES_SHARE_URL, DEFAULT_SCHEMA) and table in SCHEMAS:
        return read_table(spark, location, table)
    if schema != DEFAULT_SCHEMA:
        if not is_folder(location):
            raise LookupError(f"the share has no schema {schema!r}")
        location = f"{location}/{schema}"
    return read_raw_table(spark, location, table)


class SalesTables:
    """The four tables of the sales share, each resolved lazily on first access."""

    def __init__(self, spark: SparkSession, location: Source) -> None:
        self._spark = spark
        self._shares = [Share(SALES_SHARE_URL, SALES_SHARE_ALIAS, location)]

    @cached_property
    def orders(self) -> DataFrame:
        return self._scan("sales_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self._scan("order_details")

    @cached_property
    def products(self) -> DataFrame:
        return self._scan("products")

    @cached_property
    def categories(self) -> DataFrame:
        return self._scan("categories")

    def _scan(self, table: str) -> DataFrame:
        qualified_name = f"{SALES_SHARE_ALIAS}.{DEFAULT_SCHEMA}.{table}"
        return scan_table(self._spark, self._shares, qualified_name)
