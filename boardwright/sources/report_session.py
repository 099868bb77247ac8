"""An isolated Spark session for report SQL that restricts each query to its declared shares."""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.operators.dialect import (
    DATE_FORMAT_CODES,
    VIEW_NAME_PATTERN,
    bind_to_views,
    translate_to_spark_sql,
)
from boardwright.operators.report_sql import TABLE_KEY, with_tokens
from boardwright.sources.shares import Share, read_shared
from boardwright.sources.tables import Source
from boardwright.sources.task_sizes import transfer_to_session, clone_session

# Column holding the name of the view that a hosted row belongs to.
HOSTED_VIEW = "_view"

# Maximum number of idle views to cache. Each holds a file listing and a copy of all settings.
IDLE_VIEWS = 200

_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.decimalOperations.allowPrecisionLoss": "false",
    # Report authors don't tune their joins, so split skewed keys even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# On small tables, broadcasting and whole-stage codegen take longer than the query itself.
_SMALL_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
    # Otherwise unioned queries would all run in a single task.
    "spark.sql.unionOutputPartitioning": "false",
    # Row counts are already known, whereas Spark estimates join size as the product of its inputs.
    "spark.sql.maxSinglePartitionBytes": str(2**63 - 1),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
}

_SCRIPT_TRANSFORM_PATTERN = re.compile(
    r"^[ :+-]*'?ScriptTransformation\b", re.MULTILINE
)
_CONVERSION_PATTERN = re.compile(r":: (DECIMAL|STRING)|\|\|")
_RELATION_PATTERN = re.compile(
    r"^[ :+-]*'UnresolvedRelation \[(.*?)\], ", re.MULTILINE | re.DOTALL
)


class SharedTable(NamedTuple):
    """A table in a share, with the ``view`` name used to query it and its listed columns.

    For a hosted table, ``files`` optionally restricts the scan to the given URIs.
    """

    view: str
    url: str
    schema_name: str
    table_name: str
    columns: Sequence[str] | None = None
    files: Sequence[str] | None = None


class ForbiddenStatementError(ValueError):
    """Raised when a statement accesses anything outside its report's declared shares."""


class UnsupportedStatementError(ValueError):
    """Raised when a statement may be valid but could have different semantics in Spark."""


class ReportSession:
    """Runs queries over shares without modifying the parent session's settings or views.

    Tables are read from their share's location in ``mounts``, falling back to ``hosted_rows``,
    which holds the rows of many shares. With ``small_tables``, each hosted table is coalesced to
    one partition to avoid shuffles. Instances are thread-safe.
    """

    def __init__(
        self,
        parent: SparkSession,
        mounts: Mapping[str, Source],
        hosted_rows: DataFrame | None = None,
        small_tables: bool = False,
    ) -> None:
        self._parent = parent
        self._mounts = mounts
        self._small_tables = small_tables
        self._float_columns: dict[str, list[str]] = {}
        self._readers: Counter[str] = Counter()
        self._attaching = Lock()
        overrides = _SMALL_TABLE_SETTINGS if small_tables else {}
        self.spark = clone_session(parent, {**_SETTINGS, **overrides})
        self._parser = self.spark._jsparkSession.sessionState().sqlParser()
        self._hosted_rows = (
            None
            if hosted_rows is None
            else transfer_to_session(hosted_rows, self.spark)
        )
        self._define_strftime()

    def query(self, statement: str, tables: Sequence[SharedTable]) -> DataFrame:
        """Validate and run a Spark SQL query that may read only the given ``tables``."""
        parsed_plan = self._parser.parseQuery(statement).toString()
        if _SCRIPT_TRANSFORM_PATTERN.search(parsed_plan):
            raise ForbiddenStatementError("reports may not run scripts")
        for name in set(_RELATION_PATTERN.findall(parsed_plan)) - {
            table.view for table in tables
        }:
            # Any remaining relation must be a CTE defined by the query itself.
            may_be_cte = re.fullmatch(r"(?i)(?!shared_\w{32})\w+", name)
            if not may_be_cte or self.spark.catalog.tableExists(name):
                raise ForbiddenStatementError(
                    f"{name.replace(', ', '.')} is in no declared share"
                )
        with self._attached(tables) as float_columns:
            for column in float_columns:
                if (
                    _CONVERSION_PATTERN.search(statement)
                    and column.lower() in statement.lower()
                ):
                    raise UnsupportedStatementError(
                        f"a cast beside the floating-point column {column}"
                    )
            result = self.spark.sql(statement)
        if any("interval" in dtype for _name, dtype in result.dtypes):
            raise UnsupportedStatementError(
                "an interval, such as a difference of dates, as a result"
            )
        return result

    def query_each(
        self, statements: Sequence[str], tables: Sequence[SharedTable]
    ) -> DataFrame:
        """Run many statements in one plan, returning each ``row`` with its statement's ``number``.

        The statements may differ only in their hosted tables, which must agree on the referenced
        columns, and none may require its ``own_plan``. The common query is lateral-joined to the
        statement indexes.
        """
        tables_by_view = {table.view: table for table in tables}
        statement_tables = [
            [tables_by_view[view] for view in re.findall(VIEW_NAME_PATTERN, sql)]
            for sql in statements
        ]
        first_result = self.query(statements[0], statement_tables[0])
        # Use an unguessable view name so that no statement can read another's rows through it.
        name = f"each_{uuid.uuid4().hex}"
        subqueries = (
            _numbered_table_subquery(name, table_group, statements[0])
            for table_group in zip(*statement_tables)
        )
        body = re.sub(VIEW_NAME_PATTERN, lambda _match: next(subqueries), statements[0])
        files = sorted({file for table in tables for file in table.files})
        self._hosted_in(files).coalesce(1).createTempView(name)
        try:
            result = self.spark.sql(
                f"SELECT int({name}_wanted) AS number, struct(result.*) AS row"
                f" FROM range(0, {len(statements)}, 1, 1) AS {name}_numbers({name}_wanted),"
                f" LATERAL (SELECT /*+ COALESCE(1) */ * FROM ({body})) AS result"
            )
        finally:
            self.spark.catalog.dropTempView(name)
        if (
            result.schema["row"].dataType.simpleString()
            != first_result.schema.simpleString()
        ):
            raise UnsupportedStatementError("other columns within a lateral join")
        return result

    @contextmanager
    def _attached(self, tables: Sequence[SharedTable]) -> Iterator[list[str]]:
        """Pin the tables' views while the block runs, and yield their floating-point columns."""
        ref_counts = Counter(table.view for table in tables)
        with self._attaching:
            self._readers += ref_counts
        try:
            yield [column for table in tables for column in self._attach(table)]
        finally:
            with self._attaching:
                self._readers -= ref_counts
                idle_views = [
                    view
                    for view in reversed(self._float_columns)
                    if view not in self._readers
                ]
                for view in idle_views[IDLE_VIEWS:]:
                    self.spark.catalog.dropTempView(view)
                    del self._float_columns[view]

    def _attach(self, table: SharedTable) -> list[str]:
        """Register the table's temp view if needed, and return its floating-point columns."""
        if table.view not in self._float_columns:
            df = self._rows_of(table)
            float_columns = [
                name for name, dtype in df.dtypes if dtype in ("float", "double")
            ]
            with self._attaching:
                if table.view not in self._float_columns:
                    df.createTempView(table.view)
                    self._float_columns[table.view] = float_columns
        return self._float_columns[table.view]

    def _rows_of(self, table: SharedTable) -> DataFrame:
        _view, url, schema, name, columns, files = table
        if url in self._mounts:
            mounted_df = read_shared(self._parent, url, self._mounts[url], schema, name)
            return transfer_to_session(mounted_df, self.spark)
        if not columns:
            raise LookupError(f"{url} lists no columns for {schema}.{name}")
        df = self._hosted_rows if files is None else self._hosted_in(files)
        matches_table = (
            (df.url == url) & (df.schema_name == schema) & (df.table_name == name)
        )
        table_df = df.where(matches_table).select(*columns)
        # Spark underestimates column-pruned compressed scans and would broadcast millions of rows.
        return table_df.coalesce(1) if self._small_tables else table_df.hint("merge")

    def _hosted_in(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return self._hosted_rows.limit(0)
        return self.spark.read.schema(self._hosted_rows.schema).parquet(
            *map(unquote, files)
        )

    def _define_strftime(self) -> None:
        body = "pattern"
        for code, pattern in DATE_FORMAT_CODES.items():
            body = f"replace({body}, '{code}', date_format(moment, '{pattern}'))"
        self.spark.sql(
            "CREATE TEMPORARY FUNCTION strftime(moment TIMESTAMP, pattern STRING)"
            f" RETURNS STRING RETURN {body}"
        )


def _numbered_table_subquery(
    name: str, tables: Sequence[SharedTable], statement: str
) -> str:
    """Build a correlated subquery for the referenced columns of the current statement's table."""
    indexes_by_view = defaultdict(list)
    for index, table in enumerate(tables):
        indexes_by_view[f"'{table.view}'"].append(f"{index}L")
    map_entries = ", ".join(
        f"{view}, array({', '.join(indexes)})"
        for view, indexes in indexes_by_view.items()
    )
    referenced_cols = [
        f"`{column}`" for column in tables[0].columns if column in statement.lower()
    ]
    return f"""(
        SELECT {", ".join(referenced_cols) or f"1 AS {name}_row"}
        FROM (SELECT *, explode(map({map_entries})[{HOSTED_VIEW}]) AS {name}_reader
              FROM {name} WHERE {HOSTED_VIEW} IN ({", ".join(indexes_by_view)}))
        WHERE {name}_reader = {name}_wanted)"""


def query_shares(spark: SparkSession, shares: Sequence[Share], sql: str) -> DataFrame:
    """Run a single report query against ``shares`` to preview it before publishing."""
    entries = (F.struct(F.lit(share.url), F.lit(share.alias)) for share in shares)
    resources = F.array(*entries).cast("array<struct<url: string, alias: string>>")
    query_df = spark.range(1).select(
        F.lit(sql).alias("sql"), resources.alias("required_resources")
    )
    bound_df = bind_to_views(with_tokens(query_df))
    tables = bound_df.first().tables
    if undeclared_aliases := [table["alias"] for table in tables if not table.declared]:
        raise LookupError(
            f"no share is declared under the alias {undeclared_aliases[0]!r}"
        )
    _id, statement, unsupported_reason, _own_plan = translate_to_spark_sql(
        bound_df
    ).first()
    if unsupported_reason:
        raise UnsupportedStatementError(unsupported_reason)
    session = ReportSession(spark, {share.url: share.location for share in shares})
    shared_tables = [
        SharedTable(table.view, *(table[key] for key in TABLE_KEY)) for table in tables
    ]
    return session.query(statement, shared_tables)
