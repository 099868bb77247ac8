"""Execute the SQL of all published reports against the shares they declare.

Spark jobs extract and validate the queries and bind their table names to shares, regardless of each
report's aliases. Identical queries over the same data are thus deduplicated into one statement,
which is planned and run once. Statements run in concurrent groups, each committed separately.
A statement reads only the files that contain its tables, so other shares don't add to its cost.
Statements that run the same query on different small tables form a family, which shares one plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait
from contextvars import copy_context
from itertools import batched, groupby

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, UnknownException
from pyspark.errors.exceptions.captured import convert_exception
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardwright.functions.money import zero_fill
from boardwright.operators.dialect import (
    VIEW_NAME_PATTERN,
    bind_to_views,
    translate_to_spark_sql,
    view_name,
)
from boardwright.operators.joins import lookup_join
from boardwright.operators.report_sql import (
    QUERY_KEY,
    TABLE_KEY,
    offered_columns,
    extract_report_queries,
    with_lowercase_names,
    with_table_status,
)
from boardwright.sources.report_session import (
    HOSTED_VIEW,
    ForbiddenStatementError,
    ReportSession,
    SharedTable,
    UnsupportedStatementError,
)
from boardwright.sources.shares import SALES_SHARE_URL
from boardwright.sources.store import TableStore
from boardwright.sources.tables import (
    Source,
    read_optional_table,
    read_table,
    scan_registry,
)
from boardwright.sources.workspace import materialize

# Number of statements or families batched into one Spark job to share common scans and shuffles.
STATEMENTS_PER_JOB = 24
CONCURRENT_JOBS = 6

# Only a hosted table's first and last files contain other tables' rows, and at most this many.
HOSTED_ROWS_PER_FILE = 50_000

# A statement over hosted tables with at most this many rows in total runs as a single task.
SMALL_STATEMENT_ROWS = 200_000

# A family also runs as a single task. For very small families, separate plans are faster.
FAMILY_ROW_LIMIT = 1_000_000
MAX_FAMILY_SIZE = 200
MIN_FAMILY_SIZE = 4

QUERY_RESULTS = "query_results"
QUERY_RUNS = "query_runs"

# Statuses of queries that didn't run but have no known errors.
UNTESTED_STATUSES = ("share_not_mounted", "unsupported", "not_literal")

_RESULT_SCHEMA = (
    "statement_id string, row_order bigint, row string, status string, error string"
)
_JSON_OPTIONS = (
    "map('ignoreNullFields', 'false', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',"
    " 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)
_SPARK_ERRORS = PySparkException, Py4JJavaError

_PlannedFamily = tuple[list[Row], DataFrame]


def run_report_queries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    mounts: Mapping[str, Source] | None = None,
) -> DataFrame:
    """Run every published query, and return its ``status`` with its row count or ``error``.

    A query that isn't ``ok`` either has an error (``not_a_query``, ``undeclared_alias``,
    ``unknown_share``, ``unknown_table``, ``failed``) or couldn't be tested: its SQL is dynamic
    (``not_literal``), its data is unavailable (``share_not_mounted``), or Spark may interpret it
    differently (``unsupported``).

    ``mounts`` maps share URLs to their sources; by default the sales share is read from ``source``.
    Other shares are mounted if they have rows in ``share_rows``. Outcomes are saved in
    ``query_runs``, and result rows as JSON in ``query_results``, keyed by ``statement_id`` and
    sortable by ``row_order``. An interrupted run resumes when restarted with the same ``output``.
    """
    return run_queries(
        TableStore(spark, output), source, scan_registry(spark, source), mounts
    )


def run_studio_queries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    mounts: Mapping[str, Source] | None = None,
) -> DataFrame:
    """Like ``run_report_queries``, for the hand-written reports in ``studio_reports``."""
    reports = read_table(spark, source, "studio_reports")
    return run_queries(TableStore(spark, output), source, reports, mounts)


def run_queries(
    store: TableStore,
    source: Source,
    reports: DataFrame,
    mounts: Mapping[str, Source] | None,
) -> DataFrame:
    """Run the queries in ``reports``, save their results and run records, and return the latter."""
    spark = store.spark
    mounts = {SALES_SHARE_URL: source} if mounts is None else mounts
    share_rows = read_optional_table(spark, source, "share_rows")
    parsed = materialize(extract_report_queries(reports).drop("sql"))
    share_tables = read_table(spark, source, "share_tables")
    queries = materialize(
        _bind_runnable(_with_problems(parsed, share_tables, mounts, share_rows))
    )

    if not store.progress.get("running_queries"):
        with store.transaction(running_queries=True) as txn:
            txn.clear(QUERY_RESULTS, StructType.fromDDL(_RESULT_SCHEMA))
            txn.clear(
                QUERY_RUNS, _build_query_runs(queries, txn.read(QUERY_RESULTS)).schema
            )
    finished = (
        store.read(QUERY_RESULTS)
        .dropna(subset="status")
        .selectExpr("statement_id query_id")
    )
    pending = queries.where("problem IS NULL").select("query_id", "tokens", "tables")
    pending = pending.dropDuplicates(["query_id"]).join(
        finished, "query_id", "left_anti"
    )
    pending = materialize(pending)
    used_tables = materialize(
        pending.select(F.inline("tables")).select(TABLE_KEY).distinct()
    )
    hosted = ordered_by_table(_filter_by_tables(share_rows, used_tables))
    share_columns = _filter_by_tables(
        read_optional_table(spark, source, "share_columns"), used_tables
    )
    statements = _build_statements(pending, share_columns, mounts, hosted)
    sessions = {
        small: ReportSession(spark, mounts, hosted, small) for small in (False, True)
    }
    for results in _run_groups(sessions, statements.toLocalIterator()):
        with store.transaction() as txn:
            txn.append(QUERY_RESULTS, results)

    with store.transaction(running_queries=False) as txn:
        return txn.replace(
            QUERY_RUNS, _build_query_runs(queries, txn.read(QUERY_RESULTS))
        )


def read_query_results(
    store: TableStore, report_id: str, query_number: int = 1
) -> DataFrame:
    """Read the JSON ``row`` values returned by one report query, in the query's result order."""
    is_requested = (F.col("id") == report_id) & (F.col("query_number") == query_number)
    run = store.read(QUERY_RUNS).where(is_requested)
    rows = (
        store.read(QUERY_RESULTS)
        .dropna(subset="row")
        .join(run, "statement_id", "left_semi")
    )
    return rows.orderBy("row_order").select("row")


def ordered_by_table(share_rows: DataFrame) -> DataFrame:
    """Materialize share rows clustered by table, so a scan of one table can skip the other files.

    Otherwise every statement would scan all tables. A large table still spans multiple files.
    """
    partitioned = with_lowercase_names(share_rows).repartitionByRange(
        *TABLE_KEY, "row_id"
    )
    sorted_rows = partitioned.sortWithinPartitions(*TABLE_KEY)
    with_view_name = sorted_rows.withColumn(HOSTED_VIEW, view_name(*TABLE_KEY))
    return materialize(with_view_name, maxRecordsPerFile=HOSTED_ROWS_PER_FILE)


def _filter_by_tables(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Filter rows to the given shared tables, matching names case-insensitively."""
    return with_lowercase_names(rows).join(tables, TABLE_KEY, "left_semi")


def _with_problems(
    queries: DataFrame,
    share_tables: DataFrame,
    mounts: Mapping[str, Source],
    hosted: DataFrame,
) -> DataFrame:
    """Add a ``problem`` to each query that can't run, prioritizing errors over unmounted shares."""
    table_refs = queries.select(
        *QUERY_KEY, F.posexplode("tables").alias("place", "table")
    )
    hosted_urls = materialize(hosted.select("url").distinct()).withColumn(
        "is_hosted", F.lit(True)
    )
    table_exists = F.col("status") == "ok"
    problem = F.struct(
        F.when(table_exists, "share_not_mounted")
        .otherwise(F.col("status"))
        .alias("status"),
        F.concat_ws(".", "alias", "schema_name", "table_name").alias("error"),
    )
    table_problems = (
        with_table_status(table_refs.select("*", "table.*"), share_tables)
        .transform(lookup_join, hosted_urls, ["url"])
        .where(~table_exists | F.isnull("is_hosted") & ~F.col("url").isin(list(mounts)))
        .groupBy(QUERY_KEY)
        .agg(F.min_by(problem, F.struct(table_exists, "place")).alias("problem"))
    )
    problem_sql = """
        CASE
            WHEN tokens IS NULL THEN struct('not_literal' AS status, 'the SQL is computed' AS error)
            WHEN lower(nvl(get(tokens, 0), '')) NOT IN ('select', 'with', 'from', 'values', '(')
                THEN struct('not_a_query' AS status, nvl(get(tokens, 0), 'no SQL') AS error)
            ELSE problem
        END"""
    return queries.join(table_problems, QUERY_KEY, "left").withColumn(
        "problem", F.expr(problem_sql)
    )


def _bind_runnable(queries: DataFrame) -> DataFrame:
    """Bind queries without a ``problem`` to views. Keep the rest, with null tokens and tables."""
    masked = {
        name: F.when(F.isnull("problem"), F.col(name)) for name in ("tokens", "tables")
    }
    return bind_to_views(queries.withColumns(masked)).drop("required_resources")


def _build_statements(
    queries: DataFrame,
    share_columns: DataFrame,
    mounts: Mapping[str, Source],
    hosted: DataFrame,
) -> DataFrame:
    """Translate distinct queries to Spark SQL and attach a :class:`SharedTable` per input table.

    ``small`` statements sort last. Statements that differ only in their tables are adjacent, so
    an error they have in common affects few groups.
    """
    table_stats = (
        hosted.select(*TABLE_KEY, F.input_file_name().alias("file"))
        .groupBy(*TABLE_KEY, "file")
        .count()
        .groupBy(TABLE_KEY)
        .agg(
            F.sort_array(F.collect_list("file")).alias("files"),
            F.sum("count").alias("rows"),
        )
    )
    tables = queries.select("query_id", F.inline("tables"))
    all_hosted = ~F.bool_or(F.col("url").isin(list(mounts)))
    query_inputs = (
        lookup_join(tables, offered_columns(share_columns), TABLE_KEY)
        .transform(lookup_join, table_stats, TABLE_KEY)
        .withColumn("files", F.coalesce("files", F.array()))
        .groupBy("query_id")
        .agg(
            F.sort_array(F.collect_set(F.struct(*SharedTable._fields))).alias("tables"),
            (all_hosted & (zero_fill(F.sum("rows")) <= SMALL_STATEMENT_ROWS)).alias(
                "small"
            ),
            F.sum("rows").alias("rows"),
        )
    )
    statements = translate_to_spark_sql(queries).join(query_inputs, "query_id", "left")
    statements = materialize(statements.fillna({"small": False, "rows": 0}))
    return _with_families(statements, hosted).orderBy(
        "small", "template", "family", "tables.url"
    )


def _with_families(statements: DataFrame, hosted: DataFrame) -> DataFrame:
    """Add ``template``, a hash of the SQL without its tables, and ``family``, a shared-plan key."""
    text = F.col("statement")

    def get_used_columns(view: Column) -> Column:
        table = F.get(F.filter("tables", lambda table: table["view"] == view), 0)
        return F.sort_array(
            F.filter(table["columns"], lambda name: F.lower(text).contains(name))
        )

    def all_columns_hosted(table: Column) -> Column:
        return F.forall(
            table["columns"], lambda name: name.isin(*map(str.lower, hosted.columns))
        )

    signature = F.to_json(
        F.transform(
            F.regexp_extract_all(text, F.lit(VIEW_NAME_PATTERN), 0), get_used_columns
        )
    )
    can_share_plan = (
        F.col("small") & ~F.col("own_plan") & F.forall("tables", all_columns_hosted)
    )
    # Table aliases matter only if the statement has a qualified name.
    table_pattern = F.when(text.contains(" . "), VIEW_NAME_PATTERN).otherwise(
        rf"{VIEW_NAME_PATTERN}( AS `\w+`(?= ))?"
    )
    return statements.withColumns(
        {
            "template": F.sha2(F.to_json(F.split(text, table_pattern)), 256),
            "family": F.when(can_share_plan, signature).otherwise(F.col("query_id")),
        }
    )


def _group_by_family(statements: Iterable[Row]) -> Iterator[list[Row]]:
    """Group sorted statements into families that each share one plan."""
    for _key, members in groupby(statements, lambda row: (row.template, row.family)):
        for family in _chunk_by_weight(
            members, MAX_FAMILY_SIZE, lambda row: row.rows, FAMILY_ROW_LIMIT
        ):
            yield from (
                [family]
                if len(family) >= MIN_FAMILY_SIZE
                else ([row] for row in family)
            )


def _chunk_by_weight[T](
    items: Iterable[T], max_items: int, weight: Callable[[T], int], max_weight: int
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, limited by item count and total weight."""
    chunk, total_weight = [], 0
    for item in items:
        if chunk and (
            len(chunk) == max_items or total_weight + weight(item) > max_weight
        ):
            yield chunk
            chunk, total_weight = [], 0
        chunk.append(item)
        total_weight += weight(item)
    if chunk:
        yield chunk


def _run_groups(
    sessions: Mapping[bool, ReportSession], statements: Iterable[Row]
) -> Iterator[DataFrame]:
    """Yield each group's results as it completes. Only in-flight groups are held in memory."""
    groups = (
        (sessions[small], group)
        for small, members in groupby(statements, lambda statement: statement.small)
        for group in _chunk_by_weight(
            _group_by_family(members), STATEMENTS_PER_JOB, len, 2 * MAX_FAMILY_SIZE
        )
    )
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        running = set()
        for session, group in groups:
            running.add(pool.submit(copy_context().run, _run_group, session, group))
            if len(running) > CONCURRENT_JOBS:
                done, running = wait(running, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
        yield from (future.result() for future in as_completed(running))


def _run_group(session: ReportSession, families: Sequence[list[Row]]) -> DataFrame:
    """Run a group and return its materialized result rows plus one status row per statement."""
    outcomes = {
        row.query_id: _build_outcome(row.query_id, None)
        for rows in families
        for row in rows
    }

    def try_plan(family: list[Row]) -> Iterator[_PlannedFamily]:
        try:
            df = _plan_family(session, family)
        except (
            *_SPARK_ERRORS,
            ForbiddenStatementError,
            UnsupportedStatementError,
            LookupError,
        ) as error:
            yield from handle_failure(family, error)
        else:
            yield family, df

    def handle_failure(family: list[Row], error: Exception) -> Iterator[_PlannedFamily]:
        """Record the error for a single statement, or replan a family's statements individually."""
        if len(family) == 1:
            outcomes[family[0].query_id] = _build_outcome(
                family[0].query_id, _unwrap_statement_error(error)
            )
        else:
            for statement in family:
                yield from try_plan([statement])

    def run_plans(plans: Sequence[_PlannedFamily]) -> list[DataFrame]:
        """Materialize plans together. On a runtime error, bisect to isolate the failing plan."""
        try:
            return [materialize(_balanced_union([df for _family, df in plans]))]
        except _SPARK_ERRORS as error:
            failure = error
        if len(plans) == 1:
            return [
                df
                for plan in handle_failure(plans[0][0], failure)
                for df in run_plans([plan])
            ]
        return run_plans(plans[: len(plans) // 2]) + run_plans(plans[len(plans) // 2 :])

    plans = (plan for family in families for plan in try_plan(family))
    results = [
        df for batch in batched(plans, STATEMENTS_PER_JOB) for df in run_plans(batch)
    ]
    statuses = pa.Table.from_pylist(
        list(outcomes.values()),
        pa.schema(dict.fromkeys(("id", "status", "error"), pa.string())),
    )
    status_rows = session.spark.createDataFrame(statuses).selectExpr(
        "id AS statement_id",
        "bigint(NULL) AS row_order",
        "string(NULL) AS row",
        "status",
        "error",
    )
    return _balanced_union([status_rows.coalesce(1), *results])


def _balanced_union(parts: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, since Spark reanalyzes all inputs of each union."""
    mid = len(parts) // 2
    return (
        _balanced_union(parts[:mid]).union(_balanced_union(parts[mid:]))
        if mid
        else parts[0]
    )


def _unwrap_statement_error(error: Exception) -> Exception:
    """Return the underlying statement error. Re-raise other errors, such as a lost executor.

    If several stages fail at once, Spark wraps the first error in one PySpark doesn't recognize.
    """
    if not isinstance(error, Py4JJavaError):
        return error
    cause = error.java_exception
    while (cause := cause.getCause()) is not None:
        if not isinstance(converted := convert_exception(cause), UnknownException):
            return converted
    raise error


def _plan_family(session: ReportSession, family: Sequence[Row]) -> DataFrame:
    first = family[0]
    if first.unsupported:
        raise UnsupportedStatementError(first.unsupported)
    tables = [SharedTable(*table) for member in family for table in member.tables or ()]
    ids = ", ".join(f"'{member.query_id}'" for member in family)
    if len(family) == 1:
        df = session.query(first.statement, tables)
        id_expr = ids
        row_expr = "struct(*)"
    else:
        df = session.query_each([member.statement for member in family], tables)
        id_expr, row_expr = f"array({ids})[number]", "row"
    return df.selectExpr(
        f"{id_expr} AS statement_id",
        "monotonically_increasing_id() AS row_order",
        f"to_json({row_expr}, {_JSON_OPTIONS}) AS row",
        "string(NULL) AS status",
        "string(NULL) AS error",
    )


def _build_outcome(statement_id: str, error: Exception | None) -> dict[str, str]:
    if error is None:
        return {"id": statement_id, "status": "ok"}
    # Division by zero returns infinity in the reports' dialect, so it isn't a query error.
    div_by_zero = (
        isinstance(error, PySparkException) and error.getCondition() == "DIVIDE_BY_ZERO"
    )
    status = (
        "unsupported"
        if div_by_zero or isinstance(error, UnsupportedStatementError)
        else "failed"
    )
    return {
        "id": statement_id,
        "status": status,
        "error": str(error).strip().partition("\n")[0],
    }


def _build_query_runs(queries: DataFrame, results: DataFrame) -> DataFrame:
    outcomes = results.groupBy("statement_id").agg(
        F.count("row").alias("rows"),
        F.max("status").alias("status"),
        F.max("error").alias("error"),
    )
    query_statements = queries.selectExpr(
        *QUERY_KEY, "problem", "if(problem IS NULL, query_id, NULL) AS statement_id"
    )
    return lookup_join(query_statements, outcomes, ["statement_id"]).select(
        *QUERY_KEY,
        "statement_id",
        F.coalesce("problem.status", "status").alias("status"),
        F.when(F.col("status") == "ok", zero_fill("rows")).alias("result_rows"),
        F.coalesce("problem.error", "error").alias("error"),
    )
