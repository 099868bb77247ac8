"""Tests for execution and lineage of SQL embedded in published reports. All queries are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from boardwright import jobs
from boardwright.functions.report_sql import extract_embedded_queries
from boardwright.operators.report_sql import (
    extract_report_queries,
    with_lowercase_names,
    with_table_status,
)
from boardwright.plans.lineage import execution
from boardwright.plans.lineage.execution import ordered_by_table, read_query_results
from boardwright.sources import report_session
from boardwright.sources.report_session import (
    ForbiddenStatementError,
    ReportSession,
    SharedTable,
    UnsupportedStatementError,
    query_shares,
)
from boardwright.sources.schemas import SCHEMAS
from boardwright.sources.shares import Share
from boardwright.sources.store import TableStore
from boardwright.sources.tables import read_table
from tests.compare import assert_same_rows, connect, rows_of, sql_rows
from tests.stops import crash_at_commit
from tests.tables import make_order_line, make_order, make_report, make_report_id
from tests.together import run_concurrently

SALES_SHARE = "share:trade/core"
ORDERS = '"shop"."main"."sales_orders"'
LINES = '"shop"."main"."order_details"'


@pytest.fixture
def publish(make_source):
    """Return a factory that builds a source with one report per query."""

    def build_source(
        *queries,
        listed=("sales_orders", "order_details"),
        lines=((1, 2), (1, 3), (2, 4)),
    ):
        shares = {
            "shop": SALES_SHARE,
            "Other": SALES_SHARE,
            "far": "share:far",
            "gone": "share:gone",
        }
        resources = [{"url": url, "alias": alias} for alias, url in shares.items()]
        return make_source(
            report_registry=[
                make_report(
                    index, "Report", f"useRows({json.dumps(sql)})", resources=resources
                )
                for index, sql in enumerate(queries)
            ],
            share_tables=[
                *(
                    (SALES_SHARE, "main", table)
                    for table in ("sales_orders", "order_details", "lost")
                ),
                ("share:far", "main", "visits"),
            ],
            share_columns=[
                (SALES_SHARE, "main", table, name.title(), position, "any")
                for table in listed
                for position, name in enumerate(SCHEMAS[table].names, 1)
            ],
            sales_orders=[
                make_order(1, "2024-01-05", "DE"),
                make_order(2, "2024-03-31", "FR"),
            ],
            order_details=[
                make_order_line(order_id, quantity=quantity)
                for order_id, quantity in lines
            ],
        )

    return build_source


def run(spark, source, output, job=jobs.run_report_queries):
    """Run the job and return an (outcome, result rows) pair for each query, in report order."""
    runs = job(spark, source, output).orderBy("id", "query_number").collect()
    results = (
        TableStore(spark, output).read("query_results").dropna(subset="row").collect()
    )
    rows_by_statement = {}
    for result in sorted(results, key=lambda result: result.row_order):
        values = tuple(
            value for _name, value in json.loads(result.row, object_pairs_hook=list)
        )
        rows_by_statement.setdefault(result.statement_id, []).append(values)
    return [
        (outcome, rows_by_statement.get(outcome.statement_id, [])) for outcome in runs
    ]


def to_json_values(rows):
    def convert_value(value):
        if isinstance(value, datetime):
            return value.isoformat(" ", "microseconds")
        return {Decimal: float, date: str}.get(type(value), lambda x: x)(value)

    return [tuple(map(convert_value, row)) for row in rows]


def normalize_numbers(rows):
    return [
        tuple(float(v) if type(v) is int else v for v in row)
        for row in to_json_values(rows)
    ]


def attach_share_table(database, table):
    """Register a shared table in DuckDB under the qualified name used by the report."""
    schema = f'"{table["alias"]}"."{table.schema_name}"'
    table_filter = f"url = '{table.url}' AND lower(schema_name || '.' || table_name)"
    table_filter += f" = '{table.schema_name}.{table.table_name}'"
    columns_sql = f"SELECT string_agg(column_name ORDER BY position) FROM share_columns WHERE {table_filter}"
    view_sql = f"SELECT {database.sql(columns_sql).fetchall()[0][0]} FROM memory.main."
    view_sql += (
        table.table_name
        if table.url == SALES_SHARE
        else f"share_rows WHERE {table_filter}"
    )
    database.sql(f"ATTACH IF NOT EXISTS ':memory:' AS \"{table['alias']}\"")
    database.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    database.sql(f'CREATE OR REPLACE VIEW {schema}."{table.table_name}" AS {view_sql}')


def test_extracts_one_query_per_call_and_ignores_non_calls(spark):
    expected = {
        "useRows(`/* a */ select 1`); useRows(`(select 2)`)": [
            "/* a */ select 1",
            "(select 2)",
        ],
        'useRows("from \\"t\\"\\nselect \\u00e9\\x41 \\\\ \\\n;")': [
            'from "t"\nselect éA \\ ;'
        ],
        "useRows<Row>( // first\n 'select \\'$\\'', options)": ["select '$'"],
        "// a stray ` here\nuseRows(`select\r\n1`,\r\n)": ["select\n1"],
        "<p>a stray ` or ' here</p>\n{useRows(\n`select '//'`)}": ["select '//'"],
        "/* useRows(`select 1`) */ const a = 'useRows(`x`)', b = `select 2`; // useRows('y')": [],
        "useRows(sql); useRows(`limit ${n}`); useRows('a' + b); useRows(``)": [None] * 3
        + [""],
        "function useRows(sql) {} reuseRows(`select 1`)": [],
        "useRows(`" + "select \\` 1 " * 20_000 + "`)": ["select ` 1 " * 20_000],
    }
    content_df = spark.createDataFrame([(text,) for text in expected], "content string")
    assert (
        dict(
            content_df.select("content", extract_embedded_queries("content")).collect()
        )
        == expected
    )


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample, tmp_path_factory):
    root = tmp_path_factory.mktemp("runs")
    jobs_by_table = {
        "report_registry": jobs.run_report_queries,
        "studio_reports": jobs.run_studio_queries,
    }
    return run_concurrently(
        request, lambda name: run(spark, sample, str(root / name), jobs_by_table[name])
    )


@pytest.mark.parametrize("name", ["report_registry", "studio_reports"])
def test_sample_report_results_match_duckdb(spark, sample, sample_runs, name):
    queries_df = extract_report_queries(read_table(spark, sample, name)).orderBy(
        "id", "query_number"
    )
    runs = list(zip(queries_df.collect(), sample_runs[name].result(), strict=True))
    runs_by_statement = {
        outcome.statement_id: (query, outcome, rows) for query, (outcome, rows) in runs
    }
    del runs_by_statement[None]
    assert len(runs_by_statement) > 30
    with connect(sample) as database:
        for query, outcome, rows in runs_by_statement.values():
            for table in query.tables:
                attach_share_table(database, table)
            try:
                expected = database.sql(query.sql).fetchall()
            except duckdb.Error:
                assert outcome.status == "failed", query.sql
            else:
                assert (outcome.error, outcome.result_rows) == (
                    None,
                    len(expected),
                ), query.sql
                assert_same_rows(normalize_numbers(rows), normalize_numbers(expected))


def test_query_matches_duckdb_or_is_marked_unsupported(spark, publish, output):
    supported = [
        "12.7::BIGINT, (-12.5)::BIGINT, '12.0'::BIGINT, ' 12.5 '::BIGINT, (order_id * 1.5)::BIGINT",
        "order_id / 3, 1.00 * 2 / 3, 7 % -3, order_id::BIGINT, 1.50::VARCHAR",
        "avg(order_id * 0.01 + 0.001), avg(distinct 0.10 * order_id), round(2.345, 2)",
        "'prices reflect discounts', order_id as identifier, 'it''s ${env:HOME} \\n' as \"a\"\"`\"",
        "strftime(order_date, '%d %B %y'), date_trunc('month', order_date), ship_country || null",
        "case when ship_country like 'D_' then 1 end big, rank() over (order by order_id)",
        "count(*) filter (where order_id > 1), count(distinct ship_country)",
    ]
    unsupported = {
        "concat(ship_country, null)": "concat",
        "log(100)": "log",
        "2^3": "^",
        "7 // 2": "//",
        "'2' || 9 + 1": "||",
        "dayofweek(order_date)": "dayofweek",
        "regexp_replace('aaa', 'a', 'b')": "regexp_replace",
        "strftime(order_date, '%j %-d %%')": "strftime",
        "cast(12.7 as bigint)": "cast",
        "12.7::INTEGER": "INTEGER",
        "(5 / 2)::BIGINT": "BIGINT",
        "left(ship_country, -1)": "left",
        "order_id isnull": "isnull",
        "unnest(generate_series(3, 1))": "generate_series",
        "1_000": "1_000",
    }
    queries = [
        f"select {select_list} from {ORDERS}"
        for select_list in [*supported, *unsupported]
    ]
    queries[:0] = [
        f'/* not "gone"."main"."x" */ (select 1 from {ORDERS}) union all (select 2); -- end',
        f"from {ORDERS} select ship_country, count(*) group by all",
        f"from {ORDERS}",
    ]
    source = publish(*queries)
    runs = run(spark, source, output)
    for sql, (outcome, rows) in zip(queries, runs[: -len(unsupported)]):
        assert outcome.error is None, sql
        assert_same_rows(
            rows, to_json_values(sql_rows(source, sql.replace(ORDERS, "sales_orders")))
        )
    assert [
        (outcome.status, outcome.error) for outcome, _ in runs[-len(unsupported) :]
    ] == [("unsupported", token) for token in unsupported.values()]


def test_interrupted_run_resumes_and_completed_run_restarts(
    spark, publish, output, monkeypatch
):
    query_calls = []
    original_query = ReportSession.query
    monkeypatch.setattr(execution, "STATEMENTS_PER_JOB", 1)
    monkeypatch.setattr(
        ReportSession,
        "query",
        lambda *args: query_calls.append(args) or original_query(*args),
    )
    source = publish(*(f"select {number} where {number} > 1" for number in range(3)))
    with crash_at_commit(output, 3, just_after=True):
        jobs.run_report_queries(spark, source, output)
    for expected_call_count in (1, 3):
        query_calls.clear()
        assert [rows for _, rows in run(spark, source, output)] == [[], [], [(2,)]]
        assert len(query_calls) == expected_call_count


def test_duckdb_dialect_queries_run_unchanged(spark, publish, output):
    monthly_units_sql = f"""
        with calendar as (
            select unnest(generate_series(
                date_trunc('month', date '2024-03-15' - interval '2 months'),
                date_trunc('month', date '2024-03-15'), interval '1 month')) as start)
        select strftime(c.start, '%b %Y (%m)') as "first day", 'varchar unnest(' as untouched,
               max(o.ship_country::VARCHAR) as country, coalesce(sum(d.quantity), 0) as units
        from calendar c
        left join {ORDERS} o on date_trunc('month', o.order_date) = c.start
        left join {LINES} d on d.order_id::BIGINT = o.order_id
        group by 1, 2 order by 1"""
    [(outcome, rows)] = run(spark, publish(monthly_units_sql), output)
    assert outcome.error is None
    months = [
        ("Jan 2024 (01)", "DE", 5),
        ("Feb 2024 (02)", None, 0),
        ("Mar 2024 (03)", "FR", 4),
    ]
    assert_same_rows(
        rows, [(month, "varchar unnest(", *rest) for month, *rest in months]
    )


def test_stored_results_preserve_query_sort_order(spark, settings, publish, output):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    series_sql = f"select unnest(generate_series(1, 200)) as n from {LINES} order by 1"
    jobs.run_report_queries(spark, publish(series_sql, f"{series_sql} desc"), output)
    for index, descending in enumerate((False, True)):
        rows = rows_of(
            read_query_results(TableStore(spark, output), make_report_id(index))
        )
        expected = sorted([*range(1, 201)] * 3, reverse=descending)
        assert [json.loads(row)["n"] for [row] in rows] == expected


def test_ad_hoc_query_runs_against_declared_shares(spark, publish):
    shares = [Share(SALES_SHARE, "Shop", publish())]
    units_sql = f"""select sales_orders.ship_country::VARCHAR as country, sum(d.quantity)
                from {ORDERS} join {LINES} d using (order_id) group by all order by 2"""
    assert rows_of(query_shares(spark, shares, units_sql)) == [("FR", 4), ("DE", 5)]
    with pytest.raises(LookupError, match="nobody"):
        query_shares(spark, shares, 'select * from "nobody"."main"."visits"')
    with pytest.raises(UnsupportedStatementError, match="log"):
        query_shares(spark, [], "select log(100)")


def test_null_ordering_matches_duckdb(spark, publish, output):
    queries = [
        "select quantity from {} order by 1 limit 2",
        "select quantity from {} order by quantity desc offset 1",
        "select quantity, order_id from {} order by quantity nulls first, coalesce(order_id, null)",
        "select quantity as range, 'order by (,' from {} order by range /* , ) */ asc;",
        "select quantity, order_id from {} order by all -- limit 1",
        "select max(quantity) from (select quantity from {} order by quantity limit 2)",
        "select quantity, sum(quantity) over (order by quantity rows 1 preceding)"
        " from {} order by 1, 2",
    ]
    lines = [(1, None), (None, None), (2, 5), (3, 2)]
    source = publish(*(query.format(LINES) for query in queries), lines=lines)
    expected = [sql_rows(source, query.format("order_details")) for query in queries]
    assert [rows for _, rows in run(spark, source, output)] == expected


def test_same_named_table_in_another_share_keeps_its_own_schema(spark, output):
    spark.sql("SELECT 'P-1' AS product_id, 2.5D AS kg").write.parquet(
        f"{output}/products.parquet"
    )
    shares = [Share("share:depot", "depot", output)]
    products_df = query_shares(spark, shares, 'select * from "depot"."main"."products"')
    assert rows_of(products_df) == [("P-1", 2.5)]
    with pytest.raises(UnsupportedStatementError, match="kg"):
        query_shares(spark, shares, 'select kg::BIGINT from "depot"."main"."products"')


def test_hosted_table_file_count_scales_with_table_size(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    name_expr = "if(id % 3 = 0, 'Large', concat('t', id % 40)) AS table_name"
    rows_df = spark.range(6000).selectExpr(
        "id AS row_id", "'u' AS url", "'s' AS schema_name", name_expr
    )
    row_files_df = ordered_by_table(rows_df).selectExpr(
        "table_name", "input_file_name()"
    )
    file_counts = dict(row_files_df.distinct().groupBy("table_name").count().collect())
    assert row_files_df.count() == 6000
    assert file_counts.pop("large") > 2 and max(file_counts.values()) <= 2


@pytest.fixture
def host(spark, publish):
    """Return a factory for sources with one report per query and hosted tables of varying sizes."""
    share_exprs = "'share:far' AS url", "'main' AS schema_name"
    name_expr = "if(id % 3 = 0, 'Large', concat('t', id % 40)) AS table_name"
    rows_df = spark.range(6000).selectExpr(
        "id AS row_id", *share_exprs, name_expr, "id AS ref"
    )
    tables_df = (
        rows_df.select("table_name").distinct().union(spark.sql("SELECT 'vacant'"))
    )
    tables_df = tables_df.selectExpr(*share_exprs, "table_name")
    return lambda *queries: {
        "report_registry": read_table(spark, publish(*queries), "report_registry"),
        "share_rows": rows_df,
        "share_tables": tables_df,
        "share_columns": tables_df.selectExpr(
            "*", "'ref' AS column_name", "1 AS position"
        ),
    }


def test_query_prunes_files_and_shuffles_only_large_tables(
    spark, host, output, monkeypatch
):
    result_dfs = []
    original_query = ReportSession.query
    monkeypatch.setattr(execution, "HOSTED_ROWS_PER_FILE", 200, raising=False)
    monkeypatch.setattr(execution, "SMALL_STATEMENT_ROWS", 1000, raising=False)
    monkeypatch.setattr(
        ReportSession,
        "query",
        lambda *args: result_dfs.append(df := original_query(*args)) or df,
    )
    self_join_sql = 'select count(*) {0} from "far"."main"."{0}" a join "far"."main"."{0}" b using (ref)'
    runs = run(
        spark, host(*map(self_join_sql.format, ("t7", "large", "vacant"))), output
    )
    assert [rows for _, rows in runs] == [[(100,)], [(2000,)], [(0,)]]
    large_df, small_df, empty_df = sorted(result_dfs, key=lambda df: df.columns)
    assert (
        len(empty_df.inputFiles())
        == 0
        < len(small_df.inputFiles())
        <= 2
        < len(large_df.inputFiles())
    )
    plans = (
        df._jdf.queryExecution().executedPlan().toString()
        for df in (small_df, large_df)
    )
    assert ["Exchange" in plan for plan in plans] == [False, True]


def test_shared_table_catalog_is_not_broadcast(spark, publish):
    table_keys = [
        (SALES_SHARE, "sales_orders"),
        (SALES_SHARE, "visits"),
        ("share:gone", "visits"),
    ]
    keys_df = spark.createDataFrame(table_keys, ["url", "table_name"])
    tables_df = keys_df.selectExpr("*", "'main' AS schema_name", "true AS declared")
    status_df = with_table_status(
        tables_df, read_table(spark, publish(), "share_tables")
    )
    statuses = {(row.url, row.table_name): row.status for row in status_df.collect()}
    assert statuses == dict(zip(table_keys, ["ok", "unknown_table", "unknown_share"]))
    assert "Broadcast" not in status_df._jdf.queryExecution().executedPlan().toString()


def test_large_hosted_table_is_not_broadcast(spark, host):
    session = ReportSession(spark, {}, ordered_by_table(host()["share_rows"]))
    large_table = SharedTable("large", "share:far", "main", "large", ["ref"])
    for join_clause in (
        "join large b using (ref)",
        "where ref in (select ref from large)",
    ):
        count_df = session.query(
            f"select count(*) from large a {join_clause}", [large_table]
        )
        assert rows_of(count_df) == [(2000,)]
        assert (
            "Broadcast" not in count_df._jdf.queryExecution().executedPlan().toString()
        )


def test_session_limits_idle_temp_views(spark, host, monkeypatch):
    monkeypatch.setattr(report_session, "IDLE_VIEWS", 1, raising=False)
    session = ReportSession(spark, {}, host()["share_rows"], small_tables=True)
    count_dfs = []
    for names in (("t1", "t2"), ("t3", "t4"), ("t5", "t1")):
        tables = [
            SharedTable(name, "share:far", "main", name, ["ref"]) for name in names
        ]
        count_dfs.append(
            session.query(f"select count(*) from {', '.join(names)}", tables)
        )
    assert sum(view.isTemporary for view in session.spark.catalog.listTables()) == 1
    assert [rows_of(df) for df in count_dfs] == [[(10_000,)]] * 3


BRANCHES = {
    "north": (
        "ref team units",
        [(1, "1", 5), (1, "2", None), (2, None, 7), (None, "1", 1)],
    ),
    "south": ("units ref team", [(1, "1", 2), (3, "3", 4), (3, "3", 4)]),
    "east": ("team units ref", [(2, "no number", 1)]),
    "west": ("ref units team", []),
    "old": ("ref team", [(1, "4", 9)]),
}


def set_up_branch_queries(spark, publish, templates):
    """Return a query per template and branch table, their source, and a DuckDB copy of the tables."""
    names = list(BRANCHES)
    share = ("share:far", "main")
    key_columns = "url schema_name table_name".split()
    qualified_names = [f'"far"."main"."{name}"' for name in names]
    queries = [
        template.format(name, qualified_names[0])
        for template in templates
        for name in qualified_names
    ]
    rows = [(*share, name, *row) for name in names for row in BRANCHES[name][1]]
    column_rows = [
        (*share, name, *column)
        for name in names
        for column in enumerate(BRANCHES[name][0].split())
    ]
    database = duckdb.connect()
    database.sql("ATTACH ':memory:' AS far")
    database.sql("CREATE TABLE hosted (name TEXT, ref BIGINT, team TEXT, units BIGINT)")
    database.executemany(
        "INSERT INTO hosted VALUES (?, ?, ?, ?)", [row[2:] for row in rows]
    )
    for name, (columns, _rows) in BRANCHES.items():
        table_sql = (
            f"SELECT {columns.replace(' ', ', ')} FROM hosted WHERE name = '{name}'"
        )
        database.sql(f'CREATE TABLE far.main."{name}" AS {table_sql}')
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    source = {
        "report_registry": read_table(spark, publish(*queries), "report_registry"),
        "share_rows": spark.createDataFrame(
            indexed_rows, ["row_id", *key_columns, "ref", "team", "units"]
        ),
        "share_tables": spark.createDataFrame(
            [(*share, name) for name in names], key_columns
        ),
        "share_columns": spark.createDataFrame(
            column_rows, [*key_columns, "position", "column_name"]
        ),
    }
    return queries, source, database


def test_same_query_across_tables_is_batched_into_one_plan(
    spark, publish, output, monkeypatch
):
    batch_dfs = []
    original_query_each = ReportSession.query_each
    monkeypatch.setattr(
        ReportSession,
        "query_each",
        lambda *args: batch_dfs.append(df := original_query_each(*args)) or df,
    )
    batchable = [
        "select t.team, sum(t.units) from {0} t group by all",
        "select t.team, count(t.units) from {0} t join {0} u on u.ref = t.ref group by all",
        "select b.team, avg(a.units) from {0} a join {1} b using (ref) group by 1",
        "select 'all' as note, count(ref), coalesce(max(units), -1) from {0} where units > 4",
        "select sum(units) from {0} having count(*) < 2",
        "select count(*), avg(total) from (select team, sum(units) total from {0} group by 1) s",
        "with x as (select distinct team, units * 2 as twice from {0}) select * from x",
        "from {0} select ref, team",
    ]
    non_batchable = [
        "select count(*) from {0} a, {1} b",
        "(select team, count(distinct ref) from {0} group by 1) union all (select 'none', 0)",
        "select * from {0}",
        "select count(*) from (from {0} union from {0})",
        "select a.ref, b.units from {1} a left join {0} b using (ref)",
        "select ref from {0} order by 1 desc limit 1",
    ]
    queries, source, database = set_up_branch_queries(
        spark, publish, batchable + non_batchable
    )
    for sql, (outcome, rows) in zip(queries, run(spark, source, output), strict=True):
        try:
            expected = database.sql(sql).fetchall()
        except duckdb.Error:
            assert outcome.status == "failed", sql
        else:
            assert (outcome.error, outcome.result_rows) == (None, len(expected)), sql
            assert_same_rows(normalize_numbers(rows), normalize_numbers(expected))
    assert len(batch_dfs) == len(batchable) and all(df.collect() for df in batch_dfs)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in batch_dfs]
    assert [
        df.dtypes for df, plan in zip(batch_dfs, plans) if "Exchange hash" in plan
    ] == []


def test_invalid_value_in_one_table_does_not_fail_same_query_on_others(
    spark, publish, output
):
    cast_sql = "select sum(team::BIGINT) from {0}"
    _queries, source, _database = set_up_branch_queries(spark, publish, [cast_sql])
    source["studio_reports"] = source.pop("report_registry")
    runs = run(spark, source, output, jobs.run_studio_queries)
    assert [rows for _, rows in runs] == [[(4,)], [(7,)], [], [(None,)], [(4,)]]
    assert [outcome.status for outcome, _ in runs] == ["ok", "ok", "failed", "ok", "ok"]


def test_binds_views_and_resolves_columns_only_for_runnable_queries(
    spark, host, output, monkeypatch
):
    step_outputs = {}
    for name in ("bind_to_views", "offered_columns"):
        step = getattr(execution, name)
        monkeypatch.setattr(
            execution, name, lambda df, f=step: step_outputs.setdefault(f, f(df))
        )
    source = host(
        'select count(*) from "far"."main"."t7"', 'select 1 from "gone"."main"."t7"'
    )
    unused_columns_df = source["share_columns"].replace("share:far", "share:unread")
    source["share_columns"] = source["share_columns"].union(unused_columns_df)
    assert [outcome.status for outcome, _ in run(spark, source, output)] == [
        "ok",
        "unknown_share",
    ]
    bound_df, columns_df = step_outputs.values()
    assert rows_of(bound_df.dropna(subset="tokens").select("id")) == [
        (make_report_id(0),)
    ]
    assert rows_of(columns_df.select("url").distinct()) == [("share:far",)]


def test_lowercases_only_ascii_letters_in_table_names(spark):
    names_df = spark.createDataFrame(
        [("Main", "ÉTÉS"), (None, "")], ["schema_name", "table_name"]
    )
    assert rows_of(with_lowercase_names(names_df)) == [("main", "ÉtÉs"), (None, "")]


def test_isolates_query_errors_and_deduplicates_equivalent_queries(
    spark, publish, output
):
    expected = {
        f"select count(*) from {ORDERS}": "ok",
        'select count(*) from "OTHER"."main"."sales_orders"': "ok",
        f"select * from {ORDERS} where false": "ok",
        f"select sales_orders.order_id from {ORDERS};": "ok",
        'select 1 from "nobody"."main"."visits"': "undeclared_alias",
        'select 1 from "gone"."main"."visits"': "unknown_share",
        'select 1 from "shop"."main"."visits"': "unknown_table",
        'select 1 from "far"."main"."visits"': "share_not_mounted",
        'select 1 from "shop"."main"."lost"': "failed",
        f"select missing from {ORDERS}": "failed",
        f"select ship_country::BIGINT from {ORDERS}": "failed",
        f"select 1 / (order_id - 1) from {ORDERS}": "unsupported",
        "select (1": "failed",
        'select 1 from "far"."main"."visits", "nobody"."main"."visits"': "undeclared_alias",
        f"delete from {ORDERS}": "not_a_query",
        "-- nothing yet": "not_a_query",
    }
    runs = run(spark, publish(*expected), output)
    assert dict(zip(expected, (outcome.status for outcome, _ in runs))) == expected
    assert all(
        (outcome.error is None) == (outcome.status == "ok") for outcome, _ in runs
    )
    assert runs[0][0].statement_id == runs[1][0].statement_id and runs[0][1] == [(2,)]
    assert runs[2][0].result_rows == 0
    assert "`missing`" in runs[9][0].error


def test_concurrent_cast_errors_fail_only_their_own_queries(spark, publish, output):
    cast_queries = [
        f"select sum(ship_country::BIGINT + {number}) from {ORDERS}"
        for number in range(16)
    ]
    failing_queries = [" union all ".join(cast_queries), *cast_queries[:4]]
    *runs, (valid_outcome, rows) = run(
        spark, publish(*failing_queries, f"select count(*) from {ORDERS}"), output
    )
    assert (valid_outcome.status, rows) == ("ok", [(2,)])
    failures = [(outcome.status, outcome.error.split()[0]) for outcome, _ in runs]
    assert failures == [("failed", "[CAST_INVALID_INPUT]")] * len(failing_queries)


def test_query_cannot_access_resources_outside_declared_shares(
    spark, publish, output, tmp_path
):
    spark.range(1).createOrReplaceGlobalTempView("private")
    spark.range(1).write.parquet(str(tmp_path / "private"))
    marker_path = tmp_path / "made"
    expected = {
        "select * from global_temp.private": "failed",
        f"select (select max(id) from global_temp.private) from {ORDERS}": "failed",
        "with x as (select * from global_temp.private) select * from x": "failed",
        "select * from identifier('global_temp' || '.private')": "unsupported",
        f'select * from parquet."{tmp_path}/private"': "failed",
        'select 1 as "${env:HOME}"': "unsupported",
        "select reflect('java.lang.System', 'getProperty', 'user.home')": "unsupported",
        "select \"reflect\"('java.lang.System', 'getProperty', 'user.home')": "unsupported",
        f"select transform(order_id) using 'touch {marker_path}' from {ORDERS}": "unsupported",
        f"from {ORDERS} o map order_id using 'touch {marker_path}'": "failed",
        f"with x as (select 1) insert overwrite directory '{marker_path}' using csv table x": (
            "unsupported"
        ),
        "with x as (select 1) insert overwrite global_temp.private select * from x": "failed",
        "select 1) union all (select * from global_temp.private": "failed",
    }
    runs = run(spark, publish(*expected), output)
    assert dict(zip(expected, (outcome.status for outcome, _ in runs))) == expected
    assert not marker_path.exists() and not any(rows for _, rows in runs)


def test_query_cannot_access_view_registered_for_another_query(spark, publish):
    session = ReportSession(spark, {SALES_SHARE: publish()})
    orders = SharedTable("orders", SALES_SHARE, "main", "sales_orders")
    assert session.query("select * from orders", [orders]).count() == 2
    with pytest.raises(ForbiddenStatementError, match="orders is in no declared share"):
        session.query("select * from orders", [])


def build_lineage_lookup(spark, source):
    columns = (
        "id",
        "output_position",
        "output_name",
        "table_name",
        "column_name",
        "status",
    )
    rows = rows_of(jobs.report_column_lineage(spark, source).select(*columns))
    return lambda index: [row[1:] for row in rows if row[0] == make_report_id(index)]


def test_resolves_column_lineage(spark, publish):
    orders, lines = "sales_orders", "order_details"
    expected = {
        f"""SELECT o.ship_country, 'a, b.c' AS note, count(*) n, -- from x.y
                   round(sum(d.unit_price * d.quantity::BIGINT), 2) AS Gross
            FROM {ORDERS} AS o JOIN {LINES} d ON d.order_id = o.order_id GROUP BY ALL""": [
            (1, "ship_country", orders, "ship_country", "ok"),
            (2, "note", None, None, "constant"),
            (3, "n", None, None, "constant"),
            (4, "gross", lines, "unit_price", "ok"),
            (4, "gross", lines, "quantity", "ok"),
            (None, None, lines, "order_id", "ok"),
            (None, None, orders, "order_id", "ok"),
        ],
        f"""select (d.quantity) units, sum(d.quantity) as "Total, Units", max("Discount"),
                   case when unit_price > 1 then 'y' end big, units + 1 as more
            from {LINES} d group by all order by big""": [
            (1, "units", lines, "quantity", "ok"),
            (2, "total, units", lines, "quantity", "ok"),
            (3, 'max("discount")', lines, "discount", "ok"),
            (4, "big", lines, "unit_price", "ok"),
            (5, "more", None, "units", "derived"),
        ],
        f"select extract(year from order_date) placed, *, 1 one from {ORDERS} where order_id > 0": [
            (1, "placed", orders, "order_date", "ok"),
            *(
                (n, name, orders, name, "ok")
                for n, name in enumerate(SCHEMAS[orders].names, 2)
            ),
            (6, "one", None, None, "constant"),
            (None, None, orders, "order_id", "ok"),
        ],
        f"from {ORDERS}": [
            (n, name, orders, name, "ok")
            for n, name in enumerate(SCHEMAS[orders].names, 1)
        ],
        f"""from {LINES} join {ORDERS} using (order_id)
            select quantity, loaded_at, sales_orders.kg""": [
            (1, "quantity", lines, "quantity", "ok"),
            (2, "loaded_at", lines, "loaded_at", "ambiguous"),
            (2, "loaded_at", orders, "loaded_at", "ambiguous"),
            (3, "kg", orders, "kg", "unknown_column"),
            (None, None, lines, "order_id", "ok"),
            (None, None, orders, "order_id", "ok"),
        ],
        f'select count(*), x.kg from {LINES}, "nobody"."main"."x"': [
            (1, "count(*)", None, None, "constant"),
            (2, "kg", "x", "kg", "undeclared_alias"),
            (None, None, lines, None, "ok"),
        ],
        f"""with t as (select sum(quantity) as quantity, count(*) as amount from {LINES})
            select t.quantity, amount from t""": [
            (None, None, lines, None, "unsettled"),
            (None, None, lines, "quantity", "unsettled"),
        ],
        f"select * exclude (order_id) from {ORDERS}": [
            (None, None, orders, None, "unsettled"),
            (None, None, orders, "order_id", "unsettled"),
        ],
        f"select a from {ORDERS} o(a)": [(None, None, orders, None, "unsettled")],
    }
    get_lineage = build_lineage_lookup(spark, publish(*expected))
    for index, rows in enumerate(expected.values()):
        assert_same_rows(get_lineage(index), rows)


def test_lineage_tables_match_resolved_table_references(spark, sample):
    columns = ("id", "url", "schema_name", "table_name", "status")
    lineage_df = jobs.report_column_lineage(spark, sample).select(*columns)
    references_df = jobs.resolve_table_references(spark, sample).select(*columns)
    table_lineage_df = lineage_df.replace("unknown_column", "ok", "status")
    assert set(rows_of(table_lineage_df)) == set(rows_of(references_df))


def test_lineage_covers_all_queries_and_resolves_only_catalog_columns(spark, sample):
    lineage = jobs.studio_column_lineage(spark, sample).collect()
    queries = extract_report_queries(
        read_table(spark, sample, "studio_reports")
    ).collect()
    assert {row[:2] for row in lineage} == {
        (row.id, row.query_number) for row in queries
    }
    assert {(*row[:2], row.table_name) for row in lineage if row.table_name} == {
        (row.id, row.query_number, table.table_name)
        for row in queries
        for table in row.tables or ()
    }
    catalog_sql = "SELECT url, lower(COLUMNS('_name$')) FROM share_columns"
    lineage_columns = {
        row[4:8]
        for row in lineage
        if row.column_name and row.status in ("ok", "unsettled")
    }
    assert len(lineage_columns) > 50 and lineage_columns <= set(
        sql_rows(sample, catalog_sql)
    )


@pytest.mark.parametrize("listed", [(), ("order_details",)])
def test_column_usage_includes_wildcards_and_unresolved_lineage(spark, publish, listed):
    source = publish(
        f"select min(d.quantity), max(d.quantity) units from {LINES} d where d.discount > 0",
        f"select quantity from {LINES}",
        f"select * from {LINES}",
        f"with t as (from {LINES}) select count(*) as amount from t",
        listed=listed,
    )
    usage = {
        row.column_name: row[4:]
        for row in jobs.share_column_usage(spark, source).collect()
    }
    assert usage.pop("quantity") == (4, 4, 2 + len(listed))
    assert usage.pop("discount") == (3, 1, 1 + len(listed))
    assert list(usage.values()) == [(2, 1, 1)] * 4 * len(listed)
