"""Tests for pre-merge pull request checks. All reports are synthetic test data."""

import json

from boardwright import jobs
from boardwright.plans.lineage import execution
from boardwright.sources.report_session import ReportSession
from boardwright.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of
from tests.tables import (
    DATABASES_DECLARATION,
    RESOURCES,
    make_report_files,
    make_order_line,
    manifest,
    make_report,
    make_report_id,
)

COMPONENT = (
    'export default function Sales() { useRows(`select 1 from "A"."main"."t"`) }\n'
)


def test_dry_run_warns_of_changed_and_duplicate_titles(spark, make_source):
    source = make_source(
        report_registry=[make_report(1, "A"), make_report(2, "B")],
        report_files=[
            *make_report_files("a", manifest("A")),
            *make_report_files("b", manifest("B")),
            *make_report_files("a", manifest("A"), branch="edit"),
            *make_report_files("a", manifest("New"), branch="rename"),
            *make_report_files("copy", manifest("B"), branch="copy"),
            *make_report_files("x", manifest("New"), branch="twins"),
            *make_report_files("y", manifest("New"), branch="twins"),
            *make_report_files("b", "{", branch="twins"),
        ],
    )
    assert_same_rows(
        jobs.merge_dry_run(spark, source),
        [
            ("edit", "a", "A", "A", "update", make_report_id(1), None, 0),
            ("rename", "a", "New", "A", "create", None, make_report_id(1), 0),
            ("copy", "copy", "B", None, "update", make_report_id(2), None, 1),
            ("twins", "x", "New", None, "conflict", None, None, 0),
            ("twins", "y", "New", None, "conflict", None, None, 0),
            ("twins", "b", None, "B", "invalid", None, None, 0),
        ],
    )


def test_source_checks_distinguish_new_from_preexisting_issues(spark, make_source):
    invalid_component = COMPONENT + '`select 1 from "a"."main"."gone"`\n'
    resources_with_unused = [*RESOURCES, {"url": "share:b", "alias": "Spare"}]
    source = make_source(
        share_tables=[("share:a", "main", "t")],
        report_files=[
            *make_report_files("sound", manifest(), DATABASES_DECLARATION + COMPONENT),
            *make_report_files(
                "sound",
                manifest(),
                '"a"."main"."t"; export { Sales as default };',
                "named",
            ),
            *make_report_files("old", manifest(), invalid_component),
            *make_report_files(
                "old",
                manifest(requiredResources=resources_with_unused),
                invalid_component + DATABASES_DECLARATION[:-1],
                "fix",
            ),
            *make_report_files(
                "sound", manifest(), '"a"."main"."t" "b"."main"."t"', "fix"
            ),
            *make_report_files("refused", None, "", "fix"),
        ],
    )
    assert_same_rows(
        jobs.check_sources(spark, source),
        [
            ("main", "old", "unknown_table", '"a"."main"."gone"', False),
            ("fix", "old", "unknown_table", '"a"."main"."gone"', False),
            ("fix", "old", "declaration_survives", "", True),
            ("fix", "old", "unused_resource", "spare", True),
            ("fix", "sound", "no_default_export", "", True),
            ("fix", "sound", "undeclared_alias", '"b"."main"."t"', True),
        ],
    )


def test_scaffolded_manifests_list_shares_declared_in_source(spark, make_source):
    source = make_source(
        report_files=[
            *make_report_files('new "one"', None, DATABASES_DECLARATION * 2),
            *make_report_files("complete", manifest()),
            *make_report_files("complete", None, "no declaration", branch="fix"),
            *make_report_files("unreadable", ""),
            ("reports/notes/notes.md", "main", ""),
        ]
    )
    drafts = {
        row.branch: row for row in jobs.scaffold_manifests(spark, source).collect()
    }
    assert {branch: (row.path, row.publishable) for branch, row in drafts.items()} == {
        "main": ('reports/new "one"/report_metadata.json', True),
        "fix": ("reports/complete/report_metadata.json", False),
    }
    assert json.loads(drafts["main"].content) == json.loads(
        manifest('new "one"', description="")
    )


def test_scaffolded_manifests_make_exactly_the_publishable_folders_valid(spark, sample):
    def get_valid_folders(files_df):
        validation_df = jobs.validate_manifests(spark, {"report_files": files_df})
        return set(rows_of(validation_df.where("valid").select("branch", "name")))

    files_df = read_table(spark, sample, "report_files")
    drafts_df = jobs.scaffold_manifests(spark, sample)
    expected = {
        (row.branch, row.path.split("/")[1])
        for row in drafts_df.collect()
        if row.publishable
    }
    newly_valid = get_valid_folders(
        files_df.unionByName(drafts_df.drop("publishable"))
    ) - get_valid_folders(files_df)
    assert expected and newly_valid == expected


def test_preview_query_results_are_compared_with_live_results(spark, make_source):
    table = '"shop"."main"."order_details"'
    valid_sql = f"select quantity from {table}"
    failing_sql = f"select missing from {table}"
    unmounted_sql = 'from "far"."main"."visits"'
    undeclared_sql = 'from "nobody"."main"."visits"'
    commented_sql = f"/* as before */ {valid_sql}"

    def make_published_report(index, title, *queries):
        resources = [
            {"url": "share:trade/core", "alias": "shop"},
            {"url": "far", "alias": "far"},
        ]
        content = " ".join(f"useRows(`{sql}`)" for sql in queries)
        return make_report(index, title, content, resources=resources)

    source = make_source(
        order_details=[
            make_order_line(1, quantity=2),
            make_order_line(1, quantity=2),
            make_order_line(2, quantity=None),
        ],
        share_tables=[
            ("share:trade/core", "main", "order_details"),
            ("far", "main", "visits"),
        ],
        report_registry=[
            make_published_report(0, "A", valid_sql, failing_sql),
            make_published_report(
                1,
                "A:sort (Preview)",
                f"{valid_sql} order by 1 desc",
                failing_sql,
                valid_sql,
            ),
            make_published_report(
                2, "A:double (Preview)", f"select quantity * 2 as quantity from {table}"
            ),
            make_published_report(3, "A:swap (Preview)", failing_sql, valid_sql),
            make_published_report(4, "Unpublished:new (Preview)", valid_sql),
            make_published_report(
                5, "B", valid_sql, unmounted_sql, failing_sql, valid_sql
            ),
            make_published_report(
                6,
                "B:move (Preview)",
                unmounted_sql,
                undeclared_sql,
                undeclared_sql,
                commented_sql,
            ),
        ],
    )
    assert_same_rows(
        jobs.preview_result_changes(spark, source).drop("preview_id", "live_id"),
        [
            ("sort", 1, "same_rows", 3, 3),
            ("sort", 2, "still_broken", None, None),
            ("sort", 3, "added", 3, None),
            ("double", 1, "other_rows", 3, 3),
            ("double", 2, "removed", None, None),
            ("swap", 1, "broken", None, 3),
            ("swap", 2, "repaired", 3, None),
            ("move", 1, "not_run", None, 3),
            ("move", 2, "broken", None, None),
            ("move", 3, "broken", None, None),
            ("move", 4, "same_rows", 3, 3),
        ],
    )


def test_previews_reading_different_tables_share_a_query_plan(
    spark, make_source, monkeypatch
):
    query_calls = []
    original_query = ReportSession.query
    monkeypatch.setattr(
        ReportSession,
        "query",
        lambda *args: query_calls.append(args) or original_query(*args),
    )
    units = {"live": [1, 2], "copy": [2, 1], "more": [1, 2, 2], "edit": [1, 3]}

    def make_published_report(index, name):
        title = f"A:{name} (Preview)" if index else "A"
        content = f'useRows(`select units from "far"."main"."{name}"`)'
        return make_report(
            index, title, content, resources=[{"url": "far", "alias": "far"}]
        )

    registry_source = make_source(
        report_registry=[make_published_report(*entry) for entry in enumerate(units)]
    )
    key_cols = ["url", "schema_name", "table_name"]
    rows = [("far", "main", name, value) for name in units for value in units[name]]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    tables_df = spark.createDataFrame(
        [("far", "main", name) for name in units], key_cols
    )
    source = {
        "report_registry": read_table(spark, registry_source, "report_registry"),
        "share_rows": spark.createDataFrame(
            rows_with_ids, ["row_id", *key_cols, "units"]
        ),
        "share_tables": tables_df,
        "share_columns": tables_df.selectExpr(
            "*", "'units' AS column_name", "1 AS position"
        ),
    }
    assert_same_rows(
        jobs.preview_result_changes(spark, source).select(
            "branch", "change", "preview_rows"
        ),
        [
            ("copy", "same_rows", 2),
            ("more", "other_rows", 3),
            ("edit", "other_rows", 2),
        ],
    )
    assert len(query_calls) == 1


def test_only_tables_used_in_preview_comparisons_are_rewritten(
    spark, make_source, monkeypatch
):
    rewritten_dfs = []
    original_fn = execution.ordered_by_table
    monkeypatch.setattr(
        execution,
        "ordered_by_table",
        lambda df: rewritten_dfs.append(df) or original_fn(df),
    )
    titles = {"Live": "A", "Edit": "A:edit (Preview)", "Other": "B"}
    resources = [{"url": "far", "alias": "far"}]
    reports = [
        make_report(
            index, title, f'useRows(`from "far"."main"."{name}"`)', resources=resources
        )
        for index, (name, title) in enumerate(titles.items())
    ]
    key_cols = ["url", "schema_name", "table_name"]
    rows = [(index, "far", "main", name, index) for index, name in enumerate(titles)]
    share_rows_df = spark.createDataFrame(rows, ["row_id", *key_cols, "units"])
    registry_source = make_source(report_registry=reports)
    source = {
        "report_registry": read_table(spark, registry_source, "report_registry"),
        "share_rows": share_rows_df,
        "share_tables": share_rows_df.select(key_cols),
        "share_columns": share_rows_df.selectExpr(
            *key_cols, "'units' AS column_name", "1 AS position"
        ),
    }
    changes_df = jobs.preview_result_changes(spark, source)
    assert rows_of(changes_df.select("change", "preview_rows", "live_rows")) == [
        ("other_rows", 1, 1)
    ]
    assert_same_rows(rewritten_dfs[0].select("row_id"), [(0,), (1,)])
