"""Tests for the command-line interface."""

from datetime import date

import pytest

from boardwright import jobs
from boardwright.cli import build_parser, main
from tests.compare import assert_matches_definition


@pytest.mark.parametrize("name", jobs.__all__)
def test_every_job_is_a_documented_command(name):
    assert getattr(jobs, name).__doc__
    assert build_parser().parse_args([name, "tables"]).source == "tables"


def test_options_match_job_parameters():
    parse = build_parser().parse_args
    assert parse(["monthly_revenue", "tables"]).as_of is None
    assert parse(["cast_line_keys", "tables", "--strict"]).strict
    cutoffs = parse(
        ["refresh_revenue_summary", "tables", "--cutoffs", "2024-02-01"]
    ).cutoffs
    assert cutoffs == [date(2024, 2, 1)]


def test_conf_and_mounts_are_parsed_as_key_value_pairs(capsys):
    parse = build_parser().parse_args
    options = parse(
        ["run_report_queries", "tables", "--conf", "a=b=c", "--mounts", "share:a=/a"]
    )
    assert (options.conf, options.mounts) == ([("a", "b=c")], [("share:a", "/a")])
    with pytest.raises(SystemExit):
        parse(["sales_kpis", "tables", "--conf", "a"])
    assert "expected NAME=VALUE" in capsys.readouterr().err


def test_result_is_printed_or_saved(spark, awkward, output, capsys):
    command = ["monthly_revenue", awkward, "--as-of", "2024-03-15"]
    main([*command, "--months", "1"])
    assert "Mar 2024" in capsys.readouterr().out
    main([*command, "--save", output])
    assert_matches_definition(spark.read.parquet(output), "monthly_revenue", awkward)
