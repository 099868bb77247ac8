"""Test column expressions against hand-calculated expected values."""

import uuid
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from boardwright.functions import calendar, display, keys, money, reports
from boardwright.functions.report_sql import (
    extract_embedded_queries,
    extract_table_names,
)


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression over the given values of column ``x``."""

    def evaluate(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_results(expression, data_type, expected):
        assert dict(zip(expected, apply(expression, data_type, expected))) == expected

    return assert_results


def test_scaling_rounds_once_with_ties_away_from_zero(check):
    cases = {
        "1005000": "1.01",
        "1004999.9999": "1.00",
        "285000": "0.29",
        "-1005000": "-1.01",
    }
    check(
        money.scale_and_round("x", money.MILLION, 2),
        "decimal(38,4)",
        {Decimal(amount): Decimal(rounded) for amount, rounded in cases.items()},
    )


def test_scaling_requires_power_of_ten(spark):
    with pytest.raises(ValueError, match="power of ten"):
        money.scale_and_round("x", 1024)


def test_rounded_mean_is_exact_near_half_cent_boundary(apply):
    rng = Random(0)
    cases = []
    for _ in range(200):
        count = rng.choice([1, 3, 7, 10**6, 10**11])
        midpoint = (Decimal(rng.randrange(-(10**9), 10**9)) + Decimal("0.5")) / 100
        cases.append(
            (midpoint * count + rng.choice([-1, 0, 1]) * Decimal("0.0001"), count)
        )
    mean_expr = money.rounded_mean(F.col("x.amount"), F.col("x.orders"))
    with localcontext(prec=60):
        expected = [
            (amount / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for amount, n in cases
        ]
    data_type = "struct<amount: decimal(38,4), orders: bigint>"
    assert apply(mean_expr, data_type, [*cases, (Decimal(5), 0)]) == [*expected, None]


def test_format_currency(check):
    expected = {
        None: "$0",
        12.5: "$12.5",
        100.0: "$100",
        999.99: "$999.99",
        -2500.0: "$-2500",
        1000.0: "$1K",
        2500.0: "$3K",
        999500.0: "$1000K",
        1e6: "$1.0M",
        1450000.0: "$1.5M",
        2.5e9: "$2500.0M",
    }
    check(display.format_currency("x"), "double", expected)


def test_format_count(check):
    check(display.format_count("x"), "bigint", {1234567: "1,234,567", None: "0"})
    check(
        display.format_count("x", grouped=False),
        "bigint",
        {1234567: "1234567", None: "0"},
    )


def test_try_parse_key(check):
    valid = {" 12 ": 12, "+12": 12, "00012": 12, "12.2": 12, "12.5": 13, "-12.5": -13}
    boundary = {"9223372036854775807.4": 2**63 - 1, "9223372036854775807.5": None}
    invalid = dict.fromkeys([None, "", "n/a", "1,200", "1e3", "12\n", "١٢", "9" * 50])
    check(keys.try_parse_key("x"), "string", valid | boundary | invalid)


def test_strict_parsers_preserve_nulls_and_raise_on_invalid_input(apply):
    valid_id = str(uuid.UUID(int=0xABC))
    assert apply(keys.parse_key(F.col("x")), "string", ["7.0", None]) == [7, None]
    assert apply(keys.parse_uuid(F.col("x")), "string", [valid_id.upper(), None]) == [
        valid_id,
        None,
    ]
    with pytest.raises(PySparkException, match="not a 64-bit key: 'x'"):
        apply(keys.parse_key(F.col("x")), "string", ["x"])
    with pytest.raises(PySparkException, match="not a UUID"):
        apply(keys.parse_uuid(F.col("x")), "string", [valid_id + "\n"])


def test_name_based_uuid_is_deterministic(apply):
    first, repeated, other = apply(
        keys.name_based_uuid(F.col("x")), "string", ["a", "a", "b"]
    )
    assert first == repeated != other
    assert str(uuid.UUID(first)) == first and uuid.UUID(first).version == 3


def test_calendar_seconds_are_floored_before_and_after_unix_epoch(check):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(1970, 1, 1, 0, 0, 0, 500_000),
    ]
    expected = {ts: (ts - datetime.min) // timedelta(seconds=1) for ts in timestamps}
    check(calendar.to_calendar_seconds("x"), "timestamp_ntz", expected)


def test_month_series_includes_both_endpoints(apply):
    series = calendar.month_series("x", F.lit(date(2024, 3, 1)))
    months = [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]
    assert apply(series, "date", [date(2023, 12, 31), date(2024, 3, 9)]) == [
        months,
        months[-1:],
    ]


def test_strip_declaration(check):
    expected = {
        "MARK x\na\nMARK y\nb": "a\nb",
        "a\n  MARK x\r\nb\nMARK y": "a\n  b\nMARK y",
        "MARK [\n1]\n": "1]\n",
        "MAMARK\nRK\n": "MARK\n",
        "": "",
    }
    check(reports.strip_declaration("x", "MARK"), "string", expected)
    check(reports.strip_declaration("x", "a.c"), "string", {"abc\na.c\n": "abc\n"})


def test_format_preview_title_and_extract_branch(check):
    titles = {"fix": "Sales:fix (Preview)", "": "Sales", None: "Sales"}
    check(reports.format_preview_title(F.lit("Sales"), F.col("x")), "string", titles)
    branches = {
        "Q1: sales:a+(b) (Preview)": "a+(b)",
        ":fix (Preview)": "fix",
        "Sales: (Preview)": None,
        "Sales (Preview)": None,
        "Sales:fix (Preview)\n": None,
        "Sales:fix (preview)": None,
    }
    check(reports.extract_preview_branch("x"), "string", branches)


def test_format_resources(apply):
    resources = [None, [], [("u", "a"), ("u", None), None, (None, "b")]]
    data_type = "array<struct<url: string, alias: string>>"
    assert apply(reports.format_resources("x"), data_type, resources) == [
        "",
        "",
        "a=u;=u;;b=",
    ]


def test_extract_folder_names(apply):
    paths = [
        "reports/a/x",
        "reports/a/y/z",
        "reports/b",
        "docs/reports/c/x",
        None,
        "reports/A/",
    ]
    assert apply(reports.extract_folder_names("x"), "array<string>", [paths, None]) == [
        ["a", "A"],
        [],
    ]


def test_extract_embedded_queries_and_table_names(apply):
    source = 'f(`$${n}M`) select useRows(` -- top\n SELECT 1 FROM "A"."b"."c"."d"."e"`) `selection`'
    assert apply(F.size(extract_embedded_queries("x")), "string", [source]) == [1]
    assert apply(extract_table_names("x"), "string", [source]) == [['"a"."b"."c"']]
