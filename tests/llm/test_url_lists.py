import random
from datetime import datetime, timedelta

from boardwright.llm.url_lists import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_other_columns_preserved, with_clashing_columns

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"

# All URLs are synthetic.
HOSTS = ["site.test", "a.site.test", "b.a.site.test", "mysite.test"]
PATHS = ["", "/x", "/x/y", "/xy"]


def day(number):
    return None if number is None else datetime(2024, 1, 1) + timedelta(days=number)


def reference_verdict(host, path, fetched_at, entries):
    active_matches = []
    for domain, prefix in ((domain, prefix) for domain in HOSTS for prefix in PATHS):
        if f".{host}".endswith(f".{domain}") and f"{path}/".startswith(f"{prefix}/"):
            history = [
                (start or datetime.min, ACTIONS.index(action), end or datetime.max)
                for pattern, action, start, end in entries
                if pattern == domain + prefix and (start or datetime.min) <= fetched_at
            ]
            _start, priority, end = max(history, default=(None, 0, None))
            if priority and fetched_at < end:
                status = f"{ACTIONS[priority]}ed"
                active_matches.append(
                    (len(domain), len(prefix), status, domain + prefix)
                )
    return max(active_matches, default=(0, 0, "unlisted", None))[2:]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("Site.Test.", "block", None, None),
        ("https://site.test/", "block", day(1), None),
        ("site.test", "remove", day(3), None),
        ("site.test", "allow", day(5), None),
        ("site.test", "block", day(5), day(7)),
        ("site.test", "allow", day(9), day(9)),
        ("site.test//x/", "allow", day(2), None),
        ("site.test", "frown", day(6), None),
        ("site.test", None, day(6), None),
        (None, "block", day(0), None),
        ("/x", "block", day(0), None),
    ]
    assert_same_rows(
        build_validity_intervals(spark.createDataFrame(entries * 2, ENTRIES_SCHEMA)),
        [
            ("site.test", "block", None, day(3)),
            ("site.test", "block", day(5), day(7)),
            ("site.test/x", "allow", day(2), None),
        ],
    )


def test_timelines_spanning_multiple_partitions_match_reference(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    days = [None, *map(day, range(40))]
    expiries = days + [None] * 50

    def sample_host_and_path():
        return rng.choices(HOSTS, [6, 1, 1, 1])[0], rng.choices(PATHS, [6, 1, 1, 1])[0]

    entries = [
        (
            "".join(sample_host_and_path()),
            rng.choice(ACTIONS),
            rng.choice(days),
            rng.choice(expiries),
        )
        for _ in range(60)
    ]
    captures = [
        (rng.choice(HOSTS), rng.choice(PATHS), rng.choice(days[1:])) for _ in range(900)
    ]
    rows = [(f"http://{host}{path}", fetched_at) for host, path, fetched_at in captures]
    entries_df = spark.createDataFrame(entries, ENTRIES_SCHEMA)
    classified_df = classify_captures(
        spark.createDataFrame(rows, CAPTURES_SCHEMA), entries_df
    )
    assert_same_rows(
        classified_df.select("url", "fetched_at", "status", "listed_pattern"),
        [
            row + reference_verdict(*capture, entries)
            for row, capture in zip(rows, captures)
        ],
    )


def test_classifies_edge_case_captures(spark):
    deep_pattern = "a." * 20_000 + "test" + "/x" * 20_000
    expected = [
        (f"http://www.{deep_pattern}/page", day(1), "blocked", False),
        (" HTTPS://me:pw@WWW.Site.Test.:8080//ads/?q=/a#b ", day(1), "blocked", False),
        ("site.test/ads/" + "deep/" * 50_000, day(1), "blocked", False),
        ("http://[::1]:80/", day(1), "blocked", False),
        ("http://site.test/ads", day(0), "unlisted", True),
        ("http://site.test/ADS", day(1), "unlisted", True),
        ("http://site.test@other.test/ads", day(1), "unlisted", True),
        ("http://other.test/?to=site.test/ads", day(1), "unlisted", True),
        ("http://site.test/ads", None, "undated", False),
        *(
            (url, day(1), "invalid_url", False)
            for url in (None, "", "http:///ads", "no address")
        ),
    ] * 2
    captures_df = with_clashing_columns(
        spark.createDataFrame([row[:2] for row in expected], CAPTURES_SCHEMA)
    )
    entries = [
        (pattern, "block", day(1), None)
        for pattern in ("site.test/ads", "[::1]", deep_pattern)
    ]
    classified_df = classify_captures(
        captures_df, spark.createDataFrame(entries, ENTRIES_SCHEMA)
    )
    assert_same_rows(
        classified_df.select("url", "fetched_at", "status", "kept"), expected
    )
    assert_other_columns_preserved(classified_df, "status", "kept")


def test_empty_tables(spark):
    captures_df = spark.createDataFrame([("http://site.test", day(0))], CAPTURES_SCHEMA)
    entries_df = spark.createDataFrame(
        [("site.test", "block", None, None)], ENTRIES_SCHEMA
    )
    assert (
        classify_captures(captures_df, entries_df.limit(0)).first().status == "unlisted"
    )
    assert classify_captures(captures_df.limit(0), entries_df).collect() == []
