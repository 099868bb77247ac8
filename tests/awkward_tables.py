"""Small random tables sampled from a few edge-case values to produce ties, duplicates and nulls.

All data, including the malformed manifests, is synthetic.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from tests.tables import (
    DATABASES_DECLARATION,
    to_datetime,
    make_report_files,
    make_order_line,
    make_order,
    make_report_id,
)

ORDER_IDS = [None, -5, 0, *range(1, 45), 2**63 - 1]
PRODUCT_IDS = [None, *range(1, 16), 2**40]
COUNTRIES = [None, "", "DE", "DE", "DE", "de", "DE ", "Ａ", "\U0001f600", "é", "é"]
TIMESTAMPS = [
    "2022-04-01",
    "2023-02-11 12:00",
    "2023-03-31 23:59:59.999999",
    "2023-04-01",
    "2023-12-31 23:59:59",
    "2024-01-01",
    "2024-02-29 12:00",
    "2024-03-10 02:30",
    "2024-03-31 23:59:59",
    "2024-04-01",
]
RAW_KEYS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "K-12",
        "1,200",
        "1e1",
        "\t12",
        "12\n",
        "١٢",
        "--3",
        "12.",
        ".5",
    ),
    *(
        " 12 ",
        "+12",
        "00012",
        "12.0",
        "12.5",
        "-4.5",
        "-0.4",
        "7",
        "8",
        "9",
        "3.4" + "9" * 20,
    ),
    *("9223372036854775807", "9223372036854775807.5", "-9223372036854775808", "9" * 45),
]
TITLES = ["A", "a", "A ", "", "it's | 100%", "é", "B", "C", "D", "E", "A:fix (Preview)"]
BRANCHES = ["main", "fix", "hotfix", "FIX", "a+(b).c", "ü/1", "x", "y", "z", ""]
URLS = [
    "share:trade/core",
    "share:trade/core/x",
    "share:a",
    "share:b",
    "share:c",
    "",
    None,
]
BROKEN_MANIFESTS = [
    None,
    "",
    "null",
    '"text"',
    "{}",
    '{"title": "A",}',
    '{"title": "A", "description": "cut o',
    "{'title': 'A'}",
    '{"title": NaN}',
    '{"title": "A"} trailing',
    '{"title": "A"}}',
    '{"title": "A"}]',
    '{"title": "A"}, {"title": "B"}',
    '{"title": "A"}, "more": 1',
    '[{"title": "A"}]',
    '{"Title": "A", "requiredResources": []}',
    '{"title": 7, "id": 7, "description": [7], "requiredResources": [{"url": "u", "alias": "a"}]}',
    '{"title": "A", "requiredResources": {"url": "u", "alias": "a"}}',
    '{"title": "A", "requiredResources": "[]"}',
    '{"title": "A", "requiredResources": [null]}',
    '{"title": "A", "requiredResources": [{"url": "u", "alias": "a"}, 1]}',
    '{"title": "A", "requiredResources": [{"url": 1, "alias": "a"}]}',
    '{"title": "A", "requiredResources": [{"url": "u", "Alias": "a"}]}',
    '{"title": "A", "requiredResources": [[{"url": "u", "alias": "a"}]]}',
    '{"requiredResources": ["", {"url": "u", "alias": "a"}], "title": "A"}',
    '{"description": [{"a": 1, "a": 2}, {"id": "inner"}], "title": "A"}',
    r'{"_title": "A", "\u0074itle": "_\"\\", "id": true, "description": "[]"}',
    r'{"title": "A\"}',
]
SOURCE_FRAGMENTS = [
    DATABASES_DECLARATION,
    DATABASES_DECLARATION.replace("\n", "\r\n"),
    DATABASES_DECLARATION.rstrip(),
    'export const REQUIRED_DATABASES = [\n{ path:"share:b",\n alias:\t"b" },\n];\n',
    "export const REQUIRED_",
    "DATABASES\n",
    "\n",
    "same\n",
    "same\n",
    "same\r\n",
    "größe",
    '`select 1 from "a"."main"."t" join "A"."Main"."T"."x"."y" "b"."old"."t" "k"."main"."u"`\n',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        **_generate_sales_tables(rng),
        **_generate_report_tables(rng),
        "repo_events": _generate_events(rng),
    }


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_sales_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def random_loaded_at():
        return to_datetime(pick(TIMESTAMPS[3:8])) + timedelta(
            hours=pick([0, 24, 72, 96]), seconds=pick([0, 1])
        )

    def random_line(order_id, product_id):
        price = pick(
            [None, 0, -2500, 0.05, 12.5, 999.99, 999500, 1005000, 9999999999.99]
        )
        quantity = pick([None, 0, -1, 1, 1, 1, 2, 7])
        discount = pick([None, 0, 0, 0.1, 0.5, 1, 1.5, -0.2])
        return make_order_line(
            order_id, product_id, price, quantity, discount, random_loaded_at()
        )

    dates = [None, "1970-01-01", "2034-03-01", *TIMESTAMPS]
    orders = [
        make_order(
            pick(ORDER_IDS[:-6]), pick(dates), pick(COUNTRIES), random_loaded_at()
        )
        for _ in range(110)
    ]
    lines = [
        random_line(pick(ORDER_IDS[:3] + ORDER_IDS[8:]), pick(PRODUCT_IDS))
        for _ in range(300)
    ]
    for week in range(30):
        orders.append(
            make_order(
                100 + week,
                to_datetime("2023-02-04") + timedelta(weeks=week),
                None,
                random_loaded_at(),
            )
        )
        lines.append(
            make_order_line(
                100 + week,
                price=pick([4, 5, 10, 10, 10, 20, 21]),
                loaded=random_loaded_at(),
            )
        )
    staged = [
        (row_id, *random_line(pick(RAW_KEYS), pick(RAW_KEYS))) for row_id in range(150)
    ]
    category_ids = [None, 1, 2, 3, 4, 5, 6, 99]
    names = [None, "", "Tools", "tools", "Tools", "null"]
    return {
        "sales_orders": _add_duplicates(rng, orders),
        "order_details": _add_duplicates(rng, lines),
        "staged_details": _add_duplicates(rng, staged),
        "products": _add_duplicates(
            rng,
            [
                (pick([*PRODUCT_IDS, 77]), pick(category_ids), pick(names))
                for _ in range(22)
            ],
        ),
        "categories": _add_duplicates(
            rng, [(pick(category_ids[:-1]), pick(names)) for _ in range(10)]
        ),
    }


def _generate_report_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def random_source():
        return "".join(rng.choices(SOURCE_FRAGMENTS, k=rng.randrange(6)))

    def random_resources():
        entries = [
            {"url": pick(URLS), "alias": pick(["a", "A", "b", "K", None])}
            for _ in "abc"
        ]
        valid = {"url": f"share:{rng.randrange(30)}", "alias": "own"}
        return pick(
            [
                None,
                [],
                [None],
                [valid],
                [valid],
                [valid, valid],
                entries[:1],
                [None, *entries],
            ]
        )

    def random_manifest():
        entries = [
            {"alias": pick("ab"), "url": pick(URLS[:-1]), "extra": 1} for _ in "ab"
        ]
        manifest = {
            "title": pick([*TITLES, *(f"T{i}" for i in range(20))]),
            "description": pick([None, "", "d", 5]),
            "requiredResources": pick([[{"url": "share:a", "alias": "a"}], entries]),
        }
        valid_json = json.dumps(manifest, indent=pick([None, 2])) + "\n"
        return pick([valid_json, valid_json, pick(BROKEN_MANIFESTS)])

    names = [
        "_draft",
        ".hidden",
        "a b",
        "a%20b",
        "a*[1]",
        "a:b",
        "ü.v2",
        *map(str, range(12)),
    ]
    files = [
        ("README.tsx", "main", DATABASES_DECLARATION),
        ("reports/loose.tsx", "fix", ""),
    ]
    for i, text in enumerate(BROKEN_MANIFESTS):
        files += make_report_files(f"broken-{i}", text)
    for branch in BRANCHES:
        for name in names if branch == "main" else rng.sample(names, 6):
            files += make_report_files(
                name, random_manifest(), pick([None] + [random_source()] * 7), branch
            )
            extra_file = pick(["old/report_metadata.json", "other.tsx", "data.gz"])
            files.append((f"reports/{name}/{extra_file}", branch, random_source()))
        files.append(("reports/only-notes/notes.md", branch, ""))

    def random_title():
        preview = f"{pick(TITLES)}:{pick([*BRANCHES, 'gone'])} (Preview)"
        plain_titles = [None, pick(TITLES), f"T{rng.randrange(20)}"]
        return pick([*plain_titles, preview, preview, preview + "\n"])

    def random_fields():
        return (
            random_title(),
            pick([None, "", "d"]),
            pick([None, "", random_source(), random_source()]),
            random_resources(),
        )

    registry = []
    for i in range(90):
        *text_fields, resources = random_fields()
        registry.append(
            (make_report_id(i), *text_fields, pick([None, 1, 2]), resources)
        )
    registry += [
        (make_report_id(100 + i), *row[1:]) for i, row in enumerate(registry[:10])
    ]

    target_ids = [
        None,
        "",
        "x",
        make_report_id(999),
        make_report_id(1) + "\n",
        " " + make_report_id(1),
    ]
    target_ids += [
        convert_case(make_report_id(i))
        for i in range(8)
        for convert_case in (str.lower, str.upper)
    ]
    edits = [
        (
            edit_id,
            pick(target_ids),
            pick(["content", "metadata", "metadata", "pin"]),
            pick([None, "A"]),
            *random_fields()[1:],
            to_datetime(pick(TIMESTAMPS[-4:])),
            to_datetime(pick(TIMESTAMPS[-5:])),
        )
        for edit_id in range(120)
    ]
    tables = [("main", "t"), ("Main", "T"), ("main", "u")]
    return {
        "report_files": files,
        "report_registry": registry,
        "registry_edits": _add_duplicates(rng, edits),
        "share_tables": [
            (url, *table) for url in [*URLS[:4], "share:idle"] for table in tables
        ],
    }


def _generate_events(rng: Random) -> list[tuple]:
    pick = rng.choice
    paths = [
        None,
        "README.md",
        "reports/x",
        "reports//y",
        *(f"reports/{n}/f" for n in "aabcdeÜ"),
    ]
    event_types = ["pull_request"] * 9 + ["merge", "branch_delete", "comment"]

    def random_event_time():
        offset = timedelta(minutes=15 * rng.randrange(8), microseconds=pick([0, 0, 1]))
        return to_datetime(pick(TIMESTAMPS[2::5])) + offset

    events = [
        (
            event_id,
            pick(event_types),
            pick(BRANCHES),
            pick([None, "main", "main", "elsewhere", *BRANCHES]),
            pick(
                [None, [], rng.choices(paths, k=3), [f"reports/{rng.randrange(15)}/f"]]
            ),
            random_event_time(),
            to_datetime(pick(TIMESTAMPS[-5:])),
        )
        for event_id in rng.sample(range(1000), 260)
    ]
    return _add_duplicates(rng, events)
