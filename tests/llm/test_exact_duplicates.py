from collections import Counter, defaultdict

from pyspark.sql import functions as F

from boardwright.llm import exact_duplicates
from boardwright.llm.duplicate_jobs import exact_copies
from boardwright.llm.exact_duplicates import ascii_lower, mark_exact_duplicates
from boardwright.sources.workspace import materialize
from tests.llm.corpus import (
    assert_matches_sql,
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    get_executed_plan,
)

ROWS = [
    *edge_case_rows(),
    (20, "Élan"),
    (21, "élan"),
    (22, "éLAN"),
    (None, "élan"),
    (23, "élan "),
]


def assert_groups_match_reference(marked, input_rows, normalize=bytes, select_id=min):
    groups = defaultdict(list)
    for row in (actual_rows := marked.collect()):
        groups[normalize((row.text or "").encode())].append(row)
    assert Counter(row[:2] for row in actual_rows) == Counter(input_rows)
    for members in groups.values():
        keep_id = select_id(
            (row.doc_id for row in members if row.doc_id is not None), default=None
        )
        assert {(row.keep_id, row.group_size) for row in members} == {
            (keep_id, len(members))
        }
        assert [row.doc_id for row in members if row.kept] == [keep_id]


def test_keeps_smallest_id_per_duplicate_group(spark):
    marked = mark_exact_duplicates(documents(spark, ROWS))
    assert_groups_match_reference(marked, ROWS)
    assert_other_columns_preserved(marked, "keep_id", "group_size", "kept")


def test_keeps_largest_id_ignoring_ascii_case_with_broadcast_disabled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    marked = mark_exact_duplicates(documents(spark, ROWS), ascii_lower, keep="largest")
    assert_groups_match_reference(marked, ROWS, bytes.lower, max)


def test_content_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = list(enumerate(["ab", "cd", "ab", "ef", "cd", "ab", "xyz"]))
    marked = mark_exact_duplicates(
        documents(spark, rows), content_hash=lambda text: F.unhex(F.hex(F.length(text)))
    )
    assert_groups_match_reference(marked, rows)


def test_plans_contain_no_python_udfs(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(
        exact_duplicates, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    steps.append(mark_exact_duplicates(documents(spark, ROWS), ascii_lower))
    assert not any("Python" in get_executed_plan(step) for step in steps)
    assert "md5" not in get_executed_plan(steps[-1])


def test_duplicate_text_is_normalized_once_for_all_comparisons(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(
        exact_duplicates, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    steps.append(mark_exact_duplicates(documents(spark, ROWS), ascii_lower))
    assert sum("translate" in get_executed_plan(step) for step in steps) == 2


def test_ascii_lower_changes_only_ascii_letters_in_arbitrary_bytes(spark):
    # Synthetic byte strings; many are invalid UTF-8.
    contents = [
        b"",
        bytes(range(128)),
        bytes(range(256)),
        *(b"Q%cZ" % n for n in range(256)),
    ]
    contents += [text.encode() for _, text in ROWS if text]
    df = spark.createDataFrame([(content,) for content in contents], "content binary")
    lowercased = df.select(ascii_lower(df.content)).collect()
    assert [content for [content] in lowercased] == [
        content.lower() for content in contents
    ]


def test_key_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    rows = list(enumerate(["ab", "cd", "AB", "xyz"]))
    marked = mark_exact_duplicates(documents(spark, rows), ascii_lower)
    assert_groups_match_reference(marked, rows, bytes.lower)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, []), ascii_lower).collect() == []


def test_sample_matches_sql_definition(spark, sample):
    assert_matches_sql(exact_copies(spark, sample), "exact_copies", sample)
