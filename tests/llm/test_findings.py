from collections import Counter

import pytest
from pyspark.sql import functions as F

from boardwright.llm import findings
from boardwright.llm.exact_duplicates import mark_exact_duplicates
from boardwright.llm.findings import join_findings, split_by_key_filter
from boardwright.llm.repeated_spans import remove_repeated_spans
from boardwright.llm.simhash import drop_near_duplicates
from tests.llm.corpus import documents, edge_case_rows, get_executed_plan

LIMITS_BY_STRATEGY = {
    "broadcast": {},
    "bitmap": {"BROADCAST_BYTES": 0},
    "shuffle": {"_MAX_BITS": 0},
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one join key, and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 <> 1 THEN id END AS key"
    return spark.range(9000, numPartitions=3).selectExpr(
        key_expr, "'mine' AS page", "id AS bitmap"
    )


@pytest.fixture
def found(spark):
    return spark.range(0, 20_000, 10, numPartitions=2).selectExpr(
        "id AS key", "-id AS finding"
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize("plan", LIMITS_BY_STRATEGY)
def test_each_strategy_matches_plain_join(
    rows, found, settings, monkeypatch, plan, how
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    for name, limit in LIMITS_BY_STRATEGY[plan].items():
        monkeypatch.setattr(findings, name, limit)
    joined = join_findings(rows, found, "key", how, F.lit(16))
    assert ("bitmap_construct_agg" in get_executed_plan(joined)) == (plan == "bitmap")
    assert get_executed_plan(joined).count("SortMergeJoin") == (plan != "broadcast")
    assert Counter(joined.collect()) == Counter(rows.join(found, "key", how).collect())


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(rows, found):
    candidates, unmatched = split_by_key_filter(rows, found, "key", 32 * found.count())
    assert unmatched.join(found, "key").isEmpty()
    assert candidates.join(found, "key", "left_anti").count() < unmatched.count() / 15


def test_rejects_non_left_join_types(rows, found):
    with pytest.raises(ValueError, match="no left join"):
        join_findings(rows, found, "key", "full", F.lit(16))


@pytest.mark.parametrize(
    "operator", [mark_exact_duplicates, drop_near_duplicates, remove_repeated_spans]
)
def test_bitmap_strategy_preserves_operator_results(spark, monkeypatch, operator):
    docs = documents(spark, edge_case_rows())
    expected = Counter(map(repr, operator(docs).collect()))
    monkeypatch.setattr(findings, "BROADCAST_BYTES", 0)
    actual = operator(docs)
    assert "bitmap_construct_agg" in get_executed_plan(actual)
    assert Counter(map(repr, actual.collect())) == expected
