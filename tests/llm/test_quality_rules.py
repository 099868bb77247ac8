import re
from collections import Counter

import pytest

from boardwright.llm import quality_rules
from boardwright.llm.filter_jobs import rule_verdicts
from boardwright.llm.quality_rules import (
    apply_policy,
    build_quality_metrics,
    compare_policies,
    policy_mask,
    compute_rule_ablations,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
)

CLEAN_TEXT = random_text(0, 60)

# Synthetic texts mapped to the quality rules they violate.
EXPECTED_VIOLATIONS = {
    CLEAN_TEXT: [],
    "too short": ["few_words"],
    "SHORT": ["few_words", "shouting"],
    f"{CLEAN_TEXT} {CLEAN_TEXT}": ["repeated_phrases"],
    CLEAN_TEXT.replace(" ", " | "): ["many_symbols"],
    "\n".join(f"{word}\nsubscribe" for word in CLEAN_TEXT.split()): ["repeated_lines"],
    " ".join(word * 9 for word in CLEAN_TEXT.split()): ["odd_word_length"],
    " ".join(map(str, range(100, 140))): ["few_letters"],
    CLEAN_TEXT.upper(): ["shouting"],
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(map(str.isalpha, text)),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rules") / "ledger")
    return build_quality_metrics(
        documents(spark, list(enumerate(EXPECTED_VIOLATIONS))), path
    )


def test_metrics_match_reference_on_edge_cases(spark):
    texts = ["a " * n for n in range(4, 8)]
    texts += ["x\nx\nx \n \n \nx\r\nx", "a b c d e\x0bf\x0ca b c d e"]
    texts += [
        " ".join(random_text(n, 1, "ab")[0] for n in range(start, 40))
        for start in range(25)
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    metrics_df = build_quality_metrics(documents(spark, rows)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_letters",
    )
    assert_same_rows(
        metrics_df, [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows]
    )


def test_each_rule_flags_expected_documents(ledger):
    actual = sorted(
        apply_policy(ledger).select("doc_id", "failed_rules", "kept").collect()
    )
    assert actual == [
        (n, rules, not rules) for n, rules in enumerate(EXPECTED_VIOLATIONS.values())
    ]


def test_policy_comparison_uses_only_stored_metrics(ledger):
    changes_df = compare_policies(ledger, "v1", ["few_words", "shouting"]).drop("words")
    expected = [(True, True, 5), (True, False, 1), (False, True, 1), (False, False, 2)]
    assert_same_rows(changes_df, expected)
    assert apply_policy(ledger, []).where("kept").count() == len(EXPECTED_VIOLATIONS)


def test_ablations_report_removals_unique_to_each_rule(ledger):
    stats_by_rule = {
        row.rule: row[1:] for row in compute_rule_ablations(ledger).collect()
    }
    assert stats_by_rule["few_words"] == (2, 1, 2, 0) and stats_by_rule["shouting"] == (
        2,
        1,
        60,
        0,
    )
    short_doc_ablations = compute_rule_ablations(
        ledger.where("n_words = 1"), "v1"
    ).collect()
    assert short_doc_ablations == [
        ("few_words", 1, 1, 1, 64),
        ("repeated_phrases", 0, 0, 0, 0),
    ]


def test_published_policy_masks_are_stable():
    assert [policy_mask(version) for version in ("v1", "v2", "v3")] == [3, 15, 127]
    with pytest.raises(ValueError, match="v9"):
        policy_mask("v9")


def test_empty_input_returns_empty_metrics(spark):
    metrics_df = build_quality_metrics(documents(spark, []))
    assert metrics_df.isEmpty()
    assert {row[1:] for row in compute_rule_ablations(metrics_df).collect()} == {
        (0, 0, 0, 0)
    }


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, sample, monkeypatch):
    monkeypatch.setattr(quality_rules, "materialize", lambda df: df)
    plan = get_executed_plan(rule_verdicts(spark, sample))
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("array_remove") == 1
    )


def test_rule_verdicts_match_sql_definition_on_sample(spark, sample):
    assert_matches_sql(rule_verdicts(spark, sample), "rule_verdicts", sample)
