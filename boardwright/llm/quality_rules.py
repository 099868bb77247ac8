"""Rule-based quality filtering that scans each text once, regardless of policy changes.

A metrics table stores each document's metrics and a bitmask of the rules it fails. A policy is a
mask over those bits, so filtering, policy comparisons and ablations never rescan the text. All
metrics are row-level built-in expressions, so computing them requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.sources.workspace import materialize

# Failure condition per rule. Append only: a rule's position is its bit in stored metrics tables.
RULES = {
    "few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "100 * dup_line_chars > 30 * n_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "shouting": "100 * n_capitals > 70 * n_letters",
}

# Rules enforced by each policy version. Published versions are immutable.
POLICIES = {
    "v1": tuple(RULES)[:2],
    "v2": tuple(RULES)[:4],
    "v3": tuple(RULES)[:7],
}
BASE_POLICY = "v1"
CURRENT_POLICY = "v3"

PHRASE_WORDS = 5

# A policy version, or one or more rule names.
Policy = str | Sequence[str]

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Compute metrics over each full text and write them to ``path`` or the job's scratch storage.

    Returns one row per input row, including duplicates and null ids. Each row has ``doc_id``, the
    ``failures`` bitmask and the following counts (characters are counted in code points):

    - ``n_chars``, ``n_words`` (split on ASCII whitespace) and ``word_chars``;
    - ``n_letters``, ``n_capitals`` and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``, non-blank lines that duplicate an earlier line, and their ``dup_line_chars``;
    - ``n_repeat_words``, words covered by a repeated 5-gram, including its first occurrence.

    Null text is treated as empty, so all its counts are zero. Extra columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    counts_df = docs.select(
        "doc_id",
        # A generator stops the optimizer from recomputing a metric for every reference to it.
        F.inline(
            F.array(
                F.struct(
                    _let(_words(text), _word_counts).alias("words"),
                    _let(_non_blank_lines(text), _line_counts).alias("lines"),
                    _character_counts(text).alias("characters"),
                )
            )
        ),
    ).select("doc_id", "words.*", "lines.*", "characters.*")
    counts_df = counts_df.withColumn("n_letters", F.expr("word_chars - n_others")).drop(
        "n_others"
    )
    count_cols = [F.col(name).cast("bigint") for name in counts_df.columns[1:]]
    bit_exprs = (
        f"if({condition}, {policy_mask(rule)}L, 0L)"
        for rule, condition in RULES.items()
    )
    metrics_df = counts_df.select("doc_id", *count_cols).withColumn(
        "failures", F.expr(" | ".join(bit_exprs))
    )
    if path is None:
        return materialize(metrics_df)
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def policy_mask(policy: Policy) -> int:
    """Return the bitmask of the rules that a policy enforces."""
    rule_names = set(
        POLICIES.get(policy, [policy]) if isinstance(policy, str) else policy
    )
    if unknown := rule_names - RULES.keys():
        raise ValueError(f"no such policy or rule: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rule_names)


def passes_policy(policy: Policy = CURRENT_POLICY) -> Column:
    """Return a predicate that is true for metrics rows that pass every rule in the policy."""
    return F.col("failures").bitwiseAND(policy_mask(policy)) == 0


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add each document's ``kept`` flag and ``failed_rules`` under the policy."""
    rule_cols = [
        F.when(~passes_policy(rule), F.lit(rule)) for rule in _get_policy_rules(policy)
    ]
    failed_rules = F.array_compact(F.array(*rule_cols).cast("array<string>"))
    return metrics_df.withColumns(
        {"kept": passes_policy(policy), "failed_rules": failed_rules}
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """For each ``rule`` in a policy, count its failures and the documents and words only it removes.

    ``always_with`` is the bitmask of the other rules failed by every document that fails this one.
    """

    def aggregate_rule_stats(rule: str) -> Column:
        rule_mask = policy_mask(rule)
        is_only_failure = F.col("failures").bitwiseAND(policy_mask(policy)) == rule_mask
        other_failures = F.when(
            ~passes_policy(rule), F.col("failures").bitwiseXOR(rule_mask)
        )
        return F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(~passes_policy(rule)).alias("failing_documents"),
            F.count_if(is_only_failure).alias("regained_documents"),
            F.coalesce(
                F.sum(F.when(is_only_failure, F.col("n_words"))), F.lit(0)
            ).alias("regained_words"),
            F.coalesce(F.bit_and(other_failures), F.lit(0)).alias("always_with"),
        )

    stats_df = metrics_df.agg(
        F.array(*map(aggregate_rule_stats, RULES)).alias("effects")
    ).select(F.inline("effects"))
    return stats_df.where(F.col("rule").isin(_get_policy_rules(policy)))


def compare_policies(metrics_df: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count ``documents`` and ``words`` for each pass/fail combination of two policies."""
    return metrics_df.groupBy(
        passes_policy(old).alias("kept_before"), passes_policy(new).alias("kept_after")
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))


def _get_policy_rules(policy: Policy) -> list[str]:
    return [rule for rule in RULES if policy_mask(rule) & policy_mask(policy)]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )


def _character_counts(text: Column) -> Column:
    return F.struct(
        F.length(text).alias("n_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count(text, F.lit(rf"[^\p{{L}}{_WHITESPACE_CHARS}]")).alias(
            "n_others"
        ),
    )


def _line_counts(lines: Column) -> Column:
    def count_duplicates(distinct_lines: Column) -> Column:
        dup_line_chars = F.length(F.concat_ws("", lines)) - F.length(
            F.concat_ws("", distinct_lines)
        )
        n_dup_lines = F.size(lines) - F.size(distinct_lines)
        return F.struct(
            n_dup_lines.alias("n_dup_lines"), dup_line_chars.alias("dup_line_chars")
        )

    return _let(F.array_distinct(lines), count_duplicates)


def _word_counts(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS)

    def get_phrase(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(PHRASE_WORDS)]

    # Fast path: most texts have no duplicate phrase hashes, so their phrases need not be sorted.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_phrase(start)))
    phrases = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_phrase(start)).alias("words"), start.alias("start")
        ),
    )
    n_repeat_words = (
        F.when(F.size(words) <= PHRASE_WORDS, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - PHRASE_WORDS, 0)
        .otherwise(
            _let(
                _let(F.sort_array(phrases), _repeated_phrase_starts),
                _count_covered_words,
            )
        )
    )
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.concat_ws("", words)).alias("word_chars"),
        n_repeat_words.alias("n_repeat_words"),
    )


def _repeated_phrase_starts(ordered: Column) -> Column:
    """Return the start positions, ascending, of the duplicates in a sorted array of phrases."""

    def is_duplicate(phrase: Column, index: Column) -> Column:
        return phrase["words"].isin(
            *(F.get(ordered, index + offset)["words"] for offset in (-1, 1))
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the phrases at the sorted ``starts``, counting overlaps once."""

    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(PHRASE_WORDS))

    return _array_sum(F.transform(starts, count_new_words))
