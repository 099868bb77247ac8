import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardwright.llm.duplicate_jobs import repeated_passages
from boardwright.llm.loser_tree import merge_sorted_runs
from boardwright.llm.repeated_spans import remove_repeated_spans
from boardwright.llm.suffix_anchors import (
    anchor_position_counts,
    generate_anchored_suffixes,
    refine_anchors,
)
from boardwright.llm.suffix_runs import (
    encode_runs,
    decode_and_merge_runs,
    find_repeats,
    train_run_dictionary,
    sort_and_deduplicate,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
)

property_test = settings(deadline=None, database=None)


def brute_force_repeated_spans(
    texts: list[bytes], length: int
) -> list[list[tuple[int, int]]]:
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        union(
            len(text),
            [
                (i, i + length)
                for i, window in enumerate(doc_windows)
                if counts[window] > 1
            ],
        )
        for text, doc_windows in zip(texts, windows)
    ]


def union(size, spans):
    covered = bytearray(size)
    for start, end in spans:
        covered[start:end] = b"x" * (end - start)
    return [run.span() for run in re.finditer(b"x+", covered)]


def between(text, spans):
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def collect_suffixes(texts, length):
    checksums = pa.array([0] * len(texts), pa.int32())
    docs = pa.record_batch(
        {"id": range(len(texts)), "checksum": checksums, "text": texts}
    )
    return pa.concat_batches(list(generate_anchored_suffixes(docs, length)))


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=30).map(str.encode)).map(sorted), max_size=9
    )
)
@property_test
def test_loser_tree_merges_runs_with_correct_lcp_lengths(runs):
    def with_lcp_lengths(strings):
        pairs = pairwise([b"", *strings])
        return [(len(os.path.commonprefix(pair)), pair[1]) for pair in pairs]

    front_coded_runs = [
        [(lcp, string[lcp:]) for lcp, string in with_lcp_lengths(run)] for run in runs
    ]
    merged = list(merge_sorted_runs(front_coded_runs))
    assert [row[1:] for row in merged] == with_lcp_lengths(sorted(sum(runs, [])))
    assert [
        [string for run, _, string in merged if run == n] for n in range(len(runs))
    ] == runs


@given(st.data(), st.sampled_from([1, 2, 7, 13, 50]))
@property_test
def test_sparse_suffixes_find_all_repeats_at_any_refinement_level(data, length):
    phrases = data.draw(
        st.lists(st.text("ab\0", max_size=length + 5), min_size=1, max_size=5)
    )
    texts = data.draw(
        st.lists(st.lists(st.sampled_from(phrases), max_size=8).map("".join))
    )
    texts = [text.encode() for text in texts] + [b"z" * length]

    suffixes = collect_suffixes(texts, length)
    for position_count in anchor_position_counts(length)[
        1 : data.draw(st.integers(1, 4))
    ]:
        suffixes = refine_anchors(suffixes, length, position_count)
    spans, runs_by_task = [], {}
    for batch in filter(
        len, (suffixes[: len(suffixes) // 2], suffixes[len(suffixes) // 2 :])
    ):
        batch, duplicate_spans = sort_and_deduplicate(batch)
        spans += duplicate_spans.to_pylist()
        for task, run in encode_runs(batch, batch["key"].to_numpy() % 3):
            runs_by_task.setdefault(task, []).append(run)
    for task_runs in runs_by_task.values():
        spans += find_repeats(*decode_and_merge_runs(task_runs), length).to_pylist()

    assert brute_force_repeated_spans(texts, length) == [
        union(
            len(text),
            [(span["start"], span["end"]) for span in spans if span["id"] == n],
        )
        for n, text in enumerate(texts)
    ]


def test_suffixes_are_sparse_and_refinement_splits_boilerplate_hot_keys():
    texts = [
        (random_text(n, 90) + random_text(0, 25) + random_text(n + 999, 90)).encode()
        for n in range(1, 200)
    ]
    suffixes = collect_suffixes(texts, 200)
    assert len(suffixes) < sum(map(len, texts)) / 70

    def max_key_count(batch):
        return np.unique(batch["key"], return_counts=True)[1].max()

    assert (
        max_key_count(suffixes) > 100
        and max_key_count(refine_anchors(suffixes, 200, 29)) < 5
    )


def test_trained_dictionary_losslessly_compresses_held_out_short_runs():
    vocabulary = random_text(0, 2000).encode().split()

    def build_partitioned_suffixes(seeds):
        texts = [
            b" ".join(random.Random(seed).choices(vocabulary, k=300)) for seed in seeds
        ]
        suffixes, _spans = sort_and_deduplicate(collect_suffixes(texts, 200))
        return suffixes, suffixes["key"].to_numpy() % 500

    dictionary = train_run_dictionary(*build_partitioned_suffixes(range(300)))
    suffixes, task_ids = build_partitioned_suffixes(range(300, 500))
    baseline_runs, dictionary_runs = (
        [run for _task, run in encode_runs(suffixes, task_ids, run_dict)]
        for run_dict in (b"", dictionary)
    )
    assert sum(map(len, dictionary_runs)) < 0.9 * sum(map(len, baseline_runs))
    assert (
        decode_and_merge_runs(dictionary_runs, dictionary)[0]
        == decode_and_merge_runs(baseline_runs)[0]
    )
    assert train_run_dictionary(suffixes[:1], task_ids[:1]) == b""


@pytest.mark.parametrize(
    "threshold, options",
    [
        ("1", {}),
        ("1", {"bytes_per_task": 5000}),
        ("-1", {"bytes_per_task": 10_000, "fan_out": 3}),
    ],
)
def test_edge_cases_match_brute_force_in_single_and_multiple_rounds(
    spark, settings, threshold, options
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    boilerplate = random_text(50, 25)
    passage = random_text(51, 80, "aéü語")
    rows = [
        *((doc_id, text and text[:70_000]) for doc_id, text in edge_case_rows()),
        *(
            (
                100 + n,
                random_text(n % 150, 20)
                + boilerplate
                + random_text(n % 140, 20, "xyz"),
            )
            for n in range(160)
        ),
        (20, f"é{passage}ü and more"),
        (21, f"start © {passage}ö".replace("© ", "©")),
        (22, "ab" * 400),
        (23, random_text(6, 40_000)[65_000:66_000]),
    ]
    deduplicated_df = remove_repeated_spans(documents(spark, rows), **options)
    actual = deduplicated_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)

    texts = [(row.text or "").encode() for row in actual]
    for row, text, spans in zip(actual, texts, brute_force_repeated_spans(texts, 200)):
        assert (row.spans, row.kept_bytes) == (spans, b"".join(between(text, spans)))
        expected_text = "".join(
            segment.decode(errors="ignore") for segment in between(text, spans)
        )
        assert row.kept_text == (row.text and expected_text)
    assert_other_columns_preserved(deduplicated_df, "spans", "kept_bytes", "kept_text")


def test_repeats_require_200_bytes_and_do_not_cross_document_boundaries(spark):
    long, short, split = (random_text(n, 60)[:200] for n in range(3))
    texts = [f"A{long}B", f"C{long}", f"D{short[1:]}E", f"F{short[1:]}"]
    texts += [split[:99], split[99:], split]
    expected_texts = ["AB", "C", *texts[2:], ""]
    docs_df = documents(spark, list(enumerate([*texts, None])), partitions=1)
    assert_same_rows(
        repeated_passages(spark, {"documents": docs_df}),
        [
            (
                n,
                len(text),
                200 * (n < 2),
                int(n < 2),
                hashlib.sha256(expected_text.encode()).hexdigest(),
            )
            for n, (text, expected_text) in enumerate(zip([*texts, ""], expected_texts))
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
