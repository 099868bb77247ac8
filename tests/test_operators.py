"""Test the generic operators against brute-force reference results."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from boardwright.operators import joins
from boardwright.operators.graphs import resolve_chain_roots, connected_components
from boardwright.operators.ordered import (
    add_running_totals,
    top_n_per_group,
    build_version_history,
)
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def many_slices(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    rng = Random(1)
    groups = ["hot"] * 8 + ["cold", None]
    rows = [(rng.choice(groups), i, rng.randrange(-3, 4)) for i in range(400)]
    expected = []
    for group in set(groups):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[2]
        )
        totals = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, i + 1, totals[i], len(group_rows), totals[-1])
            for i, row in enumerate(group_rows)
        ]
    df = spark.createDataFrame(rows, "name string, id int, amount int")
    assert_same_rows(
        add_running_totals(df, ["name"], [F.desc("amount"), "id"], ["amount"]), expected
    )


def test_versions_span_partitions_without_changes(spark, many_slices):
    start = datetime(2024, 1, 1)
    titles = ["a"] * 150 + [None] * 3 + ["b", "a"] * 20 + [None] * 120 + ["c"]
    timestamps = [None, *(start + timedelta(days=i // 50) for i in range(len(titles)))]
    states = [("hot", title, i, timestamps[i]) for i, title in enumerate(titles)]
    change_rows = [next(run) for _, run in groupby(states, key=lambda state: state[1])]
    end_times = [state[3] for state in change_rows[1:]] + [None]
    expected = [(*state, i + 1, end_times[i]) for i, state in enumerate(change_rows)]
    single_version_row = ("other", None, 0, None)
    df = spark.createDataFrame(
        [*states, single_version_row],
        "id string, title string, edit int, valid_from timestamp_ntz",
    )
    assert_same_rows(
        build_version_history(df, "id", ["title"], "edit"),
        [*expected, (*single_version_row, 1, None)],
    )


@pytest.mark.parametrize("limit", [2, 1001])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(spark, limit):
    df = spark.range(3000).selectExpr("id % 2 AS parity", "id")
    expected = [(i % 2, i, i // 2 + 1) for i in range(2 * limit)]
    assert_same_rows(top_n_per_group(df, ["parity"], ["id"], limit), expected)


def test_replicate_rows_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_CHUNK", 4)
    replicated_df = joins.replicate_rows(spark.range(1, 11), F.col("id"))
    assert Counter(rows_of(replicated_df)) == {(i,): i for i in range(1, 11)}


def test_block_join_returns_each_match_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "MEMBERS_PER_BLOCK", 4)
    df = spark.range(33).selectExpr(
        "id < 30 AS large", "if(id < 30, 30, 3) AS size", "id"
    )
    left_df = df.withColumnRenamed("id", "a")
    right_df = df.withColumnRenamed("id", "b")
    joined_df = joins.block_join(left_df, right_df, "large", "b", "size").select(
        "a", "b"
    )
    assert_same_rows(
        joined_df,
        [(a, b) for a in range(33) for b in range(33) if (a < 30) == (b < 30)],
    )


def test_connected_components_across_partitions(spark):
    rng = Random(2)
    nodes = [f"n{i}" for i in rng.sample(range(10_000), 160)]
    chain = nodes[:60]
    star = nodes[60:150]
    ring = nodes[150:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring[:2]),
    ]
    rng.shuffle(edges)
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    edges_df = spark.createDataFrame(edges, "a string, b string").repartition(8)
    assert_same_rows(connected_components(edges_df), expected)


def test_chains_resolve_to_root_and_cycles_to_null(spark):
    chain = [(f"c{depth}", f"c{depth - 1}") for depth in range(1, 38)]
    cyclic_edges = [("self", "self"), ("x", "y"), ("y", "z"), ("z", "x"), ("tail", "x")]
    expected = [(*edge, "c0", depth) for depth, edge in enumerate(chain, start=1)]
    edges_df = spark.createDataFrame(chain + cyclic_edges, "node string, parent string")
    assert_same_rows(
        resolve_chain_roots(edges_df),
        expected + [(*edge, None, None) for edge in cyclic_edges],
    )
