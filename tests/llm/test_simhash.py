import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from boardwright.llm import bk_trees
from boardwright.llm.bk_trees import (
    BKForest,
    build_block_masks,
    find_hamming_edges,
    extend_mask,
)
from boardwright.llm.duplicate_jobs import near_copies
from boardwright.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
)

BASE_TEXT = random_text(9, 300)
ROWS = [
    *edge_case_rows(),
    *((30 + n, f"{BASE_TEXT} {random_text(n, 4 * n)}") for n in range(12)),
    (None, BASE_TEXT),
]


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def random_walk(count):
    """Generate fingerprints by repeatedly flipping a few bits of an earlier fingerprint."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    groups = components(fingerprints, close_pairs(fingerprints, 4))
    rows = [
        (doc_id, fingerprint) for (doc_id, _), fingerprint in zip(ROWS, fingerprints)
    ]
    descending = sorted((row for row in rows if row[0] is not None), reverse=True)
    min_ids = {groups[fingerprint]: doc_id for doc_id, fingerprint in descending}
    return [
        (doc_id, fingerprint, min_ids.get(groups[fingerprint]), groups[fingerprint])
        for doc_id, fingerprint in rows
    ]


@pytest.mark.parametrize("count", [0, 10**7, 10**10])
@pytest.mark.parametrize("radius", [0, 1, 4])
def test_fingerprints_within_radius_share_a_tree_at_any_corpus_size(count, radius):
    masks = build_block_masks(count, radius)
    rng = random.Random(0)
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        shared_mask = next(mask for mask in masks if mask & flip_mask == 0)
        assert any(mask & flip_mask == 0 for mask in extend_mask(shared_mask, radius))
    assert all(count >> (mask % 2**64).bit_count() < 1000 for mask in masks)


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_search_returns_exactly_the_nodes_within_radius(radius):
    fingerprints = random_walk(300)
    tree = BKForest.plant(np.uint64(0), fingerprints[::2])
    actual = {pair for hits in tree.search(fingerprints, radius) for pair in zip(*hits)}
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(fingerprints[:, None] ^ tree.nodes) <= radius))
    )


@pytest.mark.parametrize(
    "threshold, join", [("1", "BroadcastHashJoin"), ("-1", "SortMergeJoin")]
)
def test_oversized_shards_preserve_connected_components(
    spark, settings, threshold, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    fingerprints = random_walk(400).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges_df = find_hamming_edges(fingerprints_df, 4, forest_size=12)
    assert join in get_executed_plan(edges_df)
    assert components(fingerprints, edges_df.collect()) == components(
        fingerprints, close_pairs(fingerprints, 4)
    )


def test_skewed_block_is_split_by_remaining_bits(spark):
    skewed_df = spark.range(3000).selectExpr(
        "shiftleft(xxhash64(id), 12) AS fingerprint"
    )
    forests_df = bk_trees._assign_forests(skewed_df, radius=4, forest_size=100)
    assert forests_df.selectExpr("max(part) <= 1", "count(*)").first() == (
        True,
        9 * 3000,
    )


def test_groups_match_all_pairs_comparison(spark, expected):
    actual = near_copies(spark, {"documents": documents(spark, ROWS)}).collect()
    assert max(len(group) for *_, group in expected) > 2
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id, _ in expected
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    deduplicated_df = drop_near_duplicates(documents(spark, [*ROWS, ROWS[7], ROWS[3]]))
    min_ids = {group: min_id for _, _, min_id, group in expected}
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_ids.values()
    )
    assert_other_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
