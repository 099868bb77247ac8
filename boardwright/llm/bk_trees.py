"""Hamming-distance search over 64-bit fingerprints using BK-trees.

In a BK-tree (Burkhard and Keller, 1973) each child is keyed by its Hamming distance to its parent.
A search at distance d from a node follows only the edges from d - radius to d + radius. A single
tree would still visit a constant fraction of all fingerprints, so they are sharded first: with the
bits split into radius + k blocks, fingerprints within the radius match on at least k blocks (Manku
et al., 2007). Each combination of k blocks gets one tree per value of those bits, so no match is
missed. Heavily skewed shards are split further by applying the same method to the remaining bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.llm.arrays import expand_counts
from boardwright.llm.documents import broadcast_if_small, map_batches
from boardwright.operators.graphs import union_components
from boardwright.operators.joins import lookup_join
from boardwright.sources.workspace import materialize

_NUM_DISTANCES = 65
_PROBES_PER_SEARCH = 256

# Replicating a fingerprint to one more tree costs about as much as visiting this many nodes.
_VISITS_PER_REPLICA = 256

# A shard that needs more than _MAX_PARTS forests is resharded with extended masks. Extensions are
# capped because fingerprints that are all close to each other can't be separated.
_MAX_PARTS = 8
_MAX_MASK_EXTENSIONS = 2

_SHARD_KEY = ["mask", "shard"]
_FOREST_SCHEMA = "mask bigint, shard bigint, part bigint, nodes binary, edges binary"


class BKForest(NamedTuple):
    """A set of BK-trees, one for each distinct value of the bits selected by ``mask``.

    ``nodes`` holds the roots sorted by that value, then the other fingerprints in the order of
    their incoming ``edges``. An edge is encoded as ``65 * parent + distance``.
    """

    mask: np.uint64
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def plant(cls, mask: np.uint64, fingerprints: np.ndarray) -> BKForest:
        """Build all trees breadth-first. The first fingerprint on each edge becomes the child."""
        pending = np.unique(fingerprints)
        edge_keys = pending & mask
        nodes, edges = [], []
        while len(pending):
            keys, first_idx, parents = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            distances = np.bitwise_count(pending ^ pending[first_idx][parents])
            edge_keys = (sum(map(len, nodes)) + parents) * _NUM_DISTANCES + distances
            edges.append(keys.astype(np.int32) if nodes else np.empty(0, np.int32))
            nodes.append(pending[first_idx])
            pending = pending[distances > 0]
            edge_keys = edge_keys[distances > 0]
        return cls(mask, np.concatenate(nodes), np.concatenate(edges))

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each probe's tree, yielding (probe, node) indices within ``radius`` per level."""
        root_keys = self.nodes[: len(self.nodes) - len(self.edges)] & self.mask
        node_idx = np.searchsorted(root_keys, probes & self.mask) % len(root_keys)
        probe_idx = np.flatnonzero(root_keys[node_idx] == probes & self.mask)
        node_idx = node_idx[probe_idx]
        while len(probe_idx):
            distance = np.bitwise_count(
                probes[probe_idx] ^ self.nodes[node_idx]
            ).astype(np.int64)
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            bounds = np.clip(
                [distance - radius, distance + radius + 1], 0, _NUM_DISTANCES
            )
            start, end = np.searchsorted(self.edges, node_idx * _NUM_DISTANCES + bounds)
            pair_idx, offsets = expand_counts(end - start)
            probe_idx = probe_idx[pair_idx]
            node_idx = len(root_keys) + start[pair_idx] + offsets


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int, forest_size: int = 4096
) -> DataFrame:
    """Find edges between distinct ``fingerprint`` values for near-duplicate clustering.

    The edges give the same connected components as all pairs within ``radius`` would.

    Small trees share a forest of up to about ``forest_size`` nodes, and a large shard is split into
    several forests that are searched against each other. Forests are broadcast if their measured
    size allows, and shuffled otherwise. A search returns at most one edge per fingerprint, never
    all pairs.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must lie between 0 and 63")
    assigned_df = _assign_forests(fingerprints_df, radius, forest_size)
    forests_df = materialize(
        assigned_df.groupBy(*_SHARD_KEY, "part").applyInArrow(
            _build_forest, _FOREST_SCHEMA
        )
    )
    probes_df = forests_df.selectExpr(
        *_SHARD_KEY, "explode(sequence(0L, part)) AS part", "nodes AS probes"
    )
    index_df = broadcast_if_small(forests_df, F.length("nodes") + F.length("edges"))
    return map_batches(
        probes_df.join(index_df, [*_SHARD_KEY, "part"]),
        lambda batches: (
            _search_forest_edges(row, radius)
            for batch in batches
            for row in batch.to_pylist()
        ),
        "fingerprint bigint, neighbour bigint",
    )


def build_block_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Build signed bit masks so any two fingerprints within ``radius`` match under at least one.

    Larger inputs get more and wider masks to keep the trees small.
    """

    def estimate_cost(k: int) -> float:
        tree_size = num_fingerprints / 2 ** (64 * k / (radius + k))
        return math.comb(radius + k, k) * (_VISITS_PER_REPLICA + tree_size)

    k = min(range(1, 65 - radius), key=estimate_cost)
    bounds = [64 * block // (radius + k) for block in range(radius + k + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    return [_to_signed_int64(sum(selected)) for selected in combinations(blocks, k)]


def extend_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` into ``radius + 1`` wider masks.

    Fingerprints within ``radius`` that match under ``mask`` also match under at least one of them.
    """
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [
        _to_signed_int64(mask | sum(unmasked_bits[block :: radius + 1]))
        for block in range(radius + 1)
    ]


def _assign_forests(
    fingerprints_df: DataFrame, radius: int, forest_size: int
) -> DataFrame:
    """Replicate each fingerprint to its forests, keyed by ``mask``, ``shard`` and ``part``."""
    num_fingerprints = fingerprints_df.count()
    masks = build_block_masks(num_fingerprints, radius)
    replicas_df = fingerprints_df.select(
        "fingerprint", F.explode(_mask_array_literal(masks)).alias("mask")
    )
    shard = F.pmod(
        F.xxhash64(F.expr("fingerprint & mask")),
        2 * num_fingerprints // forest_size + 1,
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    assigned_dfs = []
    for num_extensions in range(_MAX_MASK_EXTENSIONS + 1):
        replicas_df = replicas_df.withColumn("shard", shard)
        shard_sizes_df = replicas_df.groupBy(*_SHARD_KEY).agg(
            F.ceil(F.count("*") / forest_size).alias("parts")
        )
        large_shards_df = materialize(shard_sizes_df.where("parts > 1"))
        replicas_df = lookup_join(replicas_df, large_shards_df, _SHARD_KEY).fillna(
            {"parts": 1}
        )
        needs_reshard = (F.col("parts") > _MAX_PARTS) & F.lit(
            num_extensions < _MAX_MASK_EXTENSIONS
        )
        assigned_dfs.append(
            replicas_df.where(~needs_reshard).withColumn("part", part).drop("parts")
        )
        if large_shards_df.where(needs_reshard).isEmpty():
            break
        extended_masks = [extend_mask(mask, radius) for mask in masks]
        extensions_by_mask = F.map_from_arrays(
            _mask_array_literal(masks),
            F.array(*map(_mask_array_literal, extended_masks)),
        )
        skewed_df = materialize(
            replicas_df.where(needs_reshard).select("fingerprint", "mask")
        )
        replicas_df = skewed_df.withColumn(
            "mask", F.explode(extensions_by_mask[F.col("mask")])
        )
        masks = sorted({mask for extensions in extended_masks for mask in extensions})
    return reduce(DataFrame.union, assigned_dfs)


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _mask_array_literal(masks: list[int]) -> Column:
    return F.lit(masks).cast("array<bigint>")


def _build_forest(rows: pa.Table) -> pa.Table:
    mask, fingerprints = (
        rows[name].to_numpy().view(np.uint64) for name in ("mask", "fingerprint")
    )
    forest = BKForest.plant(mask[0], fingerprints)
    group_key = rows.select([*_SHARD_KEY, "part"]).slice(0, 1).to_pydict()
    return pa.table(
        {
            **group_key,
            "nodes": [forest.nodes.tobytes()],
            "edges": [forest.edges.tobytes()],
        }
    )


def _search_forest_edges(row: dict, radius: int) -> pa.RecordBatch:
    """Search a forest for a batch of probes and link each match to its component's minimum."""
    nodes, probes = (
        np.frombuffer(row[name], np.uint64) for name in ("nodes", "probes")
    )
    forest = BKForest(
        np.uint64(row["mask"] % 2**64), nodes, np.frombuffer(row["edges"], np.int32)
    )
    vertices, vertex_idx = np.unique(
        np.concatenate([nodes, probes]).view(np.int64), return_inverse=True
    )
    roots = np.arange(len(vertices))
    for start in range(0, len(probes), _PROBES_PER_SEARCH):
        for probe_idx, node_idx in forest.search(
            probes[start : start + _PROBES_PER_SEARCH], radius
        ):
            roots = union_components(
                roots, vertex_idx[np.stack([node_idx, len(nodes) + start + probe_idx])]
            )
    is_non_root = roots != np.arange(len(vertices))
    return pa.record_batch(
        {
            "fingerprint": vertices[is_non_root],
            "neighbour": vertices[roots[is_non_root]],
        }
    )
