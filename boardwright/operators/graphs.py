"""Compute reachability in graphs of any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from boardwright.operators.joins import lookup_join
from boardwright.sources.workspace import materialize

_BATCHES_PER_FOREST = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no output row. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    unique_edges = edges.toDF("node", "root").distinct()
    links = materialize(
        unique_edges.mapInPandas(_reduce_to_star_forest, unique_edges.schema).distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def resolve_chain_roots(parents: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``parent`` pointer to find its ``root`` and ``depth``.

    Both are null if the chain leads into a cycle. Each iteration doubles the distance covered.
    Depths are contiguous, so once an iteration resolves no nodes, all remaining ones lead to cycles.
    """
    links = parents.select(
        "node",
        "parent",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("settled"),
    )
    resolved: list[DataFrame] = []
    while True:
        all_links = reduce(DataFrame.unionByName, resolved, links)
        observation = Observation()
        counts = F.count_if("settled").alias("settled"), F.count("*").alias("all")
        links = materialize(
            _jump_pointers(links, all_links).observe(observation, *counts)
        )
        if observation.get["settled"] in (0, observation.get["all"]):
            break
        resolved.append(links.where("settled"))
        links = links.where("NOT settled")
    return reduce(DataFrame.unionByName, resolved, links).select(
        "node",
        "parent",
        F.when(F.col("settled"), F.col("root")).alias("root"),
        F.when(F.col("settled"), F.col("depth")).alias("depth"),
    )


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run in-memory union-find over a 2 x N ``edges`` array and return each node's smallest root."""
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _jump_pointers(links: DataFrame, all_links: DataFrame) -> DataFrame:
    next_hops = all_links.selectExpr(
        "node AS root", "struct(root, depth, settled) AS onward"
    )
    return lookup_join(links, next_hops, ["root"]).selectExpr(
        "node",
        "parent",
        "coalesce(onward.root, root) AS root",
        "depth + coalesce(onward.depth, 0) AS depth",
        "coalesce(onward.settled, true) AS settled",
    )


def _min_root_per_node(links: DataFrame, join_key: str) -> DataFrame:
    return links.groupBy("node").agg(F.min("root")).toDF(join_key, "smallest")


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link from its root to that root's smallest neighbour."""
    joined = lookup_join(links, _min_root_per_node(links, "root"), ["root"])
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to the node's smallest root."""
    joined = lookup_join(links, _min_root_per_node(links, "node"), ["node"], "inner")
    relinked = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return relinked.distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node has exactly one root and is not itself a root."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (name, has_root)"
    )
    node_status = endpoints.groupBy("name").agg(
        F.expr("bool_or(has_root) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def _reduce_to_star_forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce each bounded chunk of a partition's edges to one link per node on the map side."""
    while chunk := list(islice(batches, _BATCHES_PER_FOREST)):
        edges = pd.concat(chunk)
        codes, nodes = pd.factorize(
            pd.concat([edges["node"], edges["root"]]), sort=True
        )
        roots = union_components(np.arange(len(nodes)), codes.reshape(2, -1))
        is_child = roots != np.arange(len(nodes))
        yield pd.DataFrame({"node": nodes[is_child], "root": nodes[roots[is_child]]})
