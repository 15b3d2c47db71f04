"""Distributed and task-local connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import Materializer

N_SALTS = 256


def connected_components(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``node, root`` for each non-root node; ``root`` is its component's smallest node.

    ``links`` has ``node`` and ``other`` columns of any orderable type. Large-star and small-star
    steps alternate (Kiveris et al., 2014) until the graph is a star forest. The number of
    iterations is roughly logarithmic in the length of the longest path.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    edges = materialize(links.select(*endpoints).filter("node != other").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("other") < F.col("node")).alias("n_smaller"),
        )
    )
    return degrees.filter("n > 1 AND n_smaller > 0").count() == 0


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Join each node's minimum neighbour to its edges, salting the key to spread high-degree nodes."""
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(N_SALTS)))
    min_neighbours = salted.groupBy("node").agg(
        F.min("other").alias("least"), F.explode(F.collect_set("salt")).alias("salt")
    )
    return salted.join(min_neighbours, ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    edges_with_min = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return edges_with_min.select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.select(
        source_node.alias("node"), F.col("least").alias("other")
    ).distinct()


def local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of ``range(n_nodes)`` via edges ``left, right``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
