"""Connected components of a graph that no single task holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspark.llm.staging import written


def _pairs(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(F.col(a).alias("a"), F.col(b).alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Rounds of large and small stars hang every node onto the smallest one it knows
    of, until only stars are left. Each round is two joins on a node and its minimum,
    so a node with very many neighbours is never gathered in one place."""
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    while not _all_stars(edges):
        # Large star: the greater neighbours of a node move to the least node that it knows.
        both = edges.unionByName(_pairs(edges, "b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: a node and its lesser neighbours move to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(small.unionByName(_pairs(least, "a", "m")).where("a <> b").distinct(), "components")
    return _with_roots(edges)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one lesser neighbour, which has none itself, or is such a neighbour."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def _with_roots(edges: DataFrame) -> DataFrame:
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def united(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A star around the least node for each component of the pairs, in place of all pairs."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, least = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == least).all():
            return nodes[least != np.arange(len(nodes))], nodes[least[least != np.arange(len(nodes))]]
        least = new
