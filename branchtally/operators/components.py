"""Connected components by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from branchtally.operators.joins import lookup_join
from branchtally.sources.scratch import stash


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, a representative node ID.

    Each iteration maps every node to its minimum-hash neighbour and then to that neighbour's target, and drops
    the resulting self-loops. Reseeding the hash each iteration shrinks even a chain of ascending IDs by a constant
    factor, so the iteration count is logarithmic and each is cheaper than the last. Targets are chosen with a min
    aggregate, so high-degree nodes are pre-aggregated before the shuffle. Nodes with only self-loops are excluded.
    """
    edges = stash(edges.where(col("a") != col("b")), "edges")
    mappings = []
    for seed in count():
        min_neighbours = stash(_min_hash_neighbours(edges, seed), "choices")
        mappings.append(_relabel_nodes(min_neighbours, "target", min_neighbours))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where(col("a") != col("b"))
        edges = stash(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct(),
            "edges",
        )
        if edges.isEmpty():
            break
    labels = mappings.pop()
    while mappings:
        labels = _relabel_nodes(mappings.pop(), "target", labels)
    return labels.select("node", col("target").alias("component"))


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``target``: the node with the lowest hash among itself and its neighbours."""

    def hash_node(column: str) -> Column:
        return xxhash64(column, lit(seed))

    min_hash_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("target")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their mapped targets. Unmapped nodes are unchanged."""
    lookup = mapping.select(col("node").alias(column), col("target").alias("_moved"))
    return (
        lookup_join(df, lookup, column, "left")
        .withColumn(column, coalesce("_moved", column))
        .drop("_moved")
    )
