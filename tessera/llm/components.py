"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest
    node that can be reached.

    Alternates two rewrites of the edge list until nothing changes: every node's larger
    neighbours are hung on its smallest neighbour, then its smaller ones are. The number
    of passes grows with the logarithm of the longest path. Each pass is checkpointed."""
    hung = checkpointed(_down(edges.filter("a <> b")).distinct())
    state = _state(hung)
    while state[0]:
        both = hung.unionByName(hung.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = _hang(_down(large))
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            small.select("a", F.col("m").alias("b")))
        hung = checkpointed(_down(small).distinct())
        before, state = state, _state(hung)
        if state == before:
            break
    return hung.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        hung.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _down(edges: DataFrame) -> DataFrame:
    """Edges from the larger node to the smaller, without loops."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _hang(edges: DataFrame) -> DataFrame:
    """Each edge with m, the smallest of node a and its neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(smallest, "a").select("a", "b", F.least("a", "m").alias("m"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
