"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.storage import stash


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns (node, component) for every node of `edges` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to its smallest neighbour.  The number
    of rounds grows with the logarithm of the graph's size, each round keeps at
    most as many edges as before, and minima are combined before the shuffle,
    so a node with very many neighbours does not gather them in one task.
    """
    edges = stash(_down(edges.select("a", "b")), "edges")
    state = None
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _down(_to_smallest(both, F.col("b") > F.col("a")))
        edges = stash(_down(_to_smallest(edges, F.lit(True))), "edges")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller one."""
    return edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(edges: DataFrame, which) -> DataFrame:
    """For every node a with smallest node m among itself and its neighbours: edges (b, m) for neighbours b, and (a, m)."""
    smallest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    moved = edges.filter(which).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b")))
