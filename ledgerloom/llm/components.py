"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a long, b long).

    Returns ``node`` and ``component``, the smallest node of the component. In
    each round every node follows the neighbour that comes first in a random
    order, and nodes that follow the same one merge. The number of edges falls
    by a constant factor, so there are few rounds. Only minima are gathered at
    a node, so one with very many edges is no burden.
    """
    edges = stored(edges.filter("a <> b").select("a", "b").distinct(), "edges")
    steps: list[DataFrame] = []
    while not steps or not edges.isEmpty():
        def rank(node: str, turn: int = len(steps)):
            return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("rank"), F.col(node).alias("node"))

        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        steps.append(stored(first.select(
            F.col("a").alias("node"), F.least(rank("a"), "first")["node"].alias("leader")), "leaders"))
        leader = steps[-1]
        merged = (edges.join(leader.toDF("a", "x"), "a").join(leader.toDF("b", "y"), "b")
                  .filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
        edges = stored(merged.distinct(), "edges")
    found = steps.pop()
    while steps:
        found = (steps.pop().join(found.toDF("leader", "last"), "leader", "left")
                 .select("node", F.coalesce("last", "leader").alias("leader")))
    found = stored(found, "leaders")
    smallest = found.groupBy("leader").agg(F.min("node").alias("component"))
    return found.join(smallest, "leader").select("node", "component")
