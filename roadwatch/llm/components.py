"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.store import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); the component is one of its nodes.

    In each round every node joins its smallest neighbour and the edges are
    renamed accordingly, until none is left. Node numbers should be hashes: then
    the number of rounds grows with the logarithm of the longest path.
    """
    left = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    found = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("parent"))
        parents = stored(parents, "parents")
        if found is None:
            found = parents.withColumnRenamed("parent", "component")
        else:
            moved = found.join(parents.withColumnRenamed("node", "component"), "component", "left")
            found = moved.select("node", F.coalesce("parent", "component").alias("component"))
        found = stored(found, "components")
        of_a = parents.select(F.col("node").alias("a"), F.col("parent").alias("new_a"))
        of_b = parents.select(F.col("node").alias("b"), F.col("parent").alias("new_b"))
        renamed = left.join(of_a, "a").join(of_b, "b").where("new_a <> new_b")
        pair = F.array_sort(F.array("new_a", "new_b"))
        left = stored(renamed.select(pair[0].alias("a"), pair[1].alias("b")).distinct(), "edges")
    if found is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found
