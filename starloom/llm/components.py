"""Connected components of a large graph, as a star forest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's component, from edges ``(a, b)`` of bigint nodes.

    Returns ``(node, root)`` for every node but the roots.  Each round links
    all larger neighbours of a node to its smallest neighbour, then all
    smaller ones, until every node hangs directly on its root.  The number
    of rounds grows with the logarithm of the longest path.  Neighbours are
    never gathered in one place, so a node may have any number of them.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), "edges")
    while edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = materialize(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .distinct(), "edges")
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(smallest, "a")
        edges = materialize(joined.select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a > b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
