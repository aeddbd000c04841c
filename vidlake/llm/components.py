"""Connected components of a graph too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), both long.

    A component is named by its smallest node.  Every round hangs the
    neighbours of each node under the smallest of them, first the larger ones,
    then the smaller ones, until each component is a star; the number of
    rounds grows with the logarithm of the longest path.  A node with very many
    neighbours is reduced to its minimum before any shuffle, and joining that
    minimum back is a plain join that Spark can split.
    """
    edges = stored(_down(edges), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Stored after each half: one plan for both would read the edges 26 times, which takes the driver much memory.
        edges = stored(_down(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest)), "edges")
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = _down(edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest))
        edges = stored(edges, "edges")
        before, state = state, edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b"), F.col("b")).distinct())


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
