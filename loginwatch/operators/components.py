"""Connected components by alternating large and small stars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch.sources.materialize import Workspace


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node the lowest of its neighbours and itself; reduced before the shuffle."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    return both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _lowest(down)
    return down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)


def connected(work: Workspace, links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its lowest node.

    Each step is written to the workspace.  The number of steps grows with
    the logarithm of the longest chain.
    """
    edges, before = work.write(links.where("a != b").distinct()), None
    while True:
        edges = work.write(_small_star(_large_star(edges)).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    lows = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(lows)
