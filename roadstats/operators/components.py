"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.operators.lineage import interim, stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among its neighbours and itself."""
    around = _both_ways(edges)
    low = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return around.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these neighbours."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    down = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
    return down.unionAll(low.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it is connected to.

    Links are rewritten until every component is a star around its smallest node. The number of rounds
    grows with the logarithm of the longest chain; their tables are deleted at the end. Rows with a null
    on either side link nothing and are ignored.
    """
    with interim(links.sparkSession) as kept:
        edges = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        state = None
        while True:
            before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if state == before or not state[0]:
                break
            edges = kept(_link_smaller(_link_larger(edges)))
        roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
        return stored(edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots))
