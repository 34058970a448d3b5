"""Connected components of an edge table that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b) with the smallest node it can reach.

    Returns ``node`` and ``component``, one row for each node. Nodes may be of
    any type that Spark can order. Repeated edges, loops and edges with a null
    end change nothing; an empty table gives an empty result.

    Each pass lets every node pull its larger neighbours to the smallest node
    in its neighbourhood, then its smaller ones. The edges turn into stars
    within a few passes (their number grows with the logarithm of the graph,
    not with its longest path). Minima are combined before the shuffle, and a
    node with a great many edges is only ever the key of a join, which Spark
    can split.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = keep(now, "components")
    while not _are_stars(now):
        now = keep(_pull_smaller(_pull_larger(now)), "components")
    roots = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node ``a`` has a single smaller neighbour ``b``, which has none itself. No pass would change such edges."""
    ends = edges.select("a", F.lit(1).alias("smaller")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("a").agg(F.sum("smaller").alias("smaller"), F.count("*").alias("all"))
    return nodes.where("smaller > 1 OR smaller = 1 AND all > 1").agg(F.count("*")).first()[0] == 0


def _pull_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _pull_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    # Both the node and its neighbour go to the smallest; one join gives both edges.
    to_least = F.inline(F.array(*(F.struct(F.col(end).alias("a"), F.col("m").alias("b")) for end in ("a", "b"))))
    return edges.join(least, "a").select(to_least).where("a <> b").distinct()
