"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlebridge.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches (``root``), for every node of ``links`` (``a``, ``b``: long).

    Alternates two steps until every node but the roots has one link, to its
    root: every node passes the smallest of its neighbours on to its larger
    ones, then to its smaller ones.  Each step is an aggregation and a join on
    nodes, so no component is ever gathered in one place, and the number of
    rounds grows with the logarithm of the longest chain.  Links that already
    go from each node to its root need no round.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        # Neighbours to connect: the larger ones of each node, or the smaller ones.
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if large:
            both = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        else:
            both = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        joined = both.join(least, "u")
        joined = joined.filter("v > u") if large else joined.select("u", "m", F.explode(F.array("u", "v")).alias("v"))
        return joined.filter("v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()

    def settled(edges: DataFrame) -> bool:
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        links = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        return not links.agg(F.count_if(F.col("up") + F.col("down") > 1)).first()[0]

    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = saved(edges, "links")
    while not settled(edges):
        edges = saved(star(star(edges, True), False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
