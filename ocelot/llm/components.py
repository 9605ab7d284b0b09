"""Distributed union-find: the smallest member of each node's connected component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocelot.llm.tables import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, long).

    Rounds of hooking: first each node hangs its larger neighbours under the
    smallest node it knows, then its smaller ones. Paths halve each time, so
    the number of rounds grows with the logarithm of the longest chain. Each
    node's smallest neighbour is a partial aggregate; no neighbour list is
    ever gathered. Ends when every edge leads straight to a root.
    """
    edges = work.keep(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = work.keep(small.select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct())
        if edges.select("u").join(edges.select(F.col("v").alias("u")), "u", "left_semi").isEmpty() and edges.groupBy("u").count().where("count > 1").isEmpty():
            roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
