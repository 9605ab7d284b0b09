"""Searches from all nodes of a graph at once, with one written table for each step.

Each step joins the nodes reached so far with their links, so it is spread over
tasks by node however many searches meet there, and Spark can split the join
rows of a node with very many links. No node's neighbours are gathered in one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocelot.session import written


def reachable(links: DataFrame) -> DataFrame:
    """Every node that a node leads to, and over how few links: (source, target, links).

    ``links`` has the columns source and target; repeats count once, nulls link
    nothing, and a node is never listed as its own target, also on a circle. The
    distance covered doubles with every step: the pairs exactly 2^k links apart are
    extended by all pairs up to 2^k apart. So a chain of a million links takes 20
    steps, and a pair is found once for each way of the shortest length.
    """
    frontier = written(links.where("source <> target").distinct().withColumn("links", F.lit(1).cast("long")))
    nearer, reach = frontier.where("false"), 1
    while not frontier.isEmpty():
        onward = nearer.unionByName(frontier).select(F.col("source").alias("target"), F.col("target").alias("end"), F.col("links").alias("more"))
        extended = frontier.join(onward, "target").where("source <> end").select("source", F.col("end").alias("target"), (F.col("links") + F.col("more")).alias("links"))
        found = frontier.unionByName(extended).groupBy("source", "target").agg(F.min("links").alias("links"))
        found = written(found.join(nearer.select("source", "target"), ["source", "target"], "left_anti"))
        reach *= 2
        nearer = nearer.unionByName(found.where(F.col("links") < reach))
        frontier = found.where(F.col("links") == reach)
    return nearer


def nearest_of_each_kind(groups: DataFrame, starts: DataFrame) -> DataFrame:
    """Per start node, the nearest nodes of every kind: (start, node, kind, distance).

    ``groups`` has (group_id, node, kind), and nodes of the same group are
    linked; ``starts`` has (node, kind). A search takes in the linked nodes of
    all kinds that it has not met yet, so all its nodes of one kind are equally
    far away, and it ends after as many steps as there are kinds, at most.
    """
    frontier = starts.select(F.col("node").alias("start"), "node", "kind", F.lit(0).cast("long").alias("distance"))
    levels, kinds = [frontier], []
    members = groups.select("group_id", "node")
    while True:
        kinds.append(written(levels[-1].select("start", "kind").distinct()))
        met = reduce(DataFrame.unionByName, kinds)
        # a group counts once for a search, however many of its nodes lead there
        reached = frontier.select("start", "node").join(members, "node").select("start", "group_id").distinct()
        linked = reached.join(groups, "group_id").select("start", "node", "kind")
        fresh = linked.join(met, ["start", "kind"], "left_anti").distinct()
        frontier = written(fresh.withColumn("distance", F.lit(len(levels)).cast("long")))
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        levels.append(frontier)
