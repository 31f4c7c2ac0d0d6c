"""Connected components of a graph of any size, by hooking and contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairscope.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of the undirected ``edges`` (a, b): the lowest
    id that can be reached from it.

    In each round every vertex hooks onto its lowest neighbour if that is lower
    than itself, and the edges move to the vertices hooked onto.  At least the
    higher end of each edge leaves the graph, so it is soon empty.  A vertex that others
    hooked onto can come back and hook again, onto a lower one, so its lowest hook
    counts.  These form trees with the lowest ids as roots; following each pointer's
    pointer then halves all paths to them.  Each round is saved, so a lost executor repeats
    one round at most.  A vertex with very many edges is only ever a key of
    partial aggregates and of joins with a table of unique ids."""
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "component-edges")
    hooks = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("parent")).where("parent < a")
        hooks.append(materialize(lowest.withColumnRenamed("a", "id"), "component-hooks"))
        for end in ("a", "b"):
            moved = hooks[-1].select(F.col("id").alias(end), "parent")
            edges = edges.join(moved, end, "left").withColumn(end, F.coalesce("parent", end)).drop("parent")
        edges = materialize(edges.where("a <> b").distinct(), "component-edges")
    if not hooks:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    tree = reduce(DataFrame.unionByName, hooks).groupBy("id").agg(F.min("parent").alias("parent"))
    while True:
        above = tree.select(F.col("id").alias("parent"), F.col("parent").alias("next"))
        step = materialize(tree.join(above, "parent", "left").select(
            "id", F.coalesce("next", "parent").alias("parent"), F.col("next").isNotNull().alias("moved")), "component-paths")
        tree = step.select("id", "parent")
        if step.where("moved").isEmpty():
            break
    roots = tree.select(F.col("parent").alias("id")).distinct()
    return tree.withColumnRenamed("parent", "component").unionByName(roots.select("id", F.col("id").alias("component")))
