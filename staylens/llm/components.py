"""Connected components of links, on any number of machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.tables import keep


def _root_of_each(links: DataFrame) -> DataFrame:
    """(node, root) of all linked nodes: each points to its least neighbour, and pointers are followed to their end.

    A step doubles the reach of every pointer, so a chain of a thousand takes ten."""
    pointers = keep(links.union(links.select("b", "a")).groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("root")).select("node", F.least("node", "root").alias("root")), "pointers")
    while True:
        following = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        followed = keep(pointers.join(following, "root").select("node", "next", (F.col("next") != F.col("root")).alias("moved")), "pointers")
        pointers = followed.select("node", F.col("next").alias("root"))
        if followed.where("moved").isEmpty():
            return pointers


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in the links (a, b); the component is its least node.

    Links from a node to itself count for nothing. Every round joins each group of
    nodes with a neighbouring one, so the number of groups at least halves."""
    links = keep(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = links.union(links.select("b", "a")).select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        roots = _root_of_each(links)
        labels = keep(labels.join(roots.select(F.col("node").alias("component"), "root"), "component", "left")
                      .select("node", F.coalesce("root", "component").alias("component")), "labels")
        moved = links.join(roots.select(F.col("node").alias("a"), F.col("root").alias("x")), "a").select("x", "b")
        moved = keep(moved, "links").join(roots.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
        links = keep(moved.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")), "links").distinct()
    return labels
