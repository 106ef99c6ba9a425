"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from simfleet.llm.shared import staged


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b); a component is named by its smallest node.

    Each step moves all links to the smallest neighbour of either end, which
    halves the nodes at least, until no link is left. Nothing but links is
    moved, and each step starts from written files.
    """
    links = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "node"), "links")
        if labels is None:
            labels = nearest.withColumnRenamed("to", "component")
        else:
            labels = (labels.join(nearest.withColumnRenamed("node", "component"), "component", "left")
                      .select(labels["node"], F.coalesce("to", "component").alias("component")))
        moved = (links.join(nearest.select(F.col("node").alias("a"), F.col("to").alias("u")), "a")
                 .join(nearest.select(F.col("node").alias("b"), F.col("to").alias("v")), "b"))
        links = staged(moved.where("u <> v").select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return staged(labels, "components")
