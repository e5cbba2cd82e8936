"""Connected components of links between documents, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shortcut(parents: DataFrame) -> DataFrame:
    """Point every node straight at the root of its tree; steps double each round."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        further = parents.join(above, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("next"), "parent").checkpoint()
        parents = further.select("node", F.col("next").alias("parent"))
        if further.where("next <> parent").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for all nodes of links (a, b).

    Each round hooks every node to its smallest neighbour, shortens the trees to their roots
    and goes on with the links between roots. Needs a checkpoint folder. Links of a node with
    itself and repeated links change nothing; no links give an empty result.
    """
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = labels.withColumn("component", F.col("node")).checkpoint()
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooked = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = _shortcut(hooked.withColumn("parent", F.least("node", "parent")).checkpoint())
        labels = labels.join(roots.withColumnRenamed("node", "component"), "component", "left")
        labels = labels.select("node", F.coalesce("parent", "component").alias("component"))
        labels = labels.checkpoint()
        for end in ("a", "b"):
            links = links.join(roots.withColumnRenamed("node", end), end).drop(end) \
                .withColumnRenamed("parent", end)
        links = links.where("a <> b").distinct().checkpoint()
    return labels
