"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (a, b: long): id, component.

    Every id points to its smallest neighbour, pointers are followed to their ends, and each tree becomes one id. At
    least half of the ids that still have links vanish in a round, so a few rounds do. Order and repeats of links do
    not matter; an empty table gives no rows.
    """
    links = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    labels = None
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("up")))
        while True:
            jumped = cut_lineage(up.join(up.select(F.col("id").alias("up"), F.col("up").alias("top")), "up").select(
                "id", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")))
            moved = not jumped.where("moved").isEmpty()
            up = jumped.select("id", "up")
            if not moved:
                break
        if labels is None:
            labels = up.select("id", F.col("up").alias("component"))
        else:
            labels = cut_lineage(labels.join(up.select(F.col("id").alias("component"), "up"), "component", "left").select(
                "id", F.coalesce("up", "component").alias("component")))
        top = lambda side: up.select(F.col("id").alias(side), F.col("up").alias(f"top_{side}"))
        links = cut_lineage(links.join(top("a"), "a").join(top("b"), "b").where("top_a <> top_b").select(
            F.col("top_a").alias("a"), F.col("top_b").alias("b")).distinct())
    return labels
