"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.lineage import durable


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with links (a, b): node, component (its smallest node).

    Large and small stars alternate: neighbours above a node, then those below it, are tied
    to the node's smallest neighbour, until nothing changes. A chain of any length takes about
    as many rounds as its length has binary digits, and each round is stored. Nodes without a
    link, or linked only to themselves, don't appear; NULLs link nothing.
    """

    def star(links: DataFrame, above: bool) -> DataFrame:
        if above:
            both = links.union(links.select("b", "a"))
        else:
            both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = both.join(least, "a").select(F.col("a").alias("node"), F.col("b").alias("a"), F.col("m").alias("b"))
        rows = tied.where("a > node").drop("node") if above else tied.drop("node").union(least)
        return rows.where("a <> b").distinct()

    links, seen = durable(links.where("a <> b").distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return members.union(links.select("b", "b").distinct())
        links, seen = durable(star(star(links, True), False), "links"), state
