"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (a, b); a component is its smallest node.

    Each round links every node to the smallest neighbour it has, then
    replaces links by links between those, so that long chains halve and
    stars stay stars. It ends when only stars are left.
    """
    links = stored(_ordered(links), "links")
    while True:
        # All larger neighbours of a node move to its smallest neighbour, then all smaller ones.
        large = _restar(links, larger=True)
        new = stored(_restar(large, larger=False), "links")
        changed = new.join(links, ["a", "b"], "left_anti").limit(1).count() or links.join(new, ["a", "b"], "left_anti").limit(1).count()
        links = new
        if not changed:
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(links.select("a", "a").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _restar(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the smallest of the node and its neighbours.

    With ``larger`` those that are larger than the node move, else the
    smaller ones and the node itself.
    """
    if larger:
        sides = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    else:
        sides = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    least = sides.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = sides.join(least, "node")
    if larger:
        moved = moved.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        moved = moved.select(F.col("least").alias("a"), F.col("other").alias("b")).union(least.select("least", "node"))
    return moved.where("a <> b").distinct()
