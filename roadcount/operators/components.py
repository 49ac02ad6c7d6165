"""Connected components of many small or large graphs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcount.session import checkpointed


def _lead_to_least(links: DataFrame, graph: str, among: DataFrame) -> DataFrame:
    """Links from each node's neighbours (``node``, ``other`` of ``among``) to the least of
    the node and its neighbours."""
    least = among.groupBy(graph, "node").agg(F.least("node", F.min("other")).alias("least"))
    led = links.join(least, [graph, "node"])
    return led.select(graph, F.col("other").alias("node"), F.col("least").alias("other"))


def components(links: DataFrame, graph: str) -> DataFrame:
    """The least node that each linked node can reach: ``graph``, ``node``, ``component``.
    Nodes that can reach no smaller one have no row.

    ``links`` holds pairs of nodes, ``a`` and ``b``, within graphs told apart by the column
    ``graph``. Each round hangs a node's greater neighbours, then its smaller ones, under the
    least of them, so even long chains of nodes take few rounds; the links never grow in number.
    """
    ends = links.select(graph, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    ends = checkpointed(ends.where("node != other").distinct())
    while True:
        both = ends.unionByName(ends.select(graph, F.col("other").alias("node"), F.col("node").alias("other")))
        greater = _lead_to_least(both.where("other > node"), graph, both).where("node != other").distinct()
        smaller = _lead_to_least(greater, graph, greater)
        roots = greater.groupBy(graph, "node").agg(F.min("other").alias("other"))
        after = checkpointed(smaller.unionByName(roots).where("node != other").distinct())
        if after.exceptAll(ends).isEmpty() and ends.exceptAll(after).isEmpty():
            return after.select(graph, "node", F.col("other").alias("component"))
        ends = after
