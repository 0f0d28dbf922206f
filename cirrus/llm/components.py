"""Connected components of a graph held as a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.common import written


def _nearest(links: DataFrame) -> DataFrame:
    """Per node the smallest node it is linked to. Partial minima keep a hub cheap."""
    return links.groupBy("node").agg(F.min("to").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    return (both.join(_nearest(both), "node").where("to > node")
            .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    joined = links.join(_nearest(links), "node")
    moved = F.explode(F.array(F.col("node"), F.col("to")))
    return joined.select(moved.alias("node"), F.col("least").alias("to")).where("node != to").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that is not a root.

    ``links`` holds pairs of numbers ``node`` > ``to``. Each round is written to the shared folder,
    so that an executor lost later costs no earlier round. The number of rounds grows with the
    logarithm of the longest path.
    """
    state, links = None, written(links.select("node", "to").distinct(), "links")
    while True:
        links = written(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("to").alias("root"))
        state = now
