"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lextally.llm.staging import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``low``, the smallest neighbour of ``a`` or ``a`` itself."""
    low = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest")
    return edges.join(low, "a").withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that has a link
    in ``links`` (``a``, ``b``) and isn't a root itself.

    Large-star and small-star steps in turn: every node hands its larger, then its
    smaller neighbours to the smallest one. The number of links never grows, nodes with
    many links are only aggregated, and the steps end when all links point to roots."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.where("a != b").distinct(), "links")
        sums = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        before, state = state, edges.agg(F.count(F.lit(1)), sums).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
