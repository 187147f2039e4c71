"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealkit.session import drop_staged, stage


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node around it."""
    if larger_only:  # all neighbours count, the larger ones move
        sides = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = F.col("b") > F.col("a")
    else:  # only smaller neighbours count, and the node moves too
        sides, moved = links, F.lit(True)
    least = sides.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    joined = sides.where(moved).join(least, F.col("a") == F.col("node"))
    out = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        out = out.unionAll(least.select("node", "least"))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b): the smallest node it is connected to.

    Nodes are tied to ever smaller neighbours until each component is a star
    around its smallest node; the number of passes grows with the logarithm of
    the longest chain.  Each pass is written to the shared folder, so a lost
    executor repeats one pass at most.  Links with a null end and links of a
    node to itself are ignored; repeated links count once.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stage(links.distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select("b", "b").distinct())
        before, old = state, links
        links = stage(_star(_star(links, True), False), "links")
        drop_staged(old)
