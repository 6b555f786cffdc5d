"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


#: Tasks that share the links of one node.
SPREAD = 64


def _lowest(links: DataFrame) -> DataFrame:
    """Add ``low``, the smallest root of the row's node.

    The links of a node are dealt to ``SPREAD`` groups, of which each gives one
    minimum, so the hub of a very large group is no single task's work."""
    links = links.withColumn("_part", F.pmod(F.xxhash64("root"), F.lit(SPREAD)))
    lows = links.groupBy("node", "_part").agg(F.min("root").alias("low"))
    lows = lows.withColumn("low", F.min("low").over(Window.partitionBy("node")))
    return links.join(lows, ["node", "_part"]).drop("_part")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``root``) for links (``a``, ``b``): the smallest node
    reachable from every node that has a link, the root itself included.

    Each round points a node's larger neighbours, then its smaller ones, at the
    smallest of them, until only stars are left.  Rounds grow with the
    logarithm of the longest path; each is stored in the shared folder.
    Self-links and nulls are ignored."""
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    pairs, before = stored(pairs.distinct(), "components"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = _lowest(pairs.union(pairs.select("root", "node")))
        larger = both.where("root > node").select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
        smaller = _lowest(larger.distinct())
        pairs = stored(
            smaller.select("node", F.col("low").alias("root"))
            .union(smaller.where("root != low").select("root", "low"))
            .distinct(), "components")
    return pairs.union(pairs.select("root", "root")).distinct()
