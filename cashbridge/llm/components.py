"""Connected components of a table of links, for graphs that fit no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.llm.storage import stored


def _hang_on_least(links: DataFrame, name: str) -> DataFrame:
    """Replace each link (node, other) by (other, least of the node and its others), and hang the node there too."""
    least = stored(links.groupBy("node").agg(F.min("other").alias("least"))
                   .select("node", F.least("node", "least").alias("least")), name)
    moved = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.select("node", F.col("least").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node in ``links`` (``a``, ``b``).

    Larger nodes are hung on smaller neighbours in two alternating steps, over
    all links and over links to smaller nodes, until every component is a star
    around its least node.  The number of passes grows with the logarithm of
    the longest chain.  Links with a null end or from a node to itself join
    nothing; repeated links count once; no links give no rows.
    """
    pointing = lambda df: (df.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                           .where("node <> other").distinct())
    stars = stored(pointing(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                            .where("a IS NOT NULL AND b IS NOT NULL")), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % (1 << 31))).first()
        if state == before:
            break
        before = state
        both_ways = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        stars = stored(pointing(_hang_on_least(both_ways, "least-neighbours")), "links")
        stars = stored(pointing(_hang_on_least(stars, "least-smaller")), "links")
    roots = stars.select(F.col("other").alias("node")).distinct()
    return stars.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
