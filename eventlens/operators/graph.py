"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links(a, b)``: ``node, component``, named after its smallest node.

    Every pass first links a node's larger neighbours to its smallest one, then
    does the same for its smaller neighbours, until each component is a star
    around its smallest node.  The number of links never grows, and a long
    chain shrinks by a factor in each pass.  A node that links only to itself
    has no row.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, _fingerprint(stars)
    while now != before:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        raised = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        others = raised.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = lowest.union(others).toDF("a", "b").distinct().checkpoint()
        before, now = now, _fingerprint(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
