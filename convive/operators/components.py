"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convive.session import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the smallest ``b`` of each ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of ``links`` (a, b), whose direction doesn't matter.

    Each round hangs the larger neighbours of every node below its smallest
    one, then the smaller ones, until only stars are left.  Neighbours are
    never gathered: a node with most of the links is a partial minimum and a
    join that splits.  Rounds grow with the logarithm of the longest path.
    Links with a null end are ignored; a link from a node to itself makes it
    a component of its own.
    """
    current = materialize(links.select("a", "b").dropna().distinct(), "links")
    before = None
    while True:
        # Every link both ways, and every node beside itself.
        pairs = F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b"))
                          for x in "ab" for y in "ab"))
        both = current.select(F.inline(pairs))
        large = (_with_least(both).where("b >= a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        stars = _with_least(down)
        current = materialize(
            stars.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(stars.select("a", F.col("least").alias("b"))).distinct(), "links")
        # Equal tables have equal counts and sums of hashes.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = now
