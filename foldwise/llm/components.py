"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.rows import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) reaches: columns node, component.

    Alternates two steps until nothing changes.  The first links a node's larger neighbours to
    its smallest one, the second does so with the node and its smaller neighbours.  Every
    component ends as a star around its smallest node, after a number of rounds that grows with
    the logarithm of its size.  Minima are aggregated before the shuffle, and each round is
    stored, so a lost executor costs one round at most.
    """
    stars = staged(_tidy(links, F.greatest("a", "b"), F.least("a", "b")))
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        least = _both_ways(stars).groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        stars = _tidy(_both_ways(stars).join(least, "a").filter("b > a"), F.col("b"), F.col("least"))
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        ends = F.explode(F.array("a", "b")).alias("a")
        stars = staged(_tidy(stars.join(least, "a").select(ends, "least"), F.col("a"), F.col("least")))
    members = F.explode(F.array("a", "b")).alias("node")
    return stars.select(members, F.col("b").alias("component")).distinct()


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _tidy(links: DataFrame, larger: Column, smaller: Column) -> DataFrame:
    return links.select(larger.alias("a"), smaller.alias("b")).filter("a <> b").distinct()
