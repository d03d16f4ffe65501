"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (``a``, ``b``) with the smallest node they
    reach.

    Each round hangs the neighbours of every node on its smallest neighbour,
    first the larger ones and then the smaller ones, until the links form
    stars.  Rounds grow with the logarithm of the longest chain.  Links stay
    distributed, and every round is written out, so a lost executor costs one
    round at most.  Returns ``node`` and ``root``; nodes without a link are
    not listed.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.union(low.where("low < a").select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = stage(smaller.union(low.select("a", F.col("low").alias("b"))).distinct(), "components")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
