"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.sinks import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``-``b``.

    Each step hangs all neighbours of a node below its smallest neighbour, first the larger ones
    and then the smaller ones (the "large star" and "small star" steps), until every node hangs
    directly below the smallest node of its component. The links are written after each step.
    """
    pairs = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("low")).distinct(), "components")
    while not _all_stars(pairs):
        both = pairs.union(pairs.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = saved(pairs.select(F.col("low").alias("node"), F.col("node").alias("larger"))
                      .join(least, "node").select(F.col("larger").alias("node"), F.col("m").alias("low"))
                      .distinct(), "components")
        least = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(least, "node").select(F.explode(F.array("node", "low")).alias("node"),
                                                 F.col("m").alias("low"))
        pairs = saved(small.filter("node <> low").distinct(), "components")
    return pairs.select("node", F.col("low").alias("component"))


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node hangs below one other node, which itself hangs below none."""
    roles = pairs.select("node").union(pairs.select("low").distinct())
    return roles.groupBy("node").count().join(pairs.select("node").distinct(), "node", "left_semi").filter("count > 1").isEmpty()
