"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.work import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, root)`` per linked node; ``root`` is the smallest node it can reach.

    Each step joins every node's neighbours to the smallest of them, first for
    the larger neighbours and then for the smaller ones, until the links form
    stars. The links only ever move between DataFrames: minima are aggregated
    per task before the shuffle, and the joins may be split where a node has
    very many neighbours. Steps grow with the logarithm of the longest chain.

    Links with a null end and links of a node to itself are left out, repeated
    links count once, and an empty table gives an empty result.
    """
    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .filter(F.col(a).isNotNull() & F.col(b).isNotNull()).filter("u <> v").distinct(), "links")
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").distinct())
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(down, "u")
        edges = saved(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(small.select("u", F.col("m").alias("v"))).filter("u <> v").distinct(), "links")
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them, to see when a step changed nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v") % 1000003)).first())
