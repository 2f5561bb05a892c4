"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesync.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node reachable from it: ``node``, ``component``.

    ``links`` has two long columns in any order; null ends, loops and repeated links are
    ignored, and a table without links gives an empty result. Nodes are contracted towards
    the smallest neighbour in alternating rounds, whose number grows with the logarithm of the
    graph's size. Each round aggregates before it shuffles, so one node may hold any share of
    the links.
    """
    left, right = (F.col(f"`{name}`") for name in links.columns[:2])
    pairs = saved(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                  .where(left.isNotNull() & right.isNotNull() & (left != right)).distinct(), "links")
    before = None
    while (state := pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()) != before and state[0]:
        before = state
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("low"))
        rest = larger.join(smallest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = saved(rest.union(smallest).distinct(), "links")
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
