"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stash


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node that has a link to another, with the smallest node it can reach.

    Returns ``node`` and ``component``.  Null ends and links of a node to itself are
    ignored.  Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then its smaller ones.  Minima are combined
    before the shuffle and hot nodes are met by plain joins, which Spark can split, so no
    node's neighbours are gathered in one place.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    pairs = stash(pairs.distinct(), "links")
    seen = None
    while True:
        state = pairs.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        # Larger neighbours of u go to the smallest of u and all its neighbours.
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Smaller neighbours of u, and u itself, go to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stash(small.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
    roots = pairs.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
