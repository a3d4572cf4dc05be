"""Connected components of an edge table, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.frames import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node id of the component of every node that has an edge: node, component.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each step
    links nodes to the smallest neighbour seen, so paths halve and the number of
    rounds grows with the logarithm of the longest path. Every round is
    stored; ids never leave the executors.
    """
    current = stored(edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi > lo").distinct())
    before = None
    while True:
        both = current.unionByName(current.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("m"))
        # Large star: larger neighbours of a node move to its smallest one.
        large = (both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .where("hi > lo").distinct())
        # Small star: a node and its smaller neighbours move to the smallest of them.
        low = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(low, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionByName(low.select("hi", F.col("m").alias("lo"))).where("hi > lo").distinct())
        current = stored(small)
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
