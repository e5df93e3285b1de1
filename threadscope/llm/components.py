"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from threadscope.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``a``, ``b``, both long), as
    ``node`` and ``root``, the component's smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. The
    number of edges never grows, and a node that touches a large share of them
    only ever sends its minimum. Each round is written to the shared folder.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        """Each ``a`` with its neighbours ``b`` and the least of all of them."""
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        return pairs.join(least, "a").withColumn("m", F.least("a", "m"))

    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    stars = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a <> b").distinct())
    before = None
    while True:
        larger = (linked(both_ways(stars)).filter("b > a and b <> m")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smaller = linked(larger)
        stars = cut_lineage(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(smaller.select("a", "m")).filter("a <> b").distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select("b", "b").distinct())
