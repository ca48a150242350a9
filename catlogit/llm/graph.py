"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catlogit.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``links`` (``a``, ``b``): ``node, root``.

    Alternates two star steps until nothing changes: every node first links its larger
    neighbours, then its smaller ones, to the smallest neighbour.  Links never multiply,
    the number of steps grows with the logarithm of the longest path, and only one
    fingerprint of the link table reaches the driver per step.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(lowest.where("low < a").select("a", "low")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("s")).select("s.a", "s.b")
        links = stored(small.where("a != b").distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
