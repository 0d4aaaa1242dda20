"""Connected components of a graph held as a DataFrame, by turns of large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsignal.session import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a`` and ``b``: whole numbers or strings).

    Each step joins every node's neighbours to the smallest of them, so the edge count
    never grows and the depth of the graph falls quickly.  Steps are written to the
    shared folder.  Loops and repeated edges do no harm.
    """
    def turned(x: DataFrame) -> DataFrame:
        return x.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def state(x: DataFrame) -> tuple:
        return tuple(x.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = written(turned(edges), "edges")
    before = None
    while (now := state(stars)) != before:
        before = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = written(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(least.select("a", F.col("m").alias("b")))
        stars = written(turned(small), "small-star")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(stars.select("b", "b").distinct())
