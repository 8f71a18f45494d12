"""Connected components of links between documents, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.hot_keys import join_by_size


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id that the links ``(a, b)`` mention: the smallest id that it is connected with.

    Every round links each id's larger neighbours, then its smaller ones, to the smallest id around it, until all links
    point at a root. The number of rounds grows with the logarithm of the longest chain. The links
    of an id that very many share are dealt to several tasks.
    """

    def with_smallest(pairs: DataFrame, around: DataFrame, most: int) -> DataFrame:
        """``pairs`` with ``low``, the smallest id that ``around`` links ``a`` to, or ``a`` itself; ``most`` bounds the links."""
        low = around.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("rows"))
        return join_by_size(pairs, low.withColumn("low", F.least("a", "low")), "a", F.col("b"), most)

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Every link leads from the larger id to the smaller.
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := state(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.selectExpr("b a", "a b"))
        larger = with_smallest(both.where("b > a"), both, 2 * now[0]).selectExpr("b a", "low b").distinct()
        smaller = with_smallest(larger, larger, now[0]).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        pairs = smaller.select("link.*").where("a <> b").distinct().checkpoint()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(pairs.selectExpr("b id", "b root").distinct())
