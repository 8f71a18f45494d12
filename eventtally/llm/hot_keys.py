"""Joining rows with facts about their key, where one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than one in so many rows. There are fewer such keys than this, whatever the input.
HOT_SHARE = 1000


def join_by_size(rows: DataFrame, facts: DataFrame, key: str, spread: Column, total: int | None = None) -> DataFrame:
    """``rows`` joined with ``facts``: one row per value of ``key``, whose column ``rows`` says how many rows have it.

    The rows of a hot key are dealt by ``spread`` to several tasks, each with a copy of the key's facts, so that no task
    gets them all. ``total`` is the sum of the column ``rows``, if it is known. Rows whose key has no facts, null ones too,
    are left out. Store ``facts`` first if they are costly, as they are read more than once.
    """
    if total is None:
        total = facts.agg(F.sum("rows")).first()[0]
    share = max((total or 0) / HOT_SHARE, 1)
    parts = F.ceil(F.col("rows") / share).cast("int")
    hot = facts.where(F.col("rows") > share).select(key, parts.alias("hot_parts"))
    dealt = rows.join(F.broadcast(hot), key, "left")
    dealt = dealt.withColumn("hot_part", F.pmod(F.xxhash64(spread), F.coalesce("hot_parts", F.lit(1))).cast("int")).drop("hot_parts")
    copies = facts.withColumn("hot_part", F.explode(F.sequence(F.lit(0), F.when(F.col("rows") > share, parts - 1).otherwise(0))))
    return dealt.join(copies, [key, "hot_part"]).drop("hot_part")
