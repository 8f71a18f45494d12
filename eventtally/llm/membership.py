"""Telling most rows that are surely not in a large set from the others, without moving any of them.

A set that grows with the input can't be broadcast, and a join by shuffle moves whole rows. A bit table of bounded size
can be broadcast. Rows whose bit is not set are surely not in the set. Only the others have to be joined or read further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups of 64 bits in a table, at most; in 8 MB of them, fewer than one in ten rows is kept in vain for 6,000,000 keys.
MOST_SLOTS = 1 << 20


def may_be_in(rows: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with the boolean column ``name``: false where ``key`` is surely not in the only column of ``keys``.

    Both are 64-bit hashes. Whoever calls this sees to it that ``keys`` isn't worked out twice. A null key is in no set.
    """
    count = keys.count()
    slots = min(MOST_SLOTS, count // 4 + 1)
    hashes = keys.toDF("hash")

    def bit(value: Column) -> Column:
        return F.shiftrightunsigned(value, 58).cast("int")

    flag = F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("hash")))
    table = hashes.groupBy(F.pmod("hash", F.lit(slots)).alias("slot")).agg(F.bit_or(flag).alias("bits"))
    held = rows.select(F.struct("*").alias("row"), key.alias("hash")).withColumn("slot", F.pmod("hash", F.lit(slots)))
    found = F.coalesce(F.getbit("bits", bit(F.col("hash"))) == 1, F.lit(False))
    return held.join(F.broadcast(table), "slot", "left").select("row.*", found.alias(name))


def without_ids(documents: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``documents`` without those whose id is in the column ``id`` of ``ids``; rows without an id stay.

    Only rows that may have to go are shuffled. ``ids`` should be stored, as it is read more than once.
    """
    marked = may_be_in(documents.select(F.struct("*").alias("document"), F.col(id_column).alias("id")), F.xxhash64("id"), ids.select(F.xxhash64("id")), "may_go")
    asked = marked.where("may_go").join(ids.select("id").distinct(), "id", "left_anti")
    return marked.where("not may_go").select("document.*").unionByName(asked.select("document.*"))
