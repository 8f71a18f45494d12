"""Who acts on whom: reports on pairs of first and second actor country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.fields import field_at
from eventtally.operators.parse import COUNTRY_INDEX
from eventtally.session import checkpoint_root

SECOND_COUNTRY_INDEX = 11
# Pairs in a summary, and by what part of all lines it may miss a pair's count.
TRACKED_PAIRS = 50_000
SUMMARY_ERROR = 3.5 * 0.75 / TRACKED_PAIRS
DAMPING = 0.85
# Largest relative error of a rank.
ACCURACY = 1e-7


def country_pairs(lines: DataFrame, *, line_col: str = "value") -> DataFrame:
    """``(first_country, second_country)`` of every line that names both."""
    first, second = (field_at(F.col(line_col), index) for index in (COUNTRY_INDEX, SECOND_COUNTRY_INDEX))
    return lines.select(first.alias("first_country"), second.alias("second_country")).where("first_country <> '' and second_country <> ''")


def frequent_pairs(pairs: DataFrame, most: int = 100) -> DataFrame:
    """The most frequent pairs with exact counts: ``(first_country, second_country, count, pair_rank)``.

    Ties share a rank, and all pairs with a rank up to ``most`` are returned. Names hold no tabs.

    Every task keeps a summary of its most frequent pairs, in bounded memory, and only the summaries are merged. The pairs in
    the merged one are then counted exactly. A pair that it lacks occurs at most as often as the summary can err; should
    that be enough for one of the first ranks, as in small inputs, all pairs are counted.
    """
    checkpoint_root(pairs.sparkSession)
    keyed = pairs.select(F.concat_ws("\t", "first_country", "second_country").alias("pair"))
    top = F.call_function("approx_top_k", F.col("pair"), F.lit(TRACKED_PAIRS), F.lit(TRACKED_PAIRS))
    summary = keyed.agg(F.count(F.lit(1)).alias("lines"), top.alias("top")).checkpoint()
    candidates = summary.select(F.explode("top.item").alias("pair"))

    def counted(rows: DataFrame) -> tuple[DataFrame, int]:
        counts = rows.groupBy("pair").agg(F.count(F.lit(1)).alias("count")).checkpoint()
        ranked = counts.orderBy(F.desc("count")).limit(most).agg(F.count(F.lit(1)), F.min("count")).first()
        return counts, ranked[1] if ranked[0] == most else 0

    counts, least = counted(keyed.join(F.broadcast(candidates), "pair"))
    if least <= summary.first()["lines"] * SUMMARY_ERROR:
        counts, least = counted(keyed)
    names = [F.substring_index("pair", "\t", side).alias(name) for name, side in (("first_country", 1), ("second_country", -1))]
    return counts.where(F.col("count") >= least).select(*names, "count", F.rank().over(Window.orderBy(F.desc("count"))).cast("long").alias("pair_rank"))


def country_ranks(pairs: DataFrame) -> DataFrame:
    """Importance of each country, ``(country, rank)``, as given by the events that important countries direct at it.

    A country passes on 85 % of its rank over its events, in proportion to their number; the rest, and the rank of countries
    that direct no events at others, is shared by all. Ranks add up to 1. The links are counted first, so a round costs one
    join of a row per pair of countries, and rounds end when no rank can change by more than a ten-millionth of itself.
    """
    checkpoint_root(pairs.sparkSession)
    links = pairs.groupBy(F.col("first_country").alias("country"), F.col("second_country").alias("target")).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("country"))
    links = links.select("country", "target", share.alias("share")).checkpoint()
    sources = links.select("country").distinct().withColumn("acts", F.lit(True))
    countries = links.select("country").unionByName(links.selectExpr("target country")).distinct()
    countries = countries.join(sources, "country", "left").select("country", F.coalesce("acts", F.lit(False)).alias("acts")).checkpoint()
    size = countries.count()
    ranks = countries.withColumn("rank", F.lit(1.0) / max(size, 1))
    change = 1.0 if size else 0.0
    # What is still missing is at most this many times the last change, and no rank is below its share of the 15 %.
    while change * DAMPING / (1 - DAMPING) > ACCURACY * (1 - DAMPING) / max(size, 1):
        idle = ranks.where("not acts").agg(F.sum("rank")).first()[0] or 0.0
        passed = links.join(ranks, "country").groupBy(F.col("target").alias("country")).agg(F.sum(F.col("share") * F.col("rank")).alias("passed"))
        rank = (1 - DAMPING + DAMPING * idle) / size + DAMPING * F.coalesce("passed", F.lit(0.0))
        ranks = ranks.join(passed, "country", "left").select("country", "acts", F.col("rank").alias("before"), rank.alias("rank")).checkpoint()
        change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0]
        ranks = ranks.drop("before")
    return ranks.select("country", "rank")
