"""Reports that read a country's series as days of the calendar.

All take the daily counts ``(country, date, count)`` or partial counts of them. Dates that are not real days, written as
eight digits, are left out.
"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def calendar_day(date: str) -> Column:
    """The day that a ``yyyyMMdd`` text names in the Gregorian calendar, from year 1 on; null for any other text."""
    return F.when(F.col(date).rlike(r"^[0-9]{8}\z") & (F.col(date) >= "0001"), F.try_to_date(F.col(date), "yyyyMMdd"))


def on_days(counts: DataFrame) -> DataFrame:
    """``counts`` with ``day``, the number of days since 1970, for the rows that have one."""
    return counts.withColumn("day", F.unix_date(calendar_day("date"))).where("day is not null")


def day_text(day: Column) -> Column:
    """``yyyyMMdd`` of a number of days since 1970."""
    return F.translate(F.date_from_unix_date(day.cast("int")).cast("string"), "-", "")


def calendar_totals(counts: DataFrame) -> DataFrame:
    """Totals of each country per day, month, year and overall: ``(country, level, period, count)``.

    All levels are added up from one reading of the counts. ``period`` is the beginning of ``yyyyMMdd`` that a level is
    about, and empty for the level ``all``.
    """
    days = on_days(counts).select("country", F.substring("date", 1, 4).alias("year"), F.substring("date", 1, 6).alias("month"), "date", "count")
    levels = [["country", "year", "month", "date"], ["country", "year", "month"], ["country", "year"], ["country"]]
    totals = days.groupingSets(levels, "country", "year", "month", "date").agg(F.sum("count").alias("count"))
    level = F.when(F.col("date").isNotNull(), "day").when(F.col("month").isNotNull(), "month").when(F.col("year").isNotNull(), "year")
    period = F.coalesce("date", "month", "year", F.lit(""))
    return totals.select("country", F.coalesce(level, F.lit("all")).alias("level"), period.alias("period"), "count")


def activity_streaks(counts: DataFrame) -> DataFrame:
    """Each country's longest runs of successive days with events: ``(country, first_day, last_day, days, events)``.

    Within a run, the day and its rank among the country's days go up together, so their difference names the run.
    """
    rank = F.row_number().over(Window.partitionBy("country").orderBy("day"))
    runs = on_days(counts).withColumn("run", F.col("day") - rank).groupBy("country", "run")
    return runs.agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("days"), F.sum("count").alias("events")
    ).drop("run")


def steady_stretches(days: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int]]:
    """First day, last day and events of the stretches into which a series is best cut.

    ``days`` ascend and have at least one event each; days between them have none. A stretch of ``n`` days with ``S``
    events costs ``-S ln(S / n)``, and a cut the logarithm of the number of days. Among the cheapest cuttings, the one with
    the fewest cuts is taken, then that whose cuts come first.

    A cut amid days without events is never cheaper than one at their ends, so only the days next to events are tried. A
    place for the next cut is given up once another cut before it costs less, for then it does so for all earlier days.
    """
    cuts = np.unique(np.append(days, days + 1))  # a stretch leads from one of these to another
    before = np.append(0, np.cumsum(counts))[np.searchsorted(days, cuts)]
    penalty, last = log(cuts[-1] - cuts[0]), len(cuts) - 1
    cost, number, following = np.zeros(last + 1), np.zeros(last + 1, np.int64), np.full(last + 1, last)
    tried = np.array([last])
    for start in range(last - 1, -1, -1):
        events = (before[tried] - before[start]).astype(float)
        stretch = np.where(events > 0, -events * np.log(np.maximum(events, 1) / (cuts[tried] - cuts[start])), 0.0)
        total = stretch + cost[tried] + penalty * (tried < last)
        equal = 1e-11 * (1 + np.abs(total).max())  # sums of the same logarithms differ in their last digits
        best = np.flatnonzero(total <= total.min() + equal)
        choice = min(best, key=lambda k: (number[tried[k]] + (tried[k] < last), tried[k]))
        cost[start], following[start] = total[choice], tried[choice]
        number[start] = number[tried[choice]] + (tried[choice] < last)
        tried = np.append(tried[stretch + cost[tried] <= cost[start] + penalty + equal], start)
    found, start = [], 0
    while start < last:
        end = following[start]
        found.append((int(cuts[start]), int(cuts[end]) - 1, int(before[end] - before[start])))
        start = end
    return found


def change_points(counts: DataFrame) -> DataFrame:
    """Stretches of days on which a country's activity was steady: ``(country, first_day, last_day, events)``.

    They are the best of all ways to cut the series from the country's first to its last day; see
    :func:`steady_stretches`. Each country is a task's work of its own, on one row per day with events.
    """

    def stretches(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        found = pd.DataFrame(steady_stretches(series["day"].to_numpy(), series["count"].to_numpy()), columns=["first", "last", "events"])
        return found.assign(country=series["country"].iloc[0])[["country", "first", "last", "events"]]

    days = on_days(counts).select("country", F.col("day").cast("long").alias("day"), "count")
    found = days.groupBy("country").applyInPandas(stretches, "country string, first long, last long, events long")
    return found.select("country", day_text(F.col("first")).alias("first_day"), day_text(F.col("last")).alias("last_day"), "events")


def expected_final_counts(file_counts: DataFrame, files: DataFrame) -> DataFrame:
    """What recent counts will grow to, as events are reported late: ``(country, date, count, expected_count)``.

    ``file_counts`` are partial counts per file ``(file_name, country, date, count)``, and ``files`` the export files with
    ``exported_at``; others are left out. Counts of all countries together show by what factor the events of a day grow
    between one delay and the next. A recent day's count is multiplied by the factors of all delays still ahead of it. Only
    dates from the first to the last export day are returned.
    """
    days = files.select("file_name", F.unix_date(F.to_date("exported_at")).alias("export_day"))
    first, last = days.agg(F.min("export_day"), F.max("export_day")).first()
    first, last = (0, -1) if first is None else (first, last)
    dated = on_days(file_counts).where(F.col("day").between(first, last)).join(days, "file_name")
    delay = F.greatest(F.col("export_day") - F.col("day"), F.lit(0))
    by_delay = dated.groupBy("day", delay.alias("delay")).agg(F.sum("count").alias("n"))

    # Events with a delay below k, of days that had k days to be reported: each row counts for all k from its own delay
    # plus one to the days since. It is added at the first of these, and taken off after the last.
    since = F.lit(last) - F.col("day")
    changes = F.array(
        F.struct(F.col("delay").alias("k"), F.col("n").alias("new"), F.lit(0).cast("long").alias("known")),
        F.struct((F.col("delay") + 1).alias("k"), F.lit(0).cast("long").alias("new"), F.col("n").alias("known")),
        F.struct((since + 1).alias("k"), F.lit(0).cast("long").alias("new"), (-F.col("n")).alias("known")),
    )
    changes = by_delay.where(F.col("delay") <= since).select(F.inline(changes)).groupBy("k").agg(F.sum("new").alias("new"), F.sum("known").alias("known"))
    delays = files.sparkSession.range(1, last - first + 1).withColumnRenamed("id", "k").join(changes, "k", "full").fillna(0)
    # One row per day of the exports, so these windows need no partitions.
    known = F.sum("known").over(Window.orderBy("k"))
    growth = delays.select("k", "new", known.alias("known")).where(F.col("k").between(1, last - first))
    growth = growth.select("k", F.when(F.col("known") > 0, (F.col("known") + F.col("new")) / F.col("known")).otherwise(1.0).alias("growth"))
    ahead = growth.select((F.lit(last + 1) - F.col("k")).alias("day"), F.product("growth").over(Window.orderBy(F.desc("k"))).alias("factor"))
    totals = dated.groupBy("country", "date", "day").agg(F.sum("count").alias("count")).join(ahead, "day", "left")
    return totals.select("country", "date", "count", (F.col("count") * F.coalesce("factor", F.lit(1.0))).alias("expected_count"))
