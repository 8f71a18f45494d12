"""Different events over any period, from small summaries that are stored once per country and day.

A summary is a HyperLogLog sketch of event ids. Sketches of several days merge into that of all of them, in which an id
found on more than one day counts once, so a month is answered without reading its events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.functions.fields import field_at
from eventtally.operators.calendar import on_days
from eventtally.operators.parse import keyed_fields

# Base-2 logarithm of a sketch's slots. The standard error is 1.04 / sqrt(2^14), or 0.8 %, and a sketch takes 16 KB at most.
SLOTS_LOG = 14


def event_summaries(lines: DataFrame, *, line_col: str = "value") -> DataFrame:
    """``(country, date, events, ids)``: number of lines, and sketch of their event ids (field 0), per country and day.

    Lines that are malformed or lack a country, an id or a real day are left out.
    """
    country, date = keyed_fields(F.col(line_col), on_malformed="drop")
    events = lines.select(country.alias("country"), date.alias("date"), field_at(F.col(line_col), 0).alias("event_id"))
    events = events.where("country <> '' and event_id <> ''")
    summaries = events.groupBy("country", "date").agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("event_id", F.lit(SLOTS_LOG)).alias("ids"))
    return on_days(summaries).drop("day")


def distinct_events(summaries: DataFrame, period_length: int = 6) -> DataFrame:
    """``(country, period, events, distinct_events)`` from stored summaries; the latter is an estimate.

    ``period_length`` is how much of ``yyyyMMdd`` names the period: 4 for years, 6 for months, 8 for days.
    """
    periods = summaries.groupBy("country", F.substring("date", 1, period_length).alias("period"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double")
    return periods.agg(F.sum("events").alias("events"), estimate.alias("distinct_events"))
