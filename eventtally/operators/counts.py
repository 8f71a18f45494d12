"""Counting events into sparse per-country daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.operators.parse import COUNTRY_INDEX, DATE_INDEX, filter_nonempty_country, keyed_fields

SERIES_KEY = ("country", "date")


def count_by_country_date(events: DataFrame) -> DataFrame:
    """Number of events per ``(country, date)``: ``(country, date, count)``.

    Keys compare as exact bytes and the total is by country and date together.
    Repeated events all count; pairs without events get no row. Spark computes
    a partial count inside every scan task before the shuffle, so only one row
    per key and task crosses the network, however skewed the countries are.
    """
    return events.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("count"))


def count_every_line(
    lines: DataFrame,
    *,
    country_index: int = COUNTRY_INDEX,
    date_index: int = DATE_INDEX,
    on_malformed: str = "fail",
    line_col: str = "value",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Count every line under its ``(country, date)`` key, the uncounted kinds included.

    Empty-country lines land under country ``''`` and, with
    ``on_malformed="drop"``, malformed lines under a null key; by default a
    malformed line fails the query. Columns in ``keep`` join the key. The
    extra groups are at most one per date and task, so counting them costs
    next to nothing. :func:`kept_counts` drops them afterwards.

    Spark may move that filter below the count, which evaluates the field
    expressions once more per line; they are byte scans of the line head, so
    this stays cheap. The daily counts job observes its line counters between
    the two, which keeps the filter above the count and each line parsed once.
    """
    country, date = keyed_fields(
        F.col(line_col), country_index=country_index, date_index=date_index, on_malformed=on_malformed
    )
    keyed = lines.select(*keep, country.alias("country"), date.alias("date"))
    return keyed.groupBy(*keep, *SERIES_KEY).agg(F.count(F.lit(1)).alias("count"))


def kept_counts(every_line: DataFrame) -> DataFrame:
    """Drop the malformed (null) and empty-country groups of :func:`count_every_line`."""
    return filter_nonempty_country(every_line)


def count_by_fields(
    lines: DataFrame,
    *,
    country_index: int = COUNTRY_INDEX,
    date_index: int = DATE_INDEX,
    on_malformed: str = "fail",
    line_col: str = "value",
) -> DataFrame:
    """Parse, filter and count lines in one go, with the positions as parameters.

    With the default positions this is the daily series of the export files:
    field 7 is the first actor's country and field 1 the event date. The
    result equals ``count_by_country_date(filter_nonempty_country(
    project_fields(...)))``, planned with one parse per line.
    """
    return kept_counts(
        count_every_line(
            lines,
            country_index=country_index,
            date_index=date_index,
            on_malformed=on_malformed,
            line_col=line_col,
        )
    )


def count_per_file(
    lines: DataFrame,
    *,
    file_col: str = "file_name",
    on_malformed: str = "fail",
    line_col: str = "value",
) -> DataFrame:
    """Partial counts per input file: ``(file_name, country, date, count)``.

    Summing ``count`` over files with :func:`merge_partial_counts` gives the
    daily series. Keeping the partials lets a rerun recount only the files that
    changed.
    """
    every_line = count_every_line(lines, on_malformed=on_malformed, line_col=line_col, keep=(file_col,))
    return kept_counts(every_line).withColumnRenamed(file_col, "file_name")


def merge_partial_counts(counts: DataFrame) -> DataFrame:
    """Sum rows that share ``(country, date)``; the output has the input's shape.

    Every row counts, copies included, as a combiner adds every partial value
    it receives. Sums are 64-bit. Merging the output again, or merging any
    split of the input apart and then together, gives the same rows.
    """
    return counts.groupBy(*SERIES_KEY).agg(F.sum(F.col("count").cast("long")).alias("count"))
