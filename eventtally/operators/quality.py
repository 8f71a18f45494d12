"""Data-quality reports over the counted events.

The counts take every country code, date and line as given, so a code written
in two spellings becomes two series, a late export changes old days, and a
re-exported event counts twice. These reports show how much of each is in the
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.fields import field_at
from eventtally.operators.parse import keyed_fields


def spelling_variants(events: DataFrame) -> DataFrame:
    """Country codes that equal another code once upper-cased and stripped of spaces.

    ``events`` holds ``(country, ...)`` rows, one per counted event. Returns
    ``(code, country, lines)``: the normalised code, each raw spelling of it
    and that spelling's number of events, for codes with more than one
    spelling. Events are counted per raw code first, so the grouping by
    normalised code sees one row per code only.
    """
    per_country = events.groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    code = F.upper(F.trim(F.col("country")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("code"))
    return (
        per_country.withColumn("code", code)
        .withColumn("_spellings", spellings)
        .where(F.col("_spellings") > 1)
        .select("code", "country", "lines")
    )


def lateness_class(date: str, exported_at: str) -> Column:
    """Lateness class of an event date (``yyyyMMdd`` text) against its file's export time."""
    event_day = F.when(F.col(date).rlike("^[0-9]{8}$"), F.try_to_date(F.col(date), "yyyyMMdd"))
    lag = F.datediff(F.to_date(F.col(exported_at)), event_day)
    return (
        F.when(event_day.isNull(), F.lit("unparsed"))
        .when(lag < 0, F.lit("after export"))
        .when(lag == 0, F.lit("same day"))
        .when(lag == 1, F.lit("1 day"))
        .when(lag <= 7, F.lit("2-7 days"))
        .when(lag <= 30, F.lit("8-30 days"))
        .when(lag <= 365, F.lit("31-365 days"))
        .otherwise(F.lit("over 365 days"))
    )


def lateness_profile(file_counts: DataFrame, files: DataFrame) -> DataFrame:
    """Events per export day and lateness class: ``(export_day, lateness, lines)``.

    ``file_counts`` are per-file partial counts ``(file_name, country, date,
    count)``; ``files`` maps ``file_name`` to ``exported_at``. The counts are
    summed per file and date before the join, so the join sees one row per
    file and date, and the files table is small enough for Spark to broadcast
    it by its own size check. ``export_day`` is ``yyyyMMdd``.
    """
    per_file_day = file_counts.groupBy("file_name", "date").agg(F.sum("count").alias("lines"))
    dated = per_file_day.join(files.select("file_name", "exported_at"), "file_name")
    return dated.groupBy(
        F.date_format("exported_at", "yyyyMMdd").alias("export_day"),
        lateness_class("date", "exported_at").alias("lateness"),
    ).agg(F.sum("lines").cast("long").alias("lines"))


def repeated_events(lines: DataFrame, *, line_col: str = "value", file_col: str = "file_name") -> DataFrame:
    """Event ids (field 0) found on more than one counted line: ``(event_id, lines, files)``.

    Only lines the daily counts include are looked at (enough fields and a
    non-empty country). ``lines`` is how often the id was counted and
    ``files`` in how many input files it appeared, so re-exports show up
    as ``files > 1`` and copies within a file as ``lines > files``.

    Both levels are plain counts with partial aggregation: lines per id and
    file, then files per id as rows of that result. An id on a third of all
    lines therefore reaches its final task as one partial row per task, never
    as raw lines or as a set of its file names.
    """
    country, _ = keyed_fields(F.col(line_col), on_malformed="drop")
    counted = lines.where(country != F.lit("")).select(
        field_at(F.col(line_col), 0).alias("event_id"), F.col(file_col).alias("file_name")
    )
    per_file = counted.groupBy("event_id", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    per_id = per_file.groupBy("event_id").agg(
        F.sum("lines").cast("long").alias("lines"), F.count(F.lit(1)).alias("files")
    )
    return per_id.where(F.col("lines") > 1)


def activity_surges(counts: DataFrame) -> DataFrame:
    """Rank each day's countries by how far their count rises above their average over the seven days before.

    ``counts`` holds ``(country, date, count)``. Only dates that are real days (``yyyyMMdd``) take part. Returns those
    rows with ``prior_total``, the country's events on the seven calendar days before, and ``surge_rank``; ties share a
    rank. Seven times the surge is compared, which needs no division.
    """
    day = F.when(F.col("date").rlike("^[0-9]{8}$") & (F.col("date") >= "0001"), F.try_to_date("date", "yyyyMMdd"))
    days = counts.withColumn("day", F.unix_date(day)).where("day is not null")
    week = Window.partitionBy("country").orderBy("day").rangeBetween(-7, -1)
    days = days.withColumn("prior_total", F.coalesce(F.sum("count").over(week), F.lit(0)))
    largest = Window.partitionBy("date").orderBy((F.col("count") * 7 - F.col("prior_total")).desc())
    return days.select("country", "date", "count", "prior_total", F.rank().over(largest).cast("long").alias("surge_rank"))


def arrival_lag(files: DataFrame) -> DataFrame:
    """Export files per export day and full hours between export and arrival: ``(export_day, hours_late, files)``.

    ``hours_late`` is 0 for files that landed within the hour and null for those whose arrival is unknown.
    """
    hours = F.expr("cast(cast(arrived_at - exported_at as interval hour) as bigint)")
    late = F.when(F.col("arrived_at").isNotNull(), F.greatest(hours, F.lit(0)))
    exports = files.where("kind = 'export'").select(F.to_date("exported_at").alias("export_day"), late.alias("hours_late"))
    return exports.groupBy("export_day", "hours_late").agg(F.count(F.lit(1)).alias("files"))


def series_differences(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """Keys whose counts differ between two series ``(country, date, count)``; a key that one side lacks counts 0 there."""
    left = stored.select("country", "date", F.col("count").alias("stored_count"))
    right = recounted.select("country", "date", F.col("count").alias("recounted_count"))
    both = left.join(right, ["country", "date"], "full").fillna(0, ["stored_count", "recounted_count"])
    return both.withColumn("difference", F.col("stored_count") - F.col("recounted_count")).where("difference <> 0")


def last_punctual_exports(files: DataFrame) -> DataFrame:
    """The newest earlier export that was on time, for each that was late: ``(file_name, exported_at, punctual_file)``.

    An export is punctual if it landed within an hour of its export time, and late if it landed after that. Of several
    punctual ones with one export time, the greatest name counts; it is null if there is none before.

    Export times are put in order within each day, and every day begins with the newest punctual export of the days before.
    """
    lag = F.col("arrived_at") - F.col("exported_at")
    punctual = F.when(lag < F.expr("interval 1 hour"), F.col("file_name"))
    exports = files.where("kind = 'export'").withColumn("day", F.to_date("exported_at"))
    times = exports.groupBy("day", "exported_at").agg(F.max(punctual).alias("punctual"))
    newest = F.max(F.when(F.col("punctual").isNotNull(), F.struct("exported_at", "punctual")))["punctual"]
    # One row per day, so this window needs no partitions.
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("day").agg(newest.alias("newest"))
    days = days.select("day", F.last("newest", ignorenulls=True).over(earlier_days).alias("carried"))
    earlier = Window.partitionBy("day").orderBy("exported_at").rowsBetween(Window.unboundedPreceding, -1)
    times = times.select("day", "exported_at", F.last("punctual", ignorenulls=True).over(earlier).alias("same_day"))
    late = exports.where(lag >= F.expr("interval 1 hour")).join(times, ["day", "exported_at"]).join(days, "day")
    return late.select("file_name", "exported_at", F.coalesce("same_day", "carried").alias("punctual_file"))
