"""From raw lines to ``(country, date)`` events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.functions.fields import field_at, field_count, has_field

DATE_INDEX = 1
COUNTRY_INDEX = 7
MALFORMED_MODES = ("fail", "drop")


def check_mode(on_malformed: str) -> str:
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}, not {on_malformed!r}")
    return on_malformed


def malformed_line(line: Column, max_index: int = COUNTRY_INDEX) -> Column:
    """True when ``line`` has fewer than ``max_index + 1`` fields after trailing tabs go."""
    return ~has_field(line, max_index)


def malformed_error(line: Column, max_index: int) -> Column:
    """An expression that fails the query, quoting the start of ``line``."""
    return F.raise_error(
        F.concat(
            F.lit(f"malformed line (fewer than {max_index + 1} tab-separated fields): "),
            F.substring(line, 1, 300),
        )
    )


def keyed_fields(
    line: Column,
    *,
    country_index: int = COUNTRY_INDEX,
    date_index: int = DATE_INDEX,
    on_malformed: str = "fail",
) -> tuple[Column, Column]:
    """``(country, date)`` expressions of ``line`` in which a malformed line is null or an error.

    With ``on_malformed="drop"`` both are null for a malformed line; with
    ``"fail"`` evaluating either fails the query. The check sits inside both
    value expressions, so no plan that reads either column can skip it; a
    separate assertion column would be pruned.
    """
    max_index = max(country_index, date_index)
    ok = has_field(line, max_index)
    country = field_at(line, country_index)
    date = field_at(line, date_index)
    if check_mode(on_malformed) == "drop":
        return F.when(ok, country), F.when(ok, date)
    problem = malformed_error(line, max_index)
    return F.when(ok, country).otherwise(problem), F.when(ok, date).otherwise(problem)


def project_fields(
    lines: DataFrame,
    *,
    country_index: int = COUNTRY_INDEX,
    date_index: int = DATE_INDEX,
    on_malformed: str = "fail",
    line_col: str = "value",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Split each line on tabs and keep two positions as ``country`` and ``date``.

    A line is malformed when it has fewer than ``max(country_index,
    date_index) + 1`` fields once its trailing tabs are removed. With
    ``on_malformed="fail"`` (the default) a malformed line fails the query with
    an error that quotes it; with ``"drop"`` malformed lines are left out.

    Values are kept exactly as bytes: no trimming, case folding or
    normalisation, and empty strings stay empty strings. Lines whose country is
    empty are kept here; :func:`filter_nonempty_country` removes them. Columns
    named in ``keep`` are carried along in front.
    """
    line = F.col(line_col)
    country, date = keyed_fields(
        line, country_index=country_index, date_index=date_index, on_malformed=on_malformed
    )
    events = lines.select(*keep, country.alias("country"), date.alias("date"))
    if on_malformed == "drop":
        events = events.where(F.col("country").isNotNull())
    return events


def project_country_date(lines: DataFrame, *, on_malformed: str = "fail", line_col: str = "value") -> DataFrame:
    """Field 7 as ``country`` and field 1 as ``date`` of every line (see :func:`project_fields`)."""
    return project_fields(lines, on_malformed=on_malformed, line_col=line_col)


def filter_nonempty_country(events: DataFrame) -> DataFrame:
    """Keep events whose country is not the empty string.

    Nothing else is checked: a lone space, lower case, a trailing space or a
    numeric-looking code are all kept, and the date is never looked at.
    """
    return events.where(F.col("country") != F.lit(""))


def find_malformed_lines(
    lines: DataFrame,
    *,
    max_index: int = COUNTRY_INDEX,
    line_col: str = "line",
) -> DataFrame:
    """Rows of ``lines`` that would fail the count, with their field count.

    Adds ``n_fields``: the number of fields after trailing tabs are removed.
    A line is returned when that is below ``max_index + 1``. Every other column
    of ``lines`` is kept as it is, so callers can carry file names and line
    numbers through. The full field count is only computed for the returned
    rows; the test itself never looks past field ``max_index``.
    """
    return lines.where(malformed_line(F.col(line_col), max_index)).withColumn(
        "n_fields", field_count(F.col(line_col))
    )
