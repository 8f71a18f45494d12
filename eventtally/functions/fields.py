"""Column expressions over raw tab-separated export lines.

A line is split on the tab character only: no quoting, escaping or trimming.
Trailing empty fields do not count, so the number of fields of a line is the
number of fields left after its trailing tabs are removed (0 for a line that is
empty once they are). A line is *malformed* for a set of positions when it has
too few fields to hold the largest of them.

All expressions here are Spark built-ins working on the UTF-8 bytes of the line
(``substring_index`` and ``octet_length``), so they stay inside whole-stage code
generation, never decode a line into a Java string and never move a row into
Python. They only look at the head of a line, up to the last field asked for;
long tails such as URLs with query strings are never copied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def has_tabs(line: Column, count: int) -> Column:
    """True when ``line`` holds at least ``count`` tab characters.

    ``substring_index`` returns the whole line when it has fewer than
    ``count`` tabs and a strictly shorter head otherwise; comparing byte
    lengths costs nothing more.
    """
    if count <= 0:
        return F.lit(True)
    return F.octet_length(F.substring_index(line, TAB, count)) < F.octet_length(line)


def field_at(line: Column, index: int) -> Column:
    """Field ``index`` (0-based) of ``line``, exactly as bytes; null when the line is too short.

    The field lies between the ``index``-th and the ``index + 1``-th tab (or
    the end of the line).
    """
    if index == 0:
        return F.substring_index(line, TAB, 1)
    head = F.substring_index(line, TAB, index + 1)
    return F.when(has_tabs(line, index), F.substring_index(head, TAB, -1))


def has_field(line: Column, index: int) -> Column:
    """True when ``line`` has at least ``index + 1`` fields once trailing tabs are removed.

    A non-empty field ``index`` settles it at once, and an absent one means
    too few tabs. Only when the field is present but empty does the rest of the
    line matter: it qualifies if something besides tabs follows, that is, if
    the line without its trailing tabs still has ``index`` tabs.
    """
    here = field_at(line, index)
    stripped = F.rtrim(line, F.lit(TAB))
    # Without trailing tabs, a line with ``index >= 1`` tabs has a field after
    # its last tab; for field 0 the line only needs to be non-empty.
    rest = has_tabs(stripped, index) if index > 0 else stripped != F.lit("")
    return F.when(here != F.lit(""), F.lit(True)).when(here.isNull(), F.lit(False)).otherwise(rest)


def field_count(line: Column) -> Column:
    """Number of fields of ``line`` once trailing tabs are removed (an empty rest gives 0).

    This counts every tab of the line, so use it only on rows already known to
    be malformed; :func:`has_field` answers the length question without it.
    """
    stripped = F.rtrim(line, F.lit(TAB))
    tabs = F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(TAB), F.lit("")))
    return F.when(stripped == F.lit(""), F.lit(0)).otherwise(tabs + F.lit(1)).cast("int")
