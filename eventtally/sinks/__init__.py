"""Sinks: per-country series folders as text or GZIP Parquet."""

from eventtally.sinks.series_writers import (
    SUPPORTED_FORMATS,
    OverlappingPaths,
    UnsupportedFormat,
    WriteCounters,
    check_format,
    refuse_overlap,
    series_rows,
    write_series,
)

__all__ = [
    "SUPPORTED_FORMATS",
    "OverlappingPaths",
    "UnsupportedFormat",
    "WriteCounters",
    "check_format",
    "refuse_overlap",
    "series_rows",
    "write_series",
]
