"""Sources: raw export lines, and the per-country series the sinks write."""

from eventtally.sources.series_readers import (
    read_country_series,
    read_parquet_series,
    read_series_file,
    read_text_lines,
    read_text_series,
)

__all__ = [
    "read_country_series",
    "read_parquet_series",
    "read_series_file",
    "read_text_lines",
    "read_text_series",
]
