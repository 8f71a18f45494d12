"""Operators: DataFrame-to-DataFrame steps of the daily series."""

from eventtally.operators.counts import (
    count_by_country_date,
    count_by_fields,
    count_every_line,
    count_per_file,
    kept_counts,
    merge_partial_counts,
)
from eventtally.operators.layout import (
    cluster_by_country,
    partition_placement,
    series_positions,
    sort_series,
)
from eventtally.operators.quality import lateness_profile, repeated_events, spelling_variants
from eventtally.operators.parse import (
    filter_nonempty_country,
    find_malformed_lines,
    malformed_line,
    project_country_date,
    project_fields,
)

__all__ = [
    "cluster_by_country",
    "count_by_country_date",
    "count_by_fields",
    "count_every_line",
    "count_per_file",
    "filter_nonempty_country",
    "find_malformed_lines",
    "kept_counts",
    "lateness_profile",
    "malformed_line",
    "merge_partial_counts",
    "partition_placement",
    "project_country_date",
    "project_fields",
    "repeated_events",
    "series_positions",
    "sort_series",
    "spelling_variants",
]
