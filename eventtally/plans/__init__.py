"""Plans: end-to-end jobs built from the operators, sources and sinks."""

from eventtally.plans.job import JobCounters, daily_counts_job, main, write_malformed_lines

__all__ = ["JobCounters", "daily_counts_job", "main", "write_malformed_lines"]
