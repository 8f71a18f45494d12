"""eventtally: per-country daily event counts from raw tab-separated exports, on Spark.

The library is a set of ``DataFrame -> DataFrame`` steps with I/O at the
edges, and jobs that chain them:

* :mod:`eventtally.sources` reads export files as lines, and reads back the
  series the sinks write.
* :mod:`eventtally.operators` parses lines into ``(country, date)`` events,
  filters, counts, merges partial counts and lays the series out per country;
  :mod:`eventtally.operators.quality` reports spelling variants, late events
  and repeated events.
* :mod:`eventtally.sinks` writes one ``country=<value>`` folder per country.
* :mod:`eventtally.plans` holds the end-to-end jobs and the incremental upsert.
* :mod:`eventtally.streaming` keeps the series current as files land, continuously
  or in scheduled runs that read only new files.
"""

from eventtally.plans.job import JobCounters, daily_counts_job

__all__ = ["JobCounters", "daily_counts_job"]
