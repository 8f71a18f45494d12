"""Placing each country's series in one partition, in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cluster_by_country(counts: DataFrame, num_partitions: int | None = None, *series: str) -> DataFrame:
    """Hash-partition the rows so that every country sits in exactly one partition.

    Apply this to counted rows, never to raw events: a country with a third of
    all events still has only one row per date here. Without
    ``num_partitions`` the session's shuffle partition count applies and
    adaptive execution may merge small partitions, which keeps each country
    whole. Where columns ``series`` tell several series apart, this holds for
    each country of a series.
    """
    if num_partitions is None:
        return counts.repartition(*series, "country")
    return counts.repartition(num_partitions, *series, "country")


def sort_series(counts: DataFrame, *series: str) -> DataFrame:
    """Order every partition by the columns ``series``, if any, then by country and date, by UTF-8 bytes.

    This is a per-partition sort, not a global one: after
    :func:`cluster_by_country` it makes every country's rows one contiguous,
    date-ordered run. Dates are never parsed, so '10' sorts before '9'.
    """
    return counts.sortWithinPartitions(*series, "country", "date")


def partition_placement(clustered: DataFrame) -> DataFrame:
    """Per country, the number of distinct partitions that hold its rows."""
    return (
        clustered.withColumn("_partition", F.spark_partition_id())
        .groupBy("country")
        .agg(F.count_distinct("_partition").cast("long").alias("n_partitions"))
    )


def series_positions(ordered: DataFrame) -> DataFrame:
    """Each row's 1-based position among its country's rows in physical order.

    ``ordered`` is read as it lies in its partitions; the id taken right there
    grows with the physical position, so ranking by it recovers the order the
    rows would be written in.
    """
    tagged = ordered.withColumn("_physical", F.monotonically_increasing_id())
    position = F.row_number().over(Window.partitionBy("country").orderBy("_physical"))
    return tagged.withColumn("pos", position.cast("long")).drop("_physical")
