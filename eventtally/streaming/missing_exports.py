"""Alerts for export files that did not land in time.

The stream reads what becomes known about export files: a row when a file is exported, with or without the time at which it
landed, and maybe further rows later. Every file has a timer. When time has passed the moment at which the file was due,
the timer raises an alert, unless a row has said by then that the file landed earlier.

Time is that of the newest export in the stream, whatever file it is about and of whatever kind. It moves on with each
micro-batch, so an alert is raised while the file is still missing, not when it lands at last. The rows that carry time are
separate from those that carry news, so news is never dropped for being late.

The state holds a row per file that may still be missing, and one per alert, so that none is raised twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# How long after its export time a file is due.
DUE_AFTER_SECONDS = 3600
FILES_SCHEMA = "file_name string, kind string, exported_at timestamp_ntz, arrived_at timestamp_ntz"
ALERTS_SCHEMA = "file_name string, exported_at timestamp_ntz, due_at timestamp_ntz"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _micros(time: str) -> Column:
    """Microseconds since 1970 of a time without a zone, which the session's time zone does not change."""
    return F.expr(f"cast(cast(cast({time} - {_EPOCH} as interval second) as decimal(20, 6)) * 1000000 as long)")


def _time(micros: str) -> Column:
    return F.expr(f"{_EPOCH} + make_dt_interval(0, 0, 0, cast(({micros}) / 1000000bd as decimal(18, 6)))")


def _watch(key: tuple, news: Iterator[pd.DataFrame], state: GroupState, due_after: int) -> Iterator[pd.DataFrame]:
    """Keep one file's timer; the state is its export time, and whether its alert was raised."""
    exported, raised = state.get if state.exists else (None, False)
    if state.hasTimedOut:
        state.update((exported, True))
        yield pd.DataFrame({"file_name": [key[0]], "exported": [exported]})
        return
    landed = False
    for rows in news:
        exported = int(rows["exported"].min()) if exported is None else exported
        landed = landed or bool((rows["arrived"] < exported + due_after).any())
    if raised:
        return
    if landed:
        # A file that landed needs no timer, but further rows about it must not start another.
        state.update((exported, True))
        return
    due = -(-(exported + due_after) // 1000)
    if due <= state.getCurrentWatermarkMs():
        state.update((exported, True))
        yield pd.DataFrame({"file_name": [key[0]], "exported": [exported]})
        return
    state.update((exported, False))
    state.setTimeoutTimestamp(due)


def missing_exports(files: DataFrame, *, due_after_seconds: int = DUE_AFTER_SECONDS) -> DataFrame:
    """Alerts ``(file_name, exported_at, due_at)`` from a stream of ``files (file_name, kind, exported_at, arrived_at)``.

    Only rows of the kind ``export`` are about files that are expected. A file that lands just when it is due is too late.
    """
    due_after = due_after_seconds * 1_000_000
    exported = _micros("exported_at")
    time = F.struct(F.timestamp_micros(exported).alias("clock"), "file_name")
    news = F.struct(F.lit(None).cast("timestamp").alias("clock"), "file_name")
    told = F.when(F.col("kind") == "export", F.array(time, news)).otherwise(F.array(time))
    rows = files.withColumn("told", told).select(exported.alias("exported"), _micros("arrived_at").cast("double").alias("arrived"), F.inline("told"))
    # This condition is about the clock alone, so that it stays above the watermark.
    rows = rows.withWatermark("clock", "0 seconds").where("clock is null")

    def watch(key: tuple, news: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return _watch(key, news, state, due_after)

    alerts = rows.groupBy("file_name").applyInPandasWithState(
        watch, "file_name string, exported long", "exported long, raised boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    return alerts.select("file_name", _time("exported").alias("exported_at"), _time(f"exported + {due_after}").alias("due_at"))


def start_missing_export_alerts(
    spark: SparkSession, files_path: str, alerts_path: str, checkpoint_path: str, *, available_now: bool = False
) -> StreamingQuery:
    """Watch the Parquet files that appear in ``files_path`` and add the alerts to ``alerts_path``.

    A restart with the same ``checkpoint_path`` goes on where the last run stopped. With ``available_now`` the query takes
    what is there and stops, as for a scheduled run.
    """
    files = spark.readStream.schema(FILES_SCHEMA).parquet(files_path)
    writer = missing_exports(files).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start(alerts_path)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS_SCHEMA).parquet(alerts_path)
