"""Alerts of a stream that is stopped after each step, in a time zone whose clocks change in between."""

from eventtally.streaming.missing_exports import read_alerts, start_missing_export_alerts


def test_each_missing_export_is_reported_once_when_due(spark, tmp_path):
    news, alerts, checkpoint = (str(tmp_path / name) for name in ("news", "alerts", "checkpoint"))

    def told(*rows):
        """Alerts so far, once ``rows`` of name, kind, export and arrival time of 31 March have appeared."""
        values = ", ".join(f"('{name}', '{kind}', " + ", ".join(f"timestamp_ntz'2024-03-31 {time}'" if time else "cast(null as timestamp_ntz)" for time in times) + ")" for name, kind, *times in rows)
        spark.sql(f"SELECT * FROM VALUES {values} AS t(file_name, kind, exported_at, arrived_at)").write.mode("append").parquet(news)
        start_missing_export_alerts(spark, news, alerts, checkpoint, available_now=True).awaitTermination()
        return sorted((row.file_name, f"{row.due_at:%H:%M}") for row in read_alerts(spark, alerts).collect())

    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert told(("a", "export", "01:00", None), ("b", "export", "01:00", "01:59:59"), ("c", "export", "01:15", None)) == []
        # c landed in time after all, and a lands only when it is due.
        assert told(("c", "export", "01:15", "02:00"), ("d", "export", "01:45", None), ("a", "export", "01:00", "02:00")) == []
        assert told(("m", "marker", "02:30", None)) == [("a", "02:00")]
        # News that is older than the clock still counts, and no alert is repeated.
        assert told(("e", "export", "01:20", None), ("a", "export", "01:00", "03:00"), ("c", "export", "01:15", None)) == [("a", "02:00"), ("e", "02:20")]
        assert told(("m", "marker", "04:00", None)) == [("a", "02:00"), ("d", "02:45"), ("e", "02:20")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
