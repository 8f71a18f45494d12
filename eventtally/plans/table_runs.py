"""Every operator and job run over a folder of the project's Parquet tables.

The folder holds ``event_lines`` (one row per physical line of an export
file: ``file_name``, ``line_no``, ``line``), ``export_files`` (one row per
file, with its export time ``exported_at``) and ``series_parts`` (partial
counts ``run_id, country, date, count`` stored by earlier runs), each as
``<name>.parquet``. Each function takes ``(spark, tables_dir)`` and returns a
DataFrame; functions that exercise a sink write to a fresh folder under the
session's checkpoint folder and return what a reader gets back.

Beside each function, where the result can be stated in SQL, a constant holds
that statement for DuckDB over the same tables (registered as views under
their names). The tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.operators.actors import country_pairs, country_ranks, frequent_pairs
from eventtally.operators.calendar import activity_streaks, calendar_totals, change_points, expected_final_counts
from eventtally.operators.counts import count_by_country_date, count_by_fields, count_per_file, merge_partial_counts
from eventtally.operators.distinct import distinct_events, event_summaries
from eventtally.operators.layout import cluster_by_country, partition_placement, series_positions, sort_series
from eventtally.operators.parse import filter_nonempty_country, find_malformed_lines, project_country_date
from eventtally.operators.quality import (
    activity_surges,
    arrival_lag,
    last_punctual_exports,
    lateness_profile,
    repeated_events,
    series_differences,
    spelling_variants,
)
from eventtally.plans.job import write_counted_lines
from eventtally.plans.upsert import SeriesTable
from eventtally.session import scratch_path
from eventtally.sinks.series_writers import write_series
from eventtally.sources.series_readers import (
    read_country_series,
    read_parquet_series,
    read_series_file,
    read_text_lines,
    read_text_series,
)

# Partition count given explicitly when placement is reported, so that the
# check cannot pass merely because everything landed in one partition.
PLACEMENT_PARTITIONS = 8


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines as the job sees them: one ``value`` per ``event_lines`` row, repeats included."""
    return spark.read.parquet(table_path(tables_dir, "event_lines")).select(F.col("line").alias("value"))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily series of ``event_lines`` with malformed lines dropped."""
    return count_by_fields(export_lines(spark, tables_dir), on_malformed="drop")


def _top_country(counts: DataFrame) -> str | None:
    """The country with the most rows; ties go to the smallest by bytes."""
    top = (
        counts.groupBy("country")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("country"))
        .first()
    )
    return None if top is None else top["country"]


# Shared head of the statements below: each line with its fields (1-based
# list, so field 7 is f[8]) and its field count after trailing tabs go.
PARSED_LINES_SQL = """
WITH parsed AS (
  SELECT file_name, line_no, line,
         string_split(rtrim(line, chr(9)), chr(9)) AS f,
         CASE WHEN rtrim(line, chr(9)) = '' THEN 0
              ELSE len(string_split(rtrim(line, chr(9)), chr(9))) END AS n_fields
  FROM event_lines
), counts AS (
  SELECT f[8] AS country, f[2] AS date, count(*) AS count
  FROM parsed WHERE n_fields >= 8 AND f[8] <> '' GROUP BY 1, 2
)
"""

PARSED_EVENTS_SQL = PARSED_LINES_SQL + "SELECT f[8] AS country, f[2] AS date FROM parsed WHERE n_fields >= 8"


def project_country_date_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country (field 7) and date (field 1) of every well-formed line."""
    return project_country_date(export_lines(spark, tables_dir), on_malformed="drop")


KEPT_EVENTS_SQL = PARSED_EVENTS_SQL + " AND f[8] <> ''"


def filter_nonempty_country_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events whose country is not empty."""
    return filter_nonempty_country(project_country_date_run(spark, tables_dir))


DAILY_COUNTS_SQL = PARSED_LINES_SQL + "SELECT country, date, count FROM counts"


def count_by_country_date_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per country and date, from the parsed and filtered events."""
    return count_by_country_date(filter_nonempty_country_run(spark, tables_dir))


MERGED_PARTS_SQL = "SELECT country, date, sum(count)::BIGINT AS count FROM series_parts GROUP BY country, date"


def merge_partial_counts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier runs' partial counts summed per country and date, every stored row included."""
    parts = spark.read.parquet(table_path(tables_dir, "series_parts"))
    return merge_partial_counts(parts.select("country", "date", "count"))


PLACEMENT_SQL = PARSED_LINES_SQL + "SELECT DISTINCT country, 1::BIGINT AS n_partitions FROM counts"


def cluster_by_country_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many partitions hold each country's rows after clustering into 8."""
    return partition_placement(cluster_by_country(daily_counts(spark, tables_dir), PLACEMENT_PARTITIONS))


SERIES_POSITIONS_SQL = (
    PARSED_LINES_SQL
    + "SELECT country, date, count, row_number() OVER (PARTITION BY country ORDER BY date) AS pos FROM counts"
)


def sort_series_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counted row with its physical position in its country's series."""
    clustered = cluster_by_country(daily_counts(spark, tables_dir), PLACEMENT_PARTITIONS)
    return series_positions(sort_series(clustered))


OUTPUT_RECORD_COUNTS_SQL = PARSED_LINES_SQL + "SELECT count(*) AS processed, count(*) AS written FROM counts"


def output_record_counts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed and written counters of a Parquet write of the daily series."""
    counters = write_series(daily_counts(spark, tables_dir), scratch_path(spark, "series-parquet"), "parquet")
    return spark.createDataFrame([(counters.processed, counters.written)], "processed BIGINT, written BIGINT")


JOB_RECORD_COUNTERS_SQL = (
    PARSED_LINES_SQL
    + """SELECT count(*) AS input_lines,
       count(*) FILTER (WHERE n_fields < 8) AS malformed_lines,
       count(*) FILTER (WHERE n_fields >= 8 AND f[8] <> '') AS kept_events,
       (SELECT count(*) FROM counts) AS result_rows
FROM parsed"""
)


def job_record_counters_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, malformed lines, events kept and result rows of one counting run and its write."""
    lines = export_lines(spark, tables_dir)
    counters = write_counted_lines(lines, scratch_path(spark, "series-parquet"), on_malformed="drop")
    return spark.createDataFrame(
        [(counters.input_lines, counters.malformed_lines, counters.kept_events, counters.result_rows)],
        "input_lines BIGINT, malformed_lines BIGINT, kept_events BIGINT, result_rows BIGINT",
    )


TEXT_LINES_SQL = PARSED_LINES_SQL + "SELECT concat_ws(chr(9), country, date, count) AS value, country FROM counts"


def write_text_by_country_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the text sink's output, with the country of its folder."""
    out = scratch_path(spark, "series-text")
    write_series(daily_counts(spark, tables_dir), out, "text")
    return read_text_lines(spark, out)


def write_parquet_by_country_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Parquet sink's output read back from its root."""
    out = scratch_path(spark, "series-parquet")
    write_series(daily_counts(spark, tables_dir), out, "parquet")
    return read_parquet_series(spark, out)


STRING_SERIES_SQL = PARSED_LINES_SQL + "SELECT country, date, count::VARCHAR AS count FROM counts"


def write_parquet_string_count_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-string Parquet sink's output read back with an all-string schema."""
    out = scratch_path(spark, "series-string-parquet")
    write_series(daily_counts(spark, tables_dir), out, "parquet", count_as_string=True)
    return read_parquet_series(spark, out, string_count=True)


TOP_COUNTRY_SERIES_SQL = (
    PARSED_LINES_SQL
    + """, top AS (
  SELECT country FROM counts GROUP BY country ORDER BY count(*) DESC, country LIMIT 1
)
SELECT country, date, count FROM counts WHERE country = (SELECT country FROM top)"""
)


def overwrite_output_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every country, then only the largest one under dynamic overwrite; read what is left.

    The second write must still replace the whole folder, so only the largest
    country's rows remain.
    """
    out = scratch_path(spark, "series-overwrite")
    counts = daily_counts(spark, tables_dir).checkpoint()  # the lines are counted once for both writes
    inputs = [table_path(tables_dir, "event_lines")]
    write_series(counts, out, "parquet", inputs=inputs)
    top = _top_country(counts)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_series(counts.where(F.col("country") == F.lit(top)), out, "parquet", inputs=inputs)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return read_parquet_series(spark, out)


COUNTRY_SERIES_LOOKUP_SQL = (
    PARSED_LINES_SQL
    + """, top AS (
  SELECT country FROM counts GROUP BY country ORDER BY count(*) DESC, country LIMIT 1
)
SELECT date, count, row_number() OVER (ORDER BY date) AS pos
FROM counts WHERE country = (SELECT country FROM top)"""
)


def country_series_lookup_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored series of the country with the most rows, read from its folder alone."""
    counts = daily_counts(spark, tables_dir)
    out = scratch_path(spark, "series-parquet")
    write_series(counts, out, "parquet")
    return read_country_series(spark, out, _top_country(read_parquet_series(spark, out)))


CHOSEN_FIELDS_SQL = """
WITH parsed AS (
  SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM event_lines
)
SELECT f[12] AS country, f[2] AS date, count(*) AS count
FROM parsed WHERE len(f) >= 12 AND f[12] <> '' GROUP BY 1, 2
"""


def count_by_chosen_fields_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per second-actor country (field 11) and date."""
    return count_by_fields(export_lines(spark, tables_dir), country_index=11, date_index=1, on_malformed="drop")


PER_FILE_COUNTS_SQL = (
    PARSED_LINES_SQL
    + """SELECT file_name, f[8] AS country, f[2] AS date, count(*) AS count
FROM parsed WHERE n_fields >= 8 AND f[8] <> '' GROUP BY 1, 2, 3"""
)


def per_file_partial_counts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per input file, country and date."""
    lines = spark.read.parquet(table_path(tables_dir, "event_lines")).select(
        "file_name", F.col("line").alias("value")
    )
    return count_per_file(lines, on_malformed="drop")


MALFORMED_LINES_SQL = (
    PARSED_LINES_SQL + "SELECT file_name, line_no, line, n_fields::INTEGER AS n_fields FROM parsed WHERE n_fields < 8"
)


def find_malformed_lines_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that would fail the job, with its file, line number and field count."""
    lines = spark.read.parquet(table_path(tables_dir, "event_lines")).select("file_name", "line_no", "line")
    return find_malformed_lines(lines, line_col="line")


def read_text_series_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text sink's output parsed back into typed rows."""
    out = scratch_path(spark, "series-text")
    write_series(daily_counts(spark, tables_dir), out, "text")
    return read_text_series(spark, out)


def write_parquet_with_country_column_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data file of a keep-country Parquet write read on its own."""
    out = scratch_path(spark, "series-parquet-country")
    write_series(daily_counts(spark, tables_dir), out, "parquet", keep_country=True)
    return read_series_file(spark, f"{out}/country=*/*.parquet")


UPSERTED_SERIES_SQL = (
    PARSED_LINES_SQL
    + """, stored AS (
  SELECT country, date, sum(count) AS count
  FROM (SELECT DISTINCT run_id, country, date, count FROM series_parts) GROUP BY 1, 2
)
SELECT country, date, sum(count)::BIGINT AS count
FROM (SELECT country, date, count FROM stored UNION ALL SELECT country, date, count FROM counts)
GROUP BY 1, 2"""
)


def daily_counts_incremental_upsert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the stored series from ``series_parts``, add the ``event_lines`` batch twice, read the table.

    The second add carries the same batch id and changes nothing.
    """
    parts = spark.read.parquet(table_path(tables_dir, "series_parts"))
    table = SeriesTable.create_from_parts(spark, parts, scratch_path(spark, "series-table"))
    batch = daily_counts(spark, tables_dir)
    batch_id = table_path(tables_dir, "event_lines")
    table.upsert(batch, batch_id)
    table.upsert(batch, batch_id)
    return table.read()


SPELLING_VARIANTS_SQL = (
    PARSED_LINES_SQL
    + """, per_country AS (
  SELECT f[8] AS country, count(*) AS lines FROM parsed WHERE n_fields >= 8 AND f[8] <> '' GROUP BY 1
)
SELECT upper(trim(country)) AS code, country, lines FROM per_country
WHERE upper(trim(country)) IN (SELECT upper(trim(country)) FROM per_country GROUP BY 1 HAVING count(*) > 1)"""
)


def country_code_variants_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes of the counted events that differ only by case or spaces, with their event counts."""
    return spelling_variants(filter_nonempty_country_run(spark, tables_dir))


LATENESS_PROFILE_SQL = (
    PARSED_LINES_SQL
    + """, dated AS (
  SELECT CAST(x.exported_at AS DATE) AS export_day,
         CASE WHEN regexp_full_match(p.f[2], '[0-9]{8}') THEN CAST(try_strptime(p.f[2], '%Y%m%d') AS DATE) END
           AS event_day
  FROM parsed p JOIN export_files x USING (file_name)
  WHERE p.n_fields >= 8 AND p.f[8] <> ''
)
SELECT strftime(export_day, '%Y%m%d') AS export_day,
       CASE WHEN event_day IS NULL THEN 'unparsed'
            WHEN date_diff('day', event_day, export_day) < 0 THEN 'after export'
            WHEN date_diff('day', event_day, export_day) = 0 THEN 'same day'
            WHEN date_diff('day', event_day, export_day) = 1 THEN '1 day'
            WHEN date_diff('day', event_day, export_day) <= 7 THEN '2-7 days'
            WHEN date_diff('day', event_day, export_day) <= 30 THEN '8-30 days'
            WHEN date_diff('day', event_day, export_day) <= 365 THEN '31-365 days'
            ELSE 'over 365 days' END AS lateness,
       count(*) AS lines
FROM dated GROUP BY 1, 2"""
)


def late_event_profile_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted events per export day and lateness class (export day minus event date)."""
    files = spark.read.parquet(table_path(tables_dir, "export_files"))
    return lateness_profile(per_file_partial_counts_run(spark, tables_dir), files)


REPEATED_EVENTS_SQL = (
    PARSED_LINES_SQL
    + """SELECT f[1] AS event_id, count(*) AS lines, count(DISTINCT file_name) AS files
FROM parsed WHERE n_fields >= 8 AND f[8] <> '' GROUP BY 1 HAVING count(*) > 1"""
)


def reexported_events_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids counted more than once, with how many lines and files carry them."""
    lines = spark.read.parquet(table_path(tables_dir, "event_lines")).select(
        "file_name", F.col("line").alias("value")
    )
    return repeated_events(lines)


ACTIVITY_SURGES_SQL = (
    PARSED_LINES_SQL
    + """, days AS (
  SELECT *, try_strptime(date, '%Y%m%d')::DATE AS day FROM counts WHERE regexp_full_match(date, '[0-9]{8}')
), priors AS (
  SELECT country, date, count, (
    SELECT coalesce(sum(p.count), 0) FROM days p
    WHERE p.country = d.country AND p.day BETWEEN d.day - 7 AND d.day - 1
  )::BIGINT AS prior_total
  FROM days d WHERE day IS NOT NULL
)
SELECT *, rank() OVER (PARTITION BY date ORDER BY 7 * count - prior_total DESC) AS surge_rank FROM priors"""
)


def country_activity_surges_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked per day by the rise of their count over the week before."""
    return activity_surges(daily_counts(spark, tables_dir))


ARRIVAL_LAG_SQL = """
SELECT exported_at::DATE AS export_day,
       greatest(floor(epoch(arrived_at - exported_at) / 3600), 0 * epoch(arrived_at))::BIGINT AS hours_late,
       count(*) AS files
FROM export_files WHERE kind = 'export' GROUP BY 1, 2"""


def file_arrival_lag_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files per export day by how many hours late they landed."""
    return arrival_lag(spark.read.parquet(table_path(tables_dir, "export_files")))


SERIES_DIFFERENCES_SQL = (
    PARSED_LINES_SQL
    + """, stored AS (
  SELECT country, date, sum(count)::BIGINT AS count
  FROM (SELECT DISTINCT run_id, country, date, count FROM series_parts) GROUP BY 1, 2
)
SELECT country, date, coalesce(s.count, 0) AS stored_count, coalesce(c.count, 0) AS recounted_count,
       coalesce(s.count, 0) - coalesce(c.count, 0) AS difference
FROM stored s FULL JOIN counts c USING (country, date)
WHERE coalesce(s.count, 0) <> coalesce(c.count, 0)"""
)


def reconcile_stored_series_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on which the stored partial counts and a recount of the lines disagree."""
    parts = spark.read.parquet(table_path(tables_dir, "series_parts"))
    stored = merge_partial_counts(parts.dropDuplicates(["run_id", "country", "date"]))
    return series_differences(stored, daily_counts(spark, tables_dir))


# Daily counts on real days, with the day as a date.
DAYS_SQL = (
    PARSED_LINES_SQL
    + """, days AS (
  SELECT *, try_strptime(date, '%Y%m%d')::DATE AS day FROM counts
  WHERE regexp_full_match(date, '[0-9]{8}') AND date >= '0001' AND try_strptime(date, '%Y%m%d') IS NOT NULL
)
"""
)

CALENDAR_TOTALS_SQL = (
    DAYS_SQL
    + """SELECT country, 'day' AS level, date AS period, count FROM days
UNION ALL SELECT country, 'month', date[:6], sum(count)::BIGINT FROM days GROUP BY ALL
UNION ALL SELECT country, 'year', date[:4], sum(count)::BIGINT FROM days GROUP BY ALL
UNION ALL SELECT country, 'all', '', sum(count)::BIGINT FROM days GROUP BY ALL"""
)


def calendar_totals_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of each country per day, month, year and overall."""
    return calendar_totals(daily_counts(spark, tables_dir))


ACTIVITY_STREAKS_SQL = (
    DAYS_SQL
    + """, starts AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM days p WHERE p.country = d.country AND p.day = d.day - 1) AS starts FROM days d
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY country ORDER BY day) AS streak FROM starts
)
SELECT country, min(date) AS first_day, max(date) AS last_day, count(*) AS days, sum(count)::BIGINT AS events
FROM numbered GROUP BY country, streak"""
)


def activity_streaks_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's unbroken runs of days with events."""
    return activity_streaks(daily_counts(spark, tables_dir))


def series_change_points_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of steady activity of each country."""
    return change_points(daily_counts(spark, tables_dir))


EXPECTED_COUNTS_SQL = (
    PARSED_LINES_SQL
    + """, exports AS (
  SELECT file_name, exported_at::DATE AS export_day FROM export_files WHERE kind = 'export'
), ends AS (
  SELECT min(export_day) AS f, max(export_day) AS l FROM exports
), events AS (
  SELECT p.f[8] AS country, p.f[2] AS date, try_strptime(p.f[2], '%Y%m%d')::DATE AS day,
         greatest(date_diff('day', try_strptime(p.f[2], '%Y%m%d')::DATE, export_day), 0) AS delay
  FROM parsed p JOIN exports USING (file_name)
  WHERE n_fields >= 8 AND p.f[8] <> '' AND regexp_full_match(p.f[2], '[0-9]{8}') AND p.f[2] >= '0001'
), delays AS (
  SELECT unnest(generate_series(1, date_diff('day', f, l))) AS k, f, l FROM ends
), growth AS (
  SELECT k, count(*) FILTER (delay <= k) AS upto, count(*) FILTER (delay <= k - 1) AS below
  FROM delays JOIN events ON day BETWEEN f AND l - k::INT GROUP BY k
)
SELECT country, date, count(*) AS count,
       count(*) * coalesce((SELECT product(upto / below) FROM growth WHERE below > 0 AND k > date_diff('day', any_value(e.day), any_value(l))), 1)::DOUBLE
         AS expected_count
FROM events e, ends WHERE day BETWEEN f AND l GROUP BY country, date"""
)


def expected_final_counts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent daily counts with an estimate of what late reports will make of them."""
    exports = spark.read.parquet(table_path(tables_dir, "export_files")).where("kind = 'export'")
    return expected_final_counts(per_file_partial_counts_run(spark, tables_dir), exports)


ACTING_PAIRS_SQL = (
    PARSED_LINES_SQL
    + """, pairs AS (
  SELECT f[8] AS first_country, f[12] AS second_country, count(*) AS count
  FROM parsed WHERE n_fields >= 12 AND f[8] <> '' AND f[12] <> '' GROUP BY 1, 2
)
"""
)

FREQUENT_PAIRS_SQL = ACTING_PAIRS_SQL + "SELECT *, rank() OVER (ORDER BY count DESC) AS pair_rank FROM pairs QUALIFY pair_rank <= 100"


def frequent_event_pairs_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent pairs of first and second actor country."""
    return frequent_pairs(country_pairs(export_lines(spark, tables_dir)))


def country_link_ranks_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by the events that other important countries direct at them."""
    return country_ranks(country_pairs(export_lines(spark, tables_dir)))


def distinct_events_by_period_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary per country and day, then tell each month's different events from these alone."""
    stored = scratch_path(spark, "event-summaries")
    event_summaries(export_lines(spark, tables_dir)).write.parquet(stored)
    return distinct_events(spark.read.parquet(stored)).withColumnRenamed("period", "month")


PUNCTUAL_EXPORTS_SQL = """
WITH exports AS (SELECT *, arrived_at - exported_at AS lag FROM export_files WHERE kind = 'export')
SELECT file_name, exported_at, (
  SELECT p.file_name FROM exports p WHERE p.lag < INTERVAL 1 HOUR AND p.exported_at < late.exported_at
  ORDER BY p.exported_at DESC, p.file_name DESC LIMIT 1
) AS punctual_file
FROM exports late WHERE lag >= INTERVAL 1 HOUR"""


def last_punctual_export_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each export that landed late, the newest punctual one before it."""
    return last_punctual_exports(spark.read.parquet(table_path(tables_dir, "export_files")))
