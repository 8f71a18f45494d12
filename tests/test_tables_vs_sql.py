"""Every table run against its DuckDB statement over the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from eventtally.plans import table_runs as runs

PAIRS = [
    (runs.project_country_date_run, runs.PARSED_EVENTS_SQL),
    (runs.filter_nonempty_country_run, runs.KEPT_EVENTS_SQL),
    (runs.count_by_country_date_run, runs.DAILY_COUNTS_SQL),
    (runs.merge_partial_counts_run, runs.MERGED_PARTS_SQL),
    (runs.cluster_by_country_run, runs.PLACEMENT_SQL),
    (runs.sort_series_run, runs.SERIES_POSITIONS_SQL),
    (runs.output_record_counts_run, runs.OUTPUT_RECORD_COUNTS_SQL),
    (runs.job_record_counters_run, runs.JOB_RECORD_COUNTERS_SQL),
    (runs.write_text_by_country_run, runs.TEXT_LINES_SQL),
    (runs.write_parquet_by_country_run, runs.DAILY_COUNTS_SQL),
    (runs.write_parquet_string_count_run, runs.STRING_SERIES_SQL),
    (runs.overwrite_output_run, runs.TOP_COUNTRY_SERIES_SQL),
    (runs.country_series_lookup_run, runs.COUNTRY_SERIES_LOOKUP_SQL),
    (runs.count_by_chosen_fields_run, runs.CHOSEN_FIELDS_SQL),
    (runs.per_file_partial_counts_run, runs.PER_FILE_COUNTS_SQL),
    (runs.find_malformed_lines_run, runs.MALFORMED_LINES_SQL),
    (runs.read_text_series_run, runs.DAILY_COUNTS_SQL),
    (runs.write_parquet_with_country_column_run, runs.DAILY_COUNTS_SQL),
    (runs.daily_counts_incremental_upsert_run, runs.UPSERTED_SERIES_SQL),
    (runs.country_code_variants_run, runs.SPELLING_VARIANTS_SQL),
    (runs.late_event_profile_run, runs.LATENESS_PROFILE_SQL),
    (runs.reexported_events_run, runs.REPEATED_EVENTS_SQL),
    (runs.country_activity_surges_run, runs.ACTIVITY_SURGES_SQL),
    (runs.file_arrival_lag_run, runs.ARRIVAL_LAG_SQL),
    (runs.reconcile_stored_series_run, runs.SERIES_DIFFERENCES_SQL),
    (runs.calendar_totals_run, runs.CALENDAR_TOTALS_SQL),
    (runs.activity_streaks_run, runs.ACTIVITY_STREAKS_SQL),
    (runs.frequent_event_pairs_run, runs.FREQUENT_PAIRS_SQL),
    (runs.last_punctual_export_run, runs.PUNCTUAL_EXPORTS_SQL),
]


@pytest.fixture(scope="module")
def tables(tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    con = duckdb.connect()
    for name in ("event_lines", "series_parts", "export_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return folder, con


@pytest.mark.parametrize("run, sql", PAIRS, ids=[run.__name__ for run, _ in PAIRS])
def test_run_matches_sql(spark, tables, run, sql):
    folder, con = tables
    got = Counter(tuple(r) for r in run(spark, folder).collect())
    expected = Counter(tuple(r) for r in con.execute(sql).fetchall())
    assert got == expected


def test_hot_country_sits_in_one_partition(spark, tables):
    folder, _ = tables
    placement = runs.cluster_by_country_run(spark, folder).collect()
    assert placement and all(r["n_partitions"] == 1 for r in placement)


def test_counts_sum_to_kept_lines(spark, tables):
    folder, con = tables
    total = runs.count_by_country_date_run(spark, folder).agg({"count": "sum"}).first()[0]
    kept = runs.filter_nonempty_country_run(spark, folder).count()
    assert total == kept


def test_per_file_counts_merge_into_daily_counts(spark, tables):
    from eventtally.operators import merge_partial_counts

    folder, _ = tables
    merged = merge_partial_counts(runs.per_file_partial_counts_run(spark, folder).drop("file_name"))
    daily = runs.count_by_country_date_run(spark, folder)
    assert merged.exceptAll(daily).count() == 0 and daily.exceptAll(merged).count() == 0


def test_malformed_and_parsed_rows_add_up_to_all_lines(spark, tables):
    folder, con = tables
    malformed = runs.find_malformed_lines_run(spark, folder).count()
    parsed = runs.project_country_date_run(spark, folder).count()
    assert malformed + parsed == con.execute("SELECT count(*) FROM event_lines").fetchall()[0][0]
