"""Reports whose results are estimates, optima or limits, against plain versions of them."""

import os
from itertools import combinations
from math import log

import duckdb
import numpy as np
import pytest

from eventtally.operators.actors import country_ranks, frequent_pairs
from eventtally.operators.calendar import activity_streaks, calendar_totals, change_points, expected_final_counts, steady_stretches
from eventtally.operators.quality import last_punctual_exports
from eventtally.plans import table_runs as runs


@pytest.fixture(scope="module")
def tables(tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    con = duckdb.connect()
    for name in ("event_lines", "export_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return folder, con


def cheapest_cutting(values):
    """All cuttings of a dense series of days are tried."""

    def cost(part):
        return -sum(part) * log(sum(part) / len(part)) if sum(part) else 0.0

    found = []
    for number in range(len(values)):
        for cuts in combinations(range(1, len(values)), number):
            edges = [0, *cuts, len(values)]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            found.append((round(sum(map(cost, parts)) + number * log(len(values)), 8), number, cuts))
    edges = [0, *min(found)[2], len(values)]
    return [(a, b - 1, sum(values[a:b])) for a, b in zip(edges, edges[1:])]


def test_stretches_are_the_cheapest_of_all_cuttings():
    random = np.random.default_rng(1)
    series = [[1], [4, 4, 4], [9, 0, 0, 0, 0, 9], [1, 0, 0, 30, 31, 29, 0, 0, 0, 1], [5, 1, 5, 1, 5], [2, 0, 0, 0, 0, 0, 0, 2]]
    for _ in range(60):
        levels = np.repeat(random.choice([0, 1, 6, 40], 4), random.integers(1, 4, 4))
        series.append(random.poisson(levels).tolist())
    for values in series:
        values = np.trim_zeros(values)
        days = np.flatnonzero(values)
        if len(days):
            assert steady_stretches(days, np.array(values)[days]) == cheapest_cutting(list(map(int, values)))


def test_change_points_cover_the_series(spark):
    rows = [("A", "20240228", 1), ("A", "20240301", 900), ("A", "20240302", 910), ("A", "00010101", 7), ("A", "20240230", 5), ("B", "99991231", 3), ("B", "7", 1)]
    counts = spark.createDataFrame(rows, "country string, date string, count long")
    found = sorted(map(tuple, change_points(counts).collect()))
    assert found == [("A", "00010101", "00010101", 7), ("A", "00010102", "20240229", 1), ("A", "20240301", "20240302", 1810), ("B", "99991231", "99991231", 3)]


def test_streaks_and_totals_across_year_ends(spark):
    days = ["20231230", "20231231", "20240101", "20240228", "20240229", "20240301", "20230229", "2024010", "20240101\u0085"]
    counts = spark.createDataFrame([("A", day, 2) for day in days], "country string, date string, count long")
    assert sorted(map(tuple, activity_streaks(counts).collect())) == [("A", "20231230", "20240101", 3, 6), ("A", "20240228", "20240301", 3, 6)]
    totals = {(row.level, row.period): row["count"] for row in calendar_totals(counts).collect()}
    assert len(totals) == 13 and totals["all", ""] == 12 and totals["year", "2024"] == 8 and totals["month", "202402"] == 4


def test_expected_counts_match_statement(spark, tables):
    folder, con = tables
    found = {tuple(row)[:3]: row.expected_count for row in runs.expected_final_counts_run(spark, folder).collect()}
    expected = {row[:3]: row[3] for row in con.execute(runs.EXPECTED_COUNTS_SQL).fetchall()}
    assert found.keys() == expected.keys() and any(value > key[2] for key, value in found.items())
    for key, value in found.items():
        assert value == pytest.approx(expected[key], rel=1e-9) and value >= key[2]
    none = spark.createDataFrame([], "file_name string, country string, date string, count long")
    assert expected_final_counts(none, spark.createDataFrame([], "file_name string, exported_at timestamp_ntz")).count() == 0


def test_distinct_events_are_close_to_the_exact_number(spark, tables):
    folder, con = tables
    exact = con.execute(
        runs.PARSED_LINES_SQL
        + """SELECT f[8], f[2][:6], count(*), count(DISTINCT f[1]) FROM parsed WHERE n_fields >= 8 AND f[8] <> '' AND f[1] <> ''
        AND regexp_full_match(f[2], '[0-9]{8}') AND try_strptime(f[2], '%Y%m%d') IS NOT NULL GROUP BY 1, 2"""
    )
    exact = {row[:3]: row[3] for row in exact.fetchall()}
    found = {tuple(row)[:3]: row.distinct_events for row in runs.distinct_events_by_period_run(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - exact[key]) <= 0.05 * exact[key] for key in exact)


def test_country_ranks_solve_their_equations(spark, tables):
    folder, con = tables
    links = con.execute(runs.ACTING_PAIRS_SQL + "SELECT * FROM pairs").fetchall()
    names = sorted({name for row in links for name in row[:2]})
    weights = np.zeros((len(names), len(names)))
    for first, second, n in links:
        weights[names.index(first), names.index(second)] = n
    out, size = weights.sum(1), len(names)
    shares = np.where(out[:, None] > 0, weights / np.maximum(out, 1)[:, None], 1 / size)
    exact = np.linalg.solve(np.eye(size) - 0.85 * shares.T, np.full(size, 0.15 / size))
    found = dict(map(tuple, runs.country_link_ranks_run(spark, folder).collect()))
    assert sorted(found) == names and sum(found.values()) == pytest.approx(1)
    assert all(found[name] == pytest.approx(rank, rel=1e-6) for name, rank in zip(names, exact))
    assert country_ranks(spark.createDataFrame([], "first_country string, second_country string")).count() == 0


def test_tied_pairs_share_the_last_rank(spark):
    pairs = [("A", "B")] * 3 + [("B", "A")] * 2 + [("C", "C")] * 2 + [("D", "A")]
    frame = spark.createDataFrame(pairs, "first_country string, second_country string")
    assert sorted(tuple(row)[2:] for row in frequent_pairs(frame, 2).collect()) == [(2, 2), (2, 2), (3, 1)]
    assert frequent_pairs(frame, 100).count() == 4 and frequent_pairs(frame.limit(0)).count() == 0


def test_punctual_exports_over_days_and_ties(spark):
    times = [("a", 1, 0, 0.5), ("b", 1, 0, 0.9), ("c", 1, 0, 1), ("d", 1, 2, 3), ("e", 4, 0, 1), ("f", 4, 1, -1), ("g", 4, 2, None), ("h", 4, 3, 80)]
    rows = ", ".join(
        f"('{name}', 'export', timestamp_ntz'2024-03-0{day} 0{hour}:00:00', timestamp_ntz'2024-03-0{day} 0{hour}:00:00' + make_dt_interval(0, 0, {'null' if lag is None else int(lag * 60)}, 0))"
        for name, day, hour, lag in times
    )
    files = spark.sql(f"SELECT * FROM VALUES {rows} AS t(file_name, kind, exported_at, arrived_at)")
    assert {row.file_name: row.punctual_file for row in last_punctual_exports(files).collect()} == {"c": None, "d": "b", "e": "b", "h": "f"}
