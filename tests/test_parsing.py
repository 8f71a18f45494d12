from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventtally.operators import (
    count_by_country_date,
    count_by_fields,
    filter_nonempty_country,
    find_malformed_lines,
    merge_partial_counts,
    project_country_date,
    project_fields,
)
from golden import GOLDEN_COUNTS, GOLDEN_LINES, MALFORMED_LINES, lines_frame, plain_fields


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_counts(spark):
    lines = lines_frame(spark, GOLDEN_LINES)
    counts = count_by_country_date(filter_nonempty_country(project_country_date(lines)))
    assert rows(counts) == GOLDEN_COUNTS
    assert counts.schema.simpleString() == "struct<country:string,date:string,count:bigint>"


def test_projection_keeps_empty_countries_and_exact_bytes(spark):
    events = project_country_date(lines_frame(spark, GOLDEN_LINES))
    got = Counter(tuple(r) for r in events.collect())
    assert got[("", "20240101")] == 2
    assert got[(" ", "20240101")] == 1
    assert got[("code", "day")] == 1
    assert sum(got.values()) == len(GOLDEN_LINES)


@pytest.mark.parametrize("bad", MALFORMED_LINES)
def test_malformed_line_fails_by_default(spark, bad):
    lines = lines_frame(spark, GOLDEN_LINES + [bad])
    counts = count_by_country_date(filter_nonempty_country(project_country_date(lines)))
    with pytest.raises(Exception, match="malformed line"):
        counts.collect()


@pytest.mark.parametrize("bad", MALFORMED_LINES)
def test_malformed_line_dropped_on_request(spark, bad):
    lines = lines_frame(spark, GOLDEN_LINES + [bad])
    counts = count_by_country_date(filter_nonempty_country(project_country_date(lines, on_malformed="drop")))
    assert rows(counts) == GOLDEN_COUNTS


def test_unknown_malformed_mode_is_refused(spark):
    with pytest.raises(ValueError):
        project_country_date(lines_frame(spark, GOLDEN_LINES), on_malformed="skip")


def test_find_malformed_lines_reports_field_counts(spark):
    df = spark.createDataFrame(
        [(f"f{i}", i, line) for i, line in enumerate(GOLDEN_LINES + MALFORMED_LINES)],
        "file_name STRING, line_no BIGINT, line STRING",
    )
    found = {r["line"]: r["n_fields"] for r in find_malformed_lines(df).collect()}
    assert found == {"": 0, "no tabs": 1, "1\t20240101": 2, **{line: 7 for line in MALFORMED_LINES[3:]}}


def test_filter_is_idempotent(spark):
    events = project_country_date(lines_frame(spark, GOLDEN_LINES))
    once = filter_nonempty_country(events)
    assert rows(filter_nonempty_country(once)) == rows(once)


def test_chosen_fields_with_default_positions_equal_daily_counts(spark):
    lines = lines_frame(spark, GOLDEN_LINES)
    assert rows(count_by_fields(lines, country_index=7, date_index=1)) == GOLDEN_COUNTS


def test_chosen_fields_require_the_larger_position(spark):
    lines = lines_frame(spark, ["a\tD1\tb\tc\td\te\tf\tg\th\ti\tj\tXX", "a\tD1\tb\tc\td\te\tf\tg"])
    assert rows(count_by_fields(lines, country_index=11, on_malformed="drop")) == [("XX", "D1", 1)]
    with pytest.raises(Exception, match="fewer than 12"):
        count_by_fields(lines, country_index=11).collect()


def test_merge_of_split_counts_equals_whole_count(spark):
    lines = lines_frame(spark, GOLDEN_LINES)
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    partial = [count_by_country_date(filter_nonempty_country(project_country_date(p))) for p in (first, second)]
    merged = merge_partial_counts(partial[0].unionByName(partial[1]))
    assert rows(merged) == GOLDEN_COUNTS
    assert rows(merge_partial_counts(merged)) == GOLDEN_COUNTS


def test_merge_counts_every_copy(spark):
    parts = spark.createDataFrame(
        [("A", "1", 2), ("A", "1", 2), ("A", "2", 1), ("a", "1", 5)], "country STRING, date STRING, count BIGINT"
    )
    assert rows(merge_partial_counts(parts)) == [("A", "1", 4), ("A", "2", 1), ("a", "1", 5)]


line_text = st.text(alphabet=["\t", "a", "B", " ", "0", "é", "日", "\U0001f600", '"', "\r"], max_size=40)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_text, max_size=25))
def test_projection_matches_plain_python(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id INT, value STRING")
    got = {
        r["id"]: (r["country"], r["date"])
        for r in project_fields(df, on_malformed="drop", keep=("id",)).collect()
    }
    expected = {i: plain_fields(line) for i, line in enumerate(lines) if plain_fields(line) is not None}
    assert got == expected
    malformed = {r["id"]: r["n_fields"] for r in find_malformed_lines(df, line_col="value").collect()}

    def plain_count(line):
        stripped = line.rstrip("\t")
        return len(stripped.split("\t")) if stripped else 0

    assert malformed == {i: plain_count(line) for i, line in enumerate(lines) if plain_fields(line) is None}


def test_fail_mode_cannot_be_pruned_away(spark):
    lines = lines_frame(spark, GOLDEN_LINES + ["short"])
    dates_only = project_country_date(lines).select("date").where(F.col("date") != "")
    with pytest.raises(PySparkException):
        dates_only.collect()


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_text, max_size=25), st.sampled_from([(7, 1), (3, 5), (0, 2), (0, 0), (1, 0)]))
def test_fused_count_equals_composed_steps(spark, lines, positions):
    country_index, date_index = positions
    df = lines_frame(spark, lines)
    fused = count_by_fields(df, country_index=country_index, date_index=date_index, on_malformed="drop")
    composed = count_by_country_date(
        filter_nonempty_country(
            project_fields(df, country_index=country_index, date_index=date_index, on_malformed="drop")
        )
    )
    expected = Counter(
        fields
        for fields in (plain_fields(line, country_index, date_index) for line in lines)
        if fields is not None and fields[0] != ""
    )
    assert rows(fused) == rows(composed) == sorted((c, d, n) for (c, d), n in expected.items())


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_input_order_and_partitioning_do_not_matter(spark, partitions):
    import random

    shuffled = list(GOLDEN_LINES)
    random.Random(partitions).shuffle(shuffled)
    lines = lines_frame(spark, shuffled).repartition(partitions)
    assert rows(count_by_fields(lines)) == GOLDEN_COUNTS
    assert rows(count_by_country_date(filter_nonempty_country(project_country_date(lines)))) == GOLDEN_COUNTS
