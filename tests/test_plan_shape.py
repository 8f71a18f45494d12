"""The physical plans the counting job should get."""

import contextlib
import io
import os
import re

from eventtally.plans import table_runs as runs


def explained(df, mode):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def physical(df):
    return explained(df, "simple")


def formatted(df):
    return explained(df, "formatted")


def test_partial_count_runs_before_the_first_shuffle(spark, tables_root):
    df = runs.count_by_country_date_run(spark, os.path.join(tables_root, "sf0.001"))
    plan = physical(df)
    assert plan.count("Exchange") == 1
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(country")


def test_one_scan_of_one_column_and_no_python(spark, tables_root):
    df = runs.count_by_country_date_run(spark, os.path.join(tables_root, "sf0.001"))
    text = formatted(df)
    assert physical(df).count("FileScan parquet") == 1
    assert "ReadSchema: struct<line:string>" in text
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_clustered_series_shuffles_counts_not_lines(spark, tables_root):
    df = runs.sort_series_run(spark, os.path.join(tables_root, "sf0.001"))
    lines = [line.strip() for line in physical(df).splitlines()]
    exchanges = [i for i, line in enumerate(lines) if "Exchange " in line]
    assert len(exchanges) == 2
    outer, inner = (lines[i] for i in exchanges)
    # Partial count -> shuffle(country, date) -> final count -> shuffle(country) -> sort.
    assert re.search(r"hashpartitioning\(country#\d+, 8\), REPARTITION_BY_NUM", outer)
    assert re.search(r"hashpartitioning\(country#\d+, date#\d+, \d+\)", inner)
    below_inner = "\n".join(lines[exchanges[1] :])
    between = "\n".join(lines[exchanges[0] : exchanges[1]])
    assert "partial_count" in below_inner and "partial_count" not in between
    assert "functions=[count(1)]" in between


def test_job_counts_every_line_once_before_filtering(spark, tables_root):
    from pyspark.sql import Observation

    from eventtally.plans.job import counted_lines

    lines = runs.export_lines(spark, os.path.join(tables_root, "sf0.001"))
    plan = physical(counted_lines(lines, Observation("plan"), on_malformed="drop"))
    # The filter on country stays above the observed count, so each line is parsed once, below it.
    assert plan.index("Filter") < plan.index("CollectMetrics") < plan.index("Exchange")
    assert len(re.findall(r"(?m)^\s*(?:\+- )?Filter ", plan)) == 1
