"""Intermediate data: stored rows, and the shuffle files behind them."""

import time

import pytest

from eventtally.session import stored

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {path for path in blocks.split("\n") if "/shuffle_" in path}


def test_stored_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = spark.range(1000).selectExpr("id % 7 AS key").groupBy("key").count()
    kept = stored(counts)
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert sorted(kept.collect()) == sorted(counts.collect())
    assert shuffle_files(spark) - before  # those of an ordinary action stay


@pytest.mark.parametrize("value", ["true", "false"])
def test_storing_keeps_the_callers_setting(spark, value):
    before = spark.conf.get(SETTING)
    spark.conf.set(SETTING, value)
    try:
        assert stored(spark.range(3)).count() == 3
        assert spark.conf.get(SETTING) == value
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            stored(spark.range(3).selectExpr("id / 0 AS x"))
        assert spark.conf.get(SETTING) == value
    finally:
        spark.conf.set(SETTING, before)
