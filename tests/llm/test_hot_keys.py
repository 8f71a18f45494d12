"""Joins and components where one key holds most rows."""

from collections import Counter
from functools import partial

from pyspark.sql import functions as F

from eventtally.llm.components import connected_components
from eventtally.llm.hot_keys import join_by_size


def test_rows_of_a_hot_key_are_dealt_to_several_tasks(spark, request):
    keys = ["hot"] * 3000 + ["warm"] * 20 + [f"k{n}" for n in range(500)] + [None, "unknown"]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string").checkpoint()
    facts = rows.where("key <> 'unknown'").groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("least"))
    for name, value in {"autoBroadcastJoinThreshold": "-1", "adaptive.coalescePartitions.enabled": "false"}.items():
        request.addfinalizer(partial(spark.conf.set, f"spark.sql.{name}", spark.conf.get(f"spark.sql.{name}")))
        spark.conf.set(f"spark.sql.{name}", value)
    found = join_by_size(rows, facts, "key", F.col("id")).withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in found if row.key == "hot"}) == 8
    sizes = Counter(keys)
    expected = [(n, key, sizes[key], keys.index(key)) for n, key in enumerate(keys) if key not in (None, "unknown")]
    assert sorted((row.id, row.key, row.rows, row.least) for row in found) == expected
    assert join_by_size(rows.limit(0), facts.limit(0), "key", F.col("id")).count() == 0


def test_components_of_stars_and_chains(spark):
    star = [(5, n) for n in range(1000, 1800)] + [(n, 9000) for n in range(2000, 2400)]
    chain = [(n, n + 1) for n in range(10_000, 10_040)]
    links = [*star, *chain, *chain[:5], (7, 7), (1000, 3)]
    found = {row.id: row.root for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = dict.fromkeys([3, 5, *range(1000, 1800)], 3) | dict.fromkeys([9000, *range(2000, 2400)], 2000)
    assert found == expected | dict.fromkeys(range(10_000, 10_041), 10_000)
