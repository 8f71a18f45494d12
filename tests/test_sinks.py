import glob
import os

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation
from pyspark.sql import functions as F

from eventtally.operators import count_by_country_date, filter_nonempty_country, project_country_date
from eventtally.sinks import OverlappingPaths, UnsupportedFormat, refuse_overlap, write_series
from eventtally.sinks.series_writers import observed
from eventtally.sources import (
    read_country_series,
    read_parquet_series,
    read_series_file,
    read_text_lines,
    read_text_series,
)
from golden import GOLDEN_COUNTS, GOLDEN_LINES, lines_frame


@pytest.fixture()
def counts(spark):
    return count_by_country_date(filter_nonempty_country(project_country_date(lines_frame(spark, GOLDEN_LINES))))


def country_folders(root):
    return sorted(name for name in os.listdir(root) if name.startswith("country="))


def data_files(folder):
    return [name for name in os.listdir(folder) if not name.startswith((".", "_"))]


def test_text_sink_layout_and_bytes(spark, counts, tmp_path):
    out = str(tmp_path / "text")
    counters = write_series(counts, out, "text")
    assert country_folders(out) == ["country= ", "country=007", "country=FRA", "country=USA", "country=code", "country=usa"]
    for folder in country_folders(out):
        assert len(data_files(os.path.join(out, folder))) == 1
    (fra,) = data_files(os.path.join(out, "country=FRA"))
    with open(os.path.join(out, "country=FRA", fra), "rb") as handle:
        assert handle.read() == b"FRA\t20240101\t2\nFRA\t20240105\t1\n"
    (usa,) = data_files(os.path.join(out, "country=USA"))
    with open(os.path.join(out, "country=USA", usa), "rb") as handle:
        assert handle.read() == b"USA\t\t1\nUSA\t20240101\t2\nUSA\t20240102\t1\n"
    assert counters.processed == counters.written == len(GOLDEN_COUNTS)
    back = sorted(tuple(r) for r in read_text_series(spark, out).collect())
    assert back == GOLDEN_COUNTS
    lines = read_text_lines(spark, out).collect()
    assert all(r["value"].split("\t")[0] == r["country"] for r in lines)


def test_parquet_sink_is_gzip_one_sorted_file_per_country(spark, counts, tmp_path):
    out = str(tmp_path / "parquet")
    write_series(counts, out, "parquet")
    for folder in country_folders(out):
        (name,) = data_files(os.path.join(out, folder))
        meta = pq.ParquetFile(os.path.join(out, folder, name)).metadata
        assert meta.row_group(0).column(0).compression == "GZIP"
        stored = pq.ParquetFile(os.path.join(out, folder, name))
        assert stored.schema_arrow.names == ["date", "count"]
        dates = stored.read(columns=["date"]).column("date").to_pylist()
        assert dates == sorted(dates, key=lambda d: d.encode())
    assert str(pq.read_schema(glob.glob(f"{out}/country=FRA/*.parquet")[0]).field("count").type) == "int64"
    back = read_parquet_series(spark, out)
    assert back.schema.simpleString() == "struct<country:string,date:string,count:bigint>"
    assert sorted(tuple(r) for r in back.collect()) == GOLDEN_COUNTS


def test_string_count_sink(spark, counts, tmp_path):
    out = str(tmp_path / "strings")
    write_series(counts, out, "parquet", count_as_string=True)
    (name,) = data_files(os.path.join(out, "country=FRA"))
    schema = pq.read_schema(os.path.join(out, "country=FRA", name))
    assert [str(schema.field(c).type) for c in ("date", "count")] == ["string", "string"]
    back = sorted(tuple(r) for r in read_parquet_series(spark, out, string_count=True).collect())
    assert back == [(c, d, str(n)) for c, d, n in GOLDEN_COUNTS]


def test_keep_country_stores_the_column_in_each_file(spark, counts, tmp_path):
    out = str(tmp_path / "keep")
    write_series(counts, out, "parquet", keep_country=True)
    assert country_folders(out) == ["country= ", "country=007", "country=FRA", "country=USA", "country=code", "country=usa"]
    (name,) = data_files(os.path.join(out, "country=007"))
    alone = read_series_file(spark, os.path.join(out, "country=007", name))
    assert sorted(tuple(r) for r in alone.collect()) == [("007", "10", 1), ("007", "9", 1)]
    assert sorted(tuple(r) for r in read_parquet_series(spark, out).collect()) == GOLDEN_COUNTS


def test_path_unsafe_country_is_escaped_and_read_back(spark, tmp_path):
    rows = spark.createDataFrame([("A/B", "20240101", 3), ("x=y", "1", 1)], "country STRING, date STRING, count BIGINT")
    out = str(tmp_path / "escaped")
    write_series(rows, out, "parquet")
    assert country_folders(out) == ["country=A%2FB", "country=x%3Dy"]
    assert sorted(tuple(r) for r in read_parquet_series(spark, out).collect()) == [
        ("A/B", "20240101", 3),
        ("x=y", "1", 1),
    ]


def test_overwrite_replaces_the_whole_folder_even_in_dynamic_mode(spark, counts, tmp_path):
    out = str(tmp_path / "overwrite")
    write_series(counts, out, "parquet")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_series(counts.where("country = 'FRA'"), out, "parquet")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert country_folders(out) == ["country=FRA"]


def test_country_replacement_keeps_other_countries(spark, counts, tmp_path):
    out = str(tmp_path / "partial")
    write_series(counts, out, "parquet")
    update = spark.createDataFrame([("FRA", "20240109", 7)], "country STRING, date STRING, count BIGINT")
    write_series(update, out, "parquet", replace="countries")
    back = sorted(tuple(r) for r in read_parquet_series(spark, out).collect())
    assert back == sorted([r for r in GOLDEN_COUNTS if r[0] != "FRA"] + [("FRA", "20240109", 7)])


def test_empty_result_leaves_no_country_folders(spark, tmp_path):
    lines = lines_frame(spark, ["6\t20240101\t\t\t\t\t\t\tx"])
    counts = count_by_country_date(filter_nonempty_country(project_country_date(lines)))
    out = str(tmp_path / "empty")
    counters = write_series(counts, out, "parquet")
    assert os.path.isdir(out) and country_folders(out) == []
    assert (counters.processed, counters.written) == (0, 0)
    assert read_parquet_series(spark, out).count() == 0


def test_counters_hide_no_other_errors(spark):
    class Failing:
        @property
        def get(self):
            return spark.sparkContext._jvm.java.util.ArrayList().remove(5)

    with pytest.raises(Py4JJavaError):
        observed(Failing(), ("rows",))
    pruned = Observation("pruned")
    spark.range(3).observe(pruned, F.count(F.lit(1)).alias("rows")).where("false").collect()
    assert observed(pruned, ("rows",)) == {"rows": 0}


def test_country_lookup_reads_one_folder(spark, counts, tmp_path):
    out = str(tmp_path / "lookup")
    write_series(counts, out, "parquet")
    lookup = read_country_series(spark, out, "USA")
    assert [tuple(r) for r in lookup.collect()] == [("", 1, 1), ("20240101", 2, 2), ("20240102", 1, 3)]
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan and "(country#" in plan and "= USA)" in plan


def test_unsupported_formats_are_refused_before_writing(spark, counts, tmp_path):
    out = tmp_path / "kept"
    out.mkdir()
    (out / "old").write_text("old output")
    for fmt in ("Parquet", "TEXT", "csv", " parquet", ""):
        with pytest.raises(UnsupportedFormat):
            write_series(counts, str(out), fmt)
    assert (out / "old").read_text() == "old output"


@pytest.mark.parametrize(
    "output, inputs",
    [
        ("/data/in", ["/data/in"]),
        ("/data/in/out", ["/data/in"]),
        ("/data", ["/data/in"]),
        ("/data/in/", ["/data/in/2024*/b*/*.gz"]),
        ("file:/data/in/x", ["/data/in"]),
        ("hdfs://nn/data/in/x", ["hdfs://nn/data/in"]),
        ("hdfs://nn:8020/data/in", ["hdfs://nn/data/in"]),
        ("file:/data/my%20in", ["/data/my in"]),
    ],
)
def test_overlapping_output_is_refused(output, inputs):
    with pytest.raises(OverlappingPaths):
        refuse_overlap(output, inputs)


@pytest.mark.parametrize(
    "output, inputs",
    [("/data/out", ["/data/in"]), ("/data/input2", ["/data/in"]), ("hdfs://nn/data/in", ["hdfs://other/data/in"])],
)
def test_separate_output_is_accepted(output, inputs):
    refuse_overlap(output, inputs)


@pytest.mark.parametrize(
    "bad",
    ["FRA\t20240101", "FRA\t20240101\t2\textra", "FRA\t20240101\t-2", "FRA\t20240101\ttwo", "FRA\t20240101\t"],
)
def test_text_reader_refuses_lines_that_are_not_series_rows(spark, counts, tmp_path, bad):
    out = tmp_path / "text"
    write_series(counts, str(out), "text")
    # A made-up damaged line in an extra file of the FRA folder.
    (out / "country=FRA" / "extra.txt").write_text(bad + "\n")
    with pytest.raises(Exception, match="not a series line"):
        read_text_series(spark, str(out)).collect()


def test_text_reader_refuses_a_line_in_another_country_folder(spark, counts, tmp_path):
    out = tmp_path / "text"
    write_series(counts, str(out), "text")
    (out / "country=FRA" / "extra.txt").write_text("USA\t20240109\t1\n")
    with pytest.raises(Exception, match="not a series line"):
        read_text_series(spark, str(out)).collect()


def test_empty_rows_built_in_memory_write_and_read_back(spark, tmp_path):
    empty = spark.createDataFrame([], "country STRING, date STRING, count BIGINT")
    for fmt in ("text", "parquet"):
        out = str(tmp_path / fmt)
        counters = write_series(empty, out, fmt)
        assert (counters.processed, counters.written) == (0, 0)
        assert country_folders(out) == []
    assert read_parquet_series(spark, str(tmp_path / "parquet")).count() == 0
    assert read_text_series(spark, str(tmp_path / "text")).count() == 0


def test_country_lookup_matches_exact_bytes_only(spark, tmp_path):
    rows = spark.createDataFrame(
        [("CBK", "20240102", 2), ("CBK", "20240101", 1), ("cbk", "20240101", 5), ("CBK ", "20240101", 7),
         (" CBK", "20240103", 9)],
        "country STRING, date STRING, count BIGINT",
    )
    out = str(tmp_path / "lookup")
    write_series(rows, out, "parquet")
    assert [tuple(r) for r in read_country_series(spark, out, "CBK").collect()] == [
        ("20240101", 1, 1),
        ("20240102", 2, 2),
    ]
    assert [tuple(r) for r in read_country_series(spark, out, "CBK ").collect()] == [("20240101", 7, 1)]


def test_output_behind_a_link_to_the_input_is_refused(tmp_path):
    (tmp_path / "data" / "in").mkdir(parents=True)
    (tmp_path / "link").symlink_to(tmp_path / "data")
    with pytest.raises(OverlappingPaths):
        refuse_overlap(str(tmp_path / "link" / "in"), [str(tmp_path / "data" / "in")])


def test_count_followed_by_a_carriage_return_is_refused(spark, tmp_path):
    folder = tmp_path / "country=A"
    folder.mkdir()
    (folder / "part-0.txt").write_bytes(b"A\t20240101\t12\r\n")
    with pytest.raises(Exception, match="not a series line"):
        read_text_series(spark, str(tmp_path)).collect()


def test_country_with_a_carriage_return_survives_the_text_series(spark, tmp_path):
    rows = [("A\rB", "20240101", 2)]
    write_series(spark.createDataFrame(rows, "country string, date string, count long"), str(tmp_path / "out"), "text")
    assert [tuple(row) for row in read_text_series(spark, str(tmp_path / "out")).collect()] == rows


def test_success_marker_waits_for_the_folder_names(spark, tmp_path, monkeypatch):
    from eventtally.sinks import series_writers

    def stopped(*args):
        raise KeyboardInterrupt

    rows = spark.createDataFrame([("FRA", "20240101", 2)], "country string, date string, count long")
    write_series(rows, str(tmp_path / "whole"), "parquet", keep_country=True)
    assert (tmp_path / "whole" / "_SUCCESS").exists()
    monkeypatch.setattr(series_writers, "_rename_partition_folders", stopped)
    with pytest.raises(KeyboardInterrupt):
        write_series(rows, str(tmp_path / "part"), "parquet", keep_country=True)
    assert not (tmp_path / "part" / "_SUCCESS").exists()
