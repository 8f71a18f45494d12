import pytest

from eventtally.operators import count_by_fields, count_per_file
from eventtally.plans.job import main
from eventtally.plans.upsert import SeriesTable
from eventtally.sinks import write_series
from eventtally.sources import read_parquet_series

SERIES = "country STRING, date STRING, count BIGINT"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def string_output(spark, path, series):
    frame = spark.createDataFrame(series, SERIES.replace("BIGINT", "STRING"))
    frame.write.parquet(path)
    return path


def test_migration_sums_outputs_as_long(spark, tmp_path):
    big = 3_000_000_000
    first, second, out = (str(tmp_path / name) for name in ("first", "second", "out"))
    write_series(
        spark.createDataFrame([("047", "", big), ("A/B", "1", 1)], SERIES),
        first,
        count_as_string=True,
        keep_country=True,
    )
    string_output(spark, second, [("047", "", str(big))])
    assert main(["migrate-string-counts", first, second, out], spark=spark) == 0
    assert rows(read_parquet_series(spark, out)) == [("047", "", 2 * big), ("A/B", "1", 1)]


def test_files_are_withdrawn_once_and_can_be_restored(spark, tmp_path):
    line = "1\t{}\t\t\t\t\t\t{}\tx"
    lines = spark.createDataFrame(
        [
            ("a", line.format("20240101", "FRA")),
            ("b", line.format("20240101", "FRA")),
            ("b", line.format("20240102", "FRA")),
            ("b", line.format("20240101", "DEU")),
            ("c", line.format("20240101", "FRA")),
        ],
        "file_name STRING, value STRING",
    )
    table = SeriesTable(spark, str(tmp_path / "series"))
    write_series(count_by_fields(lines), table.path)
    before = rows(table.read())
    of_b = count_per_file(lines.where("file_name = 'b'"))
    of_b_and_c = count_per_file(lines.where("file_name <> 'a'"))
    for _ in range(2):
        table.withdraw_files(of_b)
        assert rows(table.read()) == [("FRA", "20240101", 2)]
    table.withdraw_files(of_b_and_c)
    assert rows(table.read()) == [("FRA", "20240101", 1)]
    for _ in range(2):
        table.restore_files(of_b_and_c)
        assert rows(table.read()) == before
    table.withdraw_files(of_b)
    assert rows(table.read()) == [("FRA", "20240101", 2)]


def test_withdrawing_uncounted_files_fails_and_changes_nothing(spark, tmp_path):
    table = SeriesTable(spark, str(tmp_path / "series"))
    write_series(spark.createDataFrame([("FRA", "1", 5)], SERIES), table.path)
    never_counted = spark.createDataFrame([("x", "FRA", "1", 6)], f"file_name STRING, {SERIES}")
    with pytest.raises(Exception, match="more events withdrawn than stored"):
        table.withdraw_files(never_counted)
    assert rows(table.read()) == [("FRA", "1", 5)]
    assert table.withdrawn_files().count() == 0
