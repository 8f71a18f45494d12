import os

from eventtally.operators import count_by_fields
from eventtally.plans.upsert import SeriesTable
from golden import GOLDEN_COUNTS, GOLDEN_LINES, lines_frame


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def one_file_per_country(root):
    folders = [name for name in os.listdir(root) if name.startswith("country=")]
    return folders and all(
        len([f for f in os.listdir(os.path.join(root, d)) if not f.startswith((".", "_"))]) == 1 for d in folders
    )


def test_upsert_adds_batches_once(spark, tmp_path):
    parts = spark.createDataFrame(
        [
            (1, "FRA", "20240101", 5),
            (1, "FRA", "20240101", 5),
            (2, "FRA", "20240101", 1),
            (2, "DEU", "20231231", 4),
        ],
        "run_id BIGINT, country STRING, date STRING, count BIGINT",
    )
    table = SeriesTable.create_from_parts(spark, parts, str(tmp_path / "series"))
    assert rows(table.read()) == [("DEU", "20231231", 4), ("FRA", "20240101", 6)]
    batch = count_by_fields(lines_frame(spark, GOLDEN_LINES))
    assert table.upsert(batch, "batch-1") is True
    expected = sorted(
        [("DEU", "20231231", 4)]
        + [(c, d, n + (6 if (c, d) == ("FRA", "20240101") else 0)) for c, d, n in GOLDEN_COUNTS]
    )
    assert rows(table.read()) == expected
    assert table.upsert(batch, "batch-1") is False
    assert rows(table.read()) == expected
    assert one_file_per_country(tmp_path / "series")
    staging = tmp_path / "series" / "_staging"
    assert not staging.exists() or not any(staging.iterdir())


def land(src_dir, landing, name, lines):
    path = landing / name
    path.parent.mkdir(parents=True, exist_ok=True)
    hidden = path.parent / ("." + path.name)
    hidden.write_text("".join(l + "\n" for l in lines))
    os.rename(hidden, path)


def test_empty_batch_changes_nothing(spark, tmp_path):
    parts = spark.createDataFrame([(1, "FRA", "20240101", 5)], "run_id BIGINT, country STRING, date STRING, count BIGINT")
    table = SeriesTable.create_from_parts(spark, parts, str(tmp_path / "series"))
    empty = spark.createDataFrame([], "country STRING, date STRING, count BIGINT")
    assert table.upsert(empty, "empty-batch") is True
    assert rows(table.read()) == [("FRA", "20240101", 5)]
    assert table.upsert(empty, "empty-batch") is False


def test_interrupted_upsert_is_finished_before_the_next(spark, tmp_path, monkeypatch):
    schema = "country string, date string, count long"
    table = SeriesTable.create_from_parts(
        spark, spark.createDataFrame([(1, "FRA", "20240101", 1)], f"run_id long, {schema}"), str(tmp_path / "series")
    )
    first = spark.createDataFrame([("FRA", "20240101", 10)], schema)
    second = spark.createDataFrame([("FRA", "20240101", 100)], schema)

    def stopped(self, *args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(SeriesTable, "_install", stopped)
        try:
            table.upsert(first, "first\nbatch")
        except KeyboardInterrupt:
            pass
    assert table.upsert(second, "second") is True
    assert table.upsert(first, "first\nbatch") is False
    assert rows(table.read()) == [("FRA", "20240101", 111)]
