import gzip
import os
import subprocess
import sys

import pytest

from eventtally.plans.job import EXIT_UNSUPPORTED_FORMAT, daily_counts_job, main
from eventtally.sources import read_parquet_series, read_text_series
from golden import GOLDEN_COUNTS, GOLDEN_LINES, MALFORMED_LINES

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def write_export_root(root, lines, extra=()):
    """Spread ``lines`` over plain, CRLF and gzip files in nested folders, plus markers."""
    thirds = [lines[0::3], lines[1::3], lines[2::3]]
    os.makedirs(root / "20240101" / "b1")
    os.makedirs(root / "20240102" / "b2")
    (root / "20240101" / "b1" / "a.tsv").write_bytes("".join(l + "\n" for l in thirds[0]).encode())
    (root / "20240101" / "b1" / "b.tsv").write_bytes("".join(l + "\r\n" for l in thirds[1] + list(extra)).encode())
    with gzip.open(root / "20240102" / "b2" / "c.tsv.gz", "wb") as out:
        out.write("".join(l + "\n" for l in thirds[2]).encode())
    with gzip.open(root / "20240102" / "b2" / "empty.tsv.gz", "wb"):
        pass
    # Marker and hidden files hold made-up junk that must never be read.
    (root / "20240101" / "b1" / "_SUCCESS").write_text("junk\tjunk\n")
    (root / "20240102" / "b2" / ".partial.tsv").write_text("1\t2\t3\t4\t5\t6\t7\tHIDDEN\n")
    return str(root)


def test_job_writes_parquet_and_reports_counters(spark, tmp_path):
    root = write_export_root(tmp_path / "in", GOLDEN_LINES)
    out = str(tmp_path / "out")
    counters = daily_counts_job(spark, root, out)
    assert sorted(tuple(r) for r in read_parquet_series(spark, out).collect()) == GOLDEN_COUNTS
    assert counters.input_lines == 14 and counters.malformed_lines == 0
    assert counters.kept_events == 12
    assert counters.result_rows == counters.processed == counters.written == 10


def test_job_text_format(spark, tmp_path):
    root = write_export_root(tmp_path / "in", GOLDEN_LINES)
    out = str(tmp_path / "out")
    daily_counts_job(spark, root, out, "text")
    assert sorted(tuple(r) for r in read_text_series(spark, out).collect()) == GOLDEN_COUNTS


def test_malformed_line_fails_the_job_unless_dropped(spark, tmp_path):
    root = write_export_root(tmp_path / "in", GOLDEN_LINES, extra=MALFORMED_LINES[3:4])
    out = str(tmp_path / "out")
    assert main(["daily-counts", root, out], spark=spark) == 1
    assert main(["daily-counts", root, out, "parquet", "--on-malformed", "drop"], spark=spark) == 0
    assert sorted(tuple(r) for r in read_parquet_series(spark, out).collect()) == GOLDEN_COUNTS


def test_empty_input_succeeds_with_no_country_folders(spark, tmp_path):
    root = tmp_path / "in"
    root.mkdir()
    (root / "_SUCCESS").write_text("")
    out = tmp_path / "out"
    counters = daily_counts_job(spark, str(root), str(out))
    assert out.is_dir() and not [p for p in os.listdir(out) if p.startswith("country=")]
    assert (counters.input_lines, counters.kept_events, counters.written) == (0, 0, 0)


def test_all_lines_filtered_out(spark, tmp_path):
    root = write_export_root(tmp_path / "in", ["6\t20240101\t\t\t\t\t\t\tx"])
    counters = daily_counts_job(spark, root, str(tmp_path / "out"))
    assert (counters.input_lines, counters.kept_events, counters.written) == (1, 0, 0)


def test_missing_input_deletes_nothing(spark, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    (out / "keep").write_text("x")
    with pytest.raises(Exception):
        daily_counts_job(spark, str(tmp_path / "missing"), str(out))
    assert (out / "keep").read_text() == "x"


def test_string_parquet_entry_ignores_a_third_argument(spark, tmp_path):
    root = write_export_root(tmp_path / "in", GOLDEN_LINES)
    out = str(tmp_path / "out")
    assert main(["string-parquet-counts", root, out, "text"], spark=spark) == 0
    back = sorted(tuple(r) for r in read_parquet_series(spark, out, string_count=True).collect())
    assert back == [(c, d, str(n)) for c, d, n in GOLDEN_COUNTS]


@pytest.mark.parametrize("fmt", ["Parquet", "TEXT", "csv", " parquet", ""])
def test_command_line_exits_5_for_unsupported_format(tmp_path, fmt):
    out = tmp_path / "out"
    out.mkdir()
    (out / "old").write_text("earlier output")
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "eventtally", "daily-counts", str(tmp_path / "in"), str(out), fmt],
        env=env,
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert done.returncode == EXIT_UNSUPPORTED_FORMAT
    assert "Unsupported output format" in done.stderr
    assert (out / "old").read_text() == "earlier output"


def test_counter_laws_with_every_kind_of_line(spark, tmp_path):
    extra = MALFORMED_LINES[1:] + ["x\t1\t\t\t\t\t\t\ty"]
    root = write_export_root(tmp_path / "in", GOLDEN_LINES, extra=extra)
    out = str(tmp_path / "out")
    counters = daily_counts_job(spark, root, out, on_malformed="drop")
    empty_country = 3
    assert counters.input_lines == len(GOLDEN_LINES) + len(extra)
    assert counters.malformed_lines == len(MALFORMED_LINES) - 1
    assert counters.input_lines == counters.malformed_lines + counters.kept_events + empty_country
    total = read_parquet_series(spark, out).agg({"count": "sum"}).first()[0]
    assert counters.kept_events == total
    assert counters.result_rows <= counters.kept_events


def test_keep_country_flag_stores_the_column_in_each_file(spark, tmp_path):
    from eventtally.sources import read_series_file

    root = write_export_root(tmp_path / "in", GOLDEN_LINES)
    out = str(tmp_path / "out")
    assert main(["daily-counts", root, out, "parquet", "--keep-country"], spark=spark) == 0
    alone = read_series_file(spark, f"{out}/country=FRA/*.parquet")
    assert sorted(tuple(r) for r in alone.collect()) == [("FRA", "20240101", 2), ("FRA", "20240105", 1)]
    assert main(["daily-counts", root, str(tmp_path / "text"), "text", "--keep-country"], spark=spark) == 1


def test_input_may_be_a_glob_or_a_single_file(spark, tmp_path):
    root = write_export_root(tmp_path / "in", GOLDEN_LINES)
    out = str(tmp_path / "out")
    daily_counts_job(spark, f"{root}/2024*/b*/*", out)
    assert sorted(tuple(r) for r in read_parquet_series(spark, out).collect()) == GOLDEN_COUNTS
    single = os.path.join(root, "20240102", "b2", "c.tsv.gz")
    daily_counts_job(spark, single, out)
    expected = sorted(
        (line.split("\t")[7], line.split("\t")[1]) for line in GOLDEN_LINES[2::3] if line.split("\t")[7]
    )
    got = sorted((r["country"], r["date"]) for r in read_parquet_series(spark, out).collect() for _ in range(r["count"]))
    assert got == expected


def test_malformed_lines_command_writes_the_failing_lines(spark, tmp_path):
    root = write_export_root(tmp_path / "in", GOLDEN_LINES, extra=MALFORMED_LINES[1:4])
    out = str(tmp_path / "bad")
    assert main(["malformed-lines", root, out], spark=spark) == 0
    found = spark.read.parquet(out).collect()
    assert sorted((r["line"], r["n_fields"]) for r in found) == sorted(
        [("no tabs", 1), ("1\t20240101", 2), ("1\t20240101\ta\tb\tc\td\te", 7)]
    )
    assert all(r["file_name"].endswith("b.tsv") for r in found)


def test_failed_run_keeps_the_old_output(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.tsv").write_text("1\t20240101\t\t\t\t\t\tFRA\tx\n")
    assert main(["daily-counts", str(tmp_path / "in"), str(tmp_path / "out")], spark=spark) == 0
    (tmp_path / "in" / "b.tsv").write_text("too short\n")
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            assert main(["daily-counts", str(tmp_path / "in"), str(tmp_path / "out")], spark=spark) != 0
        finally:
            spark.conf.unset("spark.sql.adaptive.enabled")
        assert read_parquet_series(spark, str(tmp_path / "out")).count() == 1
