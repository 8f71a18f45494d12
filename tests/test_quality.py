import datetime

from eventtally.operators import lateness_profile, repeated_events, spelling_variants


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_spelling_variants_group_case_and_spaces(spark):
    events = spark.createDataFrame(
        [("USA",), ("USA",), ("usa",), ("USA ",), ("FRA",), (" ",), ("047",)], "country STRING"
    )
    assert rows(spelling_variants(events)) == [("USA", "USA", 2), ("USA", "USA ", 1), ("USA", "usa", 1)]


def test_lateness_profile_classes(spark):
    # Made-up partial counts and export times covering every lateness class.
    counts = spark.createDataFrame(
        [
            ("f1", "A", "20240305", 3),
            ("f1", "B", "20240305", 1),
            ("f1", "A", "20240304", 2),
            ("f1", "A", "20240301", 1),
            ("f1", "A", "20230301", 1),
            ("f1", "A", "7", 1),
            ("f1", "A", "20240230", 1),
            ("f1", "A", "20240306", 1),
            ("f2", "A", "20240301", 5),
        ],
        "file_name STRING, country STRING, date STRING, count BIGINT",
    )
    files = spark.createDataFrame(
        [
            ("f1", datetime.datetime(2024, 3, 5, 23, 45)),
            ("f2", datetime.datetime(2024, 3, 1, 0, 0)),
            ("unused", datetime.datetime(2024, 3, 9, 0, 0)),
        ],
        "file_name STRING, exported_at TIMESTAMP_NTZ",
    )
    assert rows(lateness_profile(counts, files)) == [
        ("20240301", "same day", 5),
        ("20240305", "1 day", 2),
        ("20240305", "2-7 days", 1),
        ("20240305", "after export", 1),
        ("20240305", "over 365 days", 1),
        ("20240305", "same day", 4),
        ("20240305", "unparsed", 2),
    ]


def test_repeated_events_count_lines_and_files(spark):
    # Made-up export lines: id 1 re-exported in a second file, id 2 copied within one
    # file, id 3 once, id 4 twice but never counted (empty country).
    line = "{}\t20240301\t\t\t\t\t\t{}\tx"
    lines = spark.createDataFrame(
        [
            ("a", line.format(1, "USA")),
            ("b", line.format(1, "USA")),
            ("a", line.format(2, "FRA")),
            ("a", line.format(2, "FRA")),
            ("a", line.format(3, "FRA")),
            ("a", line.format(4, "")),
            ("b", line.format(4, "")),
            ("b", "short\tline"),
        ],
        "file_name STRING, value STRING",
    )
    assert rows(repeated_events(lines)) == [("1", 2, 2), ("2", 2, 1)]
