"""The daily counts job: raw export files in, per-country daily series out.

One call builds a lazy plan and runs one write:

    text scan -> fields 1 and 7 (checked) -> partial count -> shuffle(country, date)
      -> final count -> drop uncounted groups -> shuffle(country) -> sort(country, date)
      per task -> write

The first shuffle carries one row per key and scan task; the second only the
result rows. Counters are observed on that same run, not by a second pass:
line counters on the counted rows (before empty countries are filtered out),
result counters where the rows enter the writer.

Command line (exit status 0 on success, 5 for an unsupported format, 1 for any
other failure)::

    python -m eventtally daily-counts INPUT OUTPUT [parquet|text] [--on-malformed drop]
    python -m eventtally parquet-counts INPUT OUTPUT
    python -m eventtally string-parquet-counts INPUT OUTPUT [IGNORED]
    python -m eventtally update-counts INPUT OUTPUT CHECKPOINT   # only files new since the last update
    python -m eventtally merge-updates OUTPUT                    # make the result of many updates fast to read
    python -m eventtally migrate-string-counts INPUT... OUTPUT   # all-string outputs into one 64-bit series
    python -m eventtally malformed-lines INPUT OUTPUT             # the lines that would fail the job
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventtally.operators.counts import count_every_line, kept_counts
from eventtally.operators.parse import COUNTRY_INDEX, DATE_INDEX, check_mode, find_malformed_lines
from eventtally.sinks.series_writers import (
    OverlappingPaths,
    UnsupportedFormat,
    check_format,
    observed,
    refuse_overlap,
    write_series,
)
from eventtally.sources.text_lines import scan_event_lines

# Line counters observed by :func:`counted_lines`.
LINE_COUNTERS = ("input_lines", "malformed_lines", "kept_events")

EXIT_OK = 0
EXIT_FAILED = 1
EXIT_UNSUPPORTED_FORMAT = 5


@dataclass(frozen=True)
class JobCounters:
    """Record counters of one run.

    ``input_lines`` = ``malformed_lines`` + ``kept_events`` + lines with an
    empty country; ``kept_events`` is the sum of the written counts;
    ``processed`` and ``written`` count result rows handed to and written by
    the sink, so both equal ``result_rows`` after a successful run.
    """

    input_lines: int
    malformed_lines: int
    kept_events: int
    result_rows: int
    processed: int
    written: int


def counted_lines(
    lines: DataFrame,
    observation: Observation,
    *,
    on_malformed: str = "fail",
    country_index: int = COUNTRY_INDEX,
    date_index: int = DATE_INDEX,
    line_col: str = "value",
) -> DataFrame:
    """The job's counting plan over ``lines``, with its line counters observed.

    Every line enters the count (see :func:`count_every_line`): malformed
    lines under a null key, empty-country lines under ``''``. The counters are
    observed on the counted rows, where adaptive execution cannot prune them
    away even when nothing survives the filter, and only then are the extra
    groups dropped.
    """
    every_line = count_every_line(
        lines,
        country_index=country_index,
        date_index=date_index,
        on_malformed=on_malformed,
        line_col=line_col,
    )
    count = F.col("count")
    observed = every_line.observe(
        observation,
        F.coalesce(F.sum(count), F.lit(0)).alias("input_lines"),
        F.coalesce(F.sum(F.when(F.col("country").isNull(), count)), F.lit(0)).alias("malformed_lines"),
        F.coalesce(F.sum(F.when(F.col("country") != F.lit(""), count)), F.lit(0)).alias("kept_events"),
    )
    return kept_counts(observed)


def write_counted_lines(
    lines: DataFrame, output_path: str, fmt: str = "parquet", *, on_malformed: str = "fail", **options
) -> JobCounters:
    """Count ``lines``, replace ``output_path`` with the series and return the counters of both steps.

    The counts are complete before the write begins, so a malformed line leaves the old output as it is. They are
    counted in tasks whose metrics Spark adds once each, even if an executor is lost. ``options`` go to
    :func:`~eventtally.sinks.write_series`.
    """
    observation = Observation("daily_counts_lines")
    counts = counted_lines(lines, observation, on_malformed=on_malformed).persist()
    try:
        counts.write.format("noop").mode("overwrite").save()
        line_counters = observed(observation, LINE_COUNTERS)
        written = write_series(counts, output_path, fmt, **options)
    finally:
        counts.unpersist()
    return JobCounters(**line_counters, result_rows=written.written, processed=written.processed, written=written.written)


def daily_counts_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fmt: str = "parquet",
    *,
    on_malformed: str = "fail",
    count_as_string: bool = False,
    keep_country: bool = False,
    num_partitions: int | None = None,
) -> JobCounters:
    """Count events per country and date under ``input_path`` and replace ``output_path``.

    ``input_path`` is a file, a folder tree or a glob of plain or compressed
    text exports (see :func:`~eventtally.sources.scan_event_lines`). ``fmt`` is
    exactly 'parquet' (GZIP, 64-bit count; all-string columns with
    ``count_as_string``) or 'text'. A malformed line fails the run unless
    ``on_malformed="drop"``.

    Checks run before anything is deleted, in this order: the format, the
    malformed mode, the input (it must exist), and that the output neither
    equals, contains nor lies inside the input. An input with no lines, or
    whose lines are all filtered out, succeeds and leaves an output folder
    without country folders.
    """
    check_format(fmt)
    check_mode(on_malformed)
    lines = scan_event_lines(spark, input_path)
    refuse_overlap(output_path, [input_path])
    return write_counted_lines(
        lines,
        output_path,
        fmt,
        on_malformed=on_malformed,
        count_as_string=count_as_string,
        keep_country=keep_country,
        num_partitions=num_partitions,
    )


def _parse(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m eventtally", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-counts", help="write the series as 'parquet' (default) or 'text'")
    daily.add_argument("input")
    daily.add_argument("output")
    daily.add_argument("format", nargs="?", default="parquet")
    parquet = sub.add_parser("parquet-counts", help="write GZIP Parquet series and print the write counters")
    parquet.add_argument("input")
    parquet.add_argument("output")
    legacy = sub.add_parser("string-parquet-counts", help="write GZIP Parquet series with all-string columns")
    legacy.add_argument("input")
    legacy.add_argument("output")
    legacy.add_argument("ignored", nargs="?", help="accepted and ignored")
    malformed = sub.add_parser("malformed-lines", help="write the lines that would fail the job, with their files")
    malformed.add_argument("input")
    malformed.add_argument("output")
    malformed.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark setting for this run")
    update = sub.add_parser("update-counts", help="count only files new since the last update into OUTPUT")
    update.add_argument("input")
    update.add_argument("output")
    update.add_argument("checkpoint", help="folder on shared storage that remembers the files already counted")
    update.add_argument("--on-malformed", choices=("fail", "drop"), default="fail")
    update.add_argument(
        "--max-files", type=int, default=None, help="files per micro-batch, to split a large backlog into steps"
    )
    update.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark setting for this run")
    merge = sub.add_parser("merge-updates", help="merge what many updates wrote to OUTPUT; prints the replaced folders")
    merge.add_argument("output")
    merge.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark setting for this run")
    migrate = sub.add_parser("migrate-string-counts", help="sum all-string outputs into one series with 64-bit counts")
    migrate.add_argument("inputs", nargs="+", metavar="input")
    migrate.add_argument("output")
    migrate.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark setting for this run")
    for command in (daily, parquet, legacy):
        command.add_argument("--on-malformed", choices=("fail", "drop"), default="fail")
        command.add_argument("--keep-country", action="store_true", help="also store country inside each file")
        command.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark setting for this run"
        )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command line; returns the process exit status."""
    args = _parse(sys.argv[1:] if argv is None else argv)
    fmt = getattr(args, "format", "parquet") if args.command == "daily-counts" else "parquet"
    try:
        check_format(fmt)
    except UnsupportedFormat as err:
        # Nothing has been touched yet: no session, no listing, no delete.
        print(err, file=sys.stderr)
        return EXIT_UNSUPPORTED_FORMAT
    if spark is None:
        builder = SparkSession.builder.appName(f"eventtally {args.command}")
        for setting in args.conf:
            key, _, value = setting.partition("=")
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    if args.command == "update-counts":
        return _update(spark, args)
    if args.command == "merge-updates":
        return _merge(spark, args)
    if args.command == "migrate-string-counts":
        return _migrate(spark, args)
    if args.command == "malformed-lines":
        return _write_malformed(spark, args)
    try:
        counters = daily_counts_job(
            spark,
            args.input,
            args.output,
            fmt,
            on_malformed=args.on_malformed,
            count_as_string=args.command == "string-parquet-counts",
            keep_country=args.keep_country or args.command == "string-parquet-counts",
        )
    except (OverlappingPaths, ValueError) as err:
        print(f"refused: {err}", file=sys.stderr)
        return EXIT_FAILED
    except Exception as err:
        print(f"daily counts job failed: {err}", file=sys.stderr)
        return EXIT_FAILED
    for name, value in asdict(counters).items():
        print(f"{name}\t{value}")
    return EXIT_OK


def _update(spark: SparkSession, args: argparse.Namespace) -> int:
    from eventtally.streaming.daily_stream import update_daily_counts

    try:
        refuse_overlap(args.output, [args.input])
        update_daily_counts(
            spark,
            args.input,
            args.output,
            args.checkpoint,
            on_malformed=args.on_malformed,
            max_files_per_trigger=args.max_files,
        )
    except Exception as err:
        print(f"daily counts update failed: {err}", file=sys.stderr)
        return EXIT_FAILED
    return EXIT_OK


def _merge(spark: SparkSession, args: argparse.Namespace) -> int:
    from eventtally.streaming.daily_stream import merge_changes

    try:
        replaced = merge_changes(spark, args.output)
    except Exception as err:
        print(f"merging updates failed: {err}", file=sys.stderr)
        return EXIT_FAILED
    for name in replaced:
        print(f"replaced\t{name}")
    return EXIT_OK


def _migrate(spark: SparkSession, args: argparse.Namespace) -> int:
    from eventtally.plans.migration import migrate_string_series

    try:
        counters = migrate_string_series(spark, args.inputs, args.output)
    except Exception as err:
        print(f"migration failed: {err}", file=sys.stderr)
        return EXIT_FAILED
    print(f"written\t{counters.written}")
    return EXIT_OK


def write_malformed_lines(spark: SparkSession, input_path: str, output_path: str) -> int:
    """Write the lines under ``input_path`` that would fail the job to ``output_path``; returns their number.

    The output is GZIP Parquet with ``file_name`` (the full path of the
    line's file), ``line`` (byte for byte) and ``n_fields``. The lines stay
    distributed: each scan task writes its own, and only the count is
    observed. ``output_path`` is replaced and must not overlap the input.
    """
    lines = scan_event_lines(spark, input_path, with_file_name=True)
    refuse_overlap(output_path, [input_path])
    found = Observation("malformed_lines")
    bad = find_malformed_lines(lines, line_col="value").select(
        "file_name", F.col("value").alias("line"), "n_fields"
    )
    bad.observe(found, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option(
        "compression", "gzip"
    ).parquet(output_path)
    return observed(found, ("rows",))["rows"]


def _write_malformed(spark: SparkSession, args: argparse.Namespace) -> int:
    try:
        found = write_malformed_lines(spark, args.input, args.output)
    except Exception as err:
        print(f"listing malformed lines failed: {err}", file=sys.stderr)
        return EXIT_FAILED
    print(f"malformed_lines\t{found}")
    return EXIT_OK
