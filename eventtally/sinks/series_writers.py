"""Writing per-country daily series.

Every sink lays the series out the same way: one ``country=<value>`` folder per
country (path-unsafe characters percent-escaped, so ``A/B`` becomes
``country=A%2FB``), holding exactly one data file whose rows are in date order
by UTF-8 bytes. A write replaces the whole output folder, whatever the
session's partition overwrite mode says; only incremental updates ask to
replace just the countries they carry.

Rows reach the writer already counted, so the shuffle that gathers a country
into one task moves one row per country and date, not raw events.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventtally.functions.fields import TAB
from eventtally.operators.layout import cluster_by_country, sort_series
from eventtally.session import create_file, filesystem, folder_names

SUPPORTED_FORMATS = ("parquet", "text")

# Name of the copy of ``country`` that a keep-country write partitions by; its
# folders are renamed to ``country=<value>`` once the write has committed.
_FOLDER_COPY = "country__folder"

# Series whose folders are renamed at the same time.
RENAMING_THREADS = 8

_MARKS_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_GLOB_CHARS = re.compile(r"[*?\[{]")


class UnsupportedFormat(ValueError):
    """The output format is not exactly 'parquet' or 'text'."""


class OverlappingPaths(ValueError):
    """The output folder equals, contains or lies inside an input path."""


@dataclass(frozen=True)
class WriteCounters:
    """Rows handed to the writer and rows written, observed during the write itself."""

    processed: int
    written: int


def check_format(fmt: str) -> str:
    """Return ``fmt`` when it is exactly 'parquet' or 'text' (case-sensitive, untrimmed)."""
    if fmt not in SUPPORTED_FORMATS:
        raise UnsupportedFormat(f"Unsupported output format: {fmt!r} (use 'parquet' or 'text')")
    return fmt


def _normalize(path: str) -> tuple[str, str, str]:
    """Scheme, host and path that ``path`` stands for, with the session's default file system and links resolved."""
    session = SparkSession.getActiveSession()
    if session is not None and not urlparse(path).scheme:
        hadoop_path, fs = filesystem(session, path)
        path = fs.makeQualified(hadoop_path).toString()
    parsed = urlparse(path)
    if parsed.scheme in ("", "file") or len(parsed.scheme) == 1:
        local = parsed.path if parsed.scheme == "file" else path
        return ("", "", os.path.realpath(local))
    return (parsed.scheme, parsed.netloc, posixpath.normpath(parsed.path or "/"))


def _same_host(left: str, right: str) -> bool:
    """Whether two authorities may be one: a missing port stands for the store's default one, whatever that is."""
    (left, _, left_port), (right, _, right_port) = left.partition(":"), right.partition(":")
    return left.lower() == right.lower() and (left_port == right_port or not left_port or not right_port)


def _glob_root(path: str) -> str:
    """The folder part of ``path`` before its first glob character."""
    match = _GLOB_CHARS.search(path)
    if not match:
        return path
    head = path[: match.start()]
    return head if head.endswith("/") else posixpath.dirname(head)


def _within(inner: str, outer: str) -> bool:
    return inner == outer or inner.startswith(outer.rstrip("/") + "/")


def refuse_overlap(output: str, inputs: Sequence[str]) -> None:
    """Raise :class:`OverlappingPaths` if ``output`` equals, contains or lies inside an input.

    Overwriting such a folder would delete the input before reading it. Paths
    are compared after following local links and filling in the default file
    system; a glob input counts as the folder before its first glob character.
    A local path is compared with any other by its path part alone, and escaped
    characters (``%20``) count as what they stand for, which may refuse a safe
    pair but never lets an overlapping one through.
    """
    out_scheme, out_host, out_path = _normalize(output)
    for item in inputs:
        in_scheme, in_host, in_path = _normalize(_glob_root(item))
        same_store = not out_scheme or not in_scheme or (out_scheme == in_scheme and _same_host(out_host, in_host))
        spellings = [(out_path, in_path), (unquote(out_path), unquote(in_path))]
        if same_store and any(_within(a, b) or _within(b, a) for a, b in spellings):
            raise OverlappingPaths(f"output {output!r} overlaps input {item!r}; refusing to overwrite it")


def series_rows(counts: DataFrame, *series: str, count_as_string: bool = False) -> DataFrame:
    """``(country, date, count)`` after any columns ``series``, in the stored types: count a long, or its decimal text."""
    count = F.col("count").cast("string") if count_as_string else F.col("count").cast("long")
    return counts.select(*series, "country", "date", count.alias("count"))


def write_series(
    counts: DataFrame,
    path: str,
    fmt: str = "parquet",
    *,
    count_as_string: bool = False,
    keep_country: bool = False,
    inputs: Sequence[str] = (),
    num_partitions: int | None = None,
    replace: str = "all",
    series_by: str | None = None,
) -> WriteCounters:
    """Replace ``path`` with one folder per country of the ``(country, date, count)`` rows.

    * ``fmt="parquet"``: GZIP Parquet holding ``date`` and ``count`` (a 64-bit
      integer, or its decimal text with ``count_as_string``), plus ``country``
      with ``keep_country`` so that every file reads alone.
    * ``fmt="text"``: uncompressed UTF-8 lines ``country<TAB>date<TAB>count``
      with no header or quoting.

    ``replace="all"`` (the default) replaces the whole folder, dropping
    countries the rows lack; ``replace="countries"`` replaces only the folders
    of countries present in the rows and keeps the others, for incremental
    updates.

    With ``series_by``, each value of that column is a series of its own, in a
    folder ``<column>=<value>`` of ``path``; all of them are written at once.

    The format is checked, and the output compared with ``inputs``, before
    anything is deleted. Rows are gathered per country by a shuffle of the
    counted rows, sorted by date inside each task, and written through Spark's
    commit protocol, so a failed or killed task leaves no visible file.
    Returns the processed and written row counts, observed during this write.
    """
    check_format(fmt)
    if replace not in ("all", "countries"):
        raise ValueError(f"replace must be 'all' or 'countries', not {replace!r}")
    if keep_country and (fmt != "parquet" or replace != "all"):
        raise ValueError("keep_country applies to Parquet writes that replace the whole folder")
    if series_by is not None and replace != "all":
        raise ValueError("series_by applies to writes that replace the whole folder")
    refuse_overlap(path, inputs)
    spark = counts.sparkSession
    processed_obs = Observation("series_processed")
    written_obs = Observation("series_written")

    series = [] if series_by is None else [series_by]
    rows = series_rows(counts, *series, count_as_string=count_as_string)
    ordered = sort_series(cluster_by_country(rows, num_partitions or _writer_tasks(spark), *series), *series)
    # Observed in the writing tasks, which count once each: what is observed before a shuffle counts again when a lost
    # executor's part is recomputed.
    ordered = ordered.observe(processed_obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "text":
        body = F.concat_ws(TAB, "country", "date", F.col("count").cast("string"))
        payload = ordered.select(body.alias("value"), *series, "country")
        partition_col = "country"
    elif keep_country:
        payload = ordered.select(*series, "country", "date", "count", F.col("country").alias(_FOLDER_COPY))
        partition_col = _FOLDER_COPY
    else:
        payload = ordered
        partition_col = "country"
    payload = payload.observe(written_obs, F.count(F.lit(1)).alias("rows"))

    writer = (
        payload.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace == "all" else "dynamic")
        .option("maxRecordsPerFile", 0)
        .option("mapreduce.fileoutputcommitter.algorithm.version", "1")
        .partitionBy(*series, partition_col)
    )
    if fmt == "text":
        writer.option("compression", "none").option("lineSep", "\n").text(path)
    else:
        if keep_country:
            # The folders get their names after the write, so the success marker has to wait for that.
            marked = spark.sparkContext._jsc.hadoopConfiguration().getBoolean(_MARKS_SUCCESS, True)
            writer.option(_MARKS_SUCCESS, "false").option("compression", "gzip").parquet(path)
            roots = [path]
            if series:
                roots = [f"{path.rstrip('/')}/{name}" for name in folder_names(spark, path) if "=" in name]
            with ThreadPoolExecutor(RENAMING_THREADS) as pool:
                list(pool.map(lambda root: _rename_partition_folders(spark, root, _FOLDER_COPY, "country"), roots))
            if marked:
                create_file(spark, f"{path.rstrip('/')}/_SUCCESS")
        else:
            writer.option("compression", "gzip").parquet(path)
    processed = observed(processed_obs, ("rows",))["rows"]
    written = observed(written_obs, ("rows",))["rows"]
    return WriteCounters(processed, written)


def observed(observation: Observation, names: Sequence[str]) -> dict[str, int]:
    """Integer metrics of ``observation`` after its action has succeeded.

    When Spark proves part of a plan empty it replaces that part, and any
    observation inside it, by an empty relation; the metrics then never
    arrive. Since the action succeeded, that part saw no rows, so every
    metric is 0. Spark reports that case by a failed assertion about the missing
    row; any other error is raised.
    """
    try:
        values = observation.get
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return {name: 0 for name in names}
    return {name: int(values[name] or 0) for name in names}


def _writer_tasks(spark: SparkSession) -> int | None:
    """Number of tasks that write the country folders: the session's shuffle partition count.

    The counted rows are small, so adaptive execution would merge them into a
    single partition by size, and one task would then open, fill and commit
    every country's file in turn. A fixed count keeps it from merging them and
    lets the files be written in parallel, one country per task where the
    count allows.
    """
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return None


def _rename_partition_folders(spark: SparkSession, root: str, old: str, new: str) -> None:
    """Rename ``<old>=<value>`` folders under ``root`` to ``<new>=<value>``.

    The value part is already escaped by the writer and is kept as it is. This
    runs on the driver through the Hadoop file system of ``root``: one rename
    per country, a few hundred at most for one series.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    base = hadoop_path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = old + "="
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            target = hadoop_path(base, new + "=" + name[len(prefix) :])
            if not fs.rename(status.getPath(), target):
                raise OSError(f"could not rename {status.getPath()} to {target}")
