"""Web captures in WARC archives, and one index of them in the order of URL and time.

Archives are plain WARC files, written and read by Spark's text source, so they may lie in any store that Spark reaches.
A capture whose payload equals that of a later capture is stored as a ``revisit`` record that refers to it.

The index is built by an external merge. Every task sorts the captures that it reads, as a run. The runs are cut at the
same keys, and the pieces between two cuts are merged by a tree of losers: each inner node remembers the run that lost
there, so the next smallest capture costs one comparison per level. The cuts are taken from a sample of the keys, which
hold URL, time and record, so that captures of a single URL can be spread over many pieces too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from eventtally.llm.arrow_groups import whole_groups
from eventtally.session import checkpoint_root, scratch_path

LINE = "\r\n"
# Captures in a piece of the merged index, on average, and sampled keys for each piece.
PIECE_ROWS = 20_000
SAMPLED_KEYS = 40
# The cuts are this many at most; beyond it, pieces grow instead.
MOST_CUTS = 20_000

_CAPTURE = "<urn:capture:"


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes. Five hexadecimal digits hold as much as four of base 32."""

    def encoded(digest: Column) -> Column:
        groups = (F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5))
        return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    return F.transform(F.array(F.sha1(text)), encoded)[0]  # hashes the text once, not for every group


def url_key(column: str) -> Column:
    """Sort key of the URLs in a column: host labels from the last to the first, then path and query, in lower case.

    What does not parse as a URL with a host sorts by its own text; null by the empty string.
    """
    host = F.try_parse_url(F.col(column), F.lit("HOST"))
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    rest = F.regexp_replace(column, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.lower(F.coalesce(F.concat(labels, F.lit(")"), rest), F.col(column), F.lit("")))


def utc_text(time: Column) -> Column:
    """A timestamp as ``2024-01-02T03:04:05.000006Z``, whatever the session's time zone; null for null."""
    seconds = (F.unix_micros(time).cast("decimal(24,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    text = (F.to_timestamp_ntz(F.lit("1970-01-01")) + F.make_dt_interval(secs=seconds)).cast("string")
    return F.concat(F.translate(F.substring(text, 1, 19), " ", "T"), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"), F.lit("Z"))


def write_archives(captures: DataFrame, path: str, *, least_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``captures (capture_id, url, captured_at, payload)`` to a new folder ``path``.

    Of captures with equal payloads of ``least_revisit_bytes`` or more, that with the largest id is stored in full, as a
    ``response``; the others are ``revisit`` records without payload. A null payload counts as empty, a null URL or time
    is left out of the record, and other columns are not read. Captures without an id are never referred to.
    """
    rows = captures.select("capture_id", "url", "captured_at", F.coalesce("payload", F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload")), "bytes": F.octet_length("payload").cast("long")})
    latest = rows.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest").agg(
        F.max("capture_id").alias("latest"), F.count(F.lit(1)).alias("copies")
    )
    repeats = rows.select("capture_id", "digest").join(latest.where("copies > 1"), "digest")
    repeats = repeats.where("capture_id < latest").select("capture_id", "latest").distinct()
    rows = rows.join(repeats, "capture_id", "left")
    block = F.when(F.col("latest").isNull(), F.col("payload")).otherwise("")

    def header(name: str, *value: Column | str) -> Column:
        parts = [F.lit(part) if isinstance(part, str) else part.cast("string") for part in value]
        return F.concat(F.lit(f"{name}: "), *parts, F.lit(LINE))  # null if a part is

    headers = [
        F.lit(f"WARC/1.1{LINE}WARC-Warcinfo-ID: <urn:uuid:{uuid.uuid4()}>{LINE}"),
        header("WARC-Type", F.when(F.col("latest").isNull(), "response").otherwise("revisit")),
        header("WARC-Record-ID", _CAPTURE, F.col("capture_id"), ">"),
        header("WARC-Date", utc_text(F.col("captured_at"))),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        header("WARC-Payload-Digest", "sha1:", F.col("digest")),
        header("WARC-Refers-To", _CAPTURE, F.col("latest"), ">"),
        header("WARC-Payload-Length", F.col("bytes")),
        header("Content-Type", "text/html"),
        header("Content-Length", F.octet_length(block)),
    ]
    record = F.concat(F.concat_ws("", *headers), F.lit(LINE), block, F.lit(LINE))
    rows.select(record).write.option("lineSep", LINE).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives that :func:`write_archives` put in ``path``.

    ``(capture_id, url, captured_at, record_type, refers_to, payload_bytes, payload_digest, payload, archive, scan_order)``.
    Length and digest are those of the full payload: of a response, as counted from what was read; of a revisit, as its
    header says. ``archive`` is the file's path, and ``scan_order`` goes up by one with each record of it. All
    records of a folder begin with the same random identifier, which no payload can hold by chance, and are split there.
    """
    first = spark.read.option("lineSep", LINE).text(path).where(F.col("value").startswith("WARC-Warcinfo-ID: ")).first()
    start = f"WARC/1.1{LINE}{first[0]}{LINE}" if first else LINE
    rows = spark.read.option("lineSep", start).text(path).where("value <> ''")
    head = F.substring_index("value", LINE * 2, 1)
    rows = rows.select("value", F.col("_metadata.file_path").alias("archive"), F.concat(F.lit(LINE), head, F.lit(LINE)).alias("head"))

    def field(name: str) -> Column:
        found = F.substring_index(F.substring_index("head", f"{LINE}{name}: ", -1), LINE, 1)
        return F.when(F.contains("head", F.lit(f"{LINE}{name}: ")), found)

    def capture(name: str) -> Column:
        return F.regexp_extract(field(name), r"(-?\d+)>$", 1).try_cast("long")

    payload = F.expr(f"substring(value, length(head) + 1, length(value) - length(head) - {len(LINE * 2)})")
    response = field("WARC-Type") == "response"
    return rows.select(
        capture("WARC-Record-ID").alias("capture_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        field("WARC-Type").alias("record_type"),
        capture("WARC-Refers-To").alias("refers_to"),
        F.when(response, F.octet_length(payload)).otherwise(field("WARC-Payload-Length")).cast("long").alias("payload_bytes"),
        F.when(response, base32_sha1(payload)).otherwise(F.substring_index(field("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        F.when(response, payload).alias("payload"),
        "archive",
        F.monotonically_increasing_id().alias("scan_order"),
    )


def numbered_records(records: DataFrame) -> DataFrame:
    """``records`` with their number in the archive, from 0, as ``record_number`` in place of ``scan_order``.

    Archives are compressed as a whole and so are read by one task each, from the beginning.
    """
    stored = records.checkpoint()
    first = stored.groupBy("archive").agg(F.min("scan_order").alias("first"))
    return stored.join(first, "archive").withColumn("record_number", F.col("scan_order") - F.col("first")).drop("scan_order", "first")


def merged_order(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """``(run, position)`` of every item of some sorted runs, in the order of the items; equal ones in that of the runs."""
    count = len(runs)
    at = [0] * count
    # A key is a pair, so that a run which has ended loses against all others.
    keys = [(0, run[0], i) if len(run) else (1, i) for i, run in enumerate(runs)]
    losers = [-1] * count

    def replay(run: int) -> int:
        """Let ``run`` play its way up from its leaf; returns the winner."""
        node = (run + count) // 2
        while node:
            other = losers[node]
            if other == -1:  # the first to come here waits for its opponent
                losers[node] = run
                return -1
            if keys[other] < keys[run]:
                losers[node], run = run, other
            node //= 2
        return run

    winner = -1
    for i in range(count):
        winner = max(winner, replay(i))
    while count and keys[winner][0] == 0:
        yield winner, at[winner]
        at[winner] += 1
        run = runs[winner]
        keys[winner] = (0, run[at[winner]], winner) if at[winner] < len(run) else (1, winner)
        winner = replay(winner)


def merge_capture_runs(records: DataFrame) -> DataFrame:
    """``(url_key, capture_order, record)``: all ``records`` with a number that ascends by URL key, time and record.

    ``records`` needs ``capture_id``, ``url`` and ``captured_at``; ``record`` holds all of its columns. Rows come out sorted
    within each piece of the index. A null time or id sorts before the others of its URL; equal rows all stay.
    """
    time = F.coalesce(utc_text(F.col("captured_at")), F.lit(""))
    number = F.coalesce(F.lpad(F.col("capture_id").cast("string"), 20, "0"), F.lit(""))
    keyed = records.select(url_key("url").alias("url_key"), time.alias("time"), number.alias("number"), F.struct("*").alias("record"))
    keyed = keyed.select("url_key", F.concat_ws(" ", "url_key", "time", "number").alias("sort_key"), "record").checkpoint()
    rows = keyed.count()
    pieces = min(max(rows // PIECE_ROWS, 1), MOST_CUTS)
    fraction = min(1.0, pieces * SAMPLED_KEYS / max(rows, 1))
    sample = sorted(row[0].encode() for row in keyed.select("sort_key").sample(fraction, seed=7).collect())
    cuts = [sample[len(sample) * k // pieces] for k in range(1, pieces)] if sample else []
    names = keyed.columns

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # sorted, and so is every part of it
            keys = np.array([key.encode() for key in batch.column("sort_key").to_pylist()], object)
            ends = [0, *(int(np.searchsorted(keys, cut)) for cut in cuts), len(keys)]
            found = [k for k in range(len(ends) - 1) if ends[k] < ends[k + 1]]
            offsets = pa.array([*(ends[k] for k in found), len(keys)], pa.int32())
            run = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(batch.columns, names))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), run], ["piece", "run"])

    def merge(group: pa.Table) -> pa.Table:
        run = group.column("run").combine_chunks()
        entries, offsets = run.flatten(), np.cumsum([0, *run.value_lengths().to_pylist()])
        keys = [key.encode() for key in entries.field("sort_key").to_pylist()]
        parts = [keys[a:b] for a, b in zip(offsets, offsets[1:])]
        order = np.fromiter((offsets[i] + k for i, k in merged_order(parts)), np.int64, len(keys))
        piece, sorted_entries = group.column("piece")[0].as_py(), entries.take(pa.array(order))
        places = pa.array((piece << 40) + np.arange(len(keys)))
        return pa.table([sorted_entries.field("url_key"), places, sorted_entries.field("record")], ["url_key", "capture_order", "record"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "piece"):
            yield from merge(group).to_batches(1000)

    runs = StructType().add("piece", "long").add("run", ArrayType(keyed.schema))
    runs = keyed.sortWithinPartitions("sort_key").mapInArrow(cut_runs, runs)
    runs = runs.repartition("piece").sortWithinPartitions("piece")
    index = StructType().add("url_key", "string").add("capture_order", "long").add("record", keyed.schema["record"].dataType)
    return runs.mapInArrow(merged, index)


def archived_histories(captures: DataFrame) -> DataFrame:
    """Write ``captures`` to archives in the session's shared folder, read them back and return their merged index."""
    spark = captures.sparkSession
    checkpoint_root(spark)
    path = scratch_path(spark, "archives")
    write_archives(captures, path)
    return merge_capture_runs(numbered_records(read_archives(spark, path).drop("payload")))
