"""A stored per-country series table that new batches are added into.

The table has the layout of the Parquet sink (one ``country=<value>`` folder
per country, one GZIP file each, rows in date order) plus three folders readers
skip because of their leading underscore:

* ``_applied/`` holds one small file per batch already added, named by a hash
  of the batch's id;
* ``_file_moves/`` lists the export files withdrawn (-1) and restored (1), one
  folder per change;
* ``_staging/`` holds a batch's merged rows while they are being installed.

Adding a batch rewrites only the folders of the countries it touches. Its merged
rows are staged completely, and marked as such, before any country folder is
replaced; the batch is recorded last. A batch that was interrupted after its
marker is finished before the next one starts, so later totals always build on
it; one that was interrupted earlier has changed nothing. One writer at a time
is assumed.

Withdrawing files can leave a key without events. Such keys stay in the files
with a count of 0, so that a country's last one can replace its folder, and
:meth:`SeriesTable.read` leaves them out.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.operators.counts import merge_partial_counts
from eventtally.session import create_file, delete_path, folder_names, path_exists
from eventtally.sinks.series_writers import write_series
from eventtally.sources.series_readers import FILE_SERIES_SCHEMA, read_parquet_series

APPLIED = "_applied"
FILE_MOVES = "_file_moves"
STAGING = "_staging"
# In a batch's staging folder: the merged rows, the files it moves if any, and the marker that says that all is there.
TOTALS = "totals"
FILES = "files"
COMPLETE = "COMPLETE"

FILE_MOVES_SCHEMA = "file_name STRING, change INT"
FILE_COUNTS_SCHEMA = "file_name STRING, country STRING, date STRING, count BIGINT"


class SeriesTable:
    """Per-country series stored at ``path``; see the module notes for the layout."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def create_from_parts(cls, spark: SparkSession, parts: DataFrame, path: str) -> "SeriesTable":
        """Build the table from earlier runs' partial counts ``(run_id, country, date, count)``.

        A run stores one row per key, so rows equal in ``(run_id, country,
        date)`` are copies and count once; the rest are summed per key.
        Replaces anything at ``path``. The parts are shuffled once, on
        ``(country, date)``: copies share that key, so removing them and
        summing both happen inside the same partitions.
        """
        by_key = parts.repartition("country", "date")
        distinct_parts = by_key.dropDuplicates(["run_id", "country", "date"])
        write_series(merge_partial_counts(distinct_parts), path, "parquet")
        return cls(spark, path)

    def read(self) -> DataFrame:
        """The stored series, ``(country, date, count)``."""
        return read_parquet_series(self.spark, self.path).where(~F.col("count").eqNullSafe(0))

    def _is_applied(self, batch: str) -> bool:
        return path_exists(self.spark, f"{self.path}/{APPLIED}/{batch}")

    def _install(self, batch: str, staged: str) -> None:
        """Put a batch's staged totals in place, then record the batch."""
        rows = self.spark.read.schema(FILE_SERIES_SCHEMA).parquet(f"{staged}/{TOTALS}")
        write_series(rows, self.path, "parquet", replace="countries")
        if path_exists(self.spark, f"{staged}/{FILES}"):
            files = self.spark.read.schema(FILE_MOVES_SCHEMA).parquet(f"{staged}/{FILES}")
            files.write.mode("overwrite").parquet(f"{self.path}/{FILE_MOVES}/{batch}")
        create_file(self.spark, f"{self.path}/{APPLIED}/{batch}")

    def finish_interrupted(self) -> list[str]:
        """Install what an interrupted call left staged and marked as complete; returns the batches' hashes.

        The staged rows hold totals, so those that were partly installed are simply installed again.
        """
        finished = []
        for name in folder_names(self.spark, f"{self.path}/{STAGING}"):
            batch, staged = name.split("-")[0], f"{self.path}/{STAGING}/{name}"
            if path_exists(self.spark, f"{staged}/{COMPLETE}") and not self._is_applied(batch):
                self._install(batch, staged)
                finished.append(batch)
        return finished

    def upsert(self, batch: DataFrame, batch_id: str) -> bool:
        """Add the counts of ``batch`` (``(country, date, count)``) into the table.

        For every key in either side the stored count becomes the stored count
        plus the batch count (a missing side counts 0). Only the countries the
        batch touches are rewritten. Returns False, changing nothing, when
        ``batch_id`` was already added by an earlier call that ended.
        """
        name = hashlib.sha256(batch_id.encode()).hexdigest()[:32]
        if name in self.finish_interrupted():
            return True
        if self._is_applied(name):
            return False
        staged = f"{self.path}/{STAGING}/{name}-{uuid.uuid4().hex[:12]}"
        # Stored first, so that the batch's lines are counted once.
        batch.select("country", "date", "count").write.parquet(f"{staged}/batch")
        self._merge_staged(name, staged)
        return True

    def _merge_staged(self, name: str, staged: str) -> None:
        """Add the counts stored in ``<staged>/batch`` to those of their countries and install the totals."""
        counts = self.spark.read.schema(FILE_SERIES_SCHEMA).parquet(f"{staged}/batch")
        current = self.read().join(counts.select("country").distinct(), "country", "left_semi")
        merged = merge_partial_counts(current.unionByName(counts))
        too_many = F.raise_error(F.format_string("more events withdrawn than stored: %s %s", "country", "date"))
        merged = merged.withColumn("count", F.when(F.col("count") < 0, too_many).otherwise(F.col("count")))
        merged.write.option("compression", "gzip").parquet(f"{staged}/{TOTALS}")
        create_file(self.spark, f"{staged}/{COMPLETE}")
        self._install(name, staged)
        delete_path(self.spark, staged)

    def withdrawn_files(self) -> DataFrame:
        """Names of the export files that are withdrawn at present: ``(file_name)``."""
        folders = [f"{self.path}/{FILE_MOVES}/{name}" for name in folder_names(self.spark, f"{self.path}/{FILE_MOVES}")]
        if not folders:
            return self.spark.createDataFrame([], "file_name STRING")
        moves = self.spark.read.schema(FILE_MOVES_SCHEMA).parquet(*folders)
        return moves.groupBy("file_name").agg(F.sum("change").alias("change")).where("change < 0").select("file_name")

    def withdraw_files(self, file_counts: DataFrame) -> None:
        """Take the counts of recalled export files back out of the series.

        ``file_counts`` holds ``(file_name, country, date, count)`` of the
        recalled files alone, as :func:`~eventtally.operators.count_per_file`
        gives them; the files that stay are not read. A file withdrawn already
        is left out, so a repeated call changes nothing. Fails, changing
        nothing, if more events would go than are stored.
        """
        self._move_files(file_counts, -1)

    def restore_files(self, file_counts: DataFrame) -> None:
        """Add withdrawn files back; files that are not withdrawn are left out."""
        self._move_files(file_counts, 1)

    def _move_files(self, file_counts: DataFrame, change: int) -> None:
        self.finish_interrupted()
        name = uuid.uuid4().hex
        staged = f"{self.path}/{STAGING}/{name}-files"
        moved = file_counts.join(self.withdrawn_files(), "file_name", "left_anti" if change < 0 else "left_semi")
        moved.select("file_name", "country", "date", "count").write.parquet(f"{staged}/moved")
        moved = self.spark.read.schema(FILE_COUNTS_SCHEMA).parquet(f"{staged}/moved")
        files = moved.select("file_name").distinct().withColumn("change", F.lit(change))
        files.write.parquet(f"{staged}/{FILES}")
        signed = merge_partial_counts(moved.withColumn("count", F.col("count") * change))
        signed.write.parquet(f"{staged}/batch")
        self._merge_staged(name, staged)
