"""Where a job may put intermediate data.

Intermediate tables go under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
and the driver can reach. A local-mode session without that setting (a test,
a notebook on one machine) gets a fresh local folder, set as its checkpoint
folder; a cluster session without it is refused rather than handed a folder
only one machine can see.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one is set only when none is configured."""
    context = spark.sparkContext
    root = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir")
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="eventtally-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path ``<checkpoint folder>/<name>-<random>`` for one run's intermediate data."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame) -> DataFrame:
    """``rows.checkpoint()``, with the shuffle files that it took removed once it is written.

    Spark would otherwise keep them until the driver's JVM collects garbage, by when executors may be out of disk.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        return rows.select("*").checkpoint()  # a new plan, as the setting holds for plans made under it
    finally:
        conf.set(setting, before)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within it, the session's setting ``name`` is ``value``."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark lists many folders in as many tasks as run at once, not in one task per folder."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = min(int(spark.conf.get(name)), max(1, spark.sparkContext.defaultParallelism))
    with session_setting(spark, name, str(tasks)):
        yield


def filesystem(spark: SparkSession, path: str):
    """The Hadoop path object of ``path`` and the file system that it lies on."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system (local, HDFS, object store)."""
    hadoop_path, fs = filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; callers pass only folders they wrote in the same run."""
    hadoop_path, fs = filesystem(spark, path)
    fs.delete(hadoop_path, True)


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches the Hadoop glob ``pattern``."""
    hadoop_path, fs = filesystem(spark, pattern)
    found = fs.globStatus(hadoop_path)
    return found is not None and len(found) > 0


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file on the Hadoop file system of ``path``; readers see it whole or not at all."""
    hadoop_path, fs = filesystem(spark, path)
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hadoop_path.getParent(), f".{hadoop_path.getName()}-{uuid.uuid4().hex[:12]}")
    stream = fs.create(hidden)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(hidden, hadoop_path) and not fs.exists(hadoop_path):
        raise OSError(f"could not create {path}")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, in order; none if it doesn't exist."""
    hadoop_path, fs = filesystem(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def publish_folder(spark: SparkSession, hidden: str, path: str) -> None:
    """Rename the finished folder ``hidden`` to ``path``."""
    source, fs = filesystem(spark, hidden)
    if not fs.rename(source, filesystem(spark, path)[0]):
        raise OSError(f"could not rename {hidden} to {path}")
