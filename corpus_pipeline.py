"""From raw documents to packed training sequences, one stage after the other.

Each stage works on all documents that the one before it kept. Its result is written as Parquet to the session's shared
folder and read again, so a failure later on costs none of the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm.exact_dedup import drop_exact_duplicates
from eventtally.llm.near_duplicates import drop_near_duplicates
from eventtally.llm.sequence_packing import pack_into_sequences
from eventtally.llm.surrogates import replace_personal_data
from eventtally.llm.toxicity_chain import drop_toxic
from eventtally.session import scratch_path

# Determines the surrogates; set a secret of your own before running this on real data.
SURROGATE_KEY = "choose a secret key for real data"


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, as learned from the labels table."""
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def replace_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for the personal data in their texts."""
    replaced = replace_personal_data(docs, SURROGATE_KEY).select(docs.columns)
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of training sequences that hold all documents."""
    return pack_into_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("personal data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet``; returns the last one's rows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
