"""Finding documents whose texts are equal, by looking at ever more of them.

Texts are grouped by length first, then by a hash of their beginning, and only the texts whose group still holds others
are hashed in full. No text is ever shuffled: lengths and hashes are, and what they leave in question reaches the texts
as a bit table. Texts count as equal when they are identical after every run of white space is replaced by one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm.membership import may_be_in, without_ids
from eventtally.session import checkpoint_root

# Characters at the beginning of a text that the second step hashes.
HEAD_CHARS = 128

DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""


def evenly_spaced(text: Column) -> Column:
    """``text`` with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_exact_duplicates(
    texts: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", digest_all: bool = False
) -> DataFrame:
    """``(<id_column>, keep_id, group_size, kept, text_sha256)`` for every row of ``texts``.

    ``keep_id`` is the smallest id among the equal texts and ``kept`` marks the row that has it. ``text_sha256`` is null
    for texts that were told apart by length or beginning alone, unless ``digest_all`` asks for every digest. Null and
    empty texts are equal. Rows with the same id count as one document: they are kept or dropped together. A null id is
    never the one to keep unless the whole group lacks ids. Other columns are not read.
    """
    checkpoint_root(texts.sparkSession)
    rows = texts.select(F.col(id_column).alias("id"), evenly_spaced(F.col(text_column)).alias("spaced"))
    length, head = F.length("spaced").alias("chars"), F.xxhash64(F.substring("spaced", 1, HEAD_CHARS)).alias("head")
    digest = F.sha2("spaced", 256).alias("digest")
    keys = rows.select("id", length, head, *([digest] if digest_all else [])).checkpoint()

    def in_question(of: DataFrame, after: DataFrame, *columns: str) -> DataFrame:
        """``of``, marked where others may be equal to it in ``columns``, as counted over ``after``."""
        shared = after.groupBy(*columns).count().where("count > 1").select(F.xxhash64(*columns)).checkpoint()
        return may_be_in(of, F.xxhash64(*columns), shared, "in_question")

    same_length = in_question(keys, keys, "chars").where("in_question").drop("in_question")
    if digest_all:
        hashed = in_question(keys, same_length, "chars", "head").select("id", "in_question", "digest")
    else:
        hashed = in_question(rows.select("id", "spaced", length, head), same_length, "chars", "head")
        hashed = hashed.select("id", "in_question", F.when(F.col("in_question"), digest).alias("digest")).checkpoint()
    groups = (
        hashed.where("in_question")
        .groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .checkpoint()
    )
    # Texts that are alone already need no partner, and would meet in one task for lack of a digest.
    none = [F.lit(None).cast(groups.schema[name].dataType).alias(name) for name in ("keep_id", "group_size")]
    alone = hashed.where("not in_question").select("*", *none)
    grouped = hashed.where("in_question").join(groups, "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` without those whose text equals that of a document with a smaller id; rows without an id stay."""
    dropped = find_exact_duplicates(documents).where("not kept").select(F.col("doc_id").alias("id")).checkpoint()
    return without_ids(documents, dropped)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group, the document to keep and the text digest of every document."""
    return find_exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), digest_all=True)
