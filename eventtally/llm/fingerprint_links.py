"""Near duplicates by 64-bit SimHash fingerprints, found through an index over several segments of them.

Every three successive words of a text vote on each bit of its fingerprint. Fingerprints are linked when they differ in
a few bits at most, and a component holds all texts that links connect.

The index cuts fingerprints into so few, long segments that two linked ones differ in one bit at most in one of the
segments. The values that occur in a segment are looked up with each one's Hamming ball of radius one, and the
fingerprints of values that are found near each other are compared in full. Values are looked up, not fingerprints, so a
value that many fingerprints share is looked up once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventtally.llm.components import connected_components
from eventtally.llm.near_duplicates import in_blocks, map_cells
from eventtally.llm.text_hashing import text_slices
from eventtally.session import checkpoint_root

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
# Bytes of a text whose shingles are hashed at once; a part ends with a word.
PART_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _parts(text: bytes) -> Iterator[bytes]:
    """Parts of a text, cut at white space."""
    start = 0
    while len(text) - start > PART_BYTES:
        cut = _SPACE.search(text, start + PART_BYTES)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def fingerprint(text: bytes) -> int:
    """SimHash of a text in UTF-8: a bit is 1 if it is set in over half of the shingles' hashes.

    Words end at ASCII white space and ASCII capitals count as small letters. A text of one or two words is one shingle;
    a text without words has all bits 0.
    """
    votes, shingles, words = np.zeros(BITS, np.int64), 0, []
    for part in _parts(text.lower()):
        words += part.split()
        runs = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS))))
        hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.dtype(">u8"))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, BITS // 8), axis=1).sum(0, dtype=np.uint32)
        shingles += len(hashes)
        words = words[1 - SHINGLE_WORDS :]
    if words and not shingles:
        return xxh64_intdigest(b" ".join(words), SEED)
    return int.from_bytes(np.packbits(votes * 2 > shingles).tobytes(), "big")


def text_fingerprints(texts: DataFrame) -> DataFrame:
    """``(id, bits)`` for the rows of ``texts (id, text)``: the fingerprint as a signed 64-bit number; null is empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            whole = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            bits = np.array([fingerprint(text.as_py()) for text in whole], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits)], ["id", "bits"])

    return texts.select("id", "text").mapInArrow(hashed, "id long, bits long")


def near_segment_values(values: DataFrame) -> DataFrame:
    """``(segment, value, near)``: the pairs of distinct segment ``values`` that differ in one bit.

    Only bits that are 0 are flipped. Of two values that differ in one bit, one has it at 0 and finds the other.
    """
    flags = "transform(sequence(first_bit, last_bit), bit -> shiftleft(1L, bit))"
    ball = F.expr(f"explode(transform(filter({flags}, flag -> value & flag = 0), flag -> value | flag))")
    ball = values.select("segment", F.col("value").alias("near"), ball.alias("value"))
    return ball.join(values.select("segment", "value"), ["segment", "value"])


def _link_cells(radius: int):
    """Connects the fingerprints of each cell that differ in ``radius`` bits at most."""

    def linked(table: pa.Table, starts: np.ndarray) -> Iterator[pa.Table]:
        ids, bits = table.column("id").to_numpy(), table.column("bits").to_numpy().view(np.uint64)
        a, b = [ids[:0]], [ids[:0]]
        for start, end in zip(starts, starts[1:]):
            left = np.arange(start, end)
            while len(left):
                root, reached, left = left[0], [left[0]], left[1:]
                while reached and len(left):
                    near = np.bitwise_count(bits[left] ^ bits[reached.pop()]) <= radius
                    found, left = left[near], left[~near]
                    a.append(np.full(len(found), ids[root]))
                    b.append(ids[found])
                    reached.extend(found)
        yield pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return linked


def fingerprint_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``nodes (id, bits)`` within ``radius`` bits of each other.

    Each node has a fingerprint of its own. Not every pair is given, only as many as connect the same nodes. Fingerprints
    that share a segment's value are compared in blocks, each pair of blocks by itself, so work grows with the square of
    their number but no task holds them all.
    """
    segments = (radius + 2) // 2
    cuts = [BITS * k // segments for k in range(segments + 1)]
    parts = []
    for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
        mask = int(np.array([((1 << (high - low)) - 1) << low], np.uint64).view(np.int64)[0])
        value = F.col("bits").bitwiseAND(F.lit(mask).cast("long"))
        parts.append(F.struct(F.lit(k).alias("segment"), F.lit(low).alias("first_bit"), F.lit(high - 1).alias("last_bit"), value.alias("value")))
    rows = nodes.select("id", "bits", F.inline(F.array(*parts)))
    values = rows.groupBy("segment", "first_bit", "last_bit", "value").agg(F.count(F.lit(1)).alias("nodes")).checkpoint()
    near = near_segment_values(values)
    cell = F.xxhash64("segment", "value", "near")
    sides = F.array(F.struct(F.col("value").alias("value"), cell.alias("cell_key")), F.struct(F.col("near").alias("value"), cell.alias("cell_key")))
    shared = values.where("nodes > 1").select("segment", "value", F.xxhash64("segment", "value").alias("cell_key"))
    cells = near.select("segment", F.inline(sides)).unionByName(shared).checkpoint()
    compared = rows.join(cells, ["segment", "value"]).select("id", "bits", "cell_key")
    return map_cells(in_blocks(compared, "cell_key").select("id", "bits", "cell"), _link_cells(radius), "a long, b long")


def near_duplicate_components(
    texts: DataFrame, *, radius: int = RADIUS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(<id_column>, fingerprint, component_id)`` for every row of ``texts``, whose ids are long integers.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest id that can be reached over links between
    fingerprints with at most ``radius`` differing bits. Equal fingerprints are linked, those of empty and null texts
    too. Rows without an id link nothing; they get the component of the others with their fingerprint, or null. Rows that
    share an id count as one document with several texts. Other columns are not read.
    """
    checkpoint_root(texts.sparkSession)
    rows = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = text_fingerprints(rows).checkpoint()
    named = found.where("id is not null")
    nodes = named.groupBy("bits").agg(F.min("id").alias("id")).checkpoint()
    # An id with several fingerprints links them all.
    several = named.groupBy("id").agg(F.min("bits").alias("least"), F.max("bits").alias("most")).where("least <> most")
    several = named.join(several, "id", "left_semi").join(nodes.withColumnRenamed("id", "node"), "bits")
    links = fingerprint_links(nodes, radius).unionByName(several.selectExpr("id a", "node b"))
    roots = connected_components(links)
    classes = nodes.join(roots, "id", "left").select("bits", F.coalesce("root", "id").alias("component_id")).checkpoint()
    digits = F.lpad(F.lower(F.hex("bits")), BITS // 4, "0")
    return found.join(classes, "bits", "left").select(F.col("id").alias(id_column), digits.alias("fingerprint"), "component_id")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and the component of near duplicates of every document."""
    return near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
