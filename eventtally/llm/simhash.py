"""SimHash fingerprints of texts, and the search for fingerprints that differ in few bits.

Every term of a text, five successive words, votes for or against each bit of the fingerprint as its own hash says,
with a weight that grows slowly with how often the text repeats it. Texts that share most terms thus get fingerprints
that differ in few bits.

To find all fingerprints within a radius of ``r`` bits, the bits are cut into ``r + k`` blocks. ``r`` changed bits leave
at least ``k`` blocks as they were, so two such fingerprints meet in one of the tables that are keyed by ``k`` blocks. The
more fingerprints there are, the more blocks make up a key, so that few unrelated ones share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.membership import may_be_in
from eventtally.llm.near_duplicates import in_blocks, map_cells
from eventtally.llm.text_hashing import hash_words, mix, text_slices
from eventtally.session import stored

BITS = 128
TERM_WORDS = 5
# Bits in which near copies may differ: nine in ten texts of 500 words with one word changed lie within it.
RADIUS = 8
# Pairs of fingerprints that a task compares at once.
PAIRS_AT_ONCE = 1 << 20


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of each text, as ``BITS / 4`` hexadecimal digits; a text without words has all bits 0."""
    terms = hash_words(texts).runs(TERM_WORDS)
    owners, hashes = terms.owners(), terms.hashes
    for start, end in zip(terms.first, terms.first[1:]):
        hashes[start:end].sort()  # equal terms of a text now follow one another
    new = np.flatnonzero(np.append(True, (np.diff(owners) != 0) | (hashes[1:] != hashes[:-1]))[: len(hashes)])
    repeats = np.diff(np.append(new, len(hashes)))
    owners, hashes, weights = owners[new], hashes[new], (1 + np.log2(repeats)).astype(np.float32)
    result = np.zeros((len(texts), BITS // 8), np.uint8)
    firsts = np.flatnonzero(np.append(True, np.diff(owners) != 0)[: len(owners)])
    if len(firsts):
        half = np.add.reduceat(weights, firsts) / 2
        won = np.empty((BITS, len(firsts)), bool)
        for part in range(BITS // 64):
            words = mix(hashes + np.uint64(part + 1)).view(np.uint8).reshape(-1, 8)
            for byte in range(8):
                column = words[:, byte].copy()
                for bit in range(8):  # one at a time, so that the votes to be added up lie side by side
                    votes = (column >> (7 - bit) & 1) * weights
                    won[part * 64 + byte * 8 + bit] = np.add.reduceat(votes, firsts) > half
        result[owners[firsts]] = np.packbits(won, axis=0).T
    return [row.tobytes().hex() for row in result]


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``texts`` with a fingerprint of each named column: ``columns`` maps text columns to new fingerprint columns.

    The text columns are replaced by their fingerprints; the others stay. A null text counts as empty, and equal texts
    have equal fingerprints. A column with the name of a new one gives way to it.
    """
    kept = [field for field in texts.schema if field.name not in {*columns, *columns.values()}]
    names = [field.name for field in kept]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, next(iter(columns))):
            found = [pa.array(fingerprints(batch.column(column)), pa.string()) for column in columns]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *found], [*names, *columns.values()])

    schema = [f"`{field.name}` {field.dataType.simpleString()}" for field in kept]
    schema += [f"`{name}` string" for name in columns.values()]
    return texts.select(*names, *columns).mapInArrow(added, ", ".join(schema))


def differing_bits(left: Column, right: Column) -> Column:
    """Number of bits in which two fingerprints differ."""

    def part(side: Column, at: int) -> Column:
        return F.conv(F.substring(side, at, 16), 16, -10).cast("long")

    parts = range(1, BITS // 4, 16)
    return sum((F.bit_count(part(left, at).bitwiseXOR(part(right, at))) for at in parts), F.lit(0))


def likeness(left: Column, right: Column) -> Column:
    """Cosine of the two texts' terms as estimated from their fingerprints, from 0 (unrelated) to 1 (equal)."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(left, right) * (np.pi / BITS)))


def key_blocks(count: int, radius: int) -> int:
    """How many blocks make up a key, two at least, so that it has more values than there are fingerprints."""
    return next((k for k in range(2, BITS // 4 - radius) if BITS // 4 * k // (radius + k) * 4 >= log2(count + 1)), 2)


def block_masks(radius: int, together: int) -> list[int]:
    """The bits of each of the ``radius + together`` blocks. Blocks are cut between hexadecimal digits."""
    digits, blocks = BITS // 4, radius + together
    cuts = [BITS - 4 * (digits * k // blocks) for k in range(blocks + 1)]
    return [(1 << high) - (1 << low) for high, low in zip(cuts, cuts[1:])]


def block_keys(fingerprint: Column, radius: int, together: int = 2) -> Column:
    """The keys under which a fingerprint stands in the tables, one per choice of ``together`` of its blocks.

    Each is a struct of ``blocks``, the numbers of the chosen blocks as a bit set, and ``key``, a hash of their contents.
    """
    digits, blocks = BITS // 4, radius + together
    cuts = [digits * k // blocks for k in range(blocks + 1)]
    parts = [F.substring(fingerprint, a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
    chosen = [(places, F.lit(sum(1 << i for i in places)).cast("long")) for places in combinations(range(blocks), together)]
    return F.array(*(F.struct(bits.alias("blocks"), F.xxhash64(bits, *(parts[i] for i in places)).alias("key")) for places, bits in chosen))


def _near_rows(table: pa.Table, starts: np.ndarray, radius: int, together: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Positions of the near fingerprints within each cell, ``(left, right, bits)``, some pairs at a time.

    Two fingerprints may share more blocks than make up a key and so meet in several tables. They count only in the table of
    the first blocks that they share.
    """
    words = np.frombuffer(bytes.fromhex("".join(table.column("id").to_pylist())), ">u8").astype(np.uint64).reshape(-1, BITS // 64)
    sides, blocks = table.column("side").to_numpy(), table.column("blocks").to_numpy()
    masks = [np.frombuffer(mask.to_bytes(BITS // 8), ">u8").astype(np.uint64) for mask in block_masks(radius, together)]
    later = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(words)) - 1  # rows of the same cell that follow
    total, begin = np.append(0, np.cumsum(later)), 0
    while begin < len(words):
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + PAIRS_AT_ONCE, "right")) - 1)
        left = np.repeat(np.arange(begin, end), later[begin:end])
        right = left + 1 + np.arange(len(left)) - np.repeat(total[begin:end] - total[begin], later[begin:end])
        bits = np.bitwise_count(words[left] ^ words[right]).sum(1, dtype=np.int32)
        near = (bits <= radius) & ((sides[left] == 0) | (sides[left] != sides[right])) & (blocks[left] == blocks[right])
        left, right, bits = left[near], right[near], bits[near]
        changed, shared, first = words[left] ^ words[right], np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        for k, mask in enumerate(masks):
            same = ~(changed & mask).any(1) & (shared < together)
            shared += same
            first |= same.astype(np.int64) << k
        here = first == blocks[left]
        yield left[here], right[here], bits[here]
        begin = end


def _in_tables(kinds: DataFrame, radius: int, together: int) -> DataFrame:
    """Distinct fingerprints ``kinds (id, rows)`` dealt to the cells of all tables, but for those that are alone there."""
    table = kinds.select("id", "rows", F.inline(block_keys(F.col("id"), radius, together))).withColumnRenamed("rows", "copies")
    sizes = stored(table.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    meeting = may_be_in(table, F.col("key"), sizes.select("key"), "meets").where("meets").drop("meets")
    return in_blocks(meeting, "key", sizes=sizes)


def _kinds(fingerprints: DataFrame) -> DataFrame:
    named = fingerprints.where("fingerprint is not null").groupBy(F.col("fingerprint").alias("id"))
    return stored(named.agg(F.count(F.lit(1)).alias("rows")))


def near_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``(fingerprint, other, bits)`` of different fingerprints that differ in ``radius`` bits or fewer.

    ``fingerprints`` has a column of that name; repeated ones count once, and each pair is given once, the smaller
    fingerprint first. There may be very many pairs among large groups of near copies: ``near_counts`` only counts them.
    """
    kinds = _kinds(fingerprints)
    together = key_blocks(kinds.count(), radius)

    def paired(table: pa.Table, starts: np.ndarray) -> Iterator[pa.Table]:
        ids = table.column("id")
        for left, right, bits in _near_rows(table, starts, radius, together):
            yield pa.table({"a": ids.take(left), "b": ids.take(right), "bits": bits})

    pairs = map_cells(_in_tables(kinds, radius, together), paired, "a string, b string, bits int")
    return pairs.select(F.least("a", "b").alias("fingerprint"), F.greatest("a", "b").alias("other"), "bits")


def near_counts(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(fingerprint, rows, near)``: how many rows have each fingerprint, and how many have one within ``radius`` bits.

    The row itself counts, too. Neighbours are counted where they meet, so no pair is written out.
    """
    kinds = _kinds(fingerprints)
    together = key_blocks(kinds.count(), radius)

    def counted(table: pa.Table, starts: np.ndarray) -> Iterator[pa.Table]:
        copies, near = table.column("copies").to_numpy(), np.zeros(table.num_rows, np.int64)
        for left, right, _ in _near_rows(table, starts, radius, together):
            np.add.at(near, left, copies[right])
            np.add.at(near, right, copies[left])
        found = np.flatnonzero(near)
        yield pa.table({"id": table.column("id").take(found), "near": near[found]})

    near = map_cells(_in_tables(kinds, radius, together), counted, "id string, near long").groupBy("id").agg(F.sum("near").alias("near"))
    near = kinds.join(near, "id", "left")
    return near.select(F.col("id").alias("fingerprint"), "rows", (F.col("rows") + F.coalesce("near", F.lit(0))).alias("near"))
