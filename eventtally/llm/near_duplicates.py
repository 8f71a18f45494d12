"""Documents that share most of their five-word shingles: an exact Jaccard join behind a Bayesian filter.

1. Every text gets MinHash values; texts that agree in all values of a band meet in a bucket.
2. In a bucket, MinHash values are compared a few at a time. A pair is dropped once the probability that its similarity
   reaches the threshold, given the matches so far, falls below a tolerance. What is left connects texts into groups.
3. The groups' texts are read again, and the shingle sets of all pairs within a group are compared exactly.

Copies of a text are one node throughout, so they cost no pairs. Large buckets and groups are cut into blocks, and each
pair of blocks is a task's work of its own: no pair is lost, none is written out, and no group has to fit one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm.components import connected_components
from eventtally.llm.hot_keys import join_by_size
from eventtally.llm.membership import may_be_in, without_ids
from eventtally.llm.text_hashing import hash_words, mix, text_slices
from eventtally.session import checkpoint_root

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Texts with a similarity of 0.8 miss each other in every band in 3 of 1,000,000 cases.
BANDS, BAND_VALUES = 32, 5
# MinHash values that are compared before each decision to go on.
STAGES = (24, 48, 96, 160)
TOLERANCE = 1e-4
# Texts of a bucket or group that are compared within one task.
BLOCK_ROWS = 3000

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * BAND_VALUES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_VALUES, np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, (BANDS, BAND_VALUES), np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``compared`` one-byte MinHash values that leave a pair a chance above ``tolerance``.

    The similarity's prior is uniform. Values that differ share their one byte in 1 of 256 cases.
    """
    similarity = (np.arange(4000) + 0.5) / 4000
    match = similarity + (1 - similarity) / 256
    for matches in range(compared + 1):
        log = matches * np.log(match) + (compared - matches) * np.log1p(-match)
        weight = np.exp(log - log.max())
        if weight[similarity >= threshold].sum() >= tolerance * weight.sum():
            return matches
    return compared


def minhash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """MinHash values of each text with words, and the indexes of these texts."""
    shingles = hash_words(texts).runs(SHINGLE_WORDS)
    found = np.flatnonzero(shingles.counts)
    values, firsts = (shingles.hashes >> np.uint64(32)).astype(np.uint32), shingles.first[found]
    least = np.empty((len(_FACTORS), len(found)), np.uint32)
    if len(found):
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            least[k] = np.minimum.reduceat(values * factor + shift, firsts)
    return least.T, found


def one_byte(values: np.ndarray) -> np.ndarray:
    """A byte for each MinHash value. Minima of long texts are all small, so they are mixed before they are cut."""
    return (mix(values.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)


def _signed(texts: DataFrame) -> DataFrame:
    """Each text's word digest, one-byte MinHash values and band keys."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            words = hash_words(batch.column("text"))
            digests = [hashlib.blake2b(words.hashes[a:b], digest_size=16).digest() for a, b in zip(words.first, words.first[1:])]
            values, found = minhash(batch.column("text"))
            keys = (values.reshape(-1, BANDS, BAND_VALUES) * _BAND_FACTORS).sum(2, np.uint64) ^ _BAND_FACTORS[:, 0]
            has = np.isin(np.arange(batch.num_rows), found)
            signatures = [None] * batch.num_rows
            for i, row in zip(found, one_byte(values)):
                signatures[i] = row.tobytes()
            offsets = pa.array(np.append(0, np.cumsum(has * BANDS)), pa.int32())
            bands = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))
            columns = [batch.column("id"), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()), bands]
            yield pa.RecordBatch.from_arrays(columns, ["id", "words", "signature", "bands"])

    return texts.mapInArrow(signed, "id long, words binary, signature binary, bands array<long>")


def in_blocks(rows: DataFrame, group: str, most: int = BLOCK_ROWS, *, sizes: DataFrame | None = None) -> DataFrame:
    """Deal ``rows (id, <group>, ...)`` to cells in which all pairs of a group meet; groups of one row are left out.

    A group of up to ``most`` rows is one cell. A larger one is cut into blocks, with a cell for each pair of them.
    Adds ``cell`` and ``side``: 0 where all pairs of the cell count, else the block (1 or 2) of a pair of blocks.
    ``sizes (<group>, rows)`` holds the groups of several rows, if they were counted and stored before.
    """
    if sizes is None:
        sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").checkpoint()
    blocks = F.ceil(F.col("rows") / most).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = join_by_size(rows, sizes, group, F.col("id")).select(*rows.columns, own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    cell = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select(*rows.columns, cell.alias("cell"), side.alias("side"))


def map_cells(rows: DataFrame, work: Callable[[pa.Table, np.ndarray], Iterator[pa.Table]], schema: str) -> DataFrame:
    """Bring each cell's rows together and give ``work`` tables of whole cells, with the rows at which cells begin."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            last = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0  # the last cell may go on
            goes_on = held and len(cells) and held[-1].column("cell")[-1].as_py() == cells[-1]
            if size > 5000 and last and not goes_on:
                held.append(batch.slice(0, last))
                yield from worked(held)
                held, size = [batch.slice(last)], batch.num_rows - last
            elif batch.num_rows:
                held.append(batch)
                size += batch.num_rows
        if held:
            yield from worked(held)

    def worked(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        cells = table.column("cell").to_numpy()
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])
        for found in work(table, np.append(starts, len(cells))):
            yield from found.to_batches()

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(mapped, schema)


def _link_buckets(threshold: float) -> Callable[[pa.Table, np.ndarray], Iterator[pa.Table]]:
    """Connects the texts of each bucket that the Bayesian filter lets through."""
    needed = [(a, b, least_matches(b, threshold, TOLERANCE)) for a, b in zip((0, *STAGES), STAGES)]

    def alike(signatures: np.ndarray, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """Positions in ``right`` of the rows that may be similar enough to those of ``left``."""
        kept, matches = np.arange(len(right)), np.zeros(len(right), np.int32)
        for a, b, least in needed:
            one = left if np.isscalar(left) else left[kept]
            matches = matches[: len(kept)] + (signatures[one, a:b] == signatures[right[kept], a:b]).sum(-1, dtype=np.int32)
            kept, matches = kept[matches >= least], matches[matches >= least]
        return kept

    def linked(table: pa.Table, starts: np.ndarray) -> Iterator[pa.Table]:
        ids = table.column("id").to_numpy()
        data = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8)
        signatures, sizes = data.reshape(len(ids), -1), np.diff(starts)
        pairs = starts[:-1][sizes == 2]
        pairs = pairs[alike(signatures, pairs, pairs + 1)]
        a, b = [ids[pairs]], [ids[pairs + 1]]
        for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
            left = np.arange(start, start + size)
            while len(left):
                root, reached, left = left[0], [left[0]], left[1:]
                while reached and len(left):
                    hits = alike(signatures, int(reached.pop()), left)
                    if len(hits):
                        found = left[hits]
                        a.append(np.full(len(found), ids[root]))
                        b.append(ids[found])
                        reached.extend(found)
                        left = np.delete(left, hits)
        yield pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return linked


def similar_sets(sets: list[np.ndarray], threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each of some sets of distinct values, those others whose Jaccard similarity to it is ``threshold`` or more."""
    lengths = np.array([len(one) for one in sets])
    values = np.concatenate(sets)
    holders = np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(values, kind="stable")
    new = np.append(True, np.diff(values[order]) != 0)[: len(values)]
    begins = np.flatnonzero(new)
    held = np.diff(np.append(begins, len(values)))
    code = np.empty(len(values), np.int64)
    code[order] = np.cumsum(new) - 1
    holders = holders[order]
    for i, end in enumerate(np.cumsum(lengths)):
        own = code[end - lengths[i] : end]
        sizes = held[own]
        at = np.arange(sizes.sum()) + np.repeat(begins[own] - np.cumsum(sizes) + sizes, sizes)
        shared = np.bincount(holders[at], minlength=len(sets))
        similar = shared >= threshold * (lengths + lengths[i] - shared) - 1e-9
        similar[i] = False
        yield i, np.flatnonzero(similar)


def _compare_groups(threshold: float) -> Callable[[pa.Table, np.ndarray], Iterator[pa.Table]]:
    """Each text's number of links within its cell, and the smallest id that it is connected with there."""

    def compared(table: pa.Table, starts: np.ndarray) -> Iterator[pa.Table]:
        ids, copies, sides = (table.column(name).to_numpy() for name in ("id", "copies", "side"))
        sets = [np.frombuffer(row, np.uint64) for row in table.column("shingles").to_pylist()]
        links, roots = np.zeros(len(ids), np.int64), ids.copy()
        for start, end in zip(starts, starts[1:]):
            root, side = roots[start:end], sides[start:end]
            for i, others in similar_sets(sets[start:end], threshold):
                if side[i]:
                    others = others[side[others] != side[i]]
                if len(others):
                    links[start + i] = copies[start + others].sum()
                    joined = np.unique(root[np.append(others, i)])
                    if len(joined) > 1:
                        root[np.isin(root, joined)] = joined[0]
        yield pa.table({"id": ids, "root": roots, "links": links})

    return compared


def _with_shingles(texts: DataFrame) -> DataFrame:
    """``texts (id, grp, copies, text)`` with the sorted hashes of each text's distinct shingles in place of the text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = hash_words(batch.column("text")).runs(SHINGLE_WORDS)
            sets = [np.unique(found.hashes[a:b]).tobytes() for a, b in zip(found.first, found.first[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())], ["id", "grp", "copies", "shingles"])

    return texts.mapInArrow(hashed, "id long, grp long, copies long, shingles binary")


def near_duplicate_classes(
    texts: DataFrame, *, threshold: float = THRESHOLD, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(<id_column>, class_id, links)`` for every row of ``texts``, whose ids are long integers.

    Texts are linked when the Jaccard similarity of their five-word shingles is ``threshold`` or more; texts with the
    same words always are, empty and null ones among themselves too. ``links`` counts the other rows that a row is linked
    to, ``class_id`` is the smallest id that links lead to, over any number of steps. A text of fewer than five words is
    one shingle. A row without an id takes part in no class: it has neither class nor links. Rows that share an id count
    as one document with several texts. Thresholds below 0.8 would need more bands than there are. Other columns are not
    read.
    """
    if threshold < THRESHOLD:
        raise ValueError(f"the threshold must be {THRESHOLD} or more, not {threshold}")
    checkpoint_root(texts.sparkSession)
    rows = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = _signed(rows.where("id is not null")).checkpoint()
    nodes = signed.groupBy("words").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint()
    signatures = signed.join(nodes.select(F.col("node").alias("id")), "id", "left_semi").where("signature is not null")

    keys = signatures.select("id", F.explode("bands").alias("band"))
    cells = in_blocks(keys, "band").select("id", "cell").join(signatures.select("id", "signature"), "id")
    links = map_cells(cells, _link_buckets(threshold), "a long, b long")
    groups = connected_components(links)

    members = groups.join(nodes.select(F.col("node").alias("id"), "copies"), "id").select("id", F.col("root").alias("grp"), "copies").checkpoint()
    grouped = may_be_in(rows, F.xxhash64("id"), members.select(F.xxhash64("id")), "grouped").where("grouped")
    sets = _with_shingles(grouped.join(members, "id").select("id", "grp", "copies", "text")).checkpoint()
    found = map_cells(in_blocks(sets, "grp"), _compare_groups(threshold), "id long, root long, links long").checkpoint()
    classes = connected_components(found.selectExpr("id a", "root b"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = counts.join(classes, "id", "left").select(F.col("id").alias("node"), "root", "links")

    nodes = nodes.join(linked, "node", "left").select(
        "words",
        F.coalesce("root", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    known = signed.select("id", "words").join(nodes, "words").select("id", "class_id", "links")
    nameless = rows.where("id is null").select("id", F.lit(None).cast("long").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return known.unionByName(nameless).withColumnRenamed("id", id_column)


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document left of each class of near duplicates, that with the smallest id."""
    dropped = near_duplicate_classes(documents).where("doc_id <> class_id").select(F.col("doc_id").alias("id")).checkpoint()
    return without_ids(documents, dropped)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates and the number of links of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
