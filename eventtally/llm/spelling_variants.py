"""Grouping words with the spelling that they most probably vary: a much more frequent word that is one edit away.

To find words that differ in one letter, letters are reduced to a few symbols. Each reduced word is looked up, with every
edit of one symbol, among the reduced words of the whole vocabulary. Only pairs found there are compared letter by
letter. There are as many symbols as it takes for few words to share a reduced one, so a large vocabulary costs each word
hardly more comparisons than a small one.

A pair of words is found from one side only: the longer word loses a symbol, which is the shorter one's insertion, and of
two replaced symbols the smaller one grows. Together that covers the whole neighbourhood of one edit at half the cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.session import checkpoint_root

LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times as often as a variant the word that it stands for occurs.
RATIO = 10

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def letter_runs(text: Column, least: int = LEAST_LETTERS) -> Column:
    """All longest runs of at least ``least`` Latin letters, accented ones included, as an array; A-Z become small."""
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(small, F.lit(rf"([a-zÀ-ÿ]{{{least},}})"), F.lit(1))


def _hashes(words: pa.Array, symbols: int) -> tuple[np.ndarray, ...]:
    """For each letter of ``words``: its word, symbol, and place value; the hash before it and after it; each word's hash.

    A reduced word's hash is the sum of its symbols, each times a power of the base for its place.
    """
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    owner, begins = np.repeat(np.arange(len(words)), lengths), np.cumsum(lengths) - lengths
    powers = np.full(int(lengths.max(initial=0)) + 1, _BASE, np.uint64)
    powers[0] = 1
    place = np.cumprod(powers, dtype=np.uint64)[np.arange(len(letters)) - begins[owner]]
    symbol = letters.astype(np.uint64) % np.uint64(symbols) + np.uint64(1)
    sums = np.append(np.uint64(0), np.cumsum(symbol * place, dtype=np.uint64))
    whole = sums[begins + lengths] - sums[begins]
    before = sums[:-1] - sums[begins[owner]]
    return owner, symbol, place, before, whole[owner] - before - symbol * place, whole


def reduced_keys(words: pa.Array, symbols: int) -> np.ndarray:
    """A 64-bit hash of each word, with its letters reduced to ``symbols`` symbols."""
    return _hashes(words, symbols)[-1]


def edited_keys(words: pa.Array, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the word, and hash, for every different reduced word with one symbol less or one symbol greater."""
    owner, symbol, place, before, after, whole = _hashes(words, symbols)
    # Of equal symbols in a row, it doesn't matter which one goes.
    last = np.append((owner[1:] != owner[:-1]) | (symbol[1:] != symbol[:-1]), True)[: len(owner)]
    deleted = (before + after * _INVERSE)[last]
    greater = np.uint64(symbols) - symbol
    at = np.repeat(np.arange(len(owner)), greater.astype(np.int64))
    step = np.arange(len(at)) - np.repeat(np.cumsum(greater) - greater, greater.astype(np.int64)).astype(np.int64) + 1
    replaced = whole[owner[at]] + step.astype(np.uint64) * place[at]
    return np.concatenate([owner[last], owner[at]]), np.concatenate([deleted, replaced])


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)``, both ways, for all of the distinct words ``counts (word, n)`` that are one edit apart.

    An edit inserts, deletes or replaces one character.
    """
    size = counts.agg(F.count(F.lit(1)).alias("words"), F.avg(F.length("word")).alias("letters")).first()
    symbols = max(2, ceil((size.words + 1) ** (1 / max(size.letters or 1, 1)))) + 1

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(reduced_keys(batch.column("word"), symbols).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], ["id", "word", "n", "key"])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                part = batch.slice(low, 2000)
                owner, keys = edited_keys(part.column("word"), symbols)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner)), pa.array(keys.view(np.int64))], ["id", "key"])

    rows = counts.select(F.xxhash64("word").alias("id"), "word", "n")
    vocabulary = rows.mapInArrow(reduced, "id long, word string, n long, key long").checkpoint()
    others = vocabulary.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    probes = rows.select("id", "word").mapInArrow(edited, "id long, key long")
    found = probes.join(others, "key").select("id", "other", "other_n")
    # Equal ids of different words cost a comparison only.
    one_edit = F.levenshtein("word", "other", 1) == 1
    edited_pairs = found.join(rows, "id").where(one_edit).select("word", "n", "other", "other_n")
    alike = vocabulary.select("key", "word", "n").join(others, "key").where((F.col("word") < F.col("other")) & one_edit)
    pairs = edited_pairs.unionByName(alike.select("word", "n", "other", "other_n"))
    sides = F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )
    return pairs.select(F.inline(sides))


def spelling_groups(
    words: DataFrame, *, column: str = "word", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each different word that is long and frequent enough.

    ``words`` has a row per occurrence; null is no word, and other columns are not read. ``n`` counts a word's
    occurrences and ``n_near`` the words that are one edit away. ``form`` is the most frequent of these, of several the
    first in code-point order, with its count ``form_n``, if that is at least ``ratio`` times ``n``; else both are null.
    ``root`` is where forms lead in the end, the word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    checkpoint_root(words.sparkSession)
    long_words = words.select(F.col(column).alias("word")).where(F.length("word") >= max(least_letters, 1))
    counts = long_words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count).checkpoint()
    most = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), most.alias("most"))
    is_form = -F.col("most.rank") >= ratio * F.col("n")
    formed = counts.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("most.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("most.rank")).alias("form_n"),
    )
    formed = formed.checkpoint()
    # Counts grow by the ratio with every step, which bounds the steps; each join doubles those that are taken.
    most_steps = log(max(formed.agg(F.max("form_n")).first()[0] or 1, ratio), ratio)
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(most_steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
