"""Vectorised hashing of the words of many texts at once.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``, or other than any separators that a caller
names; ASCII capitals count as small letters. Texts stay in the Arrow buffer that Spark hands over: no Python string is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 18
# Bytes that separate words: the ASCII white space, or every ASCII character that is no letter.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NO_LETTERS = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])
# Byte values from 1 up, so that a zero byte still changes a word's hash.
_FOLDED = np.arange(1, 257, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)


def _powers(base: int) -> np.ndarray:
    steps = np.full(_SLICE + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class Words:
    """Hashes of the words of some texts; text ``i`` holds ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Index of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, size: int) -> "Words":
        """Hashes of every ``size`` successive words of a text; a shorter text that has words gives one run of them all."""
        counts, words = self.counts, self.hashes
        kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(kept)])
        at = np.arange(first[-1]) - np.repeat(first[:-1] - self.first[:-1], kept)
        left = np.repeat(self.first[1:], kept) - at
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total += np.where(left > k, padded[at + k], np.uint64(0)) * _POWERS[k + 1]
        return Words(mix(total), first)


def _word_hashes(data: np.ndarray, separators: np.ndarray, most: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in a buffer of UTF-8 bytes, and hash of its first ``most`` bytes."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], separators[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    if most is not None:
        ends = np.minimum(ends, starts + most)
    hashes = np.zeros(len(starts), np.uint64)
    for low in range(0, len(data), _SLICE):
        part = data[low : low + _SLICE]
        i, j = np.searchsorted(ends, low, "right"), np.searchsorted(starts, low + len(part))
        if i == j:
            continue
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_FOLDED[part] * _POWERS[: len(part)], dtype=np.uint64)])
        begin, end = np.maximum(starts[i:j], low) - low, np.minimum(ends[i:j], low + len(part)) - low
        pieces = (sums[end] - sums[begin]) * _INVERSES[begin]
        if starts[i] < low:  # the rest of a word that began in an earlier slice
            pieces[:1] *= np.array([pow(_BASE, int(low - starts[i]), 1 << 64)], np.uint64)
        hashes[i:j] += pieces
    return starts, mix(hashes)


def hash_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, most: int | None = None) -> Words:
    """Hashes of all words, or of their first ``most`` bytes, in an Arrow array of strings; null counts as empty."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    whole = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
    data = np.frombuffer(pc.binary_join(whole, "\n")[0].as_buffer(), np.uint8)
    starts, hashes = _word_hashes(data, separators, most)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    return Words(hashes, np.searchsorted(starts, begins))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part hold about ``most_bytes`` at most; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        low, total = 0, 0
        for i, size in enumerate(sizes):
            if i > low and total + size > most_bytes:
                yield batch.slice(low, i - low)
                low, total = i, 0
            total += size
        if low < batch.num_rows:
            yield batch.slice(low)
