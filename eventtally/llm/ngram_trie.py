"""A compact trie of three-word sequences with smoothed probabilities.

Each level of the trie is a sorted sequence in Elias-Fano form: the low bits of every number side by side, the high bits
as a bit vector in unary. Words are stored relative to their context: a context's words are added to the last number of
the context before, which makes the whole level ascend. The pointers from a level to the next ascend by nature.
Levels and probabilities, which are quantised, lie in memory-mapped files that vanish with the trie.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Steps of a stored logarithm (base 10) per unit.
LOG_STEPS = 4096
# Taken off every count for the words not seen in a context.
DISCOUNT = 0.75
# Sequences looked up at a time: few enough for their numbers to stay in the processor's cache.
LOOKED_UP = 1 << 14

_ONE = np.uint64(1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order, by sorting: ``np.unique`` fills a hash table, which is slower for many integers."""
    values = np.sort(values)
    return values[_new(values)]


def _new(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def ascending(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 up in ascending order, and the place that each one had.

    The places are sorted as the last bits of the numbers, several times as fast as ``np.argsort``. Where that cuts off
    bits that matter, ``np.argsort`` does it.
    """
    if (values[1:] >= values[:-1]).all():
        return values, np.arange(len(values))
    spare, taken = np.uint64(64 - int(values.max()).bit_length()), np.uint64(len(values).bit_length())
    keys = values.astype(np.uint64) << spare
    keys >>= taken
    keys <<= taken
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    keys &= (_ONE << taken) - _ONE
    places = keys.view(np.int64)
    found = values[places]
    if (found[1:] < found[:-1]).any():
        places = np.argsort(values)
        found = values[places]
    return found, places


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers (from 0 up) in ascending order, and the place of each value among them."""
    found, places = ascending(values)
    new = _new(found)
    found, ranks = found[new], np.cumsum(new)
    ranks -= 1
    numbers = np.empty(len(values), np.int64)
    numbers[places] = ranks
    return found, numbers


def _mapped(values: np.ndarray) -> np.ndarray:
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape).view(np.ndarray)


def _select(words: np.ndarray, before: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position of the ``rank``-th set bit (from 0) in a bit vector; ``before`` counts the bits ahead of each word."""
    if not len(rank):
        return np.zeros(0, np.int64)
    begin, end = np.searchsorted(before, [rank.min(), rank.max()], "right")
    if end - begin < len(rank) // 2:  # ranks close together: list all set bits there
        bits = np.unpackbits(words[begin - 1 : end].view(np.uint8), bitorder="little")
        return (begin - 1) * 64 + np.flatnonzero(bits.view(bool))[rank - before[begin - 1]]
    at = np.searchsorted(before, rank, "right") - 1
    left, word = (rank - before[at]).astype(np.uint64), words[at]
    place = np.zeros(len(rank), np.uint64)
    for half in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count((word >> place) & np.uint64((1 << half) - 1)).astype(np.uint64)
        up = left >= low
        left -= np.where(up, low, np.uint64(0))
        place += np.where(up, np.uint64(half), np.uint64(0))
    return at * 64 + place.astype(np.int64)


class EliasFano:
    """An ascending sequence of numbers, readable at any place and searchable, in about ``2 + log(range / size)`` bits each."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) if len(values) else 0
        self.low_bits = max(0, (top // max(len(values), 1)).bit_length() - 1)
        shift = np.uint64(self.low_bits)
        high = (values >> shift).astype(np.int64)
        bits = np.zeros(-(-(self.size + (top >> self.low_bits) + 2) // 64) * 64, bool)
        bits[high + np.arange(self.size)] = True
        ones = np.packbits(bits, bitorder="little").view(np.uint64)
        self.ones, self.zeros = _mapped(ones), _mapped(~ones)
        counts = np.append(0, np.cumsum(np.bitwise_count(ones).astype(np.int64)))[:-1]
        self.ones_before = counts
        self.zeros_before = np.arange(len(ones)) * 64 - counts
        places, packed = np.arange(self.low_bits, dtype=np.uint64), []
        for begin in range(0, self.size, 1 << 14):  # a whole number of bytes each, and little memory
            low = (values[begin : begin + (1 << 14), None] >> places) & _ONE
            packed.append(np.packbits(low.astype(bool).ravel(), bitorder="little"))
        packed = np.concatenate([np.zeros(0, np.uint8), *packed])
        self.low = _mapped(np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64))

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        above = np.where(shift > 0, self.low[word + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        return ((self.low[word] >> shift) | above) & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = (_select(self.ones, self.ones_before, at) - at).astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | self._low(at)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first number that is not below each of ``values``; the sequence's size where there is none."""
        high = np.minimum(values >> np.uint64(self.low_bits), np.uint64(len(self.ones) * 64)).astype(np.int64)
        most = len(self.ones) * 64 - self.size  # zeros in the bit vector
        high, beyond = np.minimum(high, most - 1), high >= most
        start = np.where(high > 0, _select(self.zeros, self.zeros_before, np.maximum(high - 1, 0)) - high + 1, 0)
        end = _select(self.zeros, self.zeros_before, high) - high
        low = values & np.uint64((1 << self.low_bits) - 1)
        open_ = np.flatnonzero(start < end)
        while len(open_):
            middle = (start[open_] + end[open_]) // 2
            less = self._low(middle) < low[open_]
            start[open_[less]], end[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[start[open_] < end[open_]]
        return np.where(beyond, self.size, start)


class _Level:
    """The words that follow each context: those of context ``i`` stand from ``begins[i]`` to ``begins[i + 1]``."""

    def __init__(self, parents: np.ndarray, words: np.ndarray, contexts: int):
        begins = np.append(0, np.cumsum(np.bincount(parents, minlength=contexts)))
        self.begins = EliasFano(begins)
        last = np.where(np.diff(begins) > 0, words[begins[1:] - 1].astype(np.uint64) + _ONE, np.uint64(0))
        bases = np.append(np.uint64(0), np.cumsum(last, dtype=np.uint64))
        self.words = EliasFano(bases[parents] + words.astype(np.uint64) + _ONE)

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Place of each word among those of its context (numbers from 0), or -1."""
        if not len(contexts):
            return np.zeros(0, np.int64)
        begin, end = self.begins[contexts].astype(np.int64), self.begins[contexts + 1].astype(np.int64)
        low = max(int(begin.min()) - 1, 0)
        high = max(int(end.max()), low + 1)
        near = high - low < 4 * len(contexts)  # contexts close together: read all their words
        low, values = (low, self.words[np.arange(low, high)]) if near else (0, self.words)
        base = np.where(begin > 0, values[np.maximum(begin - 1, 0) - low], np.uint64(0))
        wanted = base + words.astype(np.uint64) + _ONE
        at = low + (np.searchsorted(values, wanted) if near else values.successor(wanted))
        inside = at < end
        at = np.where(inside, at, np.minimum(begin, high - 1))
        return np.where(inside & (values[at - low] == wanted), at, -1)


def _find_runs(level: _Level, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What ``level.find`` gives, looked up once for successive equal questions."""
    new = np.append(True, (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1]))[: len(words)]
    return level.find(contexts[new], words[new])[np.cumsum(new) - 1]


def _quantised(logs: np.ndarray) -> np.ndarray:
    """Logarithms of probabilities in whole steps, rounded down so that no distribution exceeds 1."""
    return _mapped(np.minimum(np.ceil(-logs * LOG_STEPS), 65535).astype(np.uint16))


class NgramTrie:
    """Probabilities of a word after two others, learned from ``grams`` and their counts.

    ``grams`` are three columns of word numbers below 2^32, sorted by the second word, then the third, then the first.
    ``lower`` holds every word's probability without context. The counts after two words, less a discount for each kind
    of word, make up their own share; the rest follows the counts after the second word alone, and what these leave
    follows ``lower``. ``pairs`` are the second and third words with their counts, if ``grams`` don't hold all of them.
    """

    def __init__(self, grams: list[np.ndarray], counts: np.ndarray, lower: np.ndarray, pairs: list[np.ndarray] | None = None):
        first, second, third = (one.astype(np.int64) for one in grams)
        self.lower = lower
        seconds, thirds, pair_counts = pairs or (second, third, counts)
        self.size = len(seconds)
        if not self.size:
            return
        keys, at = numbered((seconds.astype(np.int64) << 32) | thirds)
        pair_counts, thirds = np.bincount(at, pair_counts), keys & 0xFFFFFFFF
        middles, above = numbered(keys >> 32)
        self.middle = _Level(np.zeros(len(middles), np.int64), middles, 1)
        self.pairs = _Level(above, thirds, len(middles))
        totals, kinds = np.bincount(above, pair_counts), np.bincount(above)
        rest = DISCOUNT * kinds / totals
        after_one = (pair_counts - DISCOUNT) / totals[above] + rest[above] * lower[thirds]
        self.pair_rest, self.pair_seen = _quantised(np.log10(rest)), _quantised(np.log10(after_one))

        self.grams_size = len(first)
        if not self.grams_size:
            return
        at = np.searchsorted(keys, (second << 32) | third) if pairs else at
        self.grams = _Level(at, first, len(keys))
        bits = int(first.max()).bit_length()
        contexts, within = numbered((above[at] << bits) | first)
        self.contexts = _Level(contexts >> bits, contexts & ((1 << bits) - 1), len(middles))
        totals, kinds = np.bincount(within, counts), np.bincount(within)
        rest = DISCOUNT * kinds / totals
        self.rest = _quantised(np.log10(rest))
        self.seen = _quantised(np.log10((counts - DISCOUNT) / totals[within] + rest[within] * after_one[at]))

    def log10(self, grams: list[np.ndarray]) -> np.ndarray:
        """Logarithm of each gram's last word's probability after the other two; fastest for grams in the trie's order."""
        parts = range(0, len(grams[0]), LOOKED_UP)
        return np.concatenate([np.zeros(0), *(self._log10(*(one[at : at + LOOKED_UP] for one in grams)) for at in parts)])

    def _log10(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        result = np.log10(self.lower[third])
        if not self.size:
            return result
        middle = _find_runs(self.middle, np.zeros(len(second), np.int64), second)
        left = np.flatnonzero(middle >= 0)
        middle = middle[left]
        pair = _find_runs(self.pairs, middle, third[left])
        result[left] = np.where(pair >= 0, self.pair_seen[pair] / -LOG_STEPS, result[left] - self.pair_rest[middle] / LOG_STEPS)
        if not self.grams_size:
            return result
        leaf, known = np.full(len(left), -1), pair >= 0
        leaf[known] = self.grams.find(pair[known], first[left[known]])
        seen = leaf >= 0
        result[left[seen]] = self.seen[leaf[seen]] / -LOG_STEPS
        left, middle = left[~seen], middle[~seen]
        context = self.contexts.find(middle, first[left])
        found = context >= 0
        result[left[found]] -= self.rest[context[found]] / LOG_STEPS
        return result
