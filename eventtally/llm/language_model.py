"""Scoring texts by an n-gram model that is learned from all training texts.

The model predicts each word from the two before it. Every training word counts as itself, however rare. One share is
left for all words that training never saw, so the probabilities of what may follow add up to 1 at most.

Word sequences are sent to shards by their middle word. A shard numbers its own words, builds a trie of its part of the
training texts, looks up all sequences sent to it and adds up the results per text. How often its words occur in all
training texts reaches it by a join. A middle word with too many entries for one shard is cut into slices by the word
before it, and by text where that is as frequent: what a slice can't count itself is counted first and sent to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm.arrow_groups import whole_groups
from eventtally.llm.ngram_trie import NgramTrie, ascending, distinct, numbered
from eventtally.llm.text_hashing import hash_words, mix, text_slices
from eventtally.session import checkpoint_root, stored

# Stands for the words before a text.
_START = np.uint64(0x2545F4914F6CDD1D)
# Stands after the last word of every text.
_END = np.uint64(0x5851F42D4C957F2D)
# Tokens in a shard, on average, and entries of a single middle word in one shard.
SHARD_TOKENS = 400_000
CONTEXT_ENTRIES = 1_000_000
# At most this many words are known to all tasks: those that are cut into slices, and those that have short numbers.
MOST_CUT_WORDS, MOST_NUMBERED_WORDS = 1 << 22, 1 << 18
# Bytes of text whose words are counted in one bucket.
BUCKET_BYTES = 16 << 20
# Words that a task counts before it passes the counts on.
COUNTED_WORDS = 2_000_000
# Sequences whose shards are found at a time, which takes little memory.
DEALT = 1 << 16
# Added to the count of each word, seen or not, in the plain model for comparison.
PLAIN = 0.1
_UNSEEN = 0.75
# What the shards find out about each text, and how many texts' sums a task holds before it passes them on.
SUMS = ("id", "n_tokens", "n_known", "plain", "score")
SHARD_SUMS = 1_000_000
# What a row sent to a shard holds: texts' sequences, counts of words, and counts of sequences and pairs for slices.
TEXTS, WORDS, GRAMS, PAIRS = range(4)
SENT = "shard long, kind long, keys binary, counts binary, codes binary, ids binary, numbers binary"


@dataclass(frozen=True)
class Corpus:
    """Size of the training texts, and the words with more than ``most`` entries with their counts.

    ``numbered`` holds the hashes of frequent words, in order; they are sent as their places in it.
    """

    hashes: np.ndarray
    counts: np.ndarray
    numbered: np.ndarray
    tokens: int
    words: int
    shards: int
    most: int

    def slices(self, words: np.ndarray) -> np.ndarray:
        """How many slices the entries of each middle word are cut into."""
        if not len(self.hashes):
            return np.ones(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, -(-self.counts[at] // self.most), 1)

    def shard(self, first: np.ndarray, second: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Shard of a sequence by its first two words; where both are cut, ``turn`` chooses among several."""
        key = second
        if len(self.hashes):
            slices = self.slices(second).astype(np.uint64)
            both = np.minimum(slices, self.slices(first).astype(np.uint64))
            key = key + (mix(first) % slices + turn % both) % slices
        return (mix(key) % np.uint64(self.shards)).astype(np.int64)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Places of the frequent words, and -1 for rare ones."""
        at = np.minimum(np.searchsorted(self.numbered, words), len(self.numbered) - 1)
        return np.where(self.numbered[at] == words, at, -1)

    @staticmethod
    def packed_words(words: np.ndarray, numbers: np.ndarray) -> tuple[bytes, bytes]:
        """Distinct hashes in ascending order in few bytes: those of rare words, and the places of the frequent ones."""
        known = numbers >= 0
        return _packed_hashes(words[~known]), _packed(np.diff(numbers[known], prepend=0).astype(np.uint32))

    def unpacked_words(self, rare: bytes, numbers: bytes) -> np.ndarray:
        places = np.cumsum(_unpacked(numbers, np.uint32), dtype=np.int64)
        return np.sort(np.concatenate([_unpacked_hashes(rare), self.numbered[places]]))

    def slice_shard(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Shard of a middle word's slice."""
        return (mix(words + at.astype(np.uint64)) % np.uint64(self.shards)).astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes of numbers, the first byte of each, then the second of each and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed_hashes(values: np.ndarray) -> bytes:
    """Compressed bytes of numbers in ascending order."""
    return _packed(np.diff(values, prepend=np.uint64(0)))


def _unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and text ends, and the place at which each text begins."""
    words = hash_words(texts)
    hashes = np.full(len(words.hashes) + len(texts), _END)
    hashes[np.arange(len(words.hashes)) + words.owners()] = words.hashes
    return hashes, words.first + np.arange(len(words.first))


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    keys, order = ascending(keys)
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[firsts], np.add.reduceat(counts[order], firsts) if len(firsts) else counts[:0]


def _contexts(tokens: np.ndarray, first: np.ndarray, start: np.generic = _START) -> tuple[np.ndarray, np.ndarray]:
    """The second and the first word before each token; ``start`` stands before a text."""
    before = np.append(start, tokens)[:-1]
    before[first[:-1]] = start
    earlier = np.append(start, before)[:-1]
    earlier[first[:-1]] = start
    return earlier, before


def _distinct(words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a word and a small number."""
    kinds, at = numbered(words)
    pairs = distinct((at << 32) | values)
    return kinds[pairs >> 32], pairs & 0xFFFFFFFF


def _in_buckets(keys: np.ndarray, values: np.ndarray, buckets: int, asks: bool) -> pa.RecordBatch:
    """One row per bucket of words."""
    found, parts = _by_shard((keys % np.uint64(buckets)).astype(np.int64))
    columns = [pa.array([pack(one[own]) for own in parts[: len(found)]], pa.binary()) for pack, one in ((_packed_hashes, keys), (_packed, values))]
    return pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), asks)), *columns], ["bucket", "asks", "hashes", "values"])


def _joined(group: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpacked(one, kind) for one in group.column(name).to_pylist())])


def _joined_hashes(group: pa.Table, name: str = "hashes") -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(_unpacked_hashes, group.column(name).to_pylist())])


def count_words(texts: DataFrame, buckets: int, context_entries: int) -> tuple[DataFrame, Corpus]:
    """Counts of every word of the training rows of ``texts (text, train)`` in buckets by hash, and their summary.

    Words with more than ``context_entries`` are to be cut into slices; in very large corpora, only so many of them that
    all tasks can know them.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in text_slices(batches, "text"):
            hashes, _ = _tokens(batch.column("text"))
            parts.append(np.unique(hashes, return_counts=True))
            size += len(parts[-1][0])
            if size > COUNTED_WORDS:
                yield _in_buckets(*_sums(*map(np.concatenate, zip(*parts))), buckets, False)
                parts, size = [], 0
        if parts:
            yield _in_buckets(*_sums(*map(np.concatenate, zip(*parts))), buckets, False)

    def summed(group: pa.Table) -> pa.Table:
        keys, counts = _sums(_joined_hashes(group), _joined(group, "values", np.int64))
        row = [group.column("bucket")[0].as_py(), False, _packed_hashes(keys), _packed(counts), int(counts.sum()), len(keys)]
        return pa.table([pa.array([one]) for one in row], names=["bucket", "asks", "hashes", "values", "tokens", "words"])

    checkpoint_root(texts.sparkSession)
    parts = texts.where("train").select("text").mapInArrow(counted, "bucket long, asks boolean, hashes binary, values binary")
    fields = "bucket long, asks boolean, hashes binary, values binary, tokens long, words long"
    words = stored(parts.groupBy("bucket").applyInArrow(summed, fields))
    tokens, kinds = (one or 0 for one in words.agg(F.sum("tokens"), F.sum("words")).first())
    most, often = max(context_entries, tokens // MOST_CUT_WORDS), tokens // MOST_NUMBERED_WORDS

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = _unpacked_hashes(row["hashes"]), _unpacked(row["values"], np.int64)
                kept = counts > min(most, often)
                yield pa.RecordBatch.from_arrays([pa.array(keys[kept].view(np.int64)), pa.array(counts[kept])], ["hash", "n"])

    found = words.select("hashes", "values").mapInArrow(frequent, "hash long, n long").toArrow()
    hashes, counts = found.column("hash").to_numpy().view(np.uint64), found.column("n").to_numpy()
    numbered = np.unique(np.append(hashes[counts > often], [_START, _END]))
    cut = counts > most
    hashes, counts = hashes[cut], counts[cut]
    ends = counts[hashes == _END]  # every text has one end and one beginning
    hashes, counts = np.append(hashes, np.full(len(ends), _START)), np.append(counts, ends)
    order = np.argsort(hashes)
    summary = Corpus(hashes[order], counts[order], numbered, tokens, kinds, max(1, -(-tokens // SHARD_TOKENS)), most)
    return words.select("bucket", "asks", "hashes", "values"), summary


def _by_shard(shard: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct shards, and the places of each one's entries."""
    small = shard.astype(np.min_scalar_type(int(shard.max(initial=0))))
    order = np.argsort(small, kind="stable")
    small = small[order]
    starts = np.flatnonzero(np.append(True, small[1:] != small[:-1])[: len(small)])
    return shard[order[starts]], np.split(order, starts[1:])


def _by_text(owners: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct owners, and the sum of each of ``values`` for them."""
    kinds, at = np.unique(owners, return_inverse=True)
    return kinds, *(np.bincount(at, one, len(kinds)) for one in values)


def score_texts(
    texts: DataFrame, train: Column, *, id_column: str = "doc_id", text_column: str = "text", context_entries: int = CONTEXT_ENTRIES
) -> DataFrame:
    """Score every row of ``texts`` by what the rows that meet ``train`` teach.

    Returns ``(<id_column>, n_tokens, n_known, train_tokens, plain_score, score)``: tokens are the text's words and one
    end, known ones occur in training, ``score`` is the log10 of the text's probability and ``plain_score`` that of a
    model of single words with 0.1 added to each count. Ids are long integers. Null texts count as empty and have an end
    only. Rows that share an id, or have none, are summed into one. Other columns are not read. Middle words that may have
    more than ``context_entries`` are cut into slices, which changes no score.
    """
    rows = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    buckets = max(64, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES)
    words, corpus = count_words(rows, buckets, context_entries)
    shared = texts.sparkSession.sparkContext.broadcast(corpus)

    def sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """The three words of each sequence, its shard, and the place at which each text begins."""
        hashes, first = _tokens(batch.column("text"))
        ids = batch.column("id").fill_null(-(1 << 63)).to_numpy()
        turn = mix(np.add.reduceat(hashes, first[:-1]) + ids.view(np.uint64))  # by text, for rows without ids
        turn = np.repeat(turn, np.diff(first))
        earlier, before = _contexts(hashes, first)
        shard = np.zeros(len(hashes), np.uint32)
        for part in (slice(at, at + DEALT) for at in range(0, len(hashes), DEALT)):
            shard[part] = shared.value.shard(earlier[part], before[part], turn[part])
        return earlier, before, hashes, shard, first

    def sent_row(shard: int, kind: int, *values: np.ndarray) -> list:
        return [shard, kind, *map(_packed, values), *[b""] * (5 - len(values))]

    def sent_rows(rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
        columns = list(zip(*rows)) or [[]] * 7
        return pa.RecordBatch.from_arrays([pa.array(one, kind) for one, kind in zip(columns, kinds)], names)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per shard: its words, each sequence as places among them, and the texts with their numbers of sequences."""
        for batch in text_slices(batches, "text", 16 << 20):
            hashes, shard, first = sequences(batch)[2:]
            kinds, tokens = numbered(np.append(hashes, _START))
            del hashes
            tokens, numbers = tokens.astype(np.uint32), shared.value.numbers(kinds)
            grams, places = (*_contexts(tokens[:-1], first, tokens[-1]), tokens[:-1]), np.zeros(len(kinds), np.uint32)
            owners = np.repeat(np.arange(batch.num_rows), np.diff(first))
            ids = batch.column("id").fill_null(-(1 << 63)).to_numpy()
            trained = batch.column("train").to_numpy(zero_copy_only=False)
            found, parts = _by_shard(shard)
            rows = []
            for home, own in zip(found.tolist(), parts):
                sent = np.concatenate([one[own] for one in grams])
                words = distinct(sent)
                places[words] = np.arange(len(words))
                texts, sizes = np.unique(owners[own], return_counts=True)
                rare, frequent = Corpus.packed_words(kinds[words], numbers[words])
                others = map(_packed, (sizes * 2 + trained[texts], places[sent], np.diff(ids[texts], prepend=0)))
                rows.append([home, TEXTS, rare, *others, frequent])
            yield sent_rows(rows)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words whose counts each shard needs; those of the most frequent words are known everywhere."""
        parts, size = [], 0
        for batch in text_slices(batches, "text", 16 << 20):
            hashes, shard = sequences(batch)[2:4]
            rare = shared.value.slices(hashes) == 1
            parts.append(_distinct(hashes[rare], shard[rare]))
            size += len(parts[-1][0])
            if size > COUNTED_WORDS:
                yield _in_buckets(*_distinct(*map(np.concatenate, zip(*parts))), buckets, True)
                parts, size = [], 0
        if parts:
            yield _in_buckets(*_distinct(*map(np.concatenate, zip(*parts))), buckets, True)

    def answered(group: pa.Table) -> pa.Table:
        known, asks = group.filter(pc.invert(group.column("asks"))), group.filter(group.column("asks"))
        keys, counts = _joined_hashes(known), _joined(known, "values", np.int64)
        wanted, shard = _distinct(_joined_hashes(asks), _joined(asks, "values", np.int64))
        at = np.searchsorted(keys, wanted)
        seen = np.append(keys, np.uint64(0))[at] == wanted
        seen &= at < len(keys)
        wanted, shard, counts = wanted[seen], shard[seen], counts[at[seen]]
        found, parts = _by_shard(shard)
        return pa.Table.from_batches([sent_rows([sent_row(home, WORDS, wanted[own], counts[own]) for home, own in zip(found.tolist(), parts)])])

    def cut_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the pairs whose first word is cut into slices, and of the sequences that are cut by text."""
        for batch in text_slices(batches, "text", 8 << 20):
            earlier, before, hashes, _, _ = sequences(batch)
            slices = shared.value.slices(before)
            both = np.minimum(slices, shared.value.slices(earlier))
            for kind, kept in ((PAIRS, slices > 1), (GRAMS, both > 1)):
                first = earlier[kept] if kind == GRAMS else np.zeros(kept.sum(), np.uint64)
                columns = [one.view(np.int64) for one in (first, before[kept], hashes[kept])]
                table = pa.table([np.full(len(first), kind), *columns], names=["kind", "first", "second", "third"])
                yield from table.group_by(table.column_names).aggregate([([], "count_all")]).rename_columns([*table.column_names, "n"]).to_batches()

    def for_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, *grams, counts = (batch.column(name).to_numpy() for name in ("kind", "first", "second", "third", "n"))
            first, second, third = (one.view(np.uint64) for one in grams)
            slices = shared.value.slices(second)
            needed = np.where(kind == GRAMS, np.minimum(slices, shared.value.slices(first)), slices)
            row = np.repeat(np.arange(len(kind)), needed)
            turn = np.arange(len(row)) - np.repeat(np.cumsum(needed) - needed, needed)
            start = np.where(kind == GRAMS, (mix(first) % slices.astype(np.uint64)).astype(np.int64), 0)
            shard = shared.value.slice_shard(second[row], (start[row] + turn) % slices[row])
            rows = []
            for one in (PAIRS, GRAMS):
                chosen = np.flatnonzero(kind[row] == one)
                found, parts = _by_shard(shard[chosen])
                for home, own in zip(found.tolist(), parts):
                    at = np.unique(row[chosen[own]])  # several slices may be in one shard
                    rows.append(sent_row(home, one, np.concatenate([first[at], second[at], third[at]]), counts[at]))
            yield sent_rows(rows)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores of whole shards, added up per text and packed by the text's home before they are sent on."""
        homes, results, size = max(1, shared.value.shards // 4), [], 0

        def packed() -> pa.RecordBatch:
            ids, *sums = _by_text(*(np.concatenate(one) for one in zip(*results)))
            home = (mix(ids.view(np.uint64)) % np.uint64(homes)).astype(np.int64)
            order = np.argsort(home, kind="stable")
            found, starts = np.unique(home[order], return_index=True)
            ends = np.append(starts[1:], len(order))
            columns = [[_packed_hashes(ids.view(np.uint64)[order[a:b]]) for a, b in zip(starts, ends)]]
            columns += [[_packed(one[order[a:b]]) for a, b in zip(starts, ends)] for one in sums]
            return pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(one, pa.binary()) for one in columns)], ["home", *SUMS])

        for shard in whole_groups(batches, "shard"):
            results.append(shard_scores(shard))
            size += len(results[-1][0])
            if size > SHARD_SUMS:
                yield packed()
                results, size = [], 0
        if results:
            yield packed()

    def shard_scores(group: pa.Table) -> tuple[np.ndarray, ...]:
        corpus = shared.value
        texts, counted, cut, pairs = (group.filter(pc.equal(group.column("kind"), kind)) for kind in (TEXTS, WORDS, GRAMS, PAIRS))
        if not texts.num_rows:
            return np.zeros(0, np.int64), *np.zeros((4, 0))
        held = [corpus.unpacked_words(*one) for one in zip(texts.column("keys").to_pylist(), texts.column("numbers").to_pylist())]
        sent = [[_unpacked(row, np.uint64).reshape(3, -1) for row in one.column("keys").to_pylist()] for one in (cut, pairs)]
        words = distinct(np.concatenate([*held, *(one.ravel() for rows in sent for one in rows)]))
        codes = [np.searchsorted(words, one).astype(np.uint32)[_unpacked(row.as_py(), np.uint32)].reshape(3, -1) for one, row in zip(held, texts.column("codes"))]
        first, second, third = np.concatenate(codes, 1)
        sizes = _joined(texts, "counts", np.int64)
        ids = np.concatenate([np.cumsum(_unpacked(one, np.int64)) for one in texts.column("ids").to_pylist()])
        del held, codes

        counts = np.zeros(len(words))
        for keys, found in ((_joined(counted, "keys", np.uint64), _joined(counted, "counts", np.int64)), (corpus.hashes, corpus.counts)):
            at = np.minimum(np.searchsorted(words, keys), len(words) - 1)
            own = words[at] == keys
            counts[at[own]] = found[own]
        lower = np.where(counts > 0, counts - _UNSEEN, _UNSEEN * corpus.words + 1) / (corpus.tokens + 1)

        bits = len(words).bit_length()
        ends, at = numbered((second.astype(np.int64) << bits) | third)
        del second
        at <<= bits
        at |= first
        grams, at = numbered(at)
        at = at.astype(np.uint32)
        ends, first = ends[grams >> bits], grams & ((1 << bits) - 1)
        second, last = ends >> bits, ends & ((1 << bits) - 1)
        trained = np.bincount(at, np.repeat(sizes & 1, sizes >> 1), len(grams)).astype(np.int64)
        learned, known_pairs = (first, second, last, trained), None
        if len(corpus.hashes):
            slices = corpus.slices(words)
            own = np.minimum(slices[first], slices[second]) == 1  # the others' counts come from all texts
            grams, numbers = [], [(first[own], second[own], last[own], trained[own])]
            for rows, table in zip(sent, (cut, pairs)):
                keys = np.concatenate([np.zeros((3, 0), np.uint64), *rows], 1)
                grams.append((*np.searchsorted(words, keys), _joined(table, "counts", np.int64)))
            learned = [np.concatenate(one) for one in zip(*numbers, grams[0])]
            order = np.lexsort([learned[0], learned[2], learned[1]])
            learned = [one[order] for one in learned]
            whole = slices[learned[1]] == 1
            whole &= learned[3] > 0
            known_pairs = [np.concatenate(one) for one in zip([one[whole] for one in learned[1:]], grams[1][1:])]
        seen = learned[3] > 0
        trie = NgramTrie([one[seen] for one in learned[:3]], learned[3][seen], lower, known_pairs)
        score = trie.log10([first, second, last])[at]
        starts = np.cumsum(sizes >> 1) - (sizes >> 1)
        sums = [np.add.reduceat(one, starts) for one in ((counts > 0)[third].astype(float), np.log10(counts + PLAIN)[third], score)]
        return _by_text(ids, sizes >> 1, *sums)

    def added(group: pa.Table) -> pa.Table:
        values = [_joined_hashes(group, "id").view(np.int64), *(_joined(group, name, float) for name in SUMS[1:])]
        return pa.table(dict(zip(SUMS, _by_text(*values))))

    names = [field.split()[0] for field in SENT.split(", ")]
    asks = rows.mapInArrow(asked, "bucket long, asks boolean, hashes binary, values binary")
    sent = rows.mapInArrow(dealt, SENT).unionByName(words.unionByName(asks).groupBy("bucket").applyInArrow(answered, SENT))
    if len(corpus.hashes):
        counts = rows.where("train").mapInArrow(cut_sequences, "kind long, first long, second long, third long, n long")
        counts = counts.groupBy("kind", "first", "second", "third").agg(F.sum("n").alias("n"))
        sent = sent.unionByName(counts.mapInArrow(for_slices, SENT))
    sums = sent.repartition("shard").sortWithinPartitions("shard")
    sums = sums.mapInArrow(scored, "home long, " + ", ".join(f"{name} binary" for name in SUMS))
    total = sums.groupBy("home").applyInArrow(added, "id long, " + ", ".join(f"{name} double" for name in SUMS[1:]))
    scale = float(np.log10(corpus.tokens + PLAIN * (corpus.words + 1)))
    return total.select(
        F.when(F.col("id") != -(1 << 63), F.col("id")).alias(id_column),
        F.round("n_tokens").cast("long").alias("n_tokens"),
        F.round("n_known").cast("long").alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.col("plain") - F.col("n_tokens") * scale).alias("plain_score"),
        "score",
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that a tenth of them, chosen by a checksum of their ids, is held out of."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(documents, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("plain_score").alias("base_score"),
        "score",
    )
