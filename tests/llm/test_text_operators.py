"""Operators on single texts, against brute-force versions over small rows made up for these tests."""

import os
import re
import tracemalloc
from collections import Counter, defaultdict
from math import log10

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventtally.llm.bpe_encoding import WordEncoder, encode_texts
from eventtally.llm import membership
from eventtally.llm.exact_dedup import DUPLICATES_SQL, drop_exact_duplicates, find_exact_duplicates
from eventtally.llm.language_model import score_texts
from eventtally.llm.membership import may_be_in, without_ids
from eventtally.llm.near_duplicates import STAGES, THRESHOLD, TOLERANCE, drop_near_duplicates, in_blocks, least_matches, minhash, near_duplicate_classes, one_byte
from eventtally.llm.ngram_trie import EliasFano, NgramTrie, distinct, numbered
from eventtally.llm.sequence_packing import Limits, Packer, Piece, pack_texts
from eventtally.llm.simhash import RADIUS, fingerprints, key_blocks, near_counts, near_fingerprints
from eventtally.llm.surrogates import replace_personal_data
from eventtally.llm.text_hashing import hash_words, mix
from eventtally.llm.toxicity_chain import drop_toxic, fit_chain, labelled_sample, score_texts as score_toxicity

SCHEMA = "doc_id long, text string, class_id string, ids string"  # the last two clash with names of results
LONG = " ".join(f"word{k}" for k in range(6000))
ODD = [
    (1, "one two three four five six", None, "x"),
    (2, "one  two\tthree four five six", None, None),
    (3, None, "a", None),
    (4, "", None, None),
    (5, LONG, None, None),
    (6, LONG + " end", None, None),
    (7, "y" * 20_000, None, None),
    (7, "y" * 20_000, None, None),
    (None, "a row without an id", None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_words_hash_alike_across_slices():
    found = hash_words(pa.array(["The cat", None, "the CAT", "x" * 700_000 + " the"]))
    assert found.first.tolist() == [0, 2, 2, 4, 6]
    assert found.hashes[:2].tolist() == found.hashes[2:4].tolist() and found.hashes[0] == found.hashes[5]


def test_exact_duplicates(odd, empty):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_exact_duplicates(odd, digest_all=True).collect()}
    assert {(1, 1, 2, True), (2, 1, 2, False), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 1, True), (7, 7, 2, True)} < rows
    assert (None, None, 1, True) in rows
    kept = drop_exact_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == 7
    assert find_exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("leaf", [16, 4096])
def test_word_encoding_equals_the_library(leaf):
    library, encoder = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), WordEncoder(tokenizer("word_bpe_49k.json"), leaf)
    random = np.random.default_rng(leaf)
    alphabets = ["ab", "aeiouthn", "日本語", "éèç", "'stdmrevl", "<|>", "  \n\x1d\x85", "İΣσς", "0123", '!"$-']
    for size in (0, 3, 60, 400):
        for _ in range(60):
            letters = "".join(random.choice(alphabets, 2))
            text = "".join(random.choice(list(letters), size)) + "<|endoftext|>" * int(random.integers(0, 30) == 0)
            assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoded_rows_decode_as_the_library_does(odd, empty):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = encode_texts(odd, tokenizer("word_bpe_49k.json")).collect()
    texts = {row[0]: row[1] or "" for row in ODD}
    assert len(rows) == len(ODD)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert encode_texts(empty, tokenizer("word_bpe_49k.json")).count() == 0


def test_packed_pieces_hold_every_token_once(odd, empty):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = pack_texts(odd.where("doc_id < 7"), tokenizer("byte_bpe_50k.json")).collect()
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for row in rows:
        pieces[row.doc_id][row.start] = np.frombuffer(row.ids, "<u4").tolist()
        sequences[row.sequence_id][row.offset] = row.length
    for doc_id, text, *_ in ODD[:6]:
        joined = [i for _, part in sorted(pieces[doc_id].items()) for i in part]
        assert joined == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        assert sorted(parts) == [sum(n for at, n in parts.items() if at < offset) for offset in sorted(parts)]
        assert sum(parts.values()) <= 2048
    assert pack_texts(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_packer_respects_every_limit():
    random, limits = np.random.default_rng(1), Limits(tokens=100, segments=4, loss_tokens=60)
    packer, found, total = Packer(limits, waiting=30), [], 0
    for k in range(400):
        size = int(random.integers(1, 150))
        total += size
        found += packer.add(Piece(k, 0, np.arange(size, dtype=np.uint32), int(random.integers(0, size + 1)), size))
    found += packer.finish()
    assert sum(len(piece.ids) for pieces in found for piece in pieces) == total
    for pieces in found:
        assert len(pieces) <= 4 and sum(len(piece.ids) for piece in pieces) <= 100
        assert sum(len(piece.ids) - piece.prompt for piece in pieces) <= 60


def test_near_duplicates_equal_all_pairs(spark, odd, empty, monkeypatch):
    random = np.random.default_rng(3)
    words, texts = [f"w{k}" for k in range(500)], {}
    for group in range(12):
        base = list(random.choice(words, 80))
        for copy in range(int(random.integers(1, 9))):
            changed = [*base]
            for at in random.integers(0, 80, copy % 4):
                changed[at] = "changed"
            texts[len(texts)] = " ".join(changed)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    links = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    classes = {}
    for i in sets:
        reached, waiting = {i}, [i]
        while waiting:
            waiting += (new := links[waiting.pop()] - reached)
            reached |= new
        classes[i] = min(reached)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr("eventtally.llm.near_duplicates.BLOCK_ROWS", 3)  # so that groups are cut into blocks
    monkeypatch.setattr("eventtally.llm.near_duplicates.in_blocks.__defaults__", (3,))
    found = {row.doc_id: (row.class_id, row.links) for row in near_duplicate_classes(frame).collect()}
    assert found == {i: (classes[i], len(links[i])) for i in sets}

    rows = {(r.doc_id, r.class_id, r.links) for r in near_duplicate_classes(odd).collect()}
    assert {(1, 1, 1), (2, 1, 1), (3, 3, 1), (4, 3, 1), (5, 5, 1), (6, 5, 1), (None, None, 0)} <= rows
    assert drop_near_duplicates(odd).columns == odd.columns
    assert near_duplicate_classes(empty).count() == 0


def test_unrelated_long_texts_are_dropped_early():
    values, _ = minhash(pa.array([" ".join(f"{name}{k}" for k in range(2000)) for name in "abcdef"]))
    first = one_byte(values)[:, : STAGES[0]]
    least = least_matches(STAGES[0], THRESHOLD, TOLERANCE)
    assert all((first[i] == first[j]).sum() < least for i in range(6) for j in range(i))


@pytest.mark.parametrize("block_rows", [3000, 7])
def test_fingerprints_and_their_neighbours(spark, monkeypatch, block_rows):
    monkeypatch.setattr("eventtally.llm.near_duplicates.in_blocks.__defaults__", (block_rows,))
    monkeypatch.setattr("eventtally.llm.simhash.PAIRS_AT_ONCE", block_rows)
    one, same, other, none = fingerprints(pa.array([LONG, LONG, "something else altogether", None]))
    assert one == same != other and none == "0" * 32
    random = np.random.default_rng(2)
    numbers = [int.from_bytes(random.bytes(16)) for _ in range(40)]
    numbers += [n ^ sum(1 << int(b) for b in random.choice(128, k, False)) for n in numbers for k in (1, 3, 4, 8, 9)]
    wanted = {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in numbers for b in numbers if a < b and (a ^ b).bit_count() <= 8}
    frame = spark.createDataFrame([(f"{n:032x}",) for n in numbers], "fingerprint string")
    assert {tuple(row) for row in near_fingerprints(frame).collect()} == wanted
    assert {tuple(row) for row in near_fingerprints(frame, 3).collect()} == {pair for pair in wanted if pair[2] <= 3}
    copies = Counter({f"{n:032x}": 1 + n % 3 for n in numbers})
    near = Counter(copies)
    for a, b, _ in wanted:
        near[a] += copies[b]
        near[b] += copies[a]
    frame = spark.createDataFrame([(one,) for one in copies.elements()] + [(None,)], "fingerprint string")
    assert {tuple(row) for row in near_counts(frame).collect()} == {(one, copies[one], near[one]) for one in copies}
    assert near_counts(frame.limit(0)).count() == near_fingerprints(frame.limit(0)).count() == 0


def test_groups_that_were_counted_before_are_dealt_alike(spark):
    rows = spark.createDataFrame([(n, n % 7 if n < 90 else n) for n in range(100)] + [(100, None), (101, None)], "id long, key long")
    sizes = rows.groupBy("key").count().where("count > 1").withColumnRenamed("count", "rows")
    counted, given = in_blocks(rows, "key", 5), in_blocks(rows, "key", 5, sizes=sizes)
    assert sorted(map(tuple, given.collect())) == sorted(map(tuple, counted.collect())) != []


def test_fingerprint_bits_follow_the_weighted_votes_of_distinct_terms():
    def plain(text):
        terms = Counter(hash_words(pa.array([text], pa.string())).runs(5).hashes.tolist())
        bits = ""
        for part in (1, 2):
            hashes = {term: int(mix(np.array([term], np.uint64) + np.uint64(part))[0]).to_bytes(8, "little") for term in terms}
            for bit in range(64):
                votes = [(1 + np.log2(n)) * (1 if hashes[term][bit // 8] >> (7 - bit % 8) & 1 else -1) for term, n in terms.items()]
                bits += "1" if sum(votes) > 1e-9 else "0"
        return f"{int(bits, 2):032x}"

    # Terms are repeated 1, 2 or 4 times, so that ties are exact.
    texts = ["", None, "One", " \t", "a b c d e f g h", LONG, "a b c d e " * 2, "x y z v w " * 4 + "end", None, LONG + " more"]
    assert fingerprints(pa.array(texts, pa.string())) == [plain(text) for text in texts]
    assert fingerprints(pa.array([], pa.string())) == []


def test_voting_takes_little_more_memory_than_hashing():
    texts, peaks = pa.array([" ".join(f"w{k}" for k in range(300_000))]), []
    for work in (lambda: hash_words(texts).runs(5), lambda: fingerprints(texts)):
        tracemalloc.start()
        work()
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]


def test_most_texts_with_one_word_changed_are_neighbours():
    texts = [[f"w{k}.{n}" for n in range(500)] for k in range(100)]
    edited = [[*text[:250], "changed", *text[251:]] for text in texts]
    found = [[int(one, 16) for one in fingerprints(pa.array(map(" ".join, side)))] for side in (texts, edited)]
    assert sum((a ^ b).bit_count() <= RADIUS for a, b in zip(*found)) > 80


def test_elias_fano_reads_and_finds():
    random = np.random.default_rng(4)
    for size, top in ((1, 0), (7, 3), (1000, 10), (1000, 1 << 40), (300, 300)):
        values = np.sort(random.integers(0, top + 1, size)).astype(np.uint64)
        wanted = np.append(random.integers(0, top + 3, 500), [0, top, top + 9]).astype(np.uint64)
        packed = EliasFano(values)
        assert (packed[np.arange(size)] == values).all()
        assert (packed.successor(wanted) == np.searchsorted(values, wanted)).all()


def test_trie_probabilities_add_up():
    random = np.random.default_rng(5)
    counts = Counter(map(tuple, random.integers(0, 9, (500, 3)).tolist()))
    grams = sorted(counts, key=lambda gram: (gram[1], gram[2], gram[0]))
    trie = NgramTrie(list(np.array(grams).T), np.array([counts[gram] for gram in grams]), np.full(10, 0.1))
    for context in range(10):
        total = (10 ** trie.log10([np.full(10, context), np.full(10, 3), np.arange(10)])).sum()
        assert 0.99 < total <= 1 + 1e-9


def test_new_sequences_are_scored_by_their_word_pair():
    trie = NgramTrie([np.array([0, 1]), np.array([2, 2]), np.array([3, 3])], np.array([5, 5]), np.full(6, 1 / 6))
    known, other = trie.log10([np.array([4, 4]), np.array([2, 2]), np.array([3, 5])])
    assert known > log10(0.9) and other < log10(0.1)


def test_numbers_are_told_apart_by_all_their_bits():
    random = np.random.default_rng(8)
    alike = np.uint64(1 << 63) + random.integers(0, 50, 3000).astype(np.uint64)
    for values in (alike, random.integers(0, 1 << 62, 3000), random.integers(0, 900, 3000), np.arange(5) // 2, np.zeros(0, np.int64)):
        kinds, places = np.unique(values, return_inverse=True)
        found, at = numbered(values)
        assert found.tolist() == distinct(values).tolist() == kinds.tolist()
        assert at.tolist() == places.tolist()


def test_sequences_in_order_are_looked_up_with_few_reads(monkeypatch):
    random = np.random.default_rng(9)
    grams, counts = np.unique(random.zipf(1.3, (60_000, 3)) % 5000, axis=0, return_counts=True)
    asked = np.concatenate([grams, random.integers(0, 5000, (9000, 3))])
    grams, counts = grams[order := np.lexsort(grams.T[[0, 2, 1]])], counts[order]
    asked = asked[np.lexsort(asked.T[[0, 2, 1]])]
    trie = NgramTrie(list(grams.T), counts, np.full(5000, 1 / 5000))
    read, low = [], EliasFano._low
    monkeypatch.setattr(EliasFano, "_low", lambda self, at: read.append(len(at)) or low(self, at))
    found = trie.log10(list(asked.T))
    assert sum(read) < 10 * len(asked)
    few = random.permutation(len(asked))[:300]  # far apart, so each is searched for
    assert found[few].tolist() == trie.log10(list(asked[few].T)).tolist()


def test_language_model_counts_and_plain_score(spark, odd, empty, monkeypatch):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    texts = {k: f"The cat {k % 5} sat\non the mat{'!' * (k % 3)}" for k in range(60)} | {60: "", 61: "unseen words"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = score_texts(frame, F.col("doc_id") % 7 != 5).collect()
    words = {k: [*re.findall(r"[^\x20\x09-\x0D]+", text.lower()), None] for k, text in texts.items()}
    counts = Counter(word for k in words if k % 7 != 5 for word in words[k])
    scale = counts.total() + 0.1 * (len(counts) + 1)
    assert len(found) == len(texts)
    for row in found:
        own = words[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), counts.total())
        assert row.plain_score == pytest.approx(sum(log10((counts[w] + 0.1) / scale) for w in own))
        assert row.score <= 0
    held_out = [row for row in found if row.doc_id % 7 == 5 and row.doc_id < 60]
    assert sum(row.score for row in held_out) > sum(row.plain_score for row in held_out)
    # Contexts in slices, several of them in one shard, and words in more than one bucket per shard.
    monkeypatch.setattr("eventtally.llm.language_model.SHARD_TOKENS", 100)
    spark.conf.set("spark.sql.shuffle.partitions", 130)
    try:
        cut = {row.doc_id: row for row in score_texts(frame, F.col("doc_id") % 7 != 5, context_entries=9).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    for row in found:
        assert tuple(cut[row.doc_id]) == pytest.approx(tuple(row))
    assert score_texts(odd, F.lit(True)).count() == 8  # two rows share an id
    assert score_texts(empty, F.lit(True)).count() == 0


def test_rare_words_are_told_apart(spark):
    # More words than 16 bits can number, each with a successor of its own.
    rows = [(k, " ".join(f"a{n} b{n}" for n in range(k * 1000, k * 1000 + 1000))) for k in range(70)]
    rows += [(100 + n, f"a{n} b{n}") for n in range(0, 70_000, 700)] + [(100_000 + n, f"a{n} b{(n + 1024) % 70_000}") for n in range(0, 70_000, 700)]
    found = {row.doc_id: row.score for row in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 70).collect()}
    assert all(found[100 + n] > found[100_000 + n] + 2 for n in range(0, 70_000, 700))


def test_surrogates_are_consistent_and_distinct(spark, empty):
    # Invented people, numbers and secrets.
    rows = [
        (1, "Mr. John Smith, +1 (922) 555-5862, or +1 922 555 5862, card 4111 1111 1111 1111"),
        (2, "Mr. Smith and Mrs. Anna Jones wrote to a.b@x.org; 10.2.3.4"),
        (3, None),
        (4, "version 4.0. of 2024-03-05"),
        (5, " ".join(f"user{k}@mail.org" for k in range(300))),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row for row in replace_personal_data(frame, "key").collect()}
    assert [found[k].replaced for k in range(1, 6)] == [4, 4, 0, 0, 300]
    assert found[3].text is None and found[4].text == rows[3][1]
    name, phone, again = re.fullmatch(r"Mr\. \w+ (\w+), (\+1 \(\d{3}\) \d{3}-\d{4}), or (\+1 \d{3} \d{3} \d{4}), card [\d ]{19}", found[1].text).groups()
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", again) != "19225555862"
    assert found[2].text.startswith(f"Mr. {name} and Mrs. ") and "Smith" not in found[2].text
    assert len(set(found[5].text.split())) == 300 and "mail.org" not in found[5].text
    assert replace_personal_data(empty, "key").count() == 0


def test_repeated_names_and_feminine_surnames(spark):
    # Invented people.
    rows = [
        (1, "Mr. John Smith, of Smithfield, came. Then Smith left; John's smith stayed.", "x", 5, 1),
        (2, "госпожа Анна Петрова и господин Петров. Петрова ушла.", "y", None, 2),
        (3, "Madame O'Brien met Herr Jean-Luc Meyer; Jean-Luc and O'Brien spoke.", None, 7, 3),
        (1, "Mr. John Smith, of Smithfield, came. Then Smith left; John's smith stayed.", "x", 5, 1),
        (4, "nobody", "z", 1, 4),
    ]
    # The other columns are named like what the operator works with.
    frame = spark.createDataFrame(rows, "doc_id long, text string, text_key string, written int, names int")
    result = replace_personal_data(frame, "key")
    assert result.columns == [*frame.columns, "replaced"]
    found = {row.doc_id: row for row in result.collect()}
    assert result.count() == 5 and {tuple(row)[2:5] for row in found.values()} == {row[2:] for row in rows}
    given, name = re.fullmatch(r"Mr\. (\w+) (\w+), of Smithfield, came\. Then \2 left; \1's smith stayed\.", found[1].text).groups()
    assert given != "John" and name != "Smith"
    woman, man, again = re.fullmatch(r"госпожа \w+ (\w+) и господин (\w+)\. (\w+) ушла\.", found[2].text).groups()
    assert woman == again and woman in (man, man + "а") and woman != "Петрова" and not re.search("(ов|ев|ин)$", woman)
    assert re.fullmatch(r"Madame (\w+) met Herr (\w+) \w+; \2 and \1 spoke\.", found[3].text)


def test_secrets_without_digits_are_replaced(spark):
    # Made-up secrets, in texts without a digit, an @ or a title.
    secrets = ["AKIA" + "QWERTZUIOPASDFGH", "abcdef" * 6]
    frame = spark.createDataFrame([(k, f"the key is {secret} here") for k, secret in enumerate(secrets)], "doc_id long, text string")
    found = {row.doc_id: row for row in replace_personal_data(frame, "key").collect()}
    for k, secret in enumerate(secrets):
        assert found[k].replaced == 1 and secret not in found[k].text


def test_toxicity_chain_on_texts_held_out(odd, empty):
    random = np.random.default_rng(6)
    words = [f"calm{k}" for k in range(200)]

    def sample(count):
        labels = random.integers(0, 2, (count, 2))
        texts = [" ".join([*random.choice(words, 30), *["rude"] * a, *["vile"] * b]) for a, b in labels]
        return texts, labels

    chain = fit_chain(*sample(400))
    texts, labels = sample(200)
    found = chain.probabilities(chain.held(pa.array(texts)))
    assert ((found > 0.5) == labels).mean() > 0.98
    assert score_toxicity(odd, chain).count() == len(ODD) and score_toxicity(empty, chain).count() == 0
    untrained = fit_chain([], np.zeros((0, 2)))
    assert untrained.probabilities(untrained.held(pa.array(["any", None]))).max() < 0.01


def test_toxic_rows_go_and_all_others_stay(spark):
    random = np.random.default_rng(8)
    # Invented texts; the ones called toxic hold an invented word.
    rows = [(k, " ".join(random.choice(list("abcdefghij"), 20)) + " vile" * (k % 4 == 0), "kept", k) for k in range(600)]
    rows += [(600, None, None, None), (601, "", "x", 1), (601, "", "x", 1), (None, "no id", "y", 2), (602, "vile " * 50_000, "z", 3)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic string, low_quality long").repartition(3)
    labels = [(k, 1 if k % 3 else 0, int(k % 4 == 0)) for k in range(0, 400)] + [(1, 1, 0), (7000, 1, 1), (None, 1, 1), (5, None, 0), (6, 1, None), (600, 1, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    sample, categories = labelled_sample(texts, labels, 100)
    assert len(sample) == len(categories) <= 101 and categories.shape[1] == 2 and set(np.unique(categories)) == {0, 1}
    kept = drop_toxic(texts, labels)
    assert kept.schema == texts.schema
    expected = Counter((row[0], row[2]) for row in rows if "vile" not in (row[1] or ""))
    assert Counter((row.doc_id, row.toxic) for row in kept.collect()) == expected
    assert drop_toxic(texts, labels.limit(0)).count() == len(rows) and drop_toxic(texts.limit(0), labels).count() == 0


def test_keys_grow_with_the_number_of_fingerprints():
    assert [key_blocks(count, 8) for count in (0, 10**6, 10**8, 10**12)] == [2, 2, 3, 4]


def plain_score(text, training, discount=0.75):
    """log10 probability of a text by counts in dictionaries, each distribution discounted and filled up by a shorter one."""
    grams = [Counter() for _ in range(3)]
    for one in training:
        words = ["<", "<", *one.split(), ">"]
        for k in range(2, len(words)):
            for size in range(3):
                grams[size][tuple(words[k - size : k + 1])] += 1
    tokens, kinds = sum(grams[0].values()), len(grams[0])
    after = [defaultdict(Counter) for _ in range(3)]
    for size in (1, 2):
        for gram, n in grams[size].items():
            after[size][gram[:-1]][gram[-1]] = n

    def probability(gram):
        if len(gram) == 1:
            return (grams[0][gram] - discount if grams[0][gram] else discount * kinds + 1) / (tokens + 1)
        found, shorter = after[len(gram) - 1].get(gram[:-1]), probability(gram[1:])
        if not found:
            return shorter
        total = sum(found.values())
        return max(found[gram[-1]] - discount, 0) / total + discount * len(found) / total * shorter

    words = ["<", "<", *text.split(), ">"]
    return sum(log10(probability(tuple(words[k - 2 : k + 1]))) for k in range(2, len(words)))


@pytest.mark.parametrize("context_entries", [1_000_000, 40])
def test_language_model_equals_plain_counts(spark, context_entries):
    random = np.random.default_rng(6)
    texts = [" ".join(f"w{int(k)}" for k in random.zipf(1.5, int(random.integers(0, 40))) if k < 60) for _ in range(120)]
    training = [text for k, text in enumerate(texts) if k % 5]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in score_texts(rows, F.col("doc_id") % 5 != 0, context_entries=context_entries).collect():
        text = texts[row.doc_id]
        assert row.n_tokens == len(text.split()) + 1
        assert abs(row.score - plain_score(text, training)) < row.n_tokens * 3 / 4096 + 1e-6


@pytest.mark.parametrize("digest_all", [True, False])
def test_exact_duplicates_equal_the_statement(spark, digest_all):
    random = np.random.default_rng(7)
    pieces = ["a", "b", " ", "\t\n", "\u00a0", "\x0b", "long beginning " * 12]
    texts = ["".join(random.choice(pieces, int(random.integers(0, 6)))) for _ in range(400)]
    rows = spark.createDataFrame([*enumerate(texts), (400, None), (401, None)], "doc_id long, text string").repartition(5)
    documents = rows.toPandas()  # the statement reads it under this name
    expected = {row[:4]: row[4] for row in duckdb.sql(DUPLICATES_SQL).fetchall()}
    found = {tuple(row)[:4]: row.text_sha256 for row in find_exact_duplicates(rows, digest_all=digest_all).collect()}
    assert found.keys() == expected.keys() and len(documents) == 402
    assert all(digest == expected[key] or digest is None and key[2] == 1 and not digest_all for key, digest in found.items())
    assert {row.doc_id for row in drop_exact_duplicates(rows).collect()} == {key[0] for key in expected if key[3]}


def test_rows_that_may_be_in_a_set(spark, monkeypatch):
    monkeypatch.setattr(membership, "MOST_SLOTS", 8)
    rows = spark.range(2000).selectExpr("id doc_id", "id hash", "id slot", "id `row`", "'x' id")
    ids = spark.range(0, 2000, 7)
    kept = without_ids(rows, ids)
    assert kept.columns == rows.columns
    assert sorted(row.doc_id for row in kept.collect()) == [k for k in range(2000) if k % 7]
    monkeypatch.undo()
    marked = may_be_in(rows, F.xxhash64("doc_id"), ids.select(F.xxhash64("id")), "found").where("found").collect()
    assert {row.doc_id for row in marked} >= set(range(0, 2000, 7)) and len(marked) < 600
