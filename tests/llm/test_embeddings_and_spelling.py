"""Whitening, fingerprint components and spelling groups, against brute-force versions over rows made up for these tests."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from eventtally.llm import fingerprint_links
from eventtally.llm.fingerprint_links import fingerprint, fingerprint_links as links_between, near_duplicate_components
from eventtally.llm.spelling_variants import edited_keys, letter_runs, reduced_keys, spelling_groups
from eventtally.llm.whitening import fit_whitening, moments, orthogonal_columns, pivoted_cholesky, whiten


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """Smallest position that each fingerprint is connected with."""
    roots = list(range(len(prints)))
    for i, one in enumerate(prints):
        for j, other in enumerate(prints[:i]):
            if (one ^ other).bit_count() <= radius and roots[i] != roots[j]:
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return roots


@pytest.mark.parametrize("text", ["", " \t", "One", "one  TWO", "Été à la plage", "a b c d e f g a b c", "x\x0by\x0cz\rw\x1cv u"])
def test_fingerprint_votes(text, monkeypatch):
    expected = plain_fingerprint(text)
    assert fingerprint(text.encode()) == expected
    monkeypatch.setattr(fingerprint_links, "PART_BYTES", 3)
    assert fingerprint(text.encode()) == expected


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, radius):
    monkeypatch.setattr(fingerprint_links.in_blocks, "__defaults__", (7,))
    random = np.random.default_rng(radius)
    centres = random.integers(0, 1 << 63, 12, np.uint64) * np.uint64(2)
    prints = set(map(int, centres)) | {0, (1 << 64) - 1, 1 << 63}
    for centre in [*centres.tolist(), 0, (1 << 64) - 1]:
        for _ in range(25):
            prints.add(centre ^ sum(1 << int(bit) for bit in random.choice(64, int(random.integers(1, 6)), replace=False)))
    prints = sorted(prints)
    rows = [(k, one - (one >> 63 << 64)) for k, one in enumerate(prints)]
    roots = list(range(len(prints)))
    for a, b in links_between(spark.createDataFrame(rows, "id long, bits long"), radius).collect():
        assert 0 < (prints[a] ^ prints[b]).bit_count()
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    assert roots == plain_components(prints, radius)


def test_components_of_odd_texts(spark):
    long = " ".join(f"w{k}" for k in range(3000))
    rows = [(9, None), (4, ""), (5, "  "), (7, long), (3, long + " end"), (8, "Lone words here"), (6, "lone  WORDS here"), (2, "other"), (2, "two texts"), (1, "other"), (None, "other"), (None, "nowhere else")]
    texts = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, fingerprint string, id int")
    found = near_duplicate_components(texts).collect()
    assert len(found) == len(rows)
    expected = {9: 4, 4: 4, 5: 4, 8: 6, 6: 6, 2: 1, 1: 1}
    assert {row.doc_id: row.component_id for row in found if row.doc_id in expected} == expected
    assert sorted((row.component_id is None, row.component_id) for row in found if row.doc_id is None) == [(False, 1), (True, None)]
    assert {(row.doc_id, row.fingerprint) for row in found} == {(doc_id, f"{plain_fingerprint(text):016x}") for doc_id, text in rows}
    near = (plain_fingerprint(long) ^ plain_fingerprint(long + " end")).bit_count() <= 3
    assert {row.component_id for row in found if row.doc_id in (3, 7)} == ({3} if near else {3, 7})
    assert near_duplicate_components(texts.limit(0)).count() == 0


def test_factor_and_rotations_keep_the_covariance():
    random = np.random.default_rng(1)
    for size, rank in ((1, 1), (5, 5), (8, 3), (31, 31)):
        basis = random.normal(size=(size, rank)) * 10.0 ** random.integers(-3, 3, rank)
        matrix = basis @ basis.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
        rotated = orthogonal_columns(factor)
        assert np.allclose(rotated @ rotated.T, matrix)
        lengths = np.sort((rotated**2).sum(0))
        assert np.allclose(lengths, np.linalg.eigvalsh(matrix)[size - rank :], rtol=1e-9)
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0) and orthogonal_columns(np.zeros((3, 0))).shape == (3, 0)


def test_whitened_vectors_are_uncorrelated(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(400, 6)) @ random.normal(size=(6, 6)) + 1e5).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("-inf")] * 6]
    rows = [(k, vector, "kept") for k, vector in enumerate([*vectors, *odd, vectors[0]])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(3)
    whitening = fit_whitening(table)
    used = np.array([*vectors, vectors[0]])
    values, directions = np.linalg.eigh(np.cov(used.T, bias=True))
    assert whitening.moments.count == 401 and np.allclose(whitening.eigenvalues, values[::-1], rtol=1e-8)
    assert np.allclose(np.abs((directions[:, ::-1] * whitening.components).sum(0)), 1)
    assert np.isclose(whitening.explained.sum(), 1)
    found = whiten(table, whitening, 4)
    assert found.columns == table.columns and found.count() == 401
    result = moments(found, "whitened")
    assert np.abs(result.covariance - np.eye(4)).max() < 1e-9 and np.abs(result.mean).max() < 1e-6


def test_whitening_without_variance_has_no_components(spark):
    for vectors in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        table = spark.createDataFrame([(one,) for one in vectors], "embedding array<double>")
        whitening = fit_whitening(table)
        assert not len(whitening.eigenvalues)
        assert [row.whitened for row in whiten(table, whitening, 8).collect()] == [[]] * len(vectors)
    with pytest.raises(ValueError, match="length"):
        fit_whitening(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "embedding array<double>"))


def edits(word, letters):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def test_every_edited_word_is_looked_up():
    random = np.random.default_rng(3)
    words = sorted({"".join(random.choice(list("abcdé"), int(random.integers(1, 7)))) for _ in range(300)})
    for symbols in (2, 3, 7):
        keys = reduced_keys(pa.array(words), symbols)
        owner, edited = edited_keys(pa.array(words), symbols)
        assert len(set(zip(owner.tolist(), edited.tolist()))) == len(owner)
        looked_up = set(zip(owner.tolist(), edited.tolist())) | set(enumerate(keys.tolist()))
        places = {word: k for k, word in enumerate(words)}
        for i, word in enumerate(words):
            for other in edits(word, "abcdé") & places.keys():
                assert (i, int(keys[places[other]])) in looked_up or (places[other], int(keys[i])) in looked_up


def test_letter_runs(spark):
    texts = [("Überraschung STRASSE-straße naïveté, abc1defghij ÀÉÎÕÜÀÀ",), (None,), ("",)]
    found = spark.createDataFrame(texts, "text string").select(letter_runs("text", 7)).collect()
    assert [row[0] for row in found] == [["Überraschung".replace("U", "u"), "strasse", "naïveté", "defghij", "ÀÉÎÕÜÀÀ"], None, []]


def test_spelling_groups_equal_brute_force(spark):
    random = np.random.default_rng(4)
    counts = Counter()
    for stem in ("necessary", "abcabcab", "aaaaaaaa", "élégante", "mississippi"):
        counts[stem] += 1200
        for word in random.choice(sorted(edits(stem, "abcé")), 12, replace=False):
            counts[word] += int(random.choice([1, 2, 11, 120]))
            for further in random.choice(sorted(edits(word, "abcé")), 3, replace=False):
                counts[further] += int(random.integers(1, 13))
    counts["x" * 3000] += 2
    counts["x" * 3001] += 20
    words = [(word, "a") for word, n in counts.items() for _ in range(n)] + [(None, "b")]
    found = spelling_groups(spark.createDataFrame(words, "word string, form string").repartition(4)).collect()
    known = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    letters = sorted(set("".join(known)))
    near = {word: sorted(edits(word, letters) & known.keys()) for word in known if len(word) < 99}
    near |= {"x" * 3000: ["x" * 3001], "x" * 3001: ["x" * 3000]}
    form = {}
    for word, n in known.items():
        best = min(near[word], key=lambda one: (-known[one], one), default=None)
        form[word] = best if best and known[best] >= 10 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(word, form[word], root(word), n, len(near[word]), known.get(form[word])) for word, n in known.items()}
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert any(form[word] and form[form[word]] for word in known)
    assert spelling_groups(spark.createDataFrame([], "word string")).count() == 0
