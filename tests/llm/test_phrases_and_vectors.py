"""Mined phrases and whitened vectors against plain versions that hold everything at once."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from staysearch.llm import collocations, repeated_keys, whitening


def plain_phrases(rows, min_times, best):
    """Every phrase of up to four words, counted one by one."""
    times, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            times[lang].update(tuple(piece[i:j]) for i in range(len(piece)) for j in range(i + 1, min(i + 4, len(piece)) + 1))
    found = []
    for lang, f in times.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= min_times}
        inner = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * f[p] >= 80 * f[p[i:j]]}
        scored = []
        for p in candidates - inner:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def odd_texts():
    """Short and long texts with copies, repeated words, breaks, accents and a language without a name."""
    rng = random.Random(4)
    words = ["sea", "View", "hot", "tub", "é𝄞", "a\x1cb", "'s", "ÄB", "x"] + [f"w{i}" for i in range(40)]
    weights = [9] * 9 + [1] * 40
    text = lambda n: "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "?!"]) for w in rng.choices(words, weights, k=n))
    rows = [(rng.choice(["en", "de", None]), text(rng.randint(0, 60))) for _ in range(150)]
    rows += [("en", text(9000)), ("en", "same " * 5000), ("de", ""), (None, None), ("fr", None), ("", "hot tub " * 40), ("en", "...")]
    return rows + [rows[0]] * 50


def test_phrases_equal_a_plain_count(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(repeated_keys, "KEYS_AT_ONCE", 3000)  # several ranges of hashes
    docs = spark.createDataFrame([(*r, 1, "x") for r in odd_texts], "lang string, text string, n long, phrase string")
    found = collocations.mine_phrases(docs, min_times=5, best=200)
    assert sorted(map(tuple, found.collect())) == plain_phrases(odd_texts, 5, 200)
    assert collocations.mine_phrases(docs.limit(0)).collect() == []


def test_chunks_overlap_by_whole_windows(odd_texts):
    for _, text in odd_texts:
        chunks = [c.split(b" ") for c in collocations.chunks_of((text or "").encode(), collocations.WordHashes())]
        for one, other in zip(chunks, chunks[1:]):
            assert one[-collocations.OVERLAP:] == other[: collocations.OVERLAP]
        joined = [w for c in chunks for w in c[: -collocations.OVERLAP]]
        assert joined == [w for w in collocations.words_of((text or "").encode()) if w]


def test_sorted_hashes_are_packed_without_loss():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 48, 999).astype(np.uint64))
    assert (repeated_keys.unpack(repeated_keys.pack(keys)) == keys).all()


def vectors(spark, rows):
    return spark.createDataFrame([(i, r, 1) for i, r in rows], "vec_id long, components array<long>, component int")


@pytest.mark.parametrize("spread", [np.ones(12), 0.4 ** np.arange(12), np.array([9, 9, 9, 9, *[1] * 8])])
def test_whitening_equals_an_eigenvalue_solver(spark, spread):
    x = np.floor(np.random.default_rng(6).normal(size=(300, 12)) * 3000 * spread).astype(int) + 10**9
    out = whitening.whiten(vectors(spark, enumerate(x.tolist())), 4).toPandas().sort_values(["vec_id", "component"])
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ directions[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    found = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(found) - np.abs(expected)).max() < 1e-8
    assert np.allclose(out.explained[:4], variances[:-5:-1] / variances.sum(), rtol=1e-9) and out.identity_error.max() < 1e-9
    n, sums = len(x), x.sum(axis=0)
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert out.deviation.tolist() == [d for d in exact for _ in range(4)]


def test_whitening_of_equal_directions_and_odd_rows(spark):
    square = [[100, 0, 7], [-100, 0, 7], [0, 100, 7], [0, -100, 7]]
    rows = [*enumerate(square), (9, None), (10, [1, None, 2]), (11, [1, 2])]
    out = whitening.whiten(vectors(spark, rows)).toPandas()
    assert sorted(zip(out.vec_id, out.component)) == [(i, c) for i in range(4) for c in (1, 2)]
    assert np.allclose((out.whitened ** 2).groupby(out.vec_id).sum(), 2) and np.allclose(out.explained, 0.5)
    twice = whitening.whiten(vectors(spark, [(None, [1, 5]), (None, [1, 5]), (3, [4, 5])])).toPandas()
    assert twice.n.tolist() == [3, 3, 3]
    for none in ([], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])], [(1, [])]):
        assert whitening.whiten(vectors(spark, none)).collect() == []


def test_deviations_beyond_64_bits_are_null():
    rows = pa.array([[0], [2 * 10**9]])
    assert whitening.deviations(rows, 2, [2 * 10**9]).to_pylist() == [4 * 10**18] * 2
    assert whitening.deviations(pa.array([[0], [4 * 10**9]]), 2, [4 * 10**9]).to_pylist() == [None] * 2
