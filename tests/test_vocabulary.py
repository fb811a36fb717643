"""Neighbouring terms, unknown words and the terms of places, against plain Python over the same postings."""

from collections import Counter, defaultdict

import pytest

from staysearch.functions.porter import stem
from staysearch.operators.search import edits_between
from staysearch.plans import market, vocabulary
from staysearch.plans.context import Workspace


@pytest.fixture(scope="module")
def ws(spark, tiny):
    return Workspace(spark, tiny)


def test_phrase_catalogue(spark, ws, tmp_path):
    at = {}
    for p in ws.index().postings.collect():
        at |= {(p.corpus, p.field, p.doc_key, i): p.term for i in p.positions}
    per_doc = Counter((c, f, doc, term, at[c, f, doc, i + 1]) for (c, f, doc, i), term in at.items() if (c, f, doc, i + 1) in at)
    docs, times = Counter(), Counter()
    for (c, f, _, a, b), n in per_doc.items():
        docs[c, f, a, b] += 1
        times[c, f, a, b] += n
    out = str(tmp_path / "pairs")
    got = {tuple(r)[:4]: (r.docs, r.times) for r in vocabulary.phrase_catalogue(spark, ws, out).collect()}
    assert got == {pair: (n, times[pair]) for pair, n in docs.items()}
    assert spark.read.parquet(out).count() == len(got)


# Made-up searches: typing errors, words that are known, a word begun but not ended, other targets.
SEARCHES = [
    (1, "properties", "description", "POOOL beahc"), (2, "properties", "description", " poool beahc "), (3, "both", "contents", "the kitchn xyzzyplugh"),
    (4, "properties", "name", "hose pol*"), (5, "hosts", "description", "poool"), (6, "hosts", "host_about", "travle travle"), (7, "properties", "description", ""),
    (8, "properties", "property_type", "Entire hom"), (9, "properties", "nosuchfield", "poool"),
]


def test_unknown_words(spark, ws):
    table = spark.createDataFrame([(*s, 10) for s in SEARCHES], "request_id long, target string, field string, query_text string, top_k int")
    got = defaultdict(dict)
    for r in vocabulary.suggest_words(ws, table).collect():
        got[r.request_id][r.word] = (r.suggestion, r.edits)
    known = defaultdict(dict)
    for r in vocabulary.field_words(ws, ["description", "contents", "name", "host_about", "property_type"]).collect():
        known[r.target, r.field][r.word] = r.docs
    asked = {1: ["poool", "beahc"], 2: ["poool", "beahc"], 3: ["kitchn", "xyzzyplugh"], 4: ["hose"], 6: ["travle"], 8: ["entire hom"]}
    expected = defaultdict(dict)
    for i, target, field, _ in SEARCHES:
        words = known[target, field]
        same = stem if field in ("description", "contents", "host_about") else str
        terms = {same(w) for w in words}
        for word in asked.get(i, []):
            if same(word) not in terms:
                near = sorted((edits_between(word, w), -n, w) for w, n in words.items() if abs(len(w) - len(word)) <= 2)
                expected[i][word] = (near[0][2], near[0][0]) if near and near[0][0] <= 2 else (None, None)
    assert got == expected
    assert got[1]["poool"] == ("pool", 1) and got[3]["xyzzyplugh"] == (None, None)


def test_area_terms(spark, ws):
    area = {str(p.id): p.neighbourhood_cleansed for p in ws.properties.collect() if p.neighbourhood_cleansed}
    found = [(area[p.doc_key], p.term, p.doc_key) for p in ws.index(["description"], ("properties",)).postings.collect() if p.doc_key in area]
    sizes = Counter(a for a, _ in {(a, doc) for a, _, doc in found})
    usual, here = Counter(t for _, t, _ in found), Counter((a, t) for a, t, _ in found)
    best = defaultdict(list)
    for (a, t), n in here.items():
        share, overall = n / sizes[a], usual[t] / sum(sizes.values())
        if n * sum(sizes.values()) > usual[t] * sizes[a]:
            best[a].append((-(share - overall) * share / overall, t, n))
    got = defaultdict(list)
    for r in market.area_terms(spark, ws, k=3).orderBy("neighbourhood_cleansed", "rank").collect():
        got[r.neighbourhood_cleansed].append((pytest.approx(-r.score), r.docs))
    assert {a: [(s, n) for s, _, n in sorted(rows)[:3]] for a, rows in best.items()} == got
