"""Ranked search against a plain-Python scorer over the same current collections.

The expected scores are computed document by document from the analysed
text (no postings, no Spark), so they check the postings build, the
statistics and the scoring plan together.
"""

import math
from collections import Counter

import pytest

from staysearch.operators.search import analyze_text
from staysearch.plans import boolean, facets, searches
from staysearch.plans.context import Workspace
from staysearch.schema import analyzer_for


def corpus_terms(ws, field, corpus="properties"):
    docs = ws.properties if corpus == "properties" else ws.hosts
    key = "id" if corpus == "properties" else "host_id"
    out = {}
    for row in docs.select(key, field).collect():
        text = row[field]
        if isinstance(text, list):
            text = " ".join(text)
        terms = analyze_text(text, analyzer_for(field), ws.stop_words)
        if terms:
            out[row[key]] = [t for _, t in terms]
    return out


def bm25_expected(docs, query_terms):
    n = len(docs)
    avg = sum(len(t) for t in docs.values()) / n
    df = Counter(t for terms in docs.values() for t in set(terms))
    scores = {}
    for key, terms in docs.items():
        tf = Counter(terms)
        s, hit = 0.0, False
        for q in query_terms:
            if tf[q]:
                hit = True
                idf = math.log(1 + (n - df[q] + 0.5) / (df[q] + 0.5))
                s += idf * tf[q] / (tf[q] + 1.2 * (0.25 + 0.75 * len(terms) / avg))
        if hit:
            scores[key] = s
    return scores


def top(scores, k):
    return sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def assert_page(got, expected):
    assert [k for k, _ in got] == [k for k, _ in expected]
    for (_, a), (_, b) in zip(got, expected):
        assert a == pytest.approx(b, rel=1e-9)


@pytest.fixture(scope="module")
def ws(spark, tiny):
    return Workspace(spark, tiny)


@pytest.mark.parametrize("field,text", [("description", "pool beach"), ("name", "Canyon pool"), ("amenity", "wifi pool")])
def test_bm25_page(spark, tiny, ws, field, text):
    docs = corpus_terms(ws, field)
    q = [t for _, t in analyze_text(text, analyzer_for(field), ws.stop_words)]
    expected = top(bm25_expected(docs, q), 10)
    got = [(r.id, r.score) for r in searches.term_search_bm25(spark, tiny, field, text, 10).collect()]
    assert_page(got, expected)


def test_hit_count_is_exact(spark, tiny, ws):
    docs = corpus_terms(ws, "description")
    q = [t for _, t in analyze_text("pool beach", "english", ws.stop_words)]
    row = searches.hit_count(spark, tiny, "description", "pool beach").first()
    assert row.total_hits == len(bm25_expected(docs, q))
    assert row.page_size == min(10, row.total_hits)


def test_terms_and_requires_every_term(spark, tiny, ws):
    docs = corpus_terms(ws, "description")
    q = ["pool", "beach"]
    scores = {k: v for k, v in bm25_expected(docs, q).items() if set(q) <= set(docs[k])}
    got = [(r.id, r.score) for r in searches.terms_and(spark, tiny, "description", "pool beach", 10).collect()]
    assert_page(got, top(scores, 10))


def test_boosts_of_one_equal_plain_search(spark, tiny):
    plain = [(r.id, r.score) for r in searches.term_search_bm25(spark, tiny, "description", "pool beach", 10).collect()]
    boosted = [(r.id, r.score) for r in searches.boosted_or(spark, tiny, "description", (("pool", 1.0), ("beach", 1.0)), 10).collect()]
    assert_page(boosted, plain)


def test_phrase_positions(spark, tiny, ws):
    field = "description"
    rows = ws.properties.select("id", field).collect()
    phrase = analyze_text("ocean view", "english", ws.stop_words)
    hits = {}
    for r in rows:
        terms = analyze_text(r[field], "english", ws.stop_words)
        pos = {}
        for p, t in terms:
            pos.setdefault(t, set()).add(p)
        base = phrase[0][0]
        starts = [p for p in pos.get(phrase[0][1], set())
                  if all(p + (q - base) in pos.get(t, set()) for q, t in phrase)]
        if starts:
            hits[r.id] = len(starts)
    got = {r.id: r.freq for r in searches.phrase_match(spark, tiny, field, "ocean view", 1000).collect()}
    assert got == hits


def test_wildcard_and_fuzzy(spark, tiny, ws):
    docs = corpus_terms(ws, "description")
    prefix_hits = sorted(k for k, terms in docs.items() if any(t.startswith("pool") for t in terms))
    got = [r.id for r in searches.wildcard_terms(spark, tiny, "description", "pool*", 1000).collect()]
    assert got == prefix_hits
    with pytest.raises(ValueError):
        searches.wildcard_terms(spark, tiny, "description", "*ool")
    from staysearch.operators.search import edits_between
    assert edits_between("pool", "pole") == 2 and edits_between("pool", "opol") == 1
    assert edits_between("ca", "abc") == 2 and edits_between("abc", "ca") == 2 and edits_between("", "ab") == 2
    fuzzy = {}
    for k, terms in docs.items():
        d = [edits_between(t, "pool") for t in terms if abs(len(t) - 4) <= 1]
        d = [x for x in d if x <= 1]
        if d:
            fuzzy[k] = min(d)
    got = {r.id: r.distance for r in searches.fuzzy_terms(spark, tiny, "description", "pool", 1).collect()}
    assert got == fuzzy


def test_host_search(spark, tiny, ws):
    docs = corpus_terms(ws, "host_about", "hosts")
    expected = top(bm25_expected(docs, ["yoga"]), 10)
    got = [(r.host_id, r.score) for r in searches.host_text_search(spark, tiny, "host_about", "yoga", 10).collect()]
    assert_page(got, expected)


def test_filters_never_change_scores(spark, tiny):
    base = {r.id: r.score for r in searches.term_search_bm25(spark, tiny, "contents", "pool", 100000).collect()}
    for r in boolean.bool_filter(spark, tiny, "contents", "pool", k=100000).collect():
        assert r.score == pytest.approx(base[r.id])
    for r in facets.drill_down_label(spark, tiny, "pool", k=100000).collect():
        assert r.score == pytest.approx(base[r.id])


def test_must_hits_are_within_each_clause(spark, tiny, ws):
    text_hits = {r.id for r in searches.term_search_bm25(spark, tiny, "amenity", "pool", 100000).collect()}
    rated = {r.id for r in ws.properties.where("review_scores_rating >= 4.7").select("id").collect()}
    got = {r.id for r in boolean.bool_must_must(spark, tiny, k=100000).collect()}
    assert got == text_hits & rated


def test_facet_counts_sum_to_labelled_hits(spark, tiny, ws):
    hits = {r.id for r in searches.term_search_bm25(spark, tiny, "contents", "pool", 100000).collect()}
    labels = {r.id: r.property_type for r in ws.properties.select("id", "property_type").collect()}
    counts = facets.facet_all_dims(spark, tiny, "pool").where("dim = 'property_type'").collect()
    if len(counts) < 100:
        assert sum(r.n for r in counts) == sum(1 for i in hits if labels[i] is not None)
