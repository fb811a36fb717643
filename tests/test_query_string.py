"""Typed query syntax: the clause tree it reads, and its search results
against plain-Python scoring of the same collections."""

import math
from collections import Counter

import pytest

from staysearch.operators.query_syntax import MUST, MUST_NOT, SHOULD, Group, QuerySyntaxError, parse_query
from staysearch.operators.search import analyze_text, edits_between, wildcard_like
from staysearch.plans import searches
from staysearch.plans.context import Workspace
from staysearch.plans.query_string import query_string_search
from staysearch.schema import analyzer_for


def occurs(text):
    return [(o, getattr(n, "text", None)) for o, n in parse_query(text).clauses]


def test_default_operator_is_or():
    assert occurs("pool beach") == [(SHOULD, "pool"), (SHOULD, "beach")]


def test_and_makes_both_sides_required():
    assert occurs("a OR b AND c") == [(SHOULD, "a"), (MUST, "b"), (MUST, "c")]
    assert occurs("a && b") == [(MUST, "a"), (MUST, "b")]


def test_modifiers():
    assert occurs("+a -b !c NOT d e") == [(MUST, "a"), (MUST_NOT, "b"), (MUST_NOT, "c"), (MUST_NOT, "d"), (SHOULD, "e")]
    # AND after an excluded clause leaves it excluded.
    assert occurs("NOT a AND b") == [(MUST_NOT, "a"), (MUST, "b")]


def test_fields_groups_and_boosts():
    tree = parse_query('name:(beach OR ocean)^3 AND amenity:wifi^2')
    (o1, g), (o2, leaf) = tree.clauses
    assert o1 == MUST and isinstance(g, Group) and g.boost == 3.0
    assert [(n.field, n.text) for _, n in g.clauses] == [("name", "beach"), ("name", "ocean")]
    assert o2 == MUST and leaf.field == "amenity" and leaf.boost == 2.0


def test_leaf_kinds():
    tree = parse_query('"ocean view"~0 bea* be?ch beah~ beah~1 price:{100 TO 200] reviews:[10 TO *] *:* a\\:b wi-fi')
    kinds = [(n.kind, n.text, n.edits) for _, n in tree.clauses]
    assert kinds[:5] == [("phrase", "ocean view", 0), ("wildcard", "bea*", 0), ("wildcard", "be?ch", 0),
                         ("fuzzy", "beah", 2), ("fuzzy", "beah", 1)]
    rng = tree.clauses[5][1]
    assert (rng.low, rng.high, rng.include_low, rng.include_high) == ("100", "200", False, True)
    open_range = tree.clauses[6][1]
    assert (open_range.low, open_range.high) == ("10", None)
    assert tree.clauses[7][1].kind == "all"
    assert [(n.kind, n.text) for _, n in tree.clauses[8:]] == [("term", "a:b"), ("term", "wi-fi")]


def test_a_backslash_makes_wildcards_plain():
    plain, mixed = (clause for _, clause in parse_query("a\\*b a\\*b*").clauses)
    assert (plain.kind, plain.text) == ("term", "a*b")
    assert (mixed.kind, wildcard_like(mixed.text)) == ("wildcard", "a*b%")


@pytest.mark.parametrize("bad", ['"open', "(a OR b", "a OR", "AND a", "a)", "price:[1 2]", "a^x", "a]", "b }", "a~1.2.3"])
def test_syntax_errors(bad):
    with pytest.raises(QuerySyntaxError):
        parse_query(bad)


# Plain-Python scoring over the collected collection.

K1, B = 1.2, 0.75


def analysed(ws, field):
    out = {}
    for row in ws.properties.select("id", field).collect():
        text = row[field]
        if isinstance(text, list):
            text = " ".join(text)
        terms = analyze_text(text, analyzer_for(field), ws.stop_words)
        if terms:
            out[row.id] = terms
    return out


def bm25(docs, weights):
    n = len(docs)
    avg = sum(len(t) for t in docs.values()) / n
    df = Counter(t for terms in docs.values() for t in {x for _, x in terms})
    scores = {}
    for key, terms in docs.items():
        tf = Counter(t for _, t in terms)
        hit = [q for q in weights if tf[q]]
        if hit:
            scores[key] = sum(
                weights[q] * math.log(1 + (n - df[q] + 0.5) / (df[q] + 0.5))
                * tf[q] / (tf[q] + K1 * (1 - B + B * len(terms) / avg))
                for q in hit
            )
    return scores


def phrase_scores(docs, phrase):
    n = len(docs)
    avg = sum(len(t) for t in docs.values()) / n
    df = Counter(t for terms in docs.values() for t in {x for _, x in terms})
    idf_sum = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) for _, t in phrase)
    base = phrase[0][0]
    out = {}
    for key, terms in docs.items():
        pos = {}
        for p, t in terms:
            pos.setdefault(t, set()).add(p)
        freq = sum(1 for p in pos.get(phrase[0][1], ()) if all(p + q - base in pos.get(t, ()) for q, t in phrase))
        if freq:
            out[key] = idf_sum * freq / (freq + K1 * (1 - B + B * len(terms) / avg))
    return out


@pytest.fixture(scope="module")
def ws(spark, tiny):
    return Workspace(spark, tiny)


def assert_same(got, expected):
    assert set(got) == set(expected)
    for key, score in expected.items():
        assert got[key] == pytest.approx(score, rel=1e-9)


def test_mixed_query_matches_python(spark, tiny, ws):
    query = 'pool AND amenity:wifi NOT bedrooms:[3 TO *] description:"ocean view"^2 bea*'
    contents = analysed(ws, "contents")
    pool = bm25(contents, {"pool": 1.0})
    wifi = bm25(analysed(ws, "amenity"), {"wifi": 1.0})
    big = {r.id for r in ws.properties.where("bedrooms >= 3").select("id").collect()}
    description = analysed(ws, "description")
    phrase = phrase_scores(description, analyze_text("ocean view", "english", ws.stop_words))
    prefixed = {k for k, terms in contents.items() if any(t.startswith("bea") for _, t in terms)}
    expected = {}
    for key in set(pool) & set(wifi) - big:
        expected[key] = pool[key] + wifi[key] + 2 * phrase.get(key, 0.0) + (1.0 if key in prefixed else 0.0)
    got = {r.id: r.score for r in query_string_search(spark, tiny, query, k=None).collect()}
    assert_same(got, expected)


def test_field_words_equal_plain_search(spark, tiny):
    plain = [(r.id, r.score) for r in searches.term_search_bm25(spark, tiny, "description", "pool beach", 10).collect()]
    typed = [(r.id, r.score) for r in query_string_search(spark, tiny, "description:(pool beach)").collect()]
    assert [k for k, _ in typed] == [k for k, _ in plain]
    assert [s for _, s in typed] == pytest.approx([s for _, s in plain], rel=1e-9)


def test_boosted_words_equal_boosted_search(spark, tiny):
    plain = [(r.id, r.score) for r in searches.boosted_or(spark, tiny, "description", (("pool", 2.0), ("beach", 1.0)), 10).collect()]
    typed = [(r.id, r.score) for r in query_string_search(spark, tiny, "description:pool^2 description:beach").collect()]
    assert [k for k, _ in typed] == [k for k, _ in plain]
    assert [s for _, s in typed] == pytest.approx([s for _, s in plain], rel=1e-9)


def test_fuzzy_weights_terms_by_distance(spark, tiny, ws):
    docs = analysed(ws, "description")
    vocab = {t for terms in docs.values() for _, t in terms}
    weights = {t: max(0.0, 1 - edits_between(t, "pool") / min(len(t), 4)) for t in vocab if edits_between(t, "pool") <= 1}
    expected = bm25(docs, weights)
    got = {r.id: r.score for r in query_string_search(spark, tiny, "description:pool~1", k=None).collect()}
    assert_same(got, expected)


def test_ranges_and_exclusions(spark, tiny, ws):
    rows = ws.properties.select("id", "price", "number_of_reviews").collect()
    expected = {r.id: 2.0 for r in rows if r.price is not None and 100 < r.price <= 200
                and r.number_of_reviews is not None and r.number_of_reviews >= 10}
    got = {r.id: r.score for r in query_string_search(
        spark, tiny, "number_of_reviews:[10 TO *] AND price:{100 TO 200]", k=None).collect()}
    assert_same(got, expected)
    # Only excluded clauses: nothing matches.
    assert query_string_search(spark, tiny, "NOT pool").count() == 0
    assert query_string_search(spark, tiny, "*:*", k=None).count() == ws.properties.count()


def test_host_target_with_dates(spark, tiny, ws):
    hosts = ws.hosts.select("host_id", "host_since", "host_is_superhost").collect()
    import datetime as dt
    expected = {r.host_id: 2.0 for r in hosts if r.host_is_superhost == 1 and r.host_since is not None
                and dt.date(2010, 1, 1) <= r.host_since <= dt.date(2015, 1, 1)}
    got = {r.host_id: r.score for r in query_string_search(
        spark, tiny, "+host_is_superhost:1 +host_since:[2010-01-01 TO 2015-01-01]", target="hosts", k=None).collect()}
    assert_same(got, expected)


@pytest.mark.parametrize("bad", ["nosuchfield:x", "*ool", "price:abc", "price:po*"])
def test_rejected_queries(spark, tiny, bad):
    with pytest.raises(ValueError):
        query_string_search(spark, tiny, bad)


# Property checks of the reader, without Spark.

from hypothesis import given, settings
from hypothesis import strategies as st

WORDS = st.sampled_from(["pool", "beach", "wifi", "ocean", "view", "café", "wi-fi", "3.5"])


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list('ab :()[]{}"^~*?+-!\\&|TOANDRNO12.')), max_size=40))
def test_any_text_parses_or_raises_syntax_error(text):
    try:
        tree = parse_query(text)
    except QuerySyntaxError:
        return
    assert isinstance(tree, Group)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["", "+", "-", "NOT "]), st.sampled_from(["", "AND ", "OR "]), WORDS),
                min_size=1, max_size=6))
def test_generated_clauses_get_classic_occurs(parts):
    text, expected = "", []
    for i, (mod, conj, word) in enumerate(parts):
        conj = conj if i else ""
        text += f" {conj}{mod}{word}"
        if mod in ("-", "NOT "):
            occur = MUST_NOT
        elif mod == "+" or conj == "AND ":
            occur = MUST
        else:
            occur = SHOULD
        if conj == "AND " and expected and expected[-1] != MUST_NOT:
            expected[-1] = MUST
        expected.append(occur)
    tree = parse_query(text)
    assert [o for o, _ in tree.clauses] == expected
    assert [n.text for _, n in tree.clauses] == [w for _, _, w in parts]
