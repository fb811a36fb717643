"""Search, facet and linking jobs over a handful of listings, with the expected rows worked out by hand."""

import datetime as dt
import math

import pytest

from staysearch.plans import boolean, facets, linking, searches

# Made-up listings of three made-up hosts.
H1 = dict(host_id="h1", host_name="Ann", host_since="2012-05-01", host_about="Yoga teacher", host_response_time="within an hour", host_is_superhost="t")
H2 = dict(host_id="h2", host_name="Bob", host_since="2018-02-03", host_about="Surf<br />and yoga", host_response_time="Within an hour ", host_is_superhost="f")
H3 = dict(host_id="h3", host_name="Cat", host_since="2021-07-09", host_about="Chef", host_response_time="within a day", host_is_superhost="t")
LISTINGS = [
    dict(id="1", name="Sunny flat", description="pool beach", amenities='["Wifi", "Pool"]', price="$100.00", bedrooms="2", property_type="Entire home",
         listing_url=" https://stays.test/rooms/1 ", **H1),
    dict(id="2", name="Hut", description="beach", amenities='["Wifi"]', price="$200.00", bedrooms="3", property_type="Private room",
         listing_url="https://stays.test/rooms/2", **H1),
    dict(id="3", name="Villa", description="pool " + "garden " * 40, amenities='["Kitchen"]', price="$300.00", bedrooms="4", property_type="entire home ", **H2),
    dict(id="4", name="Cabin", description="garden", amenities='["Pool table"]', bedrooms="5", property_type="Cabin", **H2),
    dict(id="5", name="Loft", bedrooms="1", **H3),
]
# Lengths of the descriptions in terms, by id.
LENGTHS = {1: 2, 2: 1, 3: 41, 4: 1}


def bm25(doc_freq, tf, length, lengths):
    n, mean = len(lengths), sum(lengths) / len(lengths)
    return math.log(1 + (n - doc_freq + 0.5) / (doc_freq + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean))


POOL = {i: bm25(2, 1, LENGTHS[i], LENGTHS.values()) for i in (1, 3)}
WIFI = {i: bm25(2, 1, n, [2, 1, 1, 2]) for i, n in ((1, 2), (2, 1))}


@pytest.fixture(scope="module")
def root(spark, tiny, tmp_path_factory):
    root = tmp_path_factory.mktemp("by-hand")
    schema = spark.read.parquet(f"{tiny}/listing_rows.parquet").schema
    fixed = dict(load_no=0, loaded_at=dt.datetime(2025, 3, 1))
    rows = [tuple({**fixed, "row_no": i, **listing}.get(c) for c in schema.names) for i, listing in enumerate(LISTINGS)]
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/listing_rows.parquet")
    spark.createDataFrame([("and",), ("the",)], "word string").write.parquet(f"{root}/stop_words.parquet")
    return str(root)


def scores(df):
    return [(r[0], pytest.approx(r[1])) for r in df.collect()]


def ranked(found):
    return sorted(found.items(), key=lambda x: (-x[1], x[0]))


def test_excluded_words(spark, root):
    assert scores(searches.terms_not(spark, root, text="pool", excluded="beach")) == [(3, POOL[3])]
    assert scores(searches.terms_not(spark, root, text="pool", excluded="the")) == ranked(POOL)


def test_groups_across_fields(spark, root):
    found = {i: bm25(2, 1, LENGTHS[i], LENGTHS.values()) * (2 if i == 1 else 1) + WIFI[i] for i in (1, 2)}
    assert scores(searches.terms_group(spark, root, groups=(("description", "pool beach"), ("amenity", "wifi")))) == ranked(found)


def test_amenities(spark, root):
    assert [i for i, _ in scores(searches.amenity_contains(spark, root, "pool"))] == [1, 4]
    assert scores(searches.amenity_contains(spark, root, "Pool", mode="exact")) == [(1, 1.0)]


def test_boolean_clauses(spark, root):
    assert scores(boolean.bool_must_not(spark, root, "bedrooms", ">=", 3, "description", "pool")) == [(2, 1.0), (4, 1.0)]
    assert scores(boolean.bool_should(spark, root, "description", "pool", "bedrooms", ">=", 4)) == ranked({1: POOL[1], 3: POOL[3] + 1, 4: 1.0})
    advanced = boolean.bool_advanced(spark, root, "description", "beach", "price", 150.0, 250.0, "amenity", "wifi")
    assert scores(advanced) == [(1, POOL[1] + WIFI[1])]  # "beach" is as frequent as "pool"


def test_hosts_and_their_listings(spark, root):
    assert scores(linking.listings_of_host(spark, root, host_id="h2")) == [(3, 1.0), (4, 1.0)]
    assert scores(linking.listings_of_host(spark, root, host_id="h2", field="description", text="pool")) == [(3, POOL[3])]
    assert {r.id for r in linking.host_semi(spark, root, "yoga surf").collect()} == {3, 4}
    assert {r.id for r in linking.host_semi(spark, root, "yoga", superhost=1).collect()} == {1, 2}


def test_two_collections(spark, root):
    amenity = bm25(2, 1, 2, [2, 1, 1, 2])
    about = {"h1": bm25(2, 1, 2, [2, 2, 1]), "h2": bm25(2, 1, 2, [2, 2, 1])}
    expected = {("properties", "1"): POOL[1] + amenity, ("properties", "3"): POOL[3], ("properties", "4"): amenity} | {("hosts", h): s for h, s in about.items()}
    got = [((r.corpus, r.doc_key), pytest.approx(r.score)) for r in searches.multi_corpus_search(spark, root, "pool yoga").collect()]
    assert got == ranked(expected)


def test_host_facets(spark, root):
    assert [tuple(r) for r in facets.facet_top_children(spark, root, "yoga").orderBy("rank").collect()] == [("within an hour", 2, 1)]
    assert [tuple(r) for r in facets.facet_top_children(spark, root, "").orderBy("rank").collect()] == [("within an hour", 2, 1), ("within a day", 1, 2)]
    assert dict(map(tuple, facets.facet_host_since_ranges(spark, root, "yoga").collect())) == {"2008-2015": 1, "2015-2020": 1, "2020-2026": 0}
    assert [r.host_id for r in facets.drill_down_range(spark, root, "yoga", "2015-2020").collect()] == ["h2"]


def test_cards(spark, root):
    cards = linking.result_cards(spark, root, text="pool").collect()
    long = ("pool " + "garden " * 40)[:200] + "..."
    by_id = {1: ("Sunny flat", 100.0, "Entire home", "Ann", "pool beach"), 3: ("Villa", 300.0, "entire home", "Bob", long)}
    assert [tuple(r) for r in cards] == [(n, i, *by_id[i]) for n, (i, _) in enumerate(ranked(POOL), 1)]
