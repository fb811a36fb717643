import datetime as dt

import pytest
from pyspark.sql import functions as F

from staysearch.operators.collections import normalize_lines
from staysearch.schema import RAW_LISTING_COLUMNS


def make_lines(spark, rows):
    """Listing lines from dicts of raw cells (all other cells null); the rows are made up."""
    cols = ["row_no", "load_no", *RAW_LISTING_COLUMNS]
    data = [tuple([r.get("row_no", i + 1), r.get("load_no", 0)] + [r.get(c) for c in RAW_LISTING_COLUMNS])
            for i, r in enumerate(rows)]
    schema = "row_no bigint, load_no int, " + ", ".join(f"{c} string" for c in RAW_LISTING_COLUMNS)
    return spark.createDataFrame(data, schema).select(*cols)


def norm_of(spark, rows, *cols):
    df = normalize_lines(make_lines(spark, rows)).orderBy("row_no")
    return [tuple(r) for r in df.select(*cols).collect()]


def test_price(spark):
    cells = ["$1,234.50", "593.00", "n/a", "", None, " $25,000.00 ", "1e3", "abc"]
    got = norm_of(spark, [{"id": "1", "price": c} for c in cells], "price")
    assert [g[0] for g in got] == [1234.5, 593.0, None, None, None, 25000.0, 1000.0, None]


def test_numbers_truncate_toward_zero(spark):
    rows = [{"id": "1", "number_of_reviews": "3.9", "bathrooms": "1.5", "bedrooms": "-0.5", "review_scores_rating": " 4.83 "},
            {"id": "2", "number_of_reviews": "99999999999", "bathrooms": "", "bedrooms": "x", "review_scores_rating": "n/a"}]
    got = norm_of(spark, rows, "number_of_reviews", "bathrooms", "bedrooms", "review_scores_rating")
    assert got == [(3, 1, 0, 4.83), (None, None, None, None)]


def test_amenities(spark):
    cells = ['["TV, 65\\" HDTV", "Pool"]', "[]", "Wifi, Pool", "", None, '["", "  "]', "[broken", ' ["A", "a", "A"] ',
             'Wifi, TV 65", Pool', '["a"] junk', "['a','b']", '["a"], ["b"]', '"Wifi, fast", Pool', ", ".join(['"x, y"'] * 10000)]
    got = [g[0] for g in norm_of(spark, [{"id": "1", "amenities": c} for c in cells], "amenity")]
    assert got == [['TV, 65" HDTV', "Pool"], [], ["Wifi", "Pool"], [], [], [], [], ["A", "a", "A"],
                   ["Wifi", 'TV 65", Pool'], [], [], [], ['"Wifi, fast"', "Pool"], ['"x, y"'] * 10000]


@pytest.mark.parametrize("cell,strict,wide", [
    ("t", 1, 1), ("TRUE", 1, 1), ("true", 1, 1), (" t", 0, 1), ("yes", 0, 1), ("1", 0, 1),
    ("f", 0, 0), ("F", 0, 0), ("no", 0, 0), ("", 0, 0), (None, 0, 0),
])
def test_superhost_flag(spark, cell, strict, wide):
    got = norm_of(spark, [{"id": "1", "host_is_superhost": cell}], "host_is_superhost", "host_is_superhost_wide")
    assert got == [(strict, wide)]


def test_dates(spark):
    cells = ["2015-01-01", "2015-13-40", "2019/12/11", "", None, "2020-02-29", "2019-02-29"]
    got = norm_of(spark, [{"id": "1", "host_since": c} for c in cells], "host_since", "host_since_ms", "host_since_original")
    assert got[0] == (dt.date(2015, 1, 1), 1420070400000, "2015-01-01")
    assert got[5] == (dt.date(2020, 2, 29), 1582934400000, "2020-02-29")
    for i in (1, 2, 3, 4, 6):
        assert got[i] == (None, None, None)


def test_geo_pair_and_rejects(spark):
    rows = [
        {"id": "1", "latitude": "34.1", "longitude": "-118.2"},
        {"id": "2", "latitude": "34.1"},
        {"id": "3", "latitude": "n/a", "longitude": "-118.2"},
        {"id": "4", "latitude": "91", "longitude": "-118.2"},
        {"id": "5", "latitude": "-118.2", "longitude": "34.1"},
        {"id": " ", "latitude": "91", "longitude": "0"},
        {"id": "abc123", "latitude": "91", "longitude": "0"},
        {"id": "123.0"},
        {"id": " 1400000000000000001 "},
        {"id": "99999999999999999999"},
    ]
    got = norm_of(spark, rows, "id", "latitude", "longitude", "reject_reason")
    assert got[0] == (1, 34.1, -118.2, None)
    assert got[1] == (2, None, None, None)
    assert got[2] == (3, None, None, None)
    assert got[3] == (4, 91.0, -118.2, "bad_geo")
    assert got[4] == (5, -118.2, 34.1, "bad_geo")
    assert got[5][3] == "missing_id"
    assert got[6][3] == "bad_id"
    assert got[7][:1] == (123,) and got[7][3] is None
    assert got[8][0] == 1400000000000000001
    assert got[9][0] is None and got[9][3] == "bad_id"


def test_html_category_text_urls(spark):
    rows = [{
        "id": "1",
        "description": "a<br />b<br>c&nbsp;d <b>kept</b>",
        "host_about": " <br> ",
        "neighbourhood_cleansed": " ENTIRE Home\t",
        "name": "  Café  ",
        "bathrooms_text": "   ",
        "listing_url": "  https://x.example/rooms/1 ",
        "host_url": "   ",
    }]
    got = norm_of(spark, rows, "description", "host_about", "neighbourhood_cleansed", "neighbourhood_cleansed_original",
                  "name", "bathrooms_text", "listing_url", "host_url")
    assert got == [("a b c d <b>kept</b>", None, "entire home", "ENTIRE Home", "  Café  ", None,
                    "https://x.example/rooms/1", None)]


def test_contents_texts(spark):
    rows = [{
        "id": "1", "name": "Nice flat", "property_type": " Entire Home ", "amenities": '["Wifi", "Pool"]',
        "bathrooms": "1.5", "bathrooms_text": "1.5 baths", "bedrooms": "2", "price": "$1,234.50",
        "number_of_reviews": "7", "review_scores_rating": "4.0",
        "host_id": "9", "host_name": "Ann", "host_response_time": "Within an hour", "host_is_superhost": "t",
    }]
    got = norm_of(spark, rows, "property_contents", "host_contents")
    assert got == [(
        "Nice flat entire home Wifi Pool 1.5 bathrooms 1.5 baths 2 bedrooms price 1234.5 7 reviews rating 4.0",
        "Ann within an hour superhost",
    )]


def test_missing_columns_read_as_null(spark):
    df = spark.createDataFrame([(1, 0, "5")], "row_no bigint, load_no int, id string")
    row = normalize_lines(df).select("id", "price", F.size("amenity").alias("n")).first()
    assert tuple(row) == (5, None, 0)
