"""Listing histories and amenity terms.  All listings are made up for the tests."""

from pyspark.sql import functions as F

from staysearch.plans import ingest
from staysearch.plans.context import Workspace


def land(spark, folder, rows):
    lines = spark.createDataFrame(rows, "row_no long, load_no int, id string, name string, price string, amenities string")
    lines.write.parquet(f"{folder}/listing_rows.parquet")
    spark.createDataFrame([("or",)], "word string").write.parquet(f"{folder}/stop_words.parquet")
    return str(folder)


def test_history_names_what_changed(spark, tmp_path):
    root = land(spark, tmp_path, [
        (1, 0, "7", "Old", "$1", None), (2, 0, "7", "One", "$10", None), (2, 0, "7", "One", "$10", None),
        (3, 1, "7", "One", "$12", "[\"Pool\"]"), (4, 3, " 7 ", "One", "12.0", "[\"Pool\"]"), (5, 3, "x", "Bad", "$1", None),
    ])
    got = ingest.listing_history(spark, root).orderBy("load_no").collect()
    assert [tuple(r) for r in got] == [
        (7, 0, 2, 1, 10.0, None, []), (7, 1, 3, 3, 12.0, 10.0, ["amenity", "price"]), (7, 3, 4, None, 12.0, 12.0, []),
    ]


def test_amenity_positions_run_on(spark, tmp_path):
    root = land(spark, tmp_path, [(1, 0, "7", "One", "$1", "[\"Patio or balcony\", \"!\", \"Pools\"]"), (2, 0, "8", "Two", "$1", None)])
    got = ingest.tokens_multivalued(spark, root).orderBy("pos").collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, "patio"), (1, 0, 2, "balconi"), (1, 2, 3, "pool")]


def test_amenity_positions_are_those_of_the_index(spark, tiny):
    ws = Workspace(spark, tiny)
    sources = ws.properties.select(F.col("source_row_no").alias("row_no"), F.col("id").cast("string").alias("doc_key"))
    got = ingest.tokens_multivalued(spark, tiny).join(sources, "row_no").select("doc_key", "pos", "term")
    index = ws.index(["amenity"], ("properties",)).postings.select("doc_key", F.explode("positions").alias("pos"), "term")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, index.collect()))
