"""Postings are built by tasks of a bounded number of documents."""

from staysearch.operators import postings as P


def test_postings_are_built_in_parts_of_few_documents(spark, monkeypatch):
    monkeypatch.setattr(P, "DOCS_PER_TASK", 50)
    docs = spark.sql("select id, concat('house number ', id) as name from range(0, 1000, 1, 1)")
    index = P.SearchIndex.build([], properties=docs, fields=["name"])
    assert index.postings.rdd.getNumPartitions() == 21
    assert index.postings.count() == 3000
    found = index.postings.where("term = '7'").select("doc_key", "tf", "positions", "dl", "lead").collect()
    assert [tuple(r) for r in found] == [("7", 1, [2], 3, False)]


def test_small_collections_keep_the_cluster_busy(spark):
    docs = spark.range(2000).selectExpr("id", "concat('home ', id) as name")
    cores = spark.sparkContext.defaultParallelism
    assert P.deal_documents(docs, "properties").rdd.getNumPartitions() == min(cores, 2000 // P.FEWEST_DOCS_PER_TASK + 1) > 1
