"""Property-host links and result cards.

Properties reference hosts by ``host_id`` (exact text).  The busiest host
owns a large share of all listings, so joins on ``host_id`` rely on adaptive
execution: the hosts side holds one row per key, and Spark either
broadcasts it after measuring its real size or splits the skewed partition
of the properties side.  Result cards join display columns only after the
page is cut, so they touch ``k`` rows, not the hit set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysearch.functions.normalize import snippet
from staysearch.operators import search as S
from staysearch.plans import searches as Q
from staysearch.plans.context import Workspace


def host_join(spark: SparkSession, root: str) -> DataFrame:
    """Each current listing with its current host's name and strict superhost flag."""
    ws = Workspace.of(spark, root)
    hosts = ws.hosts.select("host_id", "host_name", "host_is_superhost")
    return ws.properties.select("id", "host_id").join(hosts, "host_id", "left").select(
        "id", "host_id", "host_name", "host_is_superhost"
    )


def host_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing count and price span per host of the current properties."""
    props = Workspace.of(spark, root).properties.where(F.col("host_id").isNotNull())
    return props.groupBy("host_id").agg(
        F.count("*").alias("listings"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def host_semi(spark: SparkSession, root: str, text: str = "superhost yoga", superhost: int | None = None) -> DataFrame:
    """Listings whose current host contains every term of ``text`` in its contents."""
    ws = Workspace.of(spark, root)
    terms = S.field_terms("contents", text, ws.stop_words)
    hits = S.bm25_hits(ws.index(["contents"], ("hosts",)), "contents", text, ws.stop_words, corpus="hosts")
    matching = hits.where(F.col("matched") == len(terms)).select(F.col("doc_key").alias("host_id"))
    if superhost is not None:
        flagged = ws.hosts.where(F.col("host_is_superhost") == int(superhost)).select("host_id")
        matching = matching.join(flagged, "host_id", "left_semi")
    return ws.properties.select("id", "host_id").join(matching, "host_id", "left_semi")


def listings_of_host(
    spark: SparkSession,
    root: str,
    host_id: str | None = None,
    field: str | None = None,
    text: str | None = None,
    k: int | None = None,
) -> DataFrame:
    """All current listings of one host (the busiest one by default), best first.

    With text, only BM25 hits remain, scored with statistics over all
    current properties.
    """
    ws = Workspace.of(spark, root)
    props = ws.properties.where(F.col("host_id").isNotNull())
    if host_id is None:
        busiest = props.groupBy("host_id").count().orderBy(F.desc("count"), F.asc("host_id")).first()
        if busiest is None:
            return spark.createDataFrame([], "id bigint, score double")
        host_id = busiest.host_id
    mine = props.where(F.col("host_id") == host_id).select("id")
    if text is None:
        cands = mine.withColumn("score", F.lit(1.0))
    else:
        field = field or "description"
        hits = S.bm25_hits(ws.index([field], ("properties",)), field, text, ws.stop_words)
        cands = mine.join(hits.select(F.col("doc_key").cast("bigint").alias("id"), "score"), "id")
    return S.top_k(cands, k, [F.desc("score"), F.asc("id")])


def result_cards(spark: SparkSession, root: str, field: str = "description", text: str = "pool beach", k: int = 10) -> DataFrame:
    """Listing cards of a BM25 page: rank, name, price, type, host name, description snippet."""
    ws = Workspace.of(spark, root)
    page = S.with_rank(Q.term_search_bm25(spark, root, field, text, k), [F.desc("score"), F.asc("id")])
    props = ws.properties.join(F.broadcast(page.select("id")), "id", "left_semi")
    cards = page.join(props, "id").join(
        ws.hosts.select("host_id", F.col("host_name").alias("_host_name")), "host_id", "left"
    )
    return cards.select(
        "rank", "id", "name", "price", "property_type_original",
        F.col("_host_name").alias("host_name"), snippet("description").alias("snippet"),
    ).orderBy("rank")


def host_cards(spark: SparkSession, root: str, field: str = "host_about", text: str = "yoga", k: int = 10) -> DataFrame:
    """Host cards of a host search page, with about-text snippet and listing count."""
    ws = Workspace.of(spark, root)
    page = S.with_rank(Q.host_text_search(spark, root, field, text, k), [F.desc("score"), F.asc("host_id")])
    keys = F.broadcast(page.select("host_id"))
    listings = ws.properties.join(keys, "host_id", "left_semi").groupBy("host_id").agg(F.count("*").alias("listings"))
    cards = page.join(ws.hosts, "host_id").join(listings, "host_id", "left")
    return cards.select(
        "rank", "host_id", "host_name", "host_since", "host_is_superhost", "host_response_time_original",
        F.coalesce(F.col("listings"), F.lit(0)).alias("listings"), snippet("host_about").alias("snippet"),
    ).orderBy("rank")


def mixed_result_cards(spark: SparkSession, root: str, text: str = "pool yoga", k: int = 10) -> DataFrame:
    """Cards of a two-collection page: origin tag, title and snippet."""
    ws = Workspace.of(spark, root)
    page = S.with_rank(
        Q.multi_corpus_search(spark, root, text, k), [F.desc("score"), F.asc("corpus"), F.asc("doc_key")]
    )
    keys = F.broadcast(page.select("corpus", "doc_key"))
    props = ws.properties.select(
        F.lit("properties").alias("corpus"), F.col("id").cast("string").alias("doc_key"),
        F.col("name").alias("title"), F.col("description").alias("body"),
    )
    hosts = ws.hosts.select(
        F.lit("hosts").alias("corpus"), F.col("host_id").alias("doc_key"),
        F.col("host_name").alias("title"), F.col("host_about").alias("body"),
    )
    docs = props.unionByName(hosts).join(keys, ["corpus", "doc_key"], "left_semi")
    return page.join(docs, ["corpus", "doc_key"], "left").select(
        "rank", "corpus", "doc_key", "title", snippet("body").alias("snippet")
    ).orderBy("rank")
