"""Ranked text search jobs over the current collections.

Each job builds (and writes once) the postings of the fields it needs, then
scores with BM25 (``k1 = 1.2``, ``b = 0.75``) using per-field statistics of
documents that have the field.  Pages are cut with ``orderBy(...).limit(k)``,
which Spark runs as a per-partition top-k before a single small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysearch.functions.analysis import standard
from staysearch.operators import search as S
from staysearch.plans.context import Workspace
from staysearch.sources.text_lines import parse_lines



def best_first():
    """Page order of property hits: score descending, then id ascending."""
    return [F.desc("score"), F.asc("id")]

# Fields searched together by default by the multi-field search.
MULTI_FIELDS = ("name", "description", "neighborhood_overview", "amenity", "contents")

# Fields of the two-collection search.
MULTI_CORPUS_FIELDS = ("name", "description", "amenity", "host_name", "host_about")


def _ids(df: DataFrame) -> DataFrame:
    return df.withColumn("id", F.col("doc_key").cast("bigint"))


def term_search_bm25(spark: SparkSession, root: str, field: str = "description", text: str = "pool beach", k: int = 10) -> DataFrame:
    """The ``k`` best current properties for ``text`` on one field by BM25."""
    ws = Workspace.of(spark, root)
    hits = S.bm25_hits(ws.index([field], ("properties",)), field, text, ws.stop_words)
    return S.top_k(_ids(hits).select("id", "score"), k, best_first())


def terms_and(spark: SparkSession, root: str, field: str = "description", text: str = "pool beach", k: int = 10) -> DataFrame:
    """BM25 search where a hit must contain every distinct query term."""
    ws = Workspace.of(spark, root)
    wanted = len(S.field_terms(field, text, ws.stop_words))
    hits = S.bm25_hits(ws.index([field], ("properties",)), field, text, ws.stop_words)
    return S.top_k(_ids(hits.where(F.col("matched") == wanted)).select("id", "score"), k, best_first())


def terms_not(
    spark: SparkSession, root: str, field: str = "description", text: str = "pool", excluded: str = "beach", k: int = 10
) -> DataFrame:
    """BM25 hits of ``text`` that contain none of the terms of ``excluded``."""
    ws = Workspace.of(spark, root)
    index = ws.index([field], ("properties",))
    hits = S.bm25_hits(index, field, text, ws.stop_words)
    banned = sorted(S.field_terms(field, excluded, ws.stop_words))
    if banned:
        out = index.postings.where(
            (F.col("corpus") == "properties") & (F.col("field") == field) & F.col("term").isin(banned)
        ).select("doc_key")
        hits = hits.join(out, "doc_key", "left_anti")
    return S.top_k(_ids(hits).select("id", "score"), k, best_first())


def terms_group(
    spark: SparkSession,
    root: str,
    groups: tuple = (("description", "pool beach"), ("amenity", "wifi")),
    k: int = 10,
) -> DataFrame:
    """All groups must match (any term of the group's text in its field); scores add up."""
    ws = Workspace.of(spark, root)
    clauses = [(i, f, S.field_terms(f, t, ws.stop_words)) for i, (f, t) in enumerate(groups)]
    if any(not terms for _, _, terms in clauses):
        return spark.createDataFrame([], "id bigint, score double")
    index = ws.index(sorted({f for f, _ in groups}), ("properties",))
    per_clause = S.multi_clause_hits(index, clauses)
    hits = S.combine_clauses(per_clause, {c: "must" for c, _, _ in clauses})
    return S.top_k(_ids(hits).select("id", "score"), k, best_first())


def phrase_match(spark: SparkSession, root: str, field: str = "description", phrase: str = "ocean view", k: int = 10) -> DataFrame:
    """Listings holding the analysed phrase at consecutive positions, by phrase BM25."""
    ws = Workspace.of(spark, root)
    hits = S.phrase_hits(ws.index([field], ("properties",)), field, phrase, ws.stop_words)
    return S.top_k(_ids(hits).select("id", "freq", "score"), k, best_first())


def phrase_proximity(spark: SparkSession, root: str, field: str = "amenity", phrase: str = "ocean view", n: int = 2) -> DataFrame:
    """Every listing that holds the phrase's words with at most ``n`` positions of slack, and the least slack.

    Words may stand apart or change places: two neighbours in swapped order have slack 2.
    """
    ws = Workspace.of(spark, root)
    return _ids(S.near_phrase_hits(ws.index([field], ("properties",)), field, phrase, n, ws.stop_words)).select("id", "slack")


def wildcard_terms(
    spark: SparkSession, root: str, field: str = "description", pattern: str = "pool*", k: int = 10, allow_leading: bool = False
) -> DataFrame:
    """Listings with a term of the field matching a ``*`` / ``?`` pattern; score 1.0."""
    pattern = pattern.lower()
    if not allow_leading and pattern[:1] in ("*", "?"):
        raise ValueError("a pattern may not start with '*' or '?' unless allow_leading is set")
    ws = Workspace.of(spark, root)
    index = ws.index([field], ("properties",))
    docs = S.matching_terms_like(index, "properties", field, S.wildcard_like(pattern)).select("doc_key").distinct()
    return S.top_k(_ids(docs).select("id", F.lit(1.0).alias("score")), k, [F.asc("id")])


def fuzzy_terms(spark: SparkSession, root: str, field: str = "description", word: str = "pool", max_edits: int = 1) -> DataFrame:
    """Listings containing a term within ``max_edits`` edits (adjacent swaps count one)."""
    if max_edits not in (0, 1, 2):
        raise ValueError("max_edits must be 0, 1 or 2")
    word = word.lower()
    ws = Workspace.of(spark, root)
    index = ws.index([field], ("properties",))
    post = index.postings.where((F.col("corpus") == "properties") & (F.col("field") == field))
    matches = S.fuzzy_vocabulary(index, "properties", field, word, max_edits)
    hits = post.join(matches, "term").groupBy("doc_key").agg(F.min("distance").cast("int").alias("distance"))
    return _ids(hits).select("id", "distance")


def boosted_or(
    spark: SparkSession,
    root: str,
    field: str = "description",
    words: tuple = (("pool", 2.0), ("beach", 1.0)),
    k: int = 10,
) -> DataFrame:
    """OR search where each word's BM25 score is multiplied by its boost."""
    ws = Workspace.of(spark, root)
    weights: dict[str, float] = {}
    for word, boost in words:
        if boost <= 0:
            raise ValueError("boosts must be positive")
        for term, n in S.field_terms(field, word, ws.stop_words).items():
            weights[term] = weights.get(term, 0.0) + boost * n
    scored = S.scored_postings(ws.index([field], ("properties",)), [(0, field, weights)])
    hits = scored.groupBy("doc_key").agg(S.total_score().alias("score"))
    return S.top_k(_ids(hits).select("id", "score"), k, best_first())


def multi_field_search(
    spark: SparkSession, root: str, text: str = "pool beach", fields: tuple = MULTI_FIELDS, k: int = 10
) -> DataFrame:
    """Each word may match in any of the fields; per-field BM25 scores add up."""
    ws = Workspace.of(spark, root)
    clauses = [(i, f, S.field_terms(f, text, ws.stop_words)) for i, f in enumerate(fields)]
    scored = S.scored_postings(ws.index(list(fields), ("properties",)), clauses)
    hits = scored.groupBy("doc_key").agg(S.total_score().alias("score"))
    return S.top_k(_ids(hits).select("id", "score"), k, best_first())


def host_text_search(spark: SparkSession, root: str, field: str = "host_about", text: str = "yoga", k: int = 10) -> DataFrame:
    """The ``k`` best current hosts for ``text`` on one host field by BM25."""
    ws = Workspace.of(spark, root)
    hits = S.bm25_hits(ws.index([field], ("hosts",)), field, text, ws.stop_words, corpus="hosts")
    return S.top_k(hits.select(F.col("doc_key").alias("host_id"), "score"), k, [F.desc("score"), F.asc("host_id")])


def hit_count(spark: SparkSession, root: str, field: str = "description", text: str = "pool beach") -> DataFrame:
    """Exact number of hits of a text search and the size of its first page of 10."""
    ws = Workspace.of(spark, root)
    hits = S.bm25_hits(ws.index([field], ("properties",)), field, text, ws.stop_words)
    return hits.agg(F.count("*").alias("total_hits")).select(
        "total_hits", F.least(F.col("total_hits"), F.lit(10)).cast("int").alias("page_size")
    )


def amenity_contains(spark: SparkSession, root: str, text: str = "pool", mode: str = "terms", k: int = 10) -> DataFrame:
    """Listings offering an amenity: analysed amenity terms (BM25) or an exact item (1.0)."""
    if mode == "terms":
        return term_search_bm25(spark, root, field="amenity", text=text, k=k)
    if mode != "exact":
        raise ValueError("mode must be 'terms' or 'exact'")
    props = Workspace.of(spark, root).properties
    hits = props.where(F.array_contains("amenity", text)).select("id", F.lit(1.0).alias("score"))
    return S.top_k(hits, k, best_first())


def multi_corpus_search(spark: SparkSession, root: str, text: str = "pool yoga", k: int = 10) -> DataFrame:
    """Properties and hosts searched as one collection, statistics over the union."""
    ws = Workspace.of(spark, root)
    clauses = [(i, f, S.field_terms(f, text, ws.stop_words)) for i, f in enumerate(MULTI_CORPUS_FIELDS)]
    index = ws.index(list(MULTI_CORPUS_FIELDS))
    scored = S.scored_postings(index, clauses, corpus=None, per_corpus_stats=False)
    hits = scored.groupBy("corpus", "doc_key").agg(S.total_score().alias("score"))
    return S.top_k(hits, k, [F.desc("score"), F.asc("corpus"), F.asc("doc_key")])


def tfidf_topk(spark: SparkSession, root: str, text: str = "pool view", k: int = 10) -> DataFrame:
    """Classic TF-IDF ranking of the text-line documents.

    ``score = sum over distinct query tokens of sqrt(tf) * (1 + ln((N+1)/(df+1)))^2 / sqrt(dl)``
    with standard tokens, N the documents with at least one token.
    """
    ws = Workspace.of(spark, root)
    query = sorted({t for _, t in S.analyze_text(text, "standard", [])})
    docs = parse_lines(ws.table("note_lines")).select(
        "path", "line_no", "id", standard(F.col("body")).alias("tokens")
    ).withColumn("dl", F.size("tokens"))
    if not query:
        return spark.createDataFrame([], "path string, line_no int, id int, score double")
    n_docs = docs.where(F.col("dl") > 0).count()
    tf = (
        docs.select("path", "line_no", "id", "dl", F.explode("tokens").alias("term"))
        .where(F.col("term").isin(query))
        .groupBy("path", "line_no", "id", "dl", "term")
        .agg(F.count("*").alias("tf"))
    )
    df = tf.groupBy("term").agg(F.count("*").alias("df"))
    w = F.sqrt("tf") * F.pow(1 + F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)), 2) / F.sqrt("dl")
    scored = tf.join(F.broadcast(df), "term").groupBy("path", "line_no", "id").agg(F.sum(w).alias("score"))
    return S.top_k(scored, k, [F.desc("score"), F.asc("path"), F.asc("line_no")])
