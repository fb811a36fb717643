"""What words and phrases the collections hold, and which words of searches they lack."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysearch.functions import analysis as A
from staysearch.operators import search as S
from staysearch.operators.postings import field_text
from staysearch.plans.context import Workspace
from staysearch.plans.requests import analyze_by_field, prepared_requests
from staysearch.schema import FIELD_ANALYZERS, HOSTS, PROPERTIES
from staysearch.session import scratch_path


def _per_field(docs: DataFrame, corpus: str, columns: dict) -> DataFrame:
    """One row per document and field with the field's array: corpus, field, items."""
    arrays = docs.select(*[c.alias(f"_{f}") for f, c in columns.items()])
    rows = [F.struct(F.lit(f).alias("field"), F.col(f"_{f}").alias("items")) for f in columns]
    return arrays.select(F.lit(corpus).alias("corpus"), F.inline(F.array(*rows)))


def phrase_catalogue(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every pair of neighbouring terms of both collections: its documents and its occurrences.

    Pairs are found and added up inside each document's row, so the only
    shuffle adds counts that are already summed per task.  The table is
    written to ``out_dir``, by default a new folder under the checkpoint root.
    """
    ws = Workspace.of(spark, root)
    parts = []
    for corpus, docs in ((PROPERTIES, ws.properties), (HOSTS, ws.hosts)):
        fields = {f: a for f, a in FIELD_ANALYZERS[corpus].items() if a != "keyword"}  # a keyword is one term
        terms = _per_field(docs, corpus, {f: A.analyze(field_text(docs, f), a, ws.stop_words) for f, a in fields.items()})
        # No term holds a space; a dropped word is null and so is every pair with it.
        following = F.slice("items", F.lit(2), F.size("items"))
        pairs = terms.where("items is not null").select("corpus", "field", F.zip_with("items", following, lambda a, b: F.concat(a, F.lit(" "), b)).alias("pairs"))
        parts.append(pairs.select("corpus", "field", F.inline(A.term_positions("pairs"))))
    counted = parts[0].unionByName(parts[1]).groupBy("corpus", "field", "term").agg(
        F.count("*").alias("docs"), F.sum(F.size("positions")).alias("times"))
    both = F.split("term", " ")
    out = out_dir or scratch_path(spark, "phrase-catalogue")
    counted.select("corpus", "field", both[0].alias("first_term"), both[1].alias("second_term"), "docs", "times").write.partitionBy("corpus", "field").parquet(out)
    return spark.read.parquet(out).select("corpus", "field", "first_term", "second_term", "docs", "times")


def field_words(ws: Workspace, fields: list[str]) -> DataFrame:
    """Words of some fields before stemming: target, field, word, term, docs; target ``both`` adds up the collections."""
    tokens = {"standard": lambda c: A.standard(c), "english": lambda c: A.english_tokens(c, ws.stop_words), "keyword": lambda c: A.keyword(c)}
    parts = []
    for corpus, docs in ((PROPERTIES, ws.properties), (HOSTS, ws.hosts)):
        columns = {f: F.array_distinct(F.array_compact(tokens[a](field_text(docs, f)))) for f, a in FIELD_ANALYZERS[corpus].items() if f in fields}
        if columns:
            parts.append(_per_field(docs, corpus, columns).select(F.col("corpus").alias("target"), "field", F.explode("items").alias("word")))
    words = reduce(DataFrame.unionByName, parts).groupBy("target", "field", "word").agg(F.count("*").alias("docs"))
    both = words.groupBy("field", "word").agg(F.sum("docs").alias("docs")).withColumn("target", F.lit("both"))
    english = sorted({f for found in FIELD_ANALYZERS.values() for f, a in found.items() if a == "english"})
    term = F.when(F.col("field").isin(english), A.stem_terms(F.array("word"))[0]).otherwise(F.col("word"))
    return words.unionByName(both).withColumn("term", term)


def spelling_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Words of submitted searches that no document of the searched field has, with the closest word that some have."""
    ws = Workspace.of(spark, root)
    return suggest_words(ws, ws.table("search_requests"))


def suggest_words(ws: Workspace, requests: DataFrame) -> DataFrame:
    """Unknown words of requests (request_id, target, field, query_text) and what may have been meant.

    The suggestion is at most two edits away: the nearest one, then that of
    most documents.  Equal questions are answered once.  Words are compared by
    what is left of them after up to two deletions, not with every other word.
    """
    spark = ws.spark
    requests = prepared_requests(requests)
    searchable = sorted({f for fields in FIELD_ANALYZERS.values() for f in fields})
    fields = [r.field for r in requests.where(F.col("field").isin(searchable)).select("field").distinct().collect()]
    if not fields:
        return spark.createDataFrame([], "request_id long, word string, suggestion string, edits int")
    path = scratch_path(spark, "field-words")
    field_words(ws, fields).write.parquet(path)
    known = spark.read.parquet(path)

    english = F.col("field").isin([f for f in fields if any(a.get(f) == "english" for a in FIELD_ANALYZERS.values())])
    keyword = F.col("field").isin([f for f in fields if any(a.get(f) == "keyword" for a in FIELD_ANALYZERS.values())])
    words = F.when(english, A.english_tokens("body", ws.stop_words)).when(keyword, A.keyword("body")).otherwise(A.standard("body"))
    in_target = reduce(lambda a, b: a | b, [F.col("target").isin(corpus, "both") & F.col("field").isin(list(found)) for corpus, found in FIELD_ANALYZERS.items()])
    asked = requests.where(in_target & F.col("field").isin(fields)).select(
        "request_id", "target", "field", F.explode(F.arrays_zip(words.alias("word"), analyze_by_field(F.col("body"), F.col("field"), ws.stop_words).alias("term"))).alias("w"))
    asked = asked.select("request_id", "target", "field", "w.word", "w.term").where("term is not null").distinct()
    unknown = asked.join(known.select("target", "field", "term").distinct(), ["target", "field", "term"], "left_anti")

    questions = unknown.select("target", "field", F.col("word").alias("asked")).distinct()
    near = F.sequence(F.greatest(F.length("asked") - S.MOST_EDITS, F.lit(0)), F.length("asked") + S.MOST_EDITS)
    sizes = questions.select("target", "field", F.explode(near).alias("size")).distinct()
    candidates = known.withColumn("size", F.length("word")).join(sizes, ["target", "field", "size"], "left_semi")
    pairs = (candidates.select("target", "field", "word", "docs", F.explode(S.deletions(F.col("word"))).alias("rest"))
             .join(questions.select("*", F.explode(S.deletions(F.col("asked"))).alias("rest")), ["target", "field", "rest"])
             .select("target", "field", "asked", "word", "docs").distinct()
             .withColumn("edits", S.edit_distance(F.col("asked"), F.col("word"))).where(F.col("edits") <= S.MOST_EDITS))
    best = pairs.groupBy("target", "field", F.col("asked").alias("word")).agg(
        F.min(F.struct("edits", (-F.col("docs")).alias("fewer"), F.col("word").alias("suggestion"))).alias("best"))
    return unknown.join(best, ["target", "field", "word"], "left").select("request_id", "word", "best.suggestion", "best.edits")
