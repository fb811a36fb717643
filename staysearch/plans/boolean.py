"""Boolean combinations of text clauses and typed predicates.

Every clause yields ``(doc_key, clause, score)`` rows: text clauses their
BM25 scores, predicate clauses the matching properties with a constant.
``combine_clauses`` unions them and decides hits and scores in one
aggregation by document, whatever the number of clauses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysearch.operators import predicates as P
from staysearch.operators import search as S
from staysearch.plans.context import Workspace


def _order():
    return [F.desc("score"), F.asc("id")]


def _text_clause(ws: Workspace, clause: int, field: str, text: str) -> DataFrame:
    hits = S.bm25_hits(ws.index([field], ("properties",)), field, text, ws.stop_words)
    return hits.select("doc_key", F.lit(clause).alias("clause"), "score")


def _predicate_clause(props: DataFrame, clause: int, condition, score: float = 1.0) -> DataFrame:
    return props.where(condition).select(
        F.col("id").cast("string").alias("doc_key"), F.lit(clause).alias("clause"), F.lit(score).alias("score")
    )


def _combine(parts: list[DataFrame], occurs: dict[int, str]) -> DataFrame:
    hits = S.combine_clauses(reduce(DataFrame.unionByName, parts), occurs)
    return hits.select(F.col("doc_key").cast("bigint").alias("id"), "score")


def bool_must_must(
    spark: SparkSession,
    root: str,
    column: str = "review_scores_rating",
    op: str | None = ">=",
    value: float = 4.7,
    field: str = "amenity",
    text: str = "pool",
    k: int = 10,
) -> DataFrame:
    """Numeric comparison (cent rules) AND text match; the numeric clause adds 1.0."""
    P.check_column(column, P.DECIMAL_COLUMNS)
    ws = Workspace.of(spark, root)
    parts = [
        _text_clause(ws, 0, field, text),
        _predicate_clause(ws.properties, 1, P.cent_rule(F.col(column), op, value)),
    ]
    return S.top_k(_combine(parts, {0: "must", 1: "must"}), k, _order())


def bool_must_not(
    spark: SparkSession,
    root: str,
    column: str = "bedrooms",
    op: str = ">=",
    value: float = 3,
    field: str = "description",
    excluded: str = "pool",
    k: int = 10,
) -> DataFrame:
    """Integer condition AND NOT text; every hit scores 1.0, smallest ids first."""
    P.check_column(column, P.INT_COLUMNS)
    ws = Workspace.of(spark, root)
    parts = [_predicate_clause(ws.properties, 0, P.int_comparison(F.col(column), op, value))]
    occurs = {0: "must"}
    if S.field_terms(field, excluded, ws.stop_words):
        parts.append(_text_clause(ws, 1, field, excluded))
        occurs[1] = "must_not"
    return S.top_k(_combine(parts, occurs), k, [F.asc("id")])


def bool_should(
    spark: SparkSession,
    root: str,
    field: str = "description",
    text: str = "pool",
    column: str = "bedrooms",
    op: str = ">=",
    value: float = 4,
    k: int = 10,
) -> DataFrame:
    """Text OR integer condition; a document meeting both ranks higher."""
    P.check_column(column, P.INT_COLUMNS)
    ws = Workspace.of(spark, root)
    parts = [
        _text_clause(ws, 0, field, text),
        _predicate_clause(ws.properties, 1, P.int_comparison(F.col(column), op, value)),
    ]
    return S.top_k(_combine(parts, {0: "should", 1: "should"}), k, _order())


def bool_advanced(
    spark: SparkSession,
    root: str,
    field: str = "description",
    text: str = "pool",
    column: str = "price",
    low: float = 100.0,
    high: float = 300.0,
    optional_field: str = "amenity",
    optional_text: str = "wifi",
    k: int = 10,
) -> DataFrame:
    """Required text, NOT a closed numeric range (missing values stay), optional text adds score."""
    P.check_column(column, P.DECIMAL_COLUMNS)
    ws = Workspace.of(spark, root)
    parts = [
        _text_clause(ws, 0, field, text),
        _predicate_clause(ws.properties, 1, F.col(column).between(low, high), 0.0),
        _text_clause(ws, 2, optional_field, optional_text),
    ]
    return S.top_k(_combine(parts, {0: "must", 1: "must_not", 2: "should"}), k, _order())


def bool_filter(
    spark: SparkSession,
    root: str,
    field: str = "contents",
    text: str = "pool",
    price_min: float | None = 50.0,
    price_max: float | None = 500.0,
    label: tuple | None = ("property_type", "Entire Home"),
    superhost: int | None = 1,
    k: int = 10,
) -> DataFrame:
    """Text search restricted by unscored filters: price range, category label, host flag."""
    ws = Workspace.of(spark, root)
    props = ws.properties
    cond = F.lit(True)
    if price_min is not None or price_max is not None:
        cond = cond & P.numeric_range(F.col("price"), price_min, True, price_max, True)
    if label is not None:
        dim, value = label
        cond = cond & P.label_equals(F.col(dim), value)
    if superhost is not None:
        flagged = ws.hosts.where(F.col("host_is_superhost") == int(superhost)).select("host_id")
        props = props.join(flagged, "host_id", "left_semi")
    parts = [_text_clause(ws, 0, field, text), _predicate_clause(props, 1, cond, 0.0)]
    return S.top_k(_combine(parts, {0: "must", 1: "filter"}), k, _order())
