"""Facet counts and drill-down over all hits of a catch-all text search.

Counting is ``groupBy(dim, label).count()`` on the un-limited hit set, with
partial aggregation before the shuffle, so a label that a third of all
listings carry costs no more than any other.  Dimensions are stacked into a
long ``(dim, label)`` form so one aggregation serves every dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysearch.operators import search as S
from staysearch.plans.context import Workspace
from staysearch.schema import HOST_SINCE_PERIODS

PROPERTY_DIMS = ("neighbourhood_cleansed", "property_type")


def _property_hits(ws: Workspace, text: str | None) -> DataFrame:
    """Current properties matching ``text`` on contents (all when empty), with score."""
    props = ws.properties
    if text is None or not text.strip():
        return props.withColumn("score", F.lit(1.0))
    hits = S.bm25_hits(ws.index(["contents"], ("properties",)), "contents", text, ws.stop_words)
    return props.join(hits.select(F.col("doc_key").cast("bigint").alias("id"), "score"), "id")


def _host_hits(ws: Workspace, text: str | None) -> DataFrame:
    hosts = ws.hosts
    if text is None or not text.strip():
        return hosts.withColumn("score", F.lit(1.0))
    hits = S.bm25_hits(ws.index(["contents"], ("hosts",)), "contents", text, ws.stop_words, corpus="hosts")
    return hosts.join(hits.select(F.col("doc_key").alias("host_id"), "score"), "host_id")


def stack_dims(df: DataFrame, dims, keys=()) -> DataFrame:
    """Long ``(*keys, dim, label)`` rows of the given label columns, nulls dropped."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).alias("label")) for d in dims])
    return df.select(*keys, F.inline(pairs)).where(F.col("label").isNotNull())


def top_labels(long: DataFrame, n: int, keys=("dim",)) -> DataFrame:
    """Label counts per key group, best ``n`` (ties by label), with rank."""
    counts = long.groupBy(*keys, "label").agg(F.count("*").alias("n"))
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("label"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def facet_all_dims(spark: SparkSession, root: str, text: str = "pool", n: int = 100) -> DataFrame:
    """Best ``n`` labels per property dimension among all hits of a contents search."""
    hits = _property_hits(Workspace.of(spark, root), text)
    return top_labels(stack_dims(hits, PROPERTY_DIMS), n).select("dim", "label", "n", "rank")


def facet_top_children(spark: SparkSession, root: str, text: str = "yoga", n: int = 10) -> DataFrame:
    """Best ``n`` response-time labels among hosts matching a contents search."""
    hits = _host_hits(Workspace.of(spark, root), text)
    long = stack_dims(hits, ("host_response_time",))
    return top_labels(long, n).select("label", "n", "rank")


def host_since_period(c) -> F.Column:
    """Label of the fixed host-since period holding a date, null outside them."""
    out = None
    for label, first, last in HOST_SINCE_PERIODS:
        cond = c.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def facet_host_since_ranges(spark: SparkSession, root: str, text: str = "yoga") -> DataFrame:
    """Matching hosts counted per fixed host-since period; every period listed."""
    ws = Workspace.of(spark, root)
    hits = _host_hits(ws, text)
    counts = hits.select(host_since_period(F.col("host_since")).alias("label")).where(
        F.col("label").isNotNull()
    ).groupBy("label").agg(F.count("*").alias("n"))
    periods = spark.createDataFrame([(p[0],) for p in HOST_SINCE_PERIODS], "label string")
    return F.broadcast(periods).join(counts, "label", "left").select(
        "label", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )


def drill_down_label(
    spark: SparkSession,
    root: str,
    text: str = "pool",
    selections: tuple = (("property_type", "entire home"), ("property_type", "Entire rental unit")),
    k: int = 10,
) -> DataFrame:
    """Contents search restricted to labels: OR within a dimension, AND across; scores unchanged."""
    ws = Workspace.of(spark, root)
    hits = _property_hits(ws, text)
    by_dim: dict[str, list[str]] = {}
    for dim, label in selections:
        if dim not in PROPERTY_DIMS:
            raise ValueError(f"dimension must be one of {PROPERTY_DIMS}")
        by_dim.setdefault(dim, []).append(label.strip().lower())
    for dim, labels in by_dim.items():
        hits = hits.where(F.col(dim).isin(labels))
    return S.top_k(hits.select("id", "score"), k, [F.desc("score"), F.asc("id")])


def drill_down_range(spark: SparkSession, root: str, text: str = "yoga", label: str = "2015-2020", k: int = 10) -> DataFrame:
    """Host contents search restricted to one host-since period; scores unchanged."""
    periods = {p[0]: p for p in HOST_SINCE_PERIODS}
    if label not in periods:
        raise ValueError(f"unknown period {label!r}; use one of {tuple(periods)}")
    _, first, last = periods[label]
    hits = _host_hits(Workspace.of(spark, root), text)
    hits = hits.where(F.col("host_since").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return S.top_k(hits.select("host_id", "score"), k, [F.desc("score"), F.asc("host_id")])


def label_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every category label with its document count and number of original spellings."""
    ws = Workspace.of(spark, root)
    props = ws.properties.select(
        F.inline(F.array(
            F.struct(F.lit("neighbourhood_cleansed").alias("dim"), F.col("neighbourhood_cleansed").alias("label"),
                     F.col("neighbourhood_cleansed_original").alias("original")),
            F.struct(F.lit("property_type").alias("dim"), F.col("property_type").alias("label"),
                     F.col("property_type_original").alias("original")),
        ))
    )
    hosts = ws.hosts.select(
        F.lit("host_response_time").alias("dim"),
        F.col("host_response_time").alias("label"),
        F.col("host_response_time_original").alias("original"),
    )
    both = props.unionByName(hosts).where(F.col("label").isNotNull())
    return both.groupBy("dim", "label").agg(
        F.count("*").alias("n"), F.count_distinct("original").alias("spellings")
    )
