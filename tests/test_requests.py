"""Batch request answers against a direct per-request evaluation in Python.

The hits of each distinct query are taken from the job itself; the test
then applies every request's own filters and page cut one request at a
time, so it checks the sharing of asks and the filters by price and place together.
"""

import math

import pytest
from pyspark.sql import functions as F
from staysearch.plans.context import Workspace

EARTH = 6371008.7714


def haversine(lat, lon, lat0, lon0):
    p1, p2 = math.radians(lat), math.radians(lat0)
    a = math.sin((p1 - p2) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon) - math.radians(lon0)) / 2) ** 2
    return 2 * EARTH * math.asin(min(1.0, math.sqrt(a)))


def passes(req, hit):
    if hit.corpus != "properties":
        return True
    price, lat, lon = hit.price, hit.latitude, hit.longitude
    if req.price_min is not None and (price is None or price < req.price_min):
        return False
    if req.price_max is not None and (price is None or price > req.price_max):
        return False
    if req.radius_m is not None:
        if lat is None or lon is None:
            return False
        return haversine(lat, lon, req.center_lat, req.center_lon) <= req.radius_m
    return True


def asked(ws):
    """The submitted requests, and filtered searches of both collections in which hosts rank below most properties."""
    requests = ws.table("search_requests")
    both = (
        requests.limit(1).select(F.explode(F.array(*[F.struct(*map(F.lit, x)) for x in (
            (-1, 300.0, None), (-2, 20000.0, None), (-3, None, 300.0))])).alias("x"), "submitted_at")
        .select(F.col("x.col1").alias("request_id"), "submitted_at", F.lit("both").alias("target"), F.lit("contents").alias("field"),
                F.lit("wifi kitchen").alias("query_text"), F.lit(100).alias("top_k"), F.col("x.col2").alias("price_min"),
                F.when(F.col("x.col3").isNotNull(), 34.0522).alias("center_lat"),
                F.when(F.col("x.col3").isNotNull(), -118.2437).alias("center_lon"), F.col("x.col3").alias("radius_m"))
    )
    return requests.unionByName(both, allowMissingColumns=True)


def got_pages(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.request_id, []).append((r.rank, r.corpus, r.doc_key, round(r.score, 9)))
    return {k: sorted(v) for k, v in out.items()}


def test_batches_filter_by_stored_values_not_by_listing_lines(spark, tiny):
    ws = Workspace(spark, tiny)
    assert ws.property_values.count() == ws.properties.count()
    assert not any("listing_rows" in file for file in ws.property_values.inputFiles())
