"""What the collections say about places and prices.

Each job compares current listings with each other: with the nearest ones of
their kind, with the rest of their neighbourhood, or with themselves one file
earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysearch.operators import collections as C
from staysearch.operators.neighbours import nearest_neighbours
from staysearch.plans.context import Workspace
from staysearch.session import scratch_path


def comparable_prices(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Every listing's price beside the median of its ``k`` nearest priced listings of equal type and bedrooms.

    Listings without a point, property type or bedrooms are left out.
    """
    props = Workspace.of(spark, root).properties.where(
        "latitude is not null and longitude is not null and property_type is not null and bedrooms is not null")
    # Points are read several times below, so the lines are cleaned once and the points written.
    path = scratch_path(spark, "priced-points")
    props.select("id", "price", "property_type", "bedrooms", "latitude", "longitude").write.parquet(path)
    props = spark.read.parquet(path)
    points = props.select("id", F.struct("property_type", "bedrooms").alias("group"), F.col("latitude").alias("lat"),
                          F.col("longitude").alias("lon"), F.col("price").isNotNull().alias("is_candidate"))
    prices = props.select(F.col("id").alias("neighbour"), F.col("price").alias("_price"))
    compared = nearest_neighbours(points, k).join(prices, "neighbour").groupBy("id").agg(
        F.count("*").cast("int").alias("comparables"), F.max("distance_m").alias("farthest_m"), F.median("_price").alias("median_price"))
    return props.select("id", "price").join(compared, "id", "left").select(
        "id", "price", F.coalesce("comparables", F.lit(0)).alias("comparables"), "farthest_m", "median_price")


def area_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Listings and median price of every neighbourhood after each file, with the median after the file before.

    A listing's line counts from its file on, until a later file has another
    one.  Lines with equal prices and files are added up first, so what is
    repeated for every file grows with the distinct prices of a neighbourhood.
    """
    ws = Workspace.of(spark, root)
    files = sorted(r.load_no for r in ws.lines.select("load_no").distinct().collect())
    accepted = C.property_candidates(ws.norm).select("id", "load_no", "row_no", "neighbourhood_cleansed", "price")
    versions = C.latest_per_key(accepted, ["id", "load_no"], [F.desc("row_no")])
    until = F.lead("load_no").over(Window.partitionBy("id").orderBy("load_no"))
    spans = (versions.withColumn("until", until).where("neighbourhood_cleansed is not null")
             .groupBy("neighbourhood_cleansed", "price", "load_no", "until").agg(F.count("*").alias("n")))
    states = (spans.select("neighbourhood_cleansed", "price", "n", F.col("load_no").alias("since"), "until",
                           F.posexplode(F.array(*map(F.lit, files))).alias("nth", "load_no"))
              .where("load_no >= since and (until is null or load_no < until)"))
    areas = states.groupBy("nth", "load_no", "neighbourhood_cleansed").agg(
        F.sum("n").alias("listings"), F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("n"))), F.lit(0)).alias("priced"),
        F.expr("percentile(price, 0.5d, n)").alias("median_price"))
    before = areas.select((F.col("nth") + 1).alias("nth"), "neighbourhood_cleansed", F.col("median_price").alias("previous_median"))
    return areas.join(before, ["nth", "neighbourhood_cleansed"], "left").select(
        "load_no", "neighbourhood_cleansed", "listings", "priced", "median_price", "previous_median")


def area_terms(spark: SparkSession, root: str, field: str = "description", k: int = 10) -> DataFrame:
    """The ``k`` terms of each neighbourhood whose share of its listings most exceeds their share of all.

    The score is the difference of the two shares times their ratio.  A term
    counts once a listing; listings without a neighbourhood or without a term
    in the field don't count.
    """
    ws = Workspace.of(spark, root)
    areas = ws.properties.where("neighbourhood_cleansed is not null").select(F.col("id").cast("string").alias("doc_key"), "neighbourhood_cleansed")
    found = ws.index([field], ("properties",)).postings.where((F.col("corpus") == "properties") & (F.col("field") == field)).join(areas, "doc_key")
    per_area = found.groupBy("neighbourhood_cleansed", "term").agg(F.count("*").alias("docs"))
    overall = per_area.groupBy("term").agg(F.sum("docs").alias("term_docs"))
    sizes = found.where("lead").groupBy("neighbourhood_cleansed").agg(F.count("*").alias("area_docs"))
    everything = sizes.agg(F.sum("area_docs").alias("all_docs"))  # one row
    share, usual = F.col("docs") / F.col("area_docs"), F.col("term_docs") / F.col("all_docs")
    scored = (per_area.join(overall, "term").join(sizes.join(F.broadcast(everything)), "neighbourhood_cleansed")
              .where(F.col("docs") * F.col("all_docs") > F.col("term_docs") * F.col("area_docs"))
              .select("neighbourhood_cleansed", "term", "docs", ((share - usual) * share / usual).alias("score")))
    best = Window.partitionBy("neighbourhood_cleansed").orderBy(F.desc("score"), F.asc("term"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "neighbourhood_cleansed", "rank", "term", "docs", "score")
