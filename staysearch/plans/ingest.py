"""Jobs over raw listing lines: cleaning, tokens, collections, rejects, build runs.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame.  Per-line outputs hold one row per ``row_no`` (a line
delivered twice counts once); the de-duplication shuffles only the columns a
job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysearch.functions import analysis as A
from staysearch.operators import collections as C
from staysearch.plans import build as BLD
from staysearch.plans.context import Workspace
from staysearch.session import scratch_path
from staysearch.sources.text_lines import parse_lines


# Columns whose changes a listing's history names.
COMPARED = (
    "amenity", "bathrooms", "bedrooms", "description", "host_id", "name", "neighbourhood_cleansed", "number_of_reviews",
    "price", "property_type", "review_scores_rating",
)


def _per_line(spark: SparkSession, root: str, *cols, where=None) -> DataFrame:
    norm = Workspace.of(spark, root).norm
    if where is not None:
        norm = norm.where(where)
    return C.distinct_lines(norm.select("row_no", *cols))


def norm_price(spark: SparkSession, root: str) -> DataFrame:
    """Price of every listing line as a double (``$`` and ``,`` removed)."""
    return _per_line(spark, root, "price")


def norm_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Review count, bedrooms, bathrooms (truncated integers) and rating of every line."""
    return _per_line(spark, root, "number_of_reviews", "bedrooms", "bathrooms", "review_scores_rating")


def norm_amenities(spark: SparkSession, root: str) -> DataFrame:
    """Amenity list text of every line parsed into an array of items."""
    return _per_line(spark, root, "amenity")


def norm_geo(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude of every line, present only when both parse."""
    return _per_line(spark, root, "latitude", "longitude")


def norm_category(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed originals and lower-cased labels of the three category columns."""
    return _per_line(
        spark, root,
        "neighbourhood_cleansed", "neighbourhood_cleansed_original",
        "property_type", "property_type_original",
        "host_response_time", "host_response_time_original",
    )


def norm_html(spark: SparkSession, root: str) -> DataFrame:
    """Description, overview and host about text with basic HTML replaced by spaces."""
    return _per_line(spark, root, "description", "neighborhood_overview", "host_about")


def norm_dates(spark: SparkSession, root: str) -> DataFrame:
    """Host-since date, its epoch milliseconds and the original text when it parsed."""
    return _per_line(spark, root, "host_since", "host_since_ms", "host_since_original")


def norm_flag(spark: SparkSession, root: str, mode: str = "strict") -> DataFrame:
    """Superhost flag of every line as 0/1 ('strict' or 'wide' spellings)."""
    column = {"strict": "host_is_superhost", "wide": "host_is_superhost_wide"}.get(mode)
    if column is None:
        raise ValueError(f"unknown flag mode {mode!r}; use 'strict' or 'wide'")
    return _per_line(spark, root, F.col(column).alias("host_is_superhost"))


def norm_urls(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed listing and host URLs; blanks become null."""
    return _per_line(spark, root, "listing_url", "host_url")


def norm_text_fields(spark: SparkSession, root: str) -> DataFrame:
    """Plain text cells as written; blank cells become null."""
    return _per_line(spark, root, "name", "bathrooms_text", "host_name", "host_location", "host_neighbourhood")


def contents_property(spark: SparkSession, root: str) -> DataFrame:
    """Catch-all searchable text of every listing line."""
    return _per_line(spark, root, F.col("property_contents").alias("contents"))


def contents_host(spark: SparkSession, root: str) -> DataFrame:
    """Catch-all searchable text of the host of every line that names a host."""
    return _per_line(spark, root, F.col("host_contents").alias("contents"), where=F.col("host_key").isNotNull())


def tokens_standard(spark: SparkSession, root: str, column: str = "name") -> DataFrame:
    """Standard tokens with positions of one text column of every line."""
    lines = _per_line(spark, root, column)
    return lines.select("row_no", F.posexplode(A.standard(F.col(column))).alias("pos", "token")).select(
        "row_no", F.col("pos").cast("int").alias("pos"), "token"
    )


def tokens_english(spark: SparkSession, root: str, column: str = "description") -> DataFrame:
    """English terms (stop words dropped, Porter-stemmed) with positions of every line."""
    ws = Workspace.of(spark, root)
    lines = C.distinct_lines(ws.norm.select("row_no", column))
    terms = lines.select("row_no", F.posexplode(A.english(F.col(column), ws.stop_words)).alias("pos", "term"))
    return terms.where(F.col("term").isNotNull()).select("row_no", F.col("pos").cast("int").alias("pos"), "term")


def tokens_multivalued(spark: SparkSession, root: str) -> DataFrame:
    """English terms of every line's amenities; positions run on across the items, as phrase search needs."""
    stops = Workspace.of(spark, root).stop_words
    tokens = F.transform("amenity", lambda item: A.english_tokens(item, stops))
    items = F.flatten(F.transform("_tokens", lambda t, i: F.array_repeat(i, F.size(t))))
    lines = _per_line(spark, root, "amenity").select("row_no", tokens.alias("_tokens"))
    terms = lines.select("row_no", items.alias("_items"), A.stem_terms(F.flatten("_tokens")).alias("_terms"))
    placed = terms.select("row_no", "_items", F.posexplode("_terms").alias("pos", "term")).where(F.col("term").isNotNull())
    return placed.select("row_no", F.col("_items")[F.col("pos")].alias("item"), "pos", "term")


def listing_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each listing, one per file that has it, with the price before and the columns that changed.

    The history is written to ``out_dir``, by default a new folder under the
    checkpoint root.  A listing has at most one version per file, so its
    versions stay few however many lines repeat it.
    """
    accepted = C.property_candidates(Workspace.of(spark, root).norm).select("id", "load_no", "row_no", *COMPARED)
    versions = C.latest_per_key(accepted, ["id", "load_no"], [F.desc("row_no")])
    in_order = Window.partitionBy("id").orderBy("load_no")
    before = F.col("_before")
    changes = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in COMPARED]))
    history = versions.select(
        "*", F.lag(F.struct(*COMPARED)).over(in_order).alias("_before"), F.lead("load_no").over(in_order).alias("next_load_no")
    ).select(
        "id", "load_no", F.col("row_no").alias("source_row_no"), "next_load_no", "price", before["price"].alias("previous_price"),
        F.when(before.isNull(), F.array().cast("array<string>")).otherwise(changes).alias("changed"),
    )
    out = out_dir or scratch_path(spark, "listing-history")
    history.write.parquet(out)
    return spark.read.parquet(out)


def current_properties(spark: SparkSession, root: str) -> DataFrame:
    """Current properties after every file: one row per listing id, from its latest line."""
    return Workspace.of(spark, root).properties


def current_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Current hosts after every file: in the latest file naming a host, its first line."""
    return Workspace.of(spark, root).hosts.select("host_id", "source_load_no", "source_row_no", "host_name")


def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Rejected listing lines counted per file and reason."""
    return C.rejects_by_reason(Workspace.of(spark, root).norm)


def run_summary(spark: SparkSession, root: str, max_errors: int | None = 100) -> DataFrame:
    """Summary of a build over the full file (load 0): lines, properties, hosts, errors, abort."""
    norm = Workspace.of(spark, root).norm.where(F.col("load_no") == 0)
    return BLD.summarize(norm, max_errors)


def build_dry_run(spark: SparkSession, root: str, max_errors: int | None = 100) -> DataFrame:
    """Check the full file without building: the summary that a build of it would have; no table is written."""
    return run_summary(spark, root, max_errors)


def error_budget_check(spark: SparkSession, root: str, max_errors: int | None = 100) -> DataFrame:
    """Per file: error lines against the budget and whether a build must abort."""
    return BLD.budget_check(Workspace.of(spark, root).norm, max_errors)


def build_collections(spark: SparkSession, root: str, max_errors: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Build both collections from the full file (load 0) and list their members.

    Runs the build job into ``out_dir`` (a fresh folder under the checkpoint
    root by default), then reads the written tables back:
    ``(entity, key, source_row_no)``.
    """
    ws = Workspace.of(spark, root)
    out = out_dir or scratch_path(spark, "build")
    BLD.run_build(spark, ws.lines.where(F.col("load_no") == 0), out, mode="rebuild", max_errors=max_errors)
    paths = BLD.output_paths(out)
    props = spark.read.parquet(paths.properties).select(
        F.lit("property").alias("entity"), F.col("id").cast("string").alias("key"), "source_row_no"
    )
    hosts = spark.read.parquet(paths.hosts).select(
        F.lit("host").alias("entity"), F.col("host_id").alias("key"), "source_row_no"
    )
    return props.unionByName(hosts)


def update_collections(spark: SparkSession, root: str, max_errors: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Build from the full file, then apply every update file in order as a keyed upsert.

    Each file is one ``update`` run reading the previous run's folder and
    writing a new one.  Returns ``(id, source_row_no, host_id)`` of the final
    properties table.
    """
    ws = Workspace.of(spark, root)
    base = out_dir or scratch_path(spark, "update")
    loads = [r.load_no for r in ws.lines.select("load_no").distinct().orderBy("load_no").collect()]
    previous = None
    for load in loads:
        out = f"{base}/load={load}"
        lines = ws.lines.where(F.col("load_no") == load)
        if previous is None:
            BLD.run_build(spark, lines, out, mode="build", max_errors=max_errors)
        else:
            BLD.run_build(spark, lines, out, mode="update", previous_dir=previous, max_errors=max_errors)
        previous = out
    return spark.read.parquet(BLD.output_paths(previous).properties).select("id", "source_row_no", "host_id")


def note_lines_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parse ``id,body`` text lines into documents with an optional 32-bit id."""
    return parse_lines(Workspace.of(spark, root).table("note_lines")).select("path", "line_no", "id", "body")
