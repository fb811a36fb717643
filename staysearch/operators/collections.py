"""From raw listing lines to the properties and hosts collections.

A listing line is one data line of a listings file (``row_no`` is its
position, ``load_no`` the file: 0 is the full file, higher numbers are later
update files).  ``normalize_lines`` is a pure projection; the collections are
one keyed reduction each:

* a property is the line with the greatest ``(load_no, row_no)`` of its id
  (last wins, across and inside files);
* a host is, in the latest file that mentions it, its first line.

Both reductions are ``row_number() == 1`` over a key window.  Spark plans
that as a partial group limit before the shuffle, so a key that holds a
large share of all lines (the busiest host) is cut to one row per task
before any data moves.  Lines delivered twice are identical, so they never
change a winner and need no de-duplication here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysearch.functions import normalize as N
from staysearch.schema import HOST_COLUMNS, PROPERTY_COLUMNS, RAW_LISTING_COLUMNS


def with_raw_columns(lines: DataFrame) -> DataFrame:
    """Add every raw listing column missing from ``lines`` as a null string."""
    missing = [c for c in RAW_LISTING_COLUMNS if c not in lines.columns]
    return lines.select("*", *[F.lit(None).cast("string").alias(c) for c in missing]) if missing else lines


def reject_reason(id_cell: Column, listing_id: Column, lat: Column, lon: Column) -> Column:
    """First reason that rejects a line: missing_id, bad_id, bad_geo, else null."""
    return (
        F.when(N.missing_id(id_cell), F.lit("missing_id"))
        .when(listing_id.isNull(), F.lit("bad_id"))
        .when(N.out_of_range_point(lat, lon), F.lit("bad_geo"))
    )


def property_contents() -> Column:
    """The catch-all text of a listing, from its cleaned columns."""
    c = F.col
    return F.concat_ws(
        " ",
        c("name"),
        c("description"),
        c("neighborhood_overview"),
        c("neighbourhood_cleansed"),
        c("property_type"),
        c("amenity"),
        F.concat(N.double_text(c("bathrooms_value")), F.lit(" bathrooms")),
        c("bathrooms_text"),
        F.concat(c("bedrooms").cast("string"), F.lit(" bedrooms")),
        F.concat(F.lit("price "), N.double_text(c("price"))),
        F.concat(c("number_of_reviews").cast("string"), F.lit(" reviews")),
        F.concat(F.lit("rating "), N.double_text(c("review_scores_rating"))),
    )


def host_contents() -> Column:
    """The catch-all text of a host, from its cleaned columns."""
    c = F.col
    return F.concat_ws(
        " ",
        c("host_name"),
        c("host_location"),
        c("host_neighbourhood"),
        c("host_about"),
        c("host_response_time"),
        F.when(c("host_is_superhost") == 1, F.lit("superhost")),
    )


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Every listing line with its key, reject reason and cleaned columns.

    A projection only: no shuffle, and Catalyst prunes the expressions a
    caller does not select.
    """
    c = F.col
    raw = with_raw_columns(lines)
    lat, lon = N.geo_pair(c("latitude"), c("longitude"))
    raw_lat, raw_lon = N.parse_double(c("latitude")), N.parse_double(c("longitude"))
    listing_id = N.parse_listing_id(c("id"))
    bathrooms_value = N.parse_double(c("bathrooms"))
    price = N.parse_price(c("price"))
    reviews = N.parse_int_via_double(c("number_of_reviews"))
    rating = N.parse_double(c("review_scores_rating"))
    bedrooms = N.parse_int_via_double(c("bedrooms"))
    description = N.clean_html(c("description"))
    overview = N.clean_html(c("neighborhood_overview"))
    host_about = N.clean_html(c("host_about"))
    neighbourhood = N.category_label(c("neighbourhood_cleansed"))
    property_type = N.category_label(c("property_type"))
    response_time = N.category_label(c("host_response_time"))
    amenity = N.parse_amenities(c("amenities"))
    superhost = N.superhost_flag(c("host_is_superhost"), "strict")
    host_since = N.parse_date(c("host_since"))
    name = N.text_or_null(c("name"))
    bathrooms_text = N.text_or_null(c("bathrooms_text"))
    host_name = N.text_or_null(c("host_name"))
    host_location = N.text_or_null(c("host_location"))
    host_neighbourhood = N.text_or_null(c("host_neighbourhood"))

    cleaned = raw.select(
        c("row_no"),
        c("load_no"),
        c("loaded_at") if "loaded_at" in raw.columns else F.lit(None).cast("timestamp").alias("loaded_at"),
        c("id").alias("id_text"),
        listing_id.alias("id"),
        reject_reason(c("id"), listing_id, raw_lat, raw_lon).alias("reject_reason"),
        N.trimmed_or_null(c("listing_url")).alias("listing_url"),
        name.alias("name"),
        description.alias("description"),
        overview.alias("neighborhood_overview"),
        neighbourhood.alias("neighbourhood_cleansed"),
        N.category_original(c("neighbourhood_cleansed")).alias("neighbourhood_cleansed_original"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        property_type.alias("property_type"),
        N.category_original(c("property_type")).alias("property_type_original"),
        amenity.alias("amenity"),
        price.alias("price"),
        reviews.alias("number_of_reviews"),
        rating.alias("review_scores_rating"),
        bathrooms_value.try_cast("int").alias("bathrooms"),
        bathrooms_value.alias("bathrooms_value"),
        bathrooms_text.alias("bathrooms_text"),
        bedrooms.alias("bedrooms"),
        N.empty_to_null(c("host_id")).alias("host_id"),
        F.when(N.trim_ws(c("host_id")) != "", c("host_id")).alias("host_key"),
        N.trimmed_or_null(c("host_url")).alias("host_url"),
        host_name.alias("host_name"),
        host_since.alias("host_since"),
        N.date_to_epoch_ms(host_since).alias("host_since_ms"),
        F.when(host_since.isNotNull(), c("host_since")).alias("host_since_original"),
        host_location.alias("host_location"),
        host_neighbourhood.alias("host_neighbourhood"),
        host_about.alias("host_about"),
        response_time.alias("host_response_time"),
        N.category_original(c("host_response_time")).alias("host_response_time_original"),
        superhost.alias("host_is_superhost"),
        N.superhost_flag(c("host_is_superhost"), "wide").alias("host_is_superhost_wide"),
    )
    return cleaned.select("*", property_contents().alias("property_contents"), host_contents().alias("host_contents"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``row_no``: a line delivered twice counts once."""
    return lines.dropDuplicates(["row_no"])


def property_candidates(norm: DataFrame) -> DataFrame:
    """Lines that can become a property: valid id and not rejected."""
    return norm.where(F.col("reject_reason").isNull())


def host_candidates(norm: DataFrame) -> DataFrame:
    """Lines that can become a host: not rejected as missing_id or bad_geo, non-blank host id."""
    ok = F.col("reject_reason").isNull() | (F.col("reject_reason") == "bad_id")
    return norm.where(ok & F.col("host_key").isNotNull())


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """The first row of every ``key`` in ``order`` (planned as a partial top-1)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def property_rows(winners: DataFrame) -> DataFrame:
    """Shape winning lines as properties collection rows.

    The catch-all text repeats most other columns, so it is put together here,
    after the lines have been shuffled.
    """
    return winners.select(
        F.col("id"),
        F.col("load_no").alias("source_load_no"),
        F.col("row_no").alias("source_row_no"),
        *[F.col(c) for c in PROPERTY_COLUMNS[3:-1]],
        property_contents().alias("contents"),
    )


def host_rows(winners: DataFrame) -> DataFrame:
    """Shape winning lines as hosts collection rows."""
    return winners.select(
        F.col("host_key").alias("host_id"),
        F.col("load_no").alias("source_load_no"),
        F.col("row_no").alias("source_row_no"),
        *[F.col(c) for c in HOST_COLUMNS[3:-1]],
        host_contents().alias("contents"),
    )


def current_properties(norm: DataFrame) -> DataFrame:
    """One row per valid id from its latest line: greatest load_no, then row_no."""
    winners = latest_per_key(property_candidates(norm), "id", [F.desc("load_no"), F.desc("row_no")])
    return property_rows(winners)


def current_hosts(norm: DataFrame) -> DataFrame:
    """One row per host id: its first line in the latest file that mentions it."""
    winners = latest_per_key(host_candidates(norm), "host_key", [F.desc("load_no"), F.asc("row_no")])
    return host_rows(winners)


def rejected_lines(norm: DataFrame) -> DataFrame:
    """Quarantine rows: every rejected line once, with its reason."""
    return distinct_lines(
        norm.where(F.col("reject_reason").isNotNull()).select("row_no", "load_no", "reject_reason", "id_text")
    ).withColumnRenamed("reject_reason", "reason")


def rejects_by_reason(norm: DataFrame) -> DataFrame:
    """Rejected lines counted per file and reason."""
    return (
        rejected_lines(norm)
        .groupBy("load_no", "reason")
        .agg(F.count("*").alias("lines"))
    )


def upsert_properties(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keyed upsert: the row with the greater (load, row) version wins per id."""
    both = current.unionByName(incoming)
    return latest_per_key(both, "id", [F.desc("source_load_no"), F.desc("source_row_no")])


def upsert_hosts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keyed upsert: a later file replaces a host; inside one file the first line stays."""
    both = current.unionByName(incoming)
    return latest_per_key(both, "host_id", [F.desc("source_load_no"), F.asc("source_row_no")])
