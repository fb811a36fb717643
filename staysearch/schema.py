"""Names shared by the jobs: raw cells, collection columns and search fields."""

from __future__ import annotations

# Raw cells of one listings file line, in file-header order.
RAW_LISTING_COLUMNS = (
    "id", "listing_url", "name", "description", "neighborhood_overview",
    "neighbourhood_cleansed", "latitude", "longitude", "property_type",
    "amenities", "price", "number_of_reviews", "review_scores_rating",
    "bathrooms", "bathrooms_text", "bedrooms", "host_id", "host_url",
    "host_name", "host_since", "host_location", "host_neighbourhood",
    "host_about", "host_response_time", "host_is_superhost",
)

# Columns of the properties collection.
PROPERTY_COLUMNS = (
    "id", "source_load_no", "source_row_no", "listing_url", "name",
    "description", "neighborhood_overview", "neighbourhood_cleansed",
    "neighbourhood_cleansed_original", "latitude", "longitude",
    "property_type", "property_type_original", "amenity", "price",
    "number_of_reviews", "review_scores_rating", "bathrooms", "bathrooms_text",
    "bedrooms", "host_id", "contents",
)

# Columns of the hosts collection.
HOST_COLUMNS = (
    "host_id", "source_load_no", "source_row_no", "host_url", "host_name",
    "host_since", "host_since_ms", "host_since_original", "host_location",
    "host_neighbourhood", "host_about", "host_response_time",
    "host_response_time_original", "host_is_superhost", "contents",
)

PROPERTIES = "properties"
HOSTS = "hosts"

# Searchable fields of each collection and the analyser each one uses, on
# both the index and the query side.
FIELD_ANALYZERS = {
    PROPERTIES: {
        "name": "standard",
        "description": "english",
        "neighborhood_overview": "english",
        "bathrooms_text": "english",
        "amenity": "english",
        "contents": "english",
        "neighbourhood_cleansed": "keyword",
        "property_type": "keyword",
    },
    HOSTS: {
        "host_name": "standard",
        "host_neighbourhood": "standard",
        "host_about": "english",
        "host_location": "english",
        "contents": "english",
        "host_response_time": "keyword",
    },
}

# Key column of each collection; postings carry it as text in ``doc_key``.
COLLECTION_KEYS = {PROPERTIES: "id", HOSTS: "host_id"}

# Reject reasons of listing lines, in the order they are checked.
REJECT_REASONS = ("missing_id", "bad_id", "bad_geo")

# Reasons that count against the error budget of a build.
ERROR_REASONS = ("missing_id", "bad_geo")

# Host-since periods used by range facets: label, first day, last day
# (both included).
HOST_SINCE_PERIODS = (
    ("2008-2015", "2008-01-01", "2015-01-01"),
    ("2015-2020", "2015-01-02", "2020-01-01"),
    ("2020-2026", "2020-01-02", "2026-01-01"),
)


def analyzer_for(field: str) -> str:
    """Analyser of a field name, whichever collection holds it."""
    for fields in FIELD_ANALYZERS.values():
        if field in fields:
            return fields[field]
    raise ValueError(f"unknown search field {field!r}")
