"""Column expressions that clean raw listing cells.

Every function takes and returns a ``Column`` built from built-in Spark
functions only, so the whole cleaning step stays inside whole-stage codegen
and runs wherever the rows already are (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed at both ends of cells: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole-number listing key: optional sign, digits, optional fraction made
# only of zeros (``123.0``).
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"

# The three HTML fragments the cleaner replaces by one space.
HTML_FRAGMENTS = ("<br />", "<br>", "&nbsp;")

# Flag spellings read as 1: strict mode (case ignored, not trimmed) and wide
# mode (trimmed, case ignored).
STRICT_TRUE = ("t", "true")
WIDE_TRUE = ("t", "true", "yes", "1")

# Length of result snippets, in characters, before the ellipsis.
SNIPPET_LENGTH = 200


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Cell with white space removed at both ends."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def trimmed_or_null(c) -> Column:
    """Trimmed cell, null when nothing is left."""
    return F.nullif(trim_ws(c), F.lit(""))


def text_or_null(c) -> Column:
    """Cell unchanged when it has a non-white-space character, else null."""
    c = col(c)
    return F.when(trim_ws(c) != "", c)


def empty_to_null(c) -> Column:
    """Cell unchanged, null when it is the empty string."""
    return F.nullif(col(c), F.lit(""))


def parse_double(c) -> Column:
    """Trimmed cell read as a double when it is a decimal number, else null."""
    t = trim_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_price(c) -> Column:
    """Price text without ``$`` and ``,`` read as a double."""
    return parse_double(F.translate(col(c), "$,", ""))


def parse_int_via_double(c) -> Column:
    """Decimal text truncated toward zero; null when it does not fit 32 bits."""
    return parse_double(c).try_cast("int")


def missing_id(c) -> Column:
    """True when the key cell is null, empty or only white space."""
    c = col(c)
    return c.isNull() | (trim_ws(c) == "")


def parse_listing_id(c) -> Column:
    """Exact 64-bit value of a whole-number key cell, else null."""
    t = trim_ws(c)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("bigint"))


def geo_pair(lat, lon) -> tuple[Column, Column]:
    """Latitude and longitude, both null unless both parse."""
    la, lo = parse_double(lat), parse_double(lon)
    both = la.isNotNull() & lo.isNotNull()
    return F.when(both, la), F.when(both, lo)


def out_of_range_point(lat: Column, lon: Column) -> Column:
    """True for a parsed point outside [-90, 90] x [-180, 180]."""
    return lat.isNotNull() & lon.isNotNull() & ((F.abs(lat) > 90) | (F.abs(lon) > 180))


def clean_html(c) -> Column:
    """Replace the basic HTML fragments by spaces; blank results become null."""
    out = col(c)
    for fragment in HTML_FRAGMENTS:
        out = F.replace(out, F.lit(fragment), F.lit(" "))
    return F.when(trim_ws(out) != "", out)


def category_original(c) -> Column:
    return trimmed_or_null(c)


def category_label(c) -> Column:
    """Trimmed, lower-cased label used for exact matching and facets."""
    return F.lower(trimmed_or_null(c))


def superhost_flag(c, mode: str = "strict") -> Column:
    """0/1 flag from the superhost text; never null."""
    if mode == "strict":
        hit = F.lower(col(c)).isin(*STRICT_TRUE)
    elif mode == "wide":
        hit = F.lower(trim_ws(c)).isin(*WIDE_TRUE)
    else:
        raise ValueError(f"unknown flag mode {mode!r}; use 'strict' or 'wide'")
    return F.when(hit, 1).otherwise(0)


def parse_date(c) -> Column:
    """Date of an exact ``yyyy-MM-dd`` cell holding a real calendar date."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def date_to_epoch_ms(d: Column) -> Column:
    """Milliseconds since 1970-01-01 at UTC midnight of the date."""
    return F.unix_date(d).cast("bigint") * F.lit(86_400_000)


_ITEM_END = "\uffff"  # no character, so no text holds it


def parse_amenities(c) -> Column:
    """Amenity list text to an array of trimmed, non-empty items.

    Bracketed text is read as a JSON array of strings; other text is split on
    commas outside double quotes, where a quote never closed reaches to the
    end.  Invalid or empty input gives an empty array.
    """
    t = trim_ws(col(c))
    # Read as the only item of an outer array, so that anything after the closing bracket makes it invalid.
    outer = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<array<string>>", {"allowSingleQuotes": "false"})
    as_json = F.when(F.size(outer) == 1, F.get(outer, F.lit(0)))
    # Every second part between quotes lies outside them; only its commas part items.
    parts = F.transform(F.split(t, '"'), lambda s, i: F.when(i % 2 == 0, F.replace(s, F.lit(","), F.lit(_ITEM_END))).otherwise(s))
    unbracketed = F.split(F.array_join(parts, '"'), _ITEM_END)
    items = F.when(t.startswith("["), as_json).otherwise(unbracketed)
    cleaned = F.filter(F.transform(items, lambda x: trim_ws(x)), lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(cleaned, F.array().cast("array<string>"))


def double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, at least one fraction digit."""
    integral = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(integral, F.concat(x.cast("bigint").cast("string"), F.lit(".0"))).otherwise(x.cast("string"))


def snippet(c, length: int = SNIPPET_LENGTH) -> Column:
    """First ``length`` characters followed by ``...`` when the text is longer."""
    c = col(c)
    return F.when(F.length(c) > length, F.concat(F.substring(c, 1, length), F.lit("..."))).otherwise(c)
