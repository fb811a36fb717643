"""Typed, row-local predicates on collection columns.

None of these needs a shuffle: each is a column expression that Catalyst
pushes into the scan of a stored collection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysearch.functions import normalize as N

PRICE_OPS = ("=", ">", ">=", "<", "<=")

# Columns accepted by integer comparisons.
INT_COLUMNS = ("number_of_reviews", "bedrooms", "bathrooms")

# Columns accepted by numeric ranges.
RANGE_COLUMNS = ("price", "review_scores_rating", "number_of_reviews", "bedrooms", "bathrooms")

# Columns accepted by cent-rule comparisons.
DECIMAL_COLUMNS = ("price", "review_scores_rating")

# Spellings of the superhost flag parameter and the value each one means.
FLAG_VALUES = {"1": 1, "0": 0, "si": 1, "no": 0}


def cent_rule(c: Column, op: str | None, v: float, strict: bool = False) -> Column:
    """Comparison with the cent rules for strict operators.

    ``>`` means ``>= v + 0.01``; ``<`` means ``0 <= c <= v - 0.01``; ``<=``
    means ``0 <= c <= v``.  With ``strict`` the plain comparisons are used.
    No operator means ``=``.  Null values never match.
    """
    op = op or "="
    if op not in PRICE_OPS:
        raise ValueError(f"operator must be one of {PRICE_OPS}")
    if op == "=":
        return c == v
    if op == ">=":
        return c >= v
    if strict:
        return {">": c > v, "<": c < v, "<=": c <= v}[op]
    if op == ">":
        return c >= v + 0.01
    if op == "<=":
        return c.between(0.0, v)
    return c.between(0.0, v - 0.01)


def int_comparison(c: Column, op: str, v: float) -> Column:
    """Plain integer comparison with ``v`` truncated toward zero."""
    n = int(v)
    ops = {"=": c == n, ">": c > n, ">=": c >= n, "<": c < n, "<=": c <= n}
    if op not in ops:
        raise ValueError(f"operator must be one of {tuple(ops)}")
    return ops[op]


def check_column(column: str, allowed: tuple) -> str:
    if column not in allowed:
        raise ValueError(f"column must be one of {allowed}, not {column!r}")
    return column


def numeric_range(c: Column, lower=None, lower_inclusive=True, upper=None, upper_inclusive=True) -> Column:
    """Range with optional bounds; an open bound always holds, nulls never match."""
    cond = c.isNotNull()
    if lower is not None:
        cond = cond & ((c >= lower) if lower_inclusive else (c > lower))
    if upper is not None:
        cond = cond & ((c <= upper) if upper_inclusive else (c < upper))
    return cond


def closed_price_range(c: Column, lo: float, hi: float) -> Column:
    if lo > hi:
        raise ValueError("the minimum price exceeds the maximum")
    return c.between(lo, hi)


def flag_value(flag: str) -> int:
    """0/1 of a flag parameter: '1', '0', 'si' or 'no' (case and spaces ignored)."""
    key = str(flag).strip().lower()
    if key not in FLAG_VALUES:
        raise ValueError(f"flag must be one of {tuple(FLAG_VALUES)}")
    return FLAG_VALUES[key]


def parse_day(day: str) -> dt.date:
    """A strict ``yyyy-MM-dd`` date parameter."""
    try:
        return dt.date.fromisoformat(day) if len(day) == 10 else dt.date.fromisoformat("invalid")
    except ValueError as err:
        raise ValueError(f"not a yyyy-MM-dd date: {day!r}") from err


def wildcard_match(c: Column, pattern: str) -> Column:
    """Case-sensitive whole-value match of a ``*`` / ``?`` pattern."""
    out = []
    for ch in pattern:
        out.append({"*": "%", "?": "_"}.get(ch, "\\" + ch if ch in "%_\\" else ch))
    return c.like("".join(out))


def label_equals(c: Column, label: str) -> Column:
    """Normalised label equality: the parameter is trimmed and lower-cased."""
    return c == label.strip(N.WHITESPACE).lower()
