"""Typed searches answered in one batch, near phrases, distance bonuses and searches without hits."""

from itertools import product

import pytest

from staysearch.operators.search import smallest_slack
from staysearch.plans import searches

# Made-up queries, with the same question in the syntax of single searches where it reads differently there.
QUERIES = [
    "pool beach", "pool AND beach^2", "pool NOT amenity:wifi", '"hot tub"', 'description:"ocean view"^3',
    "(amenity:wifi OR name:beach) AND price:[50 TO 200]", "bedrooms:{1 TO 3] AND poo*", 'amenity:"view ocean"~2 AND bathrooms:[* TO 2}',
    "amenity:k?tch* kitchen", r"property_type:entire\ home AND wifi", "the AND wifi",
]
SAME_ELSEWHERE = {"the AND wifi": "wifi"}
REFUSED = {
    "": "nothing to search for", "the": "nothing to search for", "NOT pool": "only excluded clauses", "the NOT pool": "only excluded clauses",
    "(pool": "unclosed parenthesis", '"hot tub': "unclosed quote", "colour:red pool": "unknown field 'colour'",
    "*ool": "a pattern may not start with '*' or '?'", "price:cheap": "price needs numbers",
}


def brute_slack(slots):
    spreads = []
    for places in product(*(s["positions"] for s in slots)):
        if len(set(places)) == len(places):
            starts = [p - s["offset"] for p, s in zip(places, slots)]
            spreads.append(max(starts) - min(starts))
    return min(spreads, default=None)


def test_smallest_slack():
    slot = lambda term, offset, *positions: {"term": term, "offset": offset, "positions": list(positions)}
    assert smallest_slack([slot("ocean", 0, 4), slot("view", 1, 5)]) == 0
    assert smallest_slack([slot("ocean", 0, 5), slot("view", 1, 4)]) == 2
    assert smallest_slack([slot("pool", 0, 3)]) == 0
    assert smallest_slack([slot("new", 0, 3), slot("new", 1, 3)]) is None
    for spread in product((0, 1, 2, 5, 6), repeat=3):
        again = sorted({*spread, 3})
        slots = [slot("a", 0, *again), slot("b", 1, 4, 8), slot("a", 2, *again), slot("a", 5, *again)]
        assert smallest_slack(slots) == brute_slack(slots)
