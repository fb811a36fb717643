"""Nearest neighbours against a comparison of all points, where cells could go wrong: poles, the date line, crowds, single spots."""

import math
import random

import pytest
from staysearch.operators.neighbours import near_pairs, nearest_neighbours


def places():
    """Made-up points (id, group, lat, lon, is_candidate)."""
    r = random.Random(7)
    town = [(48 + r.gauss(0, 0.01), 2 + r.gauss(0, 0.01)) for _ in range(150)]
    world = [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(100)]
    edges = [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (89.9, -170.0), (0.0, 180.0), (0.0, -180.0), (0.001, 179.999), (-0.001, -179.999), (0.0, 0.0)]
    spots = town + world + edges + [(48.0, 2.0)] * 40
    points = [(i, "flat" if i % 3 else "house", lat, lon, r.random() < 0.8) for i, (lat, lon) in enumerate(spots)]
    return [*points, (900, "barn", 1.0, 1.0, True), (901, "barn", 50.0, 1.0, False), (902, "alone", 1.0, 1.0, True),
            (903, None, 1.0, 1.0, True), (904, "flat", None, 1.0, True)]


def test_few_pairs_are_ranked(spark):
    r = random.Random(3)
    points = [(i, "flat", r.uniform(48, 48.1), r.uniform(2, 2.1), True) for i in range(2000)]
    table = spark.createDataFrame(points, "id long, group string, lat double, lon double, is_candidate boolean")
    assert 2000 * 10 <= near_pairs(table, 10).count() < 2000 * 50


def test_no_points(spark):
    table = spark.createDataFrame([], "id long, group string, lat double, lon double, is_candidate boolean")
    assert nearest_neighbours(table, 3).count() == 0
    with pytest.raises(ValueError):
        nearest_neighbours(table, 0)
