"""Nearest neighbours of many points at once, exact and without a distance limit.

The globe is cut into cells at several levels, each with sides a quarter as
long as those of the level above.  A point first takes the smallest cell
around it that holds enough candidates; some of these, spread over the cell,
bound how far its neighbours can be.  It then meets only the candidates in the
cells within that distance, at the level whose cells are just wider than it,
and only those that are near enough go on to be ranked.  So pairs grow with the
points, not with their square.  Of candidates at one and the same spot only the
first few can be neighbours; the rest are left out beforehand.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysearch.functions import geo as G

#: Level ``n`` has 2 ** n rows of cells from pole to pole; the last one's are 0.3 m high.
LEVELS = tuple(range(0, 27, 2))


def _rows(level: Column) -> Column:
    """Rows of cells from pole to pole."""
    return F.pow(F.lit(2.0), level).cast("long")


def _row(lat: Column, level: Column) -> Column:
    """Row of cells that holds a latitude."""
    return F.least(F.floor((lat + 90) / 180 * _rows(level)), _rows(level) - 1)


def _cells_in_row(row: Column, level: Column) -> Column:
    """Cells around the globe in a row: as many as keeps them about as wide as high."""
    height = 180 / _rows(level)
    south = row * height - 90
    widest = F.when((south <= 0) & (south + height >= 0), 0.0).otherwise(F.least(F.abs(south), F.abs(south + height)))
    return F.when(level == 0, F.lit(1).cast("long")).otherwise(
        F.greatest(F.lit(1).cast("long"), F.floor(2 * _rows(level) * F.cos(F.radians(widest)))))


def _at_levels(points: DataFrame, columns: list) -> DataFrame:
    """Points once for each level, with their cell there: level, row, cell."""
    placed = points.select(*columns, F.explode(F.array(*map(F.lit, LEVELS))).alias("level")).withColumn("row", _row(F.col("lat"), F.col("level")))
    n = _cells_in_row(F.col("row"), F.col("level"))
    return placed.withColumn("cell", F.least(F.floor((F.col("lon") + 180) / 360 * n), n - 1))


def _cells_in_reach(asked: DataFrame) -> DataFrame:
    """The cells that may hold a point within ``reach`` (an angle; null for everywhere) of an asking point."""
    lat, lon, reach = F.col("lat"), F.col("lon"), F.coalesce("reach", F.lit(math.pi))
    # The smallest cells that are no lower than the reach, so that it touches few of them.
    level = F.greatest(F.lit(LEVELS[0]), F.least(F.lit(LEVELS[-1]), (2 * F.floor(F.log2(math.pi / reach) / 2)).cast("int")))
    asked = asked.withColumn("level", level)
    level = F.col("level")
    up = F.degrees(reach)
    top = _row(F.greatest(lat - up, F.lit(-90.0)), level)
    bottom = _row(F.least(lat + up, F.lit(90.0)), level)
    rows = asked.withColumn("reach", reach).select("*", F.explode(F.sequence(top, bottom)).alias("in_row"))
    n = _cells_in_row(F.col("in_row"), level)
    # A circle that holds a pole spans all longitudes.
    slope = F.sin("reach") / F.cos(F.radians(lat))
    aside = F.when((F.abs(lat) + F.degrees("reach") < 90) & (slope < 1), F.degrees(F.asin(F.least(slope, F.lit(1.0)))) * (1 + 1e-9) + 1e-12)
    first, last = (F.floor((lon + 180 + side) / 360 * n) for side in (-aside, aside))
    around = F.when(aside.isNull() | (last - first + 1 >= n), F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(
        F.transform(F.sequence(first, last), lambda c: F.pmod(c, n)))
    return rows.select("group", "id", "lat", "lon", "reach", "level", F.col("in_row").alias("row"), F.explode(around).alias("cell"))


def near_pairs(points: DataFrame, k: int) -> DataFrame:
    """Candidates near every point, its ``k`` nearest among them: id, neighbour, distance_m."""
    points = points.where("group is not null and lat is not null and lon is not null")
    spot = Window.partitionBy("group", "lat", "lon").orderBy("id")
    candidates = (points.where("is_candidate").select("group", "id", "lat", "lon", F.row_number().over(spot).alias("nth"))
                  .where(F.col("nth") <= k + 1).drop("nth"))
    placed = _at_levels(candidates, ["group", "id", "lat", "lon"])
    where = ["group", "level", "row", "cell"]
    some = Window.partitionBy(*where).orderBy(F.xxhash64("id"), "id")
    enough = (placed.withColumn("nth", F.row_number().over(some)).where(F.col("nth") <= 4 * (k + 1))
              .groupBy(*where).agg(F.collect_list(F.struct("lat", "lon")).alias("some")).where(F.size("some") > k))
    homes = (_at_levels(points, ["group", "id", "lat", "lon"]).join(enough.select(*where), where, "left_semi")
             .groupBy("group", "id", "lat", "lon").agg(F.max(F.struct("level", "row", "cell")).alias("home")))
    # One of them may be the point itself, so the next one after k is taken.
    nearest_k = F.array_sort(F.transform("some", lambda c: G.haversine_between(c["lat"], c["lon"], F.col("lat"), F.col("lon"))))[k]
    # With room for rounding, which is coarsest for points on opposite sides of the globe.
    reach = (nearest_k / G.EARTH_RADIUS_M * (1 + 1e-7) + 1e-9).alias("reach")
    bounded = homes.select("group", "id", "lat", "lon", "home.*").join(enough, where).select("id", reach)
    asked = _cells_in_reach(points.select("group", "id", "lat", "lon").join(bounded, "id", "left"))
    distance = G.haversine_between(F.col("b.lat"), F.col("b.lon"), F.col("a.lat"), F.col("a.lon"))
    near = (F.col("a.id") != F.col("b.id")) & (distance <= F.col("a.reach") * G.EARTH_RADIUS_M)
    return asked.alias("a").join(placed.alias("b"), where).where(near).select(F.col("a.id"), F.col("b.id").alias("neighbour"), distance.alias("distance_m"))


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest candidates of every point in its group: id, neighbour, distance_m.

    ``points`` has the columns id (unique), group (of any type; null joins
    none), lat, lon and is_candidate.  Every point asks, only candidates are
    found, and none finds itself.  Ties go to the smaller id.  A point with
    fewer than ``k`` others in its group finds them all.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    nearest = Window.partitionBy("id").orderBy("distance_m", "neighbour")
    return near_pairs(points, k).withColumn("_nth", F.row_number().over(nearest)).where(F.col("_nth") <= k).drop("_nth")
