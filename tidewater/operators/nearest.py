"""Nearest neighbour on the sphere, however far, without a cross join.

Points lie in nested cells of a 3-D grid.  Every query starts with the cells
around the whole sphere and goes down level by level: a cell stays only while its
nearest corner is no farther than the farthest corner of some other cell, as
beyond that no nearer point is possible.  A few cells per query reach the last
level, whose points are compared exactly.  Working in 3-D needs no special case
at the date line or the poles.

Points that coincide are searched once, on both sides, so that a place where many
rows stand costs no more than any other.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.geo import grid_cell, haversine_m, unit_vector
from tidewater.session import stored

# Cell edges on the unit sphere: from two radii, each a quarter of the one before, down to about 1.5 km.
EDGES = tuple(2.0 / 4**level for level in range(7))
# Allowance for rounding, in squared units of the sphere's radius.
_SLACK = 1e-12


def _squared(cell: Column, edge: float, farthest: bool) -> Column:
    """Squared distance from a query's point to the nearest or farthest corner of a cell."""
    total = F.lit(0.0)
    for axis in ("x", "y", "z"):
        low, high = F.col(f"q.{axis}") - cell[axis] * edge, (cell[axis] + 1) * edge - F.col(f"q.{axis}")
        gap = F.greatest(F.abs(low), F.abs(high)) if farthest else F.greatest(-low, -high, F.lit(0.0))
        total = total + gap * gap
    return total


def _point(lat: str, lng: str) -> Column:
    x, y, z = unit_vector(lat, lng)
    return F.struct(x.alias("x"), y.alias("y"), z.alias("z"))


def nearest_place(
    queries: DataFrame, query_lat: str, query_lng: str, places: DataFrame, place_id: str, place_lat: str, place_lng: str, edges: tuple[float, ...] = EDGES
) -> DataFrame:
    """``queries`` with ``place_id`` and ``distance_m`` of the nearest of ``places``.

    Of equally near places the smallest id is taken.  Places without a point are
    left out; queries without one, and all queries if there is no place, get nulls.
    """
    known = places.where(F.col(place_lat).isNotNull() & F.col(place_lng).isNotNull())
    points = known.groupBy(F.col(place_lat).alias("lat"), F.col(place_lng).alias("lng")).agg(F.min(place_id).alias("id"))
    points = stored(points, "nearest-points")
    asked = queries.select(F.col(query_lat).alias("q_lat"), F.col(query_lng).alias("q_lng")).dropna().distinct()

    around = [F.struct(*[F.lit(v).cast("long").alias(a) for a, v in zip("xyz", cell, strict=True)]) for cell in itertools.product((-1, 0), repeat=3)]
    open_ = asked.select("q_lat", "q_lng", _point("q_lat", "q_lng").alias("q"), F.explode(F.array(*around)).alias("cell"))
    per_query = Window.partitionBy("q_lat", "q_lng")
    for above, edge in itertools.pairwise(edges):
        cells = points.select(grid_cell("lat", "lng", above).alias("cell"), grid_cell("lat", "lng", edge).alias("part")).distinct()
        open_ = open_.join(cells, "cell").select("q_lat", "q_lng", "q", F.col("part").alias("cell"))
        open_ = open_.withColumn("bound", F.min(_squared(F.col("cell"), edge, True)).over(per_query))
        open_ = open_.where(_squared(F.col("cell"), edge, False) <= F.col("bound") + _SLACK).drop("bound")
    last = points.withColumn("cell", grid_cell("lat", "lng", edges[-1]))
    found = open_.join(last, "cell").withColumn("distance_m", haversine_m("q_lat", "q_lng", "lat", "lng"))
    found = found.groupBy("q_lat", "q_lng").agg(F.min(F.struct("distance_m", "id")).alias("best"))
    found = found.select("q_lat", "q_lng", F.col("best.id").alias(place_id), F.col("best.distance_m").alias("distance_m"))
    match = (queries[query_lat] == found["q_lat"]) & (queries[query_lng] == found["q_lng"])
    return queries.join(found, match, "left").drop("q_lat", "q_lng")
