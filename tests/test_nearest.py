"""Nearest places against a comparison with every place; all points are made up."""

import math
import random

from tidewater.operators.nearest import nearest_place

RADIUS = 6371008.8


def distance(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * RADIUS * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_equals_brute_force_everywhere(spark):
    pick = random.Random(3)
    corners = [(90.0, 0.0), (-90.0, 10.0), (89.9, -120.0), (89.9, 60.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (10.0, 179.99), (10.0, -179.99)]
    anywhere = [(math.degrees(math.asin(pick.uniform(-1, 1))), pick.uniform(-180, 180)) for _ in range(120)]
    town = [(12.9 + pick.uniform(0, 0.01), 77.5 + pick.uniform(0, 0.01)) for _ in range(60)]
    queries = corners + anywhere + town[:20]
    for stand in (town + corners[2:5], anywhere[:40] + town, town[:1]):
        places = [(f"p{i:03d}", *p) for i, p in enumerate(stand)] + [("a", *stand[0])] * 3 + [("0", None, 1.0)]
        left = spark.createDataFrame([(i, *q) for i, q in enumerate([*queries, queries[0]])] + [(-1, None, None)], "n long, lat double, lng double")
        right = spark.createDataFrame(places, "id string, plat double, plng double")
        found = nearest_place(left, "lat", "lng", right, "id", "plat", "plng").collect()
        assert len(found) == len(queries) + 2
        for row in found:
            if row["lat"] is None:
                assert row["id"] is None
                continue
            near = sorted((distance((row["lat"], row["lng"]), p[1:]), p[0]) for p in places if p[1] is not None)
            assert math.isclose(row["distance_m"], near[0][0], abs_tol=1e-3)
            assert row["id"] in {name for d, name in near if d <= near[0][0] + 1e-3}
            if row["distance_m"] == 0:
                assert row["id"] == near[0][1]


def test_without_places_nothing_is_near(spark):
    left = spark.createDataFrame([(1, 1.0, 1.0)], "n long, lat double, lng double")
    right = spark.createDataFrame([], "id string, plat double, plng double")
    assert [(r["id"], r["distance_m"]) for r in nearest_place(left, "lat", "lng", right, "id", "plat", "plng").collect()] == [(None, None)]
