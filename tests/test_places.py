"""Nearest places against all pairs, also across the date line and near the poles."""

import math
import random

from obsengine.operators.places import EARTH_RADIUS_KM, nearest_within


def _km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h)))


def test_nearest_place_within_reach(spark):
    rng = random.Random(12)
    centres = [(0, 0), (52, 13), (-65, 179.99), (-65, -179.99), (89.95, 20), (89.95, -150), (-90, 0), (90, 180), (70.05, -180)]
    near = lambda: (lambda c: (max(-90.0, min(90.0, c[0] + rng.uniform(-.2, .2))), (c[1] + rng.uniform(-.4, .4) + 180) % 360 - 180))(rng.choice(centres))
    places = [(i, rng.choice("xy"), *near()) for i in range(400)]
    points = [(i, rng.choice("xyz"), *near()) for i in range(400)]
    schema = "{} long, group string, lat double, lon double"
    got = {r.point: r.place for r in nearest_within(spark.createDataFrame(points, schema.format("point")), spark.createDataFrame(places, schema.format("place")), 10).collect()}
    want = {}
    for p, g, lat, lon in points:
        best = min(((_km(lat, lon, a, b), i) for i, h, a, b in places if h == g), default=(99, None))
        if best[0] <= 10:
            want[p] = best[1]
    assert got == want and len(want) > 100
