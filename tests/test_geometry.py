"""Distances and the spatial pair join."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.operators.proximity import balanced_join, pairs_within


def _dist(spark, a, b):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "la1 double, lo1 double, la2 double, lo2 double")
    return df.select(haversine_km(F.col("la1"), F.col("lo1"), F.col("la2"), F.col("lo2"))).first()[0]


@pytest.mark.parametrize(
    "a, b, km",
    [
        ((-33.865, 151.2094), (-37.8136, 144.9631), 713.705),
        ((0.0, 0.0), (1.0, 0.0), 111.195),
        ((0.0, 179.999), (0.0, -179.999), 0.222),
        ((0.0, 0.0), (0.0, 180.0), 20015.087),
        ((90.0, 0.0), (-90.0, 0.0), 20015.087),
    ],
)
def test_haversine_known_values(spark, a, b, km):
    got = _dist(spark, a, b)
    assert not math.isnan(got)
    assert got == pytest.approx(km, abs=5e-4)


def test_haversine_null_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "la double, lo double")
    assert df.select(haversine_km(F.col("la"), F.col("lo"), F.lit(0.0), F.lit(0.0))).first()[0] is None


def _brute(points, radius):
    out = set()
    for i, (u, la, lo, _) in enumerate(points):
        for v, lb, lob, _ in points[i + 1:]:
            p1, p2 = math.radians(la), math.radians(lb)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lob - lo) / 2) ** 2
            d = 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))
            if d <= radius:
                out.add((min(u, v), max(u, v)))
    return out


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(7)
    points = []
    uid = 0
    # Clusters at a city, at a pole and across the 180th meridian, plus scattered points.
    for la, lo in [(-33.87, 151.21), (89.9995, 0.0), (0.0, 179.9995), (-89.9999, 45.0)]:
        for _ in range(60):
            uid += 1
            points.append((uid, la + rng.uniform(-0.01, 0.01), ((lo + rng.uniform(-0.01, 0.01) + 180) % 360) - 180, "c"))
    for _ in range(40):
        uid += 1
        points.append((uid, rng.uniform(-90, 90), rng.uniform(-180, 180), "x"))
    df = spark.createDataFrame(points, "user_id long, lat double, lon double, city_name string")
    for radius in (0.5, 1.0):
        got = {(r.user_left, r.user_right) for r in pairs_within(df, radius, slice_rows=16).collect()}
        assert got == _brute(points, radius)


def test_balanced_join_splits_hot_keys_without_losing_pairs(spark):
    rows = [(1, i) for i in range(200)] + [(2, i) for i in range(3)]
    left = spark.createDataFrame(rows, "k long, a long")
    right = spark.createDataFrame(rows, "k long, b long")
    joined = balanced_join(left, right, ["k"], slice_rows=16)
    got = sorted((r.k, r.a, r.b) for r in joined.collect())
    expected = sorted((k, a, b) for k, a in rows for k2, b in rows if k == k2)
    assert got == expected


def test_balanced_join_shuffles_each_side_once(spark):
    left = spark.range(1000).select(F.col("id").alias("k"), F.col("id").alias("a"))
    right = spark.range(1000).select(F.col("id").alias("k"), F.col("id").alias("b"))
    joined = balanced_join(left, right, ["k"])
    assert joined.count() == 1000
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        plan = balanced_join(left, right, ["k"])._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
    # One for the sizes of the keys, and one for each side.
    assert plan.count("Exchange hashpartitioning") == 3


def test_grid_nearest_city_equals_full_comparison(spark):
    from geomarts.operators.placement import nearest_city, nearest_city_by_grid

    rng = random.Random(11)
    cities = spark.createDataFrame(
        [(i, f"c{i}", rng.uniform(-60, 60), rng.uniform(-180, 180), None) for i in range(1, 300)]
        + [(300, "north", 89.99, 10.0, None), (301, "dateline", 0.0, 179.99, None)],
        "city_id long, city_name string, city_lat double, city_lon double, timezone string",
    )
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    pts += [(89.999, -170.0), (0.0, -179.999), (None, 5.0), (10.0, 10.0), (10.0, 10.0)]
    events = spark.createDataFrame(pts, "lat double, lon double")
    by_grid = nearest_city_by_grid(events, cities, base_km=200.0)
    full = nearest_city(events, cities)

    def key(df):
        rows = [(str((r.lat, r.lon)), r.city_id or 0, -1.0 if r.dist_km is None else round(r.dist_km, 6)) for r in df.collect()]
        return sorted(rows)

    assert key(by_grid) == key(full)


def test_city_distances_cover_every_city_and_agree_with_nearest(spark, data_root):
    import os

    from geomarts.plans import queries as q

    folder = os.path.join(data_root, "sf0.001")
    dist = q.city_distances_report(spark, folder)
    near = q.nearest_city_report(spark, folder)
    n_cities = q.load_cities_report(spark, folder).count()
    located = near.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    assert dist.count() == located.count() * n_cities
    per_event = dist.groupBy("event_type", "user_id", "ts", "message_id", "lat", "lon", "date").agg(
        F.min("dist_km").alias("d")
    )
    nearest = located.groupBy("event_type", "user_id", "ts", "message_id", "lat", "lon", "date").agg(
        F.min("dist_km").alias("d")
    )
    assert sorted(round(r.d, 9) for r in per_event.collect()) == sorted(round(r.d, 9) for r in nearest.collect())


def test_octant_join_equals_brute_force(spark):
    from geomarts.operators.proximity import pairs_within_octant

    rng = random.Random(5)
    points = []
    for uid in range(1, 200):
        la, lo = rng.choice([(-33.87, 151.21), (89.9995, 0.0), (0.0, 179.9995)])
        points.append((uid, la + rng.uniform(-0.01, 0.01), ((lo + rng.uniform(-0.01, 0.01) + 180) % 360) - 180, "c"))
    df = spark.createDataFrame(points, "user_id long, lat double, lon double, city_name string")
    got = {(r.user_left, r.user_right) for r in pairs_within_octant(df, 1.0, slice_rows=16).collect()}
    assert got == _brute(points, 1.0)


def test_pairs_between_equal_brute_force(spark):
    from geomarts.operators.proximity import pairs_between

    rng = random.Random(7)
    points = []
    for uid in range(1, 160):
        la, lo = rng.choice([(-33.87, 151.21), (89.9995, 0.0), (0.0, 179.9995)])
        points.append((uid, la + rng.uniform(-0.01, 0.01), ((lo + rng.uniform(-0.01, 0.01) + 180) % 360) - 180, "c"))
    everyone = spark.createDataFrame(points, "user_id long, lat double, lon double, city_name string")
    some = everyone.where("user_id % 3 = 0")
    got = [(r.user_a, r.user_b) for r in pairs_between(some, everyone, 1.0, slice_rows=16).collect()]
    assert sorted(got) == sorted(p for p in _brute(points, 1.0) if p[0] % 3 == 0 or p[1] % 3 == 0)
