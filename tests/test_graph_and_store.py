"""Connected components against union-find; the merged message store against its rules."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from geomarts.operators import clustering
from geomarts.operators.clustering import activity_hotspots
from geomarts.operators.graph import connected_components
from geomarts.operators.proximity import balanced_join
from geomarts.operators.skew import with_group_value
from geomarts.plans import queries as q
from geomarts.plans.tables import LANDING, table_path
from geomarts.session import materialize, scratch_path
from tests.compare import rows_of_spark


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_match_union_find(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        edges = [(r.user_a, r.user_b) for r in q.contact_pairs_report(spark, folder).collect()]
        expected = _union_find(edges)
        got = {r.user_id: (r.component_id, r.component_size) for r in q.contact_components_report(spark, folder).collect()}
        assert got == expected


def test_message_store_rules(spark, data_root):
    folder = os.path.join(data_root, "odd")
    store = q.upsert_messages_report(spark, folder).collect()
    ids = [r.message_id for r in store]
    assert len(ids) == len(set(ids))
    landing = spark.read.parquet(table_path(folder, LANDING)).where(
        (F.col("event_type") == "message") & F.col("event.message_id").isNotNull()
    )
    landed = {r.i for r in landing.select(F.col("event.message_id").alias("i")).distinct().collect()}
    assert all((r.source == "landing") == (r.message_id in landed) for r in store)
    latest = {
        r.i: r.d
        for r in landing.groupBy(F.col("event.message_id").alias("i")).agg(
            F.max_by("date", F.struct("received_at", "source_file")).alias("d")
        ).collect()
    }
    assert all(r.date == latest[r.message_id] for r in store if r.source == "landing")
    again = q.upsert_messages_report(spark, folder)
    assert again.count() == len(store)


def test_long_chains_settle(spark):
    for n in (90, 10_000):
        chain = [1, *range(n, 1, -1)]
        edges = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), "user_a long, user_b long")
        groups = connected_components(edges).select("component_id", "component_size").distinct().collect()
        assert [tuple(g) for g in groups] == [(1, n)]


def test_a_hub_is_spread_over_tasks(spark):
    # One vertex linked to all others: its rows must not meet in one task.
    hub = spark.range(1, 50_001).select(F.lit(0).cast("long").alias("k"), F.col("id").alias("v"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = with_group_value(hub, "k", "v", F.count(F.lit(1)), F.sum, "n")
        tasks = found.groupBy(F.spark_partition_id().alias("task"), "n").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(t["count"] for t in tasks) == 50_000 and {t.n for t in tasks} == {50_000}
    assert len(tasks) == 8 and max(t["count"] for t in tasks) < 12_500
    groups = connected_components(hub.select(F.col("k").alias("user_a"), F.col("v").alias("user_b")))
    assert [tuple(r) for r in groups.groupBy("component_id", "component_size").count().collect()] == [(0, 50_001, 50_001)]


def test_one_sided_hot_key_is_cut(spark):
    left = spark.createDataFrame([(1, 5)], "k int, a int")
    right = spark.range(100_000).select(F.lit(1).alias("k"), F.col("id").alias("b"))
    joined = balanced_join(left, right, ["k"], slice_rows=1000)
    assert joined.count() == joined.distinct().count() == 100_000


def test_merging_a_landing_twice_changes_nothing(spark, data_root):
    folder, path = os.path.join(data_root, "odd"), scratch_path(spark, "store")
    once = rows_of_spark(q.upsert_messages_report(spark, folder, path))
    assert rows_of_spark(q.upsert_messages_report(spark, folder, path)) == once


def test_hotspots_settle_on_separate_groups(spark):
    # Two tight groups on either side of the 180th meridian, far apart in latitude.
    rows = [(1, "Taveuni", i, i, -17.0 + i % 2 * 2 + i * 1e-5, 179.9995 if i % 3 else -179.9995) for i in range(60)]
    points = spark.createDataFrame(rows, "city_id int, city_name string, user_id int, message_id int, lat double, lon double")
    spots = activity_hotspots(points, k=2).collect()
    assert sorted(round(s.center_lat) for s in spots) == [-17, -15]
    assert all(abs(s.center_lon) > 179.99 and s.messages == s.users == 30 and s.mean_distance_km < 1 for s in spots)
    assert activity_hotspots(points.limit(0)).count() == 0


@pytest.mark.parametrize("border, passes", [(500_000, 2), (300, 15)])
def test_hotspots_take_few_passes_and_equal_plain_rounds(spark, monkeypatch, border, passes):
    random = np.random.default_rng(3)
    spots = random.uniform(0, 0.2, (2000, 2)) + [[50.0, 10.0]]
    rows = [(1, "Town", i, i, float(lat), float(lon)) for i, (lat, lon) in enumerate(spots)]
    points = spark.createDataFrame(rows, "city_id int, city_name string, user_id int, message_id int, lat double, lon double")
    written = []
    monkeypatch.setattr(clustering, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    monkeypatch.setattr(clustering, "BORDER_MESSAGES", border)
    found = sorted((s.cluster, s.center_lat, s.center_lon, s.messages) for s in activity_hotspots(points).collect())

    first = [r.message_id for r in points.orderBy(F.xxhash64("message_id")).limit(4).collect()]
    lat, lon = np.radians(spots).T
    places = np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    middles, near, rounds = places[first], None, 0
    while near is None or (near != before).any():
        before, rounds = near, rounds + 1
        near = ((places[:, None] - middles) ** 2).sum(axis=2).argmin(axis=1)
        middles = np.stack([places[near == i].mean(axis=0) for i in range(4)])
        middles /= np.linalg.norm(middles, axis=1)[:, None]
    assert rounds > 12 and written.count("hotspot-centres") - 1 <= passes
    for (cluster, c_lat, c_lon, messages), (x, y, z) in zip(found, middles, strict=True):
        assert messages == (near == cluster).sum()
        assert (c_lat, c_lon) == pytest.approx((np.degrees(np.arcsin(z)), np.degrees(np.arctan2(y, x))), abs=1e-6)
