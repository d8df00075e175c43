"""Approximate and learned reports against their exact counterparts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geomarts.plans import queries as q


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


def test_zone_reach_estimate(spark, folder):
    exact = {(r.week, r.zone_id): r.active_users for r in q.zone_weekly_reach_report(spark, folder).collect()}
    est = {(r.week, r.zone_id): r.active_users_est for r in q.approx_zone_reach_report(spark, folder).collect()}
    assert set(exact) == set(est)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_channel_audience_estimate(spark, folder):
    exact = {r.channel: r for r in q.channel_audience_report(spark, folder).collect()}
    est = {r.channel: r for r in q.approx_channel_audience_report(spark, folder).collect()}
    assert set(exact) == set(est)
    for c, r in exact.items():
        assert _within(est[c].subscribers_est, r.subscribers)
        assert _within(est[c].cities_est, r.cities)


def test_stay_quantile_ranks(spark, folder):
    stays = q.stay_durations_report(spark, folder)
    per_city = {}
    for r in stays.collect():
        per_city.setdefault(r.city_name, []).append(r.stay_days)
    for r in q.approx_stay_quantiles_report(spark, folder).collect():
        values = sorted(per_city[r.city_name])
        n = len(values)
        assert r.visits == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= slack + 1


def test_fast_friend_candidates_equal_exact_pairs(spark, folder):
    exact = {(r.user_left, r.user_right): r.distance_km for r in q.pairs_within_radius_report(spark, folder).collect()}
    fast = {(r.user_left, r.user_right): r.distance_km for r in q.approx_friend_candidates_report(spark, folder).collect()}
    assert set(fast) <= set(exact)
    assert len(fast) >= 0.99 * len(exact)
    assert all((b, a) in fast for a, b in fast)
    assert all(abs(fast[k] - exact[k]) < 1e-9 for k in fast)


def test_next_city_probabilities_sum_to_one(spark, folder):
    model = q.next_city_model_report(spark, folder)
    sums = model.groupBy("from_city").agg(F.sum("probability").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
    assert model.where(F.col("from_city") == F.col("to_city")).count() == 0


def test_home_inference_only_for_users_without_home(spark, folder):
    homes = {r.user_id: r.home_city for r in q.home_city_report(spark, folder).collect()}
    inferred = q.home_city_inference_report(spark, folder).collect()
    assert inferred
    assert all(homes[r.user_id] is None for r in inferred)
    assert all(0 <= r.share <= 1 for r in inferred)
