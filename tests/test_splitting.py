"""Splitting hot keys and cutting users into time buckets never changes a result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geomarts.operators import mobility as mob
from geomarts.operators import social as soc
from geomarts.operators.placement import impute_location, nearest_city
from geomarts.plans import tables as tb


@pytest.fixture(scope="module")
def frames(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ev = tb.events(spark, folder)
    cities = tb.cities(spark, folder)
    return ev, cities


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_channel_slices_do_not_change_pairs(frames):
    ev, _ = frames
    subs = soc.subscriptions(ev)
    assert _rows(soc.co_subscriber_pairs(subs, slice_rows=3)) == _rows(soc.co_subscriber_pairs(subs))


def test_cell_slices_do_not_change_friend_candidates(frames):
    ev, cities = frames
    positions = soc.last_position(ev, cities)
    args = (soc.subscriptions(ev), positions, soc.contacts(ev))
    assert _rows(soc.friend_candidates(*args, slice_rows=2)) == _rows(soc.friend_candidates(*args))


def test_bucket_width_does_not_change_visits_or_imputation(frames):
    ev, cities = frames
    placed = nearest_city(ev, cities)
    located = mob.located_messages(placed)
    fine = mob.stay_durations(mob.city_visits(located, bucket_hours=1), bucket_days=1)
    whole = mob.stay_durations(mob.city_visits(located, bucket_hours=24 * 10000), bucket_days=10000)
    assert _rows(fine.drop("_b")) == _rows(whole.drop("_b"))
    assert _rows(impute_location(placed, bucket_hours=1)) == _rows(impute_location(placed, bucket_hours=24 * 10000))


def test_busiest_user_is_spread_over_buckets(frames):
    ev, _ = frames
    busiest = ev.groupBy("user_id").count().orderBy(F.desc("count")).first()
    buckets = ev.where(F.col("user_id") == busiest.user_id).select(
        F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / (6 * 3600 * 1_000_000))
    ).distinct().count()
    assert buckets > 10
