"""The three marts on the hand-made log."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.golden import CITY_CSV, raw_frame
from geomarts.plans import marts
from geomarts.plans.tables import EventLayer
from geomarts.sources.cities import load_cities, read_city_file

T = dt.datetime.fromisoformat
D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def layer(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("cities") / "cities.csv"
    path.write_text(CITY_CSV)
    cities = load_cities(read_city_file(spark, str(path)))
    return EventLayer(raw_frame(spark), cities)


def test_user_mart(layer):
    got = {r.user_id: r for r in marts.user_mart(layer).collect()}
    assert got[1].act_city == "Sydney" and got[1].home_city == "Sydney"
    assert got[1].travel_count == 3 and got[1].travel_array == ["Sydney", "Melbourne", "Sydney"]
    assert got[1].local_time == T("2024-10-06 12:00:00")
    assert got[2].home_city is None and got[2].travel_count == 1
    assert got[2].local_time == T("2024-09-30 12:00:00")
    assert got[3].local_time == T("2024-10-01 13:00:00")
    assert got[5].act_city == "Gold Coast" and got[5].local_time == T("2024-10-02 15:00:00")
    assert sorted(got) == [1, 2, 3, 4, 5]


def test_zone_mart(layer):
    rows = [tuple(r) for r in marts.zone_mart(layer).collect()]
    sep, oct_ = D("2024-09-01"), D("2024-10-01")
    w1, w2 = D("2024-09-02"), D("2024-09-30")
    assert rows == [
        (sep, w1, "Sydney", 2, 0, 0, 2, 3, 0, 0, 2),
        (sep, w2, "Melbourne", 1, 0, 1, 0, 1, 0, 0, 0),
        (sep, w2, "Sydney", 4, 1, 2, 2, 3, 0, 0, 2),
        (oct_, w2, "Gold Coast", 1, 0, 0, 1, 1, 0, 0, 1),
        (oct_, w2, "Melbourne", 1, 0, 1, 0, 0, 0, 1, 0),
        (oct_, w2, "Sydney", 4, 1, 2, 2, 3, 1, 2, 2),
    ]


def test_friend_mart(layer):
    stamp = T("2024-10-15 00:00:00")
    got = {(r.user_left, r.user_right): r for r in marts.friend_mart(layer, stamp).collect()}
    assert set(got) == {(1, 3), (3, 1), (2, 3), (3, 2)}
    for r in got.values():
        assert r.zone_id == "Sydney"
        assert r.processed_dttm == stamp
        assert r.local_time == T("2024-10-15 11:00:00")
    one_way = {(r.user_left, r.user_right) for r in marts.friend_mart(layer, stamp, symmetric=False).collect()}
    assert one_way == {(1, 3), (2, 3)}


def test_marts_do_not_depend_on_session_time_zone(spark, layer):
    stamp = T("2024-10-15 00:00:00")

    def run():
        users = sorted(map(tuple, marts.user_mart(layer).collect()), key=str)
        zones = [tuple(r) for r in marts.zone_mart(layer).collect()]
        friends = sorted(map(tuple, marts.friend_mart(layer, stamp).collect()), key=str)
        return users, zones, friends

    base = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Australia/Adelaide", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
