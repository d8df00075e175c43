"""Odd rows, one rule each. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geomarts.operators.canonical import canonical_events
from geomarts.operators.placement import closest_approach, nearest_city
from geomarts.operators.social import last_position
from geomarts.plans import marts
from geomarts.plans.tables import EventLayer
from geomarts.sources.cities import load_cities, read_city_file
from geomarts.sources.events import RAW_EVENT_SCHEMA
from tests.golden import CITY_CSV, raw_frame

SYDNEY = (-33.865, 151.2094)
MELBOURNE = (-37.8136, 144.9631)


def _cities(spark, tmp_path, text=CITY_CSV):
    path = tmp_path / "cities.csv"
    path.write_text(text)
    return load_cities(read_city_file(spark, str(path)))


def _msg(eid, user, day, hour=1, at=SYDNEY, to=None):
    return (eid, "message", user, f"2024-{day} {hour:02d}:00", to, None, at[0], at[1])


def _sub(eid, user, day, channel):
    return (eid, "subscription", user, f"2024-{day} 00:30", None, channel, None, None)


def test_equidistant_cities_go_to_lowest_id(spark):
    cities = spark.createDataFrame(
        [(2, "East", 0.0, 1.0, None), (1, "West", 0.0, -1.0, None)],
        "city_id long, city_name string, city_lat double, city_lon double, timezone string",
    )
    events = spark.createDataFrame([(0.0, 0.0), (None, 0.0)], "lat double, lon double")
    got = [(r.city_id, r.dist_km is None) for r in nearest_city(events, cities).orderBy("lat").collect()]
    assert sorted(got, key=str) == sorted([(1, False), (None, True)], key=str)


def test_reaction_sharing_an_id_and_repeated_message(spark, tmp_path):
    rows = [
        ({"message_id": 100, "message_from": 1, "message_to": None, "message_ts": "2024-10-01 01:00:00",
          "datetime": None, "user": None, "subscription_channel": None, "reaction_type": None, "message": "hi"},
         "message", SYDNEY[0], SYDNEY[1], dt.date(2024, 10, 1)),
    ]
    rows = rows * 2 + [
        ({"message_id": 100, "message_from": 2, "message_to": None, "message_ts": None,
          "datetime": "2024-10-01 02:00:00", "user": None, "subscription_channel": None,
          "reaction_type": "like", "message": None},
         "reaction", SYDNEY[0], SYDNEY[1], dt.date(2024, 10, 1)),
    ]
    layer = EventLayer(spark.createDataFrame(rows, RAW_EVENT_SCHEMA), _cities(spark, tmp_path))
    (row,) = marts.zone_mart(layer).collect()
    assert (row.week_message, row.week_reaction, row.week_user) == (1, 1, 1)


def test_later_of_two_long_stays_is_home_and_short_stays_are_not(spark, tmp_path):
    events = [
        _msg(1, 1, "08-01"), _msg(2, 1, "08-30", at=MELBOURNE), _msg(3, 1, "10-01", at=MELBOURNE),
        _msg(4, 2, "08-01"), _msg(5, 2, "08-16", at=MELBOURNE), _msg(6, 2, "08-17"),
        _msg(7, 2, "09-01", at=MELBOURNE),
    ]
    layer = EventLayer(raw_frame(spark, events), _cities(spark, tmp_path))
    got = {r.user_id: r for r in marts.user_mart(layer).collect()}
    assert got[1].home_city == "Melbourne"
    assert got[2].home_city is None and got[2].travel_count == 4


def test_missing_timezone_column_gives_null_local_time(spark, tmp_path):
    text = "\n".join(line.rsplit(";", 1)[0] for line in CITY_CSV.strip().splitlines()) + "\n"
    events = [_msg(1, 1, "10-02", hour=5, at=(-28.0167, 153.4)), _msg(2, 2, "10-02", hour=5)]
    layer = EventLayer(raw_frame(spark, events), _cities(spark, tmp_path, text))
    got = {r.user_id: r.local_time for r in marts.user_mart(layer).collect()}
    assert got[1] is None
    assert got[2] == dt.datetime(2024, 10, 2, 15, 0)


def test_two_cities_on_one_day_follow_time_of_day(spark, tmp_path):
    events = [_msg(2, 1, "10-02", hour=5, at=MELBOURNE), _msg(1, 1, "10-02", hour=1)]
    layer = EventLayer(raw_frame(spark, events), _cities(spark, tmp_path))
    (row,) = marts.user_mart(layer).collect()
    assert row.act_city == "Melbourne" and row.travel_array == ["Sydney", "Melbourne"]


def test_newest_position_beats_closest_one(spark, tmp_path):
    events = [_msg(1, 1, "10-01", at=SYDNEY, to=9), _msg(2, 1, "10-03", at=(-33.95, 151.3), to=9)]
    ev = canonical_events(raw_frame(spark, events))
    cities = _cities(spark, tmp_path)
    (pos,) = last_position(ev, cities).collect()
    assert (pos.lat, pos.lon) == (-33.95, 151.3)
    (close,) = closest_approach(nearest_city(ev, cities)).collect()
    assert close.message_id == 1


def test_message_from_higher_id_excludes_pair_and_cross_city_pair_has_no_zone(spark, tmp_path):
    text = CITY_CSV + "9;Sydney North;-33,845;151,2094;Australia/Sydney\n"
    events = [
        _sub(1, 3, "10-01", 7), _sub(2, 5, "10-01", 7), _sub(3, 6, "10-01", 7),
        _msg(10, 5, "10-02", at=(-33.8556, 151.2094), to=3),
        _msg(11, 3, "10-02", at=(-33.8554, 151.2094), to=99),
        _msg(12, 6, "10-02", at=(-33.8546, 151.2094), to=99),
    ]
    layer = EventLayer(raw_frame(spark, events), _cities(spark, tmp_path, text))
    rows = marts.friend_mart(layer, dt.datetime(2024, 10, 3)).collect()
    got = {(r.user_left, r.user_right): r.zone_id for r in rows}
    assert (3, 5) not in got and (5, 3) not in got
    assert got[(3, 6)] is None and got[(6, 3)] is None
    assert got[(5, 6)] is None or got[(5, 6)] in ("Sydney", "Sydney North")


def test_no_events_gives_empty_marts_with_their_columns(spark, tmp_path):
    layer = EventLayer(spark.createDataFrame([], RAW_EVENT_SCHEMA), _cities(spark, tmp_path))
    users = marts.user_mart(layer)
    zones = marts.zone_mart(layer)
    friends = marts.friend_mart(layer, dt.datetime(2024, 10, 3))
    assert users.count() == zones.count() == friends.count() == 0
    assert users.columns == ["user_id", "act_city", "home_city", "travel_count", "travel_array", "local_time"]
    assert zones.columns[:3] == ["month", "week", "zone_id"]
    assert friends.columns == ["user_left", "user_right", "processed_dttm", "zone_id", "local_time"]


def test_by_type_time_rule(spark):
    raw = raw_frame(spark, [_msg(1, 1, "10-02")]).withColumn(
        "event", F.col("event").withField("datetime", F.lit("2024-10-05 00:00:00"))
    )
    assert canonical_events(raw).first().ts == dt.datetime(2024, 10, 5)
    assert canonical_events(raw, rule="by_type").first().ts == dt.datetime(2024, 10, 2, 1)
