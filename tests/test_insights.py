"""Encounters, influence, forecasts, segments and strict parsing. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from geomarts.functions.parse import decimal_comma, event_time, whole_number
from geomarts.operators.campaigns import channel_campaigns
from geomarts.operators.communities import communities
from geomarts.operators.density import density_map
from geomarts.operators.encounters import encounters
from geomarts.operators.forecast import forecast
from geomarts.operators.influence import influence
from geomarts.operators.segments import audience_segments
from geomarts.operators.silence import silence_chances
from geomarts.operators.trends import trending_words, weekly_words

SEEN = "user_id long, ts timestamp_ntz, lat double, lon double"


def _km(a, b) -> float:
    la, lb = math.radians(a[0]), math.radians(b[0])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_encounters_equal_all_pairs(spark):
    pick = random.Random(3)
    start = dt.datetime(2025, 3, 1, 22)
    rows = []
    # Around the 180th meridian, a pole and midnight, with one very active user.
    for lat, lon in ((-17.0, 180.0), (89.999, 20.0), (-33.86, 151.2)):
        for _ in range(120):
            east = lon + pick.uniform(-0.02, 0.02)
            rows.append((
                pick.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7]), start + dt.timedelta(seconds=pick.randrange(0, 4 * 86400, 7)),
                min(90.0, lat + pick.uniform(-0.02, 0.02)), east - 360 if east > 180 else east,
            ))
    rows += [(10, start, 0.0, 0.0), (11, start + dt.timedelta(minutes=60), 0.0, 0.0), (12, start + dt.timedelta(minutes=120, microseconds=1), 0.0, 0.0)]
    met: dict = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and abs(a[1] - b[1]) <= dt.timedelta(minutes=60) and _km(a[2:], b[2:]) <= 1.0:
                met.setdefault((a[0], b[0]), []).append(max(a[1], b[1]))
    expected = {(*k, len({t.date() for t in v}), min(v), max(v)) for k, v in met.items()}
    seen = spark.createDataFrame(rows, SEEN)
    for slice_rows in (2048, 5):
        assert {tuple(r) for r in encounters(seen, slice_rows=slice_rows).collect()} == expected
    assert (10, 11) in met and (11, 12) not in met
    assert encounters(seen.limit(0)).count() == 0


def test_influence_solves_the_equations(spark):
    pick = random.Random(5)
    pairs = {(pick.randrange(60), pick.randrange(8 if pick.random() < 0.7 else 90)) for _ in range(300)}
    rows = [(a, b, pick.randint(1, 9)) for a, b in pairs if a != b]
    found = {r.user_id: r for r in influence(spark.createDataFrame(rows, "fan long, author long, messages long")).collect()}
    users = sorted({u for row in rows for u in row[:2]})
    assert sorted(found) == users
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    given = np.zeros((n, n))
    for fan, author, count in rows:
        given[at[author], at[fan]] = count
    totals = given.sum(axis=0)
    passed = np.where(totals > 0, given / np.where(totals > 0, totals, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = np.array([found[u].influence for u in users])
    assert np.abs(got / exact - 1).max() < 0.001 and abs(got.sum() - 1) < 1e-9
    assert [found[u].fans for u in users] == (given > 0).sum(axis=1).tolist()
    assert influence(spark.createDataFrame([], "fan long, author long, messages long")).count() == 0


def test_influence_rounds_broadcast_nothing(spark, monkeypatch):
    from geomarts.operators import influence as module

    plans, write = [], module.materialize

    def written(rows, name):
        if name == "influence-ranks":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, name)

    monkeypatch.setattr(module, "materialize", written)
    likes = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 1, 1)], "fan long, author long, messages long")
    assert influence(likes, error=100.0).count() == 3
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_forecast_beats_last_week_and_ignores_the_future(spark):
    pick = np.random.default_rng(2)
    first, rows = dt.date(2025, 1, 1), []
    for zone, level in (("A", 40), ("B", 9), ("C", 1.5)):
        for i in range(80):
            busy = 1.6 if (first + dt.timedelta(days=i)).weekday() >= 5 else 0.8
            count = int(pick.poisson(level * busy * (1 + i / 80)))
            rows += [(first + dt.timedelta(days=i), zone, count)] if count else []
    daily = spark.createDataFrame(rows, "day date, zone_id string, events long")
    happened = {(day, zone): n for day, zone, n in rows}
    errors = np.zeros(2)
    for back in (7, 10, 13):
        as_of = first + dt.timedelta(days=79 - back)
        got = {(r.day, r.zone_id): r.predicted for r in forecast(daily, as_of).collect()}
        assert len(got) == 21 and min(got.values()) >= 0
        known = daily.where(F.col("day") <= F.lit(as_of))
        assert got == {(r.day, r.zone_id): r.predicted for r in forecast(known, as_of).collect()}
        for (day, zone), predicted in got.items():
            last = happened.get((day - dt.timedelta(days=7), zone), 0)
            errors += np.abs(np.array([predicted, last]) - happened.get((day, zone), 0))
    assert errors[0] < errors[1]
    # A single day of history is still a forecast.
    assert forecast(daily.where("day = '2025-01-01'"), first, 10).where("predicted IS NULL").count() == 0


def test_segments_part_users_by_region_and_are_stable(spark):
    cities = spark.createDataFrame(
        [(1, "East", -33.0, 151.0), (2, "West", -32.0, 115.0)], "city_id long, city_name string, city_lat double, city_lon double"
    )
    rows = [(u, 1, 1 + u % 2, ("East", "West")[u % 2], 10) for u in range(40)]
    stays = spark.createDataFrame(rows, "user_id long, visit_no long, city_id long, city_name string, stay_days long")
    subs = spark.createDataFrame([(100 + u % 2, u) for u in range(30)], "channel long, user_id long")
    first = sorted(map(tuple, audience_segments(stays, cities, subs, most=3).collect()), key=str)
    assert len(first) == 40 and len({r[1] for r in first}) > 1
    assert all(r[7] == [r[2]] for r in first)
    assert first == sorted(map(tuple, audience_segments(stays.repartition(3), cities, subs, most=3).collect()), key=str)
    assert audience_segments(stays.limit(0), cities, subs).count() == 0
    assert audience_segments(stays.where("user_id < 2"), cities, subs).count() == 2


def test_text_ending_in_a_line_break_is_no_number_or_time(spark):
    row = spark.range(1).select(
        event_time(F.lit("2025-01-01 00:00:00\n")), event_time(F.lit("2025-01-01 00:00:00")),
        decimal_comma(F.lit("12,5\n")), decimal_comma(F.lit("12,5")), whole_number(F.lit(" 7\n")),
    ).first()
    assert row[0] is None and row[1] == dt.datetime(2025, 1, 1) and row[2] is None and row[3] == 12.5 and row[4] == 7


def test_density_cells_on_dividing_lines(spark):
    start = dt.datetime(2025, 3, 1)
    # Level 1 has one line at latitude 0 and one at longitude 0; the smallest step south of it is still south.
    spots = [(0.0, 0.0)] * 3 + [(-5e-324, 0.0)] * 2 + [(90.0, 180.0)] * 2 + [(-90.0, -180.0), (91.0, 0.0), (None, 0.0), (float("nan"), 0.0)]
    rows = [(user, start, lat, lon) for user, (lat, lon) in enumerate(spots)]
    seen = spark.createDataFrame([*rows, rows[0], (None, start, 0.0, 0.0)], SEEN)
    got = {tuple(r) for r in density_map(seen, min_users=2, finest_level=1).collect()}
    # The lone user in the south-west stays hidden at level 0, too.
    assert got == {(1, 1, 1, 0.0, 0.0, 5, 5), (1, 0, 1, -90.0, 0.0, 2, 2)}
    assert density_map(seen.limit(0)).count() == 0


def test_campaigns_count_each_user_once(spark):
    residents = spark.createDataFrame([(u, "East" if u < 8 else "West") for u in range(10)], "user_id long, zone_id string")
    # Channel 1 has users 0 to 4, channel 2 users 1 to 4, channels 3 and 4 user 5 each.
    subs = spark.createDataFrame([(1, u) for u in range(5)] + [(2, u) for u in range(1, 5)] + [(3, 5), (4, 5)], "channel long, user_id long")
    got = sorted(map(tuple, channel_campaigns(residents, subs).collect()))
    assert got == [("East", 1, 1, 5, 5, 5, 5 / 8), ("East", 2, 3, 1, 1, 6, 6 / 8)]
    assert channel_campaigns(residents, subs.limit(0)).count() == 0


def _components(users, pairs) -> dict[int, int]:
    group = {u: u for u in users}
    for _ in users:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def _modularity(group: dict, edges: list) -> tuple[float, float]:
    """Modularity of a division, and the most that merging two of its groups adds to it."""
    total, inside, ends, between = sum(e[2] for e in edges), 0, {}, {}
    for a, b, weight in edges:
        a, b = sorted((group[a], group[b]))
        ends[a], ends[b] = ends.get(a, 0) + weight, ends.get(b, 0) + weight if a != b else ends.get(a, 0) + 2 * weight
        inside += weight * (a == b)
        between[a, b] = between.get((a, b), 0) + weight * (a != b)
    best = max(w / total - ends[a] * ends[b] / (2 * total**2) for (a, b), w in between.items())
    return inside / total - sum((d / (2 * total)) ** 2 for d in ends.values()), best


def test_communities_are_connected_and_none_should_merge(spark):
    pick = random.Random(11)
    # Twelve circles of ten users, links between them, and user 0 who writes to everyone.
    weights = {(0, u): 1 for u in range(1, 121)}
    for _ in range(500):
        a = pick.randrange(1, 121)
        b = (a - 1) // 10 * 10 + pick.randint(1, 10) if pick.random() < 0.85 else pick.randrange(1, 121)
        if a != b:
            weights[min(a, b), max(a, b)] = pick.randint(1, 6)
    edges = [(a, b, w) for (a, b), w in weights.items()]
    rows = communities(spark.createDataFrame(edges, "user_a long, user_b long, weight long")).collect()
    group = {r.user_id: r.community_id for r in rows}
    assert len(rows) == 121 and sorted(group) == list(range(121))
    assert all(r.community_size == list(group.values()).count(r.community_id) for r in rows)
    assert group == _components(group, [(a, b) for a, b, _ in edges if group[a] == group[b]])

    closest = {}
    for a, b, weight in edges:
        for u, v in ((a, b), (b, a)):
            closest[u] = max(closest.get(u, (0, 0)), (weight, -v))
    simple = _components(group, [(u, -v) for u, (_, v) in closest.items()])
    quality, gain = _modularity(group, edges)
    assert gain <= 1e-9 and quality >= _modularity(simple, edges)[0] - 1e-9
    assert communities(spark.createDataFrame([], "user_a long, user_b long, weight long")).count() == 0


def test_silence_is_foreseen_from_the_past_alone(spark):
    pick = np.random.default_rng(8)
    first, rows = dt.date(2025, 1, 1), []
    for user in range(400):
        rate = pick.choice([0.05, 0.2, 1.0])
        rows += [(user, first + dt.timedelta(days=day), int(n)) for day, n in enumerate(pick.poisson(rate, 80)) if n]
    active, as_of = spark.createDataFrame(rows, "user_id long, day date, events long"), first + dt.timedelta(days=65)
    got = {r.user_id: r for r in silence_chances(active, as_of).collect()}
    assert got == {r.user_id: r for r in silence_chances(active.where(F.col("day") <= F.lit(as_of)), as_of).collect()}
    seen = {u: max(d for v, d, _ in rows if v == u and d <= as_of) for u in {v for v, d, _ in rows if d <= as_of}}
    assert {u: r.last_day for u, r in got.items()} == seen
    back = {u for u, d, _ in rows if d > as_of}
    silent = np.array([u not in back for u in got], float)
    chance = np.array([r.p_silent for r in got.values()])
    assert ((chance - silent) ** 2).mean() < 0.7 * silent.var()
    # On the first day nothing has been learned yet.
    assert {r.p_silent for r in silence_chances(active, first).collect()} == {0.5}
    assert silence_chances(active.limit(0), as_of).count() == 0


def test_trending_words_compare_composed_lower_case_words(spark):
    # Made-up messages: ten users a week; the accent of the second spelling is a character of its own.
    weeks = [dt.date(2025, 3, 3), dt.date(2025, 3, 10)]
    rows = [(u, weeks[0], 1, "East", "hello caf\u00e9" if u == 0 else "hello") for u in range(10)]
    rows += [(u, weeks[1], 1, "East", "Hello, CAF\u00c9!" if u % 2 else "hello-cafe\u0301 cafe\u0301") for u in range(10)]
    rows += [rows[-1], (3, weeks[1], None, None, "lost"), (None, weeks[1], 1, "East", "nobody"), (4, weeks[1], 1, "East", None)]
    messages = spark.createDataFrame(rows, "user_id long, day date, city_id long, city_name string, message string")
    got = trending_words(weekly_words(messages)).collect()
    assert [tuple(r)[:6] for r in got] == [(weeks[1], "East", 1, "caf\u00e9", 10, 1)]
    assert abs(got[0].score - 0.9 / math.sqrt(0.55 * 0.45 * 0.2)) < 1e-12
    assert trending_words(weekly_words(messages.limit(0))).count() == 0
