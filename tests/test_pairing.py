"""Pairs and scores are formed where their inputs meet: few rows are shuffled, none is lost."""

from __future__ import annotations

import contextlib
import io
from collections import Counter, defaultdict
from itertools import combinations
from math import sqrt

import pytest
from geomarts.operators import social as soc

EVENT = "event_type string, user_id long, message_to long, message_id long, channel long"


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


@pytest.fixture(scope="module")
def log(spark):
    """Made up: 40 users, each in three of nine channels or more; some message each other."""
    follows = {(u * j % 9, u) for u in range(40) for j in (1, 2, 5)} | {(0, u) for u in range(0, 40, 3)}
    talks = {(u, u * 7 % 40) for u in range(1, 40)}
    rows = [("subscription", u, None, None, c) for c, u in follows] + [("message", a, b, a, None) for a, b in talks]
    return spark.createDataFrame(rows, EVENT), follows, talks


def _shared(follows) -> Counter:
    members = defaultdict(list)
    for channel, user in sorted(follows):
        members[channel].append(user)
    return Counter(pair for users in members.values() for pair in combinations(users, 2))


def test_co_subscriber_pairs_are_counted_without_a_shuffle(log):
    events, follows, _ = log
    pairs = soc.co_subscriber_pairs(soc.subscriptions(events), slice_rows=8)
    assert {(r.user_left, r.user_right): r.shared_channels for r in pairs.collect()} == _shared(follows)
    assert "Exchange" not in _plan(soc.co_subscriber_pairs(soc.subscriptions(events))).split("Generate")[0]


def test_non_contact_pairs_are_looked_up_without_a_shuffle(log):
    events, follows, talks = log
    pairs = soc.non_contact_pairs(events)
    met = {(min(t), max(t)) for t in talks}
    want = {p: n for p, n in _shared(follows).items() if p not in met}
    assert {(r.user_left, r.user_right): r.shared_channels for r in pairs.collect()} == want | {p[::-1]: n for p, n in want.items()}
    celled, cells = soc.celled_pairs(soc.subscriptions(events), slice_rows=8)
    apart = soc.without_contacts(celled, soc.contacts(events), cells)
    assert cells.cells > 1 and "Exchange" not in _plan(apart).split("Generate")[0]


def test_positions_are_brought_to_the_pairs(spark, log):
    events, follows, talks = log
    positions = spark.createDataFrame([(u, float(u), 10.0, f"c{u}") for u in range(30)], "user_id long, lat double, lon double, city_name string")
    found = soc.non_contact_positions(events, positions)
    rows = {(r.user_left, r.user_right): r for r in found.collect()}
    met = {(min(t), max(t)) for t in talks}
    want = {p for p in _shared(follows) if p not in met}
    assert set(rows) == want | {p[::-1] for p in want}
    for (left, right), r in rows.items():
        assert (r.left_city, r.right_city) == tuple(f"c{u}" if u < 30 else None for u in (left, right))
        assert (r.distance_km is None) == (max(left, right) >= 30)
    celled, cells = soc.celled_pairs(soc.subscriptions(events), slice_rows=8)
    assert "Exchange" not in _plan(soc.pair_positions(celled, positions, cells)).split("Generate")[0]
