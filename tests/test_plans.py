"""Plan shape: no Python in the hot path, no cartesian products, pushed-down filters."""

from __future__ import annotations

import os

import pytest

from geomarts.plans import queries as q
from geomarts.plans.tables import table_path
from geomarts.sources.events import scan_date_window

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        q.nearest_city_report,
        q.city_visits_report,
        q.zone_messages_report,
        q.pairs_within_radius_report,
        q.co_subscribers_report,
        q.contact_pairs_report,
    ],
)
def test_no_python_or_cartesian(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for word in BANNED:
        assert word not in plan


def test_window_scan_pushes_date_filter(spark, data_root):
    path = table_path(os.path.join(data_root, "sf0.001"), "geo_events")
    df = scan_date_window(spark, path, "2025-04-30", 30)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "date" in text.split("PushedFilters")[1][:200]


def test_contact_exclusion_is_an_equi_join(spark, data_root):
    plan = _plan(q.non_contact_pairs_report(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan


def test_marts_have_no_nested_loop_or_cartesian_join(spark, data_root):
    import datetime as dt

    from geomarts.plans import marts
    from geomarts.plans.tables import EventLayer, cities

    folder = os.path.join(data_root, "sf0.001")
    layer = EventLayer.window(spark, table_path(folder, "geo_events"), cities(spark, folder), "2025-04-30", 30)
    for df in (marts.friend_mart(layer, dt.datetime(2025, 5, 1)), marts.zone_mart(layer), marts.user_mart(layer)):
        plan = _plan(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_placing_events_shuffles_nothing_by_key(spark, data_root):
    plan = _plan(q.nearest_city_report(spark, os.path.join(data_root, "sf0.001")))
    assert "hashpartitioning" not in plan
    assert "Join" not in plan
