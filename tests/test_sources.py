"""Reading windows, staging, snapshots and reruns, each in a fresh folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.golden import raw_frame
from geomarts.operators.canonical import canonical_events, quarantined_events
from geomarts.operators.delivery import stage_events
from geomarts.plans import marts
from geomarts.plans.tables import EVENTS, cities, next_midnight, table_path, whole_log_window
from geomarts.sources.cities import load_cities, rejected_cities
from geomarts.sources.events import require_event_columns, scan_date_window
from tests.compare import rows_of_spark


def test_days_below_one_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        scan_date_window(spark, str(tmp_path), "2024-10-14", 0)


def test_missing_column_fails_before_reading(spark):
    df = spark.createDataFrame([(1,)], "event_type long")
    with pytest.raises(ValueError, match="lacks required columns"):
        require_event_columns(df)


def test_partitioned_window_reads_only_its_days(spark, tmp_path):
    layer = str(tmp_path / "layer")
    stage_events(raw_frame(spark), layer)
    df = scan_date_window(spark, layer, "2024-10-02", 2)
    assert sorted({r.date for r in df.collect()}) == [dt.date(2024, 10, 1), dt.date(2024, 10, 2)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    # A missing day inside the window is no error.
    assert scan_date_window(spark, layer, "2024-09-29", 3).count() == 0


def test_staging_replaces_only_supplied_days_and_reruns_cleanly(spark, tmp_path):
    layer = str(tmp_path / "layer")
    raw = raw_frame(spark)
    stage_events(raw, layer)
    day = raw.where(F.col("date") == "2024-10-01").limit(2)
    stage_events(day, layer)
    stage_events(day, layer)
    out = spark.read.parquet(layer)
    assert out.where(F.col("date") == "2024-10-01").count() == 2
    assert out.where(F.col("date") != "2024-10-01").count() == raw.where(F.col("date") != "2024-10-01").count()


def test_quarantine_accounts_for_every_row(spark, data_root):
    raw = spark.read.parquet(table_path(os.path.join(data_root, "odd"), "geo_events"))
    assert canonical_events(raw).count() + quarantined_events(raw).count() == raw.count()
    reasons = {r.reason for r in quarantined_events(raw).select("reason").distinct().collect()}
    assert reasons <= {"missing event_type", "unknown event_type", "no usable time"}


def test_city_file_drops_unreadable_rows(spark, data_root):
    raw = spark.read.parquet(table_path(os.path.join(data_root, "sf0.001"), "geo_cities"))
    assert load_cities(raw).count() == 22
    assert rejected_cities(raw).count() == 2


def test_refresh_writes_three_snapshots_and_reruns_identically(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    path = table_path(folder, "geo_events")
    stamp = dt.datetime(2025, 5, 1)
    out = str(tmp_path / "marts")
    first = {r.mart: r.rows for r in marts.refresh_marts(spark, path, cities(spark, folder), "2025-04-30", 30, stamp, out).collect()}
    again = {r.mart: r.rows for r in marts.refresh_marts(spark, path, cities(spark, folder), "2025-04-30", 30, stamp, out).collect()}
    assert first == again and set(first) == {"users", "zones", "friends"}
    assert sorted(os.listdir(out)) == ["friends_2025-04-30_30", "users_2025-04-30_30", "zones_2025-04-30_30"]
    with pytest.raises(ValueError):
        marts.refresh_marts(spark, path, cities(spark, folder), "2025-04-30", 0, stamp, out)


def test_friend_snapshot_takes_radius_and_folders(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    path, towns = table_path(folder, EVENTS), cities(spark, folder)
    end, days = whole_log_window(spark, path)

    def build(**options):
        return marts.build_mart(spark, "friends", path, towns, end, days, next_midnight(end), **options)

    wide = build(radius_km=3.0, symmetric=False, tz=None)
    written = build(radius_km=3.0, symmetric=False, tz=None, out_root=str(tmp_path), partition_by=["zone_id"])
    assert rows_of_spark(written) == rows_of_spark(wide)
    assert wide.count() > build(symmetric=False).count()
    assert any(name.startswith("zone_id=") for name in os.listdir(next(tmp_path.iterdir())))
