"""Streams give the rows of the batch reports, also where deliveries repeat a message id."""

from __future__ import annotations

import os

import pytest

from geomarts.plans import queries as q
from geomarts.plans import tables as tb
from geomarts.session import scratch_path
from geomarts.streaming import jobs
from tests.compare import rows_of_spark


@pytest.mark.parametrize(
    ("stream", "report"),
    [
        (jobs.stream_actual_city, q.actual_city_report),
        (jobs.stream_registrations, q.registrations_report),
    ],
)
def test_streamed_users_equal_the_batch_report(spark, data_root, stream, report):
    folder, root = os.path.join(data_root, "odd"), scratch_path(spark, "streamed")
    tb.raw_events(spark, folder).coalesce(1).write.partitionBy("date").parquet(f"{root}/events")
    got = stream(spark, f"{root}/events", tb.cities(spark, folder), f"{root}/out", f"{root}/checkpoint", 20)
    assert rows_of_spark(got) == rows_of_spark(report(spark, folder))


def _small_deliveries(spark, root: str) -> str:
    """Made up: five deliveries of one message each, the last a copy of the first."""
    for i in range(5):
        event = f"named_struct('message_id', {i % 4}L, 'message_from', 1L, 'message_ts', '2025-04-30 10:00:00')"
        row = spark.range(1).selectExpr(
            f"timestamp_ntz'2025-05-01 00:00:0{i}' received_at", f"'f{i}' source_file", f"{event} event", "'message' event_type",
            "-33.87D lat", "151.21D lon", "date'2025-04-30' date",
        )
        row.write.parquet(f"{root}/landing/{i}")
    return f"{root}/landing"


def _batches(checkpoint: str) -> int:
    return len([f for f in os.listdir(f"{checkpoint.removeprefix('file:')}/commits") if f.isdigit()])


def test_small_deliveries_share_a_batch(spark, data_root):
    root = scratch_path(spark, "small-deliveries")
    folder, cities = _small_deliveries(spark, root), tb.cities(spark, os.path.join(data_root, "sf0.001"))
    passed = jobs.stream_message_dedup(spark, folder, f"{root}/dedup", f"{root}/dedup-checkpoint")
    assert sorted((r.message_id, r.source_file) for r in passed.collect()) == [(i, f"f{i}") for i in range(4)]
    counted = jobs.stream_hourly_zone_activity(spark, folder, cities, f"{root}/hours", f"{root}/hours-checkpoint")
    assert [r.events for r in counted.collect()] == [5]
    staged = jobs.stream_stage_events(spark, folder, f"{root}/staged", f"{root}/staged-checkpoint")
    assert staged.count() == 5
    # The stateful job may add an empty batch to clear its state.
    assert _batches(f"{root}/dedup-checkpoint") == _batches(f"{root}/staged-checkpoint") == 1
    assert _batches(f"{root}/hours-checkpoint") <= 2
