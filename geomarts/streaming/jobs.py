"""Streaming jobs over the event log and the landing deliveries.

Every job reads its source folder as a file stream, keeps its progress and
aggregation state in ``checkpoint`` (so a restart resumes where it stopped,
with no row lost or counted twice) and writes through an exactly-once sink.
``run`` drives a job over all files present (``availableNow``) and returns
the result table, which equals the batch report over the same rows: late
rows are folded in, never dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.operators.canonical import CANONICAL_COLUMNS, canonical_events, copy_rank
from geomarts.operators.mobility import actual_city
from geomarts.operators.placement import nearest_city_by_list
from geomarts.operators.zones import registrations
from geomarts.streaming.sinks import AppendOnceLog, KeyedChangelog
from geomarts.streaming.sources import event_stream, landing_stream, utc_instant

LATENESS = "9 days"
RESEND_WINDOW = dt.timedelta(days=7)


def _utc_hour(ts):
    """Start of the UTC hour of a ``timestamp_ntz``, computed without any session zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def _run_update(agg: DataFrame, sink: KeyedChangelog, checkpoint: str) -> None:
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _located_messages(stream: DataFrame, cities: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Bring the table of first copies at ``out`` up to date; return those with a user and a city.

    A message can be delivered again with another sender, time or place. The
    stream keeps the copy that counts for each message id, so a copy that turns
    out to be the earlier one replaces what a later one had set.
    """
    msgs = canonical_events(stream).where(
        (F.col("event_type") == "message") & F.col("message_id").isNotNull()
    )
    kept = [c for c in CANONICAL_COLUMNS if c not in ("event_type", "message_id", "channel")]
    copy = F.struct(copy_rank().alias("rank"), *kept, "city_id", "city_name")
    first = nearest_city_by_list(msgs, cities).groupBy("message_id").agg(F.min(copy).alias("c"))
    sink = KeyedChangelog(out, ["message_id"])
    _run_update(first.select("message_id", "c.*").drop("rank"), sink, checkpoint)
    return sink.current(stream.sparkSession).where(F.col("city_id").isNotNull() & F.col("user_id").isNotNull())


def stream_actual_city(
    spark: SparkSession, events_folder: str, cities: DataFrame, out: str, checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Each user's current city as of all messages streamed in so far."""
    stream = event_stream(spark, events_folder, files_per_batch)
    return actual_city(_located_messages(stream, cities, out, checkpoint))


def stream_registrations(
    spark: SparkSession, events_folder: str, cities: DataFrame, out: str, checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Each user's first located message, revised when an earlier one arrives late."""
    stream = event_stream(spark, events_folder, files_per_batch)
    return registrations(_located_messages(stream, cities, out, checkpoint))


def stream_contact_pairs(
    spark: SparkSession, events_folder: str, out: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Each pair of users in contact with the time of their first message either way."""
    msgs = canonical_events(event_stream(spark, events_folder, files_per_batch)).where(
        (F.col("event_type") == "message")
        & F.col("user_id").isNotNull()
        & F.col("message_to").isNotNull()
        & (F.col("user_id") != F.col("message_to"))
    )
    agg = msgs.groupBy(
        F.least("user_id", "message_to").alias("user_a"),
        F.greatest("user_id", "message_to").alias("user_b"),
    ).agg(F.min("ts").alias("first_contact_ts"))
    sink = KeyedChangelog(out, ["user_a", "user_b"])
    _run_update(agg, sink, checkpoint)
    return sink.current(spark)


def stream_hourly_zone_activity(
    spark: SparkSession, landing_folder: str, cities: DataFrame, out: str, checkpoint: str,
    files_per_batch: int | None = None, lateness: str = LATENESS,
) -> DataFrame:
    """Landed events per city, UTC hour and type, as deliveries arrive.

    Event time is ``ts``; state for an hour is kept until the watermark
    (latest event time seen minus ``lateness``) passes it, so rows up to that
    late are still counted.
    """
    ev = nearest_city_by_list(
        canonical_events(landing_stream(spark, landing_folder, files_per_batch)), cities
    )
    ev = ev.where(F.col("city_id").isNotNull()).withColumn("_et", utc_instant(F.col("ts")))
    agg = (
        ev.withWatermark("_et", lateness)
        .groupBy(F.col("city_name").alias("zone_id"), F.window("_et", "1 hour").alias("_w"), "event_type")
        .agg(F.min(_utc_hour(F.col("ts"))).alias("window_start"), F.count(F.lit(1)).alias("events"))
        .select("zone_id", "window_start", "event_type", "events")
    )
    sink = KeyedChangelog(out, ["zone_id", "window_start", "event_type"])
    _run_update(agg, sink, checkpoint)
    return sink.current(spark)


def stream_message_dedup(
    spark: SparkSession, landing_folder: str, out: str, checkpoint: str, files_per_batch: int | None = None,
    resend_window: dt.timedelta = RESEND_WINDOW,
) -> DataFrame:
    """Pass each landed message on once: the copy received first; later copies are dropped.

    Each micro-batch keeps its earliest copy per ``message_id`` (by
    ``received_at``, then ``source_file``) and drops ids already passed on by
    earlier batches within ``resend_window`` of the batch. Output is
    append-only and written once per batch.
    """
    sink = AppendOnceLog(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        msgs = batch.where(
            (F.col("event_type") == "message") & F.col("event.message_id").isNotNull()
        ).withColumn("message_id", F.col("event.message_id"))
        w = Window.partitionBy("message_id").orderBy("received_at", "source_file")
        first = msgs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
        seen = sink.earlier(spark, batch_id)
        if seen is not None:
            lo = first.agg(F.min("received_at")).first()[0]
            if lo is not None:
                recent = seen.where(F.col("received_at") >= F.lit(lo - resend_window))
                first = first.join(recent.select("message_id"), "message_id", "left_anti")
        cols = ["message_id", "received_at", "source_file", "event", "event_type", "lat", "lon", "date"]
        sink.write(first.select(*cols), batch_id)

    query = (
        landing_stream(spark, landing_folder, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.all(spark)


def stream_stage_events(
    spark: SparkSession, landing_folder: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append every landing row, unchanged, to a date-partitioned table, exactly once.

    Spark's file sink records each committed batch in the table's own log, so
    readers never see a half-written batch and a replayed batch is not
    written twice.
    """
    query = (
        landing_stream(spark, landing_folder, files_per_batch)
        .writeStream.format("parquet")
        .partitionBy("date")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out).select(
        "received_at", "source_file", "event", "event_type", "lat", "lon", "date"
    )
