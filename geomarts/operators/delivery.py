"""Delivery audits and staging: late rows, repeated deliveries, re-deliveries, landing checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.parse import event_time
from geomarts.operators.canonical import EVENT_TYPES
from geomarts.sources.snapshots import committed_versions

RAW_ROW = ("event", "event_type", "lat", "lon", "date")


def late_arrivals(events: DataFrame) -> DataFrame:
    """Rows per (delivery day, days late); ``days_late`` = delivery day minus the UTC day of ts."""
    return events.groupBy("date", F.datediff("date", "day").alias("days_late")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Groups of identical raw rows (any delivery day) delivered at least twice.

    Rows are compared on ``event``, ``event_type``, ``lat`` and ``lon`` with
    NULL equal to NULL, as grouping does. Partial aggregation folds copies
    map-side, so even a very large group of copies costs one row per task.
    """
    groups = raw.groupBy("event", "event_type", "lat", "lon").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "event_type",
        F.col("event.message_id").alias("message_id"),
        "copies",
        "first_date",
        "last_date",
    )


def redelivery_diff(log: DataFrame, landing: DataFrame) -> DataFrame:
    """Per landing day: rows the landing keeps, adds and removes compared with the log.

    Whole rows are compared as multisets (NULL equal to NULL): both sides are
    counted per distinct row in one aggregate and ``kept`` takes the smaller
    count. Only log days that the landing delivers are read.
    """
    land = landing.select(*RAW_ROW, F.lit(0).alias("_in_log"))
    days = landing.select("date").distinct()
    old = log.join(days, "date", "left_semi").select(*RAW_ROW, F.lit(1).alias("_in_log"))
    per_row = land.unionByName(old).groupBy(*RAW_ROW).agg(
        F.count_if(F.col("_in_log") == 1).alias("_log"),
        F.count_if(F.col("_in_log") == 0).alias("_land"),
    )
    out = per_row.groupBy("date").agg(
        F.sum("_log").cast("bigint").alias("log_rows"),
        F.sum("_land").cast("bigint").alias("landing_rows"),
        F.sum(F.least("_log", "_land")).cast("bigint").alias("kept"),
    )
    return out.select(
        "date",
        "log_rows",
        "landing_rows",
        "kept",
        (F.col("landing_rows") - F.col("kept")).alias("added"),
        (F.col("log_rows") - F.col("kept")).alias("removed"),
    )


def _landing_checks(landing: DataFrame) -> DataFrame:
    e = F.col("event")
    ts = F.coalesce(event_time(e["datetime"]), event_time(e["message_ts"]))
    bad_type = ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))
    bad_time = ~bad_type & ts.isNull()
    bad_date = ts.isNotNull() & (
        (F.to_date(ts) > F.col("date")) | (ts > F.col("received_at"))
    )
    reason = (
        F.when(bad_type, F.lit("event_type is not message, reaction or subscription"))
        .when(bad_time, F.lit("no usable time"))
        .when(bad_date, F.lit("time after its day partition or after receipt"))
    )
    return landing.select("*", bad_type.alias("_bt"), bad_time.alias("_bm"), bad_date.alias("_bd"), reason.alias("reason"))


def landing_quarantine(landing: DataFrame) -> DataFrame:
    """Landing rows that cannot be staged, unchanged, with the reason."""
    return _landing_checks(landing).where(F.col("reason").isNotNull()).select(*landing.columns, "reason")


def validate_landing(landing: DataFrame) -> DataFrame:
    """Per delivery file: rows, unusable rows by reason, re-sent rows and receipt times.

    A row is re-sent when an identical row (apart from ``received_at`` and
    ``source_file``) is in a file first received earlier. The earliest file
    holding each distinct row is found with one aggregate, joined back on a
    hash of the row plus a NULL-safe comparison of the row itself.
    """
    checked = _landing_checks(landing)
    first = landing.groupBy("source_file").agg(F.min("received_at").alias("_file_first"))
    rows = checked.join(first, "source_file").withColumn(
        "_row", F.struct(*[F.col(c) for c in RAW_ROW])
    ).withColumn("_h", F.xxhash64("_row"))
    earliest = rows.groupBy("_h", "_row").agg(F.min("_file_first").alias("_row_first"))
    joined = rows.join(
        earliest.withColumnRenamed("_row", "_row2"),
        (rows["_h"] == earliest["_h"]) & rows["_row"].eqNullSafe(F.col("_row2")),
    )
    return joined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_bt").alias("bad_type"),
        F.count_if("_bm").alias("bad_time"),
        F.count_if("_bd").alias("bad_date"),
        F.count_if(F.col("_row_first") < F.col("_file_first")).alias("resent"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def stage_events(rows: DataFrame, layer_path: str) -> None:
    """Write raw rows into the date-partitioned layer, replacing only the days they supply.

    Dynamic partition overwrite: every ``date`` present in ``rows`` is replaced
    by exactly those rows (repeats kept), all other day folders stay as they
    are, and staging the same rows again leaves the same layer.
    """
    (
        rows.select(*RAW_ROW)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(layer_path)
    )


def merge_messages(store: DataFrame, landing: DataFrame) -> DataFrame:
    """Message store merged with landed messages: one row per id, newest landing copy wins.

    ``store`` has ``message_id``, ``source``, the raw columns and, for rows from
    a landing, ``received_at``/``source_file``. A landing copy beats any log
    copy; among landing copies the latest ``received_at`` then the greatest
    ``source_file`` wins; among log copies the earliest ``date``.
    """
    msgs = landing.where(
        (F.col("event_type") == "message") & F.col("event.message_id").isNotNull()
    ).select(
        F.col("event.message_id").alias("message_id"),
        F.lit("landing").alias("source"),
        *RAW_ROW,
        "received_at",
        "source_file",
    )
    both = store.unionByName(msgs)
    order = [
        F.when(F.col("source") == "landing", 0).otherwise(1),
        F.col("received_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("date").asc(),
        F.xxhash64(*RAW_ROW).asc(),
    ]
    from pyspark.sql import Window

    w = Window.partitionBy("message_id").orderBy(*order)
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert_messages(store_path: str, log: DataFrame, landing: DataFrame) -> DataFrame:
    """Merge a landing into the message store at ``store_path`` and return the store.

    Each merge writes a new version of the store beside the earlier ones and reads
    the newest complete one, so a merge that breaks off leaves the store as it was.
    The first merge begins from the messages of ``log``.
    """
    spark = landing.sparkSession
    versions = committed_versions(spark, store_path, "version=")
    store = spark.read.parquet(f"{store_path}/version={versions[-1]}") if versions else message_store(log)
    path = f"{store_path}/version={versions[-1] + 1 if versions else 0}"
    merge_messages(store, landing).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def message_store(log: DataFrame) -> DataFrame:
    """Initial message store from the event log: its messages keyed by id, source 'log'."""
    msgs = log.where((F.col("event_type") == "message") & F.col("event.message_id").isNotNull())
    return msgs.select(
        F.col("event.message_id").alias("message_id"),
        F.lit("log").alias("source"),
        *RAW_ROW,
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("string").alias("source_file"),
    )
