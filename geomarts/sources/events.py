"""The raw event log: Parquet with a ``date`` day partition.

Messages, reactions and subscriptions share one table; the fields of the
``event`` struct are used according to ``event_type``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_STRUCT = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("message_from", T.LongType()),
        T.StructField("message_to", T.LongType()),
        T.StructField("message_ts", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("subscription_channel", T.LongType()),
        T.StructField("reaction_type", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event", EVENT_STRUCT),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

# Columns and event fields the jobs read; a log without them is rejected up front.
REQUIRED_COLUMNS = ("event", "event_type", "lat", "lon", "date")
REQUIRED_EVENT_FIELDS = (
    "message_id",
    "message_from",
    "message_to",
    "message_ts",
    "datetime",
    "user",
    "subscription_channel",
)


def require_event_columns(raw: DataFrame) -> DataFrame:
    """Fail, from the schema alone and before any row is read, if a needed column is missing."""
    names = set(raw.columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in names]
    if "event" in names:
        field_type = raw.schema["event"].dataType
        fields = set(field_type.fieldNames()) if isinstance(field_type, T.StructType) else set()
        missing += [f"event.{f}" for f in REQUIRED_EVENT_FIELDS if f not in fields]
    if missing:
        raise ValueError(f"event log lacks required columns: {', '.join(missing)}")
    return raw


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole event log at ``path`` (a partitioned folder or a Parquet file)."""
    return require_event_columns(spark.read.parquet(path))


def window_bounds(end_date: str | dt.date, days: int) -> tuple[dt.date, dt.date]:
    """First and last day of the ``days``-day window ending on ``end_date``."""
    if isinstance(days, bool) or not isinstance(days, int) or days < 1:
        raise ValueError(f"days must be a whole number of at least 1, got {days!r}")
    end = end_date if isinstance(end_date, dt.date) else dt.date.fromisoformat(str(end_date))
    return end - dt.timedelta(days=days - 1), end


def scan_date_window(
    spark: SparkSession, path: str, end_date: str | dt.date, days: int = 30
) -> DataFrame:
    """Rows of the event log delivered in the ``days`` day partitions ending on ``end_date``.

    Selection is by delivery partition, so a late row counts on the day it
    arrived. The ``date`` predicate prunes partition folders of a partitioned
    layout and is pushed into the Parquet reader otherwise; days without rows
    simply contribute nothing.
    """
    lo, hi = window_bounds(end_date, days)
    return read_events(spark, path).where(F.col("date").between(F.lit(lo), F.lit(hi)))
