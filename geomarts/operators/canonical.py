"""Typed, validated events: the canonical frame every other operator reads.

``events(event_type, user_id, ts, day, message_id, message_to, channel, lat, lon, date)``
with ``ts`` a UTC ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.parse import event_time, whole_number
from geomarts.sources.events import require_event_columns

EVENT_TYPES = ("message", "reaction", "subscription")

CANONICAL_COLUMNS = (
    "event_type",
    "user_id",
    "ts",
    "day",
    "message_id",
    "message_to",
    "channel",
    "lat",
    "lon",
    "date",
)


TIME_RULES = ("coalesce", "by_type")


def _typed(raw: DataFrame, rule: str = "coalesce") -> DataFrame:
    if rule not in TIME_RULES:
        raise ValueError(f"unknown time rule {rule!r}; expected one of {TIME_RULES}")
    e = F.col("event")
    is_sub = F.col("event_type") == "subscription"
    if rule == "coalesce":
        ts = F.coalesce(event_time(e["datetime"]), event_time(e["message_ts"]))
    else:
        ts = F.when(is_sub, event_time(e["datetime"])).otherwise(event_time(e["message_ts"]))
    user = F.when(is_sub, whole_number(e["user"])).otherwise(e["message_from"].cast("bigint"))
    reason = (
        F.when(F.col("event_type").isNull(), F.lit("missing event_type"))
        .when(~F.col("event_type").isin(*EVENT_TYPES), F.lit("unknown event_type"))
        .when(ts.isNull(), F.lit("no usable time"))
    )
    return raw.select(
        "*",
        user.alias("_user_id"),
        ts.alias("_ts"),
        reason.alias("_reason"),
    )


def _canonical_select(typed: DataFrame, *more: Column) -> DataFrame:
    e = F.col("event")
    return typed.select(
        F.col("event_type"),
        F.col("_user_id").alias("user_id"),
        F.col("_ts").alias("ts"),
        F.to_date("_ts").alias("day"),
        e["message_id"].cast("bigint").alias("message_id"),
        e["message_to"].cast("bigint").alias("message_to"),
        e["subscription_channel"].cast("bigint").alias("channel"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        F.col("date"),
        *more,
    )


def canonical_events(raw: DataFrame, rule: str = "coalesce") -> DataFrame:
    """Typed events with actor, UTC time and day, one per usable raw row.

    ``ts`` is the first of ``event.datetime`` and ``event.message_ts`` that reads
    as ``YYYY-MM-DD[ T]HH:MM:SS[.f]`` (rule ``coalesce``); with rule ``by_type``
    subscriptions take ``event.datetime`` and other events ``event.message_ts``. ``user_id`` is the trimmed whole number in
    ``event.user`` for subscriptions and ``event.message_from`` otherwise. Rows
    of another or no type, or without a usable time, are left out (see
    :func:`quarantined_events`); repeated rows stay repeated.
    """
    typed = _typed(require_event_columns(raw), rule)
    return _canonical_select(typed.where(F.col("_reason").isNull()))


def message_texts(raw: DataFrame) -> DataFrame:
    """The canonical messages with their text as ``message``, which other jobs don't read."""
    typed = _typed(require_event_columns(raw)).where(F.col("_reason").isNull() & (F.col("event_type") == "message"))
    return _canonical_select(typed, F.col("event")["message"].alias("message"))


def quarantined_events(raw: DataFrame, rule: str = "coalesce") -> DataFrame:
    """The raw rows :func:`canonical_events` leaves out, unchanged, with a ``reason``.

    Together with the canonical rows they account for every input row.
    """
    typed = _typed(require_event_columns(raw), rule)
    return typed.where(F.col("_reason").isNotNull()).select(
        *raw.columns, F.col("_reason").alias("reason")
    )


def filter_activity(events: DataFrame, types: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """Events of the given types only; one type splits the log by kind."""
    return events.where(F.col("event_type").isin(*types))


def copy_rank() -> Column:
    """Where a copy of a message stands among its copies; the first one counts.

    By time and delivery day, then by sender, position and recipient, unknown values last.
    """
    settled = [F.col("ts"), F.col("date")]
    for name in ("user_id", "lat", "lon", "message_to"):
        settled += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    return F.struct(*settled)


def dedup_messages(events: DataFrame) -> DataFrame:
    """One row per ``message_id`` among messages: the copy with the earliest ts, then date.

    Rows sharing an id are delivered copies; reactions that carry a message's id
    are not messages and play no part. The remaining columns break any tie so the
    choice is deterministic. Spark runs the top-1 as a ``WindowGroupLimit`` on
    both sides of the shuffle, so even a heavily repeated id is reduced map-side.
    """
    msgs = events.where((F.col("event_type") == "message") & F.col("message_id").isNotNull())
    w = Window.partitionBy("message_id").orderBy(copy_rank())
    return msgs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def counted_events(events: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Messages reduced to one row per id, other types keeping every row.

    ``messages`` are the messages of ``events`` where they have been reduced already.
    """
    others = events.where(F.col("event_type") != "message")
    return (dedup_messages(events) if messages is None else messages).unionByName(others)


def week_start(day: Column) -> Column:
    """Monday on or before ``day``."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """First day of ``day``'s month."""
    return F.trunc(day, "month")


def period_buckets(events: DataFrame) -> DataFrame:
    """Tag each event with the start of its UTC week (Monday) and month.

    A week that starts in one month and ends in the next keeps its Monday, so
    ``week`` may lie before ``month``.
    """
    return events.withColumn("week", week_start(F.col("day"))).withColumn(
        "month", month_start(F.col("day"))
    )
