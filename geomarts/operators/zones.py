"""Activity per city (zone): registrations, weekly and monthly counts, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.timezones import utc_to_local
from geomarts.operators.canonical import month_start, week_start
from geomarts.operators.mobility import ranked
from geomarts.operators.placement import impute_location
from geomarts.operators.sequence import DEFAULT_BUCKET_HOURS

KINDS = ("message", "reaction", "subscription", "user")


def placed_events(
    counted: DataFrame, bucket_hours: int = DEFAULT_BUCKET_HOURS, impute: bool = True
) -> DataFrame:
    """Events counted per zone, each in a city.

    ``counted`` holds messages one per id and other types every row, with their
    nearest city (:func:`geomarts.operators.canonical.counted_events` over
    :func:`geomarts.operators.placement.nearest_city` output). Placement is by
    the event's own coordinates, else imputed from the user's latest located
    message; rows still without a city are dropped. Adds ``zone_id`` (the city
    name) and the ``week``/``month`` of ``day``. With ``impute`` False only the
    event's own coordinates count.
    """
    placed = impute_location(counted, bucket_hours, messages_unique=True) if impute else counted
    return placed.where(F.col("city_id").isNotNull()).select(
        "*",
        F.col("city_name").alias("zone_id"),
        week_start(F.col("day")).alias("week"),
        month_start(F.col("day")).alias("month"),
    )


def registrations(located: DataFrame) -> DataFrame:
    """Each user's registration: their first located message by (ts, message_id).

    Relative to the rows read: pass the full history for true first-seen dates.
    """
    first = located.groupBy("user_id").agg(
        F.min_by(
            F.struct("message_id", "ts", "day", "city_id", "city_name"), F.struct("ts", "message_id")
        ).alias("f")
    )
    return first.select(
        "user_id",
        F.col("f.message_id").alias("message_id"),
        F.col("f.ts").alias("reg_ts"),
        F.col("f.day").alias("reg_day"),
        F.col("f.city_id").alias("city_id"),
        F.col("f.city_name").alias("zone_id"),
    )


def zone_period_counts(placed: DataFrame | None, regs: DataFrame) -> DataFrame:
    """Weekly and monthly counts of every kind per (month, week, zone), side by side.

    One aggregate over placed events and registrations to (month, week, zone),
    a few thousand rows at most, then window sums over that small result:
    ``week_*`` covers the whole week even when it spans two months, ``month_*``
    the calendar month. Missing counts are 0.
    """
    rg = regs.select(
        month_start(F.col("reg_day")).alias("month"),
        week_start(F.col("reg_day")).alias("week"),
        "zone_id",
        F.lit("user").alias("kind"),
    )
    if placed is not None:
        ev = placed.select("month", "week", "zone_id", F.col("event_type").alias("kind"))
        rg = ev.unionByName(rg)
    cells = rg.groupBy("month", "week", "zone_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"_n_{k}") for k in KINDS]
    )
    per_week = Window.partitionBy("week", "zone_id")
    per_month = Window.partitionBy("month", "zone_id")
    # All sums over one window spec are evaluated together, so two exchanges suffice.
    weekly = cells.select(
        "*", *[F.sum(f"_n_{k}").over(per_week).cast("bigint").alias(f"week_{k}") for k in KINDS]
    )
    return weekly.select(
        "*", *[F.sum(f"_n_{k}").over(per_month).cast("bigint").alias(f"month_{k}") for k in KINDS]
    )


ZONE_MART_COLUMNS = (
    "month",
    "week",
    "zone_id",
    "week_message",
    "week_reaction",
    "week_subscription",
    "week_user",
    "month_message",
    "month_reaction",
    "month_subscription",
    "month_user",
)


def zone_mart(placed: DataFrame, regs: DataFrame) -> DataFrame:
    """One row per (month, week, zone) with activity, all eight counts, sorted."""
    return zone_period_counts(placed, regs).select(*ZONE_MART_COLUMNS).orderBy(
        "month", "week", "zone_id"
    )


def zone_kind(placed: DataFrame | None, regs: DataFrame, kind: str) -> DataFrame:
    """Weekly and monthly counts of one kind, for (month, week, zone) rows holding any."""
    counts = zone_period_counts(placed, regs)
    return counts.where(F.col(f"_n_{kind}") > 0).select(
        "month", "week", "zone_id", f"week_{kind}", f"month_{kind}"
    )


def top_activity_zones(placed: DataFrame, k: int = 10) -> DataFrame:
    """Cities ranked by placed messages, reactions and subscriptions, with distinct users."""
    per_zone = placed.groupBy("zone_id").agg(
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "reaction").alias("reactions"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
        F.count_distinct("user_id").alias("active_users"),
    ).withColumn("events", F.col("messages") + F.col("reactions") + F.col("subscriptions"))
    return ranked(per_zone, [F.desc("events"), F.asc("zone_id")], k).select(
        "rank", "zone_id", "events", "messages", "reactions", "subscriptions", "active_users"
    )


def top_registration_zones(regs: DataFrame, k: int = 10) -> DataFrame:
    """Cities ranked by registrations."""
    per_zone = regs.groupBy("zone_id").agg(F.count(F.lit(1)).alias("new_users"))
    return ranked(per_zone, [F.desc("new_users"), F.asc("zone_id")], k).select(
        "rank", "zone_id", "new_users"
    )


def zone_weekly_reach(placed: DataFrame, regs: DataFrame) -> DataFrame:
    """Distinct active users and registrations per (week, zone)."""
    act = placed.select("week", "zone_id", "user_id", F.lit(0).alias("reg"))
    new = regs.select(
        week_start(F.col("reg_day")).alias("week"), "zone_id", "user_id", F.lit(1).alias("reg")
    )
    return act.unionByName(new).groupBy("week", "zone_id").agg(
        F.count_distinct(F.when(F.col("reg") == 0, F.col("user_id"))).alias("active_users"),
        F.count_if(F.col("reg") == 1).alias("new_users"),
    )


def local_hour_activity(located: DataFrame) -> DataFrame:
    """Messages and distinct senders per city by hour of the local day.

    ``located`` comes from cities whose zones are settled
    (:func:`geomarts.functions.timezones.with_city_zones`).
    """
    local = located.select(
        F.col("city_name").alias("zone_id"), "user_id", utc_to_local(F.col("ts"), F.col("timezone")).alias("lt")
    ).where(F.col("lt").isNotNull())
    return local.groupBy("zone_id", F.hour("lt").alias("local_hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("senders")
    )


def city_daily_activity(placed: DataFrame) -> DataFrame:
    """Placed events and distinct users per UTC day, city and type."""
    return placed.groupBy("day", "zone_id", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def rolling_city_reach(placed: DataFrame, days: int = 7) -> DataFrame:
    """Distinct active users per city over the ``days`` days ending on each day.

    Each distinct (city, user, day) of activity is spread to the ``days`` days
    whose window contains it, then users are counted per (city, day): exact,
    with at most ``days`` times the distinct user-days, and no distinct count
    over a sliding window. Days after the last activity are not reported.
    """
    active = placed.where(F.col("user_id").isNotNull()).select("zone_id", "user_id", "day").distinct()
    last = placed.select(F.max("day").alias("_last")).scalar()
    covered = active.select(
        "zone_id",
        "user_id",
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("day"),
    ).where(F.col("day") <= last)
    daily = active.groupBy("zone_id", "day").agg(F.count(F.lit(1)).alias("active_users"))
    rolling = covered.groupBy("zone_id", "day").agg(F.count_distinct("user_id").alias("rolling_users"))
    return rolling.join(daily, ["zone_id", "day"], "left").select(
        "day",
        "zone_id",
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        F.col("rolling_users").cast("bigint").alias("rolling_users"),
    )


def registration_retention(regs: DataFrame, events: DataFrame) -> DataFrame:
    """Users of each cohort (city and week of registration) who are active in each week since.

    ``regs`` comes from :func:`registrations`, ``events`` are canonical events of any type. A
    user's weeks of activity are reduced to distinct ones before they meet the registrations.
    Weeks run up to that of the latest event; those without activity are reported with 0.
    """
    week = week_start(F.col("day"))
    active = events.where(F.col("user_id").isNotNull()).select("user_id", week.alias("week")).distinct()
    cohorts = regs.select("user_id", "zone_id", week_start(F.col("reg_day")).alias("cohort_week"))
    since = F.floor(F.datediff("week", "cohort_week") / 7).cast("bigint")
    counts = cohorts.join(active, "user_id").where("week >= cohort_week").groupBy(
        "cohort_week", "zone_id", since.alias("weeks_since")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    last = events.select(week_start(F.max("day")).alias("last")).scalar()
    sizes = cohorts.groupBy("cohort_week", "zone_id").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = F.sequence(F.lit(0).cast("bigint"), F.floor(F.datediff(last, F.col("cohort_week")) / 7).cast("bigint"))
    grid = sizes.withColumn("weeks_since", F.explode(weeks))
    found = grid.join(counts, ["cohort_week", "zone_id", "weeks_since"], "left")
    found = found.withColumn("active_users", F.coalesce("active_users", F.lit(0).cast("bigint")))
    return found.select(
        "cohort_week", "zone_id", "weeks_since", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )
