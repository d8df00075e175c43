"""Forecasts of daily activity per city, by the method that did best in the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Earlier weeks that every method is tried on.
BACKTEST_WEEKS = 4
# Days over which a city's level is averaged, by method.
LEVELS = (14, 28, 56)
# Days over which growth and the shape of the week are measured, over all cities.
TREND_DAYS, SEASON_DAYS = 14, 28
MOST_GROWTH = 0.05


def forecast(daily: DataFrame, as_of: dt.date, horizon_days: int = 7) -> DataFrame:
    """Expected events per zone for each of the ``horizon_days`` days after ``as_of``.

    ``daily`` has ``day``, ``zone_id`` and ``events``, a row per day with any; later days than
    ``as_of`` aren't used. Methods are: the same weekday of the last week; and a zone's average
    of the last two, four or eight weeks, grown as all zones together did, with and without the
    shape of the week. The one with the least absolute error over the preceding weeks makes the
    forecast. Returns ``day``, ``zone_id`` and ``predicted``.
    """
    known = daily.where(F.col("day") <= F.lit(as_of))
    cutoffs = F.array(*[F.lit(as_of - dt.timedelta(weeks=i)) for i in range(BACKTEST_WEEKS + 1)])
    past = known.withColumn("cutoff", F.explode(cutoffs)).where(F.col("day") <= F.col("cutoff"))
    age = F.datediff("cutoff", "day")
    events = F.col("events").cast("double")

    def total(condition):
        return F.sum(F.when(condition, events).otherwise(0.0))

    # Weekdays are told apart by age: i days before the cutoff, and whole weeks before that.
    overall = past.groupBy("cutoff").agg(
        (F.max(age) + 1).alias("length"),
        total(age < TREND_DAYS).alias("late"),
        total((age >= TREND_DAYS) & (age < 2 * TREND_DAYS)).alias("early"),
        total(age < SEASON_DAYS).alias("season"),
        F.array(*[total((age < SEASON_DAYS) & (age % 7 == i)) for i in range(7)]).alias("weekdays"),
    )
    zones = past.groupBy("cutoff", "zone_id").agg(
        F.array(*[total(age == i) for i in range(7)]).alias("last_week"),
        *[total(age < width).alias(f"last_{width}") for width in LEVELS],
    )
    rows = zones.join(F.broadcast(overall), "cutoff").withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))

    weekday = F.pmod(-F.col("ahead"), F.lit(7))
    grown = (F.col("early") > 0) & (F.col("late") > 0) & (F.col("length") >= 2 * TREND_DAYS)
    growth = F.when(grown, F.log(F.col("late") / F.col("early")) / TREND_DAYS).otherwise(0.0)
    growth = F.greatest(F.lit(-MOST_GROWTH), F.least(F.lit(MOST_GROWTH), growth))
    shaped = (F.col("season") > 0) & (F.col("length") >= SEASON_DAYS)
    shape = F.when(shaped, 7 * F.col("weekdays")[weekday] / F.col("season")).otherwise(1.0)
    methods = {"last week": F.col("last_week")[weekday]}
    for width in LEVELS:
        days = F.least(F.lit(width), F.col("length"))
        level = F.col(f"last_{width}") / days * F.exp(growth * (F.col("ahead") + (days - 1) / 2))
        methods |= {f"{width} days": level, f"{width} days, weekdays": level * shape}
    tried = rows.select(
        "cutoff", "zone_id", F.expr("date_add(cutoff, ahead)").alias("day"),
        F.explode(F.map_from_arrays(F.array(*map(F.lit, methods)), F.array(*methods.values()))).alias("method", "predicted"),
    )

    happened = tried.where(F.col("day") <= F.lit(as_of)).join(known, ["day", "zone_id"], "left")
    error = F.sum(F.abs(F.col("predicted") - F.coalesce("events", F.lit(0))))
    best = happened.groupBy("method").agg(error.alias("error")).agg(F.min_by("method", F.struct("error", "method")).alias("best"))
    chosen = F.coalesce(best.scalar(), F.lit("last week"))
    return tried.where((F.col("cutoff") == F.lit(as_of)) & (F.col("method") == chosen)).select("day", "zone_id", "predicted")
