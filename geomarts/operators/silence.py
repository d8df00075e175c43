"""How likely users are to fall silent, learned from how earlier weeks went on."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.session import materialize

# Earlier days, a week apart, from which the outcome is learned.
LESSONS = 6
# Events and days that every user's rate starts from, so that newcomers don't get extreme ones.
PRIOR_EVENTS, PRIOR_DAYS = 0.5, 4


def _paces(active: DataFrame, moments: list[dt.date], horizon_days: int) -> DataFrame:
    """Every user's last day and pace, as known on each of these days.

    If events came at random, at a rate known only from the user's days so far (a gamma-Poisson model), the chance of
    none in the horizon would be ``exp(-exp(pace))``. Paces have two places: few values, however many users there are.
    """
    past = active.withColumn("known", F.explode(F.array(*map(F.lit, moments)))).where(F.col("day") <= F.col("known"))
    length = F.datediff("known", F.min("day")) + 1 + PRIOR_DAYS
    pace = F.log((F.sum("events") + PRIOR_EVENTS) * F.log1p(horizon_days / length))
    return past.groupBy("known", "user_id").agg(F.max("day").alias("last_day"), F.round(pace, 2).alias("pace"))


def _lessons(active: DataFrame, moments: list[dt.date], horizon_days: int) -> DataFrame:
    """How many users of each pace fell silent after these days, and how many did not."""
    after = F.datediff("day", "known")
    later = active.withColumn("known", F.explode(F.array(*map(F.lit, moments)))).where((after > 0) & (after <= horizon_days))
    back = later.select("known", "user_id").distinct().withColumn("back", F.lit(True))
    known = _paces(active, moments, horizon_days).join(back, ["known", "user_id"], "left")
    return known.groupBy("pace", F.col("back").isNull().cast("double").alias("silent")).agg(F.count(F.lit(1)).cast("double").alias("users"))


def silence_chances(active: DataFrame, as_of: dt.date, horizon_days: int = 14) -> DataFrame:
    """Each user's chance of no event in the ``horizon_days`` days after ``as_of``.

    ``active`` has the number of ``events`` per ``user_id`` and ``day``; only days up to ``as_of`` are used. A logistic
    regression corrects the chance that events at random would give by how users went on after up to six
    earlier days, the last one a horizon before ``as_of``. It learns from counts of users by pace, a small table.
    If all went on alike, or nothing is known yet, everyone gets one chance.

    Returns ``user_id``, ``last_day`` and ``p_silent``.
    """
    known = active.where(F.col("day") <= F.lit(as_of))
    moments = [as_of - dt.timedelta(days=horizon_days + 7 * i) for i in range(LESSONS)]
    inputs = {"pace": F.col("pace"), "by_chance": F.exp(-F.exp("pace"))}
    lessons = materialize(_lessons(known, moments, horizon_days).withColumns(inputs), "silence-lessons")

    total, silent = lessons.agg(F.coalesce(F.sum("users"), F.lit(0.0)), F.coalesce(F.sum(F.col("users") * F.col("silent")), F.lit(0.0))).first()
    if 0 < silent < total:
        rows = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(lessons)
        model = LogisticRegression(labelCol="silent", weightCol="users", regParam=1e-4).fit(rows)
        terms = [float(weight) * value for weight, value in zip(model.coefficients, inputs.values(), strict=True)]
        # Rounded, as the order of sums in the fit may change the last digits.
        chance = F.round(1 / (1 + F.exp(-reduce(add, terms, F.lit(float(model.intercept))))), 6)
    else:
        chance = F.lit((silent + 1) / (total + 2))
    return _paces(known, [as_of], horizon_days).select("user_id", "last_day", chance.alias("p_silent"))
