"""What became of friend recommendations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.pairing import CELL
from geomarts.operators.social import celled_pairs, contacts, last_position, pair_positions, subscriptions, without_contacts


def recommendation_outcomes(
    window: DataFrame,
    events: DataFrame,
    cities: DataFrame,
    end_date: dt.date,
    follow_days: int = 30,
    limits_km: Sequence[float] = (1, 5, 25, 100),
) -> DataFrame:
    """How many pairs that could be recommended start messaging each other, by distance.

    ``window`` holds the events that recommendations are made from, ``events`` the whole log. A pair
    shares a channel, has both positions and no message between them up to ``end_date``; it makes
    contact with a message in the ``follow_days`` after. A pair belongs to the smallest limit that
    its distance doesn't exceed, or to a null limit beyond all of them.

    Returns one row per limit, and one for null: ``limit_km``, ``pairs``, ``contacted`` and ``contact_rate`` (null
    without pairs).
    """
    positions = last_position(window, cities)
    placed = subscriptions(window).join(positions.select("user_id"), "user_id", "left_semi")
    known = contacts(window).unionByName(contacts(events.where(F.col("day") <= F.lit(end_date)))).distinct()
    pairs, cells = celled_pairs(placed)
    pairs = pair_positions(without_contacts(pairs, known, cells), positions, cells)

    after = F.col("day").between(F.lit(end_date + dt.timedelta(days=1)), F.lit(end_date + dt.timedelta(days=follow_days)))
    met = contacts(events.where(after)).select(F.col("user_a").alias("user_left"), F.col("user_b").alias("user_right"), F.lit(1).alias("met"))
    met = cells.by_pair(met, "user_left", "user_right").hint("shuffle_hash")
    limits = sorted({float(limit) for limit in limits_km})
    limit = F.coalesce(*[F.when(F.col("distance_km") <= km, F.lit(km)) for km in limits], F.lit(None).cast("double"))
    counts = pairs.join(met, [CELL, "user_left", "user_right"], "left").groupBy(limit.alias("limit")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count("met").alias("contacted")
    )
    rows = events.sparkSession.createDataFrame([(km,) for km in (*limits, None)], "limit_km double")
    found = rows.join(counts, F.col("limit_km").eqNullSafe(F.col("limit")), "left")
    return found.select(
        "limit_km", F.coalesce("pairs", F.lit(0)).alias("pairs"), F.coalesce("contacted", F.lit(0)).alias("contacted"),
        F.try_divide("contacted", "pairs").alias("contact_rate"),
    )
