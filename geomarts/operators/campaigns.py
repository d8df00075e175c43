"""Channels that together reach most of a city's users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.session import materialize


def channel_campaigns(residents: DataFrame, subs: DataFrame, k: int = 10) -> DataFrame:
    """Choose up to ``k`` channels per city, each the one that reaches most users not reached before.

    ``residents`` has one row per user with ``user_id`` and ``zone_id``, ``subs`` distinct ``channel`` and
    ``user_id``. Ties go to the lowest channel; a city's list ends when no channel reaches anyone
    new. All cities take a step together: users are counted per city and channel, and those
    reached leave the table, which is written once per step.

    Returns ``zone_id``, ``step``, ``channel``, ``subscribers`` (the city's users on the channel), ``added`` (not
    reached before), ``reached`` (so far) and ``reach`` (as a share of the city's users).
    """
    sizes = residents.groupBy("zone_id").agg(F.count(F.lit(1)).alias("residents"))
    members = materialize(residents.select("user_id", "zone_id").join(subs, "user_id"), "campaign-members")
    audience = members.groupBy("zone_id", "channel").agg(F.count(F.lit(1)).alias("subscribers"))
    left, steps = members, []
    for step in range(1, k + 1):
        fresh = left.groupBy("zone_id", "channel").agg(F.count(F.lit(1)).alias("added"))
        best = F.max_by(F.struct("channel", "added"), F.struct("added", -F.col("channel"))).alias("best")
        chosen = fresh.groupBy("zone_id").agg(best).select("zone_id", F.lit(step).cast("bigint").alias("step"), "best.*")
        chosen = materialize(chosen, "campaign-step")
        if chosen.isEmpty():
            break
        steps.append(chosen)
        if step < k:
            reached = left.join(chosen.select("zone_id", "channel"), ["zone_id", "channel"]).select("user_id")
            left = materialize(left.join(reached, "user_id", "left_anti"), "campaign-members")
    chosen = reduce(DataFrame.unionByName, steps or [chosen])
    so_far = F.sum("added").over(Window.partitionBy("zone_id").orderBy("step"))
    return chosen.join(audience, ["zone_id", "channel"]).join(sizes, "zone_id").withColumn("reached", so_far).select(
        "zone_id", "step", "channel", "subscribers", "added", "reached", (F.col("reached") / F.col("residents")).alias("reach")
    )
