"""Users who were at the same place at the same time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km, unit_xyz_km
from geomarts.operators.proximity import SLICE_ROWS, balanced_join, in_cells, in_near_cells


def sightings(events: DataFrame) -> DataFrame:
    """Distinct places and times at which users sent messages."""
    known = " AND ".join(f"{c} IS NOT NULL" for c in ("user_id", "ts", "lat", "lon"))
    return events.where(F.col("event_type") == "message").where(known).select("user_id", "ts", "lat", "lon").distinct()


def _minute(ts: Column) -> Column:
    """Whole minutes since 1970 of a ``timestamp_ntz``, computed without any session zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def encounters(
    seen: DataFrame, radius_km: float = 1.0, minutes: int = 60, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Pairs of users with two sightings at most ``radius_km`` and ``minutes`` apart, both inclusive.

    Returns ``user_left < user_right``, the number of UTC ``days`` with a meeting, and the times
    ``first_met`` and ``last_met``; a meeting has the later of its two times.

    Space and time are cut into cells twice as wide as the limits. Whatever lies within the
    limits of a sighting is in its own cell or, along each axis, in the neighbour on the side
    it lies on. One side of the join is copied to those of these 16 cells that aren't before its
    own, the other stays in its own, so every meeting is found once, whatever midnight, border or
    meridian lies between. Crowded cells are split over several tasks.
    """
    # A hair wider than the limits, so rounding can't put a cell's edge between two sightings.
    width = 2 * max(float(radius_km), 1e-3) * (1 + 1e-9)
    axes = [axis / width for axis in unit_xyz_km(F.col("lat"), F.col("lon"))]
    axes.append(_minute(F.col("ts")) / F.lit(2 * max(1, math.ceil(minutes))))
    cells = ["_x", "_y", "_z", "_t"]
    at = seen.select("user_id", "ts", "lat", "lon", *[axis.alias(name) for axis, name in zip(axes, cells, strict=True)])

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        # One number for the cell is less to shuffle. Cells that share it by chance only add candidates.
        columns = [F.col(c).alias(f"{name}_{n}") for c, n in zip(("user_id", "ts", "lat", "lon"), ("user", "ts", "lat", "lon"))]
        return rows.select(*columns, F.xxhash64(*cells).alias("_cell"), *more)

    left, right = side(in_cells(at, cells), "left"), side(in_near_cells(at, cells).where("_ahead >= 0"), "right", "_ahead")
    pairs = balanced_join(left, right, ["_cell"], slice_rows).where(
        "left_user < right_user OR (_ahead > 0 AND left_user > right_user)"
    )
    later, earlier = F.greatest("left_ts", "right_ts"), F.least("left_ts", "right_ts")
    distance = haversine_km(F.col("left_lat"), F.col("left_lon"), F.col("right_lat"), F.col("right_lon"))
    met = pairs.where(later <= earlier + F.make_dt_interval(mins=F.lit(minutes))).where(distance <= float(radius_km))
    # First per day: a pair that meets often is reduced before its days are counted.
    users = F.least("left_user", "right_user").alias("user_left"), F.greatest("left_user", "right_user").alias("user_right")
    daily = met.select(*users, later.alias("met")).groupBy(
        "user_left", "user_right", F.to_date("met").alias("day")
    ).agg(F.min("met").alias("first"), F.max("met").alias("last"))
    return daily.groupBy("user_left", "user_right").agg(
        F.count(F.lit(1)).alias("days"), F.min("first").alias("first_met"), F.max("last").alias("last_met")
    )
