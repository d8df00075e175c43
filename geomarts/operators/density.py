"""A map of activity in cells that each hold enough people to hide every one of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.operators.skew import with_group_value
from geomarts.session import materialize


def _band(degrees: Column, lowest: int, level: int) -> Column:
    """Number of the band that holds ``degrees`` when twice ``-lowest`` degrees are cut into ``2^level`` equal bands."""
    width, bands = -2 * lowest, 2**level
    near = F.floor((degrees - lowest) / width * bands)
    # The subtraction may round a value just below a dividing line up to it.
    near = near - (degrees < near * (width / bands) + lowest).cast("long")
    return F.least(near, F.lit(bands - 1))


def density_map(events: DataFrame, min_users: int = 20, finest_level: int = 15) -> DataFrame:
    """Users and sightings per map cell, in the smallest cells that hold ``min_users`` users.

    A sighting is a distinct user, time and position. Level ``n`` cuts the map into ``2^n`` bands of
    latitude and as many of longitude. From the finest level to the whole map, each cell in which
    sightings of at least ``min_users`` users are left takes them; what then remains isn't
    shown. Events without a user or a position on the map are ignored.

    Each level works on one row per cell and user, so it shrinks on the way up, and the users of a
    crowded cell are counted in many tasks. Returns ``level``, ``lat_band``, ``lon_band``, ``south``,
    ``west``, ``users`` and ``sightings``.
    """
    on_map = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    seen = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & on_map)
    # Minus zero is the same place as zero.
    seen = seen.select("user_id", "ts", (F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon")).distinct()
    cell = F.shiftleft(_band(F.col("lat"), -90, finest_level), 32) + _band(F.col("lon"), -180, finest_level)
    left = seen.select(cell.alias("cell"), "user_id").groupBy("cell", "user_id").agg(F.count(F.lit(1)).alias("n"))
    lat_band, lon_band = F.shiftright("cell", 32), F.col("cell").bitwiseAND(F.lit(2**32 - 1))
    taken = []
    for level in range(finest_level, -1, -1):
        counted = materialize(with_group_value(left, "cell", "user_id", F.count(F.lit(1)), F.sum, "users"), "density-cells")
        full = counted.where(F.col("users") >= min_users).groupBy("cell", "users").agg(F.sum("n").alias("sightings"))
        taken.append(full.select(
            F.lit(level).cast("bigint").alias("level"), lat_band.alias("lat_band"), lon_band.alias("lon_band"),
            (lat_band * (180 / 2**level) - 90).alias("south"), (lon_band * (360 / 2**level) - 180).alias("west"), "users", "sightings",
        ))
        around = F.shiftleft(F.shiftright(lat_band, 1), 32) + F.shiftright(lon_band, 1)
        left = counted.where(F.col("users") < min_users).groupBy(around.alias("cell"), "user_id").agg(F.sum("n").alias("n"))
    return reduce(DataFrame.unionByName, taken)
