"""Dense spots of activity inside each city, found by k-means on message positions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_xyz_km
from geomarts.session import materialize

SPOTS_PER_CITY = 4
# Centres that move less than this between two rounds have settled.
SETTLED_KM = 0.01
# Messages of a city, those nearest to the borders between its clusters, that rounds look at one by one.
BORDER_MESSAGES = 500_000


def _assign(points: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """Every message with the nearest of its city's centres, at most ``k``; equally near ones go by number.

    ``margin`` says how much farther the next centre is, in km straight through the sphere.
    """
    x, y, z = (axis.alias(name) for axis, name in zip(unit_xyz_km(F.col("c_lat"), F.col("c_lon")), "xyz", strict=True))
    per_city = centres.groupBy("city_id").agg(F.sort_array(F.collect_list(F.struct("cluster", x, y, z, "c_lat", "c_lon"))).alias("_cs"))
    apart, never = {}, F.lit(math.inf)
    for i in range(k):
        x, y, z = (F.col(axis) - F.get("_cs", F.lit(i))[axis] for axis in "xyz")
        apart[f"_d{i}"] = F.coalesce(F.sqrt(x * x + y * y + z * z), never)
    near = points.join(per_city, "city_id").withColumns(apart).withColumn("_least", F.least(*apart, never))
    near = near.withColumn("_place", F.coalesce(*(F.when(F.col(d) == F.col("_least"), i) for i, d in enumerate(apart))))
    second = F.least(*(F.when(F.col("_place") != i, F.col(d)) for i, d in enumerate(apart)), never)
    return near.withColumns({"_c": F.get("_cs", F.col("_place")), "margin": second - F.col("_least")}).select(
        *points.columns, "_c.cluster", "_c.c_lat", "_c.c_lon", "margin"
    )


def _border_widths(assigned: DataFrame) -> DataFrame:
    """Per city a margin as wide as leaves at most ``BORDER_MESSAGES`` messages below it; no limit if all fit."""
    step = F.when(F.col("margin") > 1e-6, F.least(F.floor(F.log2("margin") * 4), F.lit(80))).otherwise(-80)
    counts = assigned.groupBy("city_id", step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    fits = F.sum("n").over(Window.partitionBy("city_id").orderBy("step")) <= BORDER_MESSAGES
    edge = F.when(F.col("fits"), F.pow(F.lit(2.0), (F.col("step") + 1) / 4))
    width = F.when(F.min("fits"), math.inf).otherwise(F.coalesce(F.max(edge), F.lit(0.0)))
    return counts.withColumn("fits", fits).groupBy("city_id").agg(width.alias("width"))


def _xyz(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    return EARTH_RADIUS_KM * np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _rounds(points: DataFrame, centres: DataFrame, k: int, settled_km: float) -> DataFrame:
    """The centres after one or more rounds, and as ``moved_km`` how far they went in the last one.

    A message keeps its centre until centres have moved by half its margin. So one pass over the
    messages is enough for all rounds up to there: those with wide margins enter as sums per
    cluster, and only those near a border, a bounded number per city, are compared again.
    """
    assigned = _assign(points, centres, k)
    widths = materialize(_border_widths(assigned), "hotspot-borders")
    border = F.col("margin") < F.col("width")
    sums = assigned.join(widths, "city_id").groupBy(
        "city_id", F.when(~border, F.col("cluster")).alias("cluster"), *(F.when(border, F.col(a)).alias(f"at_{a}") for a in "xyz")
    ).agg(F.count(F.lit(1)).alias("n"), *(F.sum(a).alias(a) for a in "xyz"))

    def move(sums: pa.Table, before: pa.Table) -> pa.Table:
        before = before.sort_by("cluster")
        clusters = before["cluster"].to_numpy()
        start = middles = _xyz(*(np.radians(before[c].to_numpy()) for c in ("c_lat", "c_lon")))
        free = before["width"][0].as_py() / 2
        n, total = sums["n"].to_numpy(), np.column_stack([sums[a].to_numpy() for a in "xyz"])
        near = np.searchsorted(clusters, sums["cluster"].fill_null(int(clusters[0])).to_numpy())
        loose = np.flatnonzero(sums["cluster"].is_null().to_numpy())
        places = total[loose] / n[loose, None]
        while True:
            near[loose] = np.stack([((places - middle) ** 2).sum(axis=1) for middle in middles]).argmin(axis=0)
            held = np.bincount(near, n, len(clusters)) > 0
            x, y, z = (np.bincount(near, axis, len(clusters)) for axis in total.T)
            lat, lon = np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)
            after = _xyz(lat, lon)
            moved = np.sqrt(((after - middles)[held] ** 2).sum(axis=1)).max()
            # Further rounds cost little here, so centres settle closer than asked for.
            if moved <= settled_km / 100 or not held.all() or np.sqrt(((after - start) ** 2).sum(axis=1)).max() >= free:
                break
            middles = after
        city = before["city_id"].take(pa.array(np.zeros(held.sum(), np.int64)))
        lat, lon = np.degrees(lat[held]), np.degrees(lon[held])
        return pa.table({"city_id": city, "cluster": clusters[held], "c_lat": lat, "c_lon": lon, "moved_km": np.full(len(lat), moved)})

    city = centres.schema["city_id"].dataType.simpleString()
    starts = centres.select("city_id", "cluster", "c_lat", "c_lon").join(widths, "city_id")
    return sums.groupBy("city_id").cogroup(starts.groupBy("city_id")).applyInArrow(
        move, f"city_id {city}, cluster int, c_lat double, c_lon double, moved_km double"
    )


def activity_hotspots(located: DataFrame, k: int = SPOTS_PER_CITY, settled_km: float = SETTLED_KM) -> DataFrame:
    """Up to ``k`` clusters of message positions per city (Lloyd's k-means).

    ``located`` holds located messages with ``lat``, ``lon``, ``city_id`` and
    ``city_name``. Start centres are the ``k`` messages of each city with the
    smallest hash of their id (a deterministic spread). Each round every
    message picks the nearest of its city's centres, and each centre moves to the
    middle of its messages on the sphere (so clusters may lie across the 180th
    meridian), until no centre moves by more than ``settled_km``. One pass over the
    messages serves several rounds; centres are written to the shared folder after
    every pass. Returns per city
    and cluster: centre, messages, distinct users and the mean distance to the
    centre in km.
    """
    xyz = (axis.alias(name) for axis, name in zip(unit_xyz_km(F.col("lat"), F.col("lon")), "xyz", strict=True))
    points = located.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "city_id", "city_name", "user_id", "message_id", "lat", "lon", *xyz
    )
    points = materialize(points, "hotspot-points")
    w = Window.partitionBy("city_id").orderBy(F.xxhash64("message_id"), "message_id")
    centres = points.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select(
        "city_id", (F.col("_r") - 1).alias("cluster"), F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")
    )
    centres = materialize(centres, "hotspot-centres")
    places, step = points.select("city_id", "x", "y", "z"), None
    while step is None or step > settled_km:
        centres = materialize(_rounds(places, centres, k, settled_km), "hotspot-centres")
        step = centres.agg(F.max("moved_km")).first()[0] or 0.0
    apart = haversine_km(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"))
    stats = _assign(points, centres, k).withColumn("d", apart).groupBy("city_id", "city_name", "cluster").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("users"),
        F.avg("d").alias("mean_distance_km"),
    )
    return stats.join(centres, ["city_id", "cluster"]).select(
        "city_name",
        F.col("cluster").cast("bigint").alias("cluster"),
        F.col("c_lat").alias("center_lat"),
        F.col("c_lon").alias("center_lon"),
        "messages",
        "users",
        "mean_distance_km",
    )
