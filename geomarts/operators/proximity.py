"""Pairs of points within a distance, found by a spatial equi-join.

Points are mapped to Earth-centred coordinates in km and cut into cubic cells
twice as wide as the search radius. A chord is never longer than its arc, so whatever
lies within the radius of a point is in the point's own cell or, along each axis, in the
neighbour on the side where the point lies, also across the 180th meridian and near the
poles. One side is copied to these cells and joined on the cell (plus any extra key,
such as a channel), and the exact haversine distance is applied to the
candidates. Work is proportional to the points' local density instead of the
square of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km, unit_xyz_km

# Largest number of rows of one join key handled by a single task before the key
# is split into slices (a task then forms at most about SLICE_ROWS**2 pairs).
SLICE_ROWS = 2048
CELL = ["_cx", "_cy", "_cz"]


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Inner equi-join on ``keys`` that splits keys with many rows over several tasks.

    Both sides are counted. A key with ``n`` rows on a side is cut into
    ``ceil(n / slice_rows)`` slices there (by a hash of the row); each row is copied
    to all slices of the other side, and the join runs per pair of slices. Every
    matching pair meets in exactly one task, and no task sees more than about
    ``slice_rows`` rows from either side. Only keys with more rows than that are
    looked up, at most one per ``slice_rows`` rows, so their table is broadcast and
    each side is shuffled once, whatever its keys.
    """
    keys = list(keys)
    left, right = (side.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)) for side in (left, right))
    ones = [side.select(*keys, F.lit(own).alias("_l"), F.lit(1 - own).alias("_r")) for side, own in ((left, 1), (right, 0))]
    sizes = ones[0].unionByName(ones[1]).groupBy(*keys).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    crowded = F.broadcast(
        sizes.where(F.greatest("_l", "_r") > slice_rows).select(
            *keys, *[F.ceil(F.col(n) / F.lit(slice_rows)).cast("int").alias(f"{n}s") for n in ("_l", "_r")]
        )
    )

    def cut(side: DataFrame, own: str, own_slices: str, other: str, other_slices: str) -> DataFrame:
        row = F.xxhash64(*[F.col(c) for c in side.columns])
        own_slices, other_slices = (F.coalesce(F.col(n), F.lit(1)) for n in (own_slices, other_slices))
        return side.join(crowded, keys, "left").where(other_slices > 0).select(
            *side.columns,
            F.pmod(F.shiftright(row, 8), own_slices).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), other_slices - 1)).alias(other),
        )

    return cut(left, "_a", "_ls", "_b", "_rs").join(cut(right, "_b", "_rs", "_a", "_ls"), [*keys, "_a", "_b"]).drop("_a", "_b")


def in_cells(rows: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Each row in its own cell: positions along ``axes``, in cell widths, become cell numbers."""
    return rows.withColumns({axis: F.floor(axis) for axis in axes})


def in_near_cells(rows: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Each row in its own cell and in all others that begin less than half a width away.

    ``axes`` are as in :func:`in_cells`. ``_ahead`` is 0 in the own cell, above 0 in cells that come after
    it (by the first axis on which they differ) and below 0 in those before. Of two near rows in different
    cells, one has the other ahead, so a join of a table with itself needs only these copies.
    """
    rows = rows.withColumn("_ahead", F.lit(0))
    for place, axis in enumerate(reversed(axes)):
        own = F.floor(axis)
        beside = F.when(F.col(axis) - own < 0.5, -1).otherwise(1)
        rows = rows.withColumn("_step", F.explode(F.array(F.lit(0), beside)))
        rows = rows.withColumns({axis: own + F.col("_step"), "_ahead": F.col("_ahead") + F.col("_step") * 3**place})
    return rows.drop("_step")


def _placed(points: DataFrame, radius_km: float) -> DataFrame:
    """Points with coordinates and their position on each axis, in cells twice as wide as the radius."""
    # A hair wider, so rounding can't put a cell's edge between two points.
    width = 2 * max(float(radius_km), 1e-3) * (1 + 1e-9)
    axes = unit_xyz_km(F.col("lat"), F.col("lon"))
    known = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return known.select("*", *[(axis / F.lit(width)).alias(name) for axis, name in zip(axes, CELL, strict=True)])


def pairs_within(
    points: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
    payload: Sequence[str] = ("city_name",),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Unordered pairs of ``points`` at most ``radius_km`` apart (haversine, inclusive).

    ``points`` has ``user_id``, ``lat``, ``lon``, the ``keys`` columns and the
    ``payload`` columns; rows without coordinates are ignored. Pairs are only
    formed between rows with equal ``keys`` (for example the same channel).
    Returns ``keys``, ``user_left < user_right``, ``distance_km`` and each
    side's payload prefixed ``left_``/``right_``; one row per pair and key.
    """
    keys = list(keys)
    side = ["user_id", "lat", "lon", *payload]
    placed = _placed(points, radius_km).select(*keys, *side, *CELL)
    left = in_cells(placed, CELL).withColumnsRenamed({c: f"a_{c}" for c in side})
    right = in_near_cells(placed, CELL).where("_ahead >= 0").withColumnsRenamed({c: f"b_{c}" for c in side})
    first = F.col("a_user_id") < F.col("b_user_id")
    joined = balanced_join(left, right, [*keys, *CELL], slice_rows).where(
        first | ((F.col("_ahead") > 0) & (F.col("a_user_id") > F.col("b_user_id")))
    )
    dist = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    near = joined.withColumn("distance_km", dist).where(F.col("distance_km") <= F.lit(float(radius_km)))

    def of(which: str, column: str):
        own, other = (f"a_{column}", f"b_{column}") if which == "left" else (f"b_{column}", f"a_{column}")
        return F.when(first, F.col(own)).otherwise(F.col(other))

    return near.select(
        *keys,
        of("left", "user_id").alias("user_left"),
        of("right", "user_id").alias("user_right"),
        "distance_km",
        *[of(p, c).alias(f"{p}_{c}") for c in ("lat", "lon", *payload) for p in ("left", "right")],
    )


# The same join under its earlier name.
pairs_within_octant = pairs_within


def mirrored(pairs: DataFrame, left: str = "user_left", right: str = "user_right") -> DataFrame:
    """Both orders of unordered pairs; ``left_*``/``right_*`` columns swap along.

    One pass: each row becomes a two-element array (as is, swapped) that is
    exploded, so the input is computed once.
    """
    swapped = []
    for c in pairs.columns:
        if c == left:
            swapped.append(F.col(right).alias(c))
        elif c == right:
            swapped.append(F.col(left).alias(c))
        elif c.startswith("left_"):
            swapped.append(F.col("right_" + c[5:]).alias(c))
        elif c.startswith("right_"):
            swapped.append(F.col("left_" + c[6:]).alias(c))
        else:
            swapped.append(F.col(c))
    both = F.array(F.struct(*[F.col(c) for c in pairs.columns]), F.struct(*swapped))
    return pairs.select(F.explode(both).alias("_p")).select("_p.*")


def pairs_between(
    left_points: DataFrame,
    right_points: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Pairs (left point, right point) of different users at most ``radius_km`` apart.

    Both inputs have ``user_id``, ``lat``, ``lon``, ``city_name`` and the
    ``keys``; pairs are formed only between equal ``keys``. Returns the ids as
    ``user_a < user_b`` with ``distance_km`` and both city names, one row per
    unordered pair and key (a pair found from both sides is kept once).
    """
    keys = list(keys)
    side = ["user_id", "lat", "lon", "city_name"]
    left, right = (_placed(points, radius_km).select(*keys, *side, *CELL) for points in (left_points, right_points))
    left = in_cells(left, CELL).withColumnsRenamed({c: f"l_{c}" for c in side})
    right = in_near_cells(right, CELL).drop("_ahead").withColumnsRenamed({c: f"r_{c}" for c in side})
    joined = balanced_join(left, right, [*keys, *CELL], slice_rows).where(
        F.col("l_user_id") != F.col("r_user_id")
    )
    dist = haversine_km(F.col("l_lat"), F.col("l_lon"), F.col("r_lat"), F.col("r_lon"))
    first = F.col("l_user_id") < F.col("r_user_id")
    out = joined.withColumn("distance_km", dist).where(F.col("distance_km") <= F.lit(float(radius_km)))
    out = out.select(
        *keys,
        F.least("l_user_id", "r_user_id").alias("user_a"),
        F.greatest("l_user_id", "r_user_id").alias("user_b"),
        "distance_km",
        F.when(first, F.col("l_city_name")).otherwise(F.col("r_city_name")).alias("city_a"),
        F.when(first, F.col("r_city_name")).otherwise(F.col("l_city_name")).alias("city_b"),
    )
    return out.dropDuplicates([*keys, "user_a", "user_b"])
