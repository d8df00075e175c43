"""Placing events in cities: distances, nearest city, imputation and local time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_xyz_km
from geomarts.functions.timezones import utc_to_local
from geomarts.operators.canonical import CANONICAL_COLUMNS, dedup_messages
from geomarts.operators.sequence import DEFAULT_BUCKET_HOURS, hour_bucket, last_non_null
from geomarts.session import materialize

# City table size from which events are placed by a search instead of a comparison with every city.
MAX_CATALOGUE_CITIES = 20_000

CITY_FIELDS = ("city_id", "city_name", "timezone")


def catalogue_fits(cities: DataFrame, limit: int = MAX_CATALOGUE_CITIES) -> bool:
    """Whether comparing an event with every city is cheaper than a search (counts ``limit + 1`` rows at most)."""
    return cities.limit(limit + 1).count() <= limit


def city_catalogue(cities: DataFrame) -> Column:
    """All cities as one array value, computed once by Spark as a scalar subquery.

    The array holds about 100 bytes per city, a few MB for all cities on Earth, so
    each event is compared with every centre inside its own task: no shuffle
    and no join of the event table. Each entry also carries the centre's
    latitude and longitude in radians and the cosine of its latitude, so the
    per-event comparison needs only two sines.
    """
    entry = F.struct(
        "city_id",
        "city_name",
        "city_lat",
        "city_lon",
        "timezone",
        F.radians("city_lat").alias("lat_r"),
        F.radians("city_lon").alias("lon_r"),
        F.cos(F.radians("city_lat")).alias("cos_lat"),
    )
    return cities.select(F.array_sort(F.collect_list(entry)).alias("c")).scalar()


def _distances(lat: Column, lon: Column, catalogue: Column) -> Column:
    """Every catalogue entry with its haversine distance from (lat, lon)."""
    return F.transform(
        catalogue,
        lambda c: F.struct(
            haversine_km(lat, lon, c["city_lat"], c["city_lon"]).alias("dist_km"),
            c["city_id"].alias("city_id"),
            c["city_name"].alias("city_name"),
            c["timezone"].alias("timezone"),
        ),
    )


def _haversine_term(city: Column | dict[str, Column], event) -> Column:
    """The term that grows with the distance between a city and an event.

    Every way of placing events ranks cities by this one expression, so near-ties fall alike.
    """
    a = F.sin((city["lat_r"] - event("_lat_r")) / 2)
    b = F.sin((city["lon_r"] - event("_lon_r")) / 2)
    return a * a + event("_cos_lat") * city["cos_lat"] * b * b


def _closest(lat: Column, lon: Column, catalogue: Column) -> Column:
    """The catalogue entry nearest to (lat, lon), ties to the lowest city id.

    Candidates are ranked by the haversine term, which grows with the
    distance, so ``asin`` and ``sqrt`` are left to the winner alone.
    """
    ranked = F.transform(
        catalogue, lambda c: F.struct(_haversine_term(c, F.col).alias("h"), c["city_id"].alias("id"), c.alias("c"))
    )
    return F.array_min(ranked)["c"]


def nearest_city(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Each event with the city whose centre is nearest, and the distance in km.

    No distance limit; ties go to the lowest ``city_id`` (the candidates compare
    as ``(dist_km, city_id)``). An event lacking ``lat`` or ``lon`` gets NULL
    ``city_id``, ``city_name``, ``timezone`` and ``dist_km``. Rows are neither
    added nor removed.

    A city table of checked, bounded size (the usual case: a few dozen to a few
    thousand centres) is attached to every event as one array, so events are
    placed where they are read. A larger table is searched through spatial
    cells instead (:func:`nearest_city_by_grid`).
    """
    if not catalogue_fits(cities):
        return nearest_city_by_grid(events, cities)
    return nearest_city_by_list(events, cities)


def nearest_city_by_list(events: DataFrame, cities: DataFrame) -> DataFrame:
    """:func:`nearest_city` by comparing each event with every centre; also works on streams."""
    lat, lon = F.col("lat"), F.col("lon")
    prepared = events.select(
        "*",
        city_catalogue(cities).alias("_cities"),
        F.radians(lat).alias("_lat_r"),
        F.radians(lon).alias("_lon_r"),
        F.cos(F.radians(lat)).alias("_cos_lat"),
    )
    best = F.when(lat.isNotNull() & lon.isNotNull(), _closest(lat, lon, F.col("_cities")))
    chosen = prepared.select(*events.columns, best.alias("_best"))
    return chosen.select(
        *events.columns,
        F.col("_best.city_id").alias("city_id"),
        F.col("_best.city_name").alias("city_name"),
        F.col("_best.timezone").alias("timezone"),
        haversine_km(lat, lon, F.col("_best.city_lat"), F.col("_best.city_lon")).alias("dist_km"),
    )


# Side of the finest search cell, in km; each further level is four times wider.
GRID_BASE_KM = 64.0


def nearest_city_by_grid(events: DataFrame, cities: DataFrame, base_km: float = GRID_BASE_KM) -> DataFrame:
    """Exact nearest city for any size of city table, by widening spatial cells.

    Events and cities are mapped to Earth-centred coordinates and cut into
    cubic cells. At each level every still-open event is joined with the
    cities of its 27 neighbour cells and takes the nearest candidate. All
    points within one cell side (straight-line) of the event lie in those
    cells, so when the best candidate's chord is at most the side, no nearer
    city exists and the event is settled. Open events move on to cells four
    times wider; the last level is wider than the Earth, so every event with
    coordinates is settled. Open events are written to the shared folder at
    each level, so the loop never stacks lineage.
    """
    cols = events.columns
    keyed = materialize(events.withColumn("_rid", F.monotonically_increasing_id()), "grid-events")
    has_xy = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    open_ = keyed.where(has_xy).select("_rid", "lat", "lon")
    settled = []
    size = float(base_km)
    while True:
        last = size >= 2 * EARTH_RADIUS_KM
        cand = _grid_candidates(open_, cities, size)
        best = cand.groupBy("_rid").agg(F.min(F.struct("h", "city_id", "city_name", "timezone", "dist_km")).alias("_b"))
        chord = 2 * EARTH_RADIUS_KM * F.sqrt("_b.h")
        best = materialize(best.withColumn("_done", F.lit(last) | (chord <= size)), "grid-best")
        settled.append(best.where("_done").select("_rid", "_b"))
        if last:
            break
        open_ = materialize(open_.join(best.where("_done").select("_rid"), "_rid", "left_anti"), "grid-open")
        size *= 4
    found = settled[0]
    for part in settled[1:]:
        found = found.unionByName(part)
    out = keyed.join(found, "_rid", "left")
    return out.select(
        *cols,
        F.col("_b.city_id").alias("city_id"),
        F.col("_b.city_name").alias("city_name"),
        F.col("_b.timezone").alias("timezone"),
        F.col("_b.dist_km").alias("dist_km"),
    )


def _grid_candidates(points: DataFrame, cities: DataFrame, size_km: float) -> DataFrame:
    from itertools import product

    s = F.lit(size_km)

    def cell(lat, lon):
        x, y, z = unit_xyz_km(lat, lon)
        return [F.floor(x / s).alias("_cx"), F.floor(y / s).alias("_cy"), F.floor(z / s).alias("_cz")]

    pts = points.select("_rid", "lat", "lon", *cell(F.col("lat"), F.col("lon")))
    offsets = F.array(
        *[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in product((-1, 0, 1), repeat=3)]
    )
    near = cities.select(
        "city_id", "city_name", "city_lat", "city_lon", "timezone",
        *cell(F.col("city_lat"), F.col("city_lon")), F.explode(offsets).alias("_o"),
    ).select(
        "city_id", "city_name", "city_lat", "city_lon", "timezone",
        (F.col("_cx") + F.col("_o.a")).alias("_cx"),
        (F.col("_cy") + F.col("_o.b")).alias("_cy"),
        (F.col("_cz") + F.col("_o.c")).alias("_cz"),
    )
    joined = pts.join(near, ["_cx", "_cy", "_cz"]).withColumns(
        {"_lat_r": F.radians("lat"), "_lon_r": F.radians("lon"), "_cos_lat": F.cos(F.radians("lat"))}
    )
    city = {"lat_r": F.radians("city_lat"), "lon_r": F.radians("city_lon"), "cos_lat": F.cos(F.radians("city_lat"))}
    return joined.select(
        "_rid", "city_id", "city_name", "timezone", _haversine_term(city, F.col).alias("h"),
        haversine_km(F.col("lat"), F.col("lon"), F.col("city_lat"), F.col("city_lon")).alias("dist_km"),
    )


def city_distances(events: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per (located event row, city) with the haversine distance between them.

    The output is events x cities by definition; each event is expanded where it is read.
    """
    lat, lon = F.col("lat"), F.col("lon")
    located = events.where(lat.isNotNull() & lon.isNotNull())
    located = located.withColumn("_cities", city_catalogue(cities))
    pairs = located.select(*events.columns, F.explode(_distances(lat, lon, F.col("_cities"))).alias("_c"))
    return pairs.select(
        *events.columns,
        F.col("_c.city_id").alias("city_id"),
        F.col("_c.city_name").alias("city_name"),
        F.col("_c.dist_km").alias("dist_km"),
    )


def impute_location(
    placed: DataFrame, bucket_hours: int = DEFAULT_BUCKET_HOURS, messages_unique: bool = False
) -> DataFrame:
    """As-of join: rows without a city take the city of the user's latest located message.

    ``placed`` is :func:`nearest_city` output. The source message is the user's
    latest message (one per id, as :func:`dedup_messages` keeps) that has a city
    of its own and ``ts`` at or before the row's; ties go to the highest
    ``message_id``. Imputed rows get ``imputed = true`` and NULL ``dist_km``.
    Rows with a city, rows without a user and rows with no earlier located
    message are returned unchanged with ``imputed = false``.

    The scan runs per (user, time bucket) with a per-bucket carry, so a very
    active user is spread over many tasks. ``messages_unique`` says the input
    already holds one row per message id, which saves a shuffle.
    """
    cols = placed.columns
    has_city = F.col("city_id").isNotNull()
    if messages_unique:
        candidates = placed.where(
            (F.col("event_type") == "message") & F.col("message_id").isNotNull()
        )
    else:
        candidates = dedup_messages(placed)
    candidates = candidates.where(has_city & F.col("user_id").isNotNull())
    anchors = (
        candidates.select(
            "user_id",
            "ts",
            F.lit(0).alias("_kind"),
            F.col("message_id").alias("_mid"),
            F.struct("city_id", "city_name", "timezone").alias("_city"),
        )
    )
    needy = placed.where(~has_city & F.col("user_id").isNotNull())
    targets = needy.select(
        "user_id",
        "ts",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_mid"),
        F.lit(None).cast(anchors.schema["_city"].dataType).alias("_city"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    stream = anchors.withColumn("_row", F.lit(None).cast(targets.schema["_row"].dataType))
    stream = stream.unionByName(targets).withColumn("_b", hour_bucket(F.col("ts"), bucket_hours))
    order = [F.col("ts"), F.col("_kind"), F.col("_mid")]
    scanned = last_non_null(stream, ["user_id"], "_b", order, F.col("_city"), "_found")
    filled = scanned.where(F.col("_kind") == 1).select(
        *[F.col("_row")[c].alias(c) for c in cols if c not in CITY_FIELDS + ("dist_km",)],
        F.col("_found.city_id").alias("city_id"),
        F.col("_found.city_name").alias("city_name"),
        F.col("_found.timezone").alias("timezone"),
        F.lit(None).cast("double").alias("dist_km"),
        F.col("_found").isNotNull().alias("imputed"),
    ).select(*cols, "imputed")
    kept = placed.where(has_city | F.col("user_id").isNull()).withColumn("imputed", F.lit(False))
    return kept.unionByName(filled)


def event_local_time(placed: DataFrame) -> DataFrame:
    """Each event that has a city, with its UTC ``ts`` as that city's wall-clock time.

    ``placed`` comes from cities whose zones are settled
    (:func:`geomarts.functions.timezones.with_city_zones`). In a city without a
    zone ``local_time`` is NULL.
    """
    return placed.where(F.col("city_id").isNotNull()).select(
        "user_id",
        "event_type",
        "message_id",
        "ts",
        "city_name",
        utc_to_local(F.col("ts"), F.col("timezone")).alias("local_time"),
    )


def closest_approach(placed: DataFrame) -> DataFrame:
    """Per user, the one event that came closest to any city centre.

    Ties go to the latest ``ts``, then the highest ``message_id`` (NULL lowest).
    A ``max_by`` aggregate: partial results are combined map-side, so an active
    user costs no more than any other.
    """
    rows = placed.where(F.col("city_id").isNotNull() & F.col("user_id").isNotNull())
    pick = F.struct("event_type", "message_id", "ts", "city_name", "dist_km")
    rank = F.struct(
        (-F.col("dist_km")).alias("d"), F.col("ts"), F.col("message_id"), F.col("event_type"),
        F.col("city_name"),
    )
    best = rows.groupBy("user_id").agg(F.max_by(pick, rank).alias("b"))
    return best.select("user_id", "b.*")


def unlocated_events(imputed: DataFrame) -> DataFrame:
    """Per delivery day and event type: rows with coordinates, own city, imputed city, none."""
    with_coords = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    own = F.col("city_id").isNotNull() & ~F.col("imputed")
    return imputed.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(with_coords).alias("with_coords"),
        F.count_if(own).alias("located"),
        F.count_if(F.col("imputed")).alias("imputed"),
        F.count_if(F.col("city_id").isNull()).alias("unlocated"),
    )


__all__ = [
    "CANONICAL_COLUMNS",
    "catalogue_fits",
    "nearest_city_by_list",
    "city_catalogue",
    "city_distances",
    "closest_approach",
    "event_local_time",
    "impute_location",
    "nearest_city",
    "nearest_city_by_grid",
    "unlocated_events",
]
