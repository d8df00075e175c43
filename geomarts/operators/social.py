"""The social graph: contacts, co-subscribers, positions and friend recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.operators.pairing import CELL, PairCells
from geomarts.operators.placement import nearest_city
from geomarts.operators.proximity import SLICE_ROWS, mirrored, pairs_within
from geomarts.session import materialize

FRIEND_RADIUS_KM = 1.0
RECOMMENDATION_ZONE = "Australia/Sydney"


def social_events(events: DataFrame) -> DataFrame:
    """Direct messages (with a recipient) and subscriptions that have a user."""
    is_direct = (F.col("event_type") == "message") & F.col("message_to").isNotNull()
    is_sub = F.col("event_type") == "subscription"
    return events.where((is_direct | is_sub) & F.col("user_id").isNotNull())


def last_position(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Each user's latest social event with both coordinates, and its nearest city.

    Latest by ``ts``, then ``message_id`` (NULL lowest), then ``lat``, ``lon``;
    every column comes from that one event, so an older event never wins however
    near a city centre it lies. The newest event is picked with a ``max_by``
    aggregate (combined map-side) before the much smaller per-user result is
    placed in a city.
    """
    rows = social_events(events).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    latest = rows.groupBy("user_id").agg(
        F.max_by(F.struct("lat", "lon", "ts"), F.struct("ts", "message_id", "lat", "lon")).alias("p")
    ).select("user_id", "p.lat", "p.lon", F.col("p.ts").alias("pos_ts"))
    placed = nearest_city(latest, cities)
    return placed.select("user_id", "lat", "lon", "pos_ts", "city_id", "city_name")


def contact_pairs(events: DataFrame) -> DataFrame:
    """Unordered pairs of users in contact, with distinct message ids sent each way.

    A contact is a message from one to the other; messages with a NULL sender or
    recipient, or sent to oneself, are ignored; messages without an id still make
    a contact. ``user_a`` is the smaller id.
    """
    msgs = events.where(
        (F.col("event_type") == "message")
        & F.col("user_id").isNotNull()
        & F.col("message_to").isNotNull()
        & (F.col("user_id") != F.col("message_to"))
    )
    a = F.least("user_id", "message_to")
    b = F.greatest("user_id", "message_to")
    forward = F.col("user_id") < F.col("message_to")
    pairs = msgs.select(a.alias("user_a"), b.alias("user_b"), forward.alias("_fwd"), "message_id")
    return pairs.groupBy("user_a", "user_b").agg(
        F.count_distinct(F.when(F.col("_fwd"), F.col("message_id"))).alias("a_to_b"),
        F.count_distinct(F.when(~F.col("_fwd"), F.col("message_id"))).alias("b_to_a"),
    )


def contacts(events: DataFrame) -> DataFrame:
    """Distinct unordered contact pairs ``(user_a < user_b)`` only."""
    msgs = events.where(
        (F.col("event_type") == "message")
        & F.col("user_id").isNotNull()
        & F.col("message_to").isNotNull()
        & (F.col("user_id") != F.col("message_to"))
    )
    return msgs.select(
        F.least("user_id", "message_to").alias("user_a"),
        F.greatest("user_id", "message_to").alias("user_b"),
    ).distinct()


def subscriptions(events: DataFrame) -> DataFrame:
    """Distinct (channel, user_id) subscriptions."""
    subs = events.where(
        (F.col("event_type") == "subscription")
        & F.col("user_id").isNotNull()
        & F.col("channel").isNotNull()
    )
    return subs.select("channel", "user_id").distinct()


def co_subscriber_pairs(subs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Unordered co-subscriber pairs ``(user_left < user_right)`` with their shared channels.

    The pairs are many times more than the subscriptions, so they are formed and counted
    where they meet (:class:`PairCells`); only subscriptions are shuffled.
    """
    return celled_pairs(subs, slice_rows)[0].drop(CELL)


def celled_pairs(subs: DataFrame, slice_rows: int = SLICE_ROWS) -> tuple[DataFrame, PairCells]:
    """Co-subscriber pairs still in their cells, and the cells, to look up more about the pairs there."""
    subs = materialize(subs.select("channel", "user_id"), "subscriptions")
    cells = PairCells.for_groups(subs, "channel", slice_rows)
    return cells.pairs(subs, "channel", "shared_channels"), cells


def co_subscribers(events: DataFrame, symmetric: bool = True) -> DataFrame:
    """Ordered pairs of different users subscribed to a common channel."""
    pairs = co_subscriber_pairs(subscriptions(events))
    return mirrored(pairs) if symmetric else pairs


def without_contacts(pairs: DataFrame, contact: DataFrame, cells: PairCells | None = None) -> DataFrame:
    """Unordered pairs minus those in contact (an equi anti-join on the ordered ids).

    With ``cells``, the contacts are brought to the cells that ``pairs`` are in.
    """
    known = contact.select(F.col("user_a").alias("user_left"), F.col("user_b").alias("user_right"))
    if cells is None:
        return pairs.join(known, ["user_left", "user_right"], "left_anti")
    known = cells.by_pair(known, "user_left", "user_right").hint("shuffle_hash")
    return pairs.join(known, [CELL, "user_left", "user_right"], "left_anti")


def non_contact_pairs(events: DataFrame) -> DataFrame:
    """Co-subscriber pairs (both orders) with no message between the two users."""
    pairs, cells = celled_pairs(subscriptions(events))
    return mirrored(without_contacts(pairs, contacts(events), cells).drop(CELL))


def pair_positions(pairs: DataFrame, positions: DataFrame, cells: PairCells | None = None) -> DataFrame:
    """Attach each side's latest position and city, and the distance between them.

    With ``cells``, the positions are brought to the cells that ``pairs`` are in, and the
    pairs stay there.
    """
    pos = positions.select("user_id", "lat", "lon", "city_name")
    cell = [] if cells is None else [CELL]
    if cells is not None:
        pos = cells.by_user(pos, "user_id").hint("shuffle_hash")
    out = pairs.select(*cell, "user_left", "user_right")
    for side in ("left", "right"):
        own = pos.select(
            *cell,
            F.col("user_id").alias(f"user_{side}"),
            F.col("lat").alias(f"{side}_lat"),
            F.col("lon").alias(f"{side}_lon"),
            F.col("city_name").alias(f"{side}_city"),
        )
        out = out.join(own, [*cell, f"user_{side}"], "left")
    dist = haversine_km(F.col("left_lat"), F.col("left_lon"), F.col("right_lat"), F.col("right_lon"))
    return out.select(
        *cell, "user_left", "user_right", "left_lat", "left_lon", "left_city",
        "right_lat", "right_lon", "right_city", dist.alias("distance_km"),
    )


def non_contact_positions(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Every non-contact co-subscriber pair, both orders, with both users' positions and distance."""
    pairs, cells = celled_pairs(subscriptions(events))
    pairs = without_contacts(pairs, contacts(events), cells)
    return mirrored(pair_positions(pairs, positions, cells).drop(CELL))


def _subscriber_points(subs: DataFrame, positions: DataFrame) -> DataFrame:
    return subs.join(positions.select("user_id", "lat", "lon", "city_name"), "user_id")


def friend_candidates(
    subs: DataFrame,
    positions: DataFrame,
    contact: DataFrame,
    radius_km: float = FRIEND_RADIUS_KM,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Unordered non-contact co-subscriber pairs whose positions lie within ``radius_km``.

    The spatial join is keyed by (channel, cell), so only co-subscribers near
    each other are ever paired: the work follows the number of nearby
    co-subscriber pairs, not the square of a channel's size. A pair sharing
    several channels is found once per channel and then reduced to one row.
    """
    near = pairs_within(_subscriber_points(subs, positions), radius_km, keys=["channel"], slice_rows=slice_rows)
    near = near.groupBy("user_left", "user_right").agg(
        F.max("distance_km").alias("distance_km"),
        F.max("left_city_name").alias("left_city"),
        F.max("right_city_name").alias("right_city"),
    )
    return without_contacts(near, contact)


def pairs_within_radius(
    events: DataFrame, cities: DataFrame, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Non-contact co-subscriber pairs within the radius, both orders, with ``same_city``."""
    cand = friend_candidates(
        subscriptions(events), last_position(events, cities), contacts(events), radius_km
    )
    out = cand.select(
        "user_left", "user_right", "distance_km", (F.col("left_city") == F.col("right_city")).alias("same_city")
    )
    return mirrored(out)


def friend_mart(
    events: DataFrame,
    cities: DataFrame,
    processed_at: dt.datetime,
    radius_km: float = FRIEND_RADIUS_KM,
    symmetric: bool = True,
    tz: str | None = RECOMMENDATION_ZONE,
) -> DataFrame:
    """Friend recommendations: co-subscribers, never in contact, within ``radius_km``.

    ``processed_dttm`` is ``processed_at``; ``zone_id`` is the city when both
    positions lie in one city, else NULL; ``local_time`` is ``processed_at`` as
    wall-clock time in ``tz`` (the left user's city zone when ``tz`` is None).
    """
    positions = last_position(events, cities)
    cand = friend_candidates(subscriptions(events), positions, contacts(events), radius_km)
    rows = mirrored(cand) if symmetric else cand
    return stamp_recommendations(rows, processed_at, tz, cities)


def stamp_recommendations(
    pairs: DataFrame,
    processed_at: dt.datetime,
    tz: str | None = RECOMMENDATION_ZONE,
    cities: DataFrame | None = None,
) -> DataFrame:
    """Recommendation rows with processing time, shared zone and local time.

    ``pairs`` has ``user_left``, ``user_right``, ``left_city`` and
    ``right_city``. ``zone_id`` is the city when both are in the same one,
    else NULL; ``local_time`` is ``processed_at`` in ``tz``, or in the left
    user's city zone when ``tz`` is None (then ``cities`` is needed).
    """
    # Text to timestamp_ntz keeps the wall-clock value whatever the session zone.
    stamp = F.lit(processed_at.isoformat(sep=" ")).cast("timestamp_ntz")
    rows = pairs
    if tz is None:
        from geomarts.functions.timezones import city_zone, utc_to_local

        if cities is None:
            raise ValueError("local time in the users' own zones needs the city table")
        zones = cities.select(
            F.col("city_name").alias("left_city"), city_zone(F.col("timezone"), F.col("city_name")).alias("_z")
        ).dropDuplicates(["left_city"])
        rows = rows.join(zones, "left_city", "left")
        local = utc_to_local(stamp, F.col("_z"))
    else:
        local = F.convert_timezone(F.lit("UTC"), F.lit(tz), stamp)
    return rows.select(
        "user_left",
        "user_right",
        stamp.alias("processed_dttm"),
        F.when(F.col("left_city") == F.col("right_city"), F.col("left_city")).alias("zone_id"),
        local.alias("local_time"),
    )


def nearby_user_pairs(positions: DataFrame, radius_km: float = FRIEND_RADIUS_KM) -> DataFrame:
    """All pairs of users whose positions lie within ``radius_km``, ``user_left < user_right``."""
    return pairs_within(positions, radius_km, payload=()).select("user_left", "user_right", "distance_km")


def channel_nearby_pairs(subs: DataFrame, positions: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Per channel: subscribers, those with a position, and unordered pairs of them within the radius."""
    points = _subscriber_points(subs, positions)
    near = pairs_within(points, radius_km, keys=["channel"], payload=()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("near_pairs")
    )
    counts = subs.join(positions.select("user_id", F.lit(1).alias("_p")), "user_id", "left").groupBy("channel").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count("_p").alias("placed")
    )
    return counts.join(near, "channel", "left").select(
        "channel", "subscribers", "placed", F.coalesce("near_pairs", F.lit(0)).alias("near_pairs")
    )


def channel_audience(subs: DataFrame, positions: DataFrame) -> DataFrame:
    """Per channel: subscribers, their distinct cities, and the city holding most of them."""
    placed = subs.join(positions.select("user_id", "city_name"), "user_id", "left")
    per_city = placed.where(F.col("city_name").isNotNull()).groupBy("channel", "city_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = per_city.groupBy("channel").agg(
        F.count(F.lit(1)).alias("cities"),
        F.min_by(F.struct("city_name", "n"), F.struct((-F.col("n")).alias("n"), F.col("city_name"))).alias("top"),
    )
    subs_n = subs.groupBy("channel").agg(F.count(F.lit(1)).alias("subscribers"))
    return subs_n.join(top, "channel", "left").select(
        "channel",
        "subscribers",
        F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"),
        F.col("top.city_name").alias("top_city"),
        F.coalesce(F.col("top.n"), F.lit(0)).cast("bigint").alias("top_city_users"),
    )


def fast_friend_candidates(
    subs: DataFrame, positions: DataFrame, contact: DataFrame, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Non-contact co-subscriber pairs within the radius, both orders, with nothing but their distance.

    Exact on the pairs it returns (each distance is the haversine). Leaving out cities makes
    the points lighter to shuffle.
    """
    near = pairs_within(_subscriber_points(subs, positions), radius_km, keys=["channel"], payload=())
    near = near.groupBy("user_left", "user_right").agg(F.max("distance_km").alias("distance_km"))
    return mirrored(without_contacts(near, contact))
