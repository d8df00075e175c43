"""User movement: current city, visits, stays, home city and travel history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.timezones import city_zone, utc_to_local
from geomarts.operators.canonical import dedup_messages
from geomarts.operators.sequence import (
    DEFAULT_BUCKET_HOURS,
    day_bucket,
    hour_bucket,
    next_row,
    number_runs,
    previous_row,
)

# A visit longer than this many days (strictly) makes its city a home.
HOME_MIN_DAYS = 27


def located_messages(placed: DataFrame, messages_unique: bool = False) -> DataFrame:
    """Messages, one per id, that have a city of their own and a user.

    ``placed`` is :func:`geomarts.operators.placement.nearest_city` output over
    canonical events (or a message-only subset of it). ``messages_unique`` says that
    it holds nothing but messages, one per id.
    """
    msgs = placed if messages_unique else dedup_messages(placed)
    return msgs.where(F.col("city_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", "message_id", "ts", "day", "city_id", "city_name", "timezone"
    )


def actual_city(located: DataFrame) -> DataFrame:
    """Each user's current city: that of their latest located message by (ts, message_id)."""
    last = located.groupBy("user_id").agg(
        F.max_by(F.struct("city_id", "city_name", "ts"), F.struct("ts", "message_id")).alias("l")
    )
    return last.select(
        "user_id",
        F.col("l.city_id").alias("city_id"),
        F.col("l.city_name").alias("act_city"),
        F.col("l.ts").alias("act_ts"),
    )


def city_visits(located: DataFrame, bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Collapse each user's located messages into visits (runs of one city).

    A visit starts at a user's first message and at each message whose city
    differs from the previous one, so cities A, A, B, A make three visits.
    Returns one row per visit: ``visit_no`` from 1, the city, the arrival
    ``arrived_ts``/``arrived_day``, ``messages``, and ``last_ts``/``last_day`` of
    the visit's final message.

    Ordering is per user by ``(ts, message_id)``. Visit numbers come from a
    bucketed run-numbering scan, so one busy user is never a single task; the
    visit rows are then one ordinary aggregate.
    """
    order = [F.col("ts"), F.col("message_id")]
    rows = located.withColumn("_b", hour_bucket(F.col("ts"), bucket_hours))
    rows = number_runs(rows, ["user_id"], "_b", order, "city_id", "visit_no")
    return rows.groupBy("user_id", F.col("visit_no").cast("bigint").alias("visit_no")).agg(
        F.max("city_id").alias("city_id"),
        F.max("city_name").alias("city_name"),
        F.max("timezone").alias("timezone"),
        F.min("ts").alias("arrived_ts"),
        F.min("day").alias("arrived_day"),
        F.max("ts").alias("last_ts"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("messages"),
    )


def stay_durations(visits: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Add ``stay_days``: calendar days from a visit's arrival to the next arrival.

    A user's last visit ends on the day of their last located message. Days
    without messages count; a visit followed by an arrival on the same day
    stays 0 days. A user's stays add up to the days between their first and
    last located message.
    """
    rows = visits.withColumn("_b", day_bucket(F.col("arrived_day"), bucket_days))
    rows = next_row(rows, ["user_id"], "_b", [F.col("visit_no")], ["arrived_day"], "_next")
    end = F.coalesce(F.col("_next.arrived_day"), F.col("last_day"))
    return rows.withColumn("stay_days", F.datediff(end, F.col("arrived_day")).cast("bigint")).drop(
        "_next", "_b"
    )


def _home_pick(min_days: int):
    qualifies = F.when(F.col("stay_days") > min_days, F.col("visit_no"))
    return F.max_by(F.struct("city_name", "arrived_day"), qualifies)


def home_city(stays: DataFrame, longer_than_days: int = HOME_MIN_DAYS) -> DataFrame:
    """Per user: the city of their latest visit that lasted more than ``longer_than_days``.

    Separate visits are not added up; NULL ``home_city`` and ``home_since`` (the
    arrival day) when no visit qualifies.
    """
    out = stays.groupBy("user_id").agg(_home_pick(longer_than_days).alias("h"))
    return out.select(
        "user_id",
        F.col("h.city_name").alias("home_city"),
        F.col("h.arrived_day").alias("home_since"),
    )


def travel_array_of(visit_no: str = "visit_no", city: str = "city_name"):
    """Aggregate: a user's visited city names ordered by visit number."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(visit_no), F.col(city))))
    return F.transform(ordered, lambda v: v[city])


def travel_count(visits: DataFrame) -> DataFrame:
    """Visits per user, returns counted again; at least 1."""
    return visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("travel_count"))


def travel_array(visits: DataFrame) -> DataFrame:
    """Each user's visited cities in visit order, returns repeated."""
    return visits.groupBy("user_id").agg(travel_array_of().alias("travel_array"))


def travel_frequency(visits: DataFrame) -> DataFrame:
    """Number of users per visit count."""
    return travel_count(visits).groupBy("travel_count").agg(F.count(F.lit(1)).alias("users"))


def top_destinations(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most arrivals after a user's first visit, with distinct travellers."""
    arrivals = visits.where(F.col("visit_no") > 1).groupBy("city_name").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("user_id").alias("travellers")
    )
    return ranked(arrivals, [F.desc("arrivals"), F.asc("city_name")], k).select(
        "rank", "city_name", "arrivals", "travellers"
    )


def ranked(df: DataFrame, order, k: int) -> DataFrame:
    """Top ``k`` rows of a small result by ``order`` with ``rank`` from 1."""
    w = Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)


def travel_flows(stays: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Origin-destination matrix: moves between consecutive visits and distinct travellers."""
    rows = stays.withColumn("_b", day_bucket(F.col("arrived_day"), bucket_days))
    rows = next_row(rows, ["user_id"], "_b", [F.col("visit_no")], ["city_name"], "_next")
    moves = rows.where(F.col("_next").isNotNull()).select(
        "user_id", F.col("city_name").alias("from_city"), F.col("_next.city_name").alias("to_city")
    )
    return moves.groupBy("from_city", "to_city").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("travellers")
    )


def user_profiles(stays: DataFrame, longer_than_days: int = HOME_MIN_DAYS) -> DataFrame:
    """The user mart: current city, home city, travel count and list, local time.

    One aggregate over the visits: the current city is that of the last visit
    (which holds the last message), ``local_time`` is the last message's time in
    that city's zone, and the home is the latest visit longer than
    ``longer_than_days``.
    """
    last = F.max_by(F.struct("city_name", "timezone", "last_ts"), F.col("visit_no"))
    agg = stays.groupBy("user_id").agg(
        last.alias("last"),
        _home_pick(longer_than_days).alias("home"),
        F.count(F.lit(1)).alias("travel_count"),
        travel_array_of().alias("travel_array"),
    )
    zone = city_zone(F.col("last.timezone"), F.col("last.city_name"))
    return agg.select(
        "user_id",
        F.col("last.city_name").alias("act_city"),
        F.col("home.city_name").alias("home_city"),
        F.col("travel_count"),
        F.col("travel_array"),
        utc_to_local(F.col("last.last_ts"), zone).alias("local_time"),
    )


def relocated_users(current: DataFrame, homes: DataFrame) -> DataFrame:
    """Users whose home city is known and differs from their current city."""
    both = homes.join(current, "user_id")
    return both.where(
        F.col("home_city").isNotNull() & (F.col("home_city") != F.col("act_city"))
    ).select("user_id", "home_city", "home_since", "act_city")


def city_population(current: DataFrame, homes: DataFrame) -> DataFrame:
    """Per city: users currently there and users calling it home."""
    cur = current.select(F.col("act_city").alias("city_name"), F.lit(1).alias("c"), F.lit(0).alias("h"))
    hom = homes.where(F.col("home_city").isNotNull()).select(
        F.col("home_city").alias("city_name"), F.lit(0).alias("c"), F.lit(1).alias("h")
    )
    return cur.unionByName(hom).groupBy("city_name").agg(
        F.sum("c").cast("bigint").alias("current_users"), F.sum("h").cast("bigint").alias("home_users")
    )


def next_city_model(stays: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Smoothed probability of each next city given the current one, from observed moves.

    ``probability = (moves from->to + 1) / (moves from + C - 1)`` over every
    city name ``to`` other than ``from`` among the ``C`` cities with a visit
    (add-one smoothing), for every ``from`` with at least one move; ranked per
    ``from``, most likely first, ties by name. The list of visited city names is
    bounded by the city table and is attached as one array value.
    """
    flows = travel_flows(stays, bucket_days)
    names = stays.select(F.array_sort(F.collect_set("city_name")).alias("n")).scalar()
    totals = flows.groupBy("from_city").agg(F.sum("moves").alias("_out"))
    grid = totals.select(
        "from_city", "_out", F.size(names).alias("_c"), F.explode(names).alias("to_city")
    ).where(F.col("to_city") != F.col("from_city"))
    joined = grid.join(flows.select("from_city", "to_city", "moves"), ["from_city", "to_city"], "left")
    prob = (F.coalesce("moves", F.lit(0)) + 1) / (F.col("_out") + F.col("_c") - 1)
    w = Window.partitionBy("from_city").orderBy(F.desc("probability"), F.asc("to_city"))
    return joined.withColumn("probability", prob.cast("double")).select(
        "from_city", "to_city", "probability", F.row_number().over(w).cast("bigint").alias("rank")
    )


def inferred_home(stays: DataFrame, longer_than_days: int = HOME_MIN_DAYS) -> DataFrame:
    """A likely home for users the stay rule leaves without one.

    For users with no visit longer than ``longer_than_days``, the city where they
    spent the most days in total over all visits (returns added up), then the
    most messages, then the latest arrival. ``share`` is that city's part of
    the user's observed days (messages when no days elapsed).
    """
    has_home = stays.groupBy("user_id").agg(F.max("stay_days").alias("_longest"))
    homeless = has_home.where(F.col("_longest") <= longer_than_days).select("user_id")
    per_city = stays.join(homeless, "user_id", "left_semi").groupBy("user_id", "city_name").agg(
        F.sum("stay_days").alias("days"),
        F.sum("messages").alias("messages"),
        F.max("arrived_day").alias("last_arrival"),
    )
    totals = per_city.groupBy("user_id").agg(
        F.max_by(F.struct("city_name", "days", "messages"), F.struct("days", "messages", "last_arrival", "city_name")).alias("top"),
        F.sum("days").alias("_days"),
        F.sum("messages").alias("_msgs"),
    )
    share = F.when(F.col("_days") > 0, F.col("top.days") / F.col("_days")).otherwise(
        F.col("top.messages") / F.col("_msgs")
    )
    return totals.select(
        "user_id",
        F.col("top.city_name").alias("predicted_home"),
        F.col("top.days").cast("bigint").alias("days_there"),
        F.col("_days").cast("bigint").alias("days_observed"),
        share.cast("double").alias("share"),
    )


# Upper bounds, in hours, of the gap bands reported by user_message_gaps.
GAP_BANDS_HOURS = (1, 6, 24, 168)


def user_message_gaps(located: DataFrame, bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """How long each user goes between consecutive located messages.

    Per user: messages, and the gaps to the previous message (ordered by
    ``(ts, message_id)``) counted in bands: under 1 hour, 1-6 hours, 6-24
    hours, 1-7 days and 7 days or more; plus the longest gap in hours. The
    previous message comes from the bucketed scan, so a busy user is split
    over many tasks; the bands are one map-side combined aggregate.
    """
    order = [F.col("ts"), F.col("message_id")]
    rows = located.withColumn("_b", hour_bucket(F.col("ts"), bucket_hours))
    rows = previous_row(rows, ["user_id"], "_b", order, ["ts"], "_prev")
    gap = F.timestamp_diff("MICROSECOND", F.col("_prev.ts"), F.col("ts")) / 3.6e9
    rows = rows.withColumn("_gap", gap)
    lows = (0,) + GAP_BANDS_HOURS
    highs = GAP_BANDS_HOURS + (None,)
    names = ("gaps_under_1h", "gaps_1h_6h", "gaps_6h_1d", "gaps_1d_7d", "gaps_7d_plus")
    bands = []
    for lo, hi, name in zip(lows, highs, names):
        inside = F.col("_gap") >= lo if hi is None else (F.col("_gap") >= lo) & (F.col("_gap") < hi)
        bands.append(F.count_if(inside).alias(name))
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"), *bands, F.max("_gap").alias("max_gap_hours")
    )


def implausible_moves(seen: DataFrame, max_kmh: float = 1000.0, bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Consecutive sightings of a user in two cities, further apart than ``max_kmh`` allows in the time between.

    ``seen`` has distinct (``user_id``, ``ts``, ``lat``, ``lon``) with their city. Two cities at
    one time always qualify and have no speed. Distances are between the sightings, not between
    city centres.
    """
    rows = seen.withColumn("_b", hour_bucket(F.col("ts"), bucket_hours))
    order = [F.col("ts"), F.col("lat"), F.col("lon")]
    rows = previous_row(rows, ["user_id"], "_b", order, ["ts", "lat", "lon", "city_id", "city_name"], "p")
    # Microseconds between two times without a zone: whole days, and what is left of them.
    gap = F.col("ts") - F.col("p.ts")
    hours = (F.extract(F.lit("DAY"), gap) * 24 + F.extract(F.lit("HOUR"), gap)
             + F.extract(F.lit("MINUTE"), gap) / 60 + F.extract(F.lit("SECOND"), gap).cast("double") / 3600)
    moves = rows.where(F.col("p.city_id") != F.col("city_id")).select(
        "user_id", F.col("p.ts").alias("from_ts"), F.col("p.city_name").alias("from_city"), F.col("ts").alias("to_ts"),
        F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), F.col("city_name").alias("to_city"),
        haversine_km(F.col("p.lat"), F.col("p.lon"), F.col("lat"), F.col("lon")).alias("distance_km"), hours.alias("hours"),
    )
    moves = moves.where((F.col("from_ts") == F.col("to_ts")) | (F.col("distance_km") > F.lit(float(max_kmh)) * F.col("hours")))
    return moves.withColumn("speed_kmh", F.when(F.col("hours") > 0, F.col("distance_km") / F.col("hours"))).drop("hours")
