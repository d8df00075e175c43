"""Reports on who meets, follows, likes and stays: one function per report, each ``(spark, data_dir)``.

The ``_SQL`` constants state some of them as plain DuckDB queries over the same tables,
for checking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import mobility as mob
from geomarts.operators import placement as plc
from geomarts.operators import social as soc
from geomarts.operators import zones as zn
from geomarts.operators.campaigns import channel_campaigns
from geomarts.operators.canonical import message_texts
from geomarts.operators.communities import communities
from geomarts.operators.density import density_map
from geomarts.operators.encounters import encounters, sightings
from geomarts.operators.forecast import forecast
from geomarts.operators.influence import influence, likes
from geomarts.operators.outcomes import recommendation_outcomes
from geomarts.operators.recommendations import recommend_channels
from geomarts.operators.segments import audience_segments
from geomarts.operators.silence import silence_chances
from geomarts.operators.trends import trending_words, weekly_words
from geomarts.plans import statements as sql
from geomarts.plans import tables as tb
from geomarts.session import materialize, spread
from geomarts.sources.events import window_bounds


def user_encounters_report(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0, minutes: int = 60
) -> DataFrame:
    """Pairs of users who sent messages from one place within an hour, with their number of days."""
    return encounters(materialize(sightings(tb.events(spark, data_dir)), "sightings"), radius_km, minutes)


def recommend_channels_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` channels that suit each user's subscriptions best."""
    return recommend_channels(soc.subscriptions(tb.events(spark, data_dir)), k)


def user_influence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by how much widely liked people like their messages."""
    return influence(likes(spread(tb.raw_events(spark, data_dir))))


def forecast_zone_activity_report(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, horizon_days: int = 7
) -> DataFrame:
    """Expected events per city and day after ``as_of`` (default: a week before the log's end), beside what happened."""
    placed = zn.placed_events(tb.EventLayer.whole_log(spark, data_dir).counted)
    daily = materialize(placed.groupBy("day", "zone_id").agg(F.count(F.lit(1)).alias("events")), "daily-activity")
    latest = daily.agg(F.max("day")).first()[0]
    as_of = as_of or (latest or dt.date.today()) - dt.timedelta(days=7)
    happened = F.when(F.col("day") <= F.lit(latest), F.coalesce("events", F.lit(0))).cast("bigint")
    expected = forecast(daily, as_of, horizon_days).join(daily, ["day", "zone_id"], "left")
    return expected.select("day", "zone_id", "predicted", happened.alias("actual"))


def registration_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users who registered in a city in a week are active in each later week."""
    layer = tb.EventLayer.whole_log(spark, data_dir)
    return zn.registration_retention(zn.registrations(layer.located), layer.placed)


def audience_segments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's audience segment, described by where its users live, how they travel and what they follow."""
    layer = tb.EventLayer.whole_log(spark, data_dir)
    stays = materialize(mob.stay_durations(mob.city_visits(layer.located)), "stays")
    return audience_segments(stays, layer.cities, soc.subscriptions(layer.placed))


def implausible_moves_report(spark: SparkSession, data_dir: str, max_kmh: float = 1000.0) -> DataFrame:
    """Consecutive sightings of a user in two cities too far apart to travel in the time between."""
    seen = sightings(tb.events(spark, data_dir))
    placed = materialize(plc.nearest_city(seen, tb.cities(spark, data_dir)), "placed-sightings")
    return mob.implausible_moves(placed.where("city_id IS NOT NULL"), max_kmh)


def anonymous_density_map_report(
    spark: SparkSession, data_dir: str, min_users: int = 20, finest_level: int = 15
) -> DataFrame:
    """Where users are active, in the smallest map cells that hold at least ``min_users`` of them."""
    return density_map(tb.events(spark, data_dir), min_users, finest_level)


def plan_channel_campaigns_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` channels that together reach most users of each city."""
    layer = tb.EventLayer.whole_log(spark, data_dir)
    residents = mob.actual_city(layer.located).select("user_id", F.col("act_city").alias("zone_id"))
    return channel_campaigns(materialize(residents, "residents"), soc.subscriptions(layer.placed), k)


def friend_recommendation_outcomes_report(
    spark: SparkSession, data_dir: str, end_date: dt.date = dt.date(2025, 3, 31), days: int = 30,
    follow_days: int = 30, limits_km: tuple[float, ...] = (1, 5, 25, 100),
) -> DataFrame:
    """How many possible recommendations of a past day led to messages, by the distance between the two users."""
    events = materialize(tb.events(spark, data_dir), "canonical-events")
    window = events.where(F.col("date").between(*map(F.lit, window_bounds(end_date, days))))
    return recommendation_outcomes(window, events, tb.cities(spark, data_dir), end_date, follow_days, limits_km)


def contact_communities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by community: groups who mostly message each other."""
    pairs = soc.contact_pairs(tb.events(spark, data_dir)).withColumn("weight", F.col("a_to_b") + F.col("b_to_a"))
    return communities(pairs.where("weight > 0"))


def predict_silent_users_report(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, horizon_days: int = 14
) -> DataFrame:
    """Each user's chance of no event in the two weeks after ``as_of`` (default: two weeks before the log's end), and what happened."""
    events = tb.events(spark, data_dir).where("user_id IS NOT NULL").groupBy("user_id", "day")
    days = materialize(events.agg(F.count_distinct("ts").alias("events")), "active-days")
    latest = days.agg(F.max("day")).first()[0]
    as_of = as_of or (latest or dt.date.today()) - dt.timedelta(days=horizon_days)
    until = as_of + dt.timedelta(days=horizon_days)
    back = days.where((F.col("day") > F.lit(as_of)) & (F.col("day") <= F.lit(until))).select("user_id").distinct()
    chances = silence_chances(days, as_of, horizon_days).join(back.withColumn("active", F.lit(True)), "user_id", "left")
    went_silent = F.when(F.lit(latest is not None and until <= latest), F.col("active").isNull())
    return chances.select("user_id", "last_day", "p_silent", went_silent.alias("went_silent"))


def trending_city_words_report(spark: SparkSession, data_dir: str, k: int = 10, min_users: int = 5) -> DataFrame:
    """The ``k`` words per city and week that more people use than in the four weeks before."""
    placed = plc.nearest_city(message_texts(spread(tb.raw_events(spark, data_dir))), tb.cities(spark, data_dir))
    return trending_words(materialize(weekly_words(placed), "weekly-words"), k, min_users)


_SIGHTINGS = """
seen AS (
  SELECT DISTINCT user_id, ts, lat, lon FROM canon
  WHERE event_type = 'message' AND user_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
)"""

USER_ENCOUNTERS_SQL = sql.with_ctes(*sql.BASE_CTES, _SIGHTINGS) + f"""
SELECT a.user_id AS user_left, b.user_id AS user_right, count(DISTINCT CAST(greatest(a.ts, b.ts) AS DATE)) AS days,
       min(greatest(a.ts, b.ts)) AS first_met, max(greatest(a.ts, b.ts)) AS last_met
FROM seen a JOIN seen b ON a.user_id < b.user_id
 AND b.ts BETWEEN a.ts - INTERVAL 60 MINUTE AND a.ts + INTERVAL 60 MINUTE
WHERE {sql.haversine("a.lat", "a.lon", "b.lat", "b.lon")} <= 1.0
GROUP BY ALL"""

RECOMMEND_CHANNELS_SQL = sql.with_ctes(*sql.BASE_CTES) + """,
subs AS (SELECT DISTINCT user_id, channel FROM canon WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel IS NOT NULL),
sizes AS (SELECT channel, count(*) AS size FROM subs GROUP BY channel),
alike AS (
  SELECT p.a, p.b, p.n / sqrt(x.size * y.size) AS similarity
  FROM (SELECT s.channel AS a, t.channel AS b, count(*) AS n FROM subs s JOIN subs t USING (user_id)
        WHERE s.channel <> t.channel GROUP BY ALL) p
  JOIN sizes x ON x.channel = p.a JOIN sizes y ON y.channel = p.b
),
scored AS (
  SELECT s.user_id, m.b AS channel, sum(m.similarity) AS score
  FROM subs s JOIN alike m ON m.a = s.channel
  WHERE NOT EXISTS (SELECT 1 FROM subs o WHERE o.user_id = s.user_id AND o.channel = m.b)
  GROUP BY ALL
)
SELECT user_id, rank, channel, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 8) DESC, channel) AS rank FROM scored)
WHERE rank <= 10"""

REGISTRATION_RETENTION_SQL = sql.with_ctes(*sql.ZONE_CTES) + """,
cohorts AS (SELECT user_id, zone_id, date_trunc('week', reg_day)::DATE AS cohort_week FROM regs),
weeks AS (SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week FROM canon WHERE user_id IS NOT NULL),
sizes AS (SELECT cohort_week, zone_id, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
latest AS (SELECT date_trunc('week', max(day))::DATE AS last_week FROM canon),
grid AS (
  SELECT s.*, unnest(range(0, date_diff('day', cohort_week, last_week) // 7 + 1)) AS weeks_since FROM sizes s, latest
)
SELECT g.cohort_week, g.zone_id, g.weeks_since, g.cohort_size, count(w.user_id) AS active_users,
       count(w.user_id) / g.cohort_size AS retention
FROM grid g JOIN cohorts c USING (cohort_week, zone_id)
LEFT JOIN weeks w ON w.user_id = c.user_id AND w.week = g.cohort_week + CAST(7 * g.weeks_since AS INTEGER)
GROUP BY g.cohort_week, g.zone_id, g.weeks_since, g.cohort_size"""

IMPLAUSIBLE_MOVES_SQL = sql.with_ctes(*sql.BASE_CTES, sql.PLACED_CTE) + f""",
seen AS (
  SELECT DISTINCT user_id, ts, lat, lon, city_id, city_name FROM placed
  WHERE event_type = 'message' AND user_id IS NOT NULL AND city_id IS NOT NULL
),
steps AS (
  SELECT *, lag(ts) OVER w AS p_ts, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon,
         lag(city_id) OVER w AS p_id, lag(city_name) OVER w AS p_city
  FROM seen WINDOW w AS (PARTITION BY user_id ORDER BY ts, lat, lon)
),
moves AS (
  SELECT *, {sql.haversine("p_lat", "p_lon", "lat", "lon")} AS km, date_diff('microsecond', p_ts, ts) / 3.6e9 AS hours
  FROM steps WHERE p_id <> city_id
)
SELECT user_id, p_ts AS from_ts, p_city AS from_city, ts AS to_ts, lat AS to_lat, lon AS to_lon, city_name AS to_city,
       km AS distance_km, CASE WHEN hours > 0 THEN km / hours END AS speed_kmh
FROM moves WHERE hours = 0 OR km > 1000 * hours"""



def _density_levels(finest: int = 15, min_users: int = 20) -> str:
    """Levels of the density map, finest first: ``t<n>`` are the cells shown, ``r<n>`` the sightings left for level n."""
    steps = [f"""
r{finest} AS MATERIALIZED (
  SELECT user_id, CAST(least(floor((lat + 90) * {2**finest} / 180), {2**finest - 1}) AS BIGINT) AS a,
         CAST(least(floor((lon + 180) * {2**finest} / 360), {2**finest - 1}) AS BIGINT) AS o
  FROM (SELECT DISTINCT user_id, ts, lat, lon FROM canon
        WHERE user_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
)"""]
    for n in range(finest, -1, -1):
        steps.append(f"""
t{n} AS MATERIALIZED (
  SELECT {n} AS level, a AS lat_band, o AS lon_band, a * 180.0::DOUBLE / {2**n} - 90 AS south, o * 360.0::DOUBLE / {2**n} - 180 AS west,
         count(DISTINCT user_id) AS users, count(*) AS sightings
  FROM r{n} GROUP BY a, o HAVING count(DISTINCT user_id) >= {min_users}
)""")
        if n:
            steps.append(f"r{n - 1} AS MATERIALIZED (SELECT user_id, a // 2 AS a, o // 2 AS o FROM r{n} ANTI JOIN t{n} ON a = lat_band AND o = lon_band)")
    return ",".join(steps)


ANONYMOUS_DENSITY_MAP_SQL = sql.with_ctes(*sql.BASE_CTES) + "," + _density_levels() + "\n" + " UNION ALL ".join(f"SELECT * FROM t{n}" for n in range(16))


def _campaign_steps(k: int = 10) -> str:
    """Steps of the channel choice: ``c<n>`` is each city's n-th channel, ``m<n>`` the members not reached by then."""
    steps = []
    for n in range(1, k + 1):
        steps.append(f"""
c{n} AS MATERIALIZED (
  SELECT zone_id, {n} AS step, channel, added FROM (
    SELECT zone_id, channel, count(*) AS added, row_number() OVER (PARTITION BY zone_id ORDER BY count(*) DESC, channel) AS place
    FROM m{n - 1} GROUP BY zone_id, channel)
  WHERE place = 1
),
m{n} AS MATERIALIZED (
  SELECT * FROM m{n - 1} WHERE user_id NOT IN (SELECT user_id FROM m{n - 1} JOIN c{n} USING (zone_id, channel))
)""")
    return ",".join(steps)


PLAN_CHANNEL_CAMPAIGNS_SQL = sql.with_ctes(*sql.VISIT_CTES) + """,
m0 AS MATERIALIZED (
  SELECT DISTINCT a.user_id, a.act_city AS zone_id, c.channel FROM actual a JOIN canon c USING (user_id)
  WHERE c.event_type = 'subscription' AND c.channel IS NOT NULL
),""" + _campaign_steps() + """,
chosen AS (""" + " UNION ALL ".join(f"SELECT * FROM c{n}" for n in range(1, 11)) + """)
SELECT zone_id, step, channel, (SELECT count(*) FROM m0 WHERE m0.zone_id = c.zone_id AND m0.channel = c.channel) AS subscribers,
       added, sum(added) OVER w AS reached,
       sum(added) OVER w / (SELECT count(*) FROM actual WHERE act_city = c.zone_id) AS reach
FROM chosen c WINDOW w AS (PARTITION BY zone_id ORDER BY step)"""

FRIEND_RECOMMENDATION_OUTCOMES_SQL = (
    # The pairs come from the 30 day partitions up to 2025-03-31, what became of them from the whole log.
    sql.with_ctes(*sql.BASE_CTES).replace("canon AS (", "whole AS (")
    + """,
canon AS (SELECT * FROM whole WHERE date BETWEEN DATE '2025-03-02' AND DATE '2025-03-31'),"""
    + ",".join((sql.CONTACTS_CTE, sql.POSITIONS_CTE, sql.PAIR_POSITIONS_CTE))
    + """,
written AS (
  SELECT DISTINCT least(user_id, message_to) AS user_left, greatest(user_id, message_to) AS user_right, day <= DATE '2025-03-31' AS before
  FROM whole WHERE event_type = 'message' AND user_id <> message_to AND day <= DATE '2025-04-30'
),
judged AS (
  SELECT CASE WHEN distance_km <= 1 THEN 1.0 WHEN distance_km <= 5 THEN 5.0 WHEN distance_km <= 25 THEN 25.0
              WHEN distance_km <= 100 THEN 100.0 END AS limit_km,
         EXISTS (SELECT 1 FROM written w WHERE NOT before AND w.user_left = p.user_left AND w.user_right = p.user_right) AS met
  FROM pp p WHERE p.user_left < p.user_right AND left_lat IS NOT NULL AND right_lat IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM written w WHERE before AND w.user_left = p.user_left AND w.user_right = p.user_right)
)
SELECT l.limit_km::DOUBLE AS limit_km, count(met) AS pairs, count(*) FILTER (met) AS contacted,
       count(*) FILTER (met) / nullif(count(met), 0) AS contact_rate
FROM (VALUES (1.0), (5.0), (25.0), (100.0), (NULL)) l(limit_km) LEFT JOIN judged j ON j.limit_km IS NOT DISTINCT FROM l.limit_km
GROUP BY l.limit_km"""
)

TRENDING_CITY_WORDS_SQL = (
    sql.with_ctes(*sql.BASE_CTES, sql.PLACED_CTE).replace("lat, lon, date\n", "lat, lon, date, struct_extract(event, 'message') AS message\n", 1)
    + r""",
words AS (
  SELECT DISTINCT week, zone_id, user_id, nfc_normalize(lower(word)) AS word FROM (
    SELECT date_trunc('week', day)::DATE AS week, city_name AS zone_id, user_id, unnest(regexp_extract_all(message, '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM placed WHERE event_type = 'message' AND user_id IS NOT NULL AND city_id IS NOT NULL)
),
senders AS (SELECT week, zone_id, count(DISTINCT user_id) AS n FROM words GROUP BY ALL),
users AS (SELECT week, zone_id, word, count(*) AS n FROM words GROUP BY ALL),
compared AS (
  SELECT u.week, u.zone_id, u.word, u.n AS users, s.n AS senders,
         coalesce((SELECT sum(o.n) FROM users o WHERE o.zone_id = u.zone_id AND o.word = u.word AND o.week BETWEEN u.week - 28 AND u.week - 7), 0)::BIGINT AS users_before,
         (SELECT sum(o.n) FROM senders o WHERE o.zone_id = u.zone_id AND o.week BETWEEN u.week - 28 AND u.week - 7)::BIGINT AS senders_before
  FROM users u JOIN senders s USING (week, zone_id) WHERE u.n >= 5
),
scored AS (
  SELECT *, (users / senders - users_before / senders_before) / sqrt(a * (1 - a) * (1 / senders + 1 / senders_before)) AS score
  FROM (SELECT *, (users + users_before) / (senders + senders_before) AS a FROM compared WHERE senders_before > 0)
  WHERE users / senders > users_before / senders_before
)
SELECT week, zone_id, rank, word, users, users_before, score FROM (
  SELECT *, row_number() OVER (PARTITION BY week, zone_id ORDER BY round(score, 8) DESC, word) AS rank FROM scored)
WHERE rank <= 10"""
)
