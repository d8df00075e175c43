"""Plain SQL statements of what the reports return, for checking the Spark plans.

Each constant is a complete DuckDB query over the tables ``geo_events``,
``geo_cities`` and ``event_landing`` registered as views. They are written the
naive way (every event against every city, every pair of co-subscribers,
windows over whole users) so that they check the optimised Spark jobs
independently. Distances are plain haversine in km on a 6371 km sphere.
"""

from __future__ import annotations

TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"


def _time(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, '{TIME_PATTERN}') "
        f"THEN TRY_CAST(replace({field}, 'T', ' ') AS TIMESTAMP) END"
    )


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in km as a SQL expression, clamped so it is never NaN."""
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


CITIES_CTE = r"""
cities AS (
  SELECT TRY_CAST(i AS BIGINT) AS city_id, city AS city_name,
         CAST(la AS DOUBLE) AS city_lat, CAST(lo AS DOUBLE) AS city_lon, timezone
  FROM (SELECT *, regexp_replace(CAST(id AS VARCHAR), '^\s+|\s+$', '', 'g') AS i,
               replace(CAST(lat AS VARCHAR), ',', '.') AS la, replace(CAST(lng AS VARCHAR), ',', '.') AS lo
        FROM geo_cities)
  WHERE regexp_full_match(i, '-?[0-9]+') AND TRY_CAST(i AS BIGINT) IS NOT NULL
    AND regexp_full_match(la, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
    AND regexp_full_match(lo, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
)"""

CANON_CTE = rf"""
canon AS (
  SELECT event_type,
         CASE WHEN event_type = 'subscription'
              THEN CASE WHEN regexp_full_match(u, '-?[0-9]+') THEN TRY_CAST(u AS BIGINT) END
              ELSE struct_extract(event, 'message_from') END AS user_id,
         ts, CAST(ts AS DATE) AS day,
         struct_extract(event, 'message_id') AS message_id,
         struct_extract(event, 'message_to') AS message_to,
         struct_extract(event, 'subscription_channel') AS channel,
         lat, lon, date
  FROM (SELECT *, regexp_replace(struct_extract(event, 'user'), '^\s+|\s+$', '', 'g') AS u,
               coalesce({_time("struct_extract(event, 'datetime')")},
                        {_time("struct_extract(event, 'message_ts')")}) AS ts
        FROM geo_events)
  WHERE event_type IN ('message', 'reaction', 'subscription') AND ts IS NOT NULL
)"""

DEDUP_ORDER = "ts, date, user_id NULLS LAST, lat NULLS LAST, lon NULLS LAST, message_to NULLS LAST"

PLACED_CTE = rf"""
canon_rid AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM canon),
nearest AS (
  SELECT rid, city_id, city_name, timezone, dist_km FROM (
    SELECT e.rid, c.city_id, c.city_name, c.timezone,
           {haversine("e.lat", "e.lon", "c.city_lat", "c.city_lon")} AS dist_km,
           row_number() OVER (PARTITION BY e.rid ORDER BY
             {haversine("e.lat", "e.lon", "c.city_lat", "c.city_lon")}, c.city_id) AS rn
    FROM canon_rid e CROSS JOIN cities c
    WHERE e.lat IS NOT NULL AND e.lon IS NOT NULL)
  WHERE rn = 1
),
placed AS (
  SELECT e.*, n.city_id, n.city_name, n.timezone, n.dist_km
  FROM canon_rid e LEFT JOIN nearest n USING (rid)
)"""

LOCATED_CTE = rf"""
dedup_placed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY {DEDUP_ORDER}) AS rn
    FROM placed WHERE event_type = 'message' AND message_id IS NOT NULL)
  WHERE rn = 1
),
lm AS (
  SELECT user_id, message_id, ts, day, city_id, city_name, timezone
  FROM dedup_placed WHERE city_id IS NOT NULL AND user_id IS NOT NULL
)"""

VISITS_CTE = r"""
seq AS (
  SELECT *, lag(city_id) OVER (PARTITION BY user_id ORDER BY ts, message_id) AS prev_city FROM lm
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_city IS NULL OR prev_city <> city_id THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY ts, message_id ROWS UNBOUNDED PRECEDING) AS visit_no
  FROM seq
),
visits AS (
  SELECT user_id, CAST(visit_no AS BIGINT) AS visit_no, max(city_id) AS city_id,
         max(city_name) AS city_name, max(timezone) AS timezone,
         min(ts) AS arrived_ts, min(day) AS arrived_day, max(ts) AS last_ts, max(day) AS last_day,
         count(*) AS messages
  FROM numbered GROUP BY user_id, visit_no
),
stays AS (
  SELECT *, CAST(date_diff('day', arrived_day,
              coalesce(lead(arrived_day) OVER (PARTITION BY user_id ORDER BY visit_no), last_day)) AS BIGINT)
            AS stay_days
  FROM visits
),
homes AS (
  SELECT u.user_id, h.city_name AS home_city, h.arrived_day AS home_since
  FROM (SELECT DISTINCT user_id FROM visits) u
  LEFT JOIN (SELECT user_id, arg_max(city_name, visit_no) AS city_name, arg_max(arrived_day, visit_no) AS arrived_day
             FROM stays WHERE stay_days > 27 GROUP BY user_id) h USING (user_id)
),
actual AS (
  SELECT user_id, arg_max(city_id, (ts, message_id)) AS city_id,
         arg_max(city_name, (ts, message_id)) AS act_city, max(ts) AS act_ts
  FROM lm GROUP BY user_id
)"""

ZONES_FN = r"""
valid_zones AS (SELECT name FROM pg_timezone_names()),
"""

IMPUTED_CTE = rf"""
anchors AS (
  SELECT user_id, ts, arg_max(city_id, message_id) AS a_city_id, arg_max(city_name, message_id) AS a_city_name,
         arg_max(timezone, message_id) AS a_timezone
  FROM dedup_placed WHERE city_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY user_id, ts
),
imputed AS (
  SELECT p.* EXCLUDE (city_id, city_name, timezone, dist_km),
         coalesce(p.city_id, CASE WHEN p.user_id IS NOT NULL THEN a.a_city_id END) AS city_id,
         CASE WHEN p.city_id IS NOT NULL THEN p.city_name WHEN p.user_id IS NOT NULL THEN a.a_city_name END AS city_name,
         CASE WHEN p.city_id IS NOT NULL THEN p.timezone WHEN p.user_id IS NOT NULL THEN a.a_timezone END AS timezone,
         CASE WHEN p.city_id IS NOT NULL THEN p.dist_km END AS dist_km,
         (p.city_id IS NULL AND p.user_id IS NOT NULL AND a.a_city_id IS NOT NULL) AS imputed
  FROM placed p ASOF LEFT JOIN anchors a ON p.user_id = a.user_id AND p.ts >= a.ts
)"""

COUNTED_CTE = r"""
counted AS (
  SELECT * EXCLUDE (rid) FROM dedup_placed
  UNION ALL
  SELECT * EXCLUDE (rid) FROM placed WHERE event_type <> 'message'
),
zone_anchors AS (
  SELECT user_id, ts, arg_max(city_id, message_id) AS a_city_id, arg_max(city_name, message_id) AS a_city_name
  FROM dedup_placed WHERE city_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY user_id, ts
),
zplaced AS (
  SELECT c.event_type, c.user_id, c.ts, c.day,
         CASE WHEN c.city_id IS NOT NULL THEN c.city_name WHEN c.user_id IS NOT NULL THEN a.a_city_name END AS zone_id,
         date_trunc('week', c.day)::DATE AS week, date_trunc('month', c.day)::DATE AS month
  FROM counted c ASOF LEFT JOIN zone_anchors a ON c.user_id = a.user_id AND c.ts >= a.ts
),
zp AS (SELECT * FROM zplaced WHERE zone_id IS NOT NULL),
regs AS (
  SELECT user_id, arg_min(message_id, (ts, message_id)) AS message_id, min(ts) AS reg_ts,
         CAST(min(ts) AS DATE) AS reg_day, arg_min(city_id, (ts, message_id)) AS city_id,
         arg_min(city_name, (ts, message_id)) AS zone_id
  FROM lm GROUP BY user_id
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


BASE_CTES = (CITIES_CTE, CANON_CTE)
_PLACED = (*BASE_CTES, PLACED_CTE)
LOCATED_CTES = (*_PLACED, LOCATED_CTE)
VISIT_CTES = (*LOCATED_CTES, VISITS_CTE)
ZONE_CTES = (*LOCATED_CTES, COUNTED_CTE)

LOAD_CITIES_SQL = with_ctes(CITIES_CTE) + "SELECT city_id, city_name, city_lat, city_lon, timezone FROM cities"

CANONICAL_EVENTS_SQL = with_ctes(*BASE_CTES) + "SELECT * FROM canon"

DEDUP_MESSAGES_SQL = with_ctes(*BASE_CTES) + rf"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY {DEDUP_ORDER}) AS rn
  FROM canon WHERE event_type = 'message' AND message_id IS NOT NULL)
WHERE rn = 1"""

PERIOD_BUCKETS_SQL = with_ctes(*BASE_CTES) + """
SELECT user_id, event_type, message_id, ts, day,
       date_trunc('week', day)::DATE AS week, date_trunc('month', day)::DATE AS month
FROM canon"""

LATE_ARRIVALS_SQL = with_ctes(*BASE_CTES) + """
SELECT date, CAST(date_diff('day', day, date) AS INTEGER) AS days_late, count(*) AS rows
FROM canon GROUP BY ALL"""

NEAREST_CITY_SQL = with_ctes(*_PLACED) + "SELECT * EXCLUDE (rid) FROM placed"

EVENT_LOCAL_TIME_SQL = with_ctes(*_PLACED) + """,
zoned AS (
  SELECT p.*, CASE WHEN p.timezone IS NOT NULL
                   THEN (SELECT name FROM pg_timezone_names() WHERE name = p.timezone)
                   ELSE (SELECT name FROM pg_timezone_names() WHERE name = 'Australia/' || p.city_name) END AS zone
  FROM placed p WHERE city_id IS NOT NULL
)
SELECT user_id, event_type, message_id, ts, city_name,
       CASE WHEN zone IS NOT NULL THEN timezone(zone, ts AT TIME ZONE 'UTC') END AS local_time
FROM zoned"""

CLOSEST_APPROACH_SQL = with_ctes(*_PLACED) + """
SELECT user_id, event_type, message_id, ts, city_name, dist_km FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY dist_km, ts DESC,
                               message_id DESC NULLS LAST, event_type DESC, city_name DESC) AS rn
  FROM placed WHERE city_id IS NOT NULL AND user_id IS NOT NULL)
WHERE rn = 1"""

IMPUTE_LOCATION_SQL = with_ctes(*LOCATED_CTES, IMPUTED_CTE) + "SELECT * EXCLUDE (rid) FROM imputed"

UNLOCATED_EVENTS_SQL = with_ctes(*LOCATED_CTES, IMPUTED_CTE) + """
SELECT date, event_type, count(*) AS total,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS with_coords,
       count(*) FILTER (WHERE city_id IS NOT NULL AND NOT imputed) AS located,
       count(*) FILTER (WHERE imputed) AS imputed,
       count(*) FILTER (WHERE city_id IS NULL) AS unlocated
FROM imputed GROUP BY ALL"""

ACTUAL_CITY_SQL = with_ctes(*VISIT_CTES) + "SELECT user_id, city_id, act_city, act_ts FROM actual"

CITY_VISITS_SQL = with_ctes(*VISIT_CTES) + """
SELECT user_id, visit_no, city_id, city_name, arrived_ts, arrived_day, messages FROM visits"""

STAY_DURATIONS_SQL = with_ctes(*VISIT_CTES) + """
SELECT user_id, visit_no, city_name, arrived_day, stay_days FROM stays"""

HOME_CITY_SQL = with_ctes(*VISIT_CTES) + "SELECT user_id, home_city, home_since FROM homes"

TRAVEL_COUNT_SQL = with_ctes(*VISIT_CTES) + "SELECT user_id, count(*) AS travel_count FROM visits GROUP BY user_id"

TRAVEL_ARRAY_SQL = with_ctes(*VISIT_CTES) + """
SELECT user_id, list(city_name ORDER BY visit_no) AS travel_array FROM visits GROUP BY user_id"""

TRAVEL_FREQUENCY_SQL = with_ctes(*VISIT_CTES) + """
SELECT travel_count, count(*) AS users
FROM (SELECT user_id, count(*) AS travel_count FROM visits GROUP BY user_id) GROUP BY travel_count"""

TOP_DESTINATIONS_SQL = with_ctes(*VISIT_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, city_name) AS BIGINT) AS rank, city_name, arrivals, travellers
FROM (SELECT city_name, count(*) AS arrivals, count(DISTINCT user_id) AS travellers
      FROM visits WHERE visit_no > 1 GROUP BY city_name)
QUALIFY rank <= 10"""

TRAVEL_FLOWS_SQL = with_ctes(*VISIT_CTES) + """
SELECT from_city, to_city, count(*) AS moves, count(DISTINCT user_id) AS travellers FROM (
  SELECT user_id, city_name AS from_city, lead(city_name) OVER (PARTITION BY user_id ORDER BY visit_no) AS to_city
  FROM visits)
WHERE to_city IS NOT NULL GROUP BY ALL"""

RELOCATED_USERS_SQL = with_ctes(*VISIT_CTES) + """
SELECT h.user_id, h.home_city, h.home_since, a.act_city
FROM homes h JOIN actual a USING (user_id)
WHERE h.home_city IS NOT NULL AND h.home_city <> a.act_city"""

CITY_POPULATION_SQL = with_ctes(*VISIT_CTES) + """
SELECT city_name, CAST(sum(c) AS BIGINT) AS current_users, CAST(sum(h) AS BIGINT) AS home_users FROM (
  SELECT act_city AS city_name, 1 AS c, 0 AS h FROM actual
  UNION ALL SELECT home_city, 0, 1 FROM homes WHERE home_city IS NOT NULL)
GROUP BY city_name"""

REGISTRATIONS_SQL = with_ctes(*ZONE_CTES) + "SELECT * FROM regs"


def _zone_kind(kind: str, source: str) -> str:
    return f"""
SELECT month, week, zone_id, week_{kind}, month_{kind} FROM (
  SELECT month, week, zone_id, n,
         CAST(sum(n) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_{kind},
         CAST(sum(n) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_{kind}
  FROM (SELECT month, week, zone_id, count(*) AS n FROM ({source}) GROUP BY ALL))
WHERE n > 0"""


ZONE_MESSAGES_SQL = with_ctes(*ZONE_CTES) + _zone_kind("message", "SELECT * FROM zp WHERE event_type = 'message'")
ZONE_REACTIONS_SQL = with_ctes(*ZONE_CTES) + _zone_kind("reaction", "SELECT * FROM zp WHERE event_type = 'reaction'")
ZONE_SUBSCRIPTIONS_SQL = with_ctes(*ZONE_CTES) + _zone_kind(
    "subscription", "SELECT * FROM zp WHERE event_type = 'subscription'"
)
ZONE_REGISTRATIONS_SQL = with_ctes(*ZONE_CTES) + _zone_kind(
    "user",
    "SELECT date_trunc('month', reg_day)::DATE AS month, date_trunc('week', reg_day)::DATE AS week, zone_id FROM regs",
)

TOP_ACTIVITY_ZONES_SQL = with_ctes(*ZONE_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, zone_id) AS BIGINT) AS rank, zone_id, events,
       messages, reactions, subscriptions, active_users
FROM (SELECT zone_id, count(*) AS events,
             count(*) FILTER (WHERE event_type = 'message') AS messages,
             count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
             count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions,
             count(DISTINCT user_id) AS active_users
      FROM zp GROUP BY zone_id)
QUALIFY rank <= 10"""

TOP_REGISTRATION_ZONES_SQL = with_ctes(*ZONE_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY new_users DESC, zone_id) AS BIGINT) AS rank, zone_id, new_users
FROM (SELECT zone_id, count(*) AS new_users FROM regs GROUP BY zone_id)
QUALIFY rank <= 10"""

ZONE_WEEKLY_REACH_SQL = with_ctes(*ZONE_CTES) + """
SELECT week, zone_id, count(DISTINCT user_id) FILTER (WHERE NOT reg) AS active_users,
       count(*) FILTER (WHERE reg) AS new_users
FROM (SELECT week, zone_id, user_id, false AS reg FROM zp
      UNION ALL SELECT date_trunc('week', reg_day)::DATE, zone_id, user_id, true FROM regs)
GROUP BY week, zone_id"""

CITY_DAILY_ACTIVITY_SQL = with_ctes(*ZONE_CTES) + """
SELECT day, zone_id, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM zp GROUP BY ALL"""

LOCAL_HOUR_ACTIVITY_SQL = with_ctes(*LOCATED_CTES) + """,
zoned AS (
  SELECT d.*, CASE WHEN d.timezone IS NOT NULL
                   THEN (SELECT name FROM pg_timezone_names() WHERE name = d.timezone)
                   ELSE (SELECT name FROM pg_timezone_names() WHERE name = 'Australia/' || d.city_name) END AS zone
  FROM dedup_placed d WHERE city_id IS NOT NULL
)
SELECT city_name AS zone_id, CAST(hour(timezone(zone, ts AT TIME ZONE 'UTC')) AS INTEGER) AS local_hour,
       count(*) AS messages, count(DISTINCT user_id) AS senders
FROM zoned WHERE zone IS NOT NULL GROUP BY ALL"""

CONTACTS_CTE = r"""
direct AS (
  SELECT least(user_id, message_to) AS user_a, greatest(user_id, message_to) AS user_b,
         user_id < message_to AS fwd, message_id
  FROM canon WHERE event_type = 'message' AND user_id IS NOT NULL AND message_to IS NOT NULL
    AND user_id <> message_to
),
subs AS (
  SELECT DISTINCT channel, user_id FROM canon
  WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel IS NOT NULL
),
cosub AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels
  FROM subs a JOIN subs b ON a.channel = b.channel AND a.user_id < b.user_id
  GROUP BY ALL
),
noncontact AS (
  SELECT * FROM cosub c
  WHERE NOT EXISTS (SELECT 1 FROM direct d WHERE d.user_a = c.user_left AND d.user_b = c.user_right)
)"""

POSITIONS_CTE = rf"""
latest AS (
  SELECT user_id, arg_max(lat, (ts, coalesce(message_id, -9223372036854775808), lat, lon)) AS lat,
         arg_max(lon, (ts, coalesce(message_id, -9223372036854775808), lat, lon)) AS lon, max(ts) AS pos_ts
  FROM canon
  WHERE ((event_type = 'message' AND message_to IS NOT NULL) OR event_type = 'subscription')
    AND user_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  GROUP BY user_id
),
positions AS (
  SELECT user_id, lat, lon, pos_ts, city_id, city_name FROM (
    SELECT l.*, c.city_id, c.city_name,
           row_number() OVER (PARTITION BY l.user_id ORDER BY
             {haversine("l.lat", "l.lon", "c.city_lat", "c.city_lon")}, c.city_id) AS rn
    FROM latest l CROSS JOIN cities c)
  WHERE rn = 1
)"""

CONTACT_PAIRS_SQL = with_ctes(*BASE_CTES, CONTACTS_CTE) + """
SELECT user_a, user_b, count(DISTINCT message_id) FILTER (WHERE fwd) AS a_to_b,
       count(DISTINCT message_id) FILTER (WHERE NOT fwd) AS b_to_a
FROM direct GROUP BY user_a, user_b"""

CO_SUBSCRIBERS_SQL = with_ctes(*BASE_CTES, CONTACTS_CTE) + """
SELECT user_left, user_right, shared_channels FROM cosub
UNION ALL SELECT user_right, user_left, shared_channels FROM cosub"""

NON_CONTACT_PAIRS_SQL = with_ctes(*BASE_CTES, CONTACTS_CTE) + """
SELECT user_left, user_right, shared_channels FROM noncontact
UNION ALL SELECT user_right, user_left, shared_channels FROM noncontact"""

LAST_POSITION_SQL = with_ctes(*BASE_CTES, POSITIONS_CTE) + "SELECT * FROM positions"

PAIR_POSITIONS_CTE = f"""
pp AS (
  SELECT n.user_left, n.user_right, l.lat AS left_lat, l.lon AS left_lon, l.city_name AS left_city,
         r.lat AS right_lat, r.lon AS right_lon, r.city_name AS right_city,
         {haversine("l.lat", "l.lon", "r.lat", "r.lon")} AS distance_km
  FROM (SELECT user_left, user_right FROM noncontact
        UNION ALL SELECT user_right, user_left FROM noncontact) n
  LEFT JOIN positions l ON l.user_id = n.user_left
  LEFT JOIN positions r ON r.user_id = n.user_right
)"""

PAIR_POSITIONS_SQL = with_ctes(*BASE_CTES, CONTACTS_CTE, POSITIONS_CTE, PAIR_POSITIONS_CTE) + "SELECT * FROM pp"

PAIRS_WITHIN_RADIUS_SQL = with_ctes(*BASE_CTES, CONTACTS_CTE, POSITIONS_CTE, PAIR_POSITIONS_CTE) + """
SELECT user_left, user_right, distance_km, left_city = right_city AS same_city
FROM pp WHERE distance_km <= 1.0"""

NEARBY_USER_PAIRS_SQL = with_ctes(*BASE_CTES, POSITIONS_CTE) + f"""
SELECT a.user_id AS user_left, b.user_id AS user_right,
       {haversine("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_km
FROM positions a JOIN positions b ON a.user_id < b.user_id
WHERE {haversine("a.lat", "a.lon", "b.lat", "b.lon")} <= 1.0"""

CHANNEL_AUDIENCE_SQL = with_ctes(*BASE_CTES, CONTACTS_CTE, POSITIONS_CTE) + """,
per_city AS (
  SELECT s.channel, p.city_name, count(*) AS n
  FROM subs s JOIN positions p USING (user_id) GROUP BY ALL
),
top AS (
  SELECT channel, count(*) AS cities, arg_min(city_name, (-n, city_name)) AS top_city, max(n) AS top_city_users
  FROM per_city GROUP BY channel
)
SELECT s.channel, s.subscribers, coalesce(t.cities, 0) AS cities, t.top_city,
       coalesce(t.top_city_users, 0) AS top_city_users
FROM (SELECT channel, count(*) AS subscribers FROM subs GROUP BY channel) s
LEFT JOIN top t USING (channel)"""

CHANNEL_NEARBY_PAIRS_SQL = with_ctes(*BASE_CTES, CONTACTS_CTE, POSITIONS_CTE) + f""",
sp AS (SELECT s.channel, p.* FROM subs s JOIN positions p USING (user_id)),
near AS (
  SELECT a.channel, count(*) AS near_pairs FROM sp a JOIN sp b
    ON a.channel = b.channel AND a.user_id < b.user_id
  WHERE {haversine("a.lat", "a.lon", "b.lat", "b.lon")} <= 1.0
  GROUP BY a.channel
)
SELECT s.channel, count(*) AS subscribers, count(p.user_id) AS placed, coalesce(max(n.near_pairs), 0) AS near_pairs
FROM subs s LEFT JOIN positions p USING (user_id) LEFT JOIN near n USING (channel)
GROUP BY s.channel"""

DUPLICATE_DELIVERIES_SQL = """
SELECT event_type, struct_extract(event, 'message_id') AS message_id, count(*) AS copies,
       min(date) AS first_date, max(date) AS last_date
FROM geo_events GROUP BY event, event_type, lat, lon HAVING count(*) >= 2"""

REDELIVERY_DIFF_SQL = """
WITH land AS (SELECT event, event_type, lat, lon, date, count(*) AS n FROM event_landing GROUP BY ALL),
log AS (SELECT event, event_type, lat, lon, date, count(*) AS n FROM geo_events
        WHERE date IN (SELECT date FROM event_landing) GROUP BY ALL),
j AS (SELECT coalesce(a.date, b.date) AS date, coalesce(b.n, 0) AS log_n, coalesce(a.n, 0) AS land_n
      FROM land a FULL JOIN log b
        ON a.event IS NOT DISTINCT FROM b.event AND a.event_type IS NOT DISTINCT FROM b.event_type
       AND a.lat IS NOT DISTINCT FROM b.lat AND a.lon IS NOT DISTINCT FROM b.lon AND a.date = b.date)
SELECT date, CAST(sum(log_n) AS BIGINT) AS log_rows, CAST(sum(land_n) AS BIGINT) AS landing_rows,
       CAST(sum(least(log_n, land_n)) AS BIGINT) AS kept,
       CAST(sum(land_n) - sum(least(log_n, land_n)) AS BIGINT) AS added,
       CAST(sum(log_n) - sum(least(log_n, land_n)) AS BIGINT) AS removed
FROM j GROUP BY date"""

SCAN_DATE_WINDOW_SQL = """
SELECT * FROM geo_events
WHERE date BETWEEN (SELECT max(date) FROM geo_events) - INTERVAL 29 DAY AND (SELECT max(date) FROM geo_events)"""

USER_MART_SQL = with_ctes(*VISIT_CTES) + """,
last_visit AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY visit_no DESC) AS rn FROM stays)
  WHERE rn = 1
),
zoned AS (
  SELECT l.*, CASE WHEN l.timezone IS NOT NULL
                   THEN (SELECT name FROM pg_timezone_names() WHERE name = l.timezone)
                   ELSE (SELECT name FROM pg_timezone_names() WHERE name = 'Australia/' || l.city_name) END AS zone
  FROM last_visit l
)
SELECT z.user_id, z.city_name AS act_city, h.home_city, t.travel_count, t.travel_array,
       CASE WHEN z.zone IS NOT NULL THEN timezone(z.zone, z.last_ts AT TIME ZONE 'UTC') END AS local_time
FROM zoned z JOIN homes h USING (user_id)
JOIN (SELECT user_id, count(*) AS travel_count, list(city_name ORDER BY visit_no) AS travel_array
      FROM stays GROUP BY user_id) t USING (user_id)"""

ZONE_MART_SQL = with_ctes(*ZONE_CTES) + """,
cells AS (
  SELECT month, week, zone_id,
         count(*) FILTER (WHERE kind = 'message') AS m, count(*) FILTER (WHERE kind = 'reaction') AS r,
         count(*) FILTER (WHERE kind = 'subscription') AS s, count(*) FILTER (WHERE kind = 'user') AS u
  FROM (SELECT month, week, zone_id, event_type AS kind FROM zp
        UNION ALL SELECT date_trunc('month', reg_day)::DATE, date_trunc('week', reg_day)::DATE, zone_id, 'user' FROM regs)
  GROUP BY ALL
)
SELECT month, week, zone_id,
       CAST(sum(m) OVER w AS BIGINT) AS week_message, CAST(sum(r) OVER w AS BIGINT) AS week_reaction,
       CAST(sum(s) OVER w AS BIGINT) AS week_subscription, CAST(sum(u) OVER w AS BIGINT) AS week_user,
       CAST(sum(m) OVER mo AS BIGINT) AS month_message, CAST(sum(r) OVER mo AS BIGINT) AS month_reaction,
       CAST(sum(s) OVER mo AS BIGINT) AS month_subscription, CAST(sum(u) OVER mo AS BIGINT) AS month_user
FROM cells
WINDOW w AS (PARTITION BY week, zone_id), mo AS (PARTITION BY month, zone_id)
ORDER BY month, week, zone_id"""

# Processing time: midnight after the log's last day partition.
FRIEND_MART_SQL = with_ctes(*BASE_CTES, CONTACTS_CTE, POSITIONS_CTE, PAIR_POSITIONS_CTE) + """,
stamp AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS TIMESTAMP) AS processed_at FROM geo_events)
SELECT user_left, user_right, processed_at AS processed_dttm,
       CASE WHEN left_city = right_city THEN left_city END AS zone_id,
       timezone('Australia/Sydney', processed_at AT TIME ZONE 'UTC') AS local_time
FROM pp, stamp WHERE distance_km <= 1.0"""

RECOMMENDATION_ZONE_SUMMARY_SQL = with_ctes(*BASE_CTES, CONTACTS_CTE, POSITIONS_CTE, PAIR_POSITIONS_CTE) + """,
rec AS (SELECT user_left, user_right, CASE WHEN left_city = right_city THEN left_city END AS zone_id
        FROM pp WHERE distance_km <= 1.0)
SELECT zone_id, count(*) FILTER (WHERE user_left < user_right) AS pairs, count(DISTINCT user_left) AS users
FROM rec GROUP BY zone_id"""


ROLLING_CITY_REACH_SQL = with_ctes(*ZONE_CTES) + """,
active AS (SELECT DISTINCT zone_id, user_id, day FROM zp WHERE user_id IS NOT NULL),
days AS (SELECT DISTINCT zone_id, CAST(d AS DATE) AS day
         FROM active, generate_series(day, day + INTERVAL 6 DAY, INTERVAL 1 DAY) t(d)
         WHERE CAST(d AS DATE) <= (SELECT max(day) FROM zp))
SELECT s.day, s.zone_id,
       (SELECT count(*) FROM active a WHERE a.zone_id = s.zone_id AND a.day = s.day) AS active_users,
       (SELECT count(DISTINCT user_id) FROM active a
         WHERE a.zone_id = s.zone_id AND a.day BETWEEN s.day - INTERVAL 6 DAY AND s.day) AS rolling_users
FROM days s"""

VALIDATE_LANDING_SQL = rf"""
WITH typed AS (
  SELECT *, event_type IS NULL OR event_type NOT IN ('message', 'reaction', 'subscription') AS bt,
         coalesce({_time("struct_extract(event, 'datetime')")},
                  {_time("struct_extract(event, 'message_ts')")}) AS ts
  FROM event_landing
),
firsts AS (SELECT source_file, min(received_at) AS file_first FROM event_landing GROUP BY source_file),
rows AS (SELECT t.*, f.file_first FROM typed t JOIN firsts f USING (source_file)),
earliest AS (SELECT event, event_type, lat, lon, date, min(file_first) AS row_first FROM rows GROUP BY ALL)
SELECT r.source_file, count(*) AS rows,
       count(*) FILTER (WHERE bt) AS bad_type,
       count(*) FILTER (WHERE NOT bt AND ts IS NULL) AS bad_time,
       count(*) FILTER (WHERE ts IS NOT NULL
                          AND (CAST(ts AS DATE) > r.date OR ts > r.received_at)) AS bad_date,
       count(*) FILTER (WHERE e.row_first < r.file_first) AS resent,
       min(r.received_at) AS first_received, max(r.received_at) AS last_received
FROM rows r JOIN earliest e
  ON r.event IS NOT DISTINCT FROM e.event AND r.event_type IS NOT DISTINCT FROM e.event_type
 AND r.lat IS NOT DISTINCT FROM e.lat AND r.lon IS NOT DISTINCT FROM e.lon AND r.date = e.date
GROUP BY r.source_file"""

STAGE_EVENTS_SQL = """
SELECT event, event_type, lat, lon, date FROM geo_events
WHERE date NOT IN (SELECT DISTINCT date FROM event_landing)
UNION ALL
SELECT event, event_type, lat, lon, date FROM event_landing"""

_STAGED_CTE = f"staged AS ({STAGE_EVENTS_SQL})"

# The layer anew from the staged rows: messages one per id, each event with its own or taken-over city.
UPDATE_LOCATED_EVENTS_SQL = with_ctes(
    _STAGED_CTE, CITIES_CTE, CANON_CTE.replace("FROM geo_events", "FROM staged"), PLACED_CTE, LOCATED_CTE, IMPUTED_CTE
) + """,
filled AS (
  SELECT * FROM imputed
  WHERE event_type <> 'message' OR rid IN (SELECT rid FROM dedup_placed)
),
zones AS (
  SELECT city_id, CASE WHEN timezone IS NOT NULL
                       THEN (SELECT name FROM pg_timezone_names() WHERE name = timezone)
                       ELSE (SELECT name FROM pg_timezone_names() WHERE name = 'Australia/' || city_name) END AS zone
  FROM cities
)
SELECT event_type, user_id, ts, day, message_id, message_to, channel, lat, lon, date, f.city_id, city_name, imputed,
       CASE WHEN zone IS NOT NULL THEN timezone(zone, ts AT TIME ZONE 'UTC') END AS local_time
FROM filled f LEFT JOIN zones z USING (city_id)"""

ERASE_USERS_SQL = r"""
SELECT event, event_type, lat, lon, date FROM geo_events
WHERE struct_extract(event, 'message_from') IS DISTINCT FROM 4242
  AND struct_extract(event, 'message_to') IS DISTINCT FROM 4242
  AND TRY_CAST(regexp_replace(struct_extract(event, 'user'), '^\s+|\s+$', '', 'g') AS BIGINT) IS DISTINCT FROM 4242"""

NEXT_CITY_MODEL_SQL = with_ctes(*VISIT_CTES) + """,
moves AS (
  SELECT from_city, to_city, count(*) AS n FROM (
    SELECT city_name AS from_city, lead(city_name) OVER (PARTITION BY user_id ORDER BY visit_no) AS to_city
    FROM visits)
  WHERE to_city IS NOT NULL GROUP BY ALL
),
names AS (SELECT DISTINCT city_name FROM visits),
outs AS (SELECT from_city, sum(n) AS total FROM moves GROUP BY from_city),
probs AS (
  SELECT o.from_city, c.city_name AS to_city,
         (coalesce(m.n, 0) + 1) / (o.total + (SELECT count(*) FROM names) - 1) AS probability
  FROM outs o CROSS JOIN names c
  LEFT JOIN moves m ON m.from_city = o.from_city AND m.to_city = c.city_name
  WHERE c.city_name <> o.from_city
)
SELECT from_city, to_city, CAST(probability AS DOUBLE) AS probability,
       CAST(row_number() OVER (PARTITION BY from_city ORDER BY probability DESC, to_city) AS BIGINT) AS rank
FROM probs"""

USER_MESSAGE_GAPS_SQL = with_ctes(*LOCATED_CTES) + """,
gaps AS (
  SELECT user_id,
         epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, message_id)) AS us
  FROM lm
),
hours AS (SELECT user_id, us / 3.6e9 AS g FROM gaps)
SELECT user_id, count(*) AS messages,
       count(*) FILTER (WHERE g >= 0 AND g < 1) AS gaps_under_1h,
       count(*) FILTER (WHERE g >= 1 AND g < 6) AS gaps_1h_6h,
       count(*) FILTER (WHERE g >= 6 AND g < 24) AS gaps_6h_1d,
       count(*) FILTER (WHERE g >= 24 AND g < 168) AS gaps_1d_7d,
       count(*) FILTER (WHERE g >= 168) AS gaps_7d_plus,
       max(g) AS max_gap_hours
FROM hours GROUP BY user_id"""


def windowed(statement: str, days: int = 30, days_before_last: int = 0) -> str:
    """``statement`` over the ``days`` day partitions ending ``days_before_last`` days before the log's last."""
    last = "(SELECT max(date) FROM geo_events)"
    end = f"{last} - INTERVAL {days_before_last} DAY"
    start = f"{last} - INTERVAL {days_before_last + days - 1} DAY"
    source = f"(SELECT * FROM geo_events WHERE date BETWEEN {start} AND {end})"
    return statement.replace("FROM geo_events)", f"FROM {source})", 1)


def _counts(days_before_last: int) -> str:
    marts = (("users", USER_MART_SQL), ("zones", ZONE_MART_SQL), ("friends", FRIEND_MART_SQL))
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS mart, (SELECT count(*) FROM ({windowed(stmt, 30, days_before_last)})) AS rows"
        for name, stmt in marts
    )


# The daily run for the log's last day: row counts of the three marts over 30 days.
REFRESH_MARTS_SQL = _counts(0)

# Daily runs for the log's last three days.
BACKFILL_MARTS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST((SELECT max(date) FROM geo_events) - INTERVAL {k} DAY AS DATE) AS end_date, mart, rows "
    f"FROM ({_counts(k)})"
    for k in (2, 1, 0)
)

USER_MART_CHANGES_SQL = f"""
SELECT coalesce(n.user_id, o.user_id) AS user_id,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.act_city AS old_act_city, n.act_city AS new_act_city,
       o.home_city AS old_home_city, n.home_city AS new_home_city,
       o.travel_count AS old_travel_count, n.travel_count AS new_travel_count
FROM ({windowed(USER_MART_SQL, 30, 1)}) o
FULL JOIN ({windowed(USER_MART_SQL, 30, 0)}) n ON o.user_id = n.user_id
WHERE o.user_id IS NULL OR n.user_id IS NULL
   OR o.act_city IS DISTINCT FROM n.act_city OR o.home_city IS DISTINCT FROM n.home_city
   OR o.travel_count IS DISTINCT FROM n.travel_count"""

CITY_DISTANCES_SQL = with_ctes(*BASE_CTES) + f"""
SELECT e.*, c.city_id, c.city_name, {haversine("e.lat", "e.lon", "c.city_lat", "c.city_lon")} AS dist_km
FROM canon e CROSS JOIN cities c
WHERE e.lat IS NOT NULL AND e.lon IS NOT NULL"""
