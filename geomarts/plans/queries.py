"""Reports over the whole event log: one function per report, each ``(spark, data_dir)``.

``data_dir`` holds the tables ``geo_events`` (the raw log), ``geo_cities`` (the
city file) and ``event_landing`` (deliveries waiting to be staged), each as
``<name>.parquet``. Every function returns a lazy DataFrame with the report's
columns; those that must write a side output (a quarantine, a report of
dropped rows) do so into the session's shared folder before returning.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.timezones import with_city_zones
from geomarts.operators import canonical as can
from geomarts.operators import delivery as dlv
from geomarts.operators import erasure
from geomarts.operators import located
from geomarts.operators import mobility as mob
from geomarts.operators import placement as plc
from geomarts.operators import sketches as sk
from geomarts.operators import social as soc
from geomarts.operators import zones as zn
from geomarts.operators.graph import connected_components
from geomarts.plans import marts
from geomarts.plans import tables as tb
from geomarts.session import materialize, scratch_path
from geomarts.sources.cities import load_cities, read_city_file, rejected_cities
from geomarts.sources.landing import read_landing

log = logging.getLogger(__name__)


# ---- sources and validation -------------------------------------------------


def load_cities_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Typed city table; the rows that cannot be read are written to ``report_path``."""
    raw = read_city_file(spark, tb.table_path(data_dir, tb.CITIES))
    report_path = report_path or scratch_path(spark, "rejected-cities")
    rejected = rejected_cities(raw)
    rejected.write.mode("overwrite").parquet(report_path)
    log.warning("city rows dropped: %d (listed in %s)", spark.read.parquet(report_path).count(), report_path)
    return load_cities(raw)


def canonical_events_report(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Canonical events of the whole log; unusable rows go to a quarantine with their reason."""
    raw = tb.raw_events(spark, data_dir)
    quarantine_path = quarantine_path or scratch_path(spark, "event-quarantine")
    can.quarantined_events(raw).write.mode("overwrite").parquet(quarantine_path)
    return can.canonical_events(raw)


def scan_date_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the 30 day partitions ending on the log's last day."""
    from geomarts.sources.events import scan_date_window

    path = tb.table_path(data_dir, tb.EVENTS)
    end, _ = tb.whole_log_window(spark, path)
    return scan_date_window(spark, path, end, 30)


def dedup_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id among the log's messages (earliest copy)."""
    return can.dedup_messages(tb.events(spark, data_dir)).select(*can.CANONICAL_COLUMNS)


def period_buckets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canonical event with the start of its UTC week and month."""
    return can.period_buckets(tb.events(spark, data_dir)).select(
        "user_id", "event_type", "message_id", "ts", "day", "week", "month"
    )


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (delivery day, days late)."""
    return dlv.late_arrivals(tb.events(spark, data_dir))


# ---- placement ---------------------------------------------------------------


def nearest_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canonical event with its nearest city and the distance to it."""
    return plc.nearest_city(tb.events(spark, data_dir), tb.cities(spark, data_dir))


def city_distances_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located event row paired with every city centre, with the distance."""
    return plc.city_distances(tb.events(spark, data_dir), tb.cities(spark, data_dir))


def impute_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canonical event, placed by its own coordinates or imputed from the user's last place."""
    return plc.impute_location(tb.EventLayer.whole_log(spark, data_dir).placed)


def event_local_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located event's time as wall-clock time in its city."""
    return plc.event_local_time(
        plc.nearest_city(tb.events(spark, data_dir), with_city_zones(tb.cities(spark, data_dir)))
    )


def unlocated_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day and type: rows with coordinates, located, imputed and unlocated."""
    return plc.unlocated_events(plc.impute_location(tb.EventLayer.whole_log(spark, data_dir).placed))


def closest_approach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the event nearest to any city centre."""
    return plc.closest_approach(
        plc.nearest_city(tb.events(spark, data_dir), tb.cities(spark, data_dir))
    )


# ---- movement ----------------------------------------------------------------


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located messages of the whole log, written once for the branches that read them."""
    msgs = tb.events(spark, data_dir).where(F.col("event_type") == "message")
    placed = plc.nearest_city(msgs, tb.cities(spark, data_dir))
    return materialize(mob.located_messages(placed), "located-messages")


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.city_visits(_located(spark, data_dir))


def actual_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current city: that of their latest located message."""
    msgs = tb.events(spark, data_dir).where(F.col("event_type") == "message")
    placed = plc.nearest_city(msgs, tb.cities(spark, data_dir))
    return mob.actual_city(mob.located_messages(placed))


def city_visits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits: runs of consecutive located messages from one city."""
    return _visits(spark, data_dir).select(
        "user_id", "visit_no", "city_id", "city_name", "arrived_ts", "arrived_day", "messages"
    )


def stay_durations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days each visit lasted, to the next arrival or the user's last message."""
    return mob.stay_durations(_visits(spark, data_dir)).select(
        "user_id", "visit_no", "city_name", "arrived_day", "stay_days"
    )


def home_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's home: the latest city of a visit longer than 27 days."""
    return mob.home_city(mob.stay_durations(_visits(spark, data_dir)))


def travel_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per user."""
    return mob.travel_count(_visits(spark, data_dir))


def travel_array_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visited cities in order."""
    return mob.travel_array(_visits(spark, data_dir))


def travel_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users per visit count."""
    return mob.travel_frequency(_visits(spark, data_dir))


def top_destinations_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The cities with most arrivals after a first visit."""
    return mob.top_destinations(_visits(spark, data_dir), k)


def travel_flows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between consecutive visits' cities."""
    return mob.travel_flows(_visits(spark, data_dir))


def _current_and_home(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    located = _located(spark, data_dir)
    homes = mob.home_city(mob.stay_durations(mob.city_visits(located)))
    return mob.actual_city(located), homes


def relocated_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose current city differs from their home city."""
    return mob.relocated_users(*_current_and_home(spark, data_dir))


def city_population_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, users there now and users calling it home."""
    return mob.city_population(*_current_and_home(spark, data_dir))


# ---- zones -------------------------------------------------------------------


def registrations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first located message: time, day and zone."""
    msgs = tb.events(spark, data_dir).where(F.col("event_type") == "message")
    placed = plc.nearest_city(msgs, tb.cities(spark, data_dir))
    return zn.registrations(mob.located_messages(placed))


def _zone_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    layer = tb.EventLayer.whole_log(spark, data_dir)
    return zn.placed_events(layer.counted), zn.registrations(layer.located)


def zone_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly messages per city."""
    return zn.zone_kind(*_zone_inputs(spark, data_dir), "message")


def zone_reactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly reactions per city."""
    return zn.zone_kind(*_zone_inputs(spark, data_dir), "reaction")


def zone_subscriptions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly subscriptions per city."""
    return zn.zone_kind(*_zone_inputs(spark, data_dir), "subscription")


def zone_registrations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly registrations per city."""
    return zn.zone_kind(None, registrations_report(spark, data_dir), "user")


def top_activity_zones_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Cities ranked by placed events, with distinct active users."""
    return zn.top_activity_zones(zn.placed_events(tb.EventLayer.whole_log(spark, data_dir).counted), k)


def top_registration_zones_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Cities ranked by registrations."""
    return zn.top_registration_zones(registrations_report(spark, data_dir), k)


def zone_weekly_reach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active and new users per city and week."""
    return zn.zone_weekly_reach(*_zone_inputs(spark, data_dir))


def local_hour_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and senders per city by local hour of day."""
    msgs = tb.events(spark, data_dir).where(F.col("event_type") == "message")
    placed = plc.nearest_city(can.dedup_messages(msgs), with_city_zones(tb.cities(spark, data_dir)))
    return zn.local_hour_activity(placed.where(F.col("city_id").isNotNull()))


def city_daily_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed events and distinct users per day, city and type."""
    return zn.city_daily_activity(zn.placed_events(tb.EventLayer.whole_log(spark, data_dir).counted))


# ---- social --------------------------------------------------------------------


def contact_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs in contact with message counts each way."""
    return soc.contact_pairs(tb.events(spark, data_dir))


def co_subscribers_report(spark: SparkSession, data_dir: str, symmetric: bool = True) -> DataFrame:
    """Pairs of users sharing a channel, with the number of shared channels."""
    return soc.co_subscribers(tb.events(spark, data_dir), symmetric)


def non_contact_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-subscriber pairs with no message between them, both orders."""
    return soc.non_contact_pairs(tb.events(spark, data_dir))


def last_position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest position among social events, with its city."""
    return soc.last_position(tb.events(spark, data_dir), tb.cities(spark, data_dir))


def pair_positions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-contact co-subscriber pair with both users' positions and distance."""
    ev = materialize(tb.events(spark, data_dir), "canonical-events")
    positions = soc.last_position(ev, tb.cities(spark, data_dir))
    return soc.non_contact_positions(ev, positions)


def pairs_within_radius_report(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Non-contact co-subscriber pairs within the radius, both orders."""
    ev = materialize(tb.events(spark, data_dir), "canonical-events")
    return soc.pairs_within_radius(ev, tb.cities(spark, data_dir), radius_km)


def nearby_user_pairs_report(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """All pairs of users whose latest positions lie within the radius."""
    positions = soc.last_position(tb.events(spark, data_dir), tb.cities(spark, data_dir))
    return soc.nearby_user_pairs(positions, radius_km)


def channel_nearby_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: subscribers, placed subscribers and pairs of them living within 1 km."""
    ev = materialize(tb.events(spark, data_dir), "canonical-events")
    positions = soc.last_position(ev, tb.cities(spark, data_dir))
    return soc.channel_nearby_pairs(soc.subscriptions(ev), positions)


def channel_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: subscribers, their cities and the leading city."""
    ev = materialize(tb.events(spark, data_dir), "canonical-events")
    positions = soc.last_position(ev, tb.cities(spark, data_dir))
    return soc.channel_audience(soc.subscriptions(ev), positions)


def contact_components_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users connected through chains of direct messages."""
    return connected_components(soc.contacts(tb.events(spark, data_dir)))


# ---- deliveries ------------------------------------------------------------------


def duplicate_deliveries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once."""
    return dlv.duplicate_deliveries(tb.raw_events(spark, data_dir))


def redelivery_diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows added, removed and kept against the log."""
    return dlv.redelivery_diff(tb.raw_events(spark, data_dir), read_landing(spark, tb.table_path(data_dir, tb.LANDING)))


def validate_landing_report(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Per landing file: row checks; unusable rows are written to a quarantine with the reason."""
    landing = read_landing(spark, tb.table_path(data_dir, tb.LANDING))
    quarantine_path = quarantine_path or scratch_path(spark, "landing-quarantine")
    dlv.landing_quarantine(landing).write.mode("overwrite").parquet(quarantine_path)
    return dlv.validate_landing(landing)


def stage_events_report(spark: SparkSession, data_dir: str, layer_path: str | None = None) -> DataFrame:
    """Stage the log, then the landing, into a date-partitioned layer; return the layer."""
    layer_path = layer_path or scratch_path(spark, "event-layer")
    dlv.stage_events(tb.raw_events(spark, data_dir), layer_path)
    dlv.stage_events(read_landing(spark, tb.table_path(data_dir, tb.LANDING)), layer_path)
    return spark.read.parquet(layer_path).select(*dlv.RAW_ROW)


def _staged_log(spark: SparkSession, data_dir: str, path: str | None, name: str) -> str:
    """The log laid out in folders by delivery day, as the jobs that change single days keep it."""
    path = path or scratch_path(spark, name)
    dlv.stage_events(tb.raw_events(spark, data_dir), path)
    return path


def update_located_events_report(
    spark: SparkSession, data_dir: str, layer_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """The located event layer of the log after taking in the landing; unusable rows go to a quarantine."""
    layer_path = layer_path or scratch_path(spark, "located-events")
    quarantine_path = quarantine_path or scratch_path(spark, "located-quarantine")
    cities = tb.cities(spark, data_dir)
    raw = tb.raw_events(spark, data_dir)
    landing = read_landing(spark, tb.table_path(data_dir, tb.LANDING))
    staged = _staged_log(spark, data_dir, None, "located-staged")
    unusable = can.quarantined_events(raw.select(*dlv.RAW_ROW)).unionByName(can.quarantined_events(landing.select(*dlv.RAW_ROW)))
    unusable.write.mode("overwrite").parquet(quarantine_path)
    located.write_located(located.located_events(tb.events(spark, data_dir), cities), layer_path)
    located.update_located(spark, layer_path, staged, landing, cities)
    return located.read_located(spark, layer_path)


def erase_users_report(
    spark: SparkSession, data_dir: str, user_ids: Sequence[int] = (4242,), log_path: str | None = None,
    landing_path: str | None = None,
) -> DataFrame:
    """The event log without the rows that name given users; the waiting landing loses them as well."""
    log_path = _staged_log(spark, data_dir, log_path, "event-log")
    landing_path = landing_path or scratch_path(spark, "event-landing")
    read_landing(spark, tb.table_path(data_dir, tb.LANDING)).write.partitionBy("date").parquet(landing_path)
    for path in (landing_path, log_path):
        erasure.erase_users(spark, path, user_ids, f"{path}-erasures")
    return spark.read.parquet(log_path).select(*dlv.RAW_ROW)


def restate_marts_report(
    spark: SparkSession, data_dir: str, first_end: str = "2025-04-28", last_end: str = "2025-05-01", days: int = 30,
    processed_at: dt.datetime | None = None, out_root: str | None = None,
) -> DataFrame:
    """What the landing changes in the daily snapshots of the log, by end date and mart."""
    out_root = out_root or scratch_path(spark, "marts")
    processed_at = processed_at or tb.next_midnight(dt.date.fromisoformat(last_end))
    path = _staged_log(spark, data_dir, None, "restated-events")
    cities = tb.cities(spark, data_dir)
    marts.backfill_marts(spark, path, cities, first_end, last_end, days, processed_at, out_root)
    landing = read_landing(spark, tb.table_path(data_dir, tb.LANDING))
    return marts.restate_marts(spark, path, landing, cities, first_end, last_end, days, processed_at, out_root)


def upsert_messages_report(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge landed messages into the store at ``store_path``, begun from the log if it is new; return the store."""
    store_path = store_path or scratch_path(spark, "message-store")
    landing = read_landing(spark, tb.table_path(data_dir, tb.LANDING))
    merged = dlv.upsert_messages(store_path, tb.raw_events(spark, data_dir), landing)
    return merged.select("message_id", "source", *dlv.RAW_ROW)


# ---- marts ---------------------------------------------------------------------


def _mart_window(spark: SparkSession, data_dir: str):
    path = tb.table_path(data_dir, tb.EVENTS)
    end, days = tb.whole_log_window(spark, path)
    return path, end, days


def build_user_mart_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The user mart over a window covering the whole log, written as a snapshot."""
    path, end, days = _mart_window(spark, data_dir)
    out_root = out_root or scratch_path(spark, "marts")
    return marts.build_mart(spark, "users", path, tb.cities(spark, data_dir), end, days, None, out_root)


def build_zone_mart_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The zone mart over a window covering the whole log, written as a sorted snapshot."""
    path, end, days = _mart_window(spark, data_dir)
    out_root = out_root or scratch_path(spark, "marts")
    return marts.build_mart(spark, "zones", path, tb.cities(spark, data_dir), end, days, None, out_root)


def build_friend_mart_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Friend recommendations over a window covering the whole log, written as a snapshot."""
    path, end, days = _mart_window(spark, data_dir)
    out_root = out_root or scratch_path(spark, "marts")
    return marts.build_mart(
        spark, "friends", path, tb.cities(spark, data_dir), end, days, tb.next_midnight(end), out_root
    )


def refresh_marts_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The daily run for the log's last day (30-day window): three snapshots and their row counts."""
    path = tb.table_path(data_dir, tb.EVENTS)
    end, _ = tb.whole_log_window(spark, path)
    out_root = out_root or scratch_path(spark, "marts")
    return marts.refresh_marts(
        spark, path, tb.cities(spark, data_dir), end, 30, tb.next_midnight(end), out_root
    )


def backfill_marts_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Daily runs for the log's last three days (30-day windows)."""
    path = tb.table_path(data_dir, tb.EVENTS)
    end, _ = tb.whole_log_window(spark, path)
    out_root = out_root or scratch_path(spark, "marts")
    return marts.backfill_marts(
        spark, path, tb.cities(spark, data_dir), end - dt.timedelta(days=2), end, 30, None, out_root
    )


def user_mart_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes between the user marts of the log's last day and the day before (30-day windows)."""
    path = tb.table_path(data_dir, tb.EVENTS)
    end, _ = tb.whole_log_window(spark, path)
    cities = tb.cities(spark, data_dir)
    old = marts.build_mart(spark, "users", path, cities, end - dt.timedelta(days=1), 30)
    new = marts.build_mart(spark, "users", path, cities, end, 30)
    return marts.user_mart_changes(old, new)


def recommendation_zone_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended pairs and users per zone, cross-city pairs under NULL."""
    return marts.recommendation_zone_summary(build_friend_mart_report(spark, data_dir))


# ---- approximate and learned ------------------------------------------------------


def approx_zone_reach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per (week, city), exact for small groups."""
    placed = zn.placed_events(tb.EventLayer.whole_log(spark, data_dir).counted)
    placed = materialize(placed.select("week", "zone_id", "user_id"), "placed-users")
    return sk.distinct_estimate(placed, ["week", "zone_id"], "user_id", "active_users_est")


def approx_channel_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct subscribers and subscriber cities per channel."""
    ev = materialize(tb.events(spark, data_dir), "canonical-events")
    subs = soc.subscriptions(ev)
    positions = soc.last_position(ev, tb.cities(spark, data_dir))
    placed = subs.join(positions.select("user_id", "city_name"), "user_id", "left")
    users = sk.distinct_estimate(subs, ["channel"], "user_id", "subscribers_est")
    cities = sk.distinct_estimate(placed, ["channel"], "city_name", "cities_est")
    return users.join(cities, "channel").select("channel", "subscribers_est", "cities_est")


def approx_stay_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of visit length per city."""
    return sk.stay_quantiles(mob.stay_durations(_visits(spark, data_dir)))


def approx_friend_candidates_report(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Non-contact co-subscriber pairs within the radius by the lighter spatial join."""
    ev = materialize(tb.events(spark, data_dir), "canonical-events")
    positions = soc.last_position(ev, tb.cities(spark, data_dir))
    return soc.fast_friend_candidates(soc.subscriptions(ev), positions, soc.contacts(ev), radius_km)


def activity_hotspots_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense clusters of message positions inside each city."""
    from geomarts.operators.clustering import activity_hotspots

    msgs = tb.events(spark, data_dir).where(F.col("event_type") == "message")
    placed = plc.nearest_city(can.dedup_messages(msgs), tb.cities(spark, data_dir))
    return activity_hotspots(placed.where(F.col("city_id").isNotNull()))


def next_city_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed next-city probabilities learned from observed moves."""
    return mob.next_city_model(_visits(spark, data_dir))


def home_city_inference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A likely home city for users without a visit longer than 27 days."""
    return mob.inferred_home(mob.stay_durations(_visits(spark, data_dir)))


def rolling_city_reach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day: distinct users active that day and over the 7 days ending it."""
    return zn.rolling_city_reach(zn.placed_events(tb.EventLayer.whole_log(spark, data_dir).counted))


def user_message_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: gaps between consecutive located messages, in bands, and the longest."""
    return mob.user_message_gaps(_located(spark, data_dir))
