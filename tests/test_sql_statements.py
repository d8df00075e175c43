"""Every report equals its plain SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from geomarts.plans import insights as ins
from geomarts.plans import queries as q
from geomarts.plans import statements as sql

CASES = {
    "load_cities": (q.load_cities_report, sql.LOAD_CITIES_SQL),
    "canonical_events": (q.canonical_events_report, sql.CANONICAL_EVENTS_SQL),
    "scan_date_window": (q.scan_date_window_report, sql.SCAN_DATE_WINDOW_SQL),
    "dedup_messages": (q.dedup_messages_report, sql.DEDUP_MESSAGES_SQL),
    "period_buckets": (q.period_buckets_report, sql.PERIOD_BUCKETS_SQL),
    "late_arrivals": (q.late_arrivals_report, sql.LATE_ARRIVALS_SQL),
    "nearest_city": (q.nearest_city_report, sql.NEAREST_CITY_SQL),
    "city_distances": (q.city_distances_report, sql.CITY_DISTANCES_SQL),
    "impute_location": (q.impute_location_report, sql.IMPUTE_LOCATION_SQL),
    "event_local_time": (q.event_local_time_report, sql.EVENT_LOCAL_TIME_SQL),
    "unlocated_events": (q.unlocated_events_report, sql.UNLOCATED_EVENTS_SQL),
    "closest_approach": (q.closest_approach_report, sql.CLOSEST_APPROACH_SQL),
    "actual_city": (q.actual_city_report, sql.ACTUAL_CITY_SQL),
    "city_visits": (q.city_visits_report, sql.CITY_VISITS_SQL),
    "stay_durations": (q.stay_durations_report, sql.STAY_DURATIONS_SQL),
    "home_city": (q.home_city_report, sql.HOME_CITY_SQL),
    "travel_count": (q.travel_count_report, sql.TRAVEL_COUNT_SQL),
    "travel_array": (q.travel_array_report, sql.TRAVEL_ARRAY_SQL),
    "travel_frequency": (q.travel_frequency_report, sql.TRAVEL_FREQUENCY_SQL),
    "top_destinations": (q.top_destinations_report, sql.TOP_DESTINATIONS_SQL),
    "travel_flows": (q.travel_flows_report, sql.TRAVEL_FLOWS_SQL),
    "relocated_users": (q.relocated_users_report, sql.RELOCATED_USERS_SQL),
    "city_population": (q.city_population_report, sql.CITY_POPULATION_SQL),
    "registrations": (q.registrations_report, sql.REGISTRATIONS_SQL),
    "zone_messages": (q.zone_messages_report, sql.ZONE_MESSAGES_SQL),
    "zone_reactions": (q.zone_reactions_report, sql.ZONE_REACTIONS_SQL),
    "zone_subscriptions": (q.zone_subscriptions_report, sql.ZONE_SUBSCRIPTIONS_SQL),
    "zone_registrations": (q.zone_registrations_report, sql.ZONE_REGISTRATIONS_SQL),
    "top_activity_zones": (q.top_activity_zones_report, sql.TOP_ACTIVITY_ZONES_SQL),
    "top_registration_zones": (q.top_registration_zones_report, sql.TOP_REGISTRATION_ZONES_SQL),
    "zone_weekly_reach": (q.zone_weekly_reach_report, sql.ZONE_WEEKLY_REACH_SQL),
    "local_hour_activity": (q.local_hour_activity_report, sql.LOCAL_HOUR_ACTIVITY_SQL),
    "city_daily_activity": (q.city_daily_activity_report, sql.CITY_DAILY_ACTIVITY_SQL),
    "contact_pairs": (q.contact_pairs_report, sql.CONTACT_PAIRS_SQL),
    "co_subscribers": (q.co_subscribers_report, sql.CO_SUBSCRIBERS_SQL),
    "non_contact_pairs": (q.non_contact_pairs_report, sql.NON_CONTACT_PAIRS_SQL),
    "last_position": (q.last_position_report, sql.LAST_POSITION_SQL),
    "pair_positions": (q.pair_positions_report, sql.PAIR_POSITIONS_SQL),
    "pairs_within_radius": (q.pairs_within_radius_report, sql.PAIRS_WITHIN_RADIUS_SQL),
    "nearby_user_pairs": (q.nearby_user_pairs_report, sql.NEARBY_USER_PAIRS_SQL),
    "channel_nearby_pairs": (q.channel_nearby_pairs_report, sql.CHANNEL_NEARBY_PAIRS_SQL),
    "channel_audience": (q.channel_audience_report, sql.CHANNEL_AUDIENCE_SQL),
    "duplicate_deliveries": (q.duplicate_deliveries_report, sql.DUPLICATE_DELIVERIES_SQL),
    "redelivery_diff": (q.redelivery_diff_report, sql.REDELIVERY_DIFF_SQL),
    "build_user_mart": (q.build_user_mart_report, sql.USER_MART_SQL),
    "build_zone_mart": (q.build_zone_mart_report, sql.ZONE_MART_SQL),
    "build_friend_mart": (q.build_friend_mart_report, sql.FRIEND_MART_SQL),
    "rolling_city_reach": (q.rolling_city_reach_report, sql.ROLLING_CITY_REACH_SQL),
    "user_message_gaps": (q.user_message_gaps_report, sql.USER_MESSAGE_GAPS_SQL),
    "refresh_marts": (q.refresh_marts_report, sql.REFRESH_MARTS_SQL),
    "backfill_marts": (q.backfill_marts_report, sql.BACKFILL_MARTS_SQL),
    "user_mart_changes": (q.user_mart_changes_report, sql.USER_MART_CHANGES_SQL),
    "validate_landing": (q.validate_landing_report, sql.VALIDATE_LANDING_SQL),
    "stage_events": (q.stage_events_report, sql.STAGE_EVENTS_SQL),
    "update_located_events": (q.update_located_events_report, sql.UPDATE_LOCATED_EVENTS_SQL),
    "erase_users": (q.erase_users_report, sql.ERASE_USERS_SQL),
    "user_encounters": (ins.user_encounters_report, ins.USER_ENCOUNTERS_SQL),
    "recommend_channels": (ins.recommend_channels_report, ins.RECOMMEND_CHANNELS_SQL),
    "registration_retention": (ins.registration_retention_report, ins.REGISTRATION_RETENTION_SQL),
    "implausible_moves": (ins.implausible_moves_report, ins.IMPLAUSIBLE_MOVES_SQL),
    "anonymous_density_map": (ins.anonymous_density_map_report, ins.ANONYMOUS_DENSITY_MAP_SQL),
    "plan_channel_campaigns": (ins.plan_channel_campaigns_report, ins.PLAN_CHANNEL_CAMPAIGNS_SQL),
    "friend_recommendation_outcomes": (ins.friend_recommendation_outcomes_report, ins.FRIEND_RECOMMENDATION_OUTCOMES_SQL),
    "trending_city_words": (ins.trending_city_words_report, ins.TRENDING_CITY_WORDS_SQL),
    "next_city_model": (q.next_city_model_report, sql.NEXT_CITY_MODEL_SQL),
    "recommendation_zone_summary": (
        q.recommendation_zone_summary_report,
        sql.RECOMMENDATION_ZONE_SUMMARY_SQL,
    ),
}


def _folders(root: str) -> list[str]:
    # The small scale, plus the copy of the tables with nulls, repeated rows and keys.
    names = ["sf0.001", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(d) for d in _folders(data_root)}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_sql(spark, connections, name):
    job, statement = CASES[name]
    for folder, con in connections.items():
        df = job(spark, folder)
        cols, expected = rows_of_duck(con, statement)
        got = rows_of_spark(df)
        assert list(df.columns) == cols, folder
        assert got == expected, f"{folder}\n{diff(got, expected)}"
