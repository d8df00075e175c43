"""A hand-made event log small enough to check by hand.

Made up for the tests: five users around Sydney, Melbourne and Gold Coast in
September and October 2024. User 1 stays 28 days in Sydney (a home), user 2
exactly 27 (no home); user 1's last message falls in daylight saving; one week
spans two months; pairs lie 0.111, 0.778, 0.890 and 1.112 km apart.
"""

from __future__ import annotations

import datetime as dt

from geomarts.sources.events import RAW_EVENT_SCHEMA

CITY_CSV = """id;city;lat;lng;timezone
1;Sydney;-33,865;151,2094;Australia/Sydney
2;Melbourne;-37,8136;144,9631;Australia/Melbourne
3;Brisbane;-27,4678;153,0281;Australia/Brisbane
4;Perth;-31,9522;115,8589;Australia/Perth
5;Adelaide;-34,9289;138,6011;Australia/Adelaide
6;Gold Coast;-28,0167;153,4;Australia/Brisbane
7;Darwin;-12,4381;130,8411;Australia/Darwin
8;Hobart;-42,8806;147,325;Australia/Hobart
"""

# event_id, type, user, "YYYY-MM-DD HH:MM", message_to, channel, lat, lon
EVENTS = [
    (1, "message", 1, "2024-09-02 01:00", None, None, -33.865, 151.2094),
    (2, "message", 1, "2024-09-30 01:00", None, None, -37.8136, 144.9631),
    (3, "message", 1, "2024-10-06 01:00", 2, None, -33.865, 151.2094),
    (4, "message", 2, "2024-09-03 02:00", None, None, -33.866, 151.2094),
    (5, "message", 2, "2024-09-30 02:00", 9, None, -33.866, 151.2094),
    (6, "message", 3, "2024-10-01 03:00", 9, None, -33.873, 151.2094),
    (7, "message", 4, "2024-10-02 04:00", 9, None, -33.883, 151.2094),
    (8, "message", 5, "2024-10-02 05:00", None, None, -28.0167, 153.4),
    (9, "reaction", 2, "2024-10-01 06:00", None, None, -33.866, 151.2094),
    (10, "subscription", 1, "2024-10-01 07:00", None, 7, None, None),
    (11, "subscription", 2, "2024-10-01 08:00", None, 7, None, None),
    (12, "subscription", 3, "2024-10-01 09:00", None, 7, None, None),
    (13, "subscription", 4, "2024-10-01 10:00", None, 7, None, None),
]


def raw_rows(events=EVENTS):
    rows = []
    for eid, kind, user, ts, to, channel, lat, lon in events:
        text = ts + ":00.000000"
        event = {
            "message_id": eid if kind == "message" else None,
            "message_from": user if kind != "subscription" else None,
            "message_to": to,
            "message_ts": text if kind == "message" else None,
            "datetime": text if kind != "message" else None,
            "user": str(user) if kind == "subscription" else None,
            "subscription_channel": channel,
            "reaction_type": None,
            "message": None,
        }
        rows.append((event, kind, lat, lon, dt.date.fromisoformat(ts[:10])))
    return rows


def raw_frame(spark, events=EVENTS):
    return spark.createDataFrame(raw_rows(events), RAW_EVENT_SCHEMA)
