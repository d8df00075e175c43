"""Jobs that change stored tables in place: what they rewrite, what they leave, and how they go on after a stop.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geomarts.operators import erasure, located
from geomarts.operators.canonical import canonical_events
from geomarts.operators.delivery import stage_events
from geomarts.sources.cities import load_cities, read_city_file
from tests.golden import CITY_CSV, EVENTS, raw_frame

SYDNEY, MELBOURNE, PERTH = (-33.865, 151.2094), (-37.8136, 144.9631), (-31.95, 115.86)


@pytest.fixture
def cities(spark, tmp_path):
    path = tmp_path / "cities.csv"
    path.write_text(CITY_CSV)
    return load_cities(read_city_file(spark, str(path)))


def _files(root) -> dict[str, int]:
    """Data files under a folder with the time each was written."""
    found = {}
    for folder, _, names in os.walk(root):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def _message(eid, user, when, at, to=None):
    return (eid, "message", user, when, to, None, *(at or (None, None)))


def _reaction(user, when):
    return (None, "reaction", user, when, None, None, None, None)


LOG = [
    _message(1, 7, "2024-09-01 10:00", SYDNEY), _reaction(7, "2024-09-01 11:00"), _reaction(7, "2024-11-02 11:00"),
    _message(2, 8, "2024-09-01 10:00", PERTH), _reaction(8, "2024-09-01 12:00"), _reaction(9, "2024-09-01 12:00"),
    _message(3, 7, "2024-12-01 10:00", PERTH), _reaction(7, "2024-12-01 11:00"),
]


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_a_corrected_message_moves_the_events_that_took_over_its_city(spark, cities, tmp_path):
    layer, staged = str(tmp_path / "layer"), str(tmp_path / "staged")
    log = raw_frame(spark, LOG)
    stage_events(log, staged)
    located.write_located(located.located_events(canonical_events(log), cities), layer)
    before = _files(layer)

    # The day again: message 1 now in Melbourne, message 2 withdrawn.
    again = [_message(1, 7, "2024-09-01 10:00", MELBOURNE), *LOG[1:2], *LOG[4:6]]
    landing = raw_frame(spark, again)
    assert located.update_located(spark, layer, staged, landing, cities) > 0
    found = located.read_located(spark, layer)
    assert _rows(found) == _rows(located.located_events(canonical_events(spark.read.parquet(staged).select(*log.columns)), cities))
    assert found.where("city_name = 'Melbourne' AND imputed").count() == 2
    assert found.where("user_id = 8 AND city_id IS NULL").count() == 1
    # December's rows in Perth took nothing over from these messages.
    kept = [f for f in before if "city_id=4" in f and "month=2024-12" in f]
    after = _files(layer)
    assert kept and all(after.get(f) == before[f] for f in kept)

    assert located.update_located(spark, layer, staged, landing, cities) == 0
    assert _files(layer) == after


def test_an_update_that_broke_off_is_completed(spark, cities, tmp_path, monkeypatch):
    layer, staged = str(tmp_path / "layer"), str(tmp_path / "staged")
    log = raw_frame(spark, LOG)
    stage_events(log, staged)
    located.write_located(located.located_events(canonical_events(log), cities), layer)
    landing = raw_frame(spark, [_message(1, 7, "2024-09-01 10:00", MELBOURNE), *LOG[1:2], *LOG[3:6]])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        # Only some folders are written before the stop.
        whole = located.write_located
        broken.setattr(located, "write_located", lambda rows, path: whole(rows.where("city_id = 2"), path))
        broken.setattr(located, "stage_events", stop)
        with pytest.raises(RuntimeError):
            located.update_located(spark, layer, staged, landing, cities)
    located.update_located(spark, layer, staged, landing, cities)
    rebuilt = located.located_events(canonical_events(spark.read.parquet(staged).select(*log.columns)), cities)
    assert _rows(located.read_located(spark, layer)) == _rows(rebuilt)


def test_erasing_rewrites_only_days_that_name_the_user(spark, tmp_path):
    path, journal = str(tmp_path / "log"), str(tmp_path / "journal")
    log = raw_frame(spark, [*EVENTS, EVENTS[4]])
    stage_events(log, path)
    before = _files(path)
    # User 9 only receives messages; 5 is alone on no day, 1 is alone on the second of September.
    assert erasure.erase_users(spark, path, [], journal) == 0
    assert erasure.erase_users(spark, path, [12345], journal) == 0
    assert _files(path) == before
    assert erasure.erase_users(spark, path, [1, 9], journal) == 5
    left = spark.read.parquet(path).select(*log.columns)
    assert _rows(left) == _rows(log.where(~erasure.names_any([1, 9])))
    assert left.where("date = '2024-09-02'").count() == 0
    after = _files(path)
    assert all(after[f] == t for f, t in before.items() if "2024-09-03" in f)
    assert erasure.erase_users(spark, path, [1, 9], journal) == 0
    assert _files(path) == after


def test_erasing_restores_a_day_lost_by_a_stop(spark, tmp_path, monkeypatch):
    path, journal = str(tmp_path / "log"), str(tmp_path / "journal")
    log = raw_frame(spark)
    stage_events(log, path)

    def lose_a_day(rows, where):
        # As if the run had stopped after the old folder went and before the new one came.
        os.rename(f"{where}/date=2024-10-01", str(tmp_path / "lost"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(erasure, "_replace_days", lose_a_day)
        with pytest.raises(RuntimeError):
            erasure.erase_users(spark, path, [3], journal)
    erasure.erase_users(spark, path, [3], journal)
    assert _rows(spark.read.parquet(path).select(*log.columns)) == _rows(log.where(~erasure.names_any([3])))
