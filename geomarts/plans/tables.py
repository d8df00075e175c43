"""Where the jobs find their input tables, and the frames every job starts from."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators.canonical import canonical_events, counted_events, dedup_messages
from geomarts.operators.mobility import located_messages
from geomarts.operators.placement import nearest_city
from geomarts.session import remove_own_folder, scratch_path, spread
from geomarts.sources.cities import load_cities, read_city_file
from geomarts.sources.events import read_events, scan_date_window, window_bounds

EVENTS = "geo_events"
CITIES = "geo_cities"
LANDING = "event_landing"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, EVENTS))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical events of the whole log."""
    return canonical_events(spread(raw_events(spark, data_dir)))


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, usable cities."""
    return load_cities(read_city_file(spark, table_path(data_dir, CITIES)))


class EventLayer:
    """Canonical events placed in their nearest city, written once and shared.

    ``placed`` holds every canonical row of the selected log (the whole log, or
    one window of day partitions) with ``city_id``, ``city_name``, ``timezone``
    and ``dist_km``. It is computed once, written to the shared folder and read
    back, so the parsing and the distance to every city centre are paid once
    however many reports branch off it (the bucketed scans alone read their
    input from several branches). ``write_once=False`` keeps it lazy for
    callers that read it through one plain branch.
    """

    def __init__(self, raw: DataFrame, cities_df: DataFrame, write_once: bool = True, placed: DataFrame | None = None):
        self.raw = raw
        if placed is not None:
            self.__dict__["placed"] = placed
        self.cities = cities_df
        self.write_once = write_once
        self._written: list[str] = []

    @classmethod
    def whole_log(cls, spark: SparkSession, data_dir: str) -> EventLayer:
        return cls(raw_events(spark, data_dir), cities(spark, data_dir))

    @classmethod
    def window(
        cls,
        spark: SparkSession,
        events_path: str,
        cities_df: DataFrame,
        end_date,
        days: int,
        write_once: bool = True,
    ) -> EventLayer:
        return cls(scan_date_window(spark, events_path, end_date, days), cities_df, write_once)

    def part(self, end_date, days: int) -> EventLayer:
        """The layer of a shorter window, which shares this one's placed events."""
        lo, hi = window_bounds(end_date, days)
        inside = F.col("date").between(F.lit(lo), F.lit(hi))
        return EventLayer(self.raw.where(inside), self.cities, self.write_once, self.placed.where(inside))

    @cached_property
    def placed(self) -> DataFrame:
        events = canonical_events(spread(self.raw))
        return self._once(nearest_city(events, self.cities), "placed-events")

    def _once(self, rows: DataFrame, name: str) -> DataFrame:
        if not self.write_once:
            return rows
        path = scratch_path(rows.sparkSession, name)
        rows.write.mode("errorifexists").parquet(path)
        self._written.append(path)
        return rows.sparkSession.read.parquet(path)

    @cached_property
    def messages(self) -> DataFrame:
        """The placed messages, one per id, written once: every report branches off them."""
        return self._once(dedup_messages(self.placed), "placed-messages")

    def release(self) -> None:
        """Remove the layer's written folders once nothing reads them any more."""
        spark = self.raw.sparkSession
        for path in self._written:
            remove_own_folder(spark, path)
        self._written.clear()
        for name in ("placed", "messages", "counted", "located"):
            self.__dict__.pop(name, None)

    @cached_property
    def counted(self) -> DataFrame:
        """Messages one per id, other types every row, each with its own nearest city."""
        return counted_events(self.placed, self.messages)

    @cached_property
    def located(self) -> DataFrame:
        """Messages, one per id, with a city of their own and a user."""
        return located_messages(self.messages, messages_unique=True)


def whole_log_window(spark: SparkSession, events_path: str) -> tuple[dt.date, int]:
    """End date and length in days of a window covering every day partition of the log."""
    row = spark.read.parquet(events_path).agg(F.min("date"), F.max("date")).first()
    lo, hi = row[0], row[1]
    if lo is None:
        return dt.date.today(), 1
    return hi, (hi - lo).days + 1


def next_midnight(day: dt.date) -> dt.datetime:
    """The processing time of a daily run for ``day``: midnight after it."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
