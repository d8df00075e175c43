"""Time-zone handling for city wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_zone(name: Column) -> Column:
    """``name`` when the JVM knows it as a time zone, else NULL (never an error).

    Evaluated on executors with the same zone database that ``convert_timezone``
    uses, so a name that passes here cannot fail the conversion later.
    """
    known = F.call_function("try_reflect", F.lit("java.time.ZoneId"), F.lit("of"), name)
    return F.when(known.isNotNull(), name)


def city_zone(timezone: Column, city_name: Column) -> Column:
    """The zone a city's events are shown in.

    The city file's ``timezone`` when it is a valid zone; when it is missing, the
    name ``Australia/<city_name>`` if that is a valid zone; otherwise NULL.
    """
    fallback = valid_zone(F.concat(F.lit("Australia/"), city_name))
    return F.when(timezone.isNotNull(), valid_zone(timezone)).otherwise(fallback)


def with_city_zones(cities: DataFrame) -> DataFrame:
    """The city table with ``timezone`` settled by :func:`city_zone`.

    Events placed in these cities carry a zone that needs no further check, so
    names are looked up once per city instead of once per event.
    """
    return cities.withColumn("timezone", city_zone(F.col("timezone"), F.col("city_name")))


def utc_to_local(ts: Column, zone: Column) -> Column:
    """Wall-clock time in ``zone`` of a UTC ``timestamp_ntz``; NULL when the zone is."""
    return F.when(zone.isNotNull(), F.convert_timezone(F.lit("UTC"), zone, ts))
