"""The three daily marts over one window of day partitions, and the jobs that write them.

Each mart is built from an :class:`~geomarts.plans.tables.EventLayer`: the
window is read, parsed and placed once, and the user, zone and friend marts
branch off that one written layer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import mobility as mob
from geomarts.operators import social as soc
from geomarts.operators import zones as zn
from geomarts.operators.delivery import stage_events
from geomarts.plans.tables import EventLayer
from geomarts.session import materialize, release, written_mark
from geomarts.sources.events import window_bounds
from geomarts.sources.snapshots import snapshot_path, write_snapshot

MARTS = ("users", "zones", "friends")


def user_mart(layer: EventLayer, longer_than_days: int = mob.HOME_MIN_DAYS) -> DataFrame:
    """Per user: current city, home city, travel count and list, local time of the last message."""
    stays = mob.stay_durations(mob.city_visits(layer.located))
    return mob.user_profiles(stays, longer_than_days)


def zone_mart(layer: EventLayer, impute: bool = True) -> DataFrame:
    """Per (month, week, zone): messages, reactions, subscriptions and registrations, sorted.

    Events without coordinates count in the city of the user's latest located
    message before them; ``impute`` False counts only events placed by their
    own coordinates.
    """
    return zn.zone_mart(zn.placed_events(layer.counted, impute=impute), zn.registrations(layer.located))


def friend_mart(
    layer: EventLayer,
    processed_at: dt.datetime,
    radius_km: float = soc.FRIEND_RADIUS_KM,
    symmetric: bool = True,
    tz: str | None = soc.RECOMMENDATION_ZONE,
) -> DataFrame:
    """Friend recommendations over the layer's window."""
    return soc.friend_mart(layer.placed, layer.cities, processed_at, radius_km, symmetric, tz)


def build_mart(
    spark: SparkSession,
    mart: str,
    events_path: str,
    cities: DataFrame,
    end_date,
    days: int = 30,
    processed_at: dt.datetime | None = None,
    out_root: str | None = None,
    layer: EventLayer | None = None,
    partition_by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Build one mart for the window ending ``end_date``; write its snapshot under ``out_root``.

    ``options`` go to the mart's own function, such as ``radius_km``, ``symmetric``
    and ``tz`` for friends. ``partition_by`` names columns whose values get folders
    of their own in the snapshot. Returns the mart (read back from the snapshot
    when one was written).
    """
    window_bounds(end_date, days)
    layer = layer or EventLayer.window(spark, events_path, cities, end_date, days)
    if mart == "users":
        df = user_mart(layer, **options)
    elif mart == "zones":
        df = zone_mart(layer, **options)
    elif mart == "friends":
        if processed_at is None:
            raise ValueError("the friend mart needs processed_at")
        df = friend_mart(layer, processed_at, **options)
    else:
        raise ValueError(f"unknown mart {mart!r}; expected one of {MARTS}")
    if out_root is None:
        return df
    path = snapshot_path(out_root, mart, end_date, days)
    write_snapshot(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def refresh_marts(
    spark: SparkSession,
    events_path: str,
    cities: DataFrame,
    end_date,
    days: int,
    processed_at: dt.datetime,
    out_root: str,
    layer: EventLayer | None = None,
) -> DataFrame:
    """The daily run: write the users, zones and friends snapshots of one window.

    ``days`` below 1 is rejected before anything is read or written. The window
    is read and placed once for all three marts. Each snapshot is replaced whole
    on a rerun; snapshots of other windows are left alone. Returns
    ``(mart, rows)`` counted from the written snapshots. The placed window,
    written once for the three marts, is removed when they are done. ``layer`` is the
    window where it has been placed already.
    """
    window_bounds(end_date, days)
    layer = layer or EventLayer.window(spark, events_path, cities, end_date, days)
    counts = []
    try:
        for mart in MARTS:
            written = build_mart(
                spark, mart, events_path, cities, end_date, days, processed_at, out_root, layer
            )
            counts.append((mart, written.count()))
    finally:
        layer.release()
    return spark.createDataFrame(counts, "mart string, rows bigint")


def snapshot_complete(spark: SparkSession, path: str) -> bool:
    """True when a snapshot folder was committed (Spark writes ``_SUCCESS`` last)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def backfill_marts(
    spark: SparkSession,
    events_path: str,
    cities: DataFrame,
    first_end,
    last_end,
    days: int,
    processed_at: dt.datetime | None,
    out_root: str,
) -> DataFrame:
    """Catch up daily runs: the three snapshots for every end date from ``first_end`` to ``last_end``.

    Days whose three snapshots are already committed are skipped, so a rerun
    after a stop resumes where it left off without touching finished
    snapshots. ``processed_at`` None stamps each day's friends with the
    midnight after its end date. The windows overlap, so their union is read and
    placed once. Returns ``(end_date, mart, rows)``.
    """
    ends = end_dates(first_end, last_end, days)
    paths = {(day, m): snapshot_path(out_root, m, day, days) for day in ends for m in MARTS}
    missing = [day for day in ends if not all(snapshot_complete(spark, paths[day, m]) for m in MARTS)]
    if missing:
        with windows_placed_once(spark, events_path, cities, missing, days) as union:
            for day in missing:
                stamp = processed_at or dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
                refresh_marts(spark, events_path, cities, day, days, stamp, out_root, union.part(day, days))
    rows = [(day, m, spark.read.parquet(path).count()) for (day, m), path in paths.items()]
    return spark.createDataFrame(rows, "end_date date, mart string, rows bigint")


def end_dates(first_end, last_end, days: int) -> list[dt.date]:
    """The end dates from ``first_end`` to ``last_end``; ``days`` below 1 is rejected."""
    first, last = (dt.date.fromisoformat(str(d)) for d in (first_end, last_end))
    window_bounds(first, days)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


@contextmanager
def windows_placed_once(
    spark: SparkSession, events_path: str, cities: DataFrame, ends: Sequence[dt.date], days: int
) -> Iterator[EventLayer]:
    """One layer over the union of several windows, removed when the work with it is done."""
    layer = EventLayer.window(spark, events_path, cities, max(ends), days + (max(ends) - min(ends)).days)
    try:
        yield layer
    finally:
        layer.release()


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """How many rows two tables hold, and how many of each have no equal in the other.

    Whole rows are compared, null equal to null, repeats counted. One row: ``rows_before``,
    ``rows_after``, ``removed``, ``added``.
    """
    both = old.withColumn("_side", F.lit(-1)).unionByName(new.select(*old.columns).withColumn("_side", F.lit(1)))
    per_row = both.groupBy(*old.columns).agg(
        F.count_if(F.col("_side") < 0).alias("_old"), F.count_if(F.col("_side") > 0).alias("_new")
    )
    none = F.lit(0)
    return per_row.agg(
        F.coalesce(F.sum("_old"), none).alias("rows_before"),
        F.coalesce(F.sum("_new"), none).alias("rows_after"),
        F.coalesce(F.sum(F.greatest(F.col("_old") - F.col("_new"), none)), none).alias("removed"),
        F.coalesce(F.sum(F.greatest(F.col("_new") - F.col("_old"), none)), none).alias("added"),
    )


def restate_marts(
    spark: SparkSession,
    events_path: str,
    landing: DataFrame,
    cities: DataFrame,
    first_end,
    last_end,
    days: int,
    processed_at: dt.datetime,
    out_root: str,
) -> DataFrame:
    """Stage late or corrected deliveries and rebuild every snapshot whose window they touch.

    ``events_path`` is the event layer in folders by day; only the days in ``landing`` are
    replaced there. Of the snapshots for the end dates from ``first_end`` to ``last_end``,
    those whose window holds such a day are built anew beside the old ones, compared with
    them and put in their place; the others aren't touched. After a stop, a rerun ends with
    the same snapshots; those it finds restated already count as unchanged. Returns
    ``end_date``, ``mart`` and the counts of :func:`row_changes` per rebuilt snapshot.
    """
    ends = end_dates(first_end, last_end, days)
    landed = [row.date for row in landing.select("date").distinct().collect()]
    stage_events(landing, events_path)
    touched = [end for end in ends if any(lo <= day <= hi for lo, hi in [window_bounds(end, days)] for day in landed)]
    schema = "end_date date, mart string, rows_before bigint, rows_after bigint, removed bigint, added bigint"
    if not touched:
        return spark.createDataFrame([], schema)
    report = []
    with windows_placed_once(spark, events_path, cities, touched, days) as union:
        for end in touched:
            mark = written_mark()
            layer = union.part(end, days)
            for mart in MARTS:
                new = materialize(build_mart(spark, mart, events_path, cities, end, days, processed_at, layer=layer), f"restated-{mart}")
                path = snapshot_path(out_root, mart, end, days)
                old = spark.read.parquet(path) if snapshot_complete(spark, path) else new.limit(0)
                report.append((end, mart, *row_changes(old, new).first()))
                write_snapshot(new, path)
            layer.release()
            release(spark, mark)
    return spark.createDataFrame(report, schema)


def user_mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Users added, removed, or whose current city, home city or visit count changed."""
    o = old.select(
        "user_id",
        F.col("act_city").alias("old_act_city"),
        F.col("home_city").alias("old_home_city"),
        F.col("travel_count").alias("old_travel_count"),
        F.lit(True).alias("_o"),
    )
    n = new.select(
        "user_id",
        F.col("act_city").alias("new_act_city"),
        F.col("home_city").alias("new_home_city"),
        F.col("travel_count").alias("new_travel_count"),
        F.lit(True).alias("_n"),
    )
    both = o.join(n, "user_id", "full_outer")
    same = (
        F.col("old_act_city").eqNullSafe(F.col("new_act_city"))
        & F.col("old_home_city").eqNullSafe(F.col("new_home_city"))
        & F.col("old_travel_count").eqNullSafe(F.col("new_travel_count"))
    )
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "user_id",
        "change",
        "old_act_city",
        "new_act_city",
        "old_home_city",
        "new_home_city",
        "old_travel_count",
        "new_travel_count",
    )


def recommendation_zone_summary(friends: DataFrame) -> DataFrame:
    """Per zone (NULL as its own group): unordered recommended pairs and distinct users.

    One aggregate: each row contributes both of its users, and the pair is
    counted once, from the row whose left id is the smaller.
    """
    sides = F.array(
        F.struct(F.col("user_left").alias("u"), (F.col("user_left") < F.col("user_right")).alias("first")),
        F.struct(F.col("user_right").alias("u"), F.lit(False).alias("first")),
    )
    users = friends.select("zone_id", F.explode(sides).alias("s"))
    return users.groupBy("zone_id").agg(
        F.count_if(F.col("s.first")).alias("pairs"),
        F.count_distinct("s.u").alias("users"),
    )
