"""A cleaned event layer, each event with its city and local time, kept up to date from deliveries.

The layer is stored in folders by city and month of delivery. An update derives which events a
delivery can change: those of the days it replaces, messages that also have a copy there,
and events that took over the city of such a message. Only these are placed anew, and only
folders whose rows differ afterwards are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.timezones import utc_to_local, with_city_zones
from geomarts.operators.canonical import (
    CANONICAL_COLUMNS,
    canonical_events,
    counted_events,
    dedup_messages,
    month_start,
)
from geomarts.operators.delivery import stage_events
from geomarts.operators.placement import impute_location, nearest_city
from geomarts.session import materialize, release, written_mark

LOCATED_COLUMNS = (*CANONICAL_COLUMNS, "city_id", "city_name", "imputed", "local_time")
FOLDERS = ("city_id", "month")


def _settled(placed: DataFrame) -> DataFrame:
    """Fill in missing cities from each user's latest located message and add the city's wall-clock time.

    ``placed`` holds messages one per id. Other columns than the layer's are kept.
    """
    extra = [c for c in placed.columns if c not in (*LOCATED_COLUMNS, "timezone", "dist_km")]
    filled = impute_location(placed, messages_unique=True)
    return filled.withColumn("local_time", utc_to_local(F.col("ts"), F.col("timezone"))).select(*LOCATED_COLUMNS, *extra)


def located_events(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Every event with its own or taken-over city and local time; messages one per id.

    ``events`` are canonical. Events left without a city stay, with null ``city_id``,
    ``city_name`` and ``local_time``.
    """
    placed = nearest_city(counted_events(events), with_city_zones(cities))
    return _settled(materialize(placed, "located-placed"))


def write_located(rows: DataFrame, path: str) -> None:
    """Write rows into the layer, replacing the folders that they belong to."""
    if "month" not in rows.columns:
        rows = _in_folders(rows)
    rows.repartition(*FOLDERS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *FOLDERS
    ).parquet(path)


def read_located(spark: SparkSession, path: str) -> DataFrame:
    """The layer's rows. A folder that lost all its rows holds one without an event type, which is left out."""
    rows = spark.read.parquet(path).where(F.col("event_type").isNotNull())
    return rows.withColumn("city_id", F.col("city_id").cast("bigint")).select(*LOCATED_COLUMNS)


def _in_folders(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", month_start(F.col("date")))


def _copies(staged: DataFrame, landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All copies of the messages that have one in the landing's days, before and after staging."""
    days = landing.select("date").distinct()
    old, new = canonical_events(staged), canonical_events(landing)
    messages = (F.col("event_type") == "message") & F.col("message_id").isNotNull()
    ids = old.join(F.broadcast(days), "date", "left_semi").where(messages).select("message_id")
    ids = ids.union(new.where(messages).select("message_id")).distinct()
    before = materialize(old.where(messages).join(ids, "message_id", "left_semi").select(*CANONICAL_COLUMNS), "located-copies")
    after = before.join(F.broadcast(days), "date", "left_anti").select(*CANONICAL_COLUMNS)
    return before, after.unionByName(new.where(messages).select(*CANONICAL_COLUMNS))


def update_located(spark: SparkSession, path: str, staged_path: str, landing: DataFrame, cities: DataFrame) -> int:
    """Bring the layer at ``path`` up to date from a landing, then stage the landing at ``staged_path``.

    ``staged_path`` holds the raw rows, in folders by delivery day, that the layer was made of.
    Afterwards the layer equals one built anew from the staged rows. The raw rows are
    replaced last: a run that broke off finds the same changes again and completes them.
    Taking in a landing twice changes nothing. Returns the number of layer folders written.
    """
    mark = written_mark()
    zoned = with_city_zones(cities)
    staged = spark.read.parquet(staged_path)
    days = materialize(landing.select("date").distinct(), "located-days")
    before, after = _copies(staged, landing)
    ids = materialize(before.select("message_id").union(after.select("message_id")).distinct(), "located-ids")

    # Rows that the delivery supplies or decides, placed by their own coordinates.
    others = canonical_events(landing).where("event_type <> 'message'")
    fresh = materialize(nearest_city(dedup_messages(after).unionByName(others), zoned), "located-fresh")

    # Located messages that are gone, new or elsewhere, and from when on each user's events may follow them.
    def anchors(messages: DataFrame) -> DataFrame:
        return messages.where("user_id is not null and city_id is not null").select("user_id", "ts", "message_id", "city_id")

    was = anchors(nearest_city(dedup_messages(before), zoned)).withColumn("now", F.lit(-1))
    now = anchors(fresh.where("event_type = 'message'")).withColumn("now", F.lit(1))
    moved = was.unionByName(now).groupBy("user_id", "ts", "message_id", "city_id").agg(F.sum("now").alias("n")).where("n <> 0")
    since = materialize(moved.groupBy("user_id").agg(F.min("ts").alias("since")), "located-since")

    layer = read_located(spark, path)
    replaced_day = F.col("date").isin([r.date for r in days.collect()]) & (F.col("event_type") != "message")
    flagged = layer.join(ids.withColumn("known", F.lit(True)), "message_id", "left").join(since, "user_id", "left")
    gone = replaced_day | ((F.col("event_type") == "message") & F.col("known").isNotNull())
    own_city = F.col("city_id").isNotNull() & ~F.col("imputed")
    flagged = flagged.withColumn("gone", gone).withColumn("own", own_city)
    follows = ~F.col("gone") & ~F.col("own") & (F.col("ts") >= F.col("since"))
    touched = materialize(flagged.where(F.col("gone") | follows).select(*LOCATED_COLUMNS, "gone"), "located-touched")

    # The touched rows anew. A run that broke off may have left a row in two folders, so messages are told
    # apart by their id here, and other events, which may repeat, come from the raw rows.
    messages = touched.where("NOT gone AND event_type = 'message'").dropDuplicates(["message_id"])
    repeats = canonical_events(staged).where("event_type <> 'message' AND (lat IS NULL OR lon IS NULL)")
    repeats = repeats.join(F.broadcast(days), "date", "left_anti").join(since, "user_id").where("ts >= since")
    again = messages.select(*CANONICAL_COLUMNS).unionByName(repeats.select(*CANONICAL_COLUMNS))
    bare = {"city_id": "bigint", "city_name": "string", "timezone": "string", "dist_km": "double"}
    again = again.withColumns({c: F.lit(None).cast(t) for c, t in bare.items()})
    again = fresh.select(*again.columns).unionByName(again)
    needing = again.where("city_id is null and user_id is not null").select("user_id").distinct()
    lending = layer.where(own_city & (F.col("event_type") == "message")).join(ids, "message_id", "left_anti")
    lending = lending.join(needing, "user_id", "left_semi").join(
        F.broadcast(zoned.select("city_id", "timezone")), "city_id", "left"
    ).withColumn("dist_km", F.lit(None).cast("double"))
    both = again.withColumn("lends", F.lit(False)).unionByName(lending.select(*again.columns, F.lit(True).alias("lends")))
    settled = _settled(materialize(both, "located-again")).where(~F.col("lends")).select(*LOCATED_COLUMNS)
    settled = materialize(settled, "located-settled")

    # Folders whose rows differ, compared with repeats.
    counts = touched.select(*LOCATED_COLUMNS, F.lit(-1).alias("n")).unionByName(settled.withColumn("n", F.lit(1)))
    changed = counts.groupBy(*LOCATED_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
    changed = materialize(_in_folders(changed).select(*FOLDERS).distinct(), "located-changed")
    folders = changed.count()
    if folders:
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in FOLDERS]
        kept = flagged.where(~F.coalesce(F.col("gone") | follows, F.lit(False))).select(*LOCATED_COLUMNS)
        rows = _in_folders(kept.unionByName(settled)).alias("a").join(changed.alias("b"), same, "left_semi")
        types = {field.name: field.dataType for field in layer.schema}
        markers = changed.withColumns({c: F.lit(None).cast(types[c]) for c in LOCATED_COLUMNS if c not in FOLDERS})
        # Written aside first: the layer is read and replaced.
        write_located(materialize(rows.unionByName(markers), "located-rows"), path)
    stage_events(landing, staged_path)
    release(spark, mark)
    return folders
