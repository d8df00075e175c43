"""Audience segments: users grouped by where they live, how they travel and what they follow."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, HashingTF, Normalizer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import unit_xyz_km
from geomarts.session import materialize

SEED = 7
# Channels are hashed to so many columns and reduced to a few interests.
CHANNEL_COLUMNS, INTERESTS = 256, 3


def user_features(stays: DataFrame, cities: DataFrame, subs: DataFrame) -> DataFrame:
    """Per user with a located message: the city of most days, travel, and channels followed.

    ``lives_in`` is the city with the most days of stay, ties to the latest; ``moves`` counts
    arrivals after the first city, ``away`` is the share of days spent elsewhere.
    """
    per_city = stays.groupBy("user_id", "city_id", "city_name").agg(
        F.sum("stay_days").alias("days"), F.max("visit_no").alias("last"), F.count(F.lit(1)).alias("visits")
    )
    users = per_city.groupBy("user_id").agg(
        F.max_by(F.struct("city_id", "city_name", "days"), F.struct("days", "last")).alias("home"),
        F.sum("days").alias("total"), (F.sum("visits") - 1).alias("moves"), F.count(F.lit(1)).alias("cities"),
    )
    followed = subs.groupBy("user_id").agg(F.array_sort(F.collect_set(F.col("channel").cast("string"))).alias("channels"))
    away = F.when(F.col("total") > 0, 1 - F.col("home.days") / F.col("total")).otherwise(0.0)
    users = users.select(
        "user_id", F.col("home.city_id").alias("city_id"), F.col("home.city_name").alias("lives_in"), "moves", "cities", away.alias("away")
    )
    centres = cities.select("city_id", *[c.alias(n) for c, n in zip(unit_xyz_km(F.col("city_lat"), F.col("city_lon")), "xyz")])
    found = users.join(F.broadcast(centres), "city_id").join(followed, "user_id", "left")
    return found.withColumn("channels", F.coalesce("channels", F.array().cast("array<string>")))


def _clustered(features: DataFrame, most: int) -> DataFrame:
    """Add ``cluster``: k-means over equally weighted features, with the number of clusters that parts them best."""
    logged = features.withColumns({"log_moves": F.log1p("moves"), "log_follows": F.log1p(F.size("channels"))})
    prepared = Pipeline(stages=[
        HashingTF(inputCol="channels", outputCol="hashed", numFeatures=CHANNEL_COLUMNS, binary=True),
        Normalizer(inputCol="hashed", outputCol="direction"),
        PCA(k=INTERESTS, inputCol="direction", outputCol="interests"),
        VectorAssembler(inputCols=["x", "y", "z", "log_moves", "away", "log_follows", "interests"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
    ]).fit(logged).transform(logged)
    prepared = materialize(prepared.select("user_id", "features").orderBy("user_id"), "segment-features")
    score, best = ClusteringEvaluator(predictionCol="cluster"), None
    for k in range(2, most + 1):
        found = KMeans(k=k, seed=SEED, predictionCol="cluster").fit(prepared).transform(prepared)
        if found.select("cluster").distinct().count() < 2:
            break
        quality = score.evaluate(found)
        if best is None or quality > best[0]:
            best = quality, found
    clusters = best[1] if best else prepared.withColumn("cluster", F.lit(0))
    return features.join(clusters.select("user_id", "cluster"), "user_id")


def audience_segments(stays: DataFrame, cities: DataFrame, subs: DataFrame, most: int = 8) -> DataFrame:
    """The segment of every user with a located message, and what sets the segment apart.

    ``segment`` counts from 1 for the largest; ``users``, ``share`` (of all users), ``mean_moves``,
    ``mean_away`` (share of days away from the main city) and ``top_cities`` describe it, and
    ``top_channels`` lists the channels its users follow most beyond what all users do.
    """
    features = materialize(user_features(stays, cities, subs), "segment-users")
    columns = ["user_id", "segment", "lives_in", "users", "share", "mean_moves", "mean_away", "top_cities", "top_channels"]
    if features.limit(3).count() < 3:
        clustered = features.withColumn("cluster", F.lit(0))
    else:
        clustered = _clustered(features, most)
    clustered = materialize(clustered, "segment-clusters")
    total = features.count()

    def leading(rows: DataFrame, name: str, order, to: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("cluster").orderBy(*order))
        first = rows.withColumn("place", place).where("place <= 3").groupBy("cluster")
        return first.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", name))), lambda c: c[name]).alias(to))

    profiles = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("users"), F.avg("moves").alias("mean_moves"), F.avg("away").alias("mean_away"), F.min("user_id").alias("first")
    )
    homes = clustered.groupBy("cluster", "lives_in").agg(F.count(F.lit(1)).alias("n"))
    follows = clustered.select("cluster", F.explode("channels").alias("channel")).groupBy("cluster", "channel").agg(F.count(F.lit(1)).alias("n"))
    everywhere = F.sum("n").over(Window.partitionBy("channel")) / total
    beyond = follows.withColumn("everywhere", everywhere).join(profiles.select("cluster", "users"), "cluster")
    beyond = beyond.withColumn("beyond", F.col("n") / F.col("users") - F.col("everywhere")).where("beyond > 0")
    profiles = profiles.join(leading(homes, "lives_in", [F.desc("n"), "lives_in"], "top_cities"), "cluster", "left")
    profiles = profiles.join(leading(beyond, "channel", [F.desc("beyond"), "channel"], "top_channels"), "cluster", "left")
    # A handful of rows, one per segment.
    number = F.row_number().over(Window.orderBy(F.desc("users"), "first"))
    profiles = profiles.withColumn("segment", number).withColumn("share", F.col("users") / F.lit(max(total, 1)))
    profiles = profiles.withColumn("top_channels", F.coalesce("top_channels", F.array().cast("array<string>")))
    return clustered.join(F.broadcast(profiles), "cluster").select(*columns)
