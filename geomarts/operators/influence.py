"""Influence of users: whose messages are liked by people who are widely liked themselves."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.canonical import canonical_events
from geomarts.session import materialize, release, written_mark

DAMPING = 0.85
# Rows of the likes that one task passes influence along.
TASK_ROWS = 1_000_000


def likes(raw: DataFrame) -> DataFrame:
    """How many messages of ``author`` each ``fan`` likes, as ``messages``; own messages don't count.

    A message belongs to the sender of its earliest copy that names one; likes of messages
    without an author are left out.
    """
    events = canonical_events(raw)
    messages = events.where("event_type = 'message' AND message_id IS NOT NULL AND user_id IS NOT NULL")
    authors = messages.groupBy("message_id").agg(F.min(F.struct("ts", "date", "user_id")).alias("first"))
    liked = canonical_events(raw.where(F.col("event.reaction_type") == "like")).where("event_type = 'reaction'")
    liked = liked.where("message_id IS NOT NULL AND user_id IS NOT NULL").select("message_id", F.col("user_id").alias("fan")).distinct()
    both = liked.join(authors.select("message_id", F.col("first.user_id").alias("author")), "message_id")
    return both.where("fan <> author").groupBy("fan", "author").agg(F.count(F.lit(1)).alias("messages"))


def influence(likes: DataFrame, error: float = 0.001) -> DataFrame:
    """PageRank over likes: ``user_id``, ``influence`` (adding up to 1) and ``fans``.

    A user passes on 85 % of their influence to those they like, by the number of messages,
    or to everyone alike if they like nobody. Each round changes the total by at most 85 % of
    the change before, so the changes still to come are bounded by the last one, and every
    user has at least 0.15 / N. It stops once that proves each value right to ``error`` of itself.

    The likes are kept by fan, and the influence of users is brought to them in each round. Joins
    are merges, since a broadcast would take the users through the driver round after round.
    """
    spark = likes.sparkSession
    outset = written_mark()
    given = likes.groupBy("fan").agg(F.sum("messages").alias("given"))
    shares = likes.join(given, "fan").select(
        F.col("fan").alias("user_id"), "author", (F.col("messages") / F.col("given")).alias("share")
    )
    shares = materialize(shares, "influence-shares")
    fans = shares.groupBy(F.col("author").alias("user_id")).agg(F.count(F.lit(1)).alias("fans"))
    users = fans.withColumn("likes", F.lit(False)).unionByName(
        shares.select("user_id").distinct().select("user_id", F.lit(0).cast("bigint").alias("fans"), F.lit(True).alias("likes"))
    )
    users = users.groupBy("user_id").agg(F.max("fans").alias("fans"), F.max("likes").alias("likes"))
    users = materialize(users, "influence-users")
    n = users.count()
    if not n:
        return users.select("user_id", F.lit(0.0).alias("influence"), "fans")
    ranks = users.withColumn("rank", F.lit(1.0 / n))
    idle = users.where("not likes").count() / n
    mark = written_mark()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(shares.count() / TASK_ROWS))
    by_fan = shares.repartition(tasks, "user_id").sortWithinPartitions("user_id").persist()
    while True:
        passed = by_fan.join(ranks.select("user_id", "rank").hint("merge"), "user_id").groupBy(F.col("author").alias("user_id")).agg(
            F.sum(F.col("rank") * F.col("share")).alias("received")
        )
        rank = F.lit((1 - DAMPING + DAMPING * idle) / n) + DAMPING * F.coalesce("received", F.lit(0.0))
        ranks = ranks.withColumnRenamed("rank", "before").join(passed.hint("merge"), "user_id", "left").withColumn("rank", rank)
        ranks = materialize(ranks.select("user_id", "fans", "likes", "rank", "before"), "influence-ranks")
        change, idle = ranks.agg(
            F.sum(F.abs(F.col("rank") - F.col("before"))), F.coalesce(F.sum(F.when(~F.col("likes"), F.col("rank"))), F.lit(0.0))
        ).first()
        release(spark, mark, keep=1)
        ranks = ranks.drop("before")
        if change * DAMPING / (1 - DAMPING) <= error * (1 - DAMPING) / n:
            break
    by_fan.unpersist()
    release(spark, outset, keep=1)
    return ranks.select("user_id", F.col("rank").alias("influence"), "fans")
