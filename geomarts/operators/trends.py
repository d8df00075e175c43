"""Words that a city uses more than it did in the weeks before."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.operators.canonical import week_start

# Weeks that a week is compared with.
WEEKS_BEFORE = 4
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def weekly_words(messages: DataFrame) -> DataFrame:
    """Distinct ``week``, ``zone_id``, ``user_id`` and ``word`` of placed messages with a ``message`` text.

    A word is a run of letters, marks and digits, in lower case and composed form (NFC), so that
    an accent typed as a character of its own makes no other word. Spark has no function for
    the latter; words are composed in Arrow batches, after repeated ones are gone.
    """

    def compose(words: pd.Series) -> pd.Series:
        return words.str.normalize("NFC")

    known = messages.where("user_id IS NOT NULL AND city_id IS NOT NULL AND message IS NOT NULL")
    words = F.array_distinct(F.transform(F.regexp_extract_all("message", F.lit(WORD), F.lit(0)), F.lower))
    rows = known.select(week_start(F.col("day")).alias("week"), F.col("city_name").alias("zone_id"), "user_id", F.explode(words).alias("word"))
    return rows.distinct().withColumn("word", F.pandas_udf(compose, "string")("word")).distinct()


def trending_words(words: DataFrame, k: int = 10, min_users: int = 5) -> DataFrame:
    """The ``k`` words per zone and week whose share of users grew most surely over the four weeks before.

    ``words`` are rows of :func:`weekly_words`. A word's score is the difference between its share of the
    zone's writers this week and before, in standard errors of that difference; it needs ``min_users``
    users and a larger share than before. Equal scores go by word. Zones nobody wrote from in the four
    weeks before have no rows.

    Returns ``week``, ``zone_id``, ``rank``, ``word``, ``users``, ``users_before`` and ``score``.
    """
    number = F.datediff("week", F.lit("1970-01-05"))

    def before(count: str, *group: str):
        weeks = Window.partitionBy(*group).orderBy(number).rangeBetween(-7 * WEEKS_BEFORE, -7)
        return F.coalesce(F.sum(count).over(weeks), F.lit(0))

    writers = words.select("week", "zone_id", "user_id").distinct().groupBy("week", "zone_id").agg(F.count(F.lit(1)).alias("senders"))
    writers = writers.withColumn("senders_before", before("senders", "zone_id")).where("senders_before > 0")
    users = words.groupBy("week", "zone_id", "word").agg(F.count(F.lit(1)).alias("users"))
    users = users.withColumn("users_before", before("users", "zone_id", "word")).where(F.col("users") >= min_users)

    share, share_before = F.col("users") / F.col("senders"), F.col("users_before") / F.col("senders_before")
    overall = (F.col("users") + F.col("users_before")) / (F.col("senders") + F.col("senders_before"))
    error = F.sqrt(overall * (1 - overall) * (1 / F.col("senders") + 1 / F.col("senders_before")))
    scored = users.join(writers, ["week", "zone_id"]).where(share > share_before).withColumn("score", (share - share_before) / error)
    best = Window.partitionBy("week", "zone_id").orderBy(F.round("score", 8).desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("week", "zone_id", F.col("rank").cast("bigint").alias("rank"), "word", "users", "users_before", "score")
