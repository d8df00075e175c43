"""Erasing users from day-partitioned event tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.parse import whole_number
from geomarts.session import remove_own_folder
from geomarts.sources.snapshots import committed_versions


def names_any(user_ids: Sequence[int]) -> Column:
    """Whether a raw row names one of these users: as sender, recipient or subscriber, whatever its type."""
    e = F.col("event")
    ids = [int(i) for i in user_ids]
    named = [F.coalesce(c.isin(ids), F.lit(False)) for c in (e["message_from"], e["message_to"], whole_number(e["user"]))]
    return named[0] | named[1] | named[2]


def _replace_days(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def _restore_lost_days(spark: SparkSession, path: str, journal: str) -> None:
    """Put back days that vanished when an earlier run stopped while it replaced them."""
    done = set(committed_versions(spark, journal, "done="))
    for run in committed_versions(spark, journal, "run="):
        if run in done:
            continue
        present = spark.read.parquet(path).select("date").distinct()
        lost = spark.read.parquet(f"{journal}/run={run}").join(present, "date", "left_anti")
        if not lost.isEmpty():
            _replace_days(lost, path)
        _mark_done(spark, journal, run)


def _mark_done(spark: SparkSession, journal: str, run: int) -> None:
    spark.range(0).write.mode("overwrite").parquet(f"{journal}/done={run}")


def erase_users(spark: SparkSession, path: str, user_ids: Sequence[int], journal: str) -> int:
    """Remove all rows that name given users from the table at ``path``; returns the number of days rewritten.

    The table lies in folders by ``date``; only days that hold such rows are rewritten, other
    rows stay as they are, repeats included. What remains of those days is first written under
    ``journal``, which should be a folder of its own per table: should the run stop while a day
    is being replaced, the next run restores the day from there and goes on. Running it again
    changes nothing.
    """
    _restore_lost_days(spark, path, journal)
    rows = spark.read.parquet(path)
    named = names_any(user_ids)
    days = [r.date for r in rows.where(named).select("date").distinct().collect()] if user_ids else []
    if not days:
        return 0
    run = max(committed_versions(spark, journal, "run=") + committed_versions(spark, journal, "done="), default=0) + 1
    kept_path = f"{journal}/run={run}"
    rows.where(F.col("date").isin(days) & ~named).write.mode("overwrite").parquet(kept_path)
    kept = spark.read.schema(rows.schema).parquet(kept_path)
    _replace_days(kept, path)
    # A day without any row left gets a file without rows: replacing days only touches those that have some.
    left = {r.date for r in kept.select("date").distinct().collect()}
    for day in sorted(set(days) - left):
        kept.drop("date").limit(0).write.mode("overwrite").parquet(f"{path}/date={day.isoformat()}")
    _mark_done(spark, journal, run)
    remove_own_folder(spark, kept_path)
    return len(days)
