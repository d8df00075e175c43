"""Bucketed per-key scans equal plain per-key windows, also with one very busy key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from geomarts.operators.sequence import last_non_null, next_row, previous_row, running_sum


def _frame(spark):
    rng = random.Random(3)
    rows = []
    seq = 0
    for key, n in [(1, 400), (2, 5), (3, 1), (4, 30)]:
        for _ in range(n):
            seq += 1
            value = rng.choice([None, rng.randint(0, 5)])
            rows.append((key, rng.randint(0, 40), seq, value))
    df = spark.createDataFrame(rows, "k long, t long, s long, v long")
    return df.withColumn("b", F.floor(F.col("t") / 7))


def test_scans_match_plain_windows(spark):
    df = _frame(spark)
    order = [F.col("t"), F.col("s")]
    w = Window.partitionBy("k").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = df.select(
        "k", "s",
        F.lag("v").over(w).alias("prev"),
        F.lag(F.lit(1)).over(w).alias("has_prev"),
        F.lead("v").over(w).alias("next"),
        F.sum(F.coalesce("v", F.lit(0))).over(upto).alias("run"),
        F.last("v", ignorenulls=True).over(upto).alias("last"),
    )
    got = previous_row(df, ["k"], "b", order, ["v"], "p")
    got = next_row(got, ["k"], "b", order, ["v"], "n")
    got = running_sum(got, ["k"], "b", order, F.coalesce("v", F.lit(0)), "run")
    got = last_non_null(got, ["k"], "b", order, F.col("v"), "last")
    got = got.select(
        "k", "s", F.col("p.v").alias("prev"), F.when(F.col("p").isNotNull(), 1).alias("has_prev"),
        F.col("n.v").alias("next"), "run", "last",
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_run_numbers_match_plain_window(spark):
    from geomarts.operators.sequence import number_runs

    df = _frame(spark).withColumn("c", F.coalesce("v", F.lit(9)) % 3)
    order = [F.col("t"), F.col("s")]
    w = Window.partitionBy("k").orderBy(*order)
    starts = F.when(F.lag("c").over(w).isNull() | (F.lag("c").over(w) != F.col("c")), 1).otherwise(0)
    plain = df.withColumn("st", starts).select(
        "k", "s", F.sum("st").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run")
    )
    got = number_runs(df, ["k"], "b", order, "c", "run").select("k", "s", "run")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
