"""Ordered per-key scans that stay balanced when one key holds a large share of rows.

``lag``/``lead``/running frames over ``Window.partitionBy(key)`` put every row
of a key in one task; one very active user would then be one task. Here each
key is cut into time buckets, the window runs per ``(key, bucket)``, and the
value that crosses a bucket boundary comes from a small per-bucket summary
(one row per key and bucket) scanned per key. The big side is shuffled once,
on ``(key, bucket)``; the summary is aggregated from the windowed rows on that
same partitioning, and the join with the summary reuses it too.

``order`` columns are ascending and must order rows totally within a key for
results to be deterministic; the bucket must be non-decreasing in that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_HOURS = 6


def hour_bucket(ts: Column, hours: int = DEFAULT_BUCKET_HOURS) -> Column:
    """Index of the ``hours``-wide slot of a ``timestamp_ntz``, independent of session zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return F.floor((days * 24 + F.hour(ts)) / F.lit(hours)).cast("long")


def day_bucket(day: Column, days: int = 1) -> Column:
    """Index of the ``days``-wide slot of a date."""
    n = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long")
    return F.floor(n / F.lit(days)).cast("long")


def _windows(keys: Sequence[str], bucket: str, order: Sequence[Column]):
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    outer = Window.partitionBy(*keys).orderBy(bucket)
    return inner, outer


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    values: Sequence[str],
    name: str,
) -> DataFrame:
    """Add struct ``name`` with ``values`` of the key's preceding row; NULL for its first row."""
    inner, outer = _windows(keys, bucket, order)
    val = F.struct(*[F.col(v) for v in values])
    scanned = df.withColumn("_in", F.lag(val).over(inner))
    edge = scanned.groupBy(*keys, bucket).agg(F.max_by(val, F.struct(*order)).alias("_edge"))
    carry = edge.select(*keys, bucket, F.lag("_edge").over(outer).alias("_carry"))
    return (
        scanned.join(carry, [*keys, bucket], "left")
        .withColumn(name, F.coalesce("_in", "_carry"))
        .drop("_in", "_carry")
    )


def next_row(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    values: Sequence[str],
    name: str,
) -> DataFrame:
    """Add struct ``name`` with ``values`` of the key's following row; NULL for its last row."""
    inner, outer = _windows(keys, bucket, order)
    val = F.struct(*[F.col(v) for v in values])
    scanned = df.withColumn("_in", F.lead(val).over(inner))
    edge = scanned.groupBy(*keys, bucket).agg(F.min_by(val, F.struct(*order)).alias("_edge"))
    carry = edge.select(*keys, bucket, F.lead("_edge").over(outer).alias("_carry"))
    return (
        scanned.join(carry, [*keys, bucket], "left")
        .withColumn(name, F.coalesce("_in", "_carry"))
        .drop("_in", "_carry")
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one."""
    inner, outer = _windows(keys, bucket, order)
    upto = Window.unboundedPreceding
    scanned = df.withColumn("_in", F.sum(value).over(inner.rowsBetween(upto, Window.currentRow)))
    totals = scanned.groupBy(*keys, bucket).agg(F.sum(value).alias("_tot"))
    carry = totals.select(
        *keys, bucket, F.sum("_tot").over(outer.rowsBetween(upto, -1)).alias("_carry")
    )
    return (
        scanned.join(carry, [*keys, bucket], "left")
        .withColumn(name, F.col("_in") + F.coalesce("_carry", F.lit(0)))
        .drop("_in", "_carry")
    )


def last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` among the key's rows up to this one."""
    inner, outer = _windows(keys, bucket, order)
    upto = Window.unboundedPreceding
    scanned = df.withColumn(
        "_in", F.last(value, ignorenulls=True).over(inner.rowsBetween(upto, Window.currentRow))
    )
    ordered = F.when(value.isNotNull(), F.struct(*order))
    edge = scanned.groupBy(*keys, bucket).agg(F.max_by(value, ordered).alias("_edge"))
    carry = edge.select(
        *keys,
        bucket,
        F.last("_edge", ignorenulls=True).over(outer.rowsBetween(upto, -1)).alias("_carry"),
    )
    return (
        scanned.join(carry, [*keys, bucket], "left")
        .withColumn(name, F.coalesce("_in", "_carry"))
        .drop("_in", "_carry")
    )


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the number (from 1) of the run of equal ``value`` each row belongs to.

    A run starts at a key's first row and wherever ``value`` differs from the
    previous row's, so A, A, B, A are runs 1, 1, 2, 3. One window per
    ``(key, bucket)`` finds the run starts inside each bucket; a summary of
    each bucket (its first and last value and its inner starts), aggregated
    on the same partitioning, is scanned per key to settle each bucket's first
    row and the number of runs before it, then joined back.
    """
    keys = list(keys)
    inner, outer = _windows(keys, bucket, order)
    v = F.col(value)
    prev_in = F.lag(v).over(inner)
    scanned = df.withColumn(
        "_inner_start", F.when(prev_in.isNull(), F.lit(0)).when(prev_in != v, F.lit(1)).otherwise(F.lit(0))
    )
    scanned = scanned.withColumn(
        "_inner_run", F.sum("_inner_start").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    ordkey = F.struct(*order)
    summary = scanned.groupBy(*keys, bucket).agg(
        F.min_by(v, ordkey).alias("_head"),
        F.max_by(v, ordkey).alias("_tail"),
        F.sum("_inner_start").alias("_inner"),
    )
    head_starts = F.when(
        F.lag("_tail").over(outer).isNull() | (F.lag("_tail").over(outer) != F.col("_head")), F.lit(1)
    ).otherwise(F.lit(0))
    summary = summary.withColumn("_head_start", head_starts)
    carry = summary.select(
        *keys,
        bucket,
        "_head_start",
        F.coalesce(
            F.sum(F.col("_inner") + F.col("_head_start")).over(outer.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    return (
        scanned.join(carry, [*keys, bucket], "left")
        .withColumn(name, F.col("_before") + F.col("_head_start") + F.col("_inner_run"))
        .drop("_inner_start", "_inner_run", "_head_start", "_before")
    )
