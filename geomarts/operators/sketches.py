"""Approximate distinct counts and quantiles that stay exact for small groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the HyperLogLog++ sketch (5 % is then 5 sigma).
SKETCH_RSD = 0.01
# Groups whose sketch estimate is below this are counted exactly.
EXACT_BELOW = 256
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(
    df: DataFrame, keys: Sequence[str], value: str, name: str, exact_below: int = EXACT_BELOW
) -> DataFrame:
    """Per group of ``keys``: approximate distinct non-null ``value``s, exact for small groups.

    One HyperLogLog++ pass (a few kB of sketch per group and task, merged
    map-side) estimates every group. Only the groups the sketch puts below
    ``exact_below`` are then counted exactly, reading just their rows; large
    groups keep the estimate, within a few per cent.
    """
    keys = list(keys)
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, SKETCH_RSD).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*keys)
    exact = df.join(small, keys, "left_semi").groupBy(*keys).agg(
        F.count_distinct(value).alias("_exact")
    )
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "left")
    return joined.select(
        *[est[k] for k in keys], F.coalesce(exact["_exact"], est["_est"]).cast("bigint").alias(name)
    )


def stay_quantiles(stays: DataFrame) -> DataFrame:
    """Per city: visits, and approximate median and 90th percentile of ``stay_days``."""
    q = F.percentile_approx("stay_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return stays.groupBy("city_name").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q")).select(
        "city_name",
        "visits",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
    )
