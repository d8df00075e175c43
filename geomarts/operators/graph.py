"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.skew import with_group_value
from geomarts.session import materialize, release, written_mark


def _both_ways(edges: DataFrame) -> DataFrame:
    ways = F.explode(
        F.array(F.struct(F.col("u"), F.col("v")), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    )
    return edges.select(ways.alias("e")).select("e.u", "e.v")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    known = with_group_value(_both_ways(edges), "u", "v", F.min("v"), F.min, "m")
    return known.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them (edges have u > v)."""
    known = with_group_value(edges, "u", "v", F.min("v"), F.min, "m")
    # The edge to the smallest neighbour stays as it is; the other neighbours move to that one.
    return known.select(F.when(F.col("v") > F.col("m"), F.col("v")).otherwise(F.col("u")).alias("u"), F.col("m").alias("v")).distinct()


def component_roots(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map every vertex that has an edge to the smallest vertex of its component.

    Alternates large-star and small-star steps, which shorten every path to the
    smallest vertex by a constant factor, so the number of rounds grows with
    the logarithm of the longest chain. It stops when a round leaves the edge
    table as it was. Each round is written to the shared folder (a lost
    executor costs one round) and the round before it is deleted. The neighbours of
    one vertex are spread over many tasks, so a component may hold most of the graph. Rows with a
    null end and self-loops are ignored. Returns ``vertex`` and ``root``; the
    smallest vertex of a component maps to itself.
    """
    spark = edges.sparkSession
    mark = written_mark()
    current = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))
    )
    current = materialize(current.distinct(), "component-edges")
    before = None
    while True:
        digest = current.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))
        ).first()
        if digest == before or digest[0] == 0:
            break
        before = digest
        current = materialize(_small_star(_large_star(current)), "component-edges")
        release(spark, mark, keep=1)
    roots = current.select(F.col("v").alias("vertex"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("vertex"), F.col("v").alias("root")).unionByName(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every user with the smallest user id of the group they are connected to.

    ``edges`` has undirected edges ``(user_a, user_b)``. Returns ``user_id``,
    ``component_id`` and ``component_size``.
    """
    alone = edges.where("user_a = user_b").select(F.col("user_a").alias("vertex"))
    roots = component_roots(edges, "user_a", "user_b")
    alone = alone.distinct().join(roots, "vertex", "left_anti").select("vertex", F.col("vertex").alias("root"))
    labels = roots.unionByName(alone)
    sized = with_group_value(labels, "root", "vertex", F.count(F.lit(1)), F.sum, "component_size")
    return sized.select(
        F.col("vertex").alias("user_id"), F.col("root").alias("component_id"), "component_size"
    )
