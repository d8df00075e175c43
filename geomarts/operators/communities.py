"""Communities of users who mostly message each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.operators.graph import component_roots, connected_components
from geomarts.operators.skew import look_up
from geomarts.session import materialize, release, written_mark


def _both_ways(links: DataFrame) -> DataFrame:
    """Every link seen from either end, with the weight of all edges of both communities."""
    there = F.struct(F.col("a").alias("own"), F.col("b").alias("other"), F.col("a_all").alias("own_all"), F.col("b_all").alias("other_all"), "weight")
    back = F.struct(F.col("b").alias("own"), F.col("a").alias("other"), F.col("b_all").alias("own_all"), F.col("a_all").alias("other_all"), "weight")
    return links.select(F.explode(F.array(there, back)).alias("l")).select("l.*")


def _gain(weight: Column, one: Column, other: Column, total: int) -> Column:
    """What modularity gains if two communities with these weights merge."""
    return weight / total - one.cast("double") * other / (2.0 * total * total)


def _relinked(links: DataFrame, moves: DataFrame) -> DataFrame:
    """Links between the communities that stand after these moves."""
    for end, far in (("a", "b"), ("b", "a")):
        moved = moves.select(F.col("community").alias(end), "joined", "joined_all")
        links = look_up(links, moved, [end], far).select(
            F.coalesce("joined", end).alias(end), F.coalesce("joined_all", f"{end}_all").alias(f"{end}_all"), far, f"{far}_all", "weight"
        )
    ordered = F.when(F.col("a") < F.col("b"), F.struct("a", "b", "a_all", "b_all")).otherwise(
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("b_all").alias("a_all"), F.col("a_all").alias("b_all"))
    )
    apart = links.where("a <> b").select(ordered.alias("l"), "weight")
    return apart.groupBy("l").agg(F.sum("weight").alias("weight")).select("l.*", "weight")


def _merges(links: DataFrame, total: int, turn: int) -> DataFrame:
    """Communities that join another one this turn, and the ones joined, each with its new weight.

    By a hash that changes every turn, half of them may move and the other half be joined. Each
    mover picks the neighbour it gains most with. Of those that pick the same one, the best goes there, and so
    do all that would still gain if every other one went there too: whatever their order, each raises modularity.
    """
    coin = {end: F.pmod(F.xxhash64(end, F.lit(turn)), F.lit(2)) for end in ("own", "other")}
    gain = _gain(F.col("weight"), F.col("own_all"), F.col("other_all"), total)
    able = _both_ways(links).withColumn("gain", gain).where((F.col("gain") > 0) & (coin["own"] == 1) & (coin["other"] == 0))
    picks = able.groupBy("own").agg(
        F.max_by(F.struct("other", "own_all", "other_all", "weight", "gain"), F.struct("gain", -F.col("other"))).alias("p")
    ).select("own", "p.*")
    picks = materialize(picks, "community-picks")
    joined = picks.groupBy("other").agg(
        F.sum("own_all").alias("coming"), F.max_by("own", F.struct("gain", -F.col("own"))).alias("best")
    )
    crowded = _gain(F.col("weight"), F.col("own_all"), F.col("other_all") + F.col("coming") - F.col("own_all"), total)
    going = look_up(picks, joined, ["other"], "own").where((F.col("own") == F.col("best")) | (crowded > 0))
    going = materialize(going.select("own", "other", "own_all", "other_all"), "community-moves")
    grown = going.groupBy("other").agg((F.first("other_all") + F.sum("own_all")).alias("joined_all"))
    movers = look_up(going.select("own", "other"), grown, ["other"], "own").select(F.col("own").alias("community"), F.col("other").alias("joined"), "joined_all")
    return movers.unionByName(grown.select(F.col("other").alias("community"), F.col("other").alias("joined"), "joined_all"))


def communities(edges: DataFrame) -> DataFrame:
    """Divide users into communities with many messages inside and few between them.

    ``edges`` has distinct pairs ``user_a`` < ``user_b`` and a whole ``weight`` above 0. Users start grouped with the one they
    write with most; then neighbouring communities merge as long as that raises modularity, many in each
    turn. So every community is connected, no merger of two would improve the division, and it is
    at least as good as the groups at the start. Every turn works on the links between communities, which
    get fewer, and is written to the shared folder.

    Returns ``user_id``, ``community_id`` (its smallest user) and ``community_size``.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select("user_a", "user_b", "weight"), "community-edges")
    ends = F.explode(F.array(F.struct(F.col("user_a").alias("user"), F.col("user_b").alias("peer")), F.struct(F.col("user_b").alias("user"), F.col("user_a").alias("peer"))))
    users = edges.select(ends.alias("e"), "weight").select("e.*", "weight").groupBy("user").agg(
        F.sum("weight").alias("all"), F.max_by("peer", F.struct("weight", -F.col("peer"))).alias("closest")
    )
    users = materialize(users, "community-users")
    bonds = users.select(F.col("user").alias("user_a"), F.col("closest").alias("user_b"))
    total = edges.agg(F.sum("weight")).first()[0]
    if total is None:
        return connected_components(bonds).withColumnsRenamed({"component_id": "community_id", "component_size": "community_size"})

    roots = materialize(component_roots(bonds, "user_a", "user_b"), "community-roots")
    sizes = users.join(roots, users["user"] == roots["vertex"]).groupBy("root").agg(F.sum("all").alias("joined_all"))
    start = look_up(roots, sizes, ["root"], "vertex").select(F.col("vertex").alias("community"), F.col("root").alias("joined"), "joined_all")
    links = edges.select(F.col("user_a").alias("a"), F.col("user_b").alias("b"), F.lit(0).cast("bigint").alias("a_all"), F.lit(0).cast("bigint").alias("b_all"), "weight")
    links = materialize(_relinked(links, start), "community-links")

    turn = 0
    while not links.where(_gain(F.col("weight"), F.col("a_all"), F.col("b_all"), total) > 0).isEmpty():
        mark = written_mark()
        moves = materialize(_merges(links, total, turn), "community-merges")
        bonds = materialize(bonds.unionByName(moves.where("community <> joined").select(F.col("community").alias("user_a"), F.col("joined").alias("user_b"))), "community-bonds")
        links = materialize(_relinked(links, moves), "community-links")
        release(spark, mark, keep=2)
        turn += 1
    return connected_components(bonds).withColumnsRenamed({"component_id": "community_id", "component_size": "community_size"})
