"""Mixing of sources to target weights within a token budget.

The corpus is a tree: domains, their languages, their sources. The budget runs
down the tree: each node shares what it was given among its children by weight,
a child that has too little text gives its shortage back to its siblings, and
only what a whole subtree can't use reaches the subtree's own siblings. Each
leaf then takes its documents in a seeded order until its share is used up,
starting further epochs (each in an order of its own) where it is allowed to
repeat text.

Everything is joins, aggregates and windows. The windows run over tree nodes,
over runs of the seeded order, and over the documents of the one run per leaf in
which its share ends, never over a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.session import materialize

LEVELS = ("domain", "lang", "source")
# Documents per run of the seeded order that one task sums up.
RUN_ROWS = 50_000


def count_words(text: Column) -> Column:
    """Tokens as budgets count them: runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def share_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``given`` among its children by ``weight``, none above its ``room``.

    Children are taken in the order in which a rising common level would fill
    them; the level at which the budget is used up follows from running sums,
    so one pass settles all redistributions. Adds ``share``.
    """
    fills_at = F.when(F.col("weight") > 0, F.col("room") / F.col("weight"))
    rows = children.withColumn("_fills", fills_at)
    order = Window.partitionBy(*parent).orderBy(F.col("_fills").asc_nulls_last(), F.col("room"), F.col("weight"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", F.greatest(left, F.lit(0.0)) / F.sum("weight").over(onwards))
    rows = rows.withColumn("_open", F.when(F.col("_fills") > F.col("_level"), F.col("_level")))
    level = F.max("_open").over(Window.partitionBy(*parent))
    share = F.when(F.col("_fills").isNull(), F.lit(0.0)).otherwise(
        F.least(F.col("room"), F.coalesce(level * F.col("weight"), F.col("room")))
    )
    return rows.withColumn("share", share).drop("_fills", "_level", "_open")


def leaf_budgets(leaves: DataFrame, fraction: float, epochs: int) -> DataFrame:
    """Token share of every leaf of the tree.

    ``leaves`` has the three levels, ``tokens`` and the weights ``domain_weight``,
    ``lang_weight`` and ``source_weight``, each relative to its siblings. A leaf
    has room for its tokens times ``epochs``. The budget is ``fraction`` of the
    sum of ``tokens``. Leaves on a branch without a positive weight are left out.
    """
    total = leaves.withColumn("_root", F.lit(0)).withColumn("_all", F.sum("tokens").over(Window.partitionBy("_root")))
    leaves = total.where("domain_weight > 0 and lang_weight > 0 and source_weight > 0")
    leaves = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs)))
    langs = leaves.groupBy("domain", "lang").agg(
        F.sum("room").alias("room"), F.max("lang_weight").alias("weight"), F.max("domain_weight").alias("domain_weight"),
        F.max("_all").alias("_all"),
    )
    domains = langs.groupBy(F.lit(0).alias("_root"), "domain").agg(
        F.sum("room").alias("room"), F.max("domain_weight").alias("weight"),
        (F.max("_all") * F.lit(float(fraction))).alias("given"),
    )
    top = share_out(domains, ["_root"])
    given = top.select("domain", F.col("share").alias("given"))
    middle = share_out(langs.join(given, "domain"), ["domain"]).select("domain", "lang", F.col("share").alias("given"))
    bottom = leaves.withColumn("weight", F.col("source_weight")).join(middle, ["domain", "lang"])
    return share_out(bottom, ["domain", "lang"]).select(*LEVELS, "tokens", "documents", "share")


def _runs(total: Column) -> Column:
    return F.ceil(total / F.lit(RUN_ROWS)).cast("long")


def mix_sources(
    docs: DataFrame,
    domain: Column,
    weight: dict[str, Column],
    fraction: float,
    seed: int = 1,
    epochs: int = 1,
    id_col: str = "doc_id",
) -> DataFrame:
    """Choose documents so that the token mix follows the target weights.

    ``docs`` has the id column, ``text``, ``lang`` and ``source``; ``domain`` maps
    a row to its domain. ``weight`` gives, for each of ``domain``, ``lang`` and
    ``source``, a positive number relative to siblings, as an expression over the
    levels reached so far; a null or non-positive weight takes a branch out.
    The budget is ``fraction`` of the corpus's tokens; it may exceed 1 where
    ``epochs`` allows repetition. A null language or source forms a branch of its own under the
    name ``(none)``.

    Returns one row per chosen document and epoch: the id column, the levels,
    ``n_tokens`` and ``epoch`` (from 1). A leaf's documents are taken in a seeded
    order while the tokens before them are below the leaf's share, so a share is
    exceeded by less than one document. A document without words costs nothing
    and is taken with its neighbours in the order; a leaf without any words is
    taken whole. Repeated ids are chosen together.
    """
    spark = docs.sparkSession
    # The few light columns are written once; budgets, runs and choice all read them.
    light = materialize(
        docs.select(
            F.col(id_col).alias("_id"),
            F.coalesce(domain, F.lit("(none)")).alias("domain"),
            F.coalesce("lang", F.lit("(none)")).alias("lang"),
            F.coalesce("source", F.lit("(none)")).alias("source"),
            count_words(F.col("text")).alias("n_tokens"),
        ),
        "mix-documents",
    )
    leaves = light.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("documents"))
    leaves = leaves.select("*", *[weight[level].cast("double").alias(f"{level}_weight") for level in LEVELS])
    shares = leaf_budgets(leaves, fraction, epochs).where("share > 0 or tokens = 0")
    full = F.when(F.col("tokens") > 0, F.floor(F.col("share") / F.col("tokens"))).otherwise(F.lit(1)).cast("int")
    shares = shares.withColumn("full", full).withColumn("rest", F.col("share") - F.col("full") * F.col("tokens"))
    shares = materialize(shares.select(*LEVELS, "documents", "full", "rest"), "mix-shares")

    # Position of a document in the order of its leaf's last, partial epoch.
    place = F.xxhash64(F.lit(seed), F.col("full"), F.col("_id"))
    run = F.pmod(F.shiftright(place, 20), _runs(F.col("documents"))).alias("_run")
    dealt = light.join(shares, list(LEVELS)).select("*", place.alias("_place"), run)

    sums = dealt.groupBy(*LEVELS, "_run", "rest").agg(F.sum("n_tokens").alias("in_run"))
    earlier = Window.partitionBy(*LEVELS).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("in_run").over(earlier), F.lit(0)))
    last = sums.where("before < rest and before + in_run >= rest").select(*LEVELS, "_run", "before")
    in_order = Window.partitionBy(*LEVELS, "_run").orderBy("_place", "_id")
    ends = dealt.join(last, [*LEVELS, "_run"]).withColumn(
        "_sum", F.col("before") + F.sum("n_tokens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    cuts = ends.where(F.col("_sum") - F.col("n_tokens") < F.col("rest")).groupBy(*LEVELS).agg(
        F.max(F.struct("_run", "_place", "_id")).alias("cut")
    )
    within = F.struct("_run", "_place", "_id") <= F.col("cut")
    copies = F.col("full") + F.when((F.col("rest") > 0) & within, 1).otherwise(0)
    chosen = dealt.join(cuts, list(LEVELS), "left").withColumn("_copies", copies).where("_copies > 0")
    return chosen.select(
        F.col("_id").alias(id_col), *LEVELS, "n_tokens", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("epoch")
    )
