"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Nodes stand in their order, three to a run. On every level a node finds its siblings at
fixed offsets with lag and lead, masked by its slot in the run and by the run's length,
and the first child of each run hashes its parent. A node is kept on the row of its first
leaf, so the offsets grow threefold per level and no rows move between levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.session import materialize

RUN = 3
# Levels built in one pass over windows of RUN ** LEVELS rows, however many rows a group has.
LEVELS = 7


def digest(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and the value; ``-`` for null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(field, values))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, each row's place in its group from 0, and ``size``, the group's number of rows.

    Rows are dealt into ranges of the order, numbered there, and raised by the rows of the
    group in earlier ranges, so a group of any size is spread over all tasks.
    """
    ranges = rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges, "manifest-ranges")
    counts = ranges.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col(group).alias("_group"), F.col("_range").alias("_of"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(group)).alias("size"),
    )
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    placed = ranges.withColumn("_within", within)
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of"))
    return placed.join(counts, same).withColumn("place", F.col("_before") + F.col("_within")).drop(
        "_range", "_within", "_group", "_of", "_before"
    )


def _climb(nodes: DataFrame) -> DataFrame:
    """Build up to ``LEVELS`` levels: ``node`` becomes the node above, ``path`` the siblings on the way there.

    ``nodes`` has ``group``, ``place``, ``size`` and ``node``; ``block`` is the place of the
    node above. A step of the path holds what stands left and right of it in its run.
    Groups that have come down to one node keep it.
    """
    rows = nodes.withColumn("block", F.floor(F.col("place") / RUN**LEVELS))
    line = Window.partitionBy("group", "block").orderBy("place")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = [f"_step{level}" for level in range(LEVELS)]
    for level, step in enumerate(steps):
        width = RUN**level
        slot = F.floor(F.col("place") / width) % RUN
        # Beyond the end of the last run there is no row, so lead gives null there.
        left = [F.when(slot >= i, F.lag("node", i * width).over(line)) for i in range(RUN - 1, 0, -1)]
        right = [F.when(slot < RUN - i, F.lead("node", i * width).over(line)) for i in range(1, RUN)]
        has_parent = F.col("size") > width
        is_node = has_parent & (F.col("place") % width == 0)
        siblings = F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))
        rows = rows.withColumn(step, F.when(is_node, siblings))
        parent = F.when(is_node & (slot == 0), digest(F.col("node"), F.col(f"{step}.right")))
        rows = rows.withColumn("node", F.when(has_parent, parent).otherwise(F.col("node")))
    # The siblings of a node stand on the row of its first leaf: the latest one up to each leaf.
    path = F.array(*[F.last(step, ignorenulls=True).over(so_far) for step in steps])
    return rows.select(
        *[c for c in nodes.columns if c != "node"], "block", F.first("node").over(so_far).alias("node"), path.alias("path")
    ).withColumn("path", F.filter("path", lambda step: step.isNotNull()))


def merkle(leaves: DataFrame, order: list[str]) -> DataFrame:
    """A tree per value of ``group`` over its rows' ``node`` digests, in the given order.

    Adds ``root`` and ``path``, the way from the leaf to it: one struct per level with the
    siblings ``left`` and ``right`` of the way, put together. While several nodes remain,
    every three consecutive ones become their digest, the last run having fewer, even one.
    Null is a group like others.
    """
    width = RUN**LEVELS
    rows = materialize(numbered(leaves, "group", order), "manifest-places")
    # Only the nodes above each pass are stored; the leaves' paths are long and are built when read.
    level, uppers = _climb(rows), []
    while True:
        above = level.where(F.col("place") % width == 0).select(
            "group", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"), "node"
        )
        above = materialize(above, "manifest-nodes")
        level = _climb(above)
        uppers.append(level)
        if above.where("size > 1").isEmpty():
            break
    found = _climb(rows)
    for upper in uppers:
        upper = upper.select(*[F.col(c).alias(f"_{c}") for c in ("group", "place", "block", "node", "path")])
        same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_place"))
        found = found.join(upper, same).withColumns(
            {"path": F.concat("path", "_path"), "node": F.col("_node"), "block": F.col("_block")}
        ).drop("_group", "_place", "_block", "_node", "_path")
    return found.withColumnRenamed("node", "root").drop("place", "size", "block")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def manifest(
    docs: DataFrame, values: list[str], keep: dict[str, Column] | None = None, id_col: str = "doc_id", group_col: str = "source"
) -> DataFrame:
    """The digests that prove each row of ``docs`` part of the dataset.

    A leaf is the digest of a row's ``values``. Each group's leaves, ascending by id, form a
    tree that ends in its ``subroot``; the subroots, ordered by group with null first, form
    the tree of ``root``. Returns the id, ``leaf``, ``subroot``, ``root``, ``path`` (the
    siblings from the leaf to the root) and what ``keep`` computes from the row.

    Every row is a leaf, also repeated ones and those with null values or a null id, which
    come first. Equal ids stand in the order of their leaves, so the result never depends on
    how rows are stored. An empty table has no rows.
    """
    kept = [column.alias(f"keep_{name}") for name, column in (keep or {}).items()]
    leaves = docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"),
        row_digest(*[F.col(c) for c in values]).alias("leaf"), *kept,
    )
    leaves = materialize(leaves, "manifest-leaves")
    lower = merkle(leaves.withColumn("node", F.col("leaf")), ["id", "leaf"]).withColumnRenamed("root", "subroot")
    roots = lower.groupBy("group").agg(F.first("subroot").alias("node"))
    roots = roots.select(F.lit(0).alias("group"), F.col("group").alias("member"), "node")
    upper = merkle(roots, ["member"]).select("member", "root", F.col("path").alias("upper"))
    return lower.join(upper, F.col("group").eqNullSafe(F.col("member"))).select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", F.concat("path", "upper").alias("path"),
        *[F.col(f"keep_{name}").alias(name) for name in keep or {}],
    )
