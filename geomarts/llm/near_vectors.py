"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected to eight dimensions and rounded to the nearest point of
the E8 lattice, whose cells are rounder than a cube's, so close vectors rarely part.
Several projections, and the lattice cells around each vector's own, make up for
those that do. Vectors that meet in a cell are compared exactly, in blocks. Only
enough links to hold each group together leave a block; links are then counted
within the groups, where all of them lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import pieces, runs
from geomarts.llm.shingles import mix
from geomarts.operators.graph import component_roots
from geomarts.session import materialize

TABLES = 4
NEIGHBOURS = 12
# Side length of a cell against the distance of two vectors at the wanted similarity.
CELL_SCALE = 1.5
BLOCK_ROWS = 2048
SEED = 20


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8, the steps from a lattice point to its neighbours."""
    halves = [v for v in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    pairs = []
    for i in range(8):
        for j in range(i):
            for a, b in product((-1, 1), repeat=2):
                v = [0.0] * 8
                v[i], v[j] = a, b
                pairs.append(v)
    return np.array(pairs + halves)


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: the closer of the two shifted checkerboards."""

    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        error = x - near
        worst = np.abs(error).argmax(axis=1)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        near[odd, worst[odd]] += np.where(error[odd, worst[odd]] < 0, -1, 1)
        return near

    whole, half = even(points), even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of length one in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # Scaled first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: str) -> F.Column:
    """Whether a vector has components, all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def lattice_cells(units: np.ndarray, cosine: float) -> np.ndarray:
    """Cell keys per vector: for each table its own cell, then the cells around it."""
    dimensions = units.shape[1]
    scale = np.sqrt(max(dimensions, 8) / 8) / (CELL_SCALE * np.sqrt(2 * (1 - cosine)))
    random = np.random.default_rng(SEED)
    steps, odd = _roots(), mix(np.arange(1, 9, dtype=np.uint64))
    keys = []
    for table in range(TABLES):
        axes = np.linalg.qr(random.standard_normal((max(dimensions, 8), 8)))[0][:dimensions]
        points = units @ axes * scale + random.random(8)
        own = nearest_lattice_point(points)
        nearest = np.argpartition(-(points - own) @ steps.T, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        cells = np.concatenate([own[:, None], own[:, None] + steps[nearest]], axis=1)
        twice = np.rint(cells * 2).astype(np.int64).view(np.uint64)
        keys.append(mix((mix(twice + odd) * odd).sum(axis=2, dtype=np.uint64) + np.uint64(table)))
    return np.stack(keys, axis=1).view(np.int64)


def _links(left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    return left @ right.T >= cosine


def _spanning(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that hold together what a block's links connect, at most one per row and column."""
    out, free_rows, free_columns = [], np.ones(len(left), bool), np.ones(len(right), bool)
    for start in range(len(left)):
        if not free_rows[start]:
            continue
        free_rows[start] = False
        frontier = [start]
        while frontier:
            row = frontier.pop()
            for column in np.flatnonzero(linked[row] & free_columns):
                free_columns[column] = False
                out.append((left[row], right[column]))
                for other in np.flatnonzero(linked[:, column] & free_rows):
                    free_rows[other] = False
                    out.append((left[other], right[column]))
                    frontier.append(other)
    return out


def _blocks(rows: DataFrame, key: list[str], sizes: DataFrame) -> DataFrame:
    """Deal the rows of each key into blocks in which every pair of its rows meets once.

    ``sizes`` has the key and its number of rows ``n``. Adds ``x``, ``y`` (the block) and
    ``side`` (0: the block's first side, 1: its second).
    """
    cut = sizes.select(*key, F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("_cuts"))
    rows = rows.join(cut, key).withColumn("_own", F.pmod(F.xxhash64("vec_id"), F.col("_cuts")).cast("int"))
    first = F.transform(
        F.sequence(F.col("_own"), F.col("_cuts") - 1),
        lambda y: F.struct(F.col("_own").alias("x"), y.alias("y"), F.lit(0).alias("side")),
    )
    second = F.transform(
        F.sequence(F.lit(0), F.col("_own")),
        lambda x: F.struct(x.alias("x"), F.col("_own").alias("y"), F.lit(1).alias("side")),
    )
    return rows.withColumn("_at", F.explode(F.concat(first, second))).select("*", "_at.*").drop("_at", "_own", "_cuts")


def _sides(block: pa.Table, vectors: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, side = np.asarray(block["vec_id"]), np.asarray(block["side"])
    units = unit_rows(block[vectors].combine_chunks())
    return ids[side == 0], units[side == 0], ids[side == 1], units[side == 1]


def near_duplicates(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` (array) and ``label``. Returns one row per
    input row with an id: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept``
    (whether that is its own). Rows without a label, and vectors that are null, empty,
    zero or hold a null or non-finite component, are linked with nothing, as are
    vectors of different length. Rows that repeat an id count as one vector.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    rows = rows.where("vec_id is not null")
    good = rows.where(F.col("label").isNotNull() & usable("embedding")).dropDuplicates(["vec_id"])
    good = good.select("vec_id", F.xxhash64("label", F.size("embedding")).alias("kind"), "embedding")
    good = materialize(good, "vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 2):
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                cells = lattice_cells(unit_rows(part.column(2)), cosine)
                kinds = np.asarray(part.column(1))[:, None, None]
                keys = mix(cells.view(np.uint64) + mix(kinds.view(np.uint64))).view(np.int64).reshape(len(part), -1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(keys), pa.list_(pa.int64()))], ["vec_id", "keys"])

    cells = good.mapInArrow(hashed, "vec_id long, keys array<long>")
    cells = cells.select("vec_id", F.posexplode("keys").alias("i", "key"))
    cells = materialize(cells.select("vec_id", "key", (F.col("i") % (NEIGHBOURS + 1) == 0).alias("own")), "vector-cells")
    met = cells.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("lived_in")).where("n > 1 and lived_in")
    rows_met = _blocks(cells.select("vec_id", "key").join(met, "key").select("vec_id", "key"), ["key"], met)
    rows_met = rows_met.join(good.select("vec_id", "embedding"), "vec_id").select("key", "x", "y", "side", "vec_id", "embedding")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, 3):
            left, a, right, b = _sides(block, "embedding")
            found = [(i, j) for i, j in _spanning(_links(a, b, cosine), left, right) if i != j] if len(a) and len(b) else []
            if found:
                ends = np.array(found)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    dealt = rows_met.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
    roots = component_roots(dealt.mapInArrow(joined, "a long, b long"), "a", "b")
    roots = materialize(roots.select(F.col("vertex").alias("vec_id"), "root"), "vector-groups")

    groups = roots.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    members = _blocks(roots, ["root"], groups).join(good.select("vec_id", "embedding"), "vec_id")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, 3):
            left, a, right, b = _sides(block, "embedding")
            if not len(a) or not len(b):
                continue
            linked = _links(a, b, cosine) & (left[:, None] != right[None])
            ids, n = left, linked.sum(axis=1)
            if block["x"][0] != block["y"][0]:
                ids, n = np.append(left, right), np.append(n, linked.sum(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n.astype(np.int64))], ["vec_id", "n"])

    members = members.select("root", "x", "y", "side", "vec_id", "embedding")
    members = members.repartition("root", "x", "y").sortWithinPartitions("root", "x", "y")
    counts = members.mapInArrow(counted, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    component = F.coalesce("root", "vec_id")
    return rows.select("vec_id").join(roots, "vec_id", "left").join(counts, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
    )
