"""Approximate nearest neighbours: one small-world graph per shard, merged results.

Every vector belongs to a shard of bounded size. A shard's index is one row: its
vectors and, per layer of a hierarchical navigable small-world graph, a flat array of
neighbour positions. Queries are packed into blocks; each block meets each shard's
index in one task, which walks the graph for all its queries at once, and the best
hits of all shards are merged by a ranked window. Equal vectors are indexed once, so that
a large group of them can't crowd a walk, and are told apart again after the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.near_vectors import unit_rows, usable
from geomarts.session import materialize

SHARD_ROWS = 8192
QUERY_ROWS = 2048
# Neighbours per vector on the lowest layer; upper layers have half as many.
DEGREE = 48
# Best candidates a query keeps in view while it walks.
BREADTH = 160
LAYER_SHARE = 1 / 16
SEED = 7


def _spread_out(units: np.ndarray, node: int, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Of candidates sorted by nearness, those nearer to the node than to any chosen before them.

    Free places are filled with the nearest of the rest, so that tight groups stay connected.
    """
    near = units[candidates] @ units[node]
    between = units[candidates] @ units[candidates].T
    chosen, blocked = [], np.zeros(len(candidates), bool)
    for i in range(len(candidates)):
        if not blocked[i]:
            chosen.append(i)
            if len(chosen) == degree:
                break
            blocked |= between[i] > near
    rest = np.setdiff1d(np.arange(len(candidates)), chosen)[: degree - len(chosen)]
    return candidates[np.append(chosen, rest).astype(np.int64)]


def build_layer(units: np.ndarray, degree: int) -> np.ndarray:
    """Neighbour positions of one layer, ``degree`` per row, -1 where there are fewer.

    Rows join in batches that double in size. A new row links to near rows among
    those before it, and they link back, so early rows keep far links as in
    one-by-one insertion.
    """
    n, half = len(units), degree // 2
    links: list[list[int]] = [[] for _ in range(n)]
    start = 1
    while start < n:
        end = min(n, 2 * start)
        for low in range(start, end, 1024):
            rows = np.arange(low, min(end, low + 1024))
            near = units[rows] @ units[:end].T
            near[np.arange(len(rows)), rows] = -2
            width = min(2 * half, end - 1)
            best = np.argpartition(-near, width - 1, axis=1)[:, :width]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1), 1)
            for row, candidates in zip(rows, best, strict=True):
                for other in _spread_out(units, row, candidates, half):
                    links[row].append(other)
                    links[other].append(row)
        start = end
    out = np.full((n, degree), -1, np.int32)
    for row, found in enumerate(links):
        others = np.unique(np.array(found, np.int64))
        if len(others) > degree:
            others = _spread_out(units, row, others[np.argsort(-(units[others] @ units[row]))], degree)
        out[row, : len(others)] = others
    return out


def walk(units: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, breadth: int) -> np.ndarray:
    """Best-first search of one layer for all queries at once.

    ``entry`` has starting positions per query. Each step opens every query's nearest
    unopened candidate; a query ends when that is farther than all it keeps. Returns
    the ``breadth`` best positions per query, nearest first, -1 where there are fewer.
    """
    n = len(queries)
    seen = np.zeros((n, len(units) + 1), bool)
    seen[:, -1] = True
    at = np.arange(n)
    kept = np.full((n, breadth), -1, np.int64)
    score = np.full((n, breadth), -np.inf, np.float32)
    opened = np.ones((n, breadth), bool)
    width = min(entry.shape[1], breadth)
    kept[:, :width] = entry[:, :width]
    score[:, :width] = np.where(kept[:, :width] >= 0, np.einsum("qd,qwd->qw", queries, units[kept[:, :width]]), -np.inf)
    opened[:, :width] = kept[:, :width] < 0
    seen[at[:, None], kept[:, :width]] = True
    while True:
        waiting = np.where(opened, -np.inf, score)
        slot = waiting.argmax(axis=1)
        live = np.flatnonzero(waiting[at, slot] > -np.inf)
        if not len(live):
            order = np.argsort(-score, axis=1, kind="stable")
            return np.take_along_axis(kept, order, 1)
        opened[live, slot[live]] = True
        around = links[kept[live, slot[live]]].astype(np.int64)
        fresh = ~seen[live[:, None], around]
        seen[live[:, None], around] = True
        near = np.where(fresh, np.einsum("qd,qwd->qw", queries[live], units[around]), -np.inf)
        every = np.concatenate([score[live], near], axis=1)
        best = np.argpartition(-every, breadth - 1, axis=1)[:, :breadth]
        score[live] = np.take_along_axis(every, best, 1)
        kept[live] = np.take_along_axis(np.concatenate([kept[live], around], axis=1), best, 1)
        closed = np.concatenate([opened[live], ~fresh], axis=1)
        opened[live] = np.take_along_axis(closed, best, 1)


def build_graph(units: np.ndarray) -> list[np.ndarray]:
    """Layers from the lowest up; each upper layer holds the first rows of the one below."""
    layers, size, degree = [], len(units), DEGREE
    while True:
        layers.append(build_layer(units[:size], degree))
        size, degree = int(size * LAYER_SHARE), DEGREE // 2
        if size < 2:
            return layers


def search_graph(units: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Positions near each query: down the layers with few candidates, broad on the lowest."""
    entry = np.zeros((len(queries), 1), np.int64)
    for layer in layers[:0:-1]:
        entry = walk(units[: len(layer)], layer, queries, entry, 8)
    return walk(units, layers[0], queries, entry, BREADTH)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows by cosine for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the query rows.
    All rows are indexed. Vectors that are null, empty, zero or hold a null or non-finite
    component take no part; vectors of different length never meet. Rows that repeat
    an id count once. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine of the original vectors in double precision; equal scores are ranked by
    ``vec_id``. A query with fewer than ``k`` other rows returns them all.
    """
    good = vectors.withColumn("_asks", F.coalesce(is_query, F.lit(False))).where("vec_id is not null")
    good = good.where(usable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("length"), "_asks"
    )
    good = materialize(good.dropDuplicates(["vec_id"]), "index-vectors")
    # No query needs more than the first k others of a group of equal vectors.
    among = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = good.select("vec_id", "embedding", "length").withColumn("among", among).where(F.col("among") <= k + 1)
    single = first.groupBy("embedding", "length").agg(F.array_sort(F.collect_list("vec_id")).alias("equal"))
    single = materialize(single.withColumn("vec_id", F.col("equal")[0]), "index-distinct")
    sizes = single.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).cast("int").alias("shards"))
    asks = good.groupBy("length").agg(F.ceil(F.count_if("_asks") / QUERY_ROWS).cast("int").alias("blocks"))
    sizes = sizes.join(asks, "length")
    place = F.xxhash64("vec_id", F.lit(SEED))

    def built(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sample(frac=1, random_state=SEED) if len(shard) > 1 else shard
        units = unit_rows(pa.array(shard["embedding"])).astype(np.float32)
        layers = [layer.tobytes() for layer in build_graph(units)]
        columns = {"ids": [shard["vec_id"].to_numpy()], "vectors": [np.stack(shard["embedding"]).astype(np.float64).tobytes()]}
        return pd.DataFrame({"length": shard["length"].iloc[:1].to_numpy(), "shard": shard["shard"].iloc[:1].to_numpy(), **columns, "layers": [layers]})

    shard_of = F.pmod(place, F.col("shards")).cast("int").alias("shard")
    index = single.join(sizes, "length").select("vec_id", "embedding", "length", shard_of).groupBy("length", "shard").applyInPandas(
        built, "length int, shard int, ids array<long>, vectors binary, layers array<binary>"
    )
    index = materialize(index, "graph-index")

    # Packing order is fixed by the id, so a recomputed task packs the same blocks.
    asking = good.join(sizes, "length").where("_asks and blocks > 0").withColumn("block", F.pmod(place, F.col("blocks")).cast("int"))
    asking = asking.select("length", "shards", "block", "vec_id", "embedding")
    asking = asking.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    blocks = asking.select("length", F.col("block").alias("part")).distinct()
    asked = index.join(blocks, "length").groupBy("length", "shard", "part")

    def found(graph: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(graph) and len(queries):
            row = graph.iloc[0]
            ids = np.asarray(row["ids"])
            exact = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            exact = exact / np.abs(exact).max(axis=1, keepdims=True)
            exact = exact / np.linalg.norm(exact, axis=1, keepdims=True)
            units = exact.astype(np.float32)
            layers = [np.frombuffer(layer, np.int32).reshape(-1, DEGREE // (1 if i == 0 else 2)) for i, layer in enumerate(row["layers"])]
            wanted = unit_rows(pa.array(queries["embedding"]))
            asks = queries["vec_id"].to_numpy()
            for start in range(0, len(asks), 256):
                part = slice(start, start + 256)
                near = search_graph(units, layers, wanted[part].astype(np.float32))
                score = np.einsum("qd,qwd->qw", wanted[part], exact[near])
                other = np.where(near >= 0, ids[near], -1)
                score[near < 0] = -np.inf
                # One more than asked for, as the query itself may be among them.
                order = np.lexsort((other, -score), axis=1)[:, : k + 1]
                score, other = np.take_along_axis(score, order, 1), np.take_along_axis(other, order, 1)
                rows, columns = np.nonzero(score > -np.inf)
                out.append(pd.DataFrame({"query_id": asks[part][rows], "vec_id": other[rows, columns], "score": score[rows, columns]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    hits = asked.cogroup(asking.groupBy("length", "shard", "block")).applyInPandas(
        found, "query_id long, vec_id long, score double"
    )
    equal = single.where(F.size("equal") > 1).select("vec_id", "equal")
    each = F.explode(F.coalesce("equal", F.array("vec_id"))).alias("vec_id")
    hits = hits.join(equal, "vec_id", "left").select("query_id", each, "score").where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
