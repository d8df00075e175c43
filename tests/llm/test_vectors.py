"""Vector operators against brute force on small rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from geomarts.llm import near_vectors, neighbours


def _rows() -> tuple[np.ndarray, list[tuple]]:
    random = np.random.default_rng(1)
    vectors = random.normal(size=(400, 32))
    for i in range(0, 200, 4):
        vectors[i + 1 : i + 4] = vectors[i] + random.normal(size=(3, 32)) * random.choice([0.05, 0.14, 0.3])
    rows = [(i, v.tolist(), i % 8 // 4, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [0.0] * 32, 1, "x"), (902, [float("nan")] * 32, 1, "x"), (903, [], 1, "x"), (904, vectors[0].tolist(), None, "x")]
    return vectors, rows + odd


def test_near_vectors_equal_all_pairs(spark):
    vectors, rows = _rows()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(400) % 8 // 4
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, root string")
    got = {r.vec_id: r for r in near_vectors.near_duplicates(frame, 0.98).collect()}
    assert len(got) == 405
    assert [got[i].n_links for i in range(400)] == linked.sum(axis=1).tolist()
    assert all(got[i].component_id == i and got[i].n_links == 0 for i in range(900, 905))
    assert near_vectors.near_duplicates(frame.limit(0)).count() == 0


def test_nearest_vectors_reach_brute_force(spark):
    vectors, rows = _rows()
    frame = spark.createDataFrame(rows[:-1], "vec_id long, embedding array<double>, label int, rank string")
    got = neighbours.nearest(frame, F.col("vec_id") % 50 == 0, k=5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = set()
    for query in range(0, 400, 50):
        score = unit @ unit[query]
        score[query] = -2
        want |= {(query, int(i)) for i in np.argsort(-score)[:5]}
    found = {(r.query_id, r.vec_id) for r in got}
    assert len(got) == len(want) and len(found & want) >= 0.9 * len(want)
    assert all(abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12 for r in got)


def test_ties_among_many_equal_vectors(spark):
    # More equal vectors than a walk keeps in view.
    random = np.random.default_rng(3)
    vectors = random.normal(size=(700, 16))
    vectors[100:600] = vectors[100]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, F.col("vec_id").isin(102, 599), k=5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [100, 101, 103, 104, 105, 100, 101, 102, 103, 104]
