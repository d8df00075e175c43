"""The dataset manifest, embedding whitening and the token-counting machine, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from geomarts.llm import manifest, transducer, whitening


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root of a tree of runs of three, and each leaf's siblings put together."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash("".join(last[i : i + 3])) for i in range(0, len(last), 3)])
    paths = []
    for leaf in range(len(nodes)):
        at, path = leaf, ""
        for level in levels[:-1]:
            run = range(at // 3 * 3, min(at // 3 * 3 + 3, len(level)))
            path += "".join(level[i] for i in run if i != at)
            at //= 3
        paths.append(path)
    return levels[-1][0], paths


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


ROWS = [
    *[(i, "a", f"text {i}") for i in range(1, 31)],
    (40, "b", None), (41, "b", ""), (41, "b", ""), (42, None, "é\n"), (None, "c", "no id"), (43, "ü", "x"),
]


@pytest.mark.parametrize("levels", [1, 7])
def test_manifest_equals_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    # Columns named like the job's own don't disturb it.
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, text string").withColumns({"node": F.lit(1), "place": F.lit(2)})
    found = manifest.manifest(docs.repartition(5), ["doc_id", "source", "text"], keep={"copy": F.lit("0" * 64)})
    proofs = found.withColumn("proof", manifest.proof_digest(F.col("path")))
    proofs = proofs.withColumn("own", manifest.fold(F.col("leaf"), F.col("path")) == F.col("root"))
    proofs = proofs.withColumn("other", manifest.fold(F.col("copy"), F.col("path")) == F.col("root"))
    got = sorted((r.doc_id or 0, r.leaf, r.subroot, r.root, r.proof, r.own, r.other) for r in proofs.collect())

    groups: dict = {}
    for row in sorted(ROWS, key=lambda r: (r[0] or 0)):
        groups.setdefault(row[1], []).append((row[0] or 0, _hash("".join(map(_field, row)))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for _, leaf in groups[name]]) for name in names]
    root, upper = _tree([subroot for subroot, _ in trees])
    expected = [
        (doc, leaf, subroot, root, _hash(path + above), True, False)
        for name, (subroot, paths), above in zip(names, trees, upper, strict=True)
        for (doc, leaf), path in zip(groups[name], paths, strict=True)
    ]
    assert got == sorted(expected)


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, source string")
    row = manifest.manifest(docs, ["doc_id"]).first()
    assert row.leaf == row.root == _hash("1:1") and row.path == []
    assert manifest.manifest(docs.limit(0), ["doc_id"]).count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in rows], "vec_id long, embedding array<float>")


def test_whitening_equals_plain_covariance(spark):
    made = np.random.default_rng(1).normal(size=(300, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5])
    made[7] = made[8]
    odd = [(900, None), (901, [1, None, 1, 1, 1, 1]), (902, [np.nan] * 6), (903, [np.inf] * 6), (904, [])]
    vectors = _vectors(spark, [*enumerate(made), *odd]).repartition(4)
    model = whitening.fit(vectors, components=4)
    whole = np.floor(64 * made.astype(np.float32).astype(float)) + 1_000_000
    assert model.n == 300 and [int(s) for s in model.sums] == whole.sum(axis=0).astype(int).tolist()
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-10)
    assert np.allclose(np.abs(model.axes.T @ axes[:, ::-1][:, :4]), np.eye(4), atol=1e-8)

    found = whitening.whiten(vectors, model)
    rows = sorted(found.collect())
    assert [r.vec_id for r in rows] == list(range(300))
    exact = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(r.deviation) for r in rows] == exact.astype(int).tolist()
    assert whitening.identity_error(found, 4) < 1e-9


def test_whitening_without_variance_or_vectors(spark):
    assert whitening.fit(_vectors(spark, [(1, None)])) is None
    flat = whitening.fit(_vectors(spark, [(1, [1, 2]), (2, [1, 3]), (2, [1, 3])]))
    assert len(flat.variances) == 1
    with pytest.raises(ValueError, match="entries"):
        whitening.fit(_vectors(spark, [(1, [1, 2]), (2, [1])]))


def test_exact_sums_of_large_entries(spark):
    rows = [(i, [200_000.0 * (-1) ** i, float(i % 3)]) for i in range(9000)]
    vectors = _vectors(spark, rows).coalesce(1)
    model = whitening.fit(vectors)
    assert model.variances[0] == pytest.approx((64 * 200_000) ** 2, rel=1e-12)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_the_library(spark, model_file, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    # Made-up strings that look like special tokens, byte tokens or markup.
    texts += [None, "", " ", "   ", "\n\n", "<s>", "<0x0A>", "▁▁ ▁", "日本語のテキスト" * 40, "a" * 5000, "😀\u0000é é", " " * 70 + "x"]
    docs = spark.createDataFrame([(i % 150, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row long")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    expected = sorted((i % 150, len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts))
    for chunk in (transducer.CHUNK_CHARS, 37):
        got = transducer.count_tokens(docs.repartition(3), model_file, chunk_chars=chunk)
        assert sorted(map(tuple, got.collect())) == expected
    assert transducer.count_tokens(docs.limit(0), model_file).count() == 0


def test_state_maps_compose_at_any_cut(model_file):
    machine = transducer.Machine(transducer.piece_scores(model_file))
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pick = random.Random(5)
    for _ in range(500):
        text = "".join(pick.choice("  abthe nzing0,.\nßé中国😀") for _ in range(pick.randint(1, 40)))
        spaced = "▁" + text.replace(" ", "▁")
        size = pick.randint(1, 9)
        maps = [transducer.chunk_map(machine, spaced[i : i + size]) for i in range(0, len(spaced), size)]
        whole = transducer.compose(machine, maps)
        assert machine.count(whole.head) + (whole.tokens or 0) + machine.count(whole.tail) == len(library.encode(text))
