"""Near-duplicate documents by word shingles: MinHash buckets, star edges, exact confirmation.

Equal shingle sets are folded into one representative first, so a text copied a
million times costs one sketch in the steps that follow. Each bucket of sketches
then proposes edges from its members to one centre, the member whose other buckets
are fullest: in a group of edited copies that is the text nearest to the original,
so a star reaches what all pairs would. Where a star leaves a bucket in several
parts, the small parts are compared with the whole bucket in blocks, and only pairs
that may join two parts come out. Every proposed edge is confirmed on full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import pieces, runs
from geomarts.llm.shingles import bin_minima, mix, shingle_sets, sketches
from geomarts.operators.graph import component_roots
from geomarts.operators.skew import look_up
from geomarts.session import materialize

BINS = 200
BAND_ROWS = 5
# Bins of the finer sketches that leftover parts of a bucket are compared by.
FINE_BINS = 1024
# Rows of one bucket that a task holds from either side.
BLOCK_ROWS = 4096


def _similar(shared: Column, left: Column, right: Column, percent: int) -> Column:
    return shared * 100 >= (left + right - shared) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``(a, b)`` pairs whose full shingle sets are similar enough."""
    members = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b")), "b")
    both = members.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a")), "a")
    shared = F.size(F.array_intersect("_a", "_b"))
    return both.where(_similar(shared, F.size("_a"), F.size("_b"), percent)).select("a", "b")


def _star_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pair every bucket member with the bucket's centre, where their sizes allow a link."""
    reach = rows.groupBy("doc_id").agg(F.sum("in_bucket").alias("reach"))
    ranked = rows.join(reach, "doc_id")
    centre = ranked.groupBy("key").agg(F.min(F.struct(-F.col("reach"), "doc_id", "n_shingles")).alias("centre"))
    fits = F.least("n_shingles", "centre.n_shingles") * 100 >= F.greatest("n_shingles", "centre.n_shingles") * percent
    return rows.join(centre, "key").where((F.col("doc_id") != F.col("centre.doc_id")) & fits).select(
        F.col("centre.doc_id").alias("a"), F.col("doc_id").alias("b")
    ).distinct()


def _fine(sets: DataFrame) -> DataFrame:
    """The smallest hash of each of many bins per document, in 16 bits; 0 marks an empty bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            bits = []
            for hashes in batch.column(1):
                lowest, filled = bin_minima(np.sort(np.asarray(hashes.values).view(np.uint64)), FINE_BINS)
                bits.append(np.where(filled, mix(lowest).astype(np.uint16) | np.uint16(1), np.uint16(0)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], ["doc_id", "bits"])

    kind = sets.schema["doc_id"].dataType.simpleString()
    return sets.select("doc_id", "shingles").mapInArrow(run, f"doc_id {kind}, bits binary")


def _leftover_pairs(rows: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that may join parts of a bucket which the star edges left apart.

    The rows outside a bucket's largest part meet all rows of the bucket in blocks.
    A block returns the pairs from different parts whose finer sketches agree within
    four standard errors of the wanted similarity, each pair in one bucket only. A
    filled bin shows one shingle of the pair's union, so the error shrinks to nothing
    for texts with fewer shingles than bins.
    """
    named = roots.select(F.col("vertex").alias("doc_id"), "root")
    rows = rows.join(named, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    parts = rows.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    split = parts.groupBy("key").agg(
        F.max(F.struct("n", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("parts"), F.sum("n").alias("n")
    ).where("parts > 1").select("key", "main", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = materialize(rows.join(split, "key").select("key", "doc_id", "n_shingles", "root", "main", "blocks"), "near-leftovers")

    fine = _fine(sets.join(rows.select("doc_id").distinct(), "doc_id", "left_semi"))
    keys = rows.groupBy("doc_id").agg(F.array_sort(F.collect_set("key")).alias("keys"))
    full = rows.join(fine.join(keys, "doc_id"), "doc_id")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["key", "doc_id", "n_shingles", "root", "bits", "keys"]
    left = full.where("root <> main").select(*columns, own.alias("x"), others.alias("y"), F.lit(True).alias("asks"))
    right = full.select(*columns, own.alias("y"), others.alias("x"), F.lit(False).alias("asks"))
    blocks = left.unionByName(right).select("key", "x", "y", "asks", *columns[1:])
    wanted = percent / 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, 3):
            asks = np.asarray(block["asks"])
            if not asks.any():
                continue
            key = block["key"][0].as_py()
            ids, roots_, sizes = (np.asarray(block[c]) for c in ("doc_id", "root", "n_shingles"))
            bits = np.frombuffer(b"".join(block["bits"].to_pylist()), np.uint16).reshape(len(ids), FINE_BINS)
            keys_ = block["keys"].to_pylist()
            others_ = np.flatnonzero(~asks)
            found = []
            for i in np.flatnonzero(asks):
                there = others_[roots_[others_] != roots_[i]]
                fits = np.minimum(sizes[there], sizes[i]) * 100 >= np.maximum(sizes[there], sizes[i]) * percent
                there = there[fits]
                agree = ((bits[there] == bits[i]) & (bits[i] != 0)).sum(axis=1)
                shown = ((bits[there] | bits[i]) != 0).sum(axis=1)
                unseen = np.clip(1 - shown * (1 + wanted) / (sizes[there] + sizes[i]), 0.01, 1)
                near = there[agree >= shown * wanted - 4 * np.sqrt(wanted * (1 - wanted) * shown * unseen)]
                found += [(ids[i], ids[j]) for j in near if min(set(keys_[i]) & set(keys_[j])) == key]
            if found:
                pairs = np.array(found)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], ["a", "b"])

    dealt = blocks.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents linked by a shingle similarity (Jaccard) of at least ``percent``.

    Returns one row per input row: ``doc_id`` (long), ``n_shingles`` (size of its
    set of distinct ``width``-word shingles), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (whether that is its own).
    A text with fewer words is one shingle. A null, empty or blank text has none
    and is linked with nothing. Rows that repeat an id share their groups.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    # Up to this size two similar sets differ by one element at most (or two, one each way).
    small = math.ceil(200 / (100 - percent)) - 1 if percent < 100 else 0
    known = materialize(sketches(docs, width, BINS, BAND_ROWS, small, "doc_id", "text"), "near-sketches")
    classes = known.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    classes = materialize(classes, "near-classes")

    single = known.join(classes.select(F.col("first").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    rows = single.select("doc_id", "n_shingles", F.explode("keys").alias("key")).distinct()
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("in_bucket")).where("in_bucket > 1")
    rows = materialize(rows.join(shared, "key"), "near-buckets")
    sets = docs.join(rows.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = materialize(shingle_sets(sets, width, "doc_id", "text").dropDuplicates(["doc_id"]), "near-sets")

    links = materialize(_confirmed(_star_pairs(rows, percent), sets, percent), "near-links")
    roots = component_roots(links, "a", "b")
    more = materialize(_confirmed(_leftover_pairs(rows, roots, sets, percent), sets, percent), "near-links")
    if not more.isEmpty():
        roots = component_roots(links.unionByName(more), "a", "b")

    groups = classes.join(roots.withColumnRenamed("vertex", "first"), "first", "left").select(
        "digest", F.coalesce("root", "first").alias("root")
    )
    component = F.coalesce("root", "doc_id")
    return look_up(known.select("doc_id", "n_shingles", "digest"), groups, ["digest"], "doc_id").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
