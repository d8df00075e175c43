"""Word shingles of whole texts, their one-permutation MinHash sketches and exact digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from geomarts.llm.batches import kept, pieces

CACHE_ENTRIES = 400_000


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles.

    Words are runs of characters other than space and the five ASCII controls
    from tab to carriage return, with A-Z lower-cased. A text with fewer words
    is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(kept("shingle words", _Hashes).__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    found = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        found = mix(found + hashed[i : len(words) - width + 1 + i])
    return np.unique(found)


@lru_cache(maxsize=4)
def _probes(bins: int) -> np.ndarray:
    """For each bin the order in which it asks other bins for a value, should it be empty."""
    return np.argsort(mix(np.arange(bins * bins, dtype=np.uint64).reshape(bins, bins) + np.uint64(977)), axis=1)


def bin_minima(hashes: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash in each of ``bins`` equal parts of the hash range, and which parts have one."""
    edges = np.arange(bins, dtype=np.uint64) * np.uint64(2**64 // bins)
    first = np.searchsorted(hashes, edges)
    filled = first < np.append(first[1:], len(hashes))
    return np.where(filled, hashes[np.minimum(first, len(hashes) - 1)], np.uint64(0)), filled


def sketch(hashes: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash with optimal densification.

    The hash range is cut into equal bins and each keeps its smallest hash. An
    empty bin takes the value of the first filled bin on its own fixed random
    walk, so two sets agree in any bin with probability equal to their similarity.
    """
    values, filled = bin_minima(hashes, bins)
    empty = np.flatnonzero(~filled)
    if len(empty):
        walk = _probes(bins)[empty]
        values[empty] = values[walk[np.arange(len(empty)), filled[walk].argmax(axis=1)]]
    return values


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` sketch values; the band's number is part of it."""
    bands = values[: len(values) // rows * rows].reshape(-1, rows)
    key = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        key = mix(key + column)
    return key


def near_set_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys that two sets share if one is the other plus at most one element."""
    parts = mix(hashes + np.uint64(1))
    whole = parts.sum(dtype=np.uint64)
    return mix(np.append(whole - parts, whole))


def sketches(docs: DataFrame, width: int, bins: int, rows: int, small: int, id_col: str, text_col: str) -> DataFrame:
    """Sketch every whole text.

    Returns the id as ``doc_id``, ``n_shingles``, ``digest`` (16 bytes, equal for equal
    sets; null without words), ``keys`` (bucket keys: one per band, and for sets of
    up to ``small`` shingles the exact near-set keys).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            sizes, digests, keys = [], [], []
            for text in batch.column(1).to_pylist():
                hashes = shingle_hashes(text, width)
                sizes.append(len(hashes))
                if not len(hashes):
                    digests.append(None)
                    keys.append([])
                    continue
                key = band_keys(sketch(hashes, bins), rows)
                if len(hashes) <= small:
                    key = np.append(key, near_set_keys(hashes))
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "keys"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc_id {kind}, n_shingles long, digest binary, keys array<long>"
    )


def shingle_sets(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """The full shingle set of every text: ``doc_id`` and ``shingles`` (distinct 64-bit hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            sets = [shingle_hashes(text, width).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, shingles array<long>")
