"""Recurring lines across documents, found with a template tree as used for log files.

Each line is parsed down a tree of fixed depth: its number of words, then its leading
words, with words that hold digits taken as variable. Lines that end in one leaf and
agree in most places share a template; the places where they differ are its variable
fields. A template that recurs across many unlike documents is boilerplate, and its
lines are dropped.

Passages repeated inside longer lines are found by their runs of words, wherever they
start: a sample of runs that hits every passage finds the places, and all runs around
them show how far the passage reaches.

Copies of one document also share their lines, edited copies too. Documents that share
most of their word shingles therefore count as one; they are left to document
de-duplication.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import kept, pieces, runs
from geomarts.llm.near_text import near_duplicates
from geomarts.llm.shingles import CACHE_ENTRIES, mix
from geomarts.session import materialize, release, written_mark

LEADING_WORDS = 3
# Share of places in which a line must agree with its template.
AGREEMENT = 0.7
# Documents are copies if they share this percentage of their shingles of so many words.
COPY_PERCENT, COPY_WIDTH = 70, 3
# Only documents with this share of their words in lines that others hold too, or of their sampled runs
# of words in other documents, can be copies.
SHARED_WORDS, SHARED_RUNS = 0.5, 0.25
# Lines of so many words don't recur by chance: a few documents are enough.
LONG_WORDS, LONG_DOCS = 20, 3
# Passages of so many words are found inside lines, too.
PASSAGE_WORDS = 50
# Runs of words of which one is sampled at least.
SAMPLED_RUNS = PASSAGE_WORDS - LONG_WORDS + 1
# Very short lines also recur by chance: they must stand in so many times more documents.
SHORT_TIMES = 5


class _Words(dict):
    """Hashes of words; 0 for a variable word."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        variable = any(map(str.isdigit, word))
        value = self[word] = 0 if variable else xxhash.xxh32_intdigest(word) | 1
        return value


_FACTOR = 0x9E3779B97F4A7C15
_WORD = re.compile(r"\S+[^\S\n]*")


def _line_key(line: str) -> int:
    return xxhash.xxh64_intdigest(line.strip())


def _word_runs(text: str | None) -> np.ndarray:
    """A hash of every run of ``LONG_WORDS`` words, by the place of its first word."""
    words = (text or "").split()
    if len(words) < LONG_WORDS:
        return np.empty(0, np.uint64)
    hashed = mix(np.fromiter(map(kept("line words", _Words).__getitem__, words), np.uint64, len(words)) + np.uint64(1))
    # Differences of a running sum of words times rising powers, each brought back to the same power.
    sums = np.zeros(len(words) + 1, np.uint64)
    sums[1:] = np.cumsum(hashed * np.cumprod(np.full(len(words), _FACTOR, np.uint64)))
    back = np.cumprod(np.full(len(words), pow(_FACTOR, -1, 2**64), np.uint64))
    return mix((sums[LONG_WORDS:] - sums[:-LONG_WORDS]) * back[: len(words) - LONG_WORDS + 1])


def _sampled(found: np.ndarray) -> np.ndarray:
    """The smallest of any ``SAMPLED_RUNS`` neighbouring hashes: equal passages give equal samples."""
    if len(found) < SAMPLED_RUNS:
        return found[:0]
    width = 1
    while width < SAMPLED_RUNS:
        step = min(width, SAMPLED_RUNS - width)
        found, width = np.minimum(found[:-step], found[step:]), width + step
    return np.unique(found)


def _around(found: np.ndarray, sampled: np.ndarray) -> np.ndarray:
    """The hashes at most ``SAMPLED_RUNS`` places from a sampled one."""
    at = np.flatnonzero(np.isin(found, sampled))
    edges = np.zeros(len(found) + 1, np.int64)
    np.add.at(edges, np.maximum(at - SAMPLED_RUNS, 0), 1)
    np.add.at(edges, np.minimum(at + SAMPLED_RUNS + 1, len(found)), -1)
    return np.unique(found[np.cumsum(edges[:-1]) > 0])


def _passage_spans(text: str, passages: np.ndarray) -> list[tuple[int, int]]:
    """Where in the text recurring runs of words cover a whole passage."""
    at = np.flatnonzero(np.isin(_word_runs(text), passages))
    parts = np.split(at, np.flatnonzero(np.diff(at) > LONG_WORDS) + 1) if len(at) else []
    ends = [(part[0], part[-1] + LONG_WORDS - 1) for part in parts if part[-1] + LONG_WORDS - part[0] >= PASSAGE_WORDS]
    words = [found.span() for found in _WORD.finditer(text)] if ends else []
    return [(words[first][0], words[last][1]) for first, last in ends]


def _without(text: str, lines: set[int], passages: np.ndarray) -> tuple[str, int]:
    """The text without these lines and passages, and how many of them it held."""
    spans = _passage_spans(text, passages) if len(passages) else []
    kept, dropped, start = [], len(spans), 0
    for line in text.split("\n"):
        end = start + len(line)
        inside = [(max(a, start), min(b, end)) for a, b in spans if a < end and b > start]
        if _line_key(line) in lines:
            dropped += 1
        elif inside:
            edges = [start, *(edge for span in inside for edge in span), end]
            left = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            if left.strip():
                kept.append(left)
        else:
            kept.append(line)
        start = end + 1
    return "\n".join(kept), dropped


def _parsed(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: its document, key (``unit``), leaf and words as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            rows, keys, sizes, flat = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for line in (text or "").split("\n"):
                    words = line.split()
                    if words:
                        rows.append(row)
                        keys.append(_line_key(line))
                        sizes.append(len(words))
                        flat += words
            if not rows:
                continue
            hashed = np.fromiter(map(kept("line words", _Words).__getitem__, flat), np.uint32, len(flat))
            sizes, keys = np.array(sizes), np.array(keys, np.uint64)
            starts = np.cumsum(sizes) - sizes
            # Without a fixed word there is no template: such lines only equal themselves.
            bare = np.repeat(np.add.reduceat(hashed != 0, starts, dtype=np.int64) == 0, sizes)
            hashed = np.where(bare, np.repeat(keys, sizes).astype(np.uint32), hashed)
            leaf = sizes.astype(np.uint64)
            for i in range(LEADING_WORDS):
                word = hashed[np.minimum(starts + i, len(hashed) - 1)]
                leaf = mix(leaf + np.where(i < sizes, word, 0).astype(np.uint64) + np.uint64(1))
            words = pa.ListArray.from_arrays(pa.array(np.append(starts, len(flat)), pa.int32()), pa.array(hashed.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(keys.view(np.int64)), pa.array(leaf.view(np.int64)), words],
                ["doc_id", "unit", "leaf", "words"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, unit long, leaf long, words array<int>")


def _usual(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent word at each place, and how often it stands there."""
    usual, often = [], []
    for column in words.T:
        values, which = np.unique(column, return_inverse=True)
        totals = np.bincount(which, counts)
        usual.append(values[totals.argmax()])
        often.append(totals.max())
    return np.array(usual), np.array(often)


def leaf_templates(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The template of each line of a leaf, as a number; -1 for a line like no other.

    ``words`` has a row per distinct line and ``counts`` says how often each occurs.
    Lines that don't fit the usual words are parted by their word at one place, the one
    where most of them agree, and each part is searched for templates in turn.
    """
    found, templates, waiting = np.full(len(words), -1), 0, [np.arange(len(words))]
    while waiting:
        rows = waiting.pop()
        usual, _ = _usual(words[rows], counts[rows])
        fits = (words[rows] == usual).sum(axis=1) >= words.shape[1] * AGREEMENT
        if fits.sum() > 1:
            found[rows[fits]] = templates
            templates += 1
        rest = rows[~fits]
        if len(rest) < 2:
            continue
        _, often = _usual(words[rest], counts[rest])
        often[often == counts[rest].sum()] = 0
        if not often.any():
            waiting.append(rest)
            continue
        column = words[rest, often.argmax()]
        order = np.argsort(column, kind="stable")
        parts = np.split(rest[order], np.flatnonzero(np.diff(column[order])) + 1)
        waiting += [part for part in parts if len(part) > 1]
    return found


def _named(texts: DataFrame) -> DataFrame:
    """The template of every distinct line that shares one with others of its leaf."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf in runs(batches, 1):
            words = np.asarray(leaf["words"].combine_chunks().flatten()).reshape(leaf.num_rows, -1)
            number = leaf_templates(words, np.asarray(leaf["n"]))
            shared = np.flatnonzero(number >= 0)
            if len(shared):
                template = mix(np.asarray(leaf["leaf"])[shared].view(np.uint64) + number[shared].astype(np.uint64) + np.uint64(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.asarray(leaf["unit"])[shared]), pa.array(template.view(np.int64))], ["unit", "template"]
                )

    dealt = texts.select("leaf", "unit", "n", "words").repartition("leaf").sortWithinPartitions("leaf", "unit")
    return dealt.mapInArrow(run, "unit long, template long")


def _word_samples(docs: DataFrame) -> DataFrame:
    """The sampled runs of words of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            found = [_sampled(_word_runs(text)) for text in batch.column(1).to_pylist()]
            yield _run_rows(batch.column(0), found)

    return docs.mapInArrow(run, f"doc_id {kind}, run long")


def _run_rows(ids: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
    rows = np.repeat(np.arange(len(found)), list(map(len, found)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "run"])


def _possible_copies(docs: DataFrame, lines: DataFrame, held: DataFrame, samples: DataFrame) -> DataFrame:
    """Texts of the documents that may have copies, by a hash of their id.

    Copies share lines or, where an edit changed a long line, runs of words within them.
    """
    spread = held.groupBy("template").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b")
    shared = held.join(spread, "template", "left_semi").groupBy("doc_id").agg(F.sum("n_words").alias("shared"))
    sizes = lines.groupBy("doc_id").agg(F.sum(F.size("words")).alias("n_words"))
    alike = shared.join(sizes, "doc_id").where(F.col("shared") >= F.col("n_words") * SHARED_WORDS).select("doc_id")
    often = _often(samples).withColumn("often", F.lit(1))
    by_runs = samples.join(often, "run", "left").groupBy("doc_id").agg((F.count("often") / F.count("run")).alias("share"))
    alike = alike.union(by_runs.where(F.col("share") >= SHARED_RUNS).select("doc_id"))
    return docs.join(alike, "doc_id", "left_semi").select(F.xxhash64("doc_id").alias("doc_id"), "text")


def _origins(texts: DataFrame) -> DataFrame:
    """The group of copies, as ``origin``, of every document among ``texts``."""
    groups = near_duplicates(texts, COPY_WIDTH, COPY_PERCENT)
    return groups.groupBy(F.col("doc_id").alias("own")).agg(F.min("component_id").alias("origin"))


def _often(samples: DataFrame) -> DataFrame:
    """Sampled runs that stand in enough documents to be a recurring passage."""
    return samples.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LONG_DOCS).select("run")


def _recurring_passages(docs: DataFrame, origins: DataFrame, samples: DataFrame) -> DataFrame:
    """Per document, as ``passages``, its runs of words around repeated samples that unlike documents share."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            near = [np.array(runs_, np.int64).view(np.uint64) for runs_ in batch.column(2).to_pylist()]
            found = [_around(_word_runs(text), runs_) for text, runs_ in zip(batch.column(1).to_pylist(), near, strict=True)]
            yield _run_rows(batch.column(0), found)

    near = samples.join(_often(samples), "run", "left_semi").groupBy("doc_id").agg(F.collect_set("run").alias("near"))
    every = docs.join(near, "doc_id").select("doc_id", "text", "near").mapInArrow(run, f"doc_id {kind}, run long")
    every = every.withColumn("own", F.xxhash64("doc_id")).join(origins, "own", "left")
    every = materialize(every.select("doc_id", "run", F.coalesce("origin", "own").alias("origin")), "template-runs")
    shared = every.groupBy("run").agg(F.count_distinct("origin").alias("docs")).where(F.col("docs") >= LONG_DOCS)
    return every.join(shared, "run", "left_semi").groupBy("doc_id").agg(F.collect_set("run").alias("passages"))


def _enough(n_words: Column, min_docs: int, min_words: int) -> Column:
    """Unlike documents in which a line of so many words must stand to be boilerplate."""
    few = F.when(n_words < min_words, min_docs * SHORT_TIMES).otherwise(min_docs)
    return F.when(n_words >= LONG_WORDS, min(min_docs, LONG_DOCS)).otherwise(few)


def recurring_lines(
    docs: DataFrame, min_docs: int = 10, min_words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Lines whose template recurs in at least ``min_docs`` unlike documents (long lines: three), per document.

    Returns ``doc_id``, ``lines``, the keys of its recurring lines, and ``passages``, the
    hashes of runs of words that recur in three; documents without any are left out. Lines with fewer than ``min_words`` words need five times as many documents.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    samples = materialize(_word_samples(docs), "template-samples")
    mark = written_mark()
    lines = materialize(_parsed(docs), "template-lines")

    # A template lies in one leaf, so a line alone in its leaf is in no other document.
    leaves = lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), (F.min("unit") != F.max("unit")).alias("varied"))
    busy = lines.join(leaves.where("n > 1").select("leaf", "varied"), "leaf")
    texts = busy.where("varied").groupBy("leaf", "unit").agg(F.count(F.lit(1)).alias("n"), F.first("words").alias("words"))
    # A line unlike all others of its leaf is a template of its own, without variable fields.
    held = busy.select("doc_id", "unit", F.size("words").alias("n_words")).join(_named(texts), "unit", "left")
    held = materialize(held.withColumn("template", F.coalesce("template", "unit")), "template-held")

    copies = materialize(_possible_copies(docs, lines, held, samples), "template-copies")
    # The parsed lines, about as large as the texts, aren't read again.
    release(docs.sparkSession, mark, keep=2)
    origins = materialize(_origins(copies), "template-groups")
    own = held.withColumn("own", F.xxhash64("doc_id")).join(origins, "own", "left")
    held = materialize(own.withColumn("origin", F.coalesce("origin", "own")).drop("own"), "template-origins")
    # Only the groups and these lines are read from here on.
    release(docs.sparkSession, mark, keep=2)
    counts = held.groupBy("template", "n_words").agg(F.count_distinct("origin").alias("docs"))
    recurring = counts.where(F.col("docs") >= _enough(F.col("n_words"), min_docs, min_words))
    found = held.join(recurring, "template", "left_semi").select("doc_id", "unit")
    found = found.groupBy("doc_id").agg(F.collect_set("unit").alias("lines"))
    return found.join(_recurring_passages(docs, origins, samples), "doc_id", "full")


def drop_recurring_lines(
    docs: DataFrame, min_docs: int = 10, min_words: int = 3, id_col: str = "doc_id", text_col: str = "text",
    count_col: str = "n_dropped",
) -> DataFrame:
    """Remove recurring lines, and recurring passages of 50 words or more inside lines, from every text.

    Returns all rows and columns of ``docs``, the text without them, and their number as
    ``count_col`` (replacing a column of that name). Texts without recurring lines, null
    and empty texts and rows without an id stay exactly as they are.
    """

    def cut(texts: pd.Series, lines: pd.Series, passages: pd.Series) -> pd.DataFrame:
        out = []
        for text, *keys in zip(texts, lines, passages, strict=True):
            gone = [np.array([] if k is None else k, np.int64).view(np.uint64) for k in keys]
            found = text is not None and any(map(len, gone))
            out.append(_without(text, set(gone[0].tolist()), gone[1]) if found else (None, 0))
        return pd.DataFrame(out, columns=["text", "n"])

    found = recurring_lines(docs, min_docs, min_words, id_col, text_col).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"), F.col("passages").alias("_passages"))
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id")).join(found, "_id", "left")
    rows = rows.withColumn("_after", F.pandas_udf(cut, "text string, n long")(F.col(f"_row.{text_col}"), F.col("_lines"), F.col("_passages")))
    changed = F.col("_after.n") > 0
    text = F.when(changed, F.col("_after.text")).otherwise(F.col(f"_row.{text_col}"))
    columns = [text.alias(c) if c == text_col else F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c != count_col]
    return rows.select(*columns, F.when(changed, F.col("_after.n")).otherwise(0).cast("long").alias(count_col))
