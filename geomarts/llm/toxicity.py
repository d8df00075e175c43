"""Toxicity of texts by a small convolutional classifier over hashed words.

A word's embedding is the mean of hashed embeddings of the word and of its beginnings,
so inflected and compounded forms share what was learned about their stem. Filters of
several widths slide over the words, the strongest answer of each filter is kept, and
a linear layer turns these into a score. Every word of a text is read, however long it is.

The model learns from every labelled text. Tasks train copies of it on shares of the texts,
and after each round the copies are averaged. Its size depends on its parameters alone.
"""

from __future__ import annotations

import copy
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import kept, pieces
from geomarts.session import materialize, release, written_mark

BUCKETS = 1 << 16
DIMENSIONS = 16
FILTERS = 12
WIDTHS = (1, 2, 3)
STEMS = (4, 5)
# Words a worker keeps answers for before it starts afresh.
CACHE_WORDS = 150_000
# At this score a text counts as toxic unless its language has a threshold of its own.
THRESHOLD = 0.7
# Every so many labelled texts one is held back from learning and only sets the calibration.
HELD_BACK = 5
# Toxic texts needed to set a cut. With fewer held back, the texts learned from set it, too.
ENOUGH = 20
# Rounds of training after each of which the tasks' copies of the model are averaged.
ROUNDS = 6
# Texts that a task learns from in a round, unless that took more than MOST_TASKS tasks.
TASK_TEXTS = 2000
MOST_TASKS = 128
# Words in one gradient step, unless a single text has more.
STEP_WORDS = 1 << 17
# Weights averaged together.
BLOCK = 1 << 14

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORD.findall((text or "").lower())


def word_features(words: list[str]) -> np.ndarray:
    """Buckets of each word and of its beginnings; a short word stands in for a missing beginning."""
    crc, outset = zlib.crc32, zlib.crc32(b"=")
    columns = [[crc(word.encode(), outset) for word in words], *([crc(word[:n].encode()) for word in words] for n in STEMS)]
    return np.array(columns, np.int64).T % BUCKETS


@dataclass
class Model:
    """Weights of the classifier, and thresholds by language."""

    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    bias: dict[int, np.ndarray]
    out: np.ndarray
    out_bias: float = 0.0
    centre: float = 0.0
    slope: float = 1.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, raw: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1; the best cut on held-back training texts lies at THRESHOLD."""
        at = self.slope * (raw - self.centre) + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(at, -30, 30)))


def _new_model() -> Model:
    random = np.random.default_rng(3)
    return Model(
        random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32),
        {w: random.normal(0, 0.4, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS},
        {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
        random.normal(0.3, 0.1, FILTERS * len(WIDTHS)).astype(np.float32),
    )


def _parts(model: Model) -> list[np.ndarray]:
    """The arrays of weights, in a fixed order."""
    return [model.embedding, *model.filters.values(), *model.bias.values(), model.out]


def _flat(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([array.ravel() for array in arrays])


def _unflat(row: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    ends = np.cumsum([array.size for array in like])
    return [part.reshape(array.shape) for part, array in zip(np.split(row, ends[:-1]), like, strict=True)]


def _layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts begin in a row of words in which each is followed by empty places.

    The places keep every filter position of one text clear of the next.
    """
    pad = max(WIDTHS) - 1
    starts = np.concatenate([[0], np.cumsum(np.maximum(lengths, 1) + pad)])
    return starts[:-1], starts[1:] - pad


def _strongest(answers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The largest answer of each filter within each text."""
    return np.maximum.reduceat(answers, np.stack([starts, ends], axis=1).ravel()[:-1], axis=0)[::2]


class _Trainer:
    """Gradient steps with a learning rate per weight (Adagrad).

    ``squares`` are the squared gradients so far, in the order of the model's weights.
    """

    def __init__(self, model: Model, squares: list[np.ndarray] | None = None, rate: float = 0.15):
        self.model, self.rate = model, rate
        self.squares = squares or [np.full(part.shape, 1e-3, np.float32) for part in _parts(model)]
        self._places = {id(part): i for i, part in enumerate(_parts(model))}

    def _move(self, weights: np.ndarray, change: np.ndarray, rows: np.ndarray | None = None) -> None:
        squares = self.squares[self._places[id(weights)]]
        at = slice(None) if rows is None else rows
        squares[at] += change**2
        weights[at] -= self.rate * change / np.sqrt(squares[at])

    def learn(self, texts: list[str], labels: np.ndarray, importance: float, epochs: int, seed: int) -> None:
        """Take steps over the texts in random order, ``epochs`` times; toxic ones weigh ``importance``."""
        ids: dict[str, int] = {}
        rows = [np.array([ids.setdefault(word, len(ids)) for word in words_of(text)], np.int64) for text in texts]
        features = word_features(list(ids) or [""])
        weights, lengths, random = np.where(labels > 0, importance, 1.0), np.array(list(map(len, rows))), np.random.default_rng(seed)
        for _ in range(epochs):
            for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
                # Batches of long texts are taken in several steps.
                cuts = np.flatnonzero(np.diff(np.cumsum(lengths[batch]) // STEP_WORDS)) + 1
                for part in np.split(batch, cuts):
                    self.step([rows[i] for i in part], features, labels[part], weights[part])

    def step(self, texts: list[np.ndarray], features: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> None:
        """One step on a batch; ``texts`` index ``features``, the buckets of each word."""
        model = self.model
        used, where = np.unique(np.concatenate([*texts, [0]]), return_inverse=True)
        embedded = np.vstack([model.embedding[features[used]].mean(axis=1), np.zeros((1, DIMENSIONS), np.float32)])
        starts, ends = _layout(np.array(list(map(len, texts))))
        row = np.full(ends[-1] + max(WIDTHS), len(used), np.int64)
        at = 0
        for start, text in zip(starts, texts, strict=True):
            row[start : start + len(text)] = where[at : at + len(text)]
            at += len(text)
        pooled, chosen = [], []
        for width in WIDTHS:
            answers = sum((embedded @ model.filters[width][j])[row[j : ends[-1] + j]] for j in range(width))
            best = np.stack([start + answers[start:end].argmax(axis=0) for start, end in zip(starts, ends, strict=True)])
            chosen.append(best)
            pooled.append(np.take_along_axis(answers, best, 0) + model.bias[width])
        active = np.maximum(np.concatenate(pooled, axis=1), 0)
        raw = active @ model.out + model.out_bias
        error = ((1 / (1 + np.exp(-raw)) - labels) * importance / len(labels)).astype(np.float32)

        down = error[:, None] * model.out * (active > 0)
        self._move(model.out, active.T @ error + 1e-4 * model.out)
        model.out_bias -= 0.5 * float(error.sum())
        slope = np.zeros_like(embedded)
        for i, width in enumerate(WIDTHS):
            part = down[:, i * FILTERS : (i + 1) * FILTERS]
            change = np.zeros_like(model.filters[width])
            for j in range(width):
                words = row[chosen[i] + j]
                change[j] = np.einsum("tf,tfd->df", part, embedded[words])
                np.add.at(slope, words.ravel(), (part[:, :, None] * model.filters[width][j].T).reshape(-1, DIMENSIONS))
            self._move(model.filters[width], change)
            self._move(model.bias[width], part.sum(axis=0))
        touched = np.flatnonzero(np.abs(slope[:-1]).sum(axis=1))
        buckets, spot = np.unique(features[used[touched]].ravel(), return_inverse=True)
        change = np.zeros((len(buckets), DIMENSIONS), np.float32)
        np.add.at(change, spot, np.repeat(slope[touched] / features.shape[1], features.shape[1], axis=0))
        self._move(model.embedding, change, buckets)


class Scorer:
    """Scores texts with a trained model; keeps the filters' answers to known words."""

    def __init__(self, model: Model):
        self.model = model
        # Filters applied to every bucket once: scoring a word is then one mean of table rows.
        self.table = np.stack([model.embedding @ model.filters[w][j] for w in WIDTHS for j in range(w)])
        self._restart()

    def _restart(self) -> None:
        self.known: dict[str, int] = {"": 0}
        # Room for all words kept: memory is only taken as rows are filled, and growing would hold two copies.
        self.answers = np.zeros((len(self.table), 2 * CACHE_WORDS, FILTERS), np.float32)

    def raw(self, texts: list[str | None]) -> np.ndarray:
        """Uncalibrated scores."""
        if len(self.known) > CACHE_WORDS:
            self._restart()
        found = [words_of(text) for text in texts]
        new = [word for word in set().union(*found) if word not in self.known]
        if new:
            first = len(self.known)
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
            size = self.answers.shape[1]
            if len(self.known) > size:
                more = np.zeros((len(self.table), max(size, len(new)), FILTERS), np.float32)
                self.answers = np.concatenate([self.answers, more], axis=1)
            buckets = word_features(new)
            for answers, table in zip(self.answers, self.table, strict=True):
                answers[first : first + len(new)] = sum(np.take(table, column, axis=0) for column in buckets.T) / buckets.shape[1]
        starts, ends = _layout(np.array(list(map(len, found))))
        row = np.zeros(ends[-1] + max(WIDTHS), np.int64)
        for start, words in zip(starts, found, strict=True):
            row[start : start + len(words)] = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        pooled, answers = [], iter(self.answers)
        for width in WIDTHS:
            total = 0
            for j in range(width):
                total = total + np.take(next(answers), row[j : ends[-1] + j], axis=0)
            pooled.append(_strongest(np.vstack([total, total[-1:]]), starts, ends) + self.model.bias[width])
        return np.maximum(np.concatenate(pooled, axis=1), 0) @ self.model.out + self.model.out_bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self.model.score(self.raw(texts))


def _best_cut(raw: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The cut with the best F1, in the middle of the gap it lies in.

    ``toxic`` of the ``texts`` that have each raw score are toxic.
    """
    order = np.argsort(-raw)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + toxic.sum())
    last = int(f1.argmax())
    return float((raw[order[last]] + raw[order[min(last + 1, len(raw) - 1)]]) / 2)


def _calibrate(model: Model, raw: np.ndarray, toxic: np.ndarray, texts: np.ndarray, langs: np.ndarray) -> Model:
    """Set the model's cut, slope and thresholds from counts of texts by raw score and language."""
    model.centre = _best_cut(raw, toxic, texts)
    apart = np.average(raw, weights=toxic) - np.average(raw, weights=texts - toxic)
    model.slope = 8 / max(float(apart), 1e-3)
    for lang in sorted(set(langs) - {""}):
        own = langs == lang
        if ENOUGH <= toxic[own].sum() < texts[own].sum():
            cut = _best_cut(raw[own], toxic[own], texts[own])
            model.thresholds[str(lang)] = float(model.score(np.array([cut]))[0])
    return model


def _untrained() -> Model:
    """A model that scores every text alike, below the threshold."""
    model = _new_model()
    model.out[:] = 0
    model.centre = 3.0
    return model


def _epochs(texts: int) -> int:
    """Times that a single task goes over its texts: more often when they are few."""
    return 5 * max(1, TASK_TEXTS // max(1, texts))


def train(texts: list[str], labels: np.ndarray, langs: list[str | None], held_back: int = HELD_BACK) -> Model:
    """Train on labelled texts in memory; every ``held_back``-th one only sets the calibration.

    Languages calibrate thresholds alone and are never an input of a score. Without texts
    of both labels the model scores every text alike, below the threshold.
    """
    labels = np.asarray(labels, np.float32)
    if not 0 < labels.sum() < len(labels):
        return _untrained()
    model = _new_model()
    backs = np.arange(len(texts)) % held_back == held_back - 1
    learn = np.flatnonzero(~backs)
    rare = max(1.0, (1 - labels[learn]).sum() / max(1.0, labels[learn].sum()))
    _Trainer(model).learn([texts[i] for i in learn], labels[learn], rare, _epochs(len(learn)), seed=5)
    check = np.flatnonzero(backs) if ENOUGH <= labels[backs].sum() < backs.sum() else np.arange(len(texts))
    scorer = Scorer(model)
    raw = np.concatenate([scorer.raw([texts[i]]) for i in check])
    return _calibrate(model, raw, labels[check], np.ones(len(check)), np.array([langs[i] or "" for i in check]))


def _train_round(texts: DataFrame, tasks: int, state: tuple[Model, list], importance: float, epochs: int, seed: int) -> tuple[Model, list]:
    """Let ``tasks`` tasks train a copy of the model each, and average what they changed.

    A change counts by the squared gradients behind it, so what one task learned about a rare
    word isn't thinned by the others that never met it. The sums are formed in blocks of weights.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(state)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, squares = shared.value
        model, squares = copy.deepcopy((model, squares))
        trainer, task, steps = _Trainer(model, squares), TaskContext.get().partitionId(), 0
        for piece in pieces(batches, 0, 16 << 20):
            if piece.num_rows:
                labels = piece.column(1).to_numpy(zero_copy_only=False).astype(np.float32)
                trainer.learn(piece.column(0).to_pylist(), labels, importance, epochs, seed + steps)
                steps += 1
        if steps:
            before, seen_before = shared.value
            moved = _flat([*_parts(model), np.array([model.out_bias], np.float32)])
            moved -= _flat([*_parts(before), np.array([before.out_bias], np.float32)])
            seen = np.append(_flat(squares) - _flat(seen_before), np.float32(1))
            for block in range(0, len(moved), BLOCK):
                part = slice(block, block + BLOCK)
                values = [[block], [task], [moved[part].tobytes()], [seen[part].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)

    def average(copies: pa.Table) -> pa.Table:
        copies = copies.sort_by("task")
        moved, seen = (np.stack([np.frombuffer(v, np.float32) for v in copies[c].to_pylist()]) for c in ("moved", "seen"))
        total = np.maximum(seen.sum(axis=0), 1e-30)
        means = [(part * seen).sum(axis=0) / total for part in (moved, seen)]
        return pa.table({"block": copies["block"][:1], "moved": [means[0].tobytes()], "seen": [means[1].tobytes()]})

    names, types = ["block", "task", "moved", "seen"], [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    dealt = texts.repartition(tasks, "place").sortWithinPartitions("place").select("text", "toxic")
    copies = dealt.mapInArrow(learn, "block long, task long, moved binary, seen binary")
    blocks = copies.groupBy("block").applyInArrow(average, "block long, moved binary, seen binary").collect()
    shared.unpersist()
    blocks.sort(key=lambda row: row.block)
    moved, seen = (np.concatenate([np.frombuffer(row[c], np.float32) for row in blocks]) for c in ("moved", "seen"))
    model, squares = state
    for part, change in zip(_parts(model), _unflat(moved[:-1], _parts(model)), strict=True):
        part += change
    for part, change in zip(squares, _unflat(seen[:-1], squares), strict=True):
        part += change
    model.out_bias += float(moved[-1])
    return model, squares


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id") -> Model:
    """Train on all labelled documents, each read whole.

    ``usable`` restricts which labels may be learned from. Labels other than 0 and 1 and null
    texts are ignored. A fifth of the documents, by a hash of the id, only sets the calibration.
    Up to a few thousand documents are learned from by one task, several times over. More are
    dealt to tasks in several rounds; from about fifty thousand on each round has documents
    of its own, so that every document is learned from once.
    """
    mark = written_mark()
    known = labels.where(usable if usable is not None else F.lit(True)).where("toxic in (0, 1)")
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.where(F.col("text").isNotNull()).select(F.col(id_col).alias("id"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    place = F.xxhash64("id")
    texts = texts.join(known, "id").select("text", "lang", "toxic", place.alias("place"), (F.pmod(place, F.lit(HELD_BACK)) == 0).alias("back"))
    texts = materialize(texts, "labelled-texts")
    counts = {(row.back, row.toxic): row["count"] for row in texts.groupBy("back", "toxic").count().collect()}
    toxic, clean = (counts.get((False, label), 0) + counts.get((True, label), 0) for label in (1, 0))
    if not toxic or not clean:
        release(docs.sparkSession, mark)
        return _untrained()

    learn, n = texts.where("NOT back"), counts.get((False, 0), 0) + counts.get((False, 1), 0)
    importance = max(1.0, counts.get((False, 0), 0) / max(1, counts.get((False, 1), 0)))
    model = _new_model()
    state = model, _Trainer(model).squares
    if n <= 2 * TASK_TEXTS:
        model, _ = _train_round(learn, 1, state, importance, _epochs(n), seed=5) if n else state
    else:
        shares = max(part for part in (1, 2, 3, 6) if part == 1 or part * 4 * TASK_TEXTS <= n)
        tasks = min(MOST_TASKS, math.ceil(n / shares / TASK_TEXTS))
        for turn in range(ROUNDS):
            share = learn.where(F.pmod(F.xxhash64("place"), F.lit(shares)) == turn % shares)
            state = _train_round(share, tasks, state, importance, 1, seed=100 * turn)
        model, _ = state

    check = texts.where("back") if counts.get((True, 0)) and counts.get((True, 1), 0) >= ENOUGH else texts
    raw = _with_answers(check, model, Scorer.raw, "text", "raw")
    # Counted by scores to two places, so that what is returned doesn't grow with the texts.
    tally = raw.groupBy(F.round("raw", 2).alias("raw"), "lang").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts"))
    tally = tally.toPandas()
    release(docs.sparkSession, mark)
    return _calibrate(model, *(tally[c].to_numpy(float) for c in ("raw", "toxic", "texts")), tally["lang"].to_numpy(str))


def _with_answers(
    docs: DataFrame, model: Model, answer: Callable[[Scorer, list[str | None]], np.ndarray], text_col: str, name: str
) -> DataFrame:
    """Add what a scorer answers to each text as column ``name``."""
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    # Arrow columns are cut into small parts before any text becomes a Python string.
    @F.arrow_udf("double")
    def answers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = kept(("scorer", key), lambda: Scorer(shared.value))
        for batch in batches:
            rows = pa.RecordBatch.from_arrays([batch], ["text"])
            parts = [answer(scorer, part.column(0).to_pylist()) for part in pieces([rows], 0, 1 << 20)]
            yield pa.array(np.concatenate([np.empty(0), *parts]))

    return docs.withColumn(name, answers(F.col(text_col)))


def score_texts(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col`` (0 to 1), replacing a column of that name, to every row.

    Only the text goes to Python; the other columns and the partitions stay as they
    are. Null and empty texts are scored like a text without known words.
    """
    return _with_answers(docs, model, Scorer.score, text_col, score_col)


def threshold(lang: Column, model: Model) -> Column:
    """The score from which a text of a language counts as toxic."""
    known = [F.struct(F.lit(k), F.lit(v)) for k, v in sorted(model.thresholds.items())]
    own = F.map_from_entries(F.array(*known))[F.coalesce(lang, F.lit(""))] if known else F.lit(None)
    return F.coalesce(own, F.lit(THRESHOLD))
