"""Token counts of whole texts from a tokenizer compiled into a finite-state machine.

The machine reads a text character by character. Each of its transitions carries how
many tokens the character adds to the count (fewer than none where it completes a
longer token). States are derived the first time a text reaches them. No token holds a
space after another character, so every word is entered in the start state, and the sum
over its transitions is kept as one transition by the whole word.

A text is cut into chunks. What a chunk does to the machine, whatever state it is entered
in, is its state map: where two characters meet that no token holds side by side, every
state has become the same, so only the part before the first such place depends on the
entry. The maps of a text's chunks are composed pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import kept, pieces

SPACE = "▁"
CHUNK_CHARS = 1 << 16
# States, and words up to a length, that a worker keeps before it derives them afresh.
MAX_STATES, MAX_WORDS, WORD_CHARS = 200_000, 400_000, 48
_NEVER = float("-inf")


class _State(dict):
    """Transitions by character: the next state and the tokens added.

    ``open`` lists the tokens that may be under way: their letters so far, the token
    before them, and the count at their start relative to now.
    """

    __slots__ = ("machine", "open")

    def __init__(self, machine: Machine, open_: tuple):
        super().__init__()
        self.machine, self.open = machine, open_

    def __missing__(self, letter: str) -> tuple[_State, int]:
        found = self[letter] = self.machine.step(self, letter)
        return found


class _Words(dict):
    """Transitions from the start state by a whole word: the tokens added."""

    def __init__(self, machine: Machine):
        super().__init__()
        self.machine = machine

    def __missing__(self, word: str) -> int:
        state, total = self.machine.start, 0
        for letter in word:
            state, added = state[letter]
            total += added
        if len(word) <= WORD_CHARS:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = total
        return total


class Machine:
    """Counts byte-pair tokens; ``scores`` gives each token's merge priority, highest first."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.beginnings = {token[:i] for token in scores for i in range(1, len(token))}
        self.neighbours = {token[i : i + 2] for token in scores for i in range(len(token) - 1)}
        self.merges: dict[str, tuple[list, list] | None] = {}
        self.survives: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, _State] = {}
        self.start = _State(self, (("", "", 0),))
        self.words = _Words(self)
        apart = not any(pair[1] == SPACE != pair[0] for pair in self.neighbours)
        self.split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s:.+)").findall

    def _merges(self, token: str) -> tuple[list, list] | None:
        """How merging builds a token: the priority of each merge with the last and the first symbol after it.

        None for a token that merging its letters doesn't end in.
        """
        if token in self.merges:
            return self.merges[token]
        symbols, last, first = list(token), [(_NEVER, token[-1])], [(_NEVER, token[0])]
        while len(symbols) > 1:
            rank, at = max((self.scores.get(a + b, _NEVER), -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if rank == _NEVER:
                break
            symbols[-at : 2 - at] = ["".join(symbols[-at : 2 - at])]
            last.append((rank, symbols[-1]))
            first.append((rank, symbols[0]))
        self.merges[token] = (last, first) if len(symbols) == 1 else None
        return self.merges[token]

    def _follows(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart when their letters are merged side by side."""
        if not left:
            return self._merges(right) is not None
        if (left, right) in self.survives:
            return self.survives[left, right]
        built = self._merges(right)
        apart = built is not None
        if apart:
            last, first = self._merges(left)[0], built[1]
            i = j = 0
            while True:
                before = last[i + 1][0] if i + 1 < len(last) else _NEVER
                after = first[j + 1][0] if j + 1 < len(first) else _NEVER
                across = self.scores.get(last[i][1] + first[j][1], _NEVER)
                # Equal priorities merge from the left.
                if across > before and across >= after:
                    apart = False
                    break
                if before == after == _NEVER:
                    break
                if before >= after:
                    i += 1
                else:
                    j += 1
        if len(self.survives) >= 5 * MAX_STATES:
            self.survives.clear()
        self.survives[left, right] = apart
        return apart

    def boundary(self, left: str, right: str) -> bool:
        """Whether no token holds these two characters side by side."""
        return left + right not in self.neighbours

    def step(self, state: _State, letter: str) -> tuple[_State, int]:
        """Derive a transition."""
        last = state.open[-1][1]
        if last and self.boundary(last[-1], letter):
            return self.start[letter]
        if letter not in self.scores:
            # No token has this letter: it is spelt in bytes, and nothing merges with them.
            return self.start, len(letter.encode("utf-8", "surrogatepass"))
        under_way, token, added = [], "", 0
        for begun, before, count in state.open:
            word = begun + letter
            if word in self.beginnings:
                under_way.append((word, before, count))
            if not token and word in self.scores and self._follows(before, word):
                token, added = word, count + 1
        key = (*((word, before, count - added) for word, before, count in under_way), ("", token, 0))
        if key not in self.states:
            if len(self.states) >= MAX_STATES:
                self.states.clear()
                self.start.clear()
            self.states[key] = _State(self, key)
        return self.states[key], added

    def count(self, text: str) -> int:
        """Tokens of a text that starts at a boundary."""
        return sum(map(self.words.__getitem__, self.split(text)))


class StateMap(NamedTuple):
    """What a chunk does to any state: ``head`` is read from it, then come ``tokens`` and ``tail`` from the start state.

    Without a boundary in the chunk, ``tokens`` is None and ``head`` is all of it.
    """

    head: str
    tokens: int | None
    tail: str


def chunk_map(machine: Machine, text: str) -> StateMap:
    """The state map of a chunk."""
    places = range(1, len(text))
    first = next((i for i in places if machine.boundary(text[i - 1], text[i])), None)
    if first is None:
        return StateMap(text, None, "")
    last = next(i for i in reversed(places) if machine.boundary(text[i - 1], text[i]))
    return StateMap(text[:first], machine.count(text[first:last]), text[last:])


def compose(machine: Machine, maps: list[StateMap]) -> StateMap:
    """The state map of chunks that follow each other, composed pairwise until one is left."""
    while len(maps) > 1:
        joined = []
        for left, right in zip(maps[::2], maps[1::2]):
            if left.tokens is None:
                joined.append(StateMap(left.head + right.head, right.tokens, right.tail))
            elif right.tokens is None:
                joined.append(StateMap(left.head, left.tokens, left.tail + right.head))
            else:
                between = machine.count(left.tail + right.head)
                joined.append(StateMap(left.head, left.tokens + between + right.tokens, right.tail))
        maps = joined + maps[len(joined) * 2 :]
    return maps[0]


def piece_scores(model_file: str) -> dict[str, float]:
    """The tokens of a sentencepiece model that texts can merge into, with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    kinds = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = (i for i in range(len(model)) if not any(kind(i) for kind in kinds))
    return {model.id_to_piece(i): model.get_score(i) for i in ids}


def _machine(scores) -> Machine:
    """The machine of a broadcast vocabulary."""
    return kept(("machine", scores.value["id"]), lambda: Machine(scores.value["scores"]))


def count_tokens(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """How many tokens a byte-pair sentencepiece model with byte fallback makes of every whole text.

    Returns the id column, ``n_bytes`` (the text's length in UTF-8) and ``n_tokens``, one row
    per input row, so repeated ids and rows stay repeated; a null or empty text has 0 of both.
    Texts are counted as they are: no start or end tokens, no truncation, and strings that
    look like special tokens are ordinary text. A text longer than ``chunk_chars`` is spread
    over tasks in chunks. Only the state maps are shuffled, a few dozen bytes per chunk.
    """
    scores = piece_scores(model_file)
    shared = docs.sparkSession.sparkContext.broadcast({"id": hash(frozenset(scores.items())), "scores": scores})
    kind = docs.schema[id_col].dataType.simpleString()

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _machine(shared)
        for batch in pieces(batches, 4):
            maps = [chunk_map(machine, text.replace(" ", SPACE)) for text in batch.column(4).to_pylist()]
            columns = [pa.array(column, kind_) for column, kind_ in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], [*batch.schema.names[:4], *StateMap._fields])

    def join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _machine(shared)
        for batch in batches:
            totals = []
            for chunks in batch.column(2).to_pylist():
                whole = compose(machine, [StateMap(c["head"], c["tokens"], c["tail"]) for c in chunks])
                totals.append(machine.count(whole.head) + (whole.tokens or 0) + machine.count(whole.tail))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(totals, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows are numbered before they are cut: chunks of a row share its number.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    text = F.col("text")
    # The model puts a space before every text that isn't empty.
    spaced = F.when(text == "", "").otherwise(F.concat(F.lit(SPACE), text))
    chunks = F.when(F.length(spaced) <= chunk_chars, F.array(spaced)).otherwise(
        F.regexp_extract_all(spaced, F.lit(f"(?s).{{1,{chunk_chars}}}+"), F.lit(0))
    )
    rows = rows.select("row", "id", F.octet_length(text).cast("long").alias("n_bytes"), F.posexplode(chunks).alias("chunk", "part"))
    mapped = rows.mapInArrow(
        read_chunks, f"row long, id {kind}, n_bytes long, chunk int, head string, tokens long, tail string"
    )
    texts = mapped.groupBy("row", "id", "n_bytes").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "head", "tokens", "tail"))).alias("chunks")
    )
    counted = texts.select("id", "n_bytes", "chunks").mapInArrow(join_chunks, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
