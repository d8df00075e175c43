"""Byte-pair encoding of whole texts into exact token ids, and back.

A word's encoding is found by dynamic programming over its prefixes instead of
by repeated merging. For each prefix exactly one token can come last: the one
that ends there and whose pair with the token before it survives merging. An
Aho-Corasick automaton over the vocabulary lists the tokens that end at each
position, a memoised pair test picks the right one, and following the stored
last tokens backwards gives the ids. The work is linear in a word's length, so
a word of a million letters costs no more per letter than a short one.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geomarts.llm.batches import pieces

WORD_END = "</w>"
# Stands for WORD_END inside a word's byte string; bytes only reach U+00FF.
_END = "Ā"
# Entries a worker keeps per cache before it starts afresh.
CACHE_ENTRIES = 300_000
# Texts within this range take the fast path; for others the tokenizer file's own
# normaliser and splitter decide, so newer Unicode versions never disagree.
_COMMON = regex.compile("[\x00-ɏ -⁯]*")


def _byte_letters() -> dict[str, str]:
    """The letters that byte-level vocabularies print bytes as, mapped to the bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(moved)}


class _Words(dict):
    """Packed ids of words seen lately."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[word] = ids
        return ids


def token_names(spec: str) -> list[str]:
    """The vocabulary's string of every id, added tokens included."""
    parsed = json.loads(spec)
    named = [*parsed["model"]["vocab"].items(), *((t["content"], t["id"]) for t in parsed["added_tokens"])]
    names = [""] * (max(token for _, token in named) + 1)
    for name, token in named:
        names[token] = name
    return names


def decode_ids(ids: pa.ListArray, names: pa.StringArray) -> pa.StringArray:
    """The text of every id list: the vocabulary's own strings joined by one space."""
    ends = ids.offsets.to_numpy()
    words = names.take(ids.values.slice(ends[0], ends[-1] - ends[0]))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends - ends[0]), words), " ")


class Vocabulary:
    """The vocabulary of a lower-casing BPE tokenizer with word ends, from its JSON text."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        if model.get("type") != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("the tokenizer file must hold a BPE model with word ends")
        letters = _byte_letters()

        def as_bytes(token: str) -> str:
            body, end = (token[: -len(WORD_END)], _END) if token.endswith(WORD_END) else (token, "")
            return "".join(map(letters.__getitem__, body)) + end

        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.ids = {as_bytes(name): token for name, token in model["vocab"].items()}
        self.text = {token: name for name, token in self.ids.items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.automaton = ahocorasick.Automaton()
        for name, token in self.ids.items():
            self.automaton.add_word(name, (token, len(name)))
        self.automaton.make_automaton()
        self.library = Tokenizer.from_str(spec)
        self.pattern = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = letters
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = _Words(self._word)

    def _merged(self, symbols: list[str]) -> list[str]:
        """Merge a short symbol list the plain way, lowest rank first, leftmost on ties."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(pairwise(symbols)))
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _compatible(self, before: int, token: int) -> bool:
        """Whether ``token`` stays as it is right after ``before`` (-1: at a word's start)."""
        known = self.pairs.get((before, token))
        if known is None:
            tokens = [self.text[t] for t in (before, token) if t >= 0]
            joined = "".join(tokens)
            end = joined.endswith(_END)
            symbols = list(joined[:-2]) + [joined[-2:]] if end else list(joined)
            known = self._merged(symbols) == tokens
            if len(self.pairs) >= 4 * CACHE_ENTRIES:
                self.pairs.clear()
            self.pairs[before, token] = known
        return known

    def _word(self, word: str) -> bytes:
        symbols = word.encode("utf-8", "surrogatepass").decode("latin-1") + _END
        last = [-1] * (len(symbols) + 1)
        lengths = [0] * (len(symbols) + 1)
        for end, (token, length) in self.automaton.iter(symbols):
            start = end + 1 - length
            if last[end + 1] < 0 and (start == 0 or last[start] >= 0):
                if self._compatible(last[start] if start else -1, token):
                    last[end + 1], lengths[end + 1] = token, length
        ids, at = [], len(symbols)
        while at:
            ids.append(last[at])
            at -= lengths[at]
        return struct.pack(f"<{len(ids)}i", *reversed(ids))

    def _plain(self, text: str) -> bytes:
        if _COMMON.fullmatch(text):
            lowered = unicodedata.normalize("NFC", text).lower()
            return b"".join(map(self.words.__getitem__, self.pattern.findall(lowered)))
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        words = ("".join(map(self.letters.__getitem__, w)).encode("latin-1").decode("utf-8") for w, _ in found)
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as packed 32-bit integers; special tokens keep their own id."""
        if not self.special.search(text):
            return self._plain(text)
        out, at = [], 0
        for found in self.special.finditer(text):
            out += [self._plain(text[at : found.start()]), struct.pack("<i", self.added[found[0]])]
            at = found.end()
        return b"".join([*out, self._plain(text[at:])])


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _shared(docs: DataFrame, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with the tokenizer file at ``tokenizer``.

    Returns the id column and ``ids`` (array of int), one row per input row;
    a null or empty text has no ids. Other columns are not carried. The file,
    a few MB whatever the data, is read on the driver and broadcast. Rows stay
    in their partitions: there is no shuffle.
    """
    spec = _shared(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built anew for each task, about a second: kept in the worker, it would take memory from later stages.
        vocabulary = Vocabulary(spec.value)
        for batch in pieces(batches, 1):
            packed = [vocabulary.encode(text) if text else b"" for text in batch.column(1).to_pylist()]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(packed), dtype="<i4"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, ids)], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode(tokens: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Turn id lists back into text, special tokens included.

    Returns the id column, ``ids`` and ``decoded``; a null or empty list gives
    an empty text.
    """
    spec = _shared(tokens, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(token_names(spec.value))
        for batch in pieces(batches, 1):
            texts = decode_ids(batch.column(1), names)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [id_col, "ids", "decoded"])

    kind = tokens.schema[id_col].dataType.simpleString()
    rows = tokens.select(id_col, F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of their decoding.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by one space) and ``decoded_sha256`` (of the decoded text in UTF-8), enough
    to compare two tokenizer builds over a whole corpus.
    """
    both = decode(encode(docs, tokenizer), tokenizer)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
