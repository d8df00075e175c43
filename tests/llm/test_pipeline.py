"""The stages of the corpus pipeline, on documents made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from geomarts.llm import bpe, templates

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_dropped long"


def _words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdeghilmnorstu", k=pick.randint(3, 9))) for _ in range(n)]


def _edited(seed: int, edits: int) -> str:
    """A one-line text of about 200 words with a few words put in."""
    words, pick = _words(seed, 200), random.Random(edits)
    for i in range(edits):
        words.insert(pick.randrange(len(words)), f"inserted{'abcdef'[i]}")
    return " ".join(words)


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"src{i % 3}", len(t or ""), 777) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


def test_edited_copies_of_a_one_line_text_keep_their_words(spark, sample_dir):
    passage = " ".join(_words(99, 60))
    texts = [_edited(1, edits) for edits in range(5)]
    texts += [" ".join([*_words(50 + i, 90), passage, *_words(80 + i, 90)]) for i in range(4)]
    docs = _docs(spark, texts)
    cleaned = {r.doc_id: r for r in templates.drop_recurring_lines(docs).collect()}
    assert [cleaned[i].text for i in range(5)] == texts[:5]
    # A passage in unlike documents still goes.
    assert not any(passage in cleaned[i].text for i in range(5, 9)) and all(len(cleaned[i].text) > 900 for i in range(5, 9))

    left = corpus_pipeline.drop_recurring_lines(spark, docs, sample_dir)
    assert left.columns == docs.columns and left.count() == 9
    assert {r.n_dropped for r in left.collect()} == {777}
    assert left.where(F.length("text") != F.col("n_chars")).count() == 0
    kept = {r.doc_id for r in corpus_pipeline.keep_one_copy(spark, left, sample_dir).collect()}
    assert kept == {0, 5, 6, 7, 8}


def test_mixing_and_encoding_stages(spark, sample_dir):
    docs = _docs(spark, [None, "", *(" ".join(_words(i, 30)) for i in range(60))])
    mixed = corpus_pipeline.mix(spark, docs, sample_dir)
    assert mixed.columns == docs.columns and 0 < mixed.count() <= 62
    assert mixed.select("doc_id").distinct().count() == mixed.count()
    library = Tokenizer.from_file(bpe.tokenizer_file())
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in corpus_pipeline.encode(spark, docs, sample_dir).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(row.ids)


def test_toxicity_stage_keeps_rows_whole(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn("score", F.lit("own"))
    odd = docs.limit(1).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")})
    left = corpus_pipeline.drop_toxic(spark, docs.unionByName(odd), sample_dir)
    assert left.columns == docs.columns
    assert left.where("doc_id IS NULL").count() == 1
    assert left.exceptAll(docs.unionByName(odd)).count() == 0 and left.count() > 1


def test_whole_pipeline(spark, sample_dir):
    found = corpus_pipeline.run(spark, sample_dir)
    assert found.columns == ["doc_id", "ids", "n_tokens"]
    assert found.count() > 0 and found.where(F.size("ids") != F.col("n_tokens")).count() == 0
