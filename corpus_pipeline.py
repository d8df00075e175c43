"""Preparation of a training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it left, written as Parquet, and
returns what it keeps with the columns of the documents table; the last one returns
token ids. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import bpe, mixing, near_text, queries, templates, toxicity
from geomarts.plans.tables import table_path
from geomarts.session import materialize


def _new_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have yet."""
    return f"{max(docs.columns, key=len)}_{name}"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored at or above their language's toxicity threshold.

    Null and empty texts stay, and so do rows without an id or a language.
    """
    model = queries.toxicity_model(spark, sf_dir)
    score = _new_name(docs, "score")
    scored = toxicity.score_texts(docs, model, score_col=score)
    kept = (F.col(score) < toxicity.threshold(F.col("lang"), model)) | (F.coalesce(F.trim("text"), F.lit("")) == "")
    return scored.where(kept).select(*docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that recur across documents out of the texts.

    No document goes, save those that held nothing else; ``n_chars`` follows the text.
    """
    count = _new_name(docs, "dropped")
    cleaned = templates.drop_recurring_lines(docs, count_col=count)
    changed = F.col(count) > 0
    length = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.where(~changed | (F.trim("text") != "")).withColumn("n_chars", length).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Documents without words have no duplicates and stay, as do rows without an id.
    """
    groups = near_text.near_duplicates(docs, width=5, percent=80)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents, each at most once, so that domains, languages and sources meet their weights.

    Rows without an id can't be chosen and go.
    """
    chosen = mixing.mix_sources(docs, queries.source_domain(), queries.mix_weights(), fraction=0.9, epochs=1)
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``ids`` and ``n_tokens``; none for a null or empty text."""
    return bpe.encode(docs, bpe.tokenizer_file()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("recurring lines", drop_recurring_lines),
    ("near-duplicates", keep_one_copy),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on what the one before it wrote."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
