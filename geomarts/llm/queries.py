"""Jobs over the text, page, vector and chat tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import (
    bpe, chats, manifest, mixing, near_text, near_vectors, neighbours, pages, templates, toxicity, transducer, urls, whitening,
)
from geomarts.plans.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and their decoding for every document."""
    return bpe.token_digests(_read(spark, data_dir, "documents"), bpe.tokenizer_file())


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_text.near_duplicates(_read(spark, data_dir, "documents"), width=3, percent=85)


URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the crawl's host and path rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_read(spark, data_dir, "pages"), rules)


def source_domain() -> Column:
    """Domain of a source: the open crawl (src0), curated sites (src1 to src9) or archives (the rest)."""
    number = F.regexp_extract("source", r"^src(\d{1,6})$", 1)
    return F.when(number == "0", "crawl").when(F.length(number) == 1, "curated").when(number != "", "archive")


def mix_weights() -> dict[str, Column]:
    """Target weights relative to siblings; sources of one language count the same."""
    by_domain = F.when(F.col("domain") == "crawl", 0.2).when(F.col("domain") == "curated", 0.5).otherwise(0.3)
    return {
        "domain": by_domain,
        "lang": F.when(F.col("lang") == "en", 0.55).otherwise(0.15),
        "source": F.lit(1.0),
    }


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen for a training mix of nine tenths of the corpus's tokens, up to two epochs."""
    return mixing.mix_sources(
        _read(spark, data_dir, "documents"), source_domain(), mix_weights(), fraction=0.9, epochs=2
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of same-label vectors with a cosine of at least 0.98."""
    return near_vectors.near_duplicates(_read(spark, data_dir, "embeddings"), cosine=0.98)


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return templates.drop_recurring_lines(_read(spark, data_dir, "documents"))


def held_out() -> Column:
    """Documents whose labels are kept for judging the toxicity model: a third, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """A toxicity model that has learned from the labels that are not held out."""
    return toxicity.fit(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"), ~held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(docs, toxicity_model(spark, data_dir))
    verdict = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", verdict.alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_text(_read(spark, data_dir, "pages"))


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its turns in legal order, rendered for training."""
    return chats.repair_chats(_read(spark, data_dir, "conversations"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the corpus manifest, and whether a copy of it still proves part of the corpus.

    The copy lacks the line breaks of every second document, by checksum of the id: such
    documents must fail.
    """
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    copy = manifest.row_digest(*[altered if c == "text" else F.col(c) for c in values])
    proofs = manifest.manifest(_read(spark, data_dir, "documents"), values, keep={"copy": copy})
    folded = proofs.withColumn("folded_root", manifest.fold(F.col("copy"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def token_counts(spark: SparkSession, data_dir: str, most: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``most`` tokens."""
    model = bpe.tokenizer_file(name="piece_bpe_32k.model")
    return transducer.count_tokens(_read(spark, data_dir, "documents"), model).withColumn("over_limit", F.col("n_tokens") > most)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's first 32 whitened components, with the share of the variance each explains."""
    vectors = _read(spark, data_dir, "embeddings")
    model = whitening.fit(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)
    found = whitening.whiten(vectors, model)
    error = whitening.identity_error(found, len(model.variances))
    explained = F.lit([float(v) for v in model.variances / model.total_variance])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )
