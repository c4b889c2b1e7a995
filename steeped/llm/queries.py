"""Jobs of ``(spark, root)`` that apply the operators to whole tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steeped.llm import (
    extraction,
    language,
    line_rules,
    lm_score,
    mixing,
    packing,
    repeats,
    resampling,
    simhash,
    vectors,
    warc,
)
from steeped.llm.tokens import vocabulary_path
from steeped.session import work_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose three-word-shingle fingerprints differ in three bits or fewer."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    return packing.packed(_table(spark, root, "documents"), vocabulary_path("word_bpe_49k.json"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to source weights of 5, 2 and 1, half again as many words as there are."""
    return mixing.mix(mixing.word_counts(_table(spark, root, "documents")))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove every 400-byte string that also occurs elsewhere, and digest what is left of each document."""
    left = repeats.without_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measure all documents and judge them by base rules and by the lines their source repeats."""
    return line_rules.judge(_table(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings of one label with a cosine of 0.93 or more."""
    return vectors.near_duplicate_vectors(_table(spark, root, "embeddings"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read these back and describe each page's record."""
    path = work_path(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    records = warc.read_archives(spark, path)
    digest = F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(warc.sha1_base32(F.col("payload")))
    return records.select(
        warc.page_of(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents with a model that never saw the held-out quarter."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language.held_out(F.col("doc_id"), 4, 2))
    model = language.fit_language_model(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by models that never saw the held-out seventh."""
    docs = _table(spark, root, "documents")
    docs = docs.withColumn("held_out", language.held_out(F.col("doc_id"), 7, 2))
    return lm_score.score_texts(docs, vocabulary_path("word_bpe_49k.json"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of all pages."""
    pages = _table(spark, root, "pages")
    return extraction.main_text(pages, extraction.fit_labeller(pages))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents with 20 words or more, by likeness to the benchmark's words."""
    drawn = resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
