"""The corpus operators over the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    language_model,
    license_scan,
    manifest,
    packing,
    paragraph_dedup,
    quality,
    suffix_dedup,
    toxicity,
    whitening,
)
from papertrail.llm.folds import in_fold

# Vocabulary that sequences are packed for, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def license_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or carries, and where."""
    return license_scan.license_labels(documents(spark, data_dir))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under models learned from four fifths of the corpus."""
    scored = language_model.score_texts(documents(spark, data_dir), ~in_fold("doc_id", 1))
    return scored.withColumn("held_out", in_fold("doc_id", 1)).select("doc_id", "held_out", *scored.columns[1:])


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by at least 80%."""
    return jaccard_join.near_duplicates(documents(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the documents that models may learn from: ``doc_id``, ``quality``, ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(~in_fold("doc_id", 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic; a fifth of the labels is held out."""
    docs = documents(spark, data_dir)
    scored = docs.select("doc_id", toxicity.toxicity(docs, labels(spark, data_dir)).alias("score"))
    return scored.select("doc_id", in_fold("doc_id", 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality; a fifth of the labels is held out."""
    docs = documents(spark, data_dir)
    scored = docs.select("doc_id", quality.quality(docs, labels(spark, data_dir)).alias("score"))
    return scored.select("doc_id", in_fold("doc_id", 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a fifth of the documents is held out from training."""
    docs = documents(spark, data_dir)
    found = docs.select("doc_id", language_id.language(docs, ~in_fold("doc_id", 0)).alias("found"))
    return found.select("doc_id", in_fold("doc_id", 0).alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of at least 0.9, and the one to keep of each group."""
    return embedding_dedup.embedding_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents, also with single words replaced."""
    return decontamination.find_leaks(documents(spark, data_dir), benchmark(spark, data_dir))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that no training text may hold: ``item_id``, ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that stand in several documents, and which of them to keep."""
    return paragraph_dedup.repeated_paragraphs(documents(spark, data_dir))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on their 32 strongest components, each with a variance of one."""
    found = whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hash for the corpus, and whether each document of a copy, some of them altered, still fits it.

    In the copy, the texts of a third of the documents are in lower case, as if someone had tampered with them.
    """
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(altered, manifest.lowered("text")).otherwise(F.col("text"))
    found = manifest.manifest(documents(spark, data_dir), text)
    return found.select("doc_id", "leaf", "subroot", "root", manifest.proof_hash().alias("proof_sha256"), "folded_root", "verified")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that belong to a passage of 400 bytes found elsewhere too."""
    found = suffix_dedup.remove_repeats(documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
