"""Prepares a corpus for training: filters and de-duplicates documents, then packs them.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the stage before it
kept, and returns the documents that stay, in the same columns. The last one returns the
packed pieces. Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm import decontamination, jaccard_join, language_id, packing, paragraph_dedup, queries
from papertrail.sources.fs import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without letters and those of which no language holds a third of the bytes' probability.

    If no document has a ``lang`` to learn from, only texts without letters are dropped.
    """
    if docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.language(docs, F.lit(True))
    rows = docs.select(F.struct(*docs.columns).alias("row"), found.alias("found"))
    return rows.where(F.col("found.score") >= language_id.LEAST_SCORE).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts out paragraphs that repeat across documents, but for their first place."""
    cleaned = paragraph_dedup.without_repeats(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontamination.without_leaks(docs, queries.benchmark(spark, data_dir))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the tokens of all documents in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_paragraphs", without_repeats),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
