"""Finds licence statements in documents by diagonal voting.

Every run of two words of a text is joined with the places that the same two words have in a
set of templates. Place in the text minus place in the template is a diagonal: the words of a
copied statement all vote for one. A phrase or a notice of a few words counts only where all
its word pairs vote for the same diagonal, so every copy of one that stands twice in a row is
seen by itself. For a longer notice, votes on neighbouring diagonals are merged, as a word left
out or put in moves the rest of the notice by one, and the merged span must cover most of the
notice's places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from papertrail.llm.tokens import ALPHANUMERIC, block_words, gram_hashes, text_blocks, text_hashes

# Phrases that name a licence; every place where all words stand together counts.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# Statements and notices that carry a licence without, or beside, these phrases.
NOTICES = {
    "all-rights-reserved": "all rights reserved",
    "apache": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "cc-by-nc": "cc by nc",
    "cc-by-nc-sa": "cc by nc sa",
    "cc-by-sa": "cc by sa",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}

# Part of a notice's word pairs that a span must hold, and diagonals that are merged across.
# Notices of no more pairs than these diagonals are never merged: the next copy may be as near.
NOTICE_COVER = 0.8
NEIGHBOUR_GAP = 3
# Stands after the word pairs of every text, so that texts without a match stay in the join.
_END = -1


def template_pairs(spark: SparkSession) -> DataFrame:
    """Word pairs of all templates: ``pair``, ``template``, ``label``, ``phrase``, ``place`` and ``pairs``."""
    rows: list[tuple] = [(_END, -1, None, False, 0, 0)]
    templates = [(True, *item) for item in PHRASES.items()] + [(False, *item) for item in NOTICES.items()]
    for number, (phrase, label, text) in enumerate(templates):
        (block,) = text_blocks(pa.array([text]))
        pairs, places = gram_hashes(block_words(block, ALPHANUMERIC), 2)
        rows += [
            (int(pair), number, label, phrase, int(place), len(pairs))
            for pair, place in zip(pairs.view(np.int64), places, strict=True)
        ]
    return spark.createDataFrame(
        rows, "pair long, template int, label string, phrase boolean, place int, pairs int"
    )


def _text_pairs(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``content`` (a hash of its text), ``n_words`` and the hashes of all word ``pairs``."""

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            for block in text_blocks(batch.column("text")):
                words = block_words(block, ALPHANUMERIC)
                n_texts = len(block.offsets) - 1
                n_words = np.bincount(words.rows, minlength=n_texts)
                hashes, firsts = gram_hashes(words, 2)
                n_pairs = np.maximum(n_words - 1, 0)
                bounds = np.concatenate((np.zeros(1, np.int64), np.cumsum(n_pairs + 1)))
                pairs = np.full(bounds[-1], _END, np.int64)
                pairs[np.arange(len(hashes)) + words.rows[firsts]] = hashes.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, n_texts),
                        pa.array(text_hashes(block).view(np.int64)),
                        pa.array(n_words.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pairs)),
                    ],
                    ["doc_id", "content", "n_words", "pairs"],
                )

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(batches, "doc_id long, content long, n_words long, pairs array<long>")


def license_spans(documents: DataFrame) -> DataFrame:
    """Every licence span, and one row with a null ``label`` for each text.

    Columns: ``doc_id``, ``content``, ``n_words``, ``label``, ``phrase`` (whether a phrase or a notice
    was found), ``first_word``, ``last_pair`` and ``cover``, the part of the template found.
    """
    votes = _text_pairs(documents).select("doc_id", "content", "n_words", F.posexplode("pairs").alias("at", "pair"))
    text = ["doc_id", "content", "n_words"]
    template = ["template", "label", "phrase", "pairs"]
    diagonals = (
        votes.join(template_pairs(documents.sparkSession).hint("broadcast"), "pair")
        .withColumn("diagonal", F.when(F.col("template") >= 0, F.col("at") - F.col("place")).otherwise(0))
        .groupBy(*text, *template, "diagonal")
        .agg(F.collect_set("place").alias("places"), F.min("at").alias("low"), F.max("at").alias("high"))
    )
    along = W.partitionBy(*text, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOUR_GAP, F.lit(True))
    exact = F.col("phrase") | (F.col("pairs") <= NEIGHBOUR_GAP)
    places = F.array_distinct(F.flatten(F.collect_list("places")))
    merged = (
        diagonals.withColumn("opens", (apart | exact).cast("int"))
        .withColumn("span", F.sum("opens").over(along))
        .groupBy(*text, *template, "span")
        .agg(F.size(places).alias("votes"), F.min("low").alias("first_word"), F.max("high").alias("last_pair"))
    )
    cover = F.col("votes") / F.col("pairs")
    # A span much longer than its template is a set of scattered pairs, not a copy.
    whole = F.when(exact, F.col("votes") == F.col("pairs")).otherwise(
        (cover >= NOTICE_COVER) & (F.col("last_pair") - F.col("first_word") < 2 * F.col("pairs"))
    )
    return merged.where(F.col("label").isNull() | whole).select(
        *text, "label", "phrase", "first_word", "last_pair", F.when(F.col("label").isNotNull(), cover).alias("cover")
    )


def license_labels(documents: DataFrame) -> DataFrame:
    """Licences that each document names or carries.

    Words are runs of ASCII letters and digits and of any other characters outside ASCII,
    with A-Z lowered. Columns: ``doc_id``; ``n_words``; ``n_base``, places of the
    ``PHRASES``; ``first_word`` and ``last_word``, the smallest and largest start of such a
    place (words from 0, else null); ``base_labels`` and ``labels``, sorted and joined by
    commas, the latter with those of ``NOTICES``; ``score``, the greatest part of a template
    found, 0 without one.

    One row per ``doc_id``. A null or empty text has no words. Repeated rows count once;
    different texts under one ``doc_id`` are added up, with words counted from each text's start.
    """
    base = F.col("phrase") & F.col("label").isNotNull()
    names = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    return (
        license_spans(documents)
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(F.col("label").isNull(), F.col("n_words"))).alias("n_words"),
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
            names(F.when(base, F.col("label"))).alias("base_labels"),
            names(F.col("label")).alias("labels"),
            F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
        )
    )
