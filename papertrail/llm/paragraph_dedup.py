"""Removes passages that repeat across documents: paragraphs, and runs of words anywhere.

Each paragraph (a line of the text) gets a number of MinHash bands. Paragraphs that share a
band meet, and their sets of five-word shingles are compared exactly. The bands are tuned for
recall: at a similarity of 0.8, two paragraphs miss each other in all bands with a chance of
0.0002. Linked paragraphs form components. The first place of a component stays, the others go.

Equal paragraphs are one from the start. Within a band each paragraph first meets its
neighbour only; all others meet unless they are in one component by then. So a crowd of similar
paragraphs needs few comparisons, yet no link between components is left out.

Passages that stand inside longer lines, or are wrapped at other places, are found by runs of
``RUN_WORDS`` words across line ends. A run is chosen if its hash is the least of some window of
neighbouring runs. Equal windows choose equal runs, so any ``PASSAGE_WORDS`` words in a row that
two documents share give both at least one run in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from papertrail.llm.jaccard_join import (
    MIN_PERCENT,
    PARITY_WORDS,
    SHINGLE_WORDS,
    SKETCHES,
    linked_pairs,
    shingle_table,
    sizes_fit,
)
from papertrail.llm.joins import join_counted
from papertrail.llm.tokens import NOT_SPACE, block_words, gram_hashes, text_blocks
from papertrail.operators.components import least_reachable
from papertrail.sources.fs import stored, stored_result

# Distinct shingles of the shortest paragraph that is looked at: some 20 words.
MIN_SHINGLES = 16
# Words in a row that are always found if another document has them too, and words of the runs
# that are compared for it.
PASSAGE_WORDS = 51
RUN_WORDS = 32
# Bytes of text in which runs are looked for at once; a text is never split.
RUN_BLOCK_BYTES = 1 << 18


def _paragraphs(documents: DataFrame) -> DataFrame:
    """Every line that may be long enough: ``doc_id``, ``content`` (a hash of the text), ``paragraph``, ``key``, ``line``."""
    text = F.col("text").cast("string")
    lines = documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64(text).alias("content"), F.posexplode(F.split(text, "\n")).alias("paragraph", "line")
    )
    return lines.where(F.length("line") >= 2 * MIN_SHINGLES).withColumn("key", F.xxhash64("line"))


def _labels(documents: DataFrame, min_percent: int) -> DataFrame:
    """All paragraphs that are long enough: ``key`` and ``label``, the least key of the component."""
    lines = _paragraphs(documents).select(F.col("key").alias("doc_id"), F.col("line").alias("text"))
    prints = shingle_table(lines, SHINGLE_WORDS, 100, sketched=True).where(F.col("n_shingles") >= MIN_SHINGLES)
    prints = stored(prints.select("doc_id", "n_shingles", "parity", "sketches"), "prints")
    bands = prints.dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "sketches", F.posexplode("sketches").alias("band", "value"))
    bands = bands.withColumn("next", F.expr(f"sketches[(band + 1) % {SKETCHES}]")).drop("sketches")
    near = W.partitionBy("band", "value").orderBy("next", "n_shingles", "doc_id")
    met = bands.select(
        "band",
        "value",
        "doc_id",
        "n_shingles",
        F.lag(F.struct("doc_id", "n_shingles")).over(near).alias("before"),
        F.lead("doc_id").over(near).alias("after"),
    )
    met = stored(met.where(F.col("before").isNotNull() | F.col("after").isNotNull()), "bands")
    neighbours = met.where(sizes_fit(F.col("n_shingles"), F.col("before.n_shingles"), min_percent)).select(
        F.least("doc_id", "before.doc_id").alias("a"), F.greatest("doc_id", "before.doc_id").alias("b")
    )
    links = stored(linked_pairs(lines, stored(neighbours.distinct(), "pairs"), SHINGLE_WORDS, min_percent), "links")

    labels = least_reachable(links, "a", "b").toDF("doc_id", "label")
    known = prints.select("doc_id", "parity", "sketches").dropDuplicates(["doc_id"]).join(labels, "doc_id", "left")
    placed = met.drop("before", "after").join(known, "doc_id").withColumn("label", F.coalesce("label", "doc_id"))
    placed = stored(placed, "bands")
    left, right = placed.alias("left"), placed.alias("right")
    bits = sum(F.bit_count(F.expr(f"left.parity[{i}] ^ right.parity[{i}]")) for i in range(PARITY_WORDS))
    # Two paragraphs may share several bands; the first of these brings them together.
    shared = F.coalesce(*(F.expr(f"if(left.sketches[{i}] = right.sketches[{i}], {i}, null)") for i in range(SKETCHES)))
    apart = (
        (F.col("left.band") == F.col("right.band"))
        & (F.col("left.value") == F.col("right.value"))
        & (F.col("left.label") < F.col("right.label"))
        & sizes_fit(F.col("left.n_shingles"), F.col("right.n_shingles"), min_percent)
        & (bits * (100 + min_percent) <= F.expr("left.n_shingles + right.n_shingles") * (100 - min_percent))
        & (shared == F.col("left.band"))
    )
    others = left.join(right, apart).select(F.col("left.doc_id").alias("a"), F.col("right.doc_id").alias("b"))
    late_links = linked_pairs(lines, stored(others, "pairs"), SHINGLE_WORDS, min_percent)
    labels = least_reachable(links.union(late_links), "a", "b").toDF("doc_id", "label")
    return prints.select("doc_id").distinct().join(labels, "doc_id", "left").select(
        F.col("doc_id").alias("key"), F.coalesce("label", "doc_id").alias("label")
    )


def _chosen(runs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Flags the runs whose hash is the least of a window inside their text."""
    width = PASSAGE_WORDS - RUN_WORDS + 1
    if len(runs) < width:
        return np.zeros(len(runs), bool)
    least = np.zeros(len(runs) + width - 1, np.uint64)
    inside = rows[: len(runs) - width + 1] == rows[width - 1 :]
    least[width - 1 : len(runs)] = np.where(inside, sliding_window_view(runs, width).min(1), 0)
    return sliding_window_view(least, width).max(1) == runs


def _runs(documents: DataFrame) -> DataFrame:
    """Chosen runs of words: ``doc_id``, ``content``, ``start`` and ``end`` in characters, and ``group_id``, their hash."""

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            for block in text_blocks(batch.column("text"), RUN_BLOCK_BYTES):
                words = block_words(block, NOT_SPACE)
                runs, firsts = gram_hashes(words, RUN_WORDS)
                chosen = _chosen(runs, words.rows[firsts])
                runs, firsts = runs[chosen], firsts[chosen]
                rows = words.rows[firsts]
                characters = np.zeros(len(block.data) + 1, np.int64)
                np.cumsum((block.data & 0xC0) != 0x80, out=characters[1:])
                before = characters[block.offsets[rows]]
                places = pa.array(block.first + rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(places),
                        batch.column("content").take(places),
                        pa.array(characters[words.starts[firsts]] - before),
                        pa.array(characters[words.ends[firsts + RUN_WORDS - 1]] - before),
                        pa.array(runs.view(np.int64)),
                    ],
                    ["doc_id", "content", "start", "end", "group_id"],
                )

    text = F.col("text").cast("string")
    columns = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("content"), text.alias("text")
    )
    return columns.mapInArrow(batches, "doc_id long, content long, start long, end long, group_id long")


def _repeated(places: DataFrame, at: str) -> DataFrame:
    """The ``places`` whose ``group_id`` more than one document has, with ``kept``, true for the first of each."""
    place = F.struct("doc_id", "content", at)
    groups = places.groupBy("group_id").agg(F.min(place).alias("first"), F.max("doc_id").alias("last"))
    groups = stored(groups.where(F.col("first.doc_id") < F.col("last")), "groups")
    return places.join(groups, "group_id").withColumn("kept", place == F.col("first")).drop("first", "last")


def _repeated_lines(documents: DataFrame, min_percent: int) -> DataFrame:
    labels = stored_result(documents.sparkSession, lambda: _labels(documents, min_percent), "labels")
    places = _paragraphs(documents).select("doc_id", "content", "paragraph", "key")
    places = stored(stored(places, "places").join(labels, "key").withColumnRenamed("label", "group_id"), "places")
    return _repeated(places.drop("key"), "paragraph")


def _repeated_runs(documents: DataFrame) -> DataFrame:
    return _repeated(stored(_runs(documents), "runs"), "start")


def repeated_paragraphs(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Paragraphs and runs of words whose like stands in another document too.

    Columns: ``doc_id``; ``content``, a hash of the whole text; ``paragraph``, the line's number from 0,
    null for a run; ``start`` and ``end`` of a run in characters, null for a paragraph; ``group_id``; and
    ``kept``, true for the first place (by ``doc_id``, then place in the text) of a group.

    Lines of fewer than about 20 words, null and empty texts and rows without a ``doc_id`` give no
    paragraphs, and texts of fewer than ``PASSAGE_WORDS`` words no runs. What is repeated within one
    document only is left alone. A long passage gives several runs, which may overlap.
    """
    found = _repeated_lines(documents, min_percent).unionByName(_repeated_runs(documents), allowMissingColumns=True)
    return found.select("doc_id", "content", "paragraph", "start", "end", "group_id", "kept")


def _cut(documents: DataFrame, extra: DataFrame, cut: Column, without: Callable[[Column, Column], Column]) -> DataFrame:
    """``documents`` with ``without(text, cut)`` as the text where ``extra`` has rows, unless that is blank.

    Lists of cuts can be long, so only ids go to every executor. They part the documents that have cuts, and
    these alone are shuffled to meet their lists.
    """
    cuts = extra.groupBy("doc_id", "content").agg(cut.alias("cut"))
    cuts = stored(cuts.select("doc_id", F.struct("doc_id", "content").alias("place"), "cut"), "cuts")
    ids = stored(cuts.select("doc_id").distinct(), "cut_ids")
    text = F.col("row.text")
    rows = join_counted(documents, ids, "doc_id", "left_semi").select(F.struct(*documents.columns).alias("row"))
    rows = rows.withColumn("place", F.struct("row.doc_id", F.xxhash64(text.cast("string")).alias("content")))
    rest = F.when(F.col("cut").isNull(), text).otherwise(without(text, F.col("cut")))
    cleaned = rows.join(cuts.drop("doc_id"), "place", "left").select("row", "cut", rest.alias("rest"))
    columns = [F.col("rest").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    cleaned = cleaned.where(F.col("cut").isNull() | F.col("rest").rlike(r"\S")).select(*columns)
    return join_counted(documents, ids, "doc_id", "left_anti").select(*documents.columns).union(cleaned)


def _without_lines(text: Column, cut: Column) -> Column:
    left = F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains(cut, number))
    return F.array_join(left, "\n")


def _without_spans(text: Column, cut: Column) -> Column:
    @F.arrow_udf("string")
    def rest(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for value, spans in zip(texts, cuts, strict=True):
            whole, parts, at = value.as_py(), [], 0
            for span in spans.as_py() or ():
                parts.append(whole[at : span["start"]])
                at = max(at, span["end"])
            out.append(whole and "".join(parts) + whole[at:])
        return pa.array(out, pa.string())

    # Spark would cut every text twice, in two Python workers at a time: to see if it is blank, and to return it.
    return rest.asNondeterministic()(F.when(cut.isNotNull(), text), cut)


def without_repeats(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``documents`` with every repeated paragraph and run but the first of its kind cut out of ``text``.

    Runs are looked for in what the paragraphs leave, so the first place of a run is never cut as
    part of a paragraph. Documents of which nothing but white space is left are dropped; all
    others, and all columns, stay as they are.
    """
    lines = _repeated_lines(documents, min_percent).where(~F.col("kept"))
    left = stored(_cut(documents, lines, F.collect_set("paragraph"), _without_lines), "lines")
    runs = _repeated_runs(left).where(~F.col("kept"))
    return _cut(left, runs, F.array_sort(F.collect_list(F.struct("start", "end"))), _without_spans)
