"""Finds benchmark passages in documents, also where single words were replaced.

A spaced seed is a fixed mask over neighbouring words: it hashes some of them and ignores the
rest, so it still hits where an ignored word was replaced. Several masks with different gaps
catch replacements anywhere. Seeds of all documents are joined with those of the benchmark;
around every hit the passage is laid over the text, word for word, and counts as found if
enough words agree in some stretch of it, so a part of a passage is found too. Where words were
put in or left out, the rest of the passage stands a few words off; hits that are off by so
little are laid over the text together. Passages too short for a seed are looked up whole.

Everything is made of Spark's own functions. Texts are never shuffled as long as the
benchmark's seeds are few enough to be sent to every executor, which is counted first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from papertrail.llm.joins import join_counted
from papertrail.sources.fs import stored

# 1: the word is part of the seed; 0: any word may stand there. All masks have one length.
MASKS = ("1111111000", "1101100111", "1110011011", "1010111101")
# Words that agree: at least so many (or a shorter item whole), and this part of their stretch.
MIN_WORDS = 12
MIN_AGREE = 0.75
# Words compared on either side of a hit's first word, at most.
REACH = 40
# Items of fewer words are phrases that anyone may write.
SHORTEST = 5
# Words put in or left out between two hits of one passage, at most.
SHIFT = 8


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; every character outside ASCII counts as a letter."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(found, "")


def _seeded(texts: DataFrame, *columns: str) -> DataFrame:
    """A row per place and mask of every text in ``words``: the given columns, ``at`` and ``seed``."""
    length = len(MASKS[0])
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    hashed = texts.select(*columns, hashes.alias("hashes")).where(F.size("hashes") >= length)
    # Neighbouring words side by side, so that a seed is a hash of a few numbers.
    shifted = [F.slice("hashes", place + 1, F.size("hashes") - length + 1).alias(f"w{place}") for place in range(length)]
    placed = hashed.select(*columns, F.posexplode(F.arrays_zip(*shifted)).alias("at", "near"))
    seeds = [
        F.xxhash64(F.lit(number), *(F.col(f"near.w{place}") for place, used in enumerate(mask) if used == "1"))
        for number, mask in enumerate(MASKS)
    ]
    return placed.select(*columns, "at", F.explode(F.array(*seeds)).alias("seed"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _longest_stretch(same: Column) -> Column:
    """The longest part of an array of flags in which ``MIN_AGREE`` of them are true: ``length`` and ``end``."""
    step = lambda x: F.when(x, 1 - MIN_AGREE).otherwise(-MIN_AGREE)
    add = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + step(x)))

    def longest(sums: Column) -> Column:
        # A stretch agrees enough if the sum at its end is not below that at its start.
        lows = F.transform(sums, lambda _, at: F.array_min(F.slice(sums, 1, at + 1)))
        start = lambda lows, x: F.size(F.filter(lows, lambda low: low > x))
        ends = lambda lows: F.transform(
            sums, lambda x, end: F.struct((end - start(lows, x)).alias("length"), end.alias("end"))
        )
        return F.array_max(_with(lows, ends))

    return _with(F.aggregate(same, F.array(F.lit(0.0)), add), longest)


def _short_leaks(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Places where items of fewer words than a seed stand whole, as :func:`find_leaks` returns them.

    None if there are no such items.
    """
    items = items.where(F.size("words") < len(MASKS[0]))
    lengths = [n for (n,) in items.select(F.size("words")).distinct().collect()]
    if not lengths:
        return None

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0)))
        return F.transform(starts, lambda at: F.struct(at.alias("first_word"), F.slice("words", at + 1, n).alias("words")))

    every = F.flatten(F.array(*map(runs, lengths)))
    placed = texts.select("doc_id", F.explode(every).alias("run")).select("doc_id", "run.*")
    found = join_counted(placed, stored(items, "short_items"), "words")
    n_words = F.first(F.size("words"))
    return found.groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), n_words.alias("n_same"), n_words.alias("n_compared")
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``first_word``, ``n_same``, ``n_compared``.

    An item is found where a stretch of it, within ``REACH`` words of a hit, has at least ``MIN_WORDS``
    words that stand at the same places in the text, and these are ``MIN_AGREE`` of the stretch. The
    places may move by up to ``SHIFT`` words from one hit to the next. One row for each document and
    item, with the stretch that agrees most (the first of equals). ``first_word`` is where the item
    would begin in the text; it can be negative if the text begins inside the item.

    An item of fewer than ``MIN_WORDS`` words counts only where all its words stand together. Null and
    empty texts, items of fewer than ``SHORTEST`` words, and rows without an id are never found. Repeated
    rows give one row, and empty tables none.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", words(F.col("text")).alias("words"))
    items = stored(items.where(F.size("words") >= SHORTEST), "items")
    seeds = _seeded(items, "item_id").select("seed", "item_id", F.col("at").alias("place"))
    seeds = stored(seeds.distinct(), "seeds")
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", words(F.col("text")).alias("words"))
    hits = join_counted(_seeded(texts, "doc_id"), seeds, "seed")
    hits = hits.groupBy("doc_id", "item_id", (F.col("at") - F.col("place")).alias("first_word")).agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    )
    in_order = W.partitionBy("doc_id", "item_id").orderBy("first_word")
    apart = F.col("first_word") - F.lag("first_word").over(in_order) > SHIFT
    hits = hits.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
    hits = hits.withColumn("part", F.sum("apart").over(in_order)).groupBy("doc_id", "item_id", "part").agg(
        F.min_by("first_word", F.struct("low", "first_word")).alias("first_word"),
        F.collect_list("first_word").alias("firsts"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    hits = stored(hits, "hits")

    hit_texts = join_counted(texts, stored(hits.select("doc_id").distinct(), "hits"), "doc_id", "left_semi")
    laid = hits.join(hit_texts, "doc_id").join(items.withColumnRenamed("words", "item"), "item_id")
    low = F.greatest(F.col("low") - REACH, F.lit(0), -F.array_max("firsts"))
    high = F.least(F.col("high") + REACH, F.size("item") - 1, F.size("words") - 1 - F.array_min("firsts"))
    stands = lambda place: F.exists("firsts", lambda first: F.get("words", first + place) == F.get("item", place))
    same = F.transform(F.sequence(low, high), lambda place: F.coalesce(stands(place), F.lit(False)))
    least = F.least(F.size("item"), F.lit(MIN_WORDS)).alias("least")
    laid = stored(laid.select("doc_id", "item_id", "first_word", least, same.alias("same")), "laid")
    laid = laid.select("*", _longest_stretch(F.col("same")).alias("stretch"))
    stretch = F.slice("same", F.expr("stretch.end - stretch.length + 1"), F.col("stretch.length"))
    laid = laid.select(
        "doc_id",
        "item_id",
        "first_word",
        "least",
        F.size(F.filter(stretch, lambda x: x)).alias("n_same"),
        F.col("stretch.length").alias("n_compared"),
    )
    laid = stored(laid, "laid")
    enough = (F.col("n_same") >= F.col("least")) & ((F.col("least") == MIN_WORDS) | (F.col("n_compared") == F.col("n_same")))
    best = F.max_by(F.struct("first_word", "n_same", "n_compared"), F.struct("n_same", -F.col("first_word")))
    found = laid.where(enough).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
    short = _short_leaks(texts, items)
    return found if short is None else found.unionByName(short)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; all columns stay."""
    leaking = stored(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaks")
    return join_counted(documents, leaking, "doc_id", "left_anti")
