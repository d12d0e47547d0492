"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

The documents and their shingles form a sparse incidence matrix, and the overlaps of all
pairs are its product with its own transpose. The product is made in blocks: columns that start with the same
component, which mostly hold the same documents, go to one task. It multiplies them and adds up
how many each pair of documents shares there, and the counts of all blocks are added up per pair.
Most of the product is never formed:

- Two similar sets share a good part of their first shingles, under any order that all sets follow.
  Only these first entries enter the product, and a pair whose count stays below what the
  two sizes call for is dropped.
- The order puts widespread shingles last, so passages that many documents quote
  hardly ever bring a pair together.
- Two sets that differ in few shingles differ in few parity bits. Pairs that don't are dropped in the task.
- Documents that are already in one component need not meet. Sketches of the sets bring
  likely copies together beforehand, and each is compared with one neighbour a sketch. That
  joins most groups with few comparisons; the product then only looks for links between
  different components.

Pairs that pass the bounds are counted over their whole sets, so no link between different
components is lost and none is made below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from papertrail.llm.joins import join_counted
from papertrail.llm.tokens import NOT_SPACE, block_words, gram_hashes, mix, text_blocks, word_numbers
from papertrail.operators.components import least_reachable
from papertrail.sources.fs import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Sketches of a set, and minimum hashes in each: sets of similarity 0.8 share one of them with a
# chance of 0.9998. They save work in the product and decide nothing.
SKETCHES = 12
SKETCH_HASHES = 3
# 64-bit words of a set's parity bits. Sets that differ in d shingles differ in d bits at most. The
# product works on long texts too, which need more bits to tell them apart.
PARITY_WORDS = 4
PRODUCT_PARITY_WORDS = 16
# A shingle is widespread if it stands in ``WIDESPREAD_SETS`` of some thousand neighbouring documents, of
# which ``SAMPLE_SHINGLES`` are looked at together. The commonest ones are told apart from the rest, a
# bound on what every task receives. They decide the order of entries, never what is found.
SAMPLE_SHINGLES = 1 << 20
WIDESPREAD_SETS = 3
WIDESPREAD_SHINGLES = 1 << 20
# Entries that a task multiplies, about, and documents in one part of a block that has more.
TASK_ENTRIES = 50_000
BLOCK_DOCUMENTS = 1024
# Pairs that are held or compared at once.
PAIRS_AT_ONCE = 1 << 17


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts: sorted distinct shingles of each text, and the bounds of each text's share."""
    for block in text_blocks(texts):
        words = block_words(block, NOT_SPACE)
        grams, firsts = gram_hashes(words, size)
        rows = words.rows[firsts]
        lengths = np.bincount(words.rows, minlength=len(block.offsets) - 1)
        numbers = word_numbers(words)
        for short in range(1, size):  # a text of fewer words is one shingle
            whole, firsts = gram_hashes(words, short)
            only = (numbers[firsts] == 0) & (lengths[words.rows[firsts]] == short)
            grams = np.concatenate((grams, mix(whole[only] + np.uint64(short))))
            rows = np.concatenate((rows, words.rows[firsts[only]]))
        order = np.lexsort((grams, rows))
        grams, rows = grams[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
        yield grams[new], np.searchsorted(rows[new], np.arange(len(block.offsets)))


def _sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``SKETCHES`` hashes for each set; empty sets get zeros."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, SKETCHES), np.uint64)
    if len(filled):
        factors = np.random.default_rng(7).integers(1 << 62, 1 << 63, (SKETCHES, SKETCH_HASHES), np.uint64) | np.uint64(1)
        for sketch, row in enumerate(factors):
            for factor in row:
                least = np.minimum.reduceat(shingles * factor, bounds[filled])
                out[filled, sketch] = mix(out[filled, sketch] * np.uint64(3) + least)
    return out


def _parity(shingles: np.ndarray, bounds: np.ndarray, words: int) -> np.ndarray:
    """Whether each set holds an odd number of shingles of each hash range, as bits of a row of words."""
    bits = 64 * words
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ranges = (mix(shingles) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(rows * bits + ranges, minlength=(len(bounds) - 1) * bits) & 1
    return np.packbits(odd.astype(bool).reshape(-1, bits), axis=1).view(np.int64)


def _content(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One hash for each set of shingles."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(size)))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _prefix_length(size: int, min_percent: int) -> int:
    """How many first shingles of a set must hold one of any similar set."""
    return size - -(-min_percent * size // 100) + 1


def shingle_table(
    documents: DataFrame,
    size: int = SHINGLE_WORDS,
    min_percent: int | None = None,
    widespread: np.ndarray | None = None,
    sketched: bool = False,
    parity_words: int | None = None,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``content`` (a hash of the set), ``shingles``, and if
    ``sketched`` also ``sketches`` and ``parity``, of which ``parity_words`` sets the length.

    With ``min_percent``, only the first shingles that a set of that similarity must share
    are returned; those in ``widespread`` (sorted) come last in the order.
    """
    last = np.zeros(0, np.uint64) if widespread is None else widespread
    words = parity_words or (PARITY_WORDS if sketched else 0)

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            at = 0
            for shingles, bounds in _sets(batch.column("text"), size):
                sizes = np.diff(bounds)
                content = _content(shingles, bounds, size)
                sketches = _sketches(shingles, bounds) if sketched else np.zeros((len(sizes), 0), np.uint64)
                parity = _parity(shingles, bounds, words) if words else np.zeros((len(sizes), 0), np.int64)
                if min_percent is not None:
                    rows = np.repeat(np.arange(len(sizes)), sizes)
                    if len(last):
                        common = last[np.minimum(np.searchsorted(last, shingles), len(last) - 1)] == shingles
                        shingles = shingles[np.lexsort((shingles, common, rows))]
                    kept = np.array([_prefix_length(int(n), min_percent) if n else 0 for n in sizes], np.int64)
                    place = np.arange(len(shingles)) - np.repeat(bounds[:-1], sizes)
                    shingles = shingles[place < np.repeat(kept, sizes)]
                    bounds = np.concatenate((np.zeros(1, np.int64), np.cumsum(kept)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(sizes)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.array(list(parity), pa.list_(pa.int64())),
                        pa.array(list(sketches.view(np.int64)), pa.list_(pa.int64())),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "content", "parity", "sketches", "shingles"],
                )
                at += len(sizes)

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, content long, parity array<long>, sketches array<long>, shingles array<long>"
    return columns.mapInArrow(batches, schema)


def _sketch_table(documents: DataFrame, size: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``content`` and ``sketches``.

    Further rows without ``n_shingles`` list the ``common`` shingles of some thousand documents each.
    """

    def common(pending: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(pending), return_counts=True)
        found = found[counts >= WIDESPREAD_SETS].view(np.int64)
        return row([None], [None], [None], [None], [found])

    def row(ids: pa.Array, sizes: list, content: list, sketches: list, common: list) -> pa.RecordBatch:
        lists = [pa.array(values, pa.list_(pa.int64())) for values in (sketches, common)]
        ids = ids if isinstance(ids, pa.Array) else pa.array(ids, pa.int64())
        columns = [ids, pa.array(sizes, pa.int64()), pa.array(content, pa.int64()), *lists]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "content", "sketches", "common"])

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, held = [], 0
        for batch in incoming:
            at = 0
            for shingles, bounds in _sets(batch.column("text"), size):
                sizes = np.diff(bounds)
                content = _content(shingles, bounds, size).view(np.int64)
                sketches = list(_sketches(shingles, bounds).view(np.int64))
                yield row(batch.column("doc_id").slice(at, len(sizes)), sizes, content, sketches, [None] * len(sizes))
                at += len(sizes)
                pending.append(shingles)
                held += len(shingles)
                if held >= SAMPLE_SHINGLES:
                    yield common(pending)
                    pending, held = [], 0
        if pending:
            yield common(pending)

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(batches, "doc_id long, n_shingles long, content long, sketches array<long>, common array<long>")


def sizes_fit(m: Column, n: Column, min_percent: int) -> Column:
    return F.least(m, n) * 100 >= F.greatest(m, n) * min_percent


def linked_pairs(documents: DataFrame, pairs: DataFrame, size: int, min_percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole sets reach the threshold."""
    members = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "members")
    sets = shingle_table(join_counted(documents, members, "doc_id", "left_semi"), size).select("doc_id", "shingles")
    sets = stored(sets, "sets")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return both.where(shared * 100 >= union * min_percent).select("a", "b").distinct()


def _column_pairs(column: np.ndarray, part: np.ndarray, sizes: np.ndarray, labels: np.ndarray, min_percent: int) -> Iterator:
    """Pairs of entries in one column whose sizes fit and whose labels and parts differ.

    Entries are sorted by column, then size. ``part`` is -1 where all of a column's entries may meet.
    """
    left, step = np.arange(len(column)), 1
    while len(left):
        left = left[left + step < len(column)]
        right = left + step
        near = (column[left] == column[right]) & (sizes[left] * 100 >= sizes[right] * min_percent)
        left, right = left[near], right[near]  # later entries are larger still
        apart = (labels[left] != labels[right]) & ((part[left] < 0) | (part[left] != part[right]))
        yield left[apart], right[apart]
        step += 1


def _product(block: pa.Table, min_percent: int) -> pa.Table:
    """Multiplies the columns of a task and drops pairs of documents that differ in too many parity bits."""
    block = block.combine_chunks()
    cell, part, sizes, labels, ids = (block.column(name).to_numpy() for name in ("cell", "part", "n_shingles", "label", "doc_id"))
    lists = block.column("shingles").combine_chunks()
    row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    shingle = lists.flatten().to_numpy()
    order = np.lexsort((row, sizes[row], shingle, cell[row]))
    row, shingle = row[order], shingle[order]
    opens = np.ones(len(row), bool)
    opens[1:] = (shingle[1:] != shingle[:-1]) | (cell[row[1:]] != cell[row[:-1]])
    codes, counts, pending, held = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def added() -> tuple[np.ndarray, np.ndarray]:
        found, index = np.unique(np.concatenate([codes, *pending]), return_inverse=True)
        weights = np.concatenate((counts, np.ones(len(index) - len(codes), np.int64)))
        return found, np.bincount(index, weights, len(found)).astype(np.int64)

    # Entries of a column are in order of size and row, so a pair has one code in all columns.
    for left, right in _column_pairs(np.cumsum(opens), part[row], sizes[row], labels[row], min_percent):
        pending.append(row[left] * len(ids) + row[right])
        held += len(left)
        if held > max(8 * PAIRS_AT_ONCE, len(codes)):
            codes, counts = added()
            pending, held = [], 0
    codes, counts = added()
    left, right = np.divmod(codes, max(1, len(ids)))

    parity = block.column("parity").combine_chunks()
    known = parity.is_valid().to_numpy(zero_copy_only=False)
    bits = np.zeros((len(ids), PRODUCT_PARITY_WORDS), np.int64)
    bits[known] = parity.drop_null().flatten().to_numpy().reshape(-1, PRODUCT_PARITY_WORDS)
    near = np.ones(len(codes), bool)
    for start in range(0, len(codes), PAIRS_AT_ONCE):
        some = slice(start, start + PAIRS_AT_ONCE)
        a, b = left[some], right[some]
        # Of a signed number, numpy counts the bits of the absolute value.
        differ = np.bitwise_count((bits[a] ^ bits[b]).view(np.uint64)).sum(axis=1, dtype=np.int64)
        near[some] = ~(known[a] & known[b]) | (differ * (100 + min_percent) <= (sizes[a] + sizes[b]) * (100 - min_percent))
    left, right = left[near], right[near]
    ends = ids[left], ids[right]
    found = [np.minimum(*ends), np.maximum(*ends), counts[near], sizes[left] + sizes[right], sizes[right]]
    return pa.table([pa.array(x, pa.int64()) for x in found], ["a", "b", "shared", "least", "most"])


def shared_entries(entries: DataFrame, min_percent: int) -> DataFrame:
    """How many first shingles documents of different components share: the blocked product.

    ``entries`` has ``family`` (of columns that are multiplied together), ``parts``, ``doc_id``, ``n_shingles``, ``label``,
    ``parity`` (null if unknown) and ``shingles``, the document's entries in that family. The documents of a family
    are dealt into its ``parts``, and each two of them are a block of their own. Returns ``a``, ``b``, ``shared``, and
    the ``least`` sum and the ``most`` of the two sizes.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    others = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    met = entries.withColumn("own", own).withColumn("other", F.explode(others))
    cell = F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    part = F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("part")
    tasks = (entries.agg(F.sum(F.size("shingles") * F.col("parts"))).first()[0] or 0) // TASK_ENTRIES + 1
    placed = met.select(cell, part, "doc_id", "n_shingles", "label", "parity", "shingles")
    found = placed.groupBy(F.pmod("cell", F.lit(tasks)).alias("task")).applyInArrow(
        lambda block: _product(block, min_percent), "a long, b long, shared long, least long, most long"
    )
    return found.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("least").alias("least"), F.max("most").alias("most"))


def near_duplicates(
    documents: DataFrame, size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Groups documents whose shingle sets reach a Jaccard similarity of ``min_percent`` / 100.

    Returns a row per row of ``documents``: ``doc_id``, ``n_shingles`` (distinct runs of
    ``size`` words, A-Z lowered, words split at ASCII white space) and ``component_id``,
    the least ``doc_id`` reachable over links, the document itself included.

    A text of fewer words than ``size`` is one shingle; a null, empty or blank text has none
    and is linked with nothing. Rows that share a ``doc_id`` count as one document. Rows
    without a ``doc_id`` keep a null component. Other columns are ignored.
    """
    sketches = stored(_sketch_table(documents, size), "sketches")
    found = sketches.where(F.col("n_shingles").isNotNull()).drop("common")
    counts = sketches.select(F.explode("common").alias("shingle")).groupBy("shingle").count()
    top = counts.orderBy(F.desc("count"), "shingle").limit(WIDESPREAD_SHINGLES)
    widespread = np.sort(np.array([r[0] for r in top.select("shingle").toLocalIterator()], np.int64).view(np.uint64))

    # Equal sets are one class, which its least document stands for.
    filled = found.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(filled.groupBy("content", "n_shingles").agg(F.min("doc_id").alias("first")), "classes")
    members = stored(filled.join(classes, ["content", "n_shingles"]), "members")
    copies = members.where("doc_id <> first").select("first", "doc_id")

    sketched = members.where("doc_id = first").select("doc_id", "n_shingles", "sketches", F.posexplode("sketches"))
    near = W.partitionBy("pos", "col").orderBy(F.expr(f"sketches[(pos + 1) % {SKETCHES}]"), "n_shingles", "doc_id")
    before = sketched.select(
        "doc_id", "n_shingles", F.lag("doc_id").over(near).alias("other"), F.lag("n_shingles").over(near).alias("size")
    )
    neighbours = before.where(sizes_fit(F.col("n_shingles"), F.col("size"), min_percent)).select(
        F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")
    )
    neighbours = stored(neighbours.where("a <> b").distinct(), "pairs")
    links = stored(linked_pairs(documents, neighbours, size, min_percent), "links")
    labels = least_reachable(links, "a", "b")

    # The product: documents of different components that share a first entry.
    firsts = join_counted(documents, classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    column = W.partitionBy("shingle")
    by_size = column.orderBy("n_shingles", "doc_id")
    first_entries = shingle_table(firsts, size, min_percent, widespread, parity_words=PRODUCT_PARITY_WORDS)
    first_entries = stored(first_entries.select("doc_id", "n_shingles", "parity", "shingles"), "entries")
    entries = first_entries.select(F.explode("shingles").alias("shingle"), "n_shingles", "doc_id")
    shared = stored(
        entries.select("*", F.lag("doc_id").over(by_size).alias("before"), F.lead("doc_id").over(by_size).alias("after"))
        .where(F.coalesce("before", "after").isNotNull())
        .drop("before", "after"),
        "columns",
    )
    placed = shared.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    placed = stored(placed, "columns")
    spread = placed.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("held"))
    spread = stored(spread.where("low <> high").select("shingle", F.col("low").alias("family"), "held"), "spread")
    parts = F.ceil(F.max("held") / BLOCK_DOCUMENTS).alias("parts")
    spread = spread.join(spread.groupBy("family").agg(parts), "family").select("shingle", "family", "parts")
    mixed = placed.join(spread, "shingle").groupBy("family", "parts", "doc_id", "n_shingles", "label").agg(F.collect_list("shingle").alias("shingles"))
    # Texts that share a doc_id have no parity in common.
    parity = first_entries.groupBy("doc_id").agg(F.count(F.lit(1)).alias("texts"), F.first("parity").alias("parity"))
    parity = parity.select("doc_id", F.when(F.col("texts") == 1, F.col("parity")).alias("parity"))
    mixed = stored(mixed.join(parity, "doc_id"), "columns")
    # Beyond the entries counted, a pair can share at most what is left of the larger set.
    left = F.ceil(F.col("most") * min_percent / 100) - 1
    enough = (F.col("shared") + left) * (100 + min_percent) >= F.col("least") * min_percent
    others = stored(shared_entries(mixed, min_percent).where(enough).select("a", "b"), "pairs")
    late_links = linked_pairs(documents, others, size, min_percent)

    edges = links.union(late_links).union(copies)
    labels = least_reachable(edges, "a", "b").withColumnRenamed("node", "doc_id")
    return found.join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")
    )


def without_near_duplicates(
    documents: DataFrame, size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """``documents`` with only the least ``doc_id`` of each group of near duplicates.

    Texts without words are kept, as are rows without a ``doc_id``; all columns stay.
    """
    groups = near_duplicates(documents, size, min_percent)
    copies = stored(groups.where("component_id <> doc_id").select("doc_id").distinct(), "copies")
    return join_counted(documents, copies, "doc_id", "left_anti")
