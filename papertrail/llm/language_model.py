"""Scores documents by the code length that a byte-level context model gives them.

The model is prediction by partial matching. For each byte it looks up what followed the
longest known context, the last few bytes of the text. A byte never seen there costs an
escape to the next shorter context, where the bytes that the longer one would have
predicted are excluded. The chance of an escape follows from how many different bytes a
context has shown.

Every byte of the training texts is counted, and every context counts, however rare. The
finished probabilities of all bytes in their contexts are a table that grows with the corpus.
Most bytes of a text need not be joined with it: the distributions of frequent contexts (a
tree) and the probabilities of frequent runs are looked up in place, a block of texts at a
time. Both are bounded parts of the same model, so they change the work and not the scores.
The other bytes are counted for each document and joined.

For comparison each document also gets the score of a smoothed word-frequency model. Its
frequent words are looked up in place too, and the others joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from papertrail.llm.tokens import NOT_SPACE, Block, block_words, text_blocks, text_hashes
from papertrail.sources.fs import stored

# Bytes of the longest context.
ORDER = 4
# Least share of the training bytes that a context in the tree has.
MIN_SHARE = 2e-5
# Runs of a context and its byte with at least this share of all bytes are looked up in place.
FREQUENT_RUNS = 5e-7
# Words with at least this share of the training tokens are looked up in place.
FREQUENT_SHARE = 1e-6
# Distinct counts that a task holds before it passes them on.
HELD_COUNTS = 4_000_000
_END_TOKEN = np.uint64(1)


class Stream(NamedTuple):
    """A block's texts with ``ORDER`` zero bytes before and after each, and the places to predict."""

    data: np.ndarray
    places: np.ndarray
    rows: np.ndarray


class ContextTree(NamedTuple):
    """Finished distributions: ``log10[node, byte]``; ``child[node, byte]`` extends a context backwards."""

    log10: np.ndarray
    child: np.ndarray


def byte_stream(block: Block) -> Stream:
    """Each text's bytes and its end, a zero byte, in the order to predict them."""
    lengths = np.diff(block.offsets)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    data = np.zeros(len(block.data) + ORDER * (len(lengths) + 1), np.uint8)
    data[np.arange(len(block.data)) + ORDER * (rows + 1)] = block.data
    rows = np.repeat(np.arange(len(lengths)), lengths + 1)
    places = np.arange(len(rows)) + ORDER + rows * (ORDER - 1)
    return Stream(data, places, rows)


def run_keys(stream: Stream, places: np.ndarray) -> np.ndarray:
    """The context, nearest byte first, and then the byte at each place, as one number."""
    keys = stream.data[places].astype(np.uint64)
    for back in range(1, ORDER + 1):
        keys |= stream.data[places - back].astype(np.uint64) << np.uint64(8 * (ORDER + 1 - back))
    return keys


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, counts, len(distinct)).astype(np.int64)


def corpus_counts(texts: DataFrame, training: Column | None = None) -> DataFrame:
    """How often each token and each byte with its context occurs in ``text``: ``kind``, ``key``, ``n``.

    Kind 0 are tokens, by the hash of the word (A-Z lowered); each text ends with one end token.
    Kind 1 are bytes with their contexts, by ``run_keys``. Both are of the ``training`` rows, or of
    all if not given. Kind 2 are bytes with their contexts in the other rows.
    """

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[], [], []]

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, parts in enumerate(held):
                if parts:
                    keys, counts = _counted(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                    kinds = np.full(len(keys), kind, np.int32)
                    columns = [pa.array(kinds), pa.array(keys.view(np.int64)), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, ["kind", "key", "n"])
                parts.clear()

        for batch in incoming:
            training_rows = batch.column("training").to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                learned = training_rows[block.first : block.first + len(block.offsets) - 1]
                if learned.any():
                    words = block_words(block, NOT_SPACE)
                    held[0].append(_counted(words.hashes[learned[words.rows]]))
                    held[0].append((np.array([_END_TOKEN]), np.array([np.count_nonzero(learned)])))
                stream = byte_stream(block)
                keys, of_training = run_keys(stream, stream.places), learned[stream.rows]
                held[1].append(_counted(keys[of_training]))
                held[2].append(_counted(keys[~of_training]))
                if sum(len(keys) for parts in held for keys, _ in parts) > HELD_COUNTS:
                    yield from flush()
        yield from flush()

    learn = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    columns = texts.select(F.col("text").cast("string").alias("text"), learn.alias("training"))
    parts = columns.mapInArrow(batches, "kind int, key long, n long")
    return parts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def context_tree(counts: DataFrame, min_share: float = MIN_SHARE) -> ContextTree:
    """Builds the distributions of the frequent contexts from the counts of kind 1."""
    grams = counts.where("kind = 1")
    total = grams.agg(F.sum("n")).first()[0] or 0
    levels = []
    for order in range(ORDER + 1):
        context = F.shiftrightunsigned("key", 8 * (ORDER + 1 - order)) if order else F.lit(0).cast("long")
        level = grams.groupBy(context.alias("context"), F.col("key").bitwiseAND(255).alias("byte")).agg(
            F.sum("n").alias("n")
        )
        kept = level.groupBy("context").agg(F.sum("n").alias("all")).where(F.col("all") >= min_share * total)
        levels.append(level.join(kept, "context").select(F.lit(order).alias("order"), "context", "byte", "n"))
    rows = levels[0]
    for level in levels[1:]:
        rows = rows.union(level)
    table = rows.toArrow()
    orders, contexts, symbols, n = (table.column(i).to_numpy() for i in range(4))
    parents, known = np.full((1, 256), 1 / 256), np.zeros(1, np.int64)
    probabilities, children, first = [], [], 0
    for order in range(ORDER + 1):
        here = orders == order
        nodes, which = np.unique(contexts[here], return_inverse=True)
        if not len(nodes):
            break
        seen = np.zeros((len(nodes), 256))
        seen[which, symbols[here]] = n[here]
        above = np.searchsorted(known, nodes >> 8)
        rest = np.where(seen > 0, 0, parents[above])
        left = rest.sum(1, keepdims=True)
        different = np.where(left > 0, (seen > 0).sum(1, keepdims=True), 0)
        whole = seen.sum(1, keepdims=True) + different
        finished = (seen + different * rest / np.where(left > 0, left, 1)) / whole
        if order:
            children[-1][above, nodes & 255] = first + np.arange(len(nodes))
        probabilities.append(finished)
        children.append(np.zeros((len(nodes), 256), np.int32))
        parents, known, first = finished, nodes, first + len(nodes)
    if not probabilities:
        return ContextTree(np.log10(parents).astype(np.float32), np.zeros((1, 256), np.int32))
    return ContextTree(np.log10(np.concatenate(probabilities)).astype(np.float32), np.concatenate(children))


def run_logs(counts: DataFrame) -> DataFrame:
    """Log10 probability of every counted byte in its context: ``key``, ``uses`` (in all texts), ``log``.

    Bytes of kind 2 are in the table too, with what the training texts say about them. Each
    length of context starts from the probabilities of the next shorter one.
    """
    learned = F.when(F.col("kind") == 1, F.col("n")).otherwise(0)
    runs = counts.where("kind > 0").groupBy("key").agg(F.sum(learned).alias("n"), F.sum("n").alias("uses"))
    runs = stored(runs, "runs")
    whole = W.partitionBy("context")
    seen = F.col("n") > 0
    total, different = F.sum("n").over(whole), F.sum(seen.cast("int")).over(whole)
    left = 1 - F.sum(F.when(seen, F.col("shorter")).otherwise(0.0)).over(whole)
    chance = (
        F.when(seen, F.col("n") / (F.col("total") + F.when(F.col("different") < 256, F.col("different")).otherwise(0)))
        .when(F.col("total") > 0, F.col("different") * F.col("shorter") / F.col("left") / F.expr("total + different"))
        .otherwise(F.col("shorter"))
    )
    finished = None
    for order in range(ORDER + 1):
        context = F.shiftrightunsigned("key", 8 * (ORDER + 1 - order))
        level = runs.groupBy(context.alias("context"), F.col("key").bitwiseAND(255).alias("byte")).agg(
            F.sum("n").alias("n"), F.sum("uses").alias("uses")
        )
        if finished is None:
            level = level.withColumn("shorter", F.lit(1 / 256))
        else:
            ends = finished.select(F.col("context").alias("end"), "byte", F.col("chance").alias("shorter"))
            level = level.withColumn("end", F.shiftrightunsigned("context", 8)).join(ends, ["end", "byte"])
        level = level.select("*", total.alias("total"), different.alias("different"), left.alias("left"))
        finished = level.select("context", "byte", "uses", chance.alias("chance"))
    return finished.select(F.expr("context * 256 + byte").alias("key"), "uses", F.log10("chance").alias("log"))


def _lookup(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in the order of the keys, with one more entry that no search returns by mistake."""
    order = np.argsort(keys)
    return np.append(keys[order], np.uint64(2**64 - 1)), np.append(values[order], 0)


def code_lengths(
    block: Block, tree: ContextTree, runs: np.ndarray, logs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Base-10 logarithm of the model's probability of each text of a block, as far as it is known here.

    Also returns what is to be added: rows, ``run_keys`` and how often each stands in the row.
    """
    stream = byte_stream(block)
    node = np.zeros(len(stream.places), np.int32)
    known = np.ones(len(node), bool)
    for back in range(1, ORDER + 1):
        longer = tree.child[node, stream.data[stream.places - back]]
        known &= longer > 0
        node = np.where(known, longer, node)
    found = tree.log10[node, stream.data[stream.places]].astype(float)
    rare = np.flatnonzero(~known)
    keys = run_keys(stream, stream.places[rare])
    at = np.searchsorted(runs[:-1], keys)
    here = runs[at] == keys
    found[rare] = np.where(here, logs[at], 0)
    row_bits = np.uint64(8 * (ORDER + 1))
    others, uses = np.unique(stream.rows[rare[~here]].astype(np.uint64) << row_bits | keys[~here], return_counts=True)
    sums = np.bincount(stream.rows, found, len(block.offsets) - 1)
    return sums, (others >> row_bits).astype(np.int64), others & np.uint64((1 << int(row_bits)) - 1), uses


def score_texts(
    documents: DataFrame, training: Column, min_share: float = MIN_SHARE, frequent_runs: float = FREQUENT_RUNS
) -> DataFrame:
    """Log-probability of every document under models learned from the ``training`` rows.

    Columns: ``doc_id``; ``n_tokens``, words between white space and one end; ``n_known``, those
    seen in training; ``train_tokens``; ``base_score``, the sum over tokens of
    ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` for ``c`` occurrences of the token among the ``N``
    training tokens, ``V`` of them different; ``score``, the context model's log10 probability of
    the text's bytes and its end. ``min_share`` and ``frequent_runs`` bound what is looked up in place;
    the scores don't depend on them.

    A null text counts as empty. Repeated rows of one ``doc_id`` and text are returned once.
    Without any training text the context model is uniform.
    """
    counts = stored(corpus_counts(documents, training), "counts")
    tree = context_tree(counts, min_share)
    runs = stored(run_logs(counts), "runs")
    all_uses = runs.agg(F.sum("uses")).first()[0] or 0
    table = runs.where(F.col("uses") >= frequent_runs * all_uses).toArrow()
    run_at, run_log = _lookup(table.column("key").to_numpy().view(np.uint64), table.column("log").to_numpy())
    tokens = counts.where("kind = 0").select(F.col("key").alias("word"), "n")
    total, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = tokens.where(F.col("n") >= FREQUENT_SHARE * total).toArrow()
    n = frequent.column("n").to_numpy()
    words, logs = _lookup(frequent.column("word").to_numpy().view(np.uint64), np.log10(n + 0.5))

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            for block in text_blocks(batch.column("text")):
                found, size = block_words(block, NOT_SPACE), len(block.offsets) - 1
                rows = np.concatenate((found.rows, np.arange(size)))
                hashes = np.concatenate((found.hashes, np.full(size, _END_TOKEN)))
                at = np.searchsorted(words[:-1], hashes)
                here = words[at] == hashes
                score, run_rows, keys, uses = code_lengths(block, tree, run_at, run_log)
                other_rows, rare_words = np.concatenate((rows[~here], run_rows)), hashes[~here]
                sort = np.argsort(other_rows, kind="stable")
                bounds = np.concatenate((np.zeros(1, np.int64), np.cumsum(np.bincount(other_rows, minlength=size))))
                kinds = np.repeat(np.array([0, 1], np.int32), (len(rare_words), len(keys)))
                others = pa.StructArray.from_arrays(
                    [
                        pa.array(kinds[sort]),
                        pa.array(np.concatenate((rare_words, keys))[sort].view(np.int64)),
                        pa.array(np.concatenate((np.ones(len(rare_words), np.int64), uses))[sort]),
                    ],
                    ["kind", "key", "uses"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, size),
                        pa.array(text_hashes(block).view(np.int64)),
                        pa.array(np.bincount(rows, minlength=size).astype(np.int64)),
                        pa.array(np.bincount(rows[here], minlength=size).astype(np.int64)),
                        pa.array(np.bincount(rows[here], logs[at[here]], size)),
                        pa.array(score),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), others),
                    ],
                    ["doc_id", "content", "n_tokens", "n_frequent", "frequent_logs", "score", "others"],
                )

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = (
        "doc_id long, content long, n_tokens long, n_frequent long, frequent_logs double, score double, "
        "others array<struct<kind: int, key: long, uses: long>>"
    )
    text = ["doc_id", "content"]
    found = stored(columns.mapInArrow(batches, schema), "scores")
    others = found.select(*text, F.inline("others"))
    known = tokens.select(F.lit(0).alias("kind"), F.col("word").alias("key"), F.log10(F.col("n") + 0.5).alias("log"))
    rare_runs = runs.where(F.col("uses") < frequent_runs * all_uses).select(F.lit(1).alias("kind"), "key", "log")
    others = others.join(known.union(rare_runs), ["kind", "key"], "left")
    is_word, log = F.col("kind") == 0, F.coalesce("log", F.log10(F.lit(0.5)))
    rest = others.groupBy(*text).agg(
        F.count(F.when(is_word, F.col("log"))).alias("n_other"),
        F.sum(F.when(is_word, log)).alias("other_logs"),
        F.sum(F.when(~is_word, F.col("uses") * F.col("log"))).alias("other_score"),
    )
    # A row for each text; equal rows have brought their words along once each.
    texts = found.groupBy(*text, "n_tokens", "n_frequent", "frequent_logs", "score").agg(F.count(F.lit(1)).alias("rows"))
    same = (texts.content == rest.content) & texts.doc_id.eqNullSafe(rest.doc_id)
    n_other = F.coalesce((F.col("n_other") / F.col("rows")).cast("long"), F.lit(0))
    other_logs = F.coalesce(F.col("other_logs") / F.col("rows"), F.lit(0.0))
    other_score = F.coalesce(F.col("other_score") / F.col("rows"), F.lit(0.0))
    smoothing = F.log10(F.lit(total + 0.5 * (distinct + 1)))
    return texts.join(rest, same, "left").select(
        texts.doc_id,
        "n_tokens",
        (F.col("n_frequent") + n_other).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_logs") + other_logs - F.col("n_tokens") * smoothing).alias("base_score"),
        (F.col("score") + other_score).alias("score"),
    )
