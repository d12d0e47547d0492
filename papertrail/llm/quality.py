"""Quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed, sparse random signature. A word's vector is the sum
of the signatures of the words around it, over the whole corpus, so words used alike get
alike vectors without any matrix factorization. Words are hashed into a fixed number of
slots, which bounds the vectors' table however many words the corpus has.

A document is the mean and the spread of its words' vectors. A two-layer network turns that
into a probability, and a temperature fitted on labelled documents it has not seen keeps the
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.llm.folds import sampled
from papertrail.llm.joins import join_counted
from papertrail.llm.tokens import Block, Words, block_words, byte_set, text_blocks

SLOT_BITS = 14
DIMENSIONS = 32
# Words on either side that count as a word's surroundings.
REACH = 2
# Labelled documents that the network learns from, about; the only sample that it takes.
SAMPLE_DOCUMENTS = 8000
HIDDEN = 32
EPOCHS = 60

# Letters and digits, and punctuation, make separate words; capitals stay, as shouting shows in them.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))] = 1
_KINDS[byte_set((0x20, 0x20), (0x09, 0x0D))] = 0


class Network(NamedTuple):
    """Input scaling, the two layers and the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float


def _slots(block: Block) -> tuple[Words, np.ndarray]:
    words = block_words(block, _KINDS, lower=False)
    return words, (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def signatures() -> np.ndarray:
    """The random signature of each slot: a few ones and minus ones."""
    draw = np.random.default_rng(11).random((1 << SLOT_BITS, DIMENSIONS))
    return (draw < 0.1).astype(np.float32) - (draw > 0.9).astype(np.float32)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """A vector of length one for each slot, from every text of the ``text`` column."""
    marks = signatures()

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 << SLOT_BITS, DIMENSIONS), np.float64)
        for batch in incoming:
            for block in text_blocks(batch.column("text")):
                words, slots = _slots(block)
                if not len(slots):
                    continue
                own = marks[slots]
                around = np.zeros_like(own)
                for step in range(1, REACH + 1):
                    same = (words.rows[step:] == words.rows[:-step])[:, None]
                    around[step:] += own[:-step] * same
                    around[:-step] += own[step:] * same
                order = np.argsort(slots, kind="stable")
                used, starts = np.unique(slots[order], return_index=True)
                sums[used] += np.add.reduceat(around[order], starts)
        used = np.flatnonzero(np.abs(sums).sum(1))
        columns = [pa.array(used), *(pa.array(sums[used, i].astype(np.int64)) for i in range(DIMENSIONS))]
        yield pa.RecordBatch.from_arrays(columns, ["slot", *names])

    names = [f"v{i}" for i in range(DIMENSIONS)]
    parts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(
        batches, "slot long, " + ", ".join(f"{name} long" for name in names)
    )
    table = parts.groupBy("slot").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    vectors = np.zeros((1 << SLOT_BITS, DIMENSIONS), np.float32)
    vectors[table.column("slot").to_numpy()] = np.stack([table.column(name).to_numpy() for name in names], 1)
    return vectors / np.maximum(np.sqrt((vectors.astype(float) ** 2).sum(1, keepdims=True)), 1e-9).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: mean and standard deviation of its words' vectors; zeros without words."""
    out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    for block in text_blocks(texts):
        words, slots = _slots(block)
        if not len(slots):
            continue
        filled, starts, counts = np.unique(words.rows, return_index=True, return_counts=True)
        own = vectors[slots]
        mean = np.add.reduceat(own, starts) / counts[:, None]
        square = np.add.reduceat(own * own, starts) / counts[:, None]
        out[block.first + filled] = np.hstack((mean, np.sqrt(np.maximum(square - mean**2, 0))))
    return out


def _logits(network: Network, inputs: np.ndarray) -> np.ndarray:
    scaled = (inputs - network.mean) / network.scale
    hidden = np.maximum(scaled @ network.first[:-1] + network.first[-1], 0)
    return hidden @ network.second[:-1] + network.second[-1]


def probabilities(network: Network, inputs: np.ndarray) -> np.ndarray:
    """Calibrated probability of label 1 for each row."""
    return 1 / (1 + np.exp(-np.clip(_logits(network, inputs).astype(float) / network.temperature, -30, 30)))


def train(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Fits the layers on four fifths of the rows and the temperature on the rest."""
    random = np.random.default_rng(5)
    order = random.permutation(len(labels))
    held, rows = order[: len(order) // 5], order[len(order) // 5 :]
    width = inputs.shape[1]
    mean = inputs[rows].mean(0) if len(rows) else np.zeros(width, np.float32)
    scale = inputs[rows].std(0) + 1e-3 if len(rows) else np.ones(width, np.float32)
    first = random.normal(0, (2 / width) ** 0.5, (width + 1, HIDDEN)).astype(np.float32)
    second = np.zeros(HIDDEN + 1, np.float32)
    if not len(rows):
        return Network(mean, scale, first, second, 1.0)
    scaled = np.hstack(((inputs - mean) / scale, np.ones((len(inputs), 1)))).astype(np.float32)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (first, second)]
    step = 0
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(rows), -(-len(rows) // 128)):
            step += 1
            hidden = np.maximum(scaled[batch] @ first, 0)
            error = 1 / (1 + np.exp(-np.clip(hidden @ second[:-1] + second[-1], -30, 30))) - labels[batch]
            back = np.outer(error, second[:-1]) * (hidden > 0)
            slopes = (scaled[batch].T @ back / len(batch), np.append(hidden.T @ error, error.sum()) / len(batch))
            for weights, slope, moment in zip((first, second), slopes, moments, strict=True):
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.999 * moment[1] + 0.001 * slope**2
                size = np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8
                weights -= (0.002 * moment[0] / (1 - 0.9**step) / size + 1e-5 * weights).astype(np.float32)
    network = Network(mean, scale, first, second, 1.0)
    if not len(held):
        return network
    logits, truth = _logits(network, inputs[held]).astype(float), labels[held]
    heats = np.geomspace(0.25, 20, 80)
    loss = [np.mean(np.logaddexp(0, logits / heat) - truth * logits / heat) for heat in heats]
    return network._replace(temperature=float(heats[int(np.argmin(loss))]))


def quality(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Column:
    """A column expression over ``text`` that gives each document's chance of being of good quality.

    Word vectors come from all ``documents``; ``labels`` holds ``doc_id`` and ``quality`` (0 or 1; nulls
    are ignored) of those to learn from, of which about ``most`` are used. Null and empty texts
    share one score. Without labels every score is 0.5.
    """
    vectors = word_vectors(documents)
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("label"))
    sample = join_counted(documents.select("doc_id", "text"), sampled(known, most), "doc_id").select("text", "label")
    table = sample.toArrow()
    network = train(pooled(table.column("text").combine_chunks(), vectors), table.column("label").to_numpy())

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(probabilities(network, pooled(texts, vectors)))

    return scored(F.col("text").cast("string"))
