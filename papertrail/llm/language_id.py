"""Language identification by a small recurrent network over bytes.

Two gated recurrent layers read a window of text, one forwards and one backwards, and label
every byte with a probability for each language. A document's probabilities are the mean over
all of its bytes. Long texts are cut into windows, so texts of any length are read whole, in
bounded memory and many windows at a time.

The network is trained here, in numpy, by backpropagation through time on excerpts of
labelled documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.llm.tokens import text_blocks

# Bytes that the network reads at once, and units of each direction.
WINDOW = 96
UNITS = 12
# Windows that are labelled together, which bounds a task's memory.
WINDOWS_AT_ONCE = 1024
# Labelled documents of each language that the network learns from, about, and the characters
# taken from each, at a place given by its id.
SAMPLE_DOCUMENTS = 3000
EXCERPT = 192
STEPS = 600
BATCH = 256
UNDETERMINED = "und"
# Below this probability a text is taken to be in none of the known languages.
LEAST_SCORE = 0.34


class Direction(NamedTuple):
    """One layer: input weights of each byte, and recurrent weights; rows are update, reset and new state."""

    inputs: np.ndarray
    state: np.ndarray


class Model(NamedTuple):
    """Both directions, the output weights (last column: bias) and the languages."""

    forward: Direction
    backward: Direction
    output: np.ndarray
    languages: list[str]


def _run(layer: Direction, data: np.ndarray, keep: bool) -> tuple[np.ndarray, list[tuple]]:
    """States after each byte of ``data[time, window]``, with what the way back needs if asked to ``keep`` it."""
    units = layer.state.shape[1]
    state = np.zeros((units, data.shape[1]), np.float32)
    states, kept = np.empty((len(data), units, data.shape[1]), np.float32), []
    for time, values in enumerate(data):
        given = np.take(layer.inputs, values, axis=1)
        own = layer.state @ state
        gates = np.tanh((given[: 2 * units] + own[: 2 * units]) * np.float32(0.5))
        gates += 1
        gates *= np.float32(0.5)
        update, reset = gates[:units], gates[units:]
        new = np.tanh(given[2 * units :] + reset * own[2 * units :])
        if keep:
            kept.append((state, update, reset, new, own[2 * units :]))
        state = new + update * (state - new)
        states[time] = state
    return states, kept


def _back(layer: Direction, data: np.ndarray, kept: list[tuple], slopes: np.ndarray) -> Direction:
    """Slopes of a layer's weights, given those of its states: backpropagation through time."""
    units = layer.state.shape[1]
    inputs, weights = np.zeros_like(layer.inputs), np.zeros_like(layer.state)
    later = np.zeros_like(slopes[0])
    changes = np.empty((3 * units, *data.shape), np.float32)
    for time in range(len(data) - 1, -1, -1):
        state, update, reset, new, own = kept[time]
        slope = slopes[time] + later
        d_new = slope * (1 - update) * (1 - new**2)
        d_update = slope * (state - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        at_state = np.concatenate((d_update, d_reset, d_new * reset))
        changes[:, time] = np.concatenate((d_update, d_reset, d_new))
        later = slope * update + layer.state.T @ at_state
        weights += at_state @ state.T
    read = data.ravel()
    for row, change in enumerate(changes):
        inputs[row] = np.bincount(read, change.ravel(), 256)
    return Direction(inputs, weights)


def _label(model: Model, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Probabilities ``[time, language, window]`` of every byte."""
    ahead, kept_ahead = _run(model.forward, data, keep)
    behind, kept_behind = _run(model.backward, data[::-1], keep)
    states = np.concatenate((ahead, behind[::-1]), axis=1)
    scores = model.output[:, :-1] @ states + model.output[:, -1:]
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True), (states, kept_ahead, kept_behind)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows ``[time, window]``, padded with zero bytes, and each window's text."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    first = np.cumsum(counts) - counts
    place = np.arange(len(data)) - offsets[:-1][rows]
    out = np.zeros((WINDOW, int(counts.sum())), np.uint8)
    out[place % WINDOW, first[rows] + place // WINDOW] = data
    return out, np.repeat(np.arange(len(lengths)), counts)


def train(texts: pa.Array, labels: np.ndarray, languages: list[str], steps: int = STEPS) -> Model:
    """Trains the network on texts and the index of each one's language."""
    random = np.random.default_rng(3)
    draw = lambda *shape: (random.normal(0, 0.3, shape)).astype(np.float32)
    layers = [Direction(draw(3 * UNITS, 256), draw(3 * UNITS, UNITS)) for _ in range(2)]
    model = Model(*layers, draw(len(languages), 2 * UNITS + 1), languages)
    parts = [(*_windows(block.data, block.offsets), block.first) for block in text_blocks(texts)]
    if not parts or not sum(data.shape[1] for data, _, _ in parts):
        return model
    data = np.concatenate([part[0] for part in parts], axis=1)
    truth = np.concatenate([labels[first + rows] for _, rows, first in parts])
    weights = [*model.forward, *model.backward, model.output]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in weights]
    for step in range(1, steps + 1):
        batch = random.integers(0, data.shape[1], BATCH)
        values = data[:, batch]
        found, (states, ahead, behind) = _label(model, values, keep=True)
        found[:, truth[batch], np.arange(BATCH)] -= 1
        found *= (values != 0)[:, None] / max(1, np.count_nonzero(values))
        at_states = model.output[:, :-1].T @ found
        output = np.hstack((np.einsum("tlb,tub->lu", found, states, optimize=True), found.sum((0, 2))[:, None]))
        slopes = [
            *_back(model.forward, values, ahead, at_states[:, :UNITS]),
            *_back(model.backward, values[::-1], behind, at_states[::-1, UNITS:]),
            output,
        ]
        rate = 0.02 * (1 - step / (steps + 1))
        for weight, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def predict(texts: pa.Array, model: Model) -> np.ndarray:
    """Mean probability of each language over all bytes of each text; zeros for empty texts."""
    out = np.zeros((len(texts), len(model.languages)))
    for block in text_blocks(texts, WINDOW << 11):
        data, rows = _windows(block.data, block.offsets)
        for start in range(0, data.shape[1], WINDOWS_AT_ONCE):
            part = data[:, start : start + WINDOWS_AT_ONCE]
            sums = (_label(model, part)[0] * (part != 0)[:, None]).sum(0)
            np.add.at(out, block.first + rows[start : start + WINDOWS_AT_ONCE], sums.T)
    return out / np.maximum(out.sum(1, keepdims=True), 1e-9)


def language(documents: DataFrame, learn_from: Column, most: int = SAMPLE_DOCUMENTS) -> Column:
    """A column expression over ``text``: struct of ``language`` and ``score``, its probability.

    The network learns from rows of ``documents`` that match ``learn_from`` and have a ``lang``, about
    ``most`` of each language. The language is ``und``, with score 0, for a text that is null or
    has no letter, and for all texts if there is nothing to learn from. Equal probabilities
    go to the language that is first in alphabetical order.
    """
    known = documents.where(learn_from & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {row[0]: row[1] for row in known.groupBy("lang").count().toLocalIterator()}
    languages = sorted(counts)
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, most / count))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    start = F.pmod(F.xxhash64(F.lit("excerpt"), "doc_id"), F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1) + 1
    sample = known.where(draw < share).select("lang", F.col("text").substr(start.cast("int"), F.lit(EXCERPT)).alias("text"))
    table = sample.toArrow()
    labels = np.array([languages.index(name) for name in table.column("lang").to_pylist()], np.int64)
    model = train(table.column("text").combine_chunks(), labels, languages)

    @F.arrow_udf("struct<language: string, score: double>")
    def labelled(texts: pa.Array) -> pa.Array:
        found = predict(texts, model)
        best = found.argmax(1)
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(found[np.arange(len(best)), best])], ["language", "score"])

    undetermined = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if not languages:
        return undetermined
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.when(text.rlike(r"\p{L}"), labelled(text)).otherwise(undetermined)
