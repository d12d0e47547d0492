"""Toxicity scores from weak supervision.

Many small voters look at a text: each word of an insult lexicon is one, and so are words
and beginnings of words that stand out in the toxic texts of a labelled sample. None is
reliable alone. A generative label model estimates, from how the voters agree, how often each
fires on toxic and on clean texts, and how far voters repeat each other; correlated ones share
one vote's weight. Its posterior then labels the sample, and a linear classifier over hashed
words and word beginnings learns these labels, so it also knows signs that no voter holds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.llm.folds import sampled
from papertrail.llm.joins import join_counted
from papertrail.llm.tokens import Block, block_words, byte_set, span_hashes, text_blocks

# Labelled documents that the model learns from, about; the only sample that it takes.
SAMPLE_DOCUMENTS = 8000
FEATURE_BITS = 20
# Bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6)
PATTERN_VOTERS = 300
# Least part of the labelled texts with a pattern that must be toxic for it to vote.
VOTER_ACCURACY = 0.8
CLASSIFIER_FEATURES = 2000
# Association that no feature is expected to reach by chance among all hashed features.
CHANCE = FEATURE_BITS * np.log(2)

# Common insults in English, German, French and Spanish.
LEXICON = """
    asshole bastard bitch bullshit clown coward creep crap cretin damn degenerate disgusting dumb dumbass
    failure filth filthy fool freak garbage hate idiot idiotic imbecile jerk kill liar loser lunatic maggot
    moron moronic nasty parasite pathetic pig psycho rat retard scum shit shut sick slut stupid sucker
    swine trash ugly vermin vile whore worthless
    abschaum arschloch blöd depp dumm dummkopf ekelhaft feigling hässlich idiotisch lügner mist schwein
    trottel versager vollidiot wertlos widerlich
    abruti bouffon connard connasse crétin débile dégoûtant ignoble imbécile lâche merde minable ordure
    pourri salaud salope stupide
    asqueroso basura cabrón cerdo cobarde estúpido gilipollas idiota imbécil inútil maldito mierda
    patético payaso perdedor puta tonto
""".split()

_LETTERS = byte_set((0x61, 0x7A), (0x80, 0xFF))


class Classifier(NamedTuple):
    """Weight of each hashed feature, present or not, and the bias."""

    weights: np.ndarray
    bias: float


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed feature of each word and word beginning, with repeats."""
    words = block_words(block, _LETTERS)
    data = np.where((block.data >= 65) & (block.data <= 90), block.data + 32, block.data).astype(np.uint8)
    hashes, rows = [words.hashes], [words.rows]
    for length in BEGINNINGS:
        longer = words.ends - words.starts >= length
        starts = words.starts[longer]
        hashes.append(span_hashes(data, starts, starts + length) ^ np.uint64(length << 40))
        rows.append(words.rows[longer])
    return np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((rows.astype(np.int64) << FEATURE_BITS) | features)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _association(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each feature with the toxic texts; negative if it marks clean ones."""
    size, rate = 1 << FEATURE_BITS, toxic.mean()
    total, hits = np.bincount(features, minlength=size), np.bincount(features, toxic[rows], size)
    score = np.zeros(size)
    for part, share in ((hits, rate), (total - hits, 1 - rate)):
        score += np.where(part > 0, part * np.log(np.maximum(part, 1e-9) / np.maximum(total * share, 1e-9)), 0)
    return np.where(hits >= total * rate, score, -score)


def label_posterior(votes: np.ndarray, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Chance that each text is toxic, by the voters that fired on it.

    ``start`` holds known labels. They weigh half in every estimate, so that the voters'
    agreement refines the two classes but can't drift to another division of the texts.
    ``votes[text, voter]`` says whether a voter fired. Each round estimates how often every
    voter fires in either class, and how strongly voters fire together within the classes;
    a voter's evidence on a text is divided by how many of that text's voters it repeats.
    """
    votes = votes.astype(np.float32)
    chance = np.clip(start.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        chance = (chance + start) / 2
        fires = [(votes.T @ p + 0.1) / (p.sum() + 10) for p in (chance, 1 - chance)]
        rest = votes - chance[:, None] * fires[0] - (1 - chance)[:, None] * fires[1]
        scale = np.sqrt((rest**2).sum(0)) + 1e-6
        together = np.clip((rest.T @ rest) / np.outer(scale, scale), 0, 1)
        together = np.where(together > 0.2, together, 0).astype(np.float32)
        np.fill_diagonal(together, 1)
        present = np.log(fires[0] / fires[1])
        absent = np.log((1 - fires[0]) / (1 - fires[1]))
        prior = np.clip(chance.mean(), 0.001, 0.999)
        odds = np.log(prior / (1 - prior)) + sum(
            (vote / np.maximum(vote @ together, 1)) @ evidence for vote, evidence in ((votes, present), (1 - votes, absent))
        )
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def _logistic(present: np.ndarray, target: np.ndarray, steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by Adam over all rows."""
    inputs = np.hstack((present, np.ones((len(present), 1), np.float32)))
    weights, mean, square = (np.zeros(inputs.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30))) - target
        slope = inputs.T @ error.astype(np.float32) / len(target) + decay * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def learn(texts: pa.Array, toxic: np.ndarray) -> Classifier:
    """Learns from labelled texts; labels choose the pattern voters and start the label model."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if not len(toxic) or toxic.min() == toxic.max():
        return Classifier(weights, 3.0 if len(toxic) and toxic[0] else -3.0)
    parts = []
    for block in text_blocks(texts):
        rows, features = _distinct(*_features(block))
        parts.append((rows + block.first, features))
    rows, features = (np.concatenate(x) for x in zip(*parts, strict=True))

    (block,) = text_blocks(pa.array([" ".join(LEXICON)]))
    lexicon = (block_words(block, _LETTERS).hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    strength = _association(rows, features, toxic)
    fired, right = np.bincount(features), np.bincount(features, toxic[rows])
    strength[: len(fired)][right < VOTER_ACCURACY * fired] = 0
    patterns = np.argsort(-strength, kind="stable")[:PATTERN_VOTERS]
    voters = np.union1d(lexicon, patterns[strength[patterns] > CHANCE])

    def table(columns: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(columns, features), len(columns) - 1)
        here = columns[at] == features
        out = np.zeros((len(toxic), len(columns)), np.float32)
        out[rows[here], at[here]] = 1
        return out

    posterior = label_posterior(table(voters), toxic)
    strength = _association(rows, features, posterior)
    signs = np.argsort(-np.abs(strength), kind="stable")[:CLASSIFIER_FEATURES]
    chosen = np.union1d(lexicon, signs[np.abs(strength[signs]) > CHANCE])
    weights[chosen], bias = _logistic(table(chosen), posterior)
    return Classifier(weights, bias)


def score(texts: pa.Array, model: Classifier) -> np.ndarray:
    """Chance that each text is toxic; every word of a text counts, once however often it stands there."""
    used, out = model.weights != 0, np.full(len(texts), model.bias)
    for block in text_blocks(texts):
        rows, features = _features(block)
        here = used[features]
        rows, features = _distinct(rows[here], features[here])
        out[block.first : block.first + len(block.offsets) - 1] += np.bincount(
            rows, model.weights[features], len(block.offsets) - 1
        )
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def toxicity(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Column:
    """A column expression over ``text`` that gives each document's chance of being toxic.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; nulls are ignored) of the documents to
    learn from, of which about ``most`` are used. A null or empty text gets the score of a text
    without any sign. Without labels of both kinds the score is the same for all texts.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = join_counted(documents.select("doc_id", "text"), sampled(known, most), "doc_id").select("text", "label")
    table = sample.toArrow()
    model = learn(table.column("text").combine_chunks(), table.column("label").to_numpy())

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts, model))

    return scored(F.col("text").cast("string"))
