"""Removal of repeated byte strings against a plain count of all strings. All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from papertrail.llm import suffix_dedup


def expected(texts, length):
    """Per text: bytes, runs of removed bytes, and the hash of the rest."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2).tolist()
        kept = bytes(b for b, g in zip(d, gone[1:]) if not g)
        found.append((len(d), [tuple(e) for e in edges], hashlib.sha256(kept).hexdigest()))
    return found


def corpus(seed):
    draw = random.Random(seed)

    def prose(size, letters="abcdefgh é\n"):
        return "".join(draw.choices(letters, k=size))

    passage, notice = prose(150), prose(90)
    texts = [prose(draw.randint(0, 300)) for _ in range(30)]
    texts += [texts[0], texts[1], texts[1], texts[1][:80] + "X" + texts[1][81:]]
    texts += [prose(draw.randint(0, 60)) + passage + prose(draw.randint(0, 60)) for _ in range(12)]
    texts += [prose(draw.randint(0, 9), "xy") + notice + prose(draw.randint(0, 9), "xy") for _ in range(40)]
    texts += [passage[:70], passage[5:90], "a" * 500, "b" + "a" * 40, "ab" * 60, None, "", "a", prose(200) + passage[:100] * 2]
    return texts


@pytest.mark.parametrize("crowd", [4096, 3])
@pytest.mark.parametrize("length", [40, 61])
def test_removes_what_a_count_of_all_strings_removes(spark, length, crowd):
    texts = corpus(length)
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, middle int, starts string").repartition(5)
    found = suffix_dedup.remove_repeats(documents, length, crowd).collect()
    wanted = expected(texts, length)
    assert len(found) == len(texts)
    for row in found:
        size, runs, kept = wanted[row.doc_id]
        assert (row.n_bytes, [tuple(r) for r in row.removed], row.kept_sha256) == (size, runs, kept), row.doc_id
        assert row.n_removed == sum(end - start for start, end in runs)


def test_long_texts_are_cut_without_losing_repeats(spark):
    draw = random.Random(5)
    once = "".join(draw.choices("abcdefgh ", k=suffix_dedup.BLOCK_BYTES * 2))
    passages = [once[i - 300 : i + 300] for i in (suffix_dedup.BLOCK_BYTES, suffix_dedup.BLOCK_BYTES * 2 - 300)]
    rows = [(0, once), (1, "x" + passages[0] + "y"), (2, passages[1])]
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    starts = [suffix_dedup.BLOCK_BYTES - 300, suffix_dedup.BLOCK_BYTES * 2 - 600]
    assert [tuple(r) for r in found[0].removed] == [(s, s + 600) for s in starts]
    assert [tuple(r) for r in found[1].removed] == [(1, 601)] and found[2].n_removed == 600


def test_copies_that_share_an_id_repeat_each_other(spark):
    text = "".join(random.Random(2).choices("abcdefgh ", k=90))
    rows = spark.createDataFrame([(1, text), (1, text), (None, "c" + text), (None, None)], "doc_id long, text string")
    found = sorted((r.n_bytes, r.n_removed) for r in suffix_dedup.remove_repeats(rows, 40).collect())
    assert found == [(0, 0), (90, 90), (90, 90), (91, 90)]


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffixes_come_in_order():
    draw = np.random.default_rng(4)
    for size, letters, length in [(300, 2, 24), (500, 4, 13), (200, 1, 16), (400, 3, 8)]:
        data = draw.integers(97, 97 + letters, size).astype(np.uint8)
        data[120:200] = data[20:100]
        starts = np.arange(size - length + 1)
        order, first = suffix_dedup.sort_suffixes(data, starts, length)
        texts = [data[i : i + length].tobytes() for i in order]
        assert texts == sorted(texts) and sorted(order) == list(starts)
        assert [texts.index(t) for t in texts] == first.tolist()
