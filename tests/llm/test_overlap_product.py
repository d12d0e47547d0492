"""The blocked product of documents by shingles against a plain count of shared entries."""

import random
from collections import Counter
from itertools import combinations

import pytest

from papertrail.llm import jaccard_join


@pytest.mark.parametrize("parts", [1, 4])
def test_counts_what_documents_of_different_components_share(spark, monkeypatch, parts):
    monkeypatch.setattr(jaccard_join, "TASK_ENTRIES", 60)
    draw = random.Random(parts)
    sizes = {doc: draw.randint(5, 9) for doc in range(40)}
    columns = {shingle: draw.sample(sorted(sizes), draw.choice([2, 3, 30])) for shingle in range(25)}
    rows = [
        (family, parts, doc, sizes[doc], doc // 3, None, held)
        for family in range(3)
        for doc in sizes
        if (held := [s for s, docs in columns.items() if s % 3 == family and doc in docs])
    ]
    schema = "family long, parts long, doc_id long, n_shingles long, label long, parity array<long>, shingles array<long>"
    expected = Counter(
        pair
        for docs in columns.values()
        for pair in combinations(sorted(docs), 2)
        if pair[0] // 3 != pair[1] // 3 and min(sizes[d] for d in pair) * 100 >= max(sizes[d] for d in pair) * 80
    )
    found = jaccard_join.shared_entries(spark.createDataFrame(rows, schema), 80).collect()
    assert {(r.a, r.b): r.shared for r in found} == expected
    assert all(r.least == sizes[r.a] + sizes[r.b] and r.most == max(sizes[r.a], sizes[r.b]) for r in found)


def test_parity_drops_only_pairs_that_differ_too_much(spark):
    words = jaccard_join.PRODUCT_PARITY_WORDS
    parities = {1: [0] * words, 2: [0b11] + [0] * (words - 1), 3: [-1] * words, 4: None}
    rows = [(0, 1, doc, 10, doc, parity, [7]) for doc, parity in parities.items()]
    schema = "family long, parts long, doc_id long, n_shingles long, label long, parity array<long>, shingles array<long>"
    found = jaccard_join.shared_entries(spark.createDataFrame(rows, schema), 80).collect()
    assert {(r.a, r.b) for r in found} == {(1, 2), (1, 4), (2, 4), (3, 4)}


def test_parity_keeps_every_pair_that_differs_little(spark):
    draw = random.Random(5)
    words = jaccard_join.PRODUCT_PARITY_WORDS
    one = [draw.randrange(-(1 << 63), 1 << 63) for _ in range(words)]
    # A difference in a word's highest bit makes the word a negative number.
    other = [word ^ (-(1 << 63) | 1) for word in one]
    rows = [(0, 1, doc, 200, doc, parity, [7]) for doc, parity in enumerate((one, other))]
    schema = "family long, parts long, doc_id long, n_shingles long, label long, parity array<long>, shingles array<long>"
    found = jaccard_join.shared_entries(spark.createDataFrame(rows, schema), 80).collect()
    assert [(r.a, r.b) for r in found] == [(0, 1)]
