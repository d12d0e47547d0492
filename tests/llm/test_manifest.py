"""The Merkle manifest against a plain recursive one. All texts are made up."""

import hashlib
import random

import pytest

from papertrail.llm import manifest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, tree int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """Root of a list of nodes, and for each node the hashes beside its path."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for slot in range(len(run)):
                for i in under[start + slot]:
                    paths[i].append((run[:slot], run[slot + 1 :]))
            parents.append(sha("".join(run)))
            above.append(sum(under[start : start + 8], []))
        nodes, under = parents, above
    return nodes[0], paths


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    found, tops = [], []
    for lang in order:
        group = sorted(trees[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        top, paths = climb([leaf(r) for r in group])
        tops.append(top)
        found.append((group, top, paths))
    root, upper = climb(tops)
    out = []
    for (group, top, paths), end in zip(found, upper):
        for row, path in zip(group, paths):
            steps = path + end
            altered = row[3] == "copied" and row[1]
            node = leaf((row[0], row[1].lower(), *row[2:])) if altered else leaf(row)
            for before, after in steps:
                node = sha("".join(before) + node + "".join(after))
            proof = sha("".join(h for before, after in steps for h in before + after))
            out.append((row[0], leaf(row), top, root, proof, node, node == root))
    return out


def table(sizes):
    draw = random.Random(len(sizes))
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            text = draw.choice([None, "", "plain", "Some Text", "é" * 5, "A" * 3000])
            rows.append((draw.randrange(10**6), text, lang, draw.choice([None, "web", "copied"]), draw.choice([None, 7]), "x", 1))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "sizes",
    [{"en": 700, None: 9, "": 1, "de": 8, "fr": 65, "é": 2}, {f"l{i}": 1 + i % 3 for i in range(20)}, {"en": 1}, {None: 64}],
)
def test_equals_a_recursive_tree(spark, sizes):
    rows = table(sizes)
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    text = F.when(F.col("source") == "copied", manifest.lowered()).otherwise(F.col("text"))
    found = manifest.manifest(documents, text).withColumn("path", manifest.proof_hash())
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.path, r.folded_root, r.verified) for r in found.collect()]
    assert sorted(got) == sorted(expected(rows))


def test_a_level_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", 16)
    rows = table({"en": 200, "de": 17})
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA))
    assert {r.root for r in found.select("root").distinct().collect()} == {expected(rows)[0][3]}
    assert found.where("NOT verified").isEmpty()


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a", "en", None, None, "x", 1)] * 11 + [(None, None, None, None, None, None, None)] * 3
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 14 and all(r.verified for r in found)


def test_empty_table(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
