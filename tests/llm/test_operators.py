"""Every corpus operator on small rows, against brute force, exact round trips or held-out accuracy.

All texts here are made up for the tests.
"""

import functools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from papertrail.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    language_model,
    license_scan,
    packing,
    paragraph_dedup,
    quality,
    toxicity,
)
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, row int, label string"
SYLLABLES = {"aa": "ka lo mi ru ten sa po".split(), "bb": "çü ßö wej xik zub qat yol".split()}


def sentence(draw, words, lang="aa"):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts with copies, edits and a shared passage, beside null, empty, very long and repeated rows."""
    draw = random.Random(1)
    passage = sentence(draw, 60)
    texts = [sentence(draw, draw.randint(30, 90), draw.choice(["aa", "bb"])) for _ in range(60)]
    texts += [texts[0], texts[1] + " more", texts[2].upper(), *(f"{sentence(draw, 40)}\n{passage}" for _ in range(4))]
    texts += [None, "", " \n ", "one two", "one two", "!!!", sentence(draw, 30_000)]
    rows = [(i, t, "bb" if t and "ç" in t else "aa", 1, None) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[5], None, None, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_groups_match_brute_force(corpus, empty):
    docs, rows = corpus
    found = {r.doc_id: r for r in jaccard_join.near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    assert {i: found[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}
    assert {i: found[i].component_id for i in sets} == label
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in label if label[i] == i} | {None}
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_far_members_of_a_crowd_are_linked(spark):
    draw = random.Random(8)
    middle = sentence(draw, 400).split()

    def edited(edits):
        # Edits stand apart, so each replaces five shingles of 396.
        places = {10 * n for n in draw.sample(range(1, 39), edits)}
        return " ".join(f"{word}{draw.random()}" if at in places else word for at, word in enumerate(middle))

    texts = [" ".join(middle)] * 3 + [edited(4) for _ in range(100)] + [edited(8) for _ in range(20)]
    assert all(100 * len(shingles(texts[0]) & shingles(t)) >= 80 * len(shingles(texts[0]) | shingles(t)) for t in texts)
    docs = spark.createDataFrame([(i, t, None, 1, None) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()} == dict.fromkeys(range(len(texts)), 0)


def test_packing_places_every_token_once(corpus, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs, rows = corpus
    pieces = sorted(packing.pack(docs, path).collect(), key=lambda r: (r.sequence_id, r.offset))
    end, last = 0, -1
    for piece in pieces:
        end = 0 if piece.sequence_id != last else end
        assert piece.offset == end
        end, last = end + piece.length, piece.sequence_id
        assert end <= packing.CAPACITY
    encode = Tokenizer.from_file(path).encode
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(doc_id, i, zlib.crc32(ids[i : i + 2048].tobytes())) for i in range(0, len(ids), 2048)]
    assert sorted(map(str, expected)) == sorted(str((p.doc_id, p.start, p.ids_crc32)) for p in pieces)
    assert packing.pack(empty, path).count() == 0


def test_packing_plan_is_close_to_the_least_number():
    lengths = np.random.default_rng(1).integers(20, 1500, 20_000)
    plan = packing.packing_plan(np.bincount(lengths, minlength=2049))
    sequences = {s + i for _, _, count, s, _ in plan.tolist() for i in range(count)}
    assert plan[:, 2].sum() == len(lengths)
    assert len(sequences) <= 1.03 * lengths.sum() / 2048


def test_packing_plan_fills_sequences_of_varied_lengths():
    """Lengths as documents have them: most short, a long tail, and many whole pieces of cut texts."""
    draw = np.random.default_rng(5)
    tokens = np.maximum(draw.lognormal(6.3, 1.1, 20_000).astype(int), 1)
    counts = np.bincount(tokens % 2048, minlength=2049)
    counts[0], counts[2048] = 0, (tokens // 2048).sum()
    plan = packing.packing_plan(counts)
    assert (plan[:, 2] + plan[:, 3]).max() <= 1.003 * -(-tokens.sum() // 2048)
    # Nothing small fills the gaps here, so lengths have to be combined well.
    middling = np.bincount(draw.integers(400, 1000, 5_000), minlength=2049)
    plan = packing.packing_plan(middling)
    assert plan[:, 2].sum() == 5_000
    assert (plan[:, 2] + plan[:, 3]).max() <= 1.04 * (middling @ np.arange(2049)) / 2048


def test_special_tokens_in_a_text_keep_their_ids():
    from papertrail.llm.tokens import text_blocks
    import pyarrow as pa

    coder = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ("a<|endoftext|>b, don't x'll…,é 12-ab", "It's 3.5% off!'s"):
        (block,) = text_blocks(pa.array([text]))
        assert coder.encode(block)[0].tolist() == [*coder.tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_embedding_groups_match_brute_force(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(40, 32))
    vectors = np.vstack((base, base[:20] + 0.2 * random.normal(size=(20, 32)), base[:3], base[:1] * 2)).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(90, None), (91, [0.0] * 32), (92, [float("nan")] * 32), (93, [None] * 32), (94, [])]
    found = {r.vec_id: r for r in embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[i].n_links == 0 and found[i].kept and found[i].component_id == i for i in range(90, 95))
    assert embedding_dedup.embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_license_phrases_and_notices(spark, empty):
    rows = [
        (1, "Released under the MIT License. And mit-license", None, 1, "a"),
        (2, "GNU general\npublic license; CC BY-NC 4.0", None, 1, "a"),
        (3, "general public license gnu", None, 1, "a"),
        (4, None, None, None, None),
        (5, license_scan.NOTICES["bsd"].replace("source and", "source or"), None, 1, "a"),
    ]
    found = {r.doc_id: r for r in license_scan.license_labels(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1][1:7] == (8, 2, 3, 6, "mit", "mit")
    assert (found[2].base_labels, found[2].labels, found[2].first_word) == ("cc-by,gpl", "cc-by,cc-by-nc,gpl", 0)
    assert (found[3].n_base, found[3].first_word, found[4].n_words, found[4].score) == (0, None, 0, 0.0)
    assert (found[5].base_labels, found[5].labels) == ("", "bsd")
    assert license_scan.license_labels(empty).count() == 0


def test_licenses_match_a_plain_search(spark):
    """Random texts of the templates' own words, so that phrases overlap, repeat and break off."""
    draw = random.Random(11)
    words = "gnu general public license apache cc by mit nc sa all rights reserved Über".split()
    short = {k: v for k, v in license_scan.NOTICES.items() if len(v.split()) <= 4}
    templates = [*license_scan.PHRASES.items(), *short.items()]
    texts = ["CC BY-SA, CC BY-SA", "all rights reserved all rights reserved", "cc by sa by nc", "cc by " * 9]
    texts += [
        " ".join(draw.choice(draw.choice(templates)[1].split()[:3] if draw.random() < 0.8 else words) for _ in range(n))
        for n in range(0, 120, 2)
    ]
    texts += [" ".join(draw.choice(templates)[1] for _ in range(n)) for n in range(1, 30)]
    rows = [(i, text, None, 1, "a") for i, text in enumerate(texts)]
    found = license_scan.license_labels(spark.createDataFrame([*rows, rows[0], rows[-1]], SCHEMA)).collect()
    assert len(found) == len(texts)
    assert [r.labels for r in sorted(found)[:3]] == ["cc-by,cc-by-sa", "all-rights-reserved", "cc-by,cc-by-sa"]
    for row in found:
        text = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), texts[row.doc_id]))
        places = lambda phrase: [i for i in range(len(text)) if text[i : i + len(phrase.split())] == phrase.split()]
        base = {label: places(phrase) for label, phrase in license_scan.PHRASES.items()}
        starts = sorted(sum(base.values(), []))
        labels = {label for label, at in base.items() if at}
        assert (row.n_words, row.n_base, row.base_labels) == (len(text), len(starts), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert row.labels == ",".join(sorted(labels | {label for label, notice in short.items() if places(notice)}))


def test_leaks_are_found_despite_replaced_words(spark, corpus, empty):
    draw = random.Random(4)
    items = [sentence(draw, 30) for _ in range(5)]
    changed = items[1].split()
    changed[7] = changed[21] = "other"
    rows = [(1, f"{sentence(draw, 20)} {items[0]} {sentence(draw, 9)}", None, 1, "a"), (2, " ".join(changed), None, 1, "a")]
    rows += [(3, sentence(draw, 80), None, 1, "a"), (4, None, None, None, None), (5, "short", None, 1, "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "two words")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id, r.first_word) for r in found.collect()} == {(1, 0, 20), (2, 1, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {3, 4, 5}
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_parts_of_benchmark_items_are_found(spark):
    draw = random.Random(7)
    items = [sentence(draw, 40).split() for _ in range(5)]
    around = lambda words: " ".join([sentence(draw, 50, "bb"), *words, sentence(draw, 50, "bb")])
    rows = [
        (0, around(items[0][:24])),
        (1, around([*items[1][:20], "added", *items[1][20:]])),
        (2, around([*items[2][5:15], *items[2][16:26]])),
        (3, around(items[3][:10])),
        (4, around(word if at % 4 or at < 8 else "other" for at, word in enumerate(items[4]))),
    ]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    same = {(r.doc_id, r.item_id, r.first_word): r.n_same for r in found}
    assert same == {(0, 0, 50): 24, (1, 1, 50): 40, (2, 2, 45): 20, (4, 4, 50): 32}


def test_short_benchmark_items_are_found_whole(spark):
    draw = random.Random(9)
    items = {n: sentence(draw, n).split() for n in (4, 5, 9, 10, 11, 12)}
    around = lambda words: " ".join(["...", sentence(draw, 30, "bb"), *words, sentence(draw, 30, "bb"), "!"])
    rows = [(n, around(words)) for n, words in items.items()]
    rows += [(100 + n, around([*words[:-1], "other"])) for n, words in items.items()]
    rows += [(200, " ".join(items[5]).upper()), (201, " ".join(items[9][:3])), (202, None), (203, "")]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string")
    benchmark = [(n, f"- {' '.join(words)}?") for n, words in items.items()]
    found = decontamination.find_leaks(docs, spark.createDataFrame([*benchmark, benchmark[1]], "item_id long, text string"))
    assert sorted(found.collect()) == [*((n, n, 30, n, n) for n in (5, 9, 10, 11, 12)), (200, 5, 0, 5, 5)]


def test_language_stage_keeps_a_corpus_without_labels(spark):
    docs = spark.createDataFrame([(1, "kalo miru", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_repeated_passage_is_cut_but_for_its_first_place(corpus, empty):
    docs, _ = corpus
    found = paragraph_dedup.repeated_paragraphs(docs)
    places = {(r.doc_id, r.paragraph): r.kept for r in found.collect()}
    assert {key: places.get(key) for key in [(63, 1), (64, 1), (65, 1), (66, 1)]} == {
        (63, 1): True, (64, 1): False, (65, 1): False, (66, 1): False,
    }
    assert (63, 0) not in places
    left = {r.doc_id: r.text for r in paragraph_dedup.without_repeats(docs).collect()}
    assert "\n" in left[63] and "\n" not in left[64] and 60 not in left and left[67] is None
    assert paragraph_dedup.without_repeats(empty).count() == 0


def test_passage_is_found_inside_lines_and_across_line_ends(spark):
    draw = random.Random(8)
    passage = [sentence(draw, 1, "bb") for _ in range(51)]
    short_lines = "\n".join(" ".join(passage[i : i + 9]) for i in range(0, 51, 9))
    around = [(sentence(draw, 70, "aa") + " ", " " + sentence(draw, 70, "aa")) for _ in range(4)]
    middles = [" ".join(passage), short_lines, "", " ".join(passage[:31])]
    rows = [(i, before + middle + after) for i, ((before, after), middle) in enumerate(zip(around, middles, strict=True))]
    rows[2] = (2, f"{around[2][0]}\n{' '.join(passage[:25])}\n{' '.join(passage[25:])}{around[2][1]}")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = paragraph_dedup.repeated_paragraphs(docs).where("start is not null").collect()
    assert {(r.doc_id, r.kept) for r in found} == {(0, True), (1, False), (2, False)}
    for r in found:
        assert " ".join(rows[r.doc_id][1][r.start : r.end].split()) in " ".join(passage)
    left = {r.doc_id: r.text for r in paragraph_dedup.without_repeats(docs).collect()}
    assert (left[0], left[3]) == (rows[0][1], rows[3][1])
    for i in (1, 2):
        assert left[i].startswith(around[i][0]) and left[i].endswith(around[i][1])
        assert len(left[i].split()) <= 140 + 51 - 32


def test_language_model_scores_add_up_to_one_and_prefer_the_corpus(spark, corpus, empty):
    docs, rows = corpus
    tree = language_model.context_tree(language_model.corpus_counts(docs))
    assert np.allclose((10.0 ** tree.log10).sum(1), 1, atol=1e-3)
    odd = spark.createDataFrame([(900, "kalo miru tensa", "", 0, ""), (901, "QXJ#%ZWV&@{}|~!", "", 0, "")], SCHEMA)
    scored = {r.doc_id: r for r in language_model.score_texts(docs.union(odd), F.col("doc_id") < 900).collect()}
    assert scored[900].score > scored[901].score
    assert scored[67].n_tokens == 1 and len(scored) == len({r[0] for r in rows}) + 2
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_rare_contexts_count_as_much_as_frequent_ones(spark, corpus):
    docs, rows = corpus
    learn = F.col("doc_id") % 3 > 0
    seen = [{} for _ in range(5)]
    for doc_id, text, *_ in rows:
        data = bytes(4) + (text or "").encode() + b"\0"
        for at in range(4, len(data)) if doc_id is not None and doc_id % 3 else ():
            for order in range(5):
                after = seen[order].setdefault(data[at - order : at], {})
                after[data[at]] = after.get(data[at], 0) + 1

    @functools.cache
    def chance(context, byte):
        shorter = (lambda b: chance(context[1:], b)) if context else (lambda b: 1 / 256)
        after = seen[len(context)].get(context)
        if not after:
            return shorter(byte)
        whole = sum(after.values()) + len(after)
        return after[byte] / whole if byte in after else len(after) * shorter(byte) / (1 - sum(map(shorter, after))) / whole

    for in_tree, in_place in ((2e-5, 5e-7), (0.01, 2), (2, 2), (0.01, 1e-4)):
        scored = language_model.score_texts(docs, learn, in_tree, in_place).where("doc_id < 67").collect()
        assert len(scored) == 67
        for row in scored:
            data = bytes(4) + rows[row.doc_id][1].encode() + b"\0"
            expected = sum(math.log10(chance(data[at - 4 : at], data[at])) for at in range(4, len(data)))
            assert math.isclose(row.score, expected, rel_tol=1e-5)


def test_classifiers_on_held_out_texts(spark, empty):
    draw = random.Random(5)
    rows, labels = [], []
    for i in range(900):
        toxic, good, lang = i % 3 == 0, i % 2, draw.choice(["aa", "bb"])
        words = sentence(draw, 40, lang).split()
        words[5:5] = [draw.choice(["idiot", "grumfa", "grumfo"])] if toxic else []
        rows.append((i, " ".join(words if good else [w + "%%%" for w in words]), lang, 1, "a"))
        labels.append((i, good, int(toxic)))
    docs = spark.createDataFrame([*rows, (9000, None, None, None, None), (9001, "", "aa", 1, "")], SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    train = marks.where("doc_id % 4 > 0")
    scored = docs.select(
        "doc_id",
        "lang",
        toxicity.toxicity(docs, train).alias("bad"),
        quality.quality(docs, train).alias("good"),
        language_id.language(docs, F.col("doc_id") % 4 > 0).alias("found"),
    ).collect()
    held = [r for r in scored if r.doc_id < 900 and r.doc_id % 4 == 0]
    assert np.mean([(r.bad >= 0.5) == (r.doc_id % 3 == 0) for r in held]) > 0.9
    assert np.mean([(r.good >= 0.5) == (r.doc_id % 2 == 1) for r in held]) > 0.9
    assert np.mean([r.found.language == r.lang for r in held]) > 0.95
    assert all(r.found.language == "und" and 0 <= r.bad <= 1 and 0 <= r.good <= 1 for r in scored if r.doc_id >= 9000)
    none = marks.where("false")
    for column in (toxicity.toxicity(empty, none), quality.quality(empty, none), language_id.language(empty, F.lit(True))):
        assert empty.select(column).count() == 0


def test_lists_of_cuts_are_not_sent_to_every_executor(spark, monkeypatch):
    sent = []
    whole = paragraph_dedup.join_counted
    monkeypatch.setattr(paragraph_dedup, "join_counted", lambda big, small, *how: sent.extend(small.dtypes) or whole(big, small, *how))
    draw = random.Random(4)
    line, own = sentence(draw, 60), [sentence(draw, 30) for _ in range(3)]
    rows = [(i, f"{text}\n{line}", None, 1, None) for i, text in enumerate(own)] + [(3, own[0][:50], None, 1, None), (None, line, None, 1, None)]
    kept = paragraph_dedup.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(0, rows[0][1]), (1, own[1]), (2, own[2]), (3, own[0][:50]), (None, line)}
    assert sent
    assert {kind for _, kind in sent} == {"bigint"}


def test_each_text_is_cut_once(spark):
    docs = spark.createDataFrame([(1, "kalo miru"), (2, "tensa")], "doc_id long, text string")
    plan = paragraph_dedup.without_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
