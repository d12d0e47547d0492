"""Removes long byte strings that stand more than once in a corpus, by sorting suffixes.

A suffix array of the whole corpus would hold every byte's suffix. Only suffixes that can matter are
sorted here, and the result is the same:

1. **Seeds.** In any ``length`` bytes, the place with the least hash among the first half is a seed. Equal
   strings have equal seeds, so a string can only repeat if the bytes that follow its seed do.
2. **Surroundings.** The strings of one seed are neighbours, so they cover a few hundred bytes around it.
   If these bytes repeat as a whole, so do all strings in them, and nothing needs sorting.
3. **Suffixes.** What is left are the edges of repeated passages. Their surroundings are cut out and
   dealt to tasks by seed, and each task sorts the suffixes that start there. A multikey
   quicksort orders them by their first bytes, eight at a time. Groups that are still
   together then are long common prefixes, where further steps of that kind would read the same bytes
   again and again; blind tries order them: each group is compared with its first suffix once,
   and hung where it branches off, by the bytes that differ. Equal neighbours are repeats.

A passage that very many documents continue in different ways would give one task all of its edges.
Such crowded seeds take another exact way: all their strings are hashed and counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.llm.tokens import BLOCK_BYTES, Block, hashes_between, mix, prefix_sums, text_blocks
from papertrail.sources.fs import stored

LENGTH = 400
# Bytes whose hash decides on a seed.
GRAM = 8
# Words of eight bytes that quicksort looks at before tries take over.
SHALLOW_WORDS = 4
# Surroundings that one task sorts together, about, and the most of one seed among them.
TASK_SLICES = 4096
CROWD = 4096


def _parts(block: Block, margin: int) -> Iterator[tuple[int, Block, int, int]]:
    """Cuts a long text, which has a block of its own, into parts that overlap by ``margin``.

    Yields where a part starts, the part, and the range of it that no other part has.
    """
    whole = len(block.data)
    if whole <= BLOCK_BYTES:
        yield 0, block, 0, whole
        return
    for start in range(0, whole, BLOCK_BYTES):
        low, high = max(0, start - margin), min(whole, start + BLOCK_BYTES + margin)
        part = Block(block.first, block.data[low:high], np.array([0, high - low]))
        yield low, part, start - low, min(start + BLOCK_BYTES, whole) - low


def _least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def seeds(block: Block, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of a block, and where the strings that each is the seed of begin and end.

    The seed of a string is the place with the least hash in its first half.
    """
    size = len(block.data)
    if size < length:
        return (np.zeros(0, np.int64),) * 3
    grams = hashes_between(sums, np.arange(size - GRAM + 1), np.arange(GRAM, size + 1))
    bits = np.uint64(size.bit_length())
    placed = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    crossing = np.zeros(size + 1, np.int32)  # starts whose string would run into the next text
    np.add.at(crossing, np.maximum(block.offsets[1:] - length + 1, block.offsets[:-1]), 1)
    np.add.at(crossing, block.offsets[1:], -1)
    starts = np.flatnonzero(np.cumsum(crossing)[: size - length + 1] == 0)
    least = _least_in_windows(placed, length // 2)[starts]
    turns = np.flatnonzero(np.diff(least)) + 1
    firsts, lasts = np.insert(turns, 0, 0)[: len(starts)], np.append(turns, len(starts)) - 1
    places = least[firsts] & ((np.uint64(1) << bits) - np.uint64(1))
    return places.astype(np.int64), starts[firsts], starts[lasts[: len(firsts)]] + length


def seed_table(texts: DataFrame, length: int) -> DataFrame:
    """Seeds of all texts (``text`` under a ``key``), one row per text and different surroundings.

    ``middle`` is the hash of the bytes that all strings with this seed share and ``around`` that of
    all bytes these strings cover; ``size`` is their number, ``n`` how often they stand in the text, and
    ``starts`` and ``ends`` the bytes covered there, neighbours merged.
    """
    reach = length // 2

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            for block in text_blocks(batch.column("text")):
                for shift, part, begin, end in _parts(block, 2 * length):
                    sums = prefix_sums(part.data)
                    at, low, high = seeds(part, sums, length)
                    own = (at >= begin) & (at < end)
                    at, low, high = at[own], low[own], high[own]
                    if not len(at):
                        continue
                    rows = np.searchsorted(part.offsets, at, "right") - 1
                    middle = hashes_between(sums, at, at + length - reach + 1)
                    around = mix(hashes_between(sums, low, high) + ((at - low) * 4 * length + high - at).astype(np.uint64))
                    order = np.lexsort((at, around, rows))
                    rows, low, high, middle, around = (x[order] for x in (rows, low, high, middle, around))
                    new = np.ones(len(rows), bool)
                    new[1:] = (rows[1:] != rows[:-1]) | (around[1:] != around[:-1])
                    opens = new.copy()
                    opens[1:] |= low[1:] > high[:-1]
                    firsts, spans = np.flatnonzero(new), np.flatnonzero(opens)
                    lasts = np.append(spans[1:], len(rows)) - 1
                    bounds = pa.array(np.append(np.searchsorted(spans, firsts), len(spans)), pa.int32())
                    base = shift - part.offsets[rows]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("key").take(pa.array(rows[firsts] + part.first)),
                            pa.array(middle[firsts].view(np.int64)),
                            pa.array(around[firsts].view(np.int64)),
                            pa.array((high - low)[firsts]),
                            pa.array(np.diff(np.append(firsts, len(rows)))),
                            pa.ListArray.from_arrays(bounds, pa.array((low + base)[spans])),
                            pa.ListArray.from_arrays(bounds, pa.array((high + base)[lasts])),
                        ],
                        ["key", "middle", "around", "size", "n", "starts", "ends"],
                    )

    schema = "key binary, middle long, around long, size long, n long, starts array<long>, ends array<long>"
    return texts.select("key", "text").mapInArrow(batches, schema)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorts suffixes by their first ``length`` bytes: their order, and for each place in it the
    first place of an equal suffix."""
    wide = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    words = np.zeros(len(data) + 1, np.uint64)
    for byte in range(8):
        words = words << np.uint64(8) | wide[byte : byte + len(words)]
    steps = np.minimum(np.arange(0, length, 8), length - 8)  # the last word may overlap
    order, first = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def regroup(places: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
        """Sorts the open places by their keys inside each group and splits the groups."""
        keys = [*keys, first[places]]
        perm = np.lexsort(keys)
        order[places] = order[places][perm]
        new = np.zeros(len(places), bool)
        new[:1] = True
        for key in keys:
            new[1:] |= np.diff(key[perm]) != 0
        first[places] = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
        return perm

    def together(places: np.ndarray) -> np.ndarray:
        """Which of the places are in a group with another."""
        same = np.diff(first[places]) == 0
        return np.append(same, False) | np.insert(same, 0, False)

    places = np.arange(len(starts))
    for step in steps[:SHALLOW_WORDS]:
        regroup(places, [words[starts[order[places]] + step]])
        places = places[together(places)]
    depth = np.full(len(places), min(SHALLOW_WORDS, len(steps)))
    while len(places):
        here, leader = starts[order[places]], starts[order[first[places]]]
        running = np.flatnonzero(depth < len(steps))
        while len(running):
            step = steps[depth[running]]
            running = running[words[here[running] + step] == words[leader[running] + step]]
            depth[running] += 1
            running = running[depth[running] < len(steps)]
        equal = depth == len(steps)
        step = steps[np.minimum(depth, len(steps) - 1)]
        word, other = words[here + step], words[leader + step]
        # Smaller suffixes come before the leader, the earliest to branch off first; greater ones mirror them.
        branch = np.where(word < other, depth, 2 * len(steps) - depth)
        perm = regroup(places, [np.where(equal, 0, word), branch])
        open_ = ~equal[perm] & together(places)
        places, depth = places[open_], depth[perm][open_] + 1
    return order, first


def _windows(slices: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all slices, where each begins, and each string's start and slice."""
    slices = slices.cast(pa.large_binary())
    _, offsets, data = slices.buffers()
    offsets = np.frombuffer(offsets, np.int64)[slices.offset : slices.offset + len(slices) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    counts = np.diff(offsets) - length + 1
    owners = np.repeat(np.arange(len(slices)), counts)
    starts = np.arange(len(owners)) + (offsets[:-1] - np.cumsum(counts) + counts)[owners]
    return data, offsets[:-1], starts, owners


def _sorted_edges(slices: DataFrame, length: int) -> DataFrame:
    """First and last repeated string of each surrounding, found by sorting suffixes in each task."""

    def edges(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        data, begins, starts, owners = _windows(table.column("slice").combine_chunks(), length)
        order, first = sort_suffixes(data, starts, length)
        repeated = np.zeros(len(starts), bool)
        repeated[order] = np.bincount(first, minlength=len(starts))[first] > 1
        hits = np.flatnonzero(repeated)
        rows, low = np.unique(owners[hits], return_index=True)
        high = np.append(low[1:], len(hits)) - 1
        found = table.select(["middle", "around"]).take(pa.array(rows))
        found = found.append_column("low", pa.array(starts[hits[low]] - begins[rows], pa.int64()))
        return found.append_column("high", pa.array(starts[hits[high]] - begins[rows], pa.int64()))

    tasks = slices.count() // TASK_SLICES + 1
    task = F.pmod(F.xxhash64("middle"), F.lit(tasks)).alias("task")
    grouped = slices.select(task, "middle", "around", "slice").groupBy("task")
    return grouped.applyInArrow(edges, "middle long, around long, low long, high long")


def _counted_edges(slices: DataFrame, length: int) -> DataFrame:
    """The same by counting the hashes of all strings, for seeds with any number of surroundings."""
    half = length // 2

    def strings(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            if batch.num_rows:
                data, begins, starts, owners = _windows(batch.column("slice"), length)
                sums = prefix_sums(data)
                halves = [hashes_between(sums, starts, starts + half), hashes_between(sums, starts + half, starts + length)]
                columns = [batch.column(name).take(pa.array(owners)) for name in ("middle", "around")]
                columns += [pa.array(starts - begins[owners]), *(pa.array(h.view(np.int64)) for h in halves)]
                yield pa.RecordBatch.from_arrays(columns, ["middle", "around", "at", "left", "right"])

    schema = "middle long, around long, at long, left long, right long"
    hashed = stored(slices.select("middle", "around", "slice").mapInArrow(strings, schema), "strings")
    repeated = stored(hashed.groupBy("left", "right").count().where("count > 1").drop("count"), "repeated")
    found = hashed.join(repeated, ["left", "right"], "left_semi")
    return found.groupBy("middle", "around").agg(F.min("at").alias("low"), F.max("at").alias("high"))


def repeated_spans(texts: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Bytes of each text (``text`` under a ``key``) covered by strings that also start elsewhere.

    Returns ``key``, ``starts`` and ``ends``: spans in no order that may overlap. Texts without any have no row.
    """
    found = stored(seed_table(texts, length), "seeds")
    middles = stored(found.groupBy("middle").agg(F.sum("n").alias("n")).where("n > 1").select("middle"), "middles")
    shared = stored(found.join(middles, "middle", "left_semi"), "seeds")
    first = F.min(F.struct("key", F.col("starts")[0].alias("start"), "size")).alias("first")
    around = stored(shared.groupBy("middle", "around").agg(F.sum("n").alias("n"), first), "surroundings")

    groups = around.groupBy("middle").agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("members"))
    groups = stored(groups.where("least = 1").select("middle", "members"), "groups")
    wanted = around.join(groups, "middle").select("first.*", "middle", "around", "members")
    wanted = stored(wanted.groupBy("key").agg(F.collect_list(F.struct("start", "size", "middle", "around", "members")).alias("cuts")), "cuts")
    data = F.encode("text", "UTF-8")
    cut = F.transform("cuts", lambda c: F.struct(c["middle"], c["around"], c["members"], F.substring(data, c["start"] + 1, c["size"])))
    slices = texts.join(wanted, "key").select(F.inline(cut).alias("middle", "around", "members", "slice"))
    slices = stored(slices, "slices")
    edges = _sorted_edges(slices.where(F.col("members") <= crowd), length)
    edges = stored(edges.union(_counted_edges(slices.where(F.col("members") > crowd), length)), "edges")

    once = around.where("n = 1").join(edges, ["middle", "around"])
    at = F.col("first.start")
    partly = once.select("first.key", F.array(at + F.col("low")).alias("starts"), F.array(at + F.col("high") + length).alias("ends"))
    wholly = shared.join(around.where("n > 1").select("middle", "around"), ["middle", "around"], "left_semi")
    spans = wholly.select("key", "starts", "ends").union(partly)
    return spans.groupBy("key").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order, with those that meet or overlap joined."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.append(np.flatnonzero(opens)[1:], len(starts)) - 1]


def remove_repeats(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Removes every byte covered by ``length`` bytes that also start anywhere else in the corpus.

    Texts are read as UTF-8 bytes, and no string runs over into another document. All
    copies go, the first included, and repeats are judged on the texts as given. Returns a row per row of
    ``documents`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (runs of
    bytes with ``start`` and ``end``, in order) and ``kept_sha256`` (hash of what is left, in hex).

    A null text counts as empty. Rows that share a ``doc_id`` are documents of their own, so equal
    rows repeat each other. Seeds of more than ``crowd`` different surroundings are counted instead of sorted;
    the result is the same. Other columns are ignored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.unhex(F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), text)))
    texts = documents.select("doc_id", key.alias("key"), text.alias("text"))
    spans = stored(repeated_spans(texts, length, crowd), "spans")

    def cut(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            sizes, removed, kept = [], [], []
            for value, starts, ends in zip(batch.column("text"), batch.column("starts"), batch.column("ends")):
                data = memoryview(value.as_buffer())
                hashed, at, runs = hashlib.sha256(), 0, []
                if starts.is_valid:
                    merged = _merged(*(x.values.to_numpy() for x in (starts, ends)))
                    for start, end in zip(*(x.tolist() for x in merged)):
                        hashed.update(data[at:start])
                        runs.append({"start": start, "end": end})
                        at = end
                hashed.update(data[at:])
                sizes.append(len(data))
                removed.append(runs)
                kept.append(hashed.hexdigest())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept_sha256"])

    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept_sha256 string"
    joined = texts.join(spans, "key", "left").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "starts", "ends")
    found = joined.mapInArrow(cut, schema)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), "removed", "kept_sha256")
