"""Packs tokenized documents into as few training sequences of fixed length as possible.

The plan follows the linear grouping scheme for bin packing. Pieces of at least a given part
of a sequence are large. Sorted by length, they form groups of equal cardinality, and each
length is rounded up to its group's greatest, so few distinct sizes remain. Which
combinations of these sizes to use, and how often, is a small linear program, solved by
column generation. Actual pieces then take the places of their rounded sizes. What is left
over, and all small pieces, go one by one to the sequence that they fill best.

Where to draw the line between large and small depends on the lengths: many small pieces fill
any gap that rounding leaves, while pieces of similar middling lengths need the program to
combine them. So several lines are tried, and the plan with the fewest sequences is used.

All of this needs only the number of pieces of each length, a table of at most as many rows
as a sequence has tokens. The plan says where the n-th piece of a length goes; Spark numbers
the pieces of each length and looks their places up.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from papertrail.llm.tokens import Block, byte_set, lowered, span_hashes, text_blocks
from papertrail.sources.fs import stored

CAPACITY = 2048
END_ID = 0
# Groups of large pieces, and the part of a sequence (one in so many) from which pieces are large.
GROUPS = 64
LARGE_PARTS = (2, 3, 16)
# Steps of the linear program: it may stop early, as every step's solution is usable.
PROGRAM_STEPS = 2000
# Distinct words whose ids a Python worker remembers: about 100 MB.
WORDS_KEPT = 2_000_000

_LETTER, _MARK, _OTHER = 1, 2, 4
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[:128] = _MARK
_KINDS[byte_set((0x41, 0x5A), (0x61, 0x7A))] = _LETTER
_KINDS[0x27] = _OTHER  # an apostrophe may belong to the letters after it
_KINDS[byte_set((0x20, 0x20), (0x09, 0x0D))] = 0


class WordIds:
    """Token ids of texts, encoding every distinct word once.

    Texts are cut at white space and between ASCII letters and ASCII digits or punctuation
    other than apostrophes. The tokenizer always starts anew at these places, so the ids are
    those of the whole text. Blocks that contain one of its special tokens are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        found = self._encode(texts)
        count = np.array([len(ids) for ids in found], np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.words, words)
        self.words = np.insert(self.words, at, words)
        self.first, self.count = np.insert(self.first, at, first), np.insert(self.count, at, count)
        self.ids = np.concatenate((self.ids, *found))

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, each text's followed by ``END_ID``, and the texts' bounds."""
        raw = block.data.tobytes()
        if any(token in raw for token in self.special):
            texts = [raw[a:b].decode() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
            parts = [np.append(ids, np.uint32(END_ID)) for ids in self._encode(texts)]
            return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        kinds = np.zeros(len(block.data) + 2, np.uint8)
        kinds[1:-1] = _KINDS[block.data]
        cut = (kinds[1:] == 0) | (kinds[:-1] == 0) | (kinds[1:] + kinds[:-1] == _LETTER + _MARK)
        cut[block.offsets] = True
        starts = np.flatnonzero(cut[:-1] & (kinds[1:-1] != 0))
        ends = np.flatnonzero(cut[1:] & (kinds[1:-1] != 0)) + 1
        words, where, which = np.unique(
            span_hashes(lowered(block.data), starts, ends), return_index=True, return_inverse=True
        )
        if len(self.words) + len(words) > WORDS_KEPT:
            self._forget()
        new = np.ones(len(words), bool)
        if len(self.words):
            new = self.words[np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)] != words
        if new.any():
            spans = zip(starts[where[new]], ends[where[new]], strict=True)
            self._learn(words[new], [raw[a:b].decode() for a, b in spans])
        known = np.searchsorted(self.words, words)[which]
        count, first = self.count[known], self.first[known]
        rows = np.searchsorted(block.offsets, starts, "right") - 1
        before = np.cumsum(count) - count
        ids = np.full(int(count.sum()) + len(block.offsets) - 1, END_ID, np.uint32)
        steps = np.arange(int(count.sum())) - np.repeat(before, count)
        ids[np.repeat(before + rows, count) + steps] = self.ids[np.repeat(first, count) + steps]
        lengths = np.bincount(rows, count, len(block.offsets) - 1).astype(np.int64) + 1
        return ids, np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))


_encoders: dict[str, WordIds] = {}


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenizes documents and cuts those longer than ``capacity``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers).
    """

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer_file)  # kept by the worker from task to task
        if encoder is None:
            encoder = _encoders[tokenizer_file] = WordIds(tokenizer_file)
        for batch in incoming:
            for block in text_blocks(batch.column("text")):
                ids, bounds = encoder.encode(block)
                rows, pieces, starts, lengths, sums = [], [], [], [], []
                for row, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    for piece, start in enumerate(range(low, high, capacity)):
                        part = ids[start : min(start + capacity, high)]
                        rows.append(block.first + row)
                        pieces.append(piece)
                        starts.append(start - low)
                        lengths.append(len(part))
                        sums.append(zlib.crc32(part.astype("<u4", copy=False)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        *(pa.array(x, pa.int64()) for x in (starts, lengths, sums)),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(batches, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put into one sequence for the greatest total price."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    low = int(sizes.min())
    for room in range(low, capacity + 1):
        values = np.where(sizes <= room, best[np.maximum(room - sizes, 0)] + prices, 0)
        choice = int(values.argmax())
        best[room], last[room] = best[room - 1], -1
        if values[choice] > best[room] + 1e-12:
            best[room], last[room] = values[choice], choice
    counts, room = np.zeros(len(sizes)), capacity
    while room >= low:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= int(sizes[last[room]])
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (a column each) that pack all rounded pieces in the least number of sequences.

    Returns them with the fractional number of times that each is used.
    """
    basis = np.diag(capacity // sizes).astype(float)
    uses = demand / np.diag(basis)
    for _ in range(PROGRAM_STEPS):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = fullest_configuration(sizes, prices, capacity)
        if column @ prices <= 1 + 1e-6:
            break
        change = np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        leaving = int(ratios.argmin())
        uses = np.maximum(uses - ratios[leaving] * change, 0)
        uses[leaving] = ratios[leaving]
        basis[:, leaving] = column
    return basis, uses


class _Stock:
    """Pieces not placed yet, by length; handed out from the longest on within a range of lengths."""

    def __init__(self, counts: np.ndarray):
        self.left, self.used = counts.copy(), np.zeros(len(counts), np.int64)

    def take(self, length: int, count: int) -> int:
        """Takes pieces of one length; returns the number of the first."""
        first = int(self.used[length])
        self.used[length] += count
        self.left[length] -= count
        return first


def packing_plan(counts: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length ``n``; the last index is the capacity.

    Rows of ``length, first, count, sequence, offset``: the pieces of that length numbered
    ``first, first + 1, ...`` go to the sequences ``sequence, sequence + 1, ...``, one
    each, at ``offset``.
    """
    least = -(-int(np.arange(len(counts)) @ counts) // (len(counts) - 1))
    best, fewest = np.zeros((0, 5), np.int64), np.inf
    for parts in LARGE_PARTS:
        if fewest <= least:
            break
        plan = _grouped_plan(counts, groups, parts)
        sequences = (plan[:, 2] + plan[:, 3]).max(initial=0)
        if sequences < fewest:
            best, fewest = plan, sequences
    return best


def _grouped_plan(counts: np.ndarray, groups: int, parts: int) -> np.ndarray:
    """The plan in which pieces of at least one in ``parts`` of the capacity are large."""
    capacity, stock = len(counts) - 1, _Stock(np.asarray(counts, np.int64))
    plan: list[tuple[int, int, int, int, int]] = []
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: sequences and their number
    rooms: list[int] = []
    sequences = 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if not open_runs[room]:
                insort(rooms, room)
            open_runs[room].append((first, count))

    large = np.flatnonzero(stock.left[: capacity + 1])
    large = large[large * parts >= capacity][::-1]
    if len(large):
        ranks = np.cumsum(stock.left[large]) - 1
        member = ranks * min(groups, len(large)) // (ranks[-1] + 1)
        shares = [large[member == g] for g in np.unique(member)]
        sizes = np.array([share[0] for share in shares])
        demand = np.array([stock.left[share].sum() for share in shares], float)
        basis, uses = configurations(sizes, demand, capacity)
        for column, times in zip(basis.T.astype(int), np.floor(uses + 1e-9).astype(int), strict=True):
            slots = [group for group, n in enumerate(column) for _ in range(n)]
            while times > 0 and slots:
                # The longest pieces left of each group, for as many sequences as all of them last.
                wanted: dict[int, int] = defaultdict(int)
                chosen = []
                for group in slots:
                    lengths = [n for n in shares[group] if stock.left[n] > wanted[n]]
                    if lengths:
                        chosen.append(int(lengths[0]))
                        wanted[lengths[0]] += 1
                if not chosen:
                    break
                run = min(times, *(int(stock.left[n]) // k for n, k in wanted.items() if k))
                offset = 0
                for length in chosen:
                    plan.append((length, stock.take(length, run), run, sequences, offset))
                    offset += length
                leave(capacity - offset, sequences, run)
                sequences += run
                times -= run
    for length in np.flatnonzero(stock.left)[::-1].tolist():
        while left := int(stock.left[length]):
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fresh = -(-left // (capacity // length))
                leave(capacity, sequences, fresh)
                sequences += fresh
                continue
            room = rooms[at]
            first, count = open_runs[room].pop()
            if not open_runs[room]:
                rooms.pop(at)
            run = min(left, count)
            plan.append((length, stock.take(length, run), run, first, capacity - room))
            leave(room - length, first, run)
            leave(room, first + run, count - run)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Places every piece of every document in a sequence of at most ``capacity`` tokens.

    Columns: those of :func:`token_pieces`, ``sequence_id`` and ``offset``, the piece's place in
    its sequence. Sequences are filled from 0 without gaps. A null or empty text is one piece
    of a single end token; rows that share a ``doc_id``, or have none, are packed as separate
    documents. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(documents, tokenizer_file, capacity), "pieces")
    spark = documents.sparkSession
    lanes = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["doc_id", "piece", "ids_crc32", "start"]
    laned = pieces.withColumn("lane", F.pmod(F.xxhash64(*order), F.lit(lanes)))
    lengths = stored(laned.groupBy("length", "lane").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.groupBy("length").agg(F.sum("n")).toLocalIterator():
        counts[length] = n
    length, first, _, sequence, offset = packing_plan(counts).T
    keys = (length << 48) + first

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        number = numbers.to_numpy()
        row = np.searchsorted(keys, (lengths.to_numpy() << 48) + number, "right") - 1
        places = [sequence[row] + number - first[row], offset[row]]
        return pa.StructArray.from_arrays([pa.array(x) for x in places], ["sequence_id", "offset"])

    before = W.partitionBy("length").orderBy("lane").rowsBetween(W.unboundedPreceding, -1)
    bases = lengths.select("length", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(W.partitionBy("length", "lane").orderBy(*order)) - 1
    numbered = laned.withColumn("within", within).join(bases, ["length", "lane"])
    placed = numbered.withColumn("at", place(F.col("length"), F.col("base") + F.col("within")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
