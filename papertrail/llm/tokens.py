"""Word hashes of whole Arrow text columns, computed with numpy over their UTF-8 bytes.

The operators of this package look at every word of every text. Splitting texts into
Python strings costs a microsecond or so a word; here a column's bytes are split and
hashed together, a block of texts at a time, so a task's memory stays bounded whatever
the texts' lengths.

A word's hash is a polynomial of its bytes modulo 2^64, mixed once more, so equal words
have equal hashes in every task and run. Different words share a hash with a chance of
about ``V^2 / 2^65`` for ``V`` distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at once: small enough for the work arrays to stay in cache.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_powers: dict[str, np.ndarray] = {}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes inside the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Letters, digits and every non-ASCII byte (after lower-casing A-Z).
ALPHANUMERIC = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
# Everything but ASCII white space.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))


class Block(NamedTuple):
    """Neighbouring texts of a column: the first one's row, their bytes and offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block in order: hash, row in the block, and first and end byte."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a text column into blocks of whole texts; a null counts as an empty text.

    A block holds at most ``max_bytes`` bytes, or one text that is longer.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield Block(first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(kind: str, length: int) -> np.ndarray:
    """Powers of the polynomial's base ("up") or of its inverse ("down"), kept for later blocks."""
    table = _powers.get(kind)
    if table is None or len(table) < length:
        factor = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(length, BLOCK_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.multiply.accumulate(steps)
    return table


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`hashes_between` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_table("up", len(data))[: len(data)], out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span of the text that ``sums`` belong to."""
    return mix((sums[ends] - sums[starts]) * _power_table("down", len(sums))[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal bytes give equal hashes wherever they stand."""
    return hashes_between(prefix_sums(data), starts, ends)


def text_hashes(block: Block) -> np.ndarray:
    """Hash of each whole text of a block."""
    return span_hashes(block.data, block.offsets[:-1], block.offsets[1:])


def block_words(block: Block, kinds: np.ndarray, lower: bool = True) -> Words:
    """Words of a block: longest runs of bytes of one kind inside each text.

    ``kinds`` gives each byte's kind, a number or flag; bytes of kind 0 separate words.
    """
    data = lowered(block.data) if lower else block.data
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = kinds[data]
    cut = kind[1:] != kind[:-1]
    cut[block.offsets] = True  # a word never runs over into the next text
    inside = kind[1:-1] != 0
    starts = np.flatnonzero(cut[:-1] & inside)
    ends = np.flatnonzero(cut[1:] & inside) + 1
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    return Words(span_hashes(data, starts, ends), rows, starts, ends)


def gram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of their first word."""
    last = len(words.hashes) - size + 1
    if last <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hashes[:last].copy()
    for step in range(1, size):
        total = total * np.uint64(_BASE) + words.hashes[step : last + step]
    whole = np.flatnonzero(words.rows[:last] == words.rows[size - 1 :])
    return mix(total[whole]), whole


def word_numbers(words: Words) -> np.ndarray:
    """Each word's place in its text, from 0."""
    if not len(words.rows):
        return np.zeros(0, np.int64)
    index = np.arange(len(words.rows))
    opens = np.concatenate(([True], words.rows[1:] != words.rows[:-1]))
    return index - np.maximum.accumulate(np.where(opens, index, 0))
