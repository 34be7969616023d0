"""Whole batches of text as numpy arrays: words, word hashes and substring hashes.

The document operators read text in Arrow batches. Handling one Python object
per word would dominate their run time, so a batch is cut into pieces of half a
megabyte, whose arrays fit a small worker, and each piece is treated as one byte array with document offsets.

A word is a maximal run of bytes outside space and 0x09-0x0D, after lower-casing
A-Z. Hashes are polynomials modulo 2**64: ``prefix[e] - prefix[s]`` scaled by a
power of the inverse base depends only on the bytes ``s..e``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

_RANDOM = np.random.default_rng(20_240_229)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``count``; grown tables are kept for the next call."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, PIECE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = np.cumprod(factors, dtype=np.uint64)
        if count <= 4 * PIECE_BYTES:
            _POWERS[base] = known
    return known[:count]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``size`` values in a row, by start."""
    width = 1
    while 2 * width <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[:len(values) - (size - width)], values[size - width:])


class SpanHashes:
    """Hashes of any substring of ``data`` in constant time, from prefix hashes."""

    def __init__(self, data: np.ndarray):
        values = BYTE_VALUES[data]
        values *= powers(BASE, len(data))
        self.prefix = np.empty(len(data) + 1, np.uint64)
        self.prefix[0] = 0
        np.cumsum(values, out=self.prefix[1:])
        self.scale = powers(INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.prefix[end] - self.prefix[start]) * self.scale[start]

    def all_of_length(self, size: int) -> np.ndarray:
        """The hash of every substring of ``size`` bytes, by start."""
        n = len(self.prefix) - size
        if n <= 0:
            return np.empty(0, np.uint64)
        return (self.prefix[size:] - self.prefix[:n]) * self.scale[:n]


@dataclass
class Words:
    """The words of a piece: byte range, document index in the piece, and 64-bit hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # words of document i are first[i]..first[i + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts in a row, offsets by document); NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` text bytes; a longer text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > size:
            yield batch.slice(begin, i - begin)
            total, begin = 0, i
        total += n
    if begin < batch.num_rows:
        yield batch.slice(begin)


def words_of(texts: pa.Array, letters: np.ndarray = LOWER) -> Words:
    """Words of a piece of texts, with their hashes; ``letters`` says what each byte is read as."""
    raw, offsets = text_bytes(texts)
    data = letters[raw]
    inside = ~SPACE[data]
    n = len(data)
    edge = np.zeros(n + 1, bool)  # a document begins or ends here
    edge[offsets] = True
    before = np.ones(n, bool)
    before[1:] = ~inside[:-1]
    after = np.ones(n, bool)
    after[:-1] = ~inside[1:]
    start = np.flatnonzero(inside & (before | edge[:-1]))
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    hashes = mix(SpanHashes(data)(start, end)) if n else np.empty(0, np.uint64)
    return Words(data, start, end, doc, hashes, first)
