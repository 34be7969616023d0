"""A compact n-gram trie in one memory-mapped file.

Level 1 holds the vocabulary's ids 0..V-1. Every deeper level lists, context by
context, the words seen after each node of the level above:

- ``starts``: where each context's words begin. The numbers only grow, so they
  are Elias-Fano coded: low bits packed, high bits in unary, about two bits
  a node plus the low bits.
- ``words``: the 16-bit word ids, ascending within a context. A query is a successor
  search within its context's own range.
- ``prob`` and ``rarity``: log10 of an n-gram's probability and of one by its count, in steps of 1/4096, 16 bits each.

A node found for one n-gram is the context of the next word's longer n-gram, so
a text is read left to right with one search a word and level.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

STEP = 4096
WORD_BITS = 16


def quantise(log10: np.ndarray) -> np.ndarray:
    """Log10 probabilities in (-16, 0] as 16-bit codes."""
    return np.clip(np.rint(-log10 * STEP), 0, 65535).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    return codes.astype(np.float64) / -STEP


class EliasFano:
    """A non-decreasing sequence of integers with constant-time access."""

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, ranks: np.ndarray):
        self.low_bits, self.low, self.high, self.ranks = low_bits, low, high, ranks
        self.hints = np.searchsorted(ranks, np.arange(0, int(ranks[-1]) + 1, 64, dtype=np.uint32), "right") - 1  # word of each 64th number

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = np.zeros(n * bits // 64 + 2, np.uint64)
        if bits:
            part = values & np.uint64((1 << bits) - 1)
            at = np.arange(n, dtype=np.uint64) * np.uint64(bits)
            word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            np.bitwise_or.at(low, word, part << shift)
            over = shift + np.uint64(bits) > 64
            np.bitwise_or.at(low, word[over] + 1, part[over] >> (np.uint64(64) - shift[over]))
        ones = (values >> np.uint64(bits)) + np.arange(n, dtype=np.uint64)
        high = np.zeros((int(ones[-1]) if n else 0) // 64 + 1, np.uint64)
        np.bitwise_or.at(high, (ones >> np.uint64(6)).astype(np.int64), np.uint64(1) << (ones & np.uint64(63)))
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)]).astype(np.uint32)
        return cls(bits, low, high, ranks)

    def _places(self, index: np.ndarray) -> np.ndarray:
        """Where the one bits of the numbers at these positions lie."""
        word = self.hints[index >> 6]
        open_ = np.flatnonzero(self.ranks[word + 1] <= index)
        for _ in range(4):
            word[open_] += 1
            open_ = open_[self.ranks[word[open_] + 1] <= index[open_]]
        if len(open_):
            word[open_] = np.searchsorted(self.ranks, index[open_].astype(np.uint32), "right") - 1
        bits, left = self.high[word], (index - self.ranks[word]).astype(np.uint8)
        at = np.zeros(len(index), np.uint8)
        for half in (32, 16, 8, 4, 2, 1):  # the position of the one bit with ``left`` ones below it
            below = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            skip = below <= left
            left -= below * skip
            step = skip * np.uint8(half)
            at += step
            bits = bits >> step
        return (word << 6) + at

    def _values(self, index: np.ndarray, places: np.ndarray) -> np.ndarray:
        high = places - index
        if not self.low_bits:
            return high
        bit = index.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        low = self.low[word] >> shift
        low |= np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        return (high << self.low_bits) | (low & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """Values at an array of positions."""
        index = index.astype(np.int64)
        return self._values(index, self._places(index))

    def ranges(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values at an array of positions and at the positions after them."""
        index = index.astype(np.int64)
        places = self._places(index)
        after = self.high[places >> 6] >> (places & 63).astype(np.uint64) >> np.uint64(1)
        following = places + 1 + np.bitwise_count((after & (~after + np.uint64(1))) - np.uint64(1))
        far = np.flatnonzero(after == 0)  # the next one bit is in another word
        following[far] = self._places(index[far] + 1)
        return self._values(index, places), self._values(index + 1, following)


@dataclass
class Level:
    starts: EliasFano
    words: np.ndarray
    prob: np.ndarray
    rarity: np.ndarray

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Nodes for (context node, word) pairs; -1 where the pair is unknown or the context is -1."""
        found = np.full(len(context), -1, np.int64)
        asked = np.flatnonzero(context >= 0)
        if not len(asked) or not len(self.words):
            return found
        context, word = context[asked], word[asked].astype(np.uint16)
        low, end = self.starts.ranges(context)
        open_ = np.flatnonzero(low < end)
        first, last, wanted = low[open_], end[open_], word[open_]
        while len(open_):
            for _ in range(3):  # finished searches stay as they are and are sorted out now and then
                middle = (first + last) >> 1
                less = (self.words[np.minimum(middle, len(self.words) - 1)] < wanted) & (first < last)
                first, last = np.where(less, middle + 1, first), np.where(less, last, middle)
            low[open_] = first
            going = np.flatnonzero(first < last)
            open_, first, last, wanted = open_[going], first[going], last[going], wanted[going]
        hit = low < end
        hit[hit] = self.words[low[hit]] == word[hit]
        found[asked[hit]] = low[hit]
        return found


class NgramTrie:
    """N-grams over word ids; ``prob`` is level 1, ``levels`` the deeper ones."""

    def __init__(self, prob: np.ndarray, levels: list[Level]):
        self.prob, self.levels = prob, levels

    def nodes(self, ids: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
        """By level, the node of the n-gram that ends at each position, -1 where there is none.

        ``begins`` marks the first word of each text; no n-gram reaches over it. The trie has no
        n-gram without the one that lacks its first word, so only words that end such a one are looked up.
        """
        out = [ids.astype(np.int64)]
        for level in self.levels:
            context = np.full(len(ids), -1, np.int64)
            context[1:] = out[-1][:-1]
            context[begins | (out[-1] < 0)] = -1
            out.append(level.find(context, ids))
        return out

    # ---- one file ----

    def to_bytes(self) -> bytes:
        arrays = [self.prob]
        for x in self.levels:
            arrays += [x.starts.low, x.starts.high, x.starts.ranks, x.words, x.prob, x.rarity]
        head, at = [], 0
        for a in arrays:
            head.append([a.dtype.str, len(a), at])
            at += -(-a.nbytes // 8) * 8
        said = json.dumps({"low_bits": [x.starts.low_bits for x in self.levels], "arrays": head}).encode()
        said += b" " * (-len(said) % 8)
        body = b"".join(a.tobytes() + bytes(-a.nbytes % 8) for a in arrays)
        return len(said).to_bytes(8, "little") + said + body

    @classmethod
    def open(cls, path: str) -> NgramTrie:
        """Map the file into memory; processes on one machine share its pages."""
        raw = np.asarray(np.memmap(path, np.uint8, "r"))
        size = int.from_bytes(raw[:8].tobytes(), "little")
        said = json.loads(raw[8:8 + size].tobytes())
        arrays = [raw[8 + size + at:8 + size + at + n * np.dtype(kind).itemsize].view(kind)
                  for kind, n, at in said["arrays"]]
        levels = [Level(EliasFano(bits, *arrays[i:i + 3]), *arrays[i + 3:i + 6])
                  for bits, i in zip(said["low_bits"], range(1, len(arrays), 6), strict=True)]
        return cls(arrays[0], levels)
