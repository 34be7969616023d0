"""Token ids of whole batches of text, remembering words seen before.

Text repeats its words, so a byte-level tokenizer is asked once for each distinct one. A
word here is a run of white space with what follows it up to the next white space: the
tokenizer never joins bytes across such a border, so its ids are the same alone and in the text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from gazette.llm.text_arrays import SPACE, SpanHashes, mix, text_bytes

SLOTS = 1 << 21
POOL = 1 << 23


class BatchTokenizer:
    """Ids from a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.begin, self.size = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        self.pool, self.used = np.zeros(POOL, np.int32), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, offsets by text); NULL counts as empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        start = self._borders(data, offsets)
        end = np.append(start[1:], len(data))
        hashes = mix(SpanHashes(data)(start, end)) | np.uint64(1)
        slot = (hashes >> np.uint64(40)).astype(np.int64) & (SLOTS - 1)
        new = np.flatnonzero(self.keys[slot] != hashes)
        extra, begin, size = np.empty(0, np.int32), self.begin[slot].astype(np.int64), self.size[slot].astype(np.int64)
        if len(new):
            _, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            which = new[first]
            words = [data[s:e].tobytes().decode() for s, e in zip(start[which], end[which], strict=True)]
            found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            extra = np.array(found.ids, np.int32)
            sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
            begins = np.cumsum(sizes) - sizes
            begin[new], size[new] = begins[same] + POOL, sizes[same]
        source = np.concatenate([self.pool, extra]) if len(extra) else self.pool
        total = np.concatenate([[0], np.cumsum(size)])
        ids = source[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        if len(new):
            self._remember(hashes[which], slot[which], extra, begins, sizes)
        return ids, total[np.searchsorted(start, offsets)]

    def _remember(self, hashes: np.ndarray, slot: np.ndarray, ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> None:
        if self.used + len(ids) > POOL:
            self._forget()
        if len(ids) > POOL:
            return
        self.pool[self.used:self.used + len(ids)] = ids
        _, last = np.unique(slot, return_index=True)  # one word for each slot
        slot = slot[last]
        self.keys[slot], self.begin[slot], self.size[slot] = hashes[last], begins[last] + self.used, sizes[last]
        self.used += len(ids)

    @staticmethod
    def _borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Starts of words: each text's first byte, and white space right after something else.

        White space beyond ASCII takes two or three bytes that begin with C2, E1, E2 or E3;
        after a character of that kind there is no border, as it may belong to the same run.
        """
        space = SPACE[data]
        border = np.zeros(len(data), bool)
        border[1:] = space[1:] & ~space[:-1]
        at = np.flatnonzero(border)
        wide = (data[np.maximum(at - 2, 0)] == 0xC2) | np.isin(data[np.maximum(at - 3, 0)], (0xE1, 0xE2, 0xE3))
        border[at[wide]] = False
        border[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(border)


_OPEN: dict[str, BatchTokenizer] = {}


def tokenizer(path: str) -> BatchTokenizer:
    """The worker's tokenizer for a file, with what it remembers."""
    if path not in _OPEN:
        _OPEN[path] = BatchTokenizer(path)
    return _OPEN[path]
