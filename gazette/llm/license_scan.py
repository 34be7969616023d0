"""Find license texts and notices in documents, also where they were edited.

Texts are compared by words, without case or ASCII punctuation. Winnowing keeps a few fingerprints of each
template, the smallest hash in every few neighbouring runs of words, and an inverted index leads from a
fingerprint to its places in the templates. A document that shares enough of them in the right places is a candidate for that
template, for which a banded alignment then finds how many of the template's words it has and where. Where several templates match,
the one with most words in common is reported: a whole license rather than the notice in it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gazette.llm.license_templates import license_templates
from gazette.llm.text_arrays import LOWER, Words, mix, pieces, sliding, text_bytes, words_of

GRAM = 3  # words in a fingerprint
WINDOW = 2  # neighbouring runs of which one is kept: a shared run of GRAM + WINDOW - 1 words is never missed
BAND = 12  # words that may be added or missing up to any place, in short templates one in four
COVERED = 0.8
LEAST_SHARED = 20  # one fingerprint for so many words of a template makes a candidate

LETTERS = LOWER.copy()
LETTERS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word at which each kept run begins, its hash)."""
    h = words.hash
    if len(h) < GRAM:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = h[:len(h) - GRAM + 1]
    for k in range(1, GRAM):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - GRAM + 1 + k])
    if len(runs) < WINDOW:
        return np.arange(len(runs)), runs
    lowest = sliding(runs, WINDOW, np.minimum)
    padded = np.concatenate([lowest[:1], lowest, lowest[-1:]])
    # Kept if the smallest of a window it lies in; a window across two texts only keeps more.
    at = np.flatnonzero((runs == padded[:-1]) | (runs == padded[1:]))
    return at, runs[at]


def _band(words: int) -> int:
    return min(BAND, 1 + words // 4)


class Index:
    """Fingerprints of all templates (name, text), sorted, with their places."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        found = words_of(pa.array([text for _, text in templates], pa.string()), LETTERS)
        self.words = [found.hash[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        self.required = [words_of(pa.array([" ".join(re.findall("~([^~]+)~", text))]), LETTERS).hash for _, text in templates]
        self.band = np.array([_band(len(x)) for x in self.words])
        self.least = np.array([max(1, len(x) // LEAST_SHARED) for x in self.words])
        at, hashes = fingerprints(found)
        inside = found.doc[at] == found.doc[np.minimum(at + GRAM - 1, len(found.doc) - 1)]
        at, hashes = at[inside], hashes[inside]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.template = hashes[order], found.doc[at][order]
        self.place = (at - found.first[found.doc[at]])[order]

    def candidates(self, words: Words) -> list[tuple[int, int, int]]:
        """Distinct (text, template, word of the text where the template would begin), in order.

        A place counts the fingerprints that lead to it or to others within the template's band. Of neighbours
        only the one with most is kept.
        """
        at, hashes = fingerprints(words)
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        times = high - low
        hit = np.repeat(np.arange(len(at)), times)
        if not len(hit):
            return []
        entry = np.arange(len(hit)) - np.repeat(np.cumsum(times) - times, times) + low[hit]
        template, text = self.template[entry], words.doc[at[hit]]
        begin = at[hit] - self.place[entry]
        order = np.lexsort((begin, template, text))
        group = text[order] * len(self.names) + template[order]
        # One rising number for (text, template, begin), with gaps between groups wider than any band.
        spread = group * (int(begin.max()) - int(begin.min()) + 2 * BAND + 2) + begin[order]
        places, first, count = np.unique(spread, return_index=True, return_counts=True)
        chosen = order[first]
        band = self.band[template[chosen]]
        total = np.concatenate([[0], np.cumsum(count)])
        near = total[np.searchsorted(places, places + band, "right")] - total[np.searchsorted(places, places - band)]
        out, enough = [], near >= self.least[template[chosen]]
        places, chosen, near, band = places[enough], chosen[enough], near[enough], band[enough]
        for i in range(len(places)):
            if i and places[i] - places[i - 1] <= band[i] and near[i] <= near[i - 1]:
                continue
            if i + 1 < len(places) and places[i + 1] - places[i] <= band[i] and near[i + 1] > near[i]:
                continue
            out.append((int(text[chosen[i]]), int(template[chosen[i]]), int(begin[chosen[i]])))
        return out


def align(text: np.ndarray, template: np.ndarray, begin: int, free: int = 0, missing: float = math.inf) -> tuple[int, int, int]:
    """(words in common, first word, word after the last) of the best banded alignment at ``begin`` in ``text``.

    Words of the text before ``free`` take no part. The search ends once more than ``missing`` words of the template are not found.
    Most common words win, then the shortest stretch of text. Words that only one side has are skipped.
    """
    best: dict[int, tuple[int, int, int]] = {}  # by next word of the text: common words, minus stretch, first word
    top = (0, 0, 0, 0)
    band = _band(len(template))
    for i, word in enumerate(template.tolist()):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(free, begin + i - band), min(len(text), begin + i + band + 1)):
            options = [x for x in (best.get(j + 1), row.get(j)) if x]
            if int(text[j]) == word:
                common, _, first = best.get(j, (0, 0, j))
                options.append((common + 1, first - j, first))
                top = max(top, (common + 1, first - j, first, j + 1))
            if options:
                row[j + 1] = max(options)
        best = row
        if i + 1 - top[0] > missing:
            break
    return top[0], top[2], top[3]


def _best_at_each_place(found: list[tuple]) -> list[tuple]:
    """Of matches (common words, coverage, first word, end, ...) those that overlap no better one, in text order."""
    kept: list[tuple] = []
    for match in sorted(found, key=lambda m: (-m[0], -m[1], m[2:])):
        i = bisect_left(kept, match[2], key=lambda m: m[2])
        if (i == 0 or kept[i - 1][3] <= match[2]) and (i == len(kept) or match[3] <= kept[i][2]):
            kept.insert(i, match)
    return kept


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, covered: float = COVERED) -> DataFrame:
    """Each place in ``docs`` (doc_id, text; others ignored) with at least ``covered`` of a template's words.

    Returns doc_id, license, coverage, n_words (in common), begin and end (UTF-8 bytes of the text). Places do not
    overlap. ``templates`` are (license, text) pairs, by default those of ``license_templates``. Texts that are NULL, empty or
    without such a place give no row, repeated rows give theirs each, and an empty table gives none.
    """
    index = docs.sparkSession.sparkContext.broadcast(Index(license_templates() if templates is None else templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            for piece in pieces(batch):
                words, found, last = words_of(piece.column("text"), LETTERS), {}, (-1, -1, 0)
                for doc, template, begin in known.candidates(words):
                    first, end = int(words.first[doc]), int(words.first[doc + 1])
                    free = last[2] if last[:2] == (doc, template) else 0
                    size = len(known.words[template])
                    common, start, stop = align(words.hash[first:end], known.words[template], begin - first, free, (1 - covered) * size + 1e-9)
                    if common < covered * size or not np.isin(known.required[template], words.hash[first + start:first + stop]).all():
                        continue
                    last = (doc, template, stop)
                    found.setdefault(doc, []).append((common, common / size, first + start, first + stop, known.names[template]))
                ids, (_, offsets), rows = piece.column("doc_id"), text_bytes(piece.column("text")), []
                for doc, matches in found.items():
                    rows += [(ids[doc].as_py(), name, coverage, common, int(words.start[start] - offsets[doc]), int(words.end[stop - 1] - offsets[doc]))
                             for common, coverage, start, stop, name in _best_at_each_place(matches)]
                columns = zip(*rows, strict=True) if rows else [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    ["doc_id", "license", "coverage", "n_words", "begin", "end"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, license string, coverage double, n_words long, begin long, end long")
