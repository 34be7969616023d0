"""Remove passages that occur more than once anywhere in a corpus.

A byte goes if a ``LENGTH``-byte string that covers it also starts somewhere else. Sorting every
suffix of the corpus would move each byte many times over, so only suffixes that can
match are sorted:

1. Each ``LENGTH``-byte string picks the ``GRAM``-byte string in it with the smallest hash. Equal strings
   pick the same one, at the same place, so a pick that occurs once needs no further look.
   About one byte in eighty-five is picked.
2. Picks are counted with their surroundings, as far as a string through the pick can reach. Where
   all of that occurs twice, it is all repeated: exact copies end here, however many there are.
3. What remains are picks with differing surroundings. They are sorted as suffixes, to the right and
   to the left of the pick, as rows of bytes that take little more memory than the text. Neighbours are
   compared byte by byte, so a hash collision cannot remove text. Strings that agree to both sides are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.text_arrays import SpanHashes, mix, pieces, sliding, text_bytes
from gazette.session import cut_lineage

LENGTH = 200
GRAM = 32
REACH = LENGTH - GRAM
SORTED_AT_ONCE = 20_000
ROWS_PER_TASK = 100_000


def picked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places picked by at least one ``LENGTH``-byte string inside a text, their hashes)."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = mix(SpanHashes(data).all_of_length(GRAM)) | np.uint64(1)
    lowest = sliding(grams, REACH + 1, np.minimum)
    start = np.arange(len(lowest))
    end_of_text = np.repeat(offsets[1:], np.diff(offsets))
    lowest[start + LENGTH > end_of_text[:len(lowest)]] = 0
    padded = np.concatenate([np.zeros(REACH, np.uint64), lowest, np.zeros(REACH, np.uint64)])
    at = np.flatnonzero(sliding(padded, REACH + 1, np.maximum)[:len(grams)] == grams)
    return at, grams[at]


def _surroundings(data: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, begin, end) of what strings through the picks can reach."""
    text = np.searchsorted(offsets, at, "right") - 1
    return text, np.maximum(offsets[text], at - REACH), np.minimum(offsets[text + 1], at + LENGTH)


def _picks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            data, offsets = text_bytes(piece.column("text"))
            at, gram = picked(data, offsets)
            text, begin, end = _surroundings(data, offsets, at)
            around = mix(SpanHashes(data)(begin, end) ^ (at - begin).astype(np.uint64)) if len(at) else gram
            yield pa.RecordBatch.from_arrays(
                [piece.column("key").take(pa.array(text)), pa.array((at - offsets[text]).astype(np.int32)), pa.array(gram.view(np.int64)), pa.array(around.view(np.int64))],
                ["key", "at", "gram", "around"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of the picks listed with each text."""
    for batch in batches:
        batch = batch.filter(batch.column("picks").is_valid())
        for piece in pieces(batch):
            data, offsets = text_bytes(piece.column("text"))
            lists = piece.column("picks")
            rows = lists.flatten()
            sizes = lists.value_lengths().to_numpy()
            text = np.repeat(np.arange(len(sizes)), sizes)
            at, gram, times = (rows.field(i) for i in range(3))
            place = at.to_numpy() + offsets[text]
            _, begin, end = _surroundings(data, offsets, place)
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [gram, times, piece.column("key").take(pa.array(text)), at, pa.array((place - begin).astype(np.int32)),
                 pa.array([raw[b:e] for b, e in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())],
                ["gram", "times", "key", "at", "left", "around"])


class Suffixes:
    """Suffixes of ``data`` that begin at ``start`` and have ``size`` bytes, at most ``LENGTH``, sorted within groups.

    Read backwards with a ``step`` of -1. Each is a row of bytes: its group, its text padded with zeros, its size.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, size: np.ndarray, group: np.ndarray, step: int = 1):
        n, width = len(start), int(size.max(initial=0))
        place = np.arange(width)
        self.rows = np.zeros((n, 4 + width + 1), np.uint8)
        self.rows[:, :4] = group.astype(">u4").view(np.uint8).reshape(n, 4)
        self.rows[:, -1] = size + 1
        for i in range(0, n, 4096):
            at = np.clip(start[i:i + 4096, None] + step * place, 0, len(data) - 1)
            self.rows[i:i + 4096, 4:-1] = data[at] * (place < size[i:i + 4096, None])
        self.order = np.argsort(self.rows.view(f"S{4 + width + 1}").ravel(), kind="stable")
        self.common = self._neighbours(size, width)

    def _neighbours(self, size: np.ndarray, width: int) -> np.ndarray:
        """Bytes that each suffix in order shares with the one before it in its group."""
        n = len(self.order)
        common = np.zeros(n, np.int64)
        for i in range(1, n, 4096):
            a, b = self.order[i - 1:min(n, i + 4096) - 1], self.order[i:i + 4096]
            same = self.rows[a] == self.rows[b]
            same[:, -1] = False
            shared = np.minimum(same[:, 4:].argmin(1), np.minimum(size[a], size[b]))
            common[i:i + 4096] = np.where(same[:, :4].all(1), shared, -1)
        return common

    def classes(self, length: int) -> np.ndarray:
        """By suffix, a number that those share which agree in their first ``length`` bytes."""
        out = np.empty(len(self.order), np.int64)
        out[self.order] = np.cumsum(self.common < length)
        return out


def repeated_ranges(gram: np.ndarray, around: list[bytes], left: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, begin, end) of repeated bytes, relative to the row's pick; rows are sorted by ``gram``.

    Rows that stand for several equal surroundings (``times``) only serve as partners.
    """
    data = np.frombuffer(b"".join(around), np.uint8)
    sizes = np.fromiter(map(len, around), np.int64, len(around))
    begin = np.cumsum(sizes) - sizes
    at, group = begin + left, np.searchsorted(np.unique(gram), gram)
    right = Suffixes(data, at, sizes - left, group)
    back = Suffixes(data, at - 1, left.astype(np.int64), group, -1)
    found = np.zeros((len(gram), REACH + 3), bool)
    for before in range(REACH + 1):
        fits = np.flatnonzero((left >= before) & (sizes - left >= LENGTH - before))
        both = right.classes(LENGTH - before)[fits] * (len(gram) + 1) + back.classes(before)[fits]
        _, same, count = np.unique(both, return_inverse=True, return_counts=True)
        found[fits, before + 1] = count[same] > 1
    found[times > 1] = False
    edge = np.diff(found.astype(np.int8), axis=1)
    row, least = np.nonzero(edge == 1)
    _, most = np.nonzero(edge == -1)
    return row, -(most - 1), LENGTH - least


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by gram; whole grams are handled together, thousands of rows at a time."""
    held: list[pa.RecordBatch] = []

    def flush(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        gram, left, times, at = (table[c].to_numpy() for c in ("gram", "left", "times", "at"))
        row, begin, end = repeated_ranges(gram, table["around"].to_pylist(), left, times)
        return pa.RecordBatch.from_arrays(
            [table["key"].combine_chunks().take(pa.array(row)), pa.array((at[row] + begin).astype(np.int32)), pa.array((at[row] + end).astype(np.int32))],
            ["key", "begin", "end"])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= SORTED_AT_ONCE:
            table = pa.Table.from_batches(held)
            gram = table["gram"].to_numpy()
            full = int(np.searchsorted(gram, gram[-1]))
            if full:
                yield flush(table.slice(0, full))
                held = table.slice(full).to_batches()
    if held:
        yield flush(pa.Table.from_batches(held))


def _remover(as_text: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, n_removed, n_spans, rest = [], [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
                raw = (text.as_py() or "").encode()
                kept, spans = raw, 0
                if ranges.is_valid:
                    change = np.zeros(len(raw) + 1, np.int32)
                    np.add.at(change, np.maximum(ranges.values.field(0).to_numpy(), 0), 1)
                    np.add.at(change, np.minimum(ranges.values.field(1).to_numpy(), len(raw)), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
                n_bytes.append(len(raw))
                n_removed.append(len(raw) - len(kept))
                n_spans.append(spans)
                rest.append(kept.decode(errors="ignore") if as_text else kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)),
                 pa.array(rest, pa.string() if as_text else pa.binary())], ["row", "n_bytes", "n_removed", "n_spans", "rest"])

    return remove


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``docs`` (doc_id, text and any others) with n_bytes, n_removed, n_spans and rest in place of text.

    ``rest`` has the remaining bytes, or with ``as_text`` the text they make, without characters that a
    cut went through. All copies of a passage go, the first one too. A NULL text counts as
    empty, repeated rows are copies of each other, and texts shorter than ``LENGTH`` bytes stay
    whole. Columns of the input with the added columns' names are replaced. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    added = ("text", "n_bytes", "n_removed", "n_spans", "rest")
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", F.struct(*[c for c in docs.columns if c not in added]).alias("row"))
    # Picks are found twice rather than stored: most occur once, and only the others are worth moving.
    picks = docs.select("key", "text").mapInArrow(_picks, "key long, at int, gram long, around long")
    again = cut_lineage(picks.groupBy("gram").count().where("count > 1").select("gram"), "repeated-picks")
    picks = cut_lineage(picks.join(again, "gram"), "picks")
    seen = cut_lineage(picks.groupBy("gram", "around").agg(F.count("*").alias("times"), F.min(F.struct("key", "at")).alias("one")),
                       "surroundings")
    mixed = (seen.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("times").alias("least"))
             .where("kinds > 1 and least = 1").select("gram"))
    whole = picks.join(seen.where("times > 1").select("gram", "around"), ["gram", "around"]).select(
        "key", (F.col("at") - REACH).alias("begin"), (F.col("at") + LENGTH).alias("end"))
    listed = (seen.join(mixed, "gram").groupBy("one.key")
              .agg(F.collect_list(F.struct("one.at", "gram", "times")).alias("picks")))
    # The join below has the same form, so Spark shuffles the texts once for both.
    around = docs.join(listed, "key", "left").mapInArrow(_cut_out, "gram long, times long, key long, at int, left int, around binary")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-seen.count() // ROWS_PER_TASK))
    sorted_ = (around.repartition(parts, "gram").sortWithinPartitions("gram")
               .mapInArrow(_sort_suffixes, "key long, begin int, end int"))
    ranges = whole.unionByName(sorted_).groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    kind = f"row {docs.schema['row'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, rest {'string' if as_text else 'binary'}"
    return docs.join(ranges, "key", "left").mapInArrow(_remover(as_text), kind).select("row.*", *added[1:])
