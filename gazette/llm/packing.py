"""Pack documents into training sequences of a fixed number of tokens.

A document is its token ids and an end id. It is cut every ``SEQUENCE`` ids, and the
pieces are packed by their lengths alone: the histogram has at most ``SEQUENCE`` entries,
however many documents there are. Lengths are placed longest first, each into the
sequences that are emptiest so far, which yields patterns with counts rather than single
sequences. Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazette.llm.text_arrays import pieces
from gazette.llm.tokens import tokenizer
from gazette.session import cut_lineage

SEQUENCE = 2048
END_ID = 1
BUCKET_ROWS = 20_000

PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long"


def _cut(tokenizer_path: str, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        for batch in batches:
            for part in pieces(batch):
                ids, offsets = encoder.encode(part.column("text"))
                lengths = np.diff(offsets) + 1
                count = -(-lengths // size)
                doc = np.repeat(np.arange(len(lengths)), count)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * size
                tokens = np.insert(ids.astype("<u4"), offsets[1:], END_ID)
                begin = (offsets[:-1] + np.arange(len(lengths)))[doc] + start
                length = np.minimum(lengths[doc] - start, size)
                crc = [zlib.crc32(tokens[b:b + n]) for b, n in zip(begin.tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(length.astype(np.int32)),
                     pa.array(crc, pa.int64()), pa.array(lengths[doc])],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Patterns (how many sequences, lengths in each) that hold ``counts[length]`` pieces of each length."""
    open_: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)  # tokens used -> patterns
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            used = min((u for u, patterns in open_.items() if patterns), default=size)
            if used + length > size:
                open_[length].append((left, [length]))
                break
            number, pattern = open_[used].pop()
            placed = min(number, left)
            if placed < number:
                open_[used].append((number - placed, pattern))
            open_[used + length].append((placed, [*pattern, length]))
            left -= placed
    return [p for used in sorted(open_) for p in open_[used]]


def _places(patterns: list[tuple[int, list[int]]]) -> tuple[np.ndarray, ...]:
    """Sorted (length << 40 | first rank) with the first sequence and offset of the pieces from that rank on."""
    taken, rows, sequence = Counter(), [], 0
    for number, pattern in patterns:
        offset = 0
        for length in pattern:
            rows.append((length << 40 | taken[length], sequence, offset))
            taken[length] += number
            offset += length
        sequence += number
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def pack(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE) -> DataFrame:
    """Where each piece of each row of ``docs`` (doc_id, text; others ignored) lies.

    Returns doc_id, start (ids of the document before the piece), length, ids_crc32 (of its
    ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset. Pieces of a sequence
    follow each other without gaps. A NULL or empty text is the end id alone; repeated rows
    are packed each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    cut = cut_lineage(docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_path, size), PIECES), "pack-pieces")
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    table = spark.sparkContext.broadcast(_places(pack_histogram(histogram, size)))

    # A length may be that of a third of all pieces, so ranks are counted in buckets of it.
    buckets = -(-sum(histogram.values()) // BUCKET_ROWS) or 1
    keyed = cut.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (keyed.groupBy("length", "bucket").count()
             .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start"))
    ranked = keyed.withColumn("within", within).join(first, ["length", "bucket"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from_rank, sequence, offset = table.value
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            key = batch.column("length").to_numpy().astype(np.int64) << 40 | rank
            at = np.searchsorted(from_rank, key, "right") - 1
            columns = [batch.column(c) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            columns[2] = columns[2].cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence[at] + key - from_rank[at]), pa.array(offset[at])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return ranked.withColumn("rank", F.col("first") + F.col("within") - 1).mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
