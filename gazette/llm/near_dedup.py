"""Find near-duplicate documents with MinHash and tensored banding.

Ordinary banding needs fresh minhashes for every hash table. Here two small
collections of band keys are computed, and a table pairs a key from one with a key from the other. Each key
serves in ``len(STEPS)`` tables: ``BANDS * len(STEPS)`` tables from ``2 * BANDS * ROWS`` minhashes. They miss one
in 2,000 pairs that share just 80 per cent; all ``BANDS**2`` pairs of keys would find hardly more.

Tables that grow with the corpus are joined by merging, as compressed files look small enough to be sent
through the driver long before they are.

A bucket of a table never yields its pairs. Its members are compared with one of them, the
leader: bits of their minhashes sort out most unlike texts, and links are confirmed on the full word sets. Buckets whose members then
still lie in several components get another leader, round by round, as long as leaders join many of them.
This makes large groups of copies one component cheaply. What then still shares a bucket with a text of another
component, such as pages made from one template, is compared through its rarest shingles, which no link can do without.
Documents with equal sets are one node from the start.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.llm.text_arrays import mix, pieces, words_of
from gazette.operators.graph import connected_components
from gazette.operators.similarity import pairs_between_components
from gazette.session import cut_lineage

BANDS = 14
ROWS = 3
STEPS = (0, 1, 4)  # key i of one collection meets keys i + step of the other
LEADERS = 4  # that a group of near copies, which fills many buckets, gets in each round
JOINED = 0.1  # share of links among a round's pairs from which on another round of leaders pays
SIMILARITY = 80  # per cent of the union
PLANES = 6  # bits kept of each of 64 minhashes, the k-th bits of all in the k-th number of a sketch
FILTER_BITS = 1 << 26
SIGNATURE = "doc_id long, n_shingles long, digest binary, a array<long>, b array<long>, sketch array<long>"

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, 2 * BANDS * ROWS, 1), dtype=np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text, as 64-bit hashes.

    A text with fewer words has its whole sequence as the one shingle, one without words none.
    """
    words = words_of(texts)
    h = words.hash
    joined = h.copy()
    for k in range(1, width):
        joined[:-k] = mix(joined[:-k] * np.uint64(0x9E3779B97F4A7C15) + h[k:])
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - first >= width:
            yield np.unique(joined[first:end - width + 1])
        elif end > first:
            yield np.array([hash_of(h[first:end])], np.uint64)
        else:
            yield np.empty(0, np.uint64)


def hash_of(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little")


def _signatures(width: int):
    factor, add = _SEEDS[0] | np.uint64(1), _SEEDS[1]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sizes, digests, keys = [], [], []
                for found in shingle_sets(piece.column("text"), width):
                    sizes.append(len(found))
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    low = np.full((len(factor), 1), 0, np.uint64)
                    for i in range(0, len(found), 4096):  # a bounded table for very long texts
                        part = (((found[i:i + 4096] * factor + add) >> np.uint64(20)).min(1, keepdims=True))
                        low = np.minimum(low, part) if i else part
                    keys.append(low[:, 0])
                low = np.array(keys, np.uint64).reshape(-1, 2 * BANDS, ROWS)
                bands = low[:, :, 0]
                for k in range(1, ROWS):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + low[:, :, k])
                hashes = low.reshape(len(low), -1)[:, :64]
                place = np.arange(64, dtype=np.uint64)
                sketch = np.stack([((hashes >> np.uint64(k) & np.uint64(1)) << place).sum(1, dtype=np.uint64) for k in range(PLANES)], axis=1)
                lists = lambda part: pa.ListArray.from_arrays(
                    pa.array(np.arange(len(part) + 1, dtype=np.int32) * part.shape[1]),
                    pa.array(np.ascontiguousarray(part).reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     lists(bands[:, :BANDS]), lists(bands[:, BANDS:]), lists(sketch)],
                    ["doc_id", "n_shingles", "digest", "a", "b", "sketch"])

    return sign


def _may_link(similarity: int) -> Column:
    """Whether the sketches ``x`` and ``y`` agree in as many minhashes as all but one in a million linked pairs do."""
    share = similarity / 100
    least = math.floor(64 * share - 5 * math.sqrt(64 * share * (1 - share)))
    differ = reduce(Column.bitwiseOR, (F.col("x")[k].bitwiseXOR(F.col("y")[k]) for k in range(PLANES)))
    return F.bit_count(differ) <= 64 - least


def _confirm(width: int, similarity: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, size=1 << 20):
                keep = []
                for x, y in zip(shingle_sets(part.column("text"), width), shingle_sets(part.column("other"), width), strict=True):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= similarity * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _shingle_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = list(shingle_sets(piece.column("text"), width))
                sizes = np.array([len(x) for x in found], np.int64)
                of = lambda values: pa.array(np.repeat(values, sizes))
                yield pa.RecordBatch.from_arrays(
                    [of(piece.column("node").to_numpy()), of(piece.column("component").to_numpy()), of(sizes),
                     pa.array(np.concatenate(found).view(np.int64))], ["node", "component", "size", "shingle"])

    return rows


def rows_perhaps_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in the one column of ``ids``, and few others.

    A join that moves texts would move them all to find these. Here a bitmap of the ids' hashes, of
    a fixed size, goes to the texts. More ids than it has room for only let more others through.
    """
    place = lambda c: F.pmod(F.xxhash64(c.cast("long")), F.lit(FILTER_BITS)) + 1
    marked = (ids.select(place(ids[ids.columns[0]]).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow())
    bitmap = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for part, bits in zip(marked["part"].to_pylist(), marked["bits"].to_pylist(), strict=True):
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @F.pandas_udf("boolean")
    def is_marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy() - 1
        return pd.Series((sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return docs.where(is_marked(place(docs["doc_id"])))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """Component of each row of ``docs`` (doc_id, text; others ignored) under near-duplicate links.

    Two texts are linked if their sets of ``width``-word shingles share at least ``similarity`` per cent
    of the union. Returns doc_id, n_shingles, component_id (smallest doc_id that links reach)
    and kept (the document is that one). A text without words has an empty set and is linked with
    nothing. Rows that repeat a doc_id with the same text share its component; an empty table
    gives no rows.
    """
    docs = docs.select("doc_id", "text")
    signed = cut_lineage(docs.mapInArrow(_signatures(width), SIGNATURE), "signatures")
    sets = signed.where("n_shingles > 0")
    first = cut_lineage(sets.groupBy("digest").agg(F.min("doc_id").alias("node"), F.min_by("a", "doc_id").alias("a"),
                                                   F.min_by("b", "doc_id").alias("b"),
                                                   F.min_by("sketch", "doc_id").alias("sketch")), "sets")
    tables = [(i, (i + step) % BANDS) for i in range(BANDS) for step in STEPS]
    keys = first.select("node", F.explode(F.array(*[F.xxhash64(F.lit(i), F.lit(j), F.col("a")[i], F.col("b")[j]) for i, j in tables]))
                        .alias("bucket")).repartition("bucket")  # moved once for both the leaders and the members
    leaders = keys.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    members = cut_lineage(keys.join(leaders.select("bucket", "leader").hint("merge"), "bucket"), "buckets")

    sketches = cut_lineage(first.select("node", "sketch"), "sketches")

    def alike(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are worth reading."""
        return (pairs.distinct().join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("y")), "b")
                .join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("x")), "a")
                .where(_may_link(similarity)).select("a", "b"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        near = rows_perhaps_among(docs, wanted)
        # Dealt by doc_id once, for both sides of the pairs.
        texts = near.join(wanted, "doc_id", "left_semi").repartition("doc_id").dropDuplicates(["doc_id"])
        pairs = (pairs.join(texts.withColumnRenamed("doc_id", "b").hint("merge"), "b")
                 .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("other")).hint("merge"), "a"))
        return cut_lineage(pairs.select("a", "b", "text", "other").mapInArrow(_confirm(width, similarity), "a long, b long"), "confirmed")

    def joined(parts: DataFrame | None, links: DataFrame) -> DataFrame:
        if parts is not None:
            links = links.unionByName(parts.select(F.col("node").alias("a"), F.col("component").alias("b")))
        return cut_lineage(connected_components(links), "components")

    def place(members: DataFrame, parts: DataFrame | None) -> DataFrame:
        component = F.col("node")
        if parts is not None:
            members, component = members.join(parts.hint("merge"), "node", "left"), F.coalesce("component", "node")
        return cut_lineage(members.select("bucket", "node", component.alias("component")), "placed")

    parts, tried = None, None
    asked = alike(members.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")))
    turn = 0
    while True:
        asked = cut_lineage(asked, "candidates")
        n_asked = asked.count()
        if not n_asked:
            break
        tried = asked if tried is None else tried.unionByName(asked)
        links = confirmed(asked)
        n_links = links.count()
        if n_links:
            parts = joined(parts, links)
        if n_links < JOINED * n_asked:
            break
        # Buckets that still span components: a new leader, and the members that it is not yet joined with.
        turn += 1
        placed = place(members, parts)
        again = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                              F.min_by(F.struct("node", "component"), F.xxhash64("node", F.pmod("bucket", F.lit(LEADERS)), F.lit(turn))).alias("lead"))
                 .where("low < high").select("bucket", "lead"))
        again = cut_lineage(again, "leaders")
        asked = alike(placed.join(again.hint("merge"), "bucket").where("component != lead.component")
                      .select(F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b"))
                      ).join(tried.hint("merge"), ["a", "b"], "left_anti")

    # The first leaders met all others of their buckets. Whoever else shares a bucket across components may still be linked.
    rest = place(members.where("node != leader"), parts)
    apart = rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = cut_lineage(rest.join(apart, "bucket", "left_semi").select("node", "component").distinct(), "apart")
    if not rest.isEmpty():
        # Dealt anew, so that its rows and not its files decide how it is joined.
        shingles = rows_perhaps_among(docs, rest.select("node")).join(rest.repartition("node"), F.col("doc_id") == F.col("node")).select("node", "component", "text").mapInArrow(
            _shingle_rows(width), "node long, component long, size long, shingle long")
        asked = alike(pairs_between_components(shingles, similarity / 100))
        if tried is not None:
            asked = asked.join(tried.hint("merge"), ["a", "b"], "left_anti")
        links = confirmed(cut_lineage(asked, "candidates"))
        if not links.isEmpty():
            parts = joined(parts, links)

    nodes = first.select("digest", "node")
    if parts is not None:
        nodes = nodes.join(parts.hint("merge"), "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    else:
        nodes = nodes.select("digest", F.col("node").alias("component_id"))
    nodes = cut_lineage(nodes, "set-components")
    rows = sets.select("doc_id", "n_shingles", "digest").join(nodes.hint("merge"), "digest").select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rows.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))
