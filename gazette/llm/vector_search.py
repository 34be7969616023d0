"""Exact search for the largest inner products, with ball trees.

Vectors are dealt into shards of bounded size, each with its own ball tree. A ball with centre c
and radius r cannot hold a larger inner product with q than ``q.c + |q| r``. Balls are visited by
that bound, and a search ends when the next one is below the query's current k-th score. That
score travels with the query: a first pass over one shard sets it, and each further shard
starts from the best known to the task.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.session import cut_lineage

SHARD_ROWS = 8192
LEAF_ROWS = 128
BLOCK_QUERIES = 256
SCALE = 1024


class BallTree:
    """Balls in an array: ball i has children 2i+1 and 2i+2, and rows ``begin[i]:end[i]``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        depth = max(0, (max(len(ids), 1) - 1) // LEAF_ROWS).bit_length()
        size = (2 << depth) - 1
        self.begin, self.end = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.centre, self.radius = np.zeros((size, vectors.shape[1])), np.zeros(size)
        self.end[0] = len(ids)
        for ball in range(size):
            rows = slice(self.begin[ball], self.end[ball])
            part = self.vectors[rows].astype(np.float64)
            if not len(part):
                continue
            self.centre[ball] = part.mean(0)
            self.radius[ball] = np.sqrt(((part - self.centre[ball]) ** 2).sum(1).max())
            if 2 * ball + 2 < size:
                widest = np.ptp(part, axis=0).argmax()
                order = np.argsort(part[:, widest], kind="stable")
                self.ids[rows], self.vectors[rows] = self.ids[rows][order], self.vectors[rows][order]
                middle = self.begin[ball] + len(part) // 2
                left, right = 2 * ball + 1, 2 * ball + 2
                self.begin[left], self.end[left], self.begin[right], self.end[right] = rows.start, middle, middle, rows.stop

    def search(self, query: np.ndarray, own: int, k: int, floor: int | None) -> list[tuple[int, int]]:
        """Up to ``k`` (score, -id), largest first, among those that reach ``floor``; ``own`` is left out."""
        best: list[tuple[int, int]] = []
        bounds = self.centre @ query + np.sqrt(float(query @ query)) * self.radius
        bounds += 1e-9 * np.abs(bounds) + 1e-3  # rounding must not hide an equal score
        balls = [(-bounds[0], 0)]
        while balls:
            bound, ball = heapq.heappop(balls)
            least = best[-1][0] if len(best) == k else floor
            if least is not None and -bound < least:
                break
            if 2 * ball + 2 < len(self.begin):
                for child in (2 * ball + 1, 2 * ball + 2):
                    if self.begin[child] < self.end[child]:
                        heapq.heappush(balls, (-bounds[child], child))
                continue
            rows = slice(self.begin[ball], self.end[ball])
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            fits = np.flatnonzero((ids != own) & (scores >= (least if least is not None else scores.min(initial=0))))
            best = heapq.nlargest(k, best + list(zip(scores[fits].tolist(), (-ids[fits]).tolist(), strict=True)))
        return best

    def pack(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.__dict__)
        return out.getvalue()

    @classmethod
    def unpack(cls, packed: bytes) -> BallTree:
        tree = cls.__new__(cls)
        tree.__dict__.update(np.load(io.BytesIO(packed)))
        return tree


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["v"].combine_chunks()
    return table["vec_id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _tree(table: pa.Table) -> pa.Table:
    return pa.table({"shard": table["shard"][:1], "tree": pa.array([BallTree(*_matrix(table)).pack()], pa.binary())})


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}  # k-th scores that this task has seen
        for batch in batches:
            for row in batch.to_pylist():
                tree, rows = BallTree.unpack(row["tree"]), []
                for q in row["queries"]:
                    if len(q["v"]) != tree.vectors.shape[1]:
                        continue
                    floor = max((x for x in (q["floor"], known.get(q["vec_id"])) if x is not None), default=None)
                    found = tree.search(np.array(q["v"], np.int64), q["vec_id"], k, floor)
                    if len(found) == k:
                        known[q["vec_id"]] = max(found[-1][0], known.get(q["vec_id"], found[-1][0]))
                    rows += [(q["vec_id"], -other, score) for score, other in found]
                known = {q["vec_id"]: known[q["vec_id"]] for q in row["queries"] if q["vec_id"] in known}
                columns = zip(*rows, strict=True) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; other columns are ignored. Components become
    ``floor(1024 * x)``, so scores are exact integers (they must fit 64 bits). Ties go to the smaller vec_id. A
    vector that is NULL, empty, or has a NULL or non-finite component takes no part. Vectors are compared with
    those of their own length only. Rows are told
    apart by vec_id; repeated rows count once. An empty table gives no rows.
    """
    x = F.transform("embedding", lambda e: F.floor(e.cast("double") * SCALE).cast("long"))
    sound = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    clean = cut_lineage(vectors.where(sound & (F.size("embedding") > 0)).select("vec_id", x.alias("v"), is_query.alias("asks"))
                        .dropDuplicates(["vec_id"]), "vectors")
    rows, asking = clean.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-asking // BLOCK_QUERIES) or 1
    trees = cut_lineage(clean.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("shard", F.size("v"))
                        .applyInArrow(_tree, "shard long, tree binary"), "ball-trees")
    asks = clean.where("asks").withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))

    def best(pairs: DataFrame) -> DataFrame:
        found = pairs.select("tree", "queries").mapInArrow(_search(k), "query_id long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    def in_blocks(queries: DataFrame) -> DataFrame:
        return queries.groupBy("block").agg(F.collect_list(F.struct("vec_id", "v", "floor")).alias("queries"))

    # Every block of queries meets every shard, as the task asks; each pair is one row and one unit of work.
    pilot = trees.where("shard = 0")
    first = cut_lineage(best(in_blocks(asks.withColumn("floor", F.lit(None).cast("long"))).crossJoin(pilot)), "first-scores")
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    pairs = in_blocks(asks.join(floors, "vec_id", "left")).crossJoin(trees).repartition(min(shards * blocks, 10_000), "block", "shard")
    return best(pairs).select("query_id", "rank", "vec_id", "score")
