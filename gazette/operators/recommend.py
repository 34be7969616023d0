"""Article suggestions for publishers from the like and dislike history.

A matrix-factorisation model (Spark ML's alternating least squares) is
fitted on one rating per (voter, article) pair: the mean of the pair's
1/-1 votes. ALS needs integer ids, so voters and articles get dense ids
from a distributed ranking (no label list is collected to the driver).
Each publisher then gets the ``k`` best-scored existing articles they have
not voted on (all of them when fewer than ``k`` remain).

Every publisher is scored against every article, a block of each at a time. Only
scores above the worst one on a publisher's list so far are looked at again, so nearly
all the work is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazette.operators.ordered import SeqBuckets, keyed_prefix
from gazette.operators.views import DISLIKE, LIKE
from gazette.session import cut_lineage

USERS, ITEMS = 1024, 16384  # in a block
ITEM_BLOCKS = 64  # that a task meets one after the other
CHUNK = 1024  # items scored at once, so that the scores fit a processor's cache


def dense_index(values: DataFrame, col: str, out: str) -> DataFrame:
    """Distinct ``col`` values numbered 0..n-1 (as INT), ranked by a 64-bit hash of the value."""
    distinct = values.select(col).distinct().withColumn("__h", F.xxhash64(col))
    ranked = keyed_prefix(distinct, [], "__h", SeqBuckets.of(distinct, "__h"),
                          sums={"__r": F.lit(1).cast("bigint")})
    return ranked.select(col, (F.col("__r") - 1).cast("int").alias(out))


def _blocks(factors: DataFrame, size: int, *keys: str) -> DataFrame:
    """(keys, block, ids, factors in one row) of about ``size`` vectors (id, features)."""
    count = max(1, -(-factors.count() // size))
    return (factors.groupBy(*keys, F.pmod(F.xxhash64("id"), F.lit(count)).alias("block"))
            .agg(F.collect_list(F.struct("id", "features")).alias("v"))
            .select(*keys, "block", F.col("v.id").alias("ids"), F.flatten("v.features").alias("factors")))


def keep_best(best: np.ndarray, ids: np.ndarray, scores: np.ndarray, items: np.ndarray) -> None:
    """Put ``scores`` (a row per user, a column per item) on the users' lists where they beat what is there."""
    length = best.shape[1]
    worst = best.min(axis=1, keepdims=True)
    if len(items) > length and np.isneginf(worst).any():
        rows = np.repeat(np.arange(len(best)), length)
        cols = np.argpartition(-scores, length - 1, axis=1)[:, :length].ravel()
    else:
        rows, cols = np.divmod(np.flatnonzero(scores > worst), len(items))
    changed = np.unique(rows)
    owner = np.concatenate([np.repeat(changed, length), rows])
    values = np.concatenate([best[changed].ravel(), scores[rows, cols]])
    names = np.concatenate([ids[changed].ravel(), items[cols]])
    order = np.lexsort((names, -values, owner))
    at = order[np.searchsorted(owner[order], changed)[:, None] + np.arange(length)]
    best[changed], ids[changed] = values[at], names[at]


def _best_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of the best items; rows in a row with one block of users continue its lists."""

    def lists() -> pa.RecordBatch:
        found = ids >= 0
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(users, found.sum(1))), pa.array(ids[found]), pa.array(best[found])], ["uid", "iid", "score"])

    current = None
    for batch in batches:
        for row in range(batch.num_rows):
            part = {name: batch.column(name)[row] for name in batch.schema.names}
            block = (part["length"].as_py(), part["block"].as_py())
            if block != current:
                if current is not None:
                    yield lists()
                current, users = block, part["ids"].values.to_numpy()
                mine = part["factors"].values.to_numpy().reshape(len(users), -1)
                best, ids = np.full((len(users), block[0]), -np.inf, np.float32), np.full((len(users), block[0]), -1, np.int32)
            items = part["item_ids"].values.to_numpy()
            theirs = part["item_factors"].values.to_numpy().reshape(len(items), -1)
            for i in range(0, len(items), CHUNK):
                keep_best(best, ids, mine @ theirs[i:i + CHUNK].T, items[i:i + CHUNK])
    if current is not None:
        yield lists()


def best_items(users: DataFrame, items: DataFrame) -> DataFrame:
    """(uid, iid, score) with at least the ``length`` best-scored items of each user, or all items if there are fewer.

    ``users`` has (id, features, length), ``items`` (id, features); a score is the product of both features.
    """
    mine = _blocks(users, USERS, "length")
    theirs = _blocks(items, ITEMS).select(F.col("ids").alias("item_ids"), F.col("factors").alias("item_factors"))
    mine = mine.repartition(max(1, -(-users.count() // USERS)), "length", "block")
    theirs = theirs.repartition(max(1, -(-items.count() // (ITEMS * ITEM_BLOCKS))))
    return mine.crossJoin(theirs.hint("shuffle_replicate_nl")).mapInArrow(_best_items, "uid int, iid int, score float")


def recommend_articles(reactions: DataFrame, articles: DataFrame, accounts: DataFrame, k: int = 10,
                       rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> DataFrame:
    """(username, rank, article_id, score): up to ``k`` unseen articles per publisher."""
    # Read by both id numberings (twice each) and by training: written once.
    ratings = cut_lineage(
        reactions.where(F.col("vote").isin(LIKE, DISLIKE))
        .join(articles.select("article_id"), "article_id", "left_semi")
        .groupBy("username", "article_id").agg(F.avg("vote").cast("float").alias("rating")), "ratings")
    users = dense_index(ratings, "username", "uid")
    items = dense_index(ratings, "article_id", "iid")
    train = cut_lineage(ratings.join(users, "username").join(items, "article_id")
                        .select("uid", "iid", "rating"), "ratings-indexed")
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="uid", itemCol="iid", ratingCol="rating",
                coldStartStrategy="drop", seed=seed, checkpointInterval=5).fit(train)
    publishers = accounts.where(F.col("role") == "publisher").select("username").join(users, "username")
    seen = train.select("uid", "iid")
    # A publisher's best k + (articles they voted on) scores always hold k unseen
    # articles, or every unseen one. List lengths double from tier to tier, so that heavy
    # voters do not lengthen everyone's list.
    tier = F.ceil(F.log2((F.col("n_seen") + k) / k))
    asked = (publishers.join(seen.groupBy("uid").agg(F.count(F.lit(1)).alias("n_seen")), "uid")
             .select(F.col("uid").alias("id"), (k * F.pow(F.lit(2), tier)).cast("int").alias("length")).distinct())
    asked = cut_lineage(asked.join(model.userFactors, "id"), "recommend-users")
    flat = best_items(asked, cut_lineage(model.itemFactors, "recommend-items"))
    unseen = flat.join(seen, ["uid", "iid"], "left_anti")
    w = Window.partitionBy("uid").orderBy(F.desc("score"), F.asc("iid"))
    top = unseen.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(users, "uid").join(items, "iid")
            .select("username", F.col("rank").cast("int").alias("rank"), "article_id", "score"))
