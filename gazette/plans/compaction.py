"""A shorter request log that leads to the same tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.plans.replay import Replay
from gazette.plans.requests import distinct_log

PAIR = ["article_id", "username"]


def compact_log(raw_requests: DataFrame, replay: Replay) -> DataFrame:
    """The requests that still shape the tables after ``replay``, one unchanged row each.

    These are all creates and deletes (they decide ids and what is live), the last edit of each live article, and the
    last vote of each voter on an article. Where the given reactions repeat a pair, each vote adds a
    row, so all of its votes stay. Votes outlive their article.
    """
    done = replay.judged.select("seq", "outcome", F.col("target_id").alias("article_id"), "username")
    live = replay.lifetimes.where("died_seq is null").select("article_id")
    edits = done.where("outcome = 'updated'").groupBy("article_id").agg(F.max("seq").alias("seq")).join(live, "article_id", "left_semi")
    votes = done.where("outcome = 'voted'")
    repeated = replay.reactions.groupBy(*PAIR).count().where("count > 1").select(PAIR)
    kept = [done.where("outcome in ('created', 'deleted')"), edits, votes.groupBy(*PAIR).agg(F.max("seq").alias("seq")),
            votes.join(repeated, PAIR, "left_semi")]
    seqs = kept[0].select("seq")
    for more in kept[1:]:
        seqs = seqs.unionByName(more.select("seq"))
    return distinct_log(raw_requests).join(seqs, "seq", "left_semi").select(raw_requests.columns)
