"""What happened to article texts over a judged log: versions, votes on replaced ones, and texts that were never stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.operators.ordered import keyed_prefix
from gazette.operators.views import DISLIKE, LIKE
from gazette.plans.replay import Replay
from gazette.session import cut_lineage


def text_starts(replay: Replay) -> DataFrame:
    """(article_id, version, from_seq, content): each text that an article had in turn, numbered from 1.

    ``from_seq`` is NULL for given texts. An edit that leaves the text as it is starts nothing. The first texts run ahead of
    the edits in one ordered pass, so a much-edited article spreads over several tasks.
    """
    first = replay.lifetimes.select("article_id", F.coalesce("born_seq", F.lit(replay.buckets.low - 1)).alias("seq"),
                                    F.col("born_seq").alias("from_seq"), "content")
    edits = replay.judged.where(F.col("outcome") == "updated").select(
        F.col("target_id").alias("article_id"), "seq", F.col("seq").alias("from_seq"), "content")
    texts = cut_lineage(first.unionByName(edits), "article-texts")
    texts = keyed_prefix(texts, ["article_id"], "seq", replay.buckets, lasts={"before": F.col("content")}, inclusive=False)
    starts = cut_lineage(texts.where(~F.col("content").eqNullSafe(F.col("before"))).drop("before"), "text-starts")
    return keyed_prefix(starts, ["article_id"], "seq", replay.buckets, sums={"version": F.lit(1).cast("bigint")}).select(
        "article_id", "version", "from_seq", "content")


def article_versions(replay: Replay) -> DataFrame:
    """Every text of every article live at some point of the log, with the requests that started and ended it.

    ``ended_by`` is 'updated' or 'deleted'; both it and ``to_seq`` are NULL for current texts.
    """
    starts = cut_lineage(text_starts(replay), "versions")
    next_texts = starts.where("version > 1").select("article_id", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq"),
                                                    F.lit("updated").alias("ended_by"))
    deleted = (starts.groupBy("article_id").agg(F.max("version").alias("version"))
               .join(replay.lifetimes.where("died_seq is not null").select("article_id", F.col("died_seq").alias("to_seq")), "article_id")
               .withColumn("ended_by", F.lit("deleted")))
    return starts.join(next_texts.unionByName(deleted), ["article_id", "version"], "left").select(
        "article_id", "version", "from_seq", "to_seq", "ended_by", "content")


def votes_on_replaced_text(replay: Replay) -> DataFrame:
    """Per rewritten article that is still there: its votes, and those last set before its latest rewrite."""
    rewritten = text_starts(replay).where("version > 1").groupBy("article_id").agg(F.max("from_seq").alias("rewritten_seq"))
    rewritten = cut_lineage(rewritten.join(replay.lifetimes.where("died_seq is null").select("article_id"), "article_id", "left_semi"), "rewritten")
    votes = cut_lineage(replay.compared_reactions().where(F.col("vote").isin(LIKE, DISLIKE)).select("article_id", "vote", "set_seq"), "dated-votes")
    old = F.coalesce(F.col("set_seq") < F.col("rewritten_seq"), F.lit(True))
    counted = votes.join(rewritten, "article_id").groupBy("article_id").agg(
        F.count_if(F.col("vote") == LIKE).alias("likes"), F.count_if(F.col("vote") == DISLIKE).alias("dislikes"),
        F.count_if((F.col("vote") == LIKE) & old).alias("old_likes"), F.count_if((F.col("vote") == DISLIKE) & old).alias("old_dislikes"))
    return rewritten.join(counted, "article_id", "left").fillna(0, ["likes", "dislikes", "old_likes", "old_dislikes"])


def lost_submissions(replay: Replay) -> DataFrame:
    """Texts that were sent to be stored but were not, and that equal no text ever stored, whoever wrote it.

    Texts are compared by their SHA-256, so only digests of the stored ones move.
    """
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    done = F.col("outcome").isin("created", "updated")
    sent = replay.judged.where(F.col("method").isin("POST", "PUT") & (F.col("content") != "") & ~done)
    stored = replay.articles.select(digest).unionByName(replay.judged.where(done).select(digest)).distinct()
    return sent.select("seq", "ts", "method", "username", "outcome", "article_id", "content", digest).join(stored, "digest", "left_anti").drop("digest")
