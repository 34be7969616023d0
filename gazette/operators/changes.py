"""Permission-checked bulk changes judged against the given tables.

Each function applies one kind of command from a decoded request log to a
table and returns the new table. Commands are judged against the given
table only (not against the state at their position in the log); a log
mixing kinds goes through :mod:`gazette.plans.replay`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.requests import vote_from_flags
from gazette.operators.ordered import SeqBuckets, dense_rank_by
from gazette.functions.times import whole_second
from gazette.schemas import ARTICLE_COLUMNS, REACTION_COLUMNS
from gazette.session import cut_lineage


def _valid_role(role: str) -> Column:
    return (F.col("auth_state") == "valid") & F.coalesce(F.col("role") == role, F.lit(False))


def publish_commands(requests: DataFrame) -> DataFrame:
    """Accepted creates: method POST, a valid publisher token, non-NULL content."""
    return requests.where((F.col("method") == "POST") & _valid_role("publisher") & F.col("content").isNotNull())


def publish_articles(articles: DataFrame, requests: DataFrame, high_water: int,
                     buckets: SeqBuckets | None = None) -> DataFrame:
    """Given articles plus one new article per accepted create, ids above ``high_water``."""
    cmds = dense_rank_by(publish_commands(requests).select("seq", "ts", "username", "content"),
                         "seq", "rank", buckets)
    new = cmds.select((F.lit(high_water) + F.col("rank")).alias("article_id"),
                      whole_second(F.col("ts")).alias("published_at"), "content",
                      F.col("username").alias("author"))
    return articles.select(*ARTICLE_COLUMNS).unionByName(new)


def edit_commands(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Accepted edits: PUT by a valid publisher who authored the given article, content not NULL or ''."""
    cmds = requests.where((F.col("method") == "PUT") & _valid_role("publisher")
                          & F.col("content").isNotNull() & (F.col("content") != ""))
    owners = articles.select("article_id", F.col("author").alias("username"))
    return cmds.join(owners, ["article_id", "username"], "left_semi")


def edit_articles(articles: DataFrame, requests: DataFrame) -> DataFrame:
    """Given articles with the content of their latest accepted edit."""
    latest = edit_commands(requests, articles).groupBy("article_id").agg(
        F.max_by("content", "seq").alias("new_content"))
    return (articles.join(latest, "article_id", "left")
            .select("article_id", "published_at", F.coalesce("new_content", "content").alias("content"), "author"))


def vote_commands(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Accepted votes on given articles: PATCH by a valid publisher with exactly one flag."""
    vote = vote_from_flags(F.col("has_like"), F.col("has_dislike"))
    cmds = requests.where((F.col("method") == "PATCH") & _valid_role("publisher") & vote.isNotNull()) \
        .withColumn("vote", vote)
    return cmds.join(articles.select("article_id"), "article_id", "left_semi") \
        .select("seq", "article_id", "username", "vote")


def upsert_votes(reactions: DataFrame, articles: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge accepted votes into ``reactions``.

    Per pair, in seq order: a pair with exactly one row has it updated,
    otherwise a row is added. So pairs with no or one given row end with one
    row holding the last vote; pairs with two or more keep them and gain one
    row per vote. Untouched rows stay as given.
    """
    # The accepted commands feed two branches; materialise that (small) set once.
    cmds = cut_lineage(vote_commands(requests, articles), "vote-commands")
    last = cmds.groupBy("article_id", "username").agg(F.max_by("vote", "seq").alias("last_vote"))
    given = reactions.groupBy("article_id", "username").agg(F.count(F.lit(1)).alias("given_rows"))
    on = ["article_id", "username"]
    touched = last.join(given, on, "left").withColumn("given_rows", F.coalesce("given_rows", F.lit(0)))
    replaced = touched.where(F.col("given_rows") <= 1)
    keep = reactions.join(replaced.select(*on), on, "left_anti")
    singles = replaced.select(*on, F.col("last_vote").alias("vote"))
    added = cmds.join(touched.where(F.col("given_rows") >= 2).select(*on), on, "left_semi").select(*on, "vote")
    return keep.select(*REACTION_COLUMNS).unionByName(singles).unionByName(added)


def moderator_delete(articles: DataFrame, requests: DataFrame) -> DataFrame:
    """Given articles minus those named by a valid moderator's DELETE."""
    cmds = requests.where((F.col("method") == "DELETE") & _valid_role("moderator")
                          & F.col("article_id").isNotNull()).select("article_id")
    return articles.join(cmds, "article_id", "left_anti").select(*ARTICLE_COLUMNS)


def owner_delete(articles: DataFrame, requests: DataFrame) -> DataFrame:
    """Given articles minus those a valid publisher deleted and authored (byte-exact)."""
    cmds = requests.where((F.col("method") == "DELETE") & _valid_role("publisher")
                          & F.col("article_id").isNotNull()).select("article_id", F.col("username").alias("author"))
    return articles.join(cmds, ["article_id", "author"], "left_anti").select(*ARTICLE_COLUMNS)
