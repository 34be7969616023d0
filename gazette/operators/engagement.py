"""Engagement aggregates per author, voter and article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.operators.views import DISLIKE, LIKE, article_vote_counts


def author_engagement(articles: DataFrame, reactions: DataFrame) -> DataFrame:
    """Per author: article count, likes and dislikes received, distinct voters.

    Counts come from per-article aggregates; voters from distinct
    (article, voter) pairs joined to the article's author, then distinct
    (author, voter).
    """
    counts = article_vote_counts(articles, reactions)
    per_author = (articles.select("article_id", "author").join(counts, "article_id")
                  .groupBy("author").agg(F.count(F.lit(1)).alias("articles"),
                                         F.sum("likes").cast("bigint").alias("likes"),
                                         F.sum("dislikes").cast("bigint").alias("dislikes")))
    pairs = reactions.where(F.col("vote").isin(LIKE, DISLIKE)).select("article_id", "username").distinct()
    voters = (pairs.join(articles.select("article_id", "author"), "article_id")
              .select("author", "username").distinct()
              .groupBy("author").agg(F.count(F.lit(1)).alias("voters")))
    return (per_author.join(voters, "author", "left")
            .select("author", "articles", "likes", "dislikes",
                    F.coalesce("voters", F.lit(0)).cast("bigint").alias("voters")))


def voter_activity(reactions: DataFrame, articles: DataFrame) -> DataFrame:
    """Per voter: likes and dislikes given, distinct articles, rows on missing articles.

    Rows are first combined per (voter, article), so the join to the article
    ids carries one row per pair, not per vote.
    """
    per_pair = reactions.groupBy("username", "article_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("vote") == LIKE).alias("n_like"),
        F.count_if(F.col("vote") == DISLIKE).alias("n_dislike"))
    ids = articles.select("article_id", F.lit(True).alias("exists"))
    joined = per_pair.join(ids, "article_id", "left")
    return joined.groupBy("username").agg(
        F.sum("n_like").cast("bigint").alias("likes_given"),
        F.sum("n_dislike").cast("bigint").alias("dislikes_given"),
        F.count(F.lit(1)).alias("articles"),
        F.sum(F.when(F.col("exists").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("orphan_rows"))


def self_votes(articles: DataFrame, reactions: DataFrame) -> DataFrame:
    """Reaction rows where the voter is the article's author (byte-exact).

    The join key is (article, name), so a very popular article spreads over
    many tasks.
    """
    own = reactions.join(articles.select("article_id", F.col("author").alias("username")),
                         ["article_id", "username"])
    return own.groupBy("article_id", "username").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("vote") == LIKE).alias("like_rows"),
        F.count_if(F.col("vote") == DISLIKE).alias("dislike_rows"))


# ---- reference SQL (DuckDB dialect) ----

AUTHOR_ENGAGEMENT_SQL = """
SELECT au.author,
  (SELECT count(*) FROM articles a WHERE a.author = au.author) AS articles,
  (SELECT count(*) FROM reactions r JOIN articles a ON a.article_id = r.article_id
    WHERE a.author = au.author AND r.vote = 1) AS likes,
  (SELECT count(*) FROM reactions r JOIN articles a ON a.article_id = r.article_id
    WHERE a.author = au.author AND r.vote = -1) AS dislikes,
  (SELECT count(DISTINCT r.username) FROM reactions r JOIN articles a ON a.article_id = r.article_id
    WHERE a.author = au.author AND r.vote IN (1, -1)) AS voters
FROM (SELECT DISTINCT author FROM articles) au
"""

VOTER_ACTIVITY_SQL = """
SELECT u.username,
  (SELECT count(*) FROM reactions r WHERE r.username = u.username AND r.vote = 1) AS likes_given,
  (SELECT count(*) FROM reactions r WHERE r.username = u.username AND r.vote = -1) AS dislikes_given,
  (SELECT count(DISTINCT r.article_id) FROM reactions r WHERE r.username = u.username) AS articles,
  (SELECT count(*) FROM reactions r WHERE r.username = u.username
     AND r.article_id NOT IN (SELECT article_id FROM articles)) AS orphan_rows
FROM (SELECT DISTINCT username FROM reactions) u
"""

SELF_VOTES_SQL = """
SELECT r.article_id, r.username, count(*) AS rows,
       CAST(count(*) FILTER (WHERE r.vote = 1) AS BIGINT) AS like_rows,
       CAST(count(*) FILTER (WHERE r.vote = -1) AS BIGINT) AS dislike_rows
FROM reactions r JOIN articles a ON a.article_id = r.article_id AND a.author = r.username
GROUP BY r.article_id, r.username
"""
