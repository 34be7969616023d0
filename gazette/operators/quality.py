"""Data-quality checks and clean-ups of the reaction, article and account tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.text import nfc, strip_space
from gazette.operators.views import DISLIKE, LIKE
from gazette.schemas import REACTION_COLUMNS
from gazette.session import cut_lineage

PAIR = ["article_id", "username"]


def dedupe_reactions(reactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per agreeing pair, all rows of pairs whose votes disagree).

    NULL votes equal each other; a pair is in conflict when it holds two or
    more different values counting NULL as a value.
    """
    per_pair = reactions.groupBy(*PAIR).agg(
        F.count_distinct("vote").alias("values"),
        F.max(F.col("vote").isNull()).alias("has_null"),
        F.max("vote").alias("vote"))
    kinds = F.col("values") + F.when(F.col("has_null"), 1).otherwise(0)
    clean = per_pair.where(kinds == 1).select(*REACTION_COLUMNS)
    conflicts = per_pair.where(kinds > 1).select(*PAIR)
    quarantine = reactions.join(conflicts, PAIR, "left_semi").select(*REACTION_COLUMNS)
    return clean, quarantine


def repair_reactions(reactions: DataFrame, vote_history: DataFrame, articles: DataFrame,
                     accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one clear vote per known voter and existing article, all rows of other pairs with the reason).

    Rows that agree decide their pair's vote; where both votes occur, the latest vote in ``vote_history`` does
    (``resolved``). The reason is the first that holds of orphan (no such article), unknown_voter, no_vote and
    unclear. Values other than like and dislike are no votes.
    """
    is_vote = F.col("vote").isin(LIKE, DISLIKE)
    votes = F.when(is_vote, F.col("vote"))
    pairs = cut_lineage(reactions.groupBy(*PAIR).agg(F.min(votes).alias("low"), F.max(votes).alias("high")), "voter-pairs")
    latest = (vote_history.where(is_vote).join(pairs.where("low < high").select(PAIR), PAIR, "left_semi")
              .groupBy(*PAIR).agg(F.max_by("vote", F.struct("voted_at", "vote_id")).alias("latest")))
    judged = (pairs.join(articles.select("article_id", F.lit(True).alias("article_exists")), "article_id", "left")
              .join(accounts.select("username", F.lit(True).alias("account_exists")), "username", "left")
              .join(latest, PAIR, "left"))
    split = F.col("low") < F.col("high")
    reason = (F.when(F.col("article_exists").isNull(), "orphan").when(F.col("account_exists").isNull(), "unknown_voter")
              .when(F.col("low").isNull(), "no_vote").when(split & F.col("latest").isNull(), "unclear"))
    judged = cut_lineage(judged.select(*PAIR, F.when(split, F.col("latest")).otherwise(F.col("low")).cast("int").alias("vote"),
                                       split.alias("resolved"), reason.alias("reason")), "judged-pairs")
    aside = reactions.join(judged.where("reason is not null").select(*PAIR, "reason"), PAIR)
    return judged.where("reason is null").drop("reason"), aside.select(*REACTION_COLUMNS, "reason")


def reaction_anomalies(reactions: DataFrame, articles: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per (pair, issue): repeated, orphan, bad_vote, unknown_voter, with the rows showing it."""
    per_pair = reactions.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.coalesce(F.col("vote").isin(LIKE, DISLIKE), F.lit(False))).alias("bad"))
    ids = articles.select("article_id", F.lit(True).alias("article_exists"))
    names = accounts.select("username", F.lit(True).alias("account_exists"))
    p = per_pair.join(ids, "article_id", "left").join(names, "username", "left")
    cands = F.array(
        F.when(F.col("n") >= 2, F.struct(F.lit("repeated").alias("issue"), F.col("n").cast("bigint").alias("rows"))),
        F.when(F.col("article_exists").isNull(), F.struct(F.lit("orphan").alias("issue"), F.col("n").alias("rows"))),
        F.when(F.col("bad") > 0, F.struct(F.lit("bad_vote").alias("issue"), F.col("bad").cast("bigint").alias("rows"))),
        F.when(F.col("account_exists").isNull(),
               F.struct(F.lit("unknown_voter").alias("issue"), F.col("n").alias("rows"))),
    )
    found = p.select(*PAIR, F.explode(F.filter(cands, lambda x: x.isNotNull())).alias("i"))
    return found.select(*PAIR, F.col("i.issue").alias("issue"), F.col("i.rows").cast("bigint").alias("rows"))


def author_anomalies(articles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Articles whose author is no account byte for byte, with a case-only match if any."""
    orphans = articles.join(accounts.select(F.col("username").alias("author")), "author", "left_anti")
    lowered = accounts.groupBy(F.lower("username").alias("folded")).agg(F.min("username").alias("case_match"))
    return (orphans.withColumn("folded", F.lower("author"))
            .join(lowered, "folded", "left")
            .select("article_id", "author", "case_match"))


def normalized_content(content) -> F.Column:
    """Content in NFC with surrounding white space removed; case kept."""
    return strip_space(nfc(content))


def duplicate_content_articles(articles: DataFrame) -> DataFrame:
    """Articles sharing their normalised content with another article.

    Groups by the SHA-256 of the normalised text, so long texts are not
    shuffled as grouping keys.
    """
    norm = articles.select("article_id", normalized_content(F.col("content")).alias("norm"))
    keyed = norm.where(F.col("norm") != "").select(
        "article_id", F.sha2(F.encode("norm", "UTF-8"), 256).alias("digest"))
    groups = keyed.groupBy("digest").agg(F.min("article_id").alias("group_id"),
                                         F.count(F.lit(1)).alias("group_size")) \
        .where(F.col("group_size") >= 2)
    return keyed.join(groups, "digest").select("article_id", "group_id", "group_size")


# ---- reference SQL (DuckDB dialect) ----

DEDUPE_REACTIONS_SQL = """
SELECT article_id, username, max(vote) AS vote FROM reactions
GROUP BY article_id, username
HAVING count(DISTINCT coalesce(CAST(vote AS VARCHAR), 'null')) = 1
"""

REACTION_ANOMALIES_SQL = """
WITH p AS (
  SELECT article_id, username, count(*) AS n,
         count(*) FILTER (WHERE vote IS NULL OR vote NOT IN (1, -1)) AS bad
  FROM reactions GROUP BY article_id, username)
SELECT article_id, username, 'repeated' AS issue, n AS rows FROM p WHERE n >= 2
UNION ALL
SELECT article_id, username, 'orphan', n FROM p
WHERE NOT EXISTS (SELECT 1 FROM articles a WHERE a.article_id = p.article_id)
UNION ALL
SELECT article_id, username, 'bad_vote', bad FROM p WHERE bad > 0
UNION ALL
SELECT article_id, username, 'unknown_voter', n FROM p
WHERE NOT EXISTS (SELECT 1 FROM accounts c WHERE c.username = p.username)
"""

AUTHOR_ANOMALIES_SQL = """
SELECT a.article_id, a.author,
  (SELECT min(c.username) FROM accounts c WHERE lower(c.username) = lower(a.author)) AS case_match
FROM articles a
WHERE NOT EXISTS (SELECT 1 FROM accounts c WHERE c.username = a.author)
"""
