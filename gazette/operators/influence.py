"""Who likes whose articles: pairs that trade likes, and authors ranked by the influence of those who like them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.operators.views import LIKE
from gazette.session import cut_lineage

#: Share of influence that is passed on through likes; the rest is dealt out evenly.
PASSED_ON = 0.85
TOLERANCE = 0.0005


def likes_between(articles: DataFrame, reactions: DataFrame) -> DataFrame:
    """(liker, author, articles): how many of an author's articles someone else likes; repeated rows count once."""
    likes = cut_lineage(reactions.where(F.col("vote") == LIKE).select("article_id", F.col("username").alias("liker")).distinct(), "likes")
    return (likes.join(articles.select("article_id", "author").hint("merge"), "article_id").groupBy("liker", "author")
            .agg(F.count("*").alias("articles")))


def reciprocal_likers(articles: DataFrame, reactions: DataFrame) -> DataFrame:
    """Pairs of people who like each other's articles, with how many each way.

    Both directions of a pair meet under one key, so articles with many voters are never paired with themselves.
    """
    a_likes = F.col("liker") < F.col("author")
    return (likes_between(articles, reactions).where("liker <> author")
            .groupBy(F.least("liker", "author").alias("user_a"), F.greatest("liker", "author").alias("user_b"))
            .agg(F.sum(F.when(a_likes, F.col("articles")).otherwise(0)).alias("likes_a_to_b"),
                 F.sum(F.when(~a_likes, F.col("articles")).otherwise(0)).alias("likes_b_to_a"))
            .where("likes_a_to_b > 0 and likes_b_to_a > 0"))


def author_influence(articles: DataFrame, reactions: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(username, influence, likers) for every author and everyone who likes an article; influence sums to 1.

    Everyone passes on ``PASSED_ON`` of their influence to the authors that they like, in proportion to the articles liked; the rest, and
    all of those who like nobody else, goes to everyone alike. Up to a factor, this is 1 for each person plus what arrives
    over 1, 2, 3, ... likes in a row. Each round adds one more step. The next steps shrink at least as fast as
    the slowest-shrinking person's last one, and at most as fast as the fastest's, which bounds what is still
    missing from both sides. Rounds end when these bounds lie within ``tolerance`` of the result for everyone.
    Joins are by merging: as broadcasts, the people would pass through the driver in every round.
    """
    between = cut_lineage(likes_between(articles, reactions), "likes-between")
    links = between.where("liker <> author")
    given = links.groupBy("liker").agg(F.sum("articles").alias("given"))
    # Only steps that can go on matter to later rounds: those of people whom someone likes.
    links = cut_lineage(links.join(given.hint("merge"), "liker").select("liker", "author", (PASSED_ON * F.col("articles") / F.col("given")).alias("share")), "links")
    liked = links.groupBy("author").agg(F.count("*").alias("likers"), F.sum("share").alias("step"))
    state = cut_lineage(liked.select(F.col("author").alias("username"), "likers", (1 + F.col("step")).alias("total"), "step",
                                     F.col("step").alias("ratio")), "influence")
    inner = cut_lineage(links.join(state.select(F.col("username").alias("liker")).hint("merge"), "liker", "left_semi"), "inner-links")
    rounds = 0
    while True:
        rounds += 1
        bounds = state.agg(F.max("ratio").alias("high"), F.min("ratio").alias("low"), F.sum("step").alias("left")).first()
        # In the first round people whom nobody likes, who have no row here, shrink to nothing.
        high, low = bounds["high"] or 0.0, (bounds["low"] or 0.0) if rounds > 1 else 0.0
        most = F.lit((bounds["left"] or 0.0) * PASSED_ON / (1 - PASSED_ON))
        if high < 1:
            most = F.least(most, F.col("step") * high / (1 - high))
        least = F.least(F.col("step") * low / (1 - low), most)
        middle = F.col("total") + (most + least) / 2
        worst = state.agg(F.max((most - least) / 2 / F.col("total"))).first()[0] or 0.0
        if worst <= tolerance:
            break
        arrived = (inner.join(state.select(F.col("username").alias("liker"), "step").hint("merge"), "liker").groupBy(F.col("author").alias("username"))
                   .agg(F.sum(F.col("share") * F.col("step")).alias("next")))
        after = state.join(arrived.hint("merge"), "username", "left").withColumn("next", F.coalesce("next", F.lit(0.0)))
        state = cut_lineage(after.select("username", "likers", (F.col("total") + F.col("next")).alias("total"), F.col("next").alias("step"),
                                         F.when(F.col("step") > 0, F.col("next") / F.col("step")).alias("ratio")), "influence")
    people = articles.select(F.col("author").alias("username")).unionByName(between.select(F.col("liker").alias("username"))).where("username is not null").distinct()
    ranked = cut_lineage(people.join(state.select("username", "likers", middle.alias("total")).hint("merge"), "username", "left").fillna(1.0, ["total"]).fillna(0, ["likers"]), "ranked")
    everyone = ranked.agg(F.sum("total")).first()[0]
    return ranked.select("username", (F.col("total") / F.lit(everyone)).alias("influence"), "likers")


# ---- reference SQL (DuckDB dialect) ----

RECIPROCAL_LIKERS_SQL = """
WITH w AS (SELECT username AS u, author AS v, count(DISTINCT article_id) AS n
           FROM reactions JOIN articles USING (article_id) WHERE vote = 1 AND username <> author GROUP BY ALL)
SELECT a.u AS user_a, a.v AS user_b, a.n AS likes_a_to_b, b.n AS likes_b_to_a
FROM w a JOIN w b ON a.u = b.v AND a.v = b.u WHERE a.u < a.v
"""
