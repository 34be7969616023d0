"""Votes by time, from the stored history and the log together: early traction of articles and bursts of new voters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.times import whole_hour, whole_second
from gazette.operators.views import DISLIKE, LIKE
from gazette.plans.replay import Replay
from gazette.session import cut_lineage

#: Column suffix -> hours from publication.
SPANS = {"hour": 1, "day": 24, "week": 7 * 24}


def dated_votes(replay: Replay, vote_history: DataFrame) -> DataFrame:
    """(article_id, username, vote, voted_at) of every vote before and in the log."""
    columns = ["article_id", "username", "vote", "voted_at"]
    return vote_history.select(columns).unionByName(replay.accepted_votes().withColumnRenamed("ts", "voted_at").select(columns))


def engagement_velocity(replay: Replay, vote_history: DataFrame) -> DataFrame:
    """Likes and dislikes of every article in its first hour, day and week, each span including the shorter ones.

    Publication times are whole seconds, so votes are first counted by article and second: a very
    popular article meets its publication time with no more rows than seconds have passed. ``complete``: the log covers the whole week.
    """
    counts = (dated_votes(replay, vote_history).groupBy("article_id", whole_second(F.col("voted_at")).alias("at"))
              .agg(F.count_if(F.col("vote") == LIKE).alias("likes"), F.count_if(F.col("vote") == DISLIKE).alias("dislikes")))
    within = {name: (F.col("at") >= F.col("published_at")) & (F.col("at") < F.col("published_at") + F.make_dt_interval(hours=F.lit(hours)))
              for name, hours in SPANS.items()}
    early = (cut_lineage(counts, "votes-by-second").join(replay.lifetimes.select("article_id", "published_at"), "article_id")
             .where(within["week"]).groupBy("article_id")
             .agg(*[F.sum(F.when(inside, F.col(side)).otherwise(0)).alias(f"{side}_{name}") for name, inside in within.items() for side in ("likes", "dislikes")]))
    end = F.lit(replay.judged.agg(F.max("ts")).first()[0]).cast("timestamp_ntz")
    names = [f"{side}_{name}" for name in SPANS for side in ("likes", "dislikes")]
    week_over = F.coalesce(end >= F.col("published_at") + F.make_dt_interval(hours=F.lit(SPANS["week"])), F.lit(False))
    return (replay.lifetimes.select("article_id", "published_at").join(early, "article_id", "left").fillna(0, names)
            .select("article_id", "published_at", *names, week_over.alias("complete")))


def vote_bursts(replay: Replay, vote_history: DataFrame) -> DataFrame:
    """(article_id, hour) in which people voted on the article in the first hour that they ever voted, with how many did.

    Votes are first counted by article, hour and voter; these counts meet each voter's first hour under
    voter and hour, so neither a popular article nor a busy voter is gathered.
    """
    by_voter = cut_lineage(dated_votes(replay, vote_history).groupBy("article_id", whole_hour(F.col("voted_at")).alias("hour"), "username")
                           .agg(F.count("*").alias("votes"), F.count_if(F.col("vote") == LIKE).alias("likes"),
                                F.count_if(F.col("vote") == DISLIKE).alias("dislikes")), "votes-by-voter")
    first = by_voter.groupBy("username").agg(F.min("hour").alias("hour")).withColumn("is_new", F.lit(True))
    marked = by_voter.join(first, ["username", "hour"], "left")
    new = lambda column: F.sum(F.when(F.col("is_new"), F.col(column)).otherwise(0))
    return (marked.groupBy("article_id", "hour")
            .agg(F.count("is_new").alias("new_voters"), new("likes").alias("new_likes"), new("dislikes").alias("new_dislikes"), F.sum("votes").alias("all_votes"))
            .where("new_voters > 0"))


def voter_retention(replay: Replay, vote_history: DataFrame) -> DataFrame:
    """For the voters whose first vote fell in ``cohort_week``, how many voted again in each later week.

    Weeks start on Monday. Every cohort has a row for each week up to the last vote of all. Votes are cut down to
    one row per voter and week first, so what is held of a voter is bounded by the number of weeks.
    """
    week = F.trunc(F.col("voted_at").cast("date"), "week")
    voted = dated_votes(replay, vote_history).select("username", week.alias("week")).distinct()
    voters = cut_lineage(voted.groupBy("username").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks")), "voter-weeks")
    later = lambda end: (F.datediff(end, F.col("cohort_week")) / 7).cast("int")
    active = (voters.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", later(F.col("week")).alias("weeks_later"))
              .agg(F.count("*").alias("active")))
    last = voters.agg(F.max(F.array_max("weeks"))).first()[0]
    cohorts = voters.groupBy("cohort_week").agg(F.count("*").alias("voters"))
    weeks = cohorts.select("cohort_week", F.explode(F.sequence(F.lit(0), later(F.lit(last).cast("date")))).alias("weeks_later"), "voters")
    return (weeks.join(active, ["cohort_week", "weeks_later"], "left").fillna(0, ["active"])
            .select("cohort_week", "weeks_later", "voters", "active"))
