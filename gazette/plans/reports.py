"""Reports over a judged request log (:class:`gazette.plans.replay.Replay`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.times import epoch_micros, whole_hour
from gazette.operators.views import publisher_feed
from gazette.plans.replay import Replay, status_of

SUCCESS = ("created", "updated", "voted", "deleted")


def hourly_outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Requests per (hour of ts, outcome); ``outcomes`` has ``ts`` and ``outcome``."""
    return (outcomes.groupBy(whole_hour(F.col("ts")).alias("hour"), "outcome")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select("hour", "outcome", status_of(F.col("outcome")).alias("status"), "requests"))


def caller_outcome_summary(replay: Replay) -> DataFrame:
    """Requests per (auth_state, username, outcome); anonymous and invalid callers group by state."""
    return replay.judged.groupBy("auth_state", "username", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def publisher_activity_daily(replay: Replay) -> DataFrame:
    """Successful creates, edits, votes and deletes per (user, calendar day)."""
    done = replay.judged.where(F.col("outcome").isin(*SUCCESS))
    return done.groupBy("username", F.to_date("ts").alias("day")).agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in SUCCESS])


def moderator_actions(replay: Replay) -> DataFrame:
    """Deletions by moderators with whose article it was."""
    return (replay.judged.where((F.col("outcome") == "deleted") & (F.col("role") == "moderator"))
            .select("seq", "ts", F.col("username").alias("moderator"), F.col("target_id").alias("article_id"),
                    F.col("target_author").alias("author"),
                    F.coalesce(F.col("username") == F.col("target_author"), F.lit(False)).alias("own_article")))


def daily_article_engagement(replay: Replay) -> DataFrame:
    """Accepted like and dislike requests per (article, calendar day)."""
    votes = replay.judged.where(F.col("outcome") == "voted")
    return votes.groupBy(F.col("target_id").alias("article_id"), F.to_date("ts").alias("day")).agg(
        F.count_if(F.col("vote") == 1).alias("like_votes"),
        F.count_if(F.col("vote") == -1).alias("dislike_votes"))


def article_lifetimes(replay: Replay) -> DataFrame:
    """Every article live at some point, with its creating and deleting seq."""
    return replay.lifetimes.select("article_id", "author", "born_seq", "died_seq")


def orphaned_votes_after_replay(replay: Replay, final_articles: DataFrame, final_reactions: DataFrame) -> DataFrame:
    """Per missing article after the replay: its leftover vote rows."""
    per_id = final_reactions.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("vote") == 1).alias("likes"),
        F.count_if(F.col("vote") == -1).alias("dislikes")
    ).join(final_articles.select("article_id"), "article_id", "left_anti")
    died = replay.lifetimes.where(F.col("died_seq").isNotNull()).select("article_id", F.lit(True).alias("d"))
    return (per_id.join(died, "article_id", "left")
            .select("article_id", "rows", "likes", "dislikes",
                    F.coalesce("d", F.lit(False)).alias("deleted_in_log")))


def feed_changes(articles: DataFrame, reactions: DataFrame,
                 final_articles: DataFrame, final_reactions: DataFrame) -> DataFrame:
    """How each article's existence, content and counts changed over the replay."""
    before = publisher_feed(articles, reactions).select(
        "article_id", F.col("content").alias("b_content"),
        F.col("likes").alias("before_likes"), F.col("dislikes").alias("before_dislikes"), F.lit(True).alias("b"))
    after = publisher_feed(final_articles, final_reactions).select(
        "article_id", F.col("content").alias("a_content"),
        F.col("likes").alias("after_likes"), F.col("dislikes").alias("after_dislikes"), F.lit(True).alias("a"))
    j = before.join(after, "article_id", "full_outer")
    same = (F.col("b_content") == F.col("a_content")) & (F.col("before_likes") == F.col("after_likes")) \
        & (F.col("before_dislikes") == F.col("after_dislikes"))
    status = (F.when(F.col("b").isNull(), "created").when(F.col("a").isNull(), "deleted")
              .when(same, "same").otherwise("changed"))
    return j.select("article_id", status.alias("status"), "before_likes", "before_dislikes",
                    "after_likes", "after_dislikes")


def vote_flip_rate_daily(replay: Replay) -> DataFrame:
    """Per calendar day: accepted votes split by what they did to the voter's earlier vote.

    ``first_votes`` found no earlier row for the (article, voter) pair,
    ``repeated_votes`` restated the earlier vote, ``flipped_votes`` reversed
    its sign, and ``other_votes`` met an unclear earlier state (several rows
    for the pair, or a stored value other than 1 or -1). A high
    ``flip_rate`` on a day points at vote manipulation or a misbehaving
    client. Partial counts are combined map-side, so a busy day costs no
    single task more than its share of partitions.
    """
    changes = replay.vote_changes()
    prev, new = F.col("previous_vote"), F.col("new_vote")
    first = F.col("prior_rows") == 0
    repeated = F.coalesce(prev == new, F.lit(False))
    flipped = F.coalesce(prev == -new, F.lit(False))
    daily = changes.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("accepted_votes"),
        F.count_if(first).alias("first_votes"),
        F.count_if(repeated).alias("repeated_votes"),
        F.count_if(flipped).alias("flipped_votes"))
    return daily.select(
        "day", "accepted_votes", "first_votes", "repeated_votes", "flipped_votes",
        (F.col("accepted_votes") - F.col("first_votes") - F.col("repeated_votes") - F.col("flipped_votes"))
        .alias("other_votes"),
        (F.col("flipped_votes") / F.col("accepted_votes")).alias("flip_rate"))


LATENCY_QUANTILES = (0.5, 0.9, 0.99)


def request_latency_by_outcome(judged: DataFrame, arrivals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (hour of ts, outcome): how long requests took to reach the log.

    ``arrivals`` has one ``received_at`` per ``seq``. Latency is
    ``received_at - ts`` in seconds (negative when the clocks disagree);
    requests missing either time count in ``requests`` but not in the
    latency columns. Quantiles come from ``percentile_approx``, whose
    sketches merge map-side (rank error at most 1/``accuracy`` of the group),
    so a hot hour is never gathered whole into one task.
    """
    lat = judged.select("seq", "ts", "outcome").join(arrivals.select("seq", "received_at"), "seq", "left")
    secs = (epoch_micros(F.col("received_at")) - epoch_micros(F.col("ts"))) / F.lit(1e6)
    per_hour = lat.groupBy(whole_hour(F.col("ts")).alias("hour"), "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(secs).alias("timed_requests"),
        F.percentile_approx(secs, list(LATENCY_QUANTILES), accuracy).alias("q"),
        F.max(secs).alias("max_seconds"))
    return per_hour.select(
        "hour", "outcome", "requests", "timed_requests",
        *[F.get(F.col("q"), i).alias(f"p{round(p * 100)}_seconds") for i, p in enumerate(LATENCY_QUANTILES)],
        "max_seconds")


def author_role_drift(replay: Replay, accounts: DataFrame) -> DataFrame:
    """Authors without the publisher role whose articles still receive accepted votes or edits.

    Roles are the account table's current ones (``account_roles``: every
    distinct role on the author's account rows, empty when there is none).
    Such authors can no longer publish, yet their articles stay live and
    keep collecting engagement. Activity is aggregated per author before
    the account join, so a very busy author costs one row in the join.
    """
    acts = replay.judged.where(F.col("outcome").isin("voted", "updated")).select(
        "seq", "outcome", F.col("target_id").alias("article_id"), F.col("target_author").alias("author"))
    per_author = acts.groupBy("author").agg(
        F.count_distinct("article_id").alias("articles"),
        F.count_if(F.col("outcome") == "voted").alias("votes_received"),
        F.count_if(F.col("outcome") == "updated").alias("edits_received"),
        F.max("seq").alias("last_seq"))
    roles = accounts.groupBy("username").agg(
        F.array_sort(F.collect_set("role")).alias("account_roles"))
    joined = per_author.join(roles, per_author["author"].eqNullSafe(roles["username"]), "left").select(
        "author", F.coalesce("account_roles", F.array().cast("array<string>")).alias("account_roles"),
        "articles", "votes_received", "edits_received", "last_seq")
    return joined.where(~F.array_contains("account_roles", "publisher"))
