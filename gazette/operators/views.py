"""Role-scoped engagement views.

Anonymous callers see articles only, publishers see like and dislike counts,
moderators also see who voted. Votes are aggregated before they meet the
article table, so article text never travels through the aggregation, and
each view scans the reaction table once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.schemas import ARTICLE_COLUMNS

LIKE = 1
DISLIKE = -1

PUBLIC_COLUMNS = list(ARTICLE_COLUMNS)
PUBLISHER_COLUMNS = PUBLIC_COLUMNS + ["likes", "dislikes"]
MODERATOR_COLUMNS = PUBLISHER_COLUMNS + ["disliked_by", "liked_by"]


def restrict_ids(df: DataFrame, ids: DataFrame | Iterable[int] | None, key: str = "article_id") -> DataFrame:
    """Keep rows whose ``key`` is among ``ids``.

    A Python collection becomes an ``IN`` filter that reaches the Parquet
    scan; a DataFrame of ids becomes a left-semi join, so any number of ids is
    handled without passing through the driver.
    """
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        id_col = ids.columns[0]
        return df.join(ids.select(F.col(id_col).cast("bigint").alias(key)), key, "left_semi")
    return df.where(F.col(key).isin([int(i) for i in ids]))


def _votes_on(reactions: DataFrame, ids: DataFrame | Iterable[int] | None) -> DataFrame:
    """Votes from which those on ``ids`` are counted.

    A table of ids meets the counts, not the votes: a join by article would bring all votes
    on a very popular one into one task.
    """
    return reactions if isinstance(ids, DataFrame) else restrict_ids(reactions, ids)


def _sorted_names(names: Column) -> Column:
    """Sorted, comma-joined names; NULL when the list is empty."""
    arr = F.array_sort(names)
    return F.when(F.size(arr) > 0, F.array_join(arr, ","))


def vote_counts(reactions: DataFrame) -> DataFrame:
    """Likes and dislikes per article id of ``reactions``, orphans included.

    Rows are counted, not users; votes other than 1 and -1 count nowhere.
    """
    return reactions.groupBy("article_id").agg(
        F.count_if(F.col("vote") == LIKE).alias("likes"),
        F.count_if(F.col("vote") == DISLIKE).alias("dislikes"),
    )


def voter_counts_and_lists(reactions: DataFrame, with_counts: bool = True) -> DataFrame:
    """Per article id: counts and the sorted distinct likers and dislikers.

    Two-level aggregation: first by (article, vote, user), which spreads a
    very popular article over many tasks and removes repeated rows, then by
    article, which only sees one row per distinct voter and vote.
    """
    per_voter = (reactions.where(F.col("vote").isin(LIKE, DISLIKE))
                 .groupBy("article_id", "vote", "username").agg(F.count(F.lit(1)).alias("n")))
    aggs = []
    if with_counts:
        aggs += [F.sum(F.when(F.col("vote") == LIKE, F.col("n")).otherwise(0)).alias("likes"),
                 F.sum(F.when(F.col("vote") == DISLIKE, F.col("n")).otherwise(0)).alias("dislikes")]
    aggs += [_sorted_names(F.collect_list(F.when(F.col("vote") == DISLIKE, F.col("username")))).alias("disliked_by"),
             _sorted_names(F.collect_list(F.when(F.col("vote") == LIKE, F.col("username")))).alias("liked_by")]
    return per_voter.groupBy("article_id").agg(*aggs)


def voter_lists(reactions: DataFrame) -> DataFrame:
    """One row per distinct article id of ``reactions`` with its sorted voter lists."""
    ids = reactions.select("article_id").distinct()
    lists = voter_counts_and_lists(reactions, with_counts=False)
    return ids.join(lists, "article_id", "left").select("article_id", "liked_by", "disliked_by")


def public_feed(articles: DataFrame) -> DataFrame:
    """The anonymous list view: every article, no vote data."""
    return articles.select(*PUBLIC_COLUMNS)


def public_detail(articles: DataFrame, ids) -> DataFrame:
    """The anonymous detail view for chosen ids; unknown ids give no row."""
    return restrict_ids(public_feed(articles), ids)


def article_vote_counts(articles: DataFrame, reactions: DataFrame) -> DataFrame:
    """Like and dislike counts for every article, 0 (never NULL) without votes."""
    counts = vote_counts(reactions.where(F.col("vote").isin(LIKE, DISLIKE)))
    return (articles.select("article_id").join(counts, "article_id", "left")
            .select("article_id",
                    F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes"),
                    F.coalesce("dislikes", F.lit(0)).cast("bigint").alias("dislikes")))


def publisher_feed(articles: DataFrame, reactions: DataFrame) -> DataFrame:
    """The publisher list view: every article (any author) with its counts."""
    counts = vote_counts(reactions.where(F.col("vote").isin(LIKE, DISLIKE)))
    return (articles.join(counts, "article_id", "left")
            .select(*PUBLIC_COLUMNS,
                    F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes"),
                    F.coalesce("dislikes", F.lit(0)).cast("bigint").alias("dislikes")))


def publisher_detail(articles: DataFrame, reactions: DataFrame, ids) -> DataFrame:
    """The publisher view for chosen ids."""
    return publisher_feed(restrict_ids(articles, ids), _votes_on(reactions, ids))


def moderator_feed(articles: DataFrame, reactions: DataFrame) -> DataFrame:
    """The moderator list view: every article, counts, and sorted voter names."""
    agg = voter_counts_and_lists(reactions)
    return (articles.join(agg, "article_id", "left")
            .select(*PUBLIC_COLUMNS,
                    F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes"),
                    F.coalesce("dislikes", F.lit(0)).cast("bigint").alias("dislikes"),
                    "disliked_by", "liked_by"))


def moderator_detail(articles: DataFrame, reactions: DataFrame, ids) -> DataFrame:
    """The moderator view for chosen ids."""
    return moderator_feed(restrict_ids(articles, ids), _votes_on(reactions, ids))


def view_for_role(articles: DataFrame, reactions: DataFrame, role: str | None, ids=None) -> DataFrame:
    """The list (``ids`` None) or detail view that ``role`` may see.

    ``None`` is the anonymous caller. Roles compare exactly; any other role
    gets the publisher's columns and no rows. Columns a role may not see are
    absent, and rows are never filtered by author.
    """
    if role is None:
        return public_feed(articles) if ids is None else public_detail(articles, ids)
    if role == "moderator":
        return moderator_feed(articles, reactions) if ids is None else moderator_detail(articles, reactions, ids)
    view = publisher_feed(articles, reactions) if ids is None else publisher_detail(articles, reactions, ids)
    return view if role == "publisher" else view.where(F.lit(False))


# ---- reference SQL (DuckDB dialect) over tables named articles, reactions, raw_requests ----
# Written with correlated subqueries, deliberately unlike the DataFrame plans above.

LOG_IDS_SQL = r"""
SELECT DISTINCT TRY_CAST(t AS BIGINT) AS article_id
FROM (SELECT regexp_replace(params['id'], '^\s+|\s+$', '', 'g') AS t FROM raw_requests)
WHERE regexp_matches(t, '^[+-]?[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL
"""

PUBLIC_FEED_SQL = "SELECT article_id, published_at, content, author FROM articles"

PUBLIC_DETAIL_SQL = f"""
SELECT article_id, published_at, content, author FROM articles
WHERE article_id IN ({LOG_IDS_SQL})
"""

VOTE_COUNTS_SQL = """
SELECT article_id, CAST(count(*) FILTER (WHERE vote = 1) AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE vote = -1) AS BIGINT) AS dislikes
FROM reactions GROUP BY article_id
"""

VOTER_LISTS_SQL = """
SELECT ids.article_id,
  (SELECT string_agg(DISTINCT r.username, ',' ORDER BY r.username)
     FROM reactions r WHERE r.article_id = ids.article_id AND r.vote = 1) AS liked_by,
  (SELECT string_agg(DISTINCT r.username, ',' ORDER BY r.username)
     FROM reactions r WHERE r.article_id = ids.article_id AND r.vote = -1) AS disliked_by
FROM (SELECT DISTINCT article_id FROM reactions) ids
"""
