"""Key lookups and joins between requests, articles and reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.operators.views import DISLIKE, LIKE
from gazette.schemas import ARTICLE_COLUMNS, REACTION_COLUMNS


def articles_with_reactions(articles: DataFrame, reactions: DataFrame) -> DataFrame:
    """Each article paired with each of its reaction rows; vote-less articles once with NULLs."""
    return articles.join(reactions, "article_id", "left").select(*ARTICLE_COLUMNS, "username", "vote")


def live_reactions(reactions: DataFrame, articles: DataFrame) -> DataFrame:
    """Reaction rows whose article exists; orphans are dropped, repeats kept."""
    return reactions.join(articles.select("article_id"), "article_id", "left_semi").select(*REACTION_COLUMNS)


def check_targets(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Requests that name an article, flagged by whether it exists in ``articles``."""
    named = requests.where(F.col("has_id")).select("seq", "article_id")
    ids = articles.select("article_id", F.lit(True).alias("found"))
    return (named.join(ids, "article_id", "left")
            .select("seq", "article_id", F.coalesce("found", F.lit(False)).alias("found")))


def owned_by_caller(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Valid edit and delete requests whose caller is the target article's author."""
    cmds = requests.where(F.col("method").isin("PUT", "DELETE") & (F.col("auth_state") == "valid")
                          & F.col("article_id").isNotNull())
    owners = articles.select("article_id", F.col("author").alias("username"))
    return cmds.join(owners, ["article_id", "username"], "left_semi").select("seq", "method", "article_id", "username")


def current_votes(commands: DataFrame, reactions: DataFrame) -> DataFrame:
    """For each (article_id, username) of ``commands``: existing rows and, if exactly one, its vote."""
    pairs = commands.select("article_id", "username").distinct()
    given = reactions.groupBy("article_id", "username").agg(
        F.count(F.lit(1)).alias("existing_rows"), F.any_value("vote").alias("one_vote"))
    joined = pairs.alias("p").join(
        given.alias("g"),
        (F.col("p.article_id") == F.col("g.article_id")) & F.col("p.username").eqNullSafe(F.col("g.username")),
        "left")
    rows = F.coalesce("g.existing_rows", F.lit(0)).cast("bigint")
    return joined.select("p.article_id", "p.username", rows.alias("existing_rows"),
                         F.when(rows == 1, F.col("g.one_vote")).cast("int").alias("existing_vote"))


def voters_of_articles(articles: DataFrame, reactions: DataFrame) -> DataFrame:
    """One row for each article, voter and vote; repeated rows count once, however popular the article."""
    votes = reactions.where(F.col("vote").isin(LIKE, DISLIKE)).select("article_id", "username", "vote").distinct()
    return votes.join(articles.select("article_id"), "article_id", "left_semi")


# ---- reference SQL (DuckDB dialect) ----

ARTICLES_WITH_REACTIONS_SQL = """
SELECT a.article_id, a.published_at, a.content, a.author, r.username, r.vote
FROM articles a LEFT JOIN reactions r ON r.article_id = a.article_id
"""

LIVE_REACTIONS_SQL = """
SELECT r.article_id, r.username, r.vote FROM reactions r
WHERE EXISTS (SELECT 1 FROM articles a WHERE a.article_id = r.article_id)
"""

# The decoded target id of a logged request, in DuckDB.
PARSED_ID_SQL = r"""CASE WHEN regexp_matches(regexp_replace(params['id'], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
 THEN TRY_CAST(regexp_replace(params['id'], '^\s+|\s+$', '', 'g') AS BIGINT) END"""

CHECK_TARGETS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, {PARSED_ID_SQL} AS article_id FROM raw_requests
           WHERE coalesce(map_contains(params, 'id'), false))
SELECT seq, article_id,
       coalesce(EXISTS (SELECT 1 FROM articles a WHERE a.article_id = r.article_id), false) AS found
FROM r
"""

VOTERS_OF_ARTICLES_SQL = """
SELECT DISTINCT article_id, username, vote FROM reactions
WHERE vote IN (1, -1) AND article_id IN (SELECT article_id FROM articles)
"""
