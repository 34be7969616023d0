"""Undo what hijacked accounts did during the log, and nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.operators.views import article_vote_counts
from gazette.plans.replay import Replay, judge_log
from gazette.schemas import REQUEST_COLUMNS
from gazette.session import cut_lineage


def busiest_deleter(replay: Replay) -> list[str]:
    """The name with the most accepted deletes (the smallest of equal ones), if any."""
    counts = replay.judged.where("outcome = 'deleted' and username is not null").groupBy("username").count()
    return [r["username"] for r in counts.orderBy(F.desc("count"), "username").limit(1).collect()]


def without_accounts(replay: Replay, names: list[str]) -> Replay:
    """The stored judged log of ``replay`` judged anew without the valid requests of ``names``.

    What others did is judged by what they would have found. Every create keeps the id it was given, as
    people may have stored it; ids of undone creates stay unused.
    """
    undone = F.coalesce((F.col("auth_state") == "valid") & F.col("username").isin(names), F.lit(False))
    issued = replay.judged.where("outcome = 'created'").select("seq", F.col("target_id").alias("new_id"))
    return judge_log(replay.judged.select(*REQUEST_COLUMNS).where(~undone), replay.articles, replay.high_water, replay.reactions,
                     issued=issued, stored=True)


def changed_articles(restored: tuple[DataFrame, DataFrame], current: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Articles that differ between two pairs of (articles, reactions), with their restored text and counts.

    ``change`` is restored (only in the first pair), removed (only in the second) or changed.
    Texts are compared by their SHA-256; only those of articles that differ are fetched.
    """
    digest = F.unhex(F.sha2("content", 256)).alias("digest")

    def shown(tables: tuple[DataFrame, DataFrame], name: str) -> DataFrame:
        articles, reactions = tables
        counts = article_vote_counts(articles, reactions).select("article_id", "likes", "dislikes")
        rows = cut_lineage(articles.select("article_id", digest).join(counts, "article_id"), "shown")
        return rows.select("article_id", F.struct("digest", "likes", "dislikes").alias(name))

    both = shown(restored, "new").join(shown(current, "old"), "article_id", "full").where(~F.col("new").eqNullSafe(F.col("old")))
    change = F.when(F.col("old").isNull(), "restored").when(F.col("new").isNull(), "removed").otherwise("changed")
    differ = cut_lineage(both.select("article_id", change.alias("change"), "new.digest", "new.likes", "new.dislikes"), "differing")
    texts = (restored[0].join(differ.select("article_id"), "article_id", "left_semi")
             .select("article_id", "content", digest).dropDuplicates(["article_id", "digest"]))
    same = (differ["article_id"] == texts["article_id"]) & differ["digest"].eqNullSafe(texts["digest"])
    return differ.join(texts, same, "left").select(differ["article_id"], "change", "content", "likes", "dislikes")
