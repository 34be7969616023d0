"""Closing a period: the log becomes the next stored tables, exports and a report, committed as one.

Everything is written to a new attempt folder, and a marker that names it comes last. Readers follow the marker, so a
run that failed half way leaves nothing that counts, and its repetition gives the same tables. A period that is
closed already is left alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gazette import schemas
from gazette.operators import views
from gazette.operators.ordered import dense_rank_by
from gazette.plans import requests as rq
from gazette.plans.replay import Replay, _fs_exists, judge_log
from gazette.session import cut_lineage
from gazette.sources.sinks import export_json, write_high_water, write_table
from gazette.sources.tables import ServiceTables

REPORT = "table_name STRING, rows_before BIGINT, rows_added BIGINT, rows_changed BIGINT, rows_removed BIGINT, rows_after BIGINT"


def next_vote_history(replay: Replay, vote_history: DataFrame) -> DataFrame:
    """The given votes and those of the log, numbered on in log order."""
    last = vote_history.agg(F.max("vote_id")).first()[0] or 0
    votes = dense_rank_by(replay.accepted_votes(), "seq", "rank", replay.buckets)
    return vote_history.unionByName(votes.select((F.lit(last) + F.col("rank")).alias("vote_id"), "article_id", "username", "vote", F.col("ts").alias("voted_at")))


def _write_counted(df: DataFrame, path: str, columns: list[str]) -> tuple[DataFrame, dict]:
    """Write ``columns`` to ``path`` and count rows by their ``change`` on the way."""
    seen = Observation()
    counts = [F.count(F.lit(1)).alias("after"), *[F.count_if(F.col("change") == c).alias(c) for c in ("added", "changed")]]
    return write_table(df.observe(seen, *counts).select(columns), path), seen.get


def closed_folder(spark: SparkSession, out_dir: str) -> str | None:
    """The folder with the tables of a closed period, or None."""
    marker = f"{out_dir}/commit"
    if not _fs_exists(spark, f"{marker}/_SUCCESS"):
        return None
    return f"{out_dir}/{spark.read.schema('attempt STRING').parquet(marker).first()['attempt']}"


def close_period(tables: ServiceTables, vote_history: DataFrame, key: bytes, out_dir: str) -> DataFrame:
    """Close the period of ``tables.raw_requests`` into ``out_dir`` and return what each table gained, changed and lost.

    Below :func:`closed_folder`: the tables ``articles``, ``reactions``, ``vote_history`` and ``id_counters``; ``quarantine`` with the requests that
    break an input rule; ``feeds/public``, ``feeds/publisher`` and ``feeds/moderator`` as JSON lines; and ``report``.
    """
    spark = vote_history.sparkSession
    if closed_folder(spark, out_dir) is None:
        attempt = f"attempt-{uuid.uuid4().hex}"
        _write_period(tables, vote_history, key, f"{out_dir}/{attempt}")
        marker = spark.createDataFrame([(attempt,)], "attempt STRING").coalesce(1)
        try:
            marker.write.mode("errorifexists").parquet(f"{out_dir}/commit")
        except Exception:
            if closed_folder(spark, out_dir) is None:  # else another run of the same job was faster
                raise
    return spark.read.schema(REPORT).parquet(f"{closed_folder(spark, out_dir)}/report")


def _write_period(tables: ServiceTables, vote_history: DataFrame, key: bytes, out: str) -> None:
    spark = vote_history.sparkSession
    audited = cut_lineage(rq.audited_log(tables.raw_requests, key).drop("tok_token"), "audited-log")
    write_table(rq.checked_log(audited).where(F.size("issues") > 0), f"{out}/quarantine")
    high_water = tables.high_water
    replay = judge_log(rq.decode_audited(audited), tables.articles, high_water, tables.reactions)

    articles, article_rows = _write_counted(replay.compared_articles(), f"{out}/articles", schemas.ARTICLE_COLUMNS)
    reactions, reaction_rows = _write_counted(replay.compared_reactions(), f"{out}/reactions", schemas.REACTION_COLUMNS)
    history = next_vote_history(replay, vote_history).withColumn("change", F.lit("kept"))
    _, history_rows = _write_counted(history, f"{out}/vote_history", vote_history.columns)
    write_high_water(spark, high_water + replay.created_count(), f"{out}/id_counters")

    export_json(views.public_feed(articles), f"{out}/feeds/public")
    export_json(views.publisher_feed(articles, reactions), f"{out}/feeds/publisher")
    export_json(views.moderator_feed(articles, reactions), f"{out}/feeds/moderator")

    before = {"articles": tables.articles.count(), "reactions": tables.reactions.count(), "vote_history": vote_history.count()}
    history_rows = {**history_rows, "added": history_rows["after"] - before["vote_history"]}
    report = [(name, before[name], rows["added"], rows["changed"], before[name] + rows["added"] - rows["after"], rows["after"])
              for name, rows in (("articles", article_rows), ("reactions", reaction_rows), ("vote_history", history_rows))]
    write_table(spark.createDataFrame(report, REPORT).coalesce(1), f"{out}/report")
