"""The set-based replay and decoding agree with the one-request-at-a-time model."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gazette import jobs
from gazette.plans import replay as rp
from gazette.plans import requests as rq
from gazette.sources import tables as tb
from tests import service_model as model
from tests.conftest import TABLES_KEY

KEY = TABLES_KEY.encode()


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    t = tb.load_tables(spark, tables)
    raw = _rows(t.raw_requests)
    articles, reactions = _rows(t.articles), _rows(t.reactions)
    svc = model.replay(raw, articles, reactions, t.high_water, KEY)
    return tables, t, raw, svc


def test_decode_matches_model(spark, case):
    tables, t, raw, _ = case
    want = {r["seq"]: model.decode(r, KEY) for r in raw}
    got = {r["seq"]: r.asDict() for r in jobs.decode_requests(spark, tables).collect()}
    assert got.keys() == want.keys()
    bad = [s for s in want if got[s] != want[s]]
    assert not bad, [(got[s], want[s]) for s in bad[:3]]


def test_token_reasons_match_model(spark, case):
    tables, t, raw, _ = case
    want = {}
    for r in raw:
        a = model.audit(r["auth_header"], r["ts"], KEY)
        if a["auth_state"] == "invalid":
            want[r["seq"]] = a["reason"]
    got = {r["seq"]: r["reason"] for r in jobs.invalid_token_reasons(spark, tables).collect()}
    assert got == want


def test_outcomes_match_model(spark, case):
    tables, _, _, svc = case
    got = {r["seq"]: r.asDict() for r in jobs.request_outcomes(spark, tables).collect()}
    want = {o["seq"]: o for o in svc.outcomes}
    bad = [s for s in want if got.get(s) != want[s]]
    assert len(got) == len(want) and not bad, [(got.get(s), want[s]) for s in bad[:5]]


def test_final_tables_match_model(spark, case):
    tables, _, _, svc = case
    state = rp.read_state(spark, jobs.replay_log(spark, tables))
    articles, reactions, high_water, _ = state
    assert {r["article_id"]: r.asDict() for r in articles.collect()} == svc.articles
    assert Counter(tuple(r) for r in reactions.collect()) == svc.reaction_rows()
    assert high_water == svc.high_water


def test_receipts_match_model(spark, case):
    tables, _, _, svc = case
    got = sorted(tuple(r) for r in jobs.write_receipts(spark, tables).collect())
    assert got == sorted(svc.receipts)


def test_vote_and_edit_history_match_model(spark, case):
    tables, _, _, svc = case
    assert sorted(tuple(r) for r in jobs.vote_change_log(spark, tables).collect()) == sorted(svc.vote_log)
    assert sorted(tuple(r) for r in jobs.content_edit_history(spark, tables).collect()) == sorted(svc.edits)


def test_lifetimes_match_model(spark, case):
    tables, t, _, svc = case
    got = {r["article_id"]: (r["born_seq"], r["died_seq"]) for r in jobs.article_lifetimes(spark, tables).collect()}
    given = [r["article_id"] for r in t.articles.select("article_id").collect()]
    ids = set(given) | set(svc.born)
    want = {i: (svc.born.get(i), svc.died.get(i)) for i in ids}
    assert got == want


def test_as_of_and_resume_match_model(spark, case):
    tables, t, raw, svc = case
    seqs = sorted({r["seq"] for r in raw})
    cut = seqs[len(seqs) // 3]
    part = model.replay([r for r in raw if r["seq"] <= cut], _rows(t.articles), _rows(t.reactions),
                        t.high_water, KEY)
    got = {r["article_id"]: r.asDict() for r in jobs.articles_as_of(spark, tables, upto=cut).collect()}
    assert got == part.articles
    resumed = {r["article_id"]: r.asDict() for r in jobs.replay_log_resume(spark, tables, cut=cut).collect()}
    assert resumed == svc.articles


def test_resume_run_is_idempotent(spark, case, tmp_path):
    tables, t, _, svc = case
    req = rq.decode_requests(t.raw_requests, TABLES_KEY)
    start = (t.articles, t.reactions, t.high_water, None)
    state = str(tmp_path / "state")
    first = rp.apply_run(spark, req, state, start)
    again = rp.apply_run(spark, req, state, start)
    assert first[2] == again[2] == svc.high_water
    # Feeding the committed state rows it already applied changes nothing.
    replayed = rp.apply_run(spark, req, str(tmp_path / "state2"), first)
    assert Counter(tuple(r) for r in replayed[1].collect()) == svc.reaction_rows()
    assert replayed[2] == svc.high_water
    assert {r["article_id"]: r.asDict() for r in replayed[0].collect()} == svc.articles


def test_receipts_split_the_writes_of_a_popular_article(spark):
    # Made up for the test: 40,000 likes, nearly all of one article.
    n = 40_000
    requests = spark.range(n).select(
        F.col("id").alias("seq"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("ts"), F.lit("PATCH").alias("method"),
        F.lit("valid").alias("auth_state"), F.concat(F.lit("user"), F.col("id").cast("string")).alias("username"), F.lit("publisher").alias("role"),
        F.lit(True).alias("has_id"), F.when(F.col("id") % 50 == 0, F.col("id") % 97).otherwise(F.lit(3)).cast("bigint").alias("article_id"),
        F.lit(True).alias("has_like"), F.lit(False).alias("has_dislike"), F.lit(None).cast("string").alias("content"))
    articles = spark.range(97).select(F.col("id").alias("article_id"), F.lit("2023-01-01 00:00:00").cast("timestamp_ntz").alias("published_at"),
                                      F.lit("text").alias("content"), F.lit("author").alias("author"))
    reactions = spark.createDataFrame([(3, "early", 1)], "article_id bigint, username string, vote int")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.gazette.seqBucketRows": "4000",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        receipts = rp.judge_log(requests, articles, 96, reactions).receipts()
        top = max(r["likes"] for r in receipts.collect())
        plan = receipts._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert top == 1 + requests.where("article_id = 3").count()
    assert "SortMergeJoin(skew=true)" in plan, plan[:3000]
