"""Jobs over the log decode it once, and keep texts, tokens and people out of moves that do not need them."""

from __future__ import annotations

import pytest

from gazette import schemas
from gazette.operators import influence
from gazette.plans import replay, requests

KEY = b"key made up for this test"


@pytest.fixture
def empty(spark):
    return lambda schema: spark.createDataFrame([], schema)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_copies_are_dropped_without_moving_tokens(empty):
    assert "first(auth_header" not in plan(requests.decode_requests(empty(schemas.RAW_REQUESTS), KEY))


def test_creates_are_numbered_without_their_texts(spark, empty):
    judged = replay.judge_log(empty(schemas.REQUESTS), empty(schemas.ARTICLES), 0, materialise=False,
                              buckets=replay.SeqBuckets(0, (5,)))
    ranked = [line for line in judged.lifetimes._jdf.queryExecution().analyzed().toString().splitlines() if "AS __ls_create_rank" in line]
    assert ranked and not any("content#" in line for line in ranked)


@pytest.fixture
def tables(spark, tmp_path):
    for name, schema in schemas.TABLE_SCHEMAS.items():
        rows = [("article_id", 0)] if name == "id_counters" else []
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_influence_sends_no_people_through_the_driver(spark):
    links = spark.createDataFrame([("ann", "bob", 1), ("bob", "ann", 2), ("cat", "ann", 1)], "liker string, author string, articles long")
    articles = spark.createDataFrame([(1, "ann"), (2, "bob")], "article_id long, author string")
    reactions = spark.createDataFrame([(1, r[0], 1) for r in links.collect()], "article_id long, username string, vote int")
    found = influence.likes_between(articles, reactions)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
