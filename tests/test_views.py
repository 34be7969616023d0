"""Article views against plain Python counts of the votes."""

from __future__ import annotations

from collections import defaultdict

import pytest

from gazette import jobs
from gazette.sources import tables as tb


@pytest.fixture(params=["sf0.001", "odd"])
def expected(request, spark, data_root):
    """Tables folder, articles by id, and by (article, vote) the voters of each row."""
    tables = f"{data_root}/{request.param}"
    articles = {r["article_id"]: r.asDict() for r in tb.read_articles(spark, tables).collect()}
    voters = defaultdict(list)
    for r in tb.read_reactions(spark, tables).collect():
        voters[r["article_id"], r["vote"]].append(r["username"])
    return tables, articles, voters


def names(voters):
    return ",".join(sorted(set(voters), key=str.encode)) or None


def test_lists_hold_every_article_with_its_votes(spark, expected):
    tables, articles, voters = expected
    counts = {a: (len(voters[a, 1]), len(voters[a, -1])) for a in articles}
    moderator = jobs.moderator_feed(spark, tables).collect()
    publisher = jobs.publisher_feed(spark, tables).collect()
    assert len(moderator) == len(publisher) == len(articles)
    for r in [*moderator, *publisher]:
        assert (r["likes"], r["dislikes"]) == counts[r["article_id"]]
        assert all(r[c] == articles[r["article_id"]][c] for c in ("published_at", "content", "author"))
    for r in moderator:
        assert (r["liked_by"], r["disliked_by"]) == (names(voters[r["article_id"], 1]), names(voters[r["article_id"], -1]))
    assert {r["article_id"]: (r["likes"], r["dislikes"]) for r in jobs.article_vote_counts(spark, tables).collect()} == counts


def test_details_are_the_requested_rows_of_the_lists(spark, expected):
    tables, articles, _ = expected
    asked = {r["article_id"] for r in jobs.requested_ids(tb.read_raw_requests(spark, tables)).collect()} & set(articles)
    for detail, feed in ((jobs.moderator_detail, jobs.moderator_feed), (jobs.publisher_detail, jobs.publisher_feed)):
        rows = {r["article_id"]: r for r in feed(spark, tables).collect()}
        got = detail(spark, tables).collect()
        assert {r["article_id"] for r in got} == asked and len(got) == len(asked)
        assert all(r == rows[r["article_id"]] for r in got)
