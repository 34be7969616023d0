"""Jobs agree with reference SQL run by DuckDB on the bundled tables, clean and odd."""

from __future__ import annotations

import pytest

from gazette import jobs
from gazette.operators import approx, engagement, lookups, quality, views
from gazette.plans import requests
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = {
    "public_feed": (jobs.public_feed, views.PUBLIC_FEED_SQL),
    "public_detail": (jobs.public_detail, views.PUBLIC_DETAIL_SQL),
    "vote_counts": (jobs.vote_counts, views.VOTE_COUNTS_SQL),
    "voter_lists": (jobs.voter_lists, views.VOTER_LISTS_SQL),
    "articles_with_reactions": (jobs.articles_with_reactions, lookups.ARTICLES_WITH_REACTIONS_SQL),
    "voters_of_articles": (jobs.voters_of_articles, lookups.VOTERS_OF_ARTICLES_SQL),
    "live_reactions": (jobs.live_reactions, lookups.LIVE_REACTIONS_SQL),
    "check_targets": (jobs.check_targets, lookups.CHECK_TARGETS_SQL),
    "author_engagement": (jobs.author_engagement, engagement.AUTHOR_ENGAGEMENT_SQL),
    "voter_activity": (jobs.voter_activity, engagement.VOTER_ACTIVITY_SQL),
    "self_votes": (jobs.self_votes, engagement.SELF_VOTES_SQL),
    "dedupe_reactions": (jobs.dedupe_reactions, quality.DEDUPE_REACTIONS_SQL),
    "reaction_anomalies": (jobs.reaction_anomalies, quality.REACTION_ANOMALIES_SQL),
    "author_anomalies": (jobs.author_anomalies, quality.AUTHOR_ANOMALIES_SQL),
    "dedupe_request_log": (jobs.dedupe_request_log, requests.DEDUPE_REQUEST_LOG_SQL),
    "decode_votes": (jobs.decode_votes, requests.DECODE_VOTES_SQL),
    "top_requested_articles": (jobs.top_requested_articles, approx.TOP_REQUESTED_ARTICLES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), duck(tables), sql)
