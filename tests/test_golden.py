"""Hand-built tables and request logs with known outcomes.

Every name, text and token here is made up for the tests; tokens are signed
with a test-only key.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json

import pytest

from gazette import schemas
from gazette.operators.views import moderator_feed, publisher_feed, view_for_role
from gazette.plans import replay as rp
from gazette.plans import requests as rq
from tests import service_model as model
from tests.tokens_for_tests import sign

KEY = b"test-only-key"
T0 = dt.datetime(2024, 2, 1, 8, 0, 0)
ROLES = {"mod": "moderator", "pub1": "publisher", "pub2": "publisher", "pub3": "publisher", "other": "guest"}

ARTICLES = [
    (1, dt.datetime(2024, 1, 1, 9), "first", "pub1"),
    (2, dt.datetime(2024, 1, 1, 10), "déjà vu 🙂", "pub1"),
    (3, dt.datetime(2024, 1, 2, 9), "", "pub2"),
    (5, dt.datetime(2024, 1, 3, 9), "no votes", "pub3"),
]
REACTIONS = [(1, "pub1", 1), (1, "pub2", 1), (1, "pub3", -1), (2, "pub2", -1), (3, "pub1", 1), (4, "pub2", 1)]


def header(user, ts):
    if user is None:
        return None
    if user == "invalid":
        good = sign({"utilisateur": "pub1", "role": "publisher", "exp": calendar.timegm(ts.timetuple()) + 60}, KEY)
        return "Bearer " + good[:-2] + "xx"
    exp = calendar.timegm(ts.timetuple()) + 3600
    return "Bearer " + sign({"utilisateur": user, "role": ROLES[user], "exp": exp}, KEY)


def body(content):
    return None if content is None else json.dumps({"contenu": content})


# (seq, caller, method, id, flags, content, expected outcome, expected status)
GOLDEN_LOG = [
    (1, None, "GET", None, "", None, "ok", 200),
    (2, None, "DELETE", "1", "", None, "unauthorized", 401),
    (3, "invalid", "GET", "1", "", None, "invalid_token", 401),
    (4, "pub3", "PATCH", "6", "like", None, "not_found", 404),
    (5, "pub2", "POST", None, "", "new", "created", 201),
    (6, "mod", "POST", None, "", "x", "ignored", None),
    (7, "pub1", "POST", None, "", None, "ignored", None),
    (8, "pub1", "POST", None, "", "", "created", 201),
    (9, "pub3", "PATCH", "6", "like", None, "voted", 200),
    (10, "pub3", "PATCH", "6", "dislike", None, "voted", 200),
    (11, "pub3", "PATCH", "6", "dislike", None, "voted", 200),
    (12, "pub3", "PATCH", "6", "like,dislike", None, "bad_request", 400),
    (13, "pub3", "PATCH", "77", "like,dislike", None, "not_found", 404),
    (14, "mod", "PATCH", "1", "like", None, "unauthorized", 401),
    (15, "pub1", "PUT", "1", "", "edited", "updated", 200),
    (16, "pub2", "PUT", "1", "", "x", "ignored", None),
    (17, "pub1", "PUT", "1", "", "", "bad_request", 400),
    (18, "pub1", "PUT", "2", "", "0", "updated", 200),
    (19, "pub1", "PUT", None, "", "x", "unauthorized", 401),
    (20, "pub2", "DELETE", "1", "", None, "not_found", 404),
    (21, "pub2", "DELETE", "3", "", None, "deleted", 200),
    (22, "mod", "DELETE", "3", "", None, "not_found", 404),
    (23, "mod", "DELETE", "5", "", None, "deleted", 200),
    (24, "pub3", "PUT", "5", "", "x", "not_found", 404),
    (25, "mod", "DELETE", None, "", None, "bad_request", 400),
    (26, "other", "GET", None, "", None, "ignored", None),
    (27, "pub1", "OPTIONS", None, "", None, "unsupported", 501),
    (28, "pub1", "GET", "3", "", None, "not_found", 404),
]


def raw_rows(log):
    rows = []
    for seq, user, method, aid, flags, content, *_ in log:
        ts = T0 + dt.timedelta(minutes=seq)
        params = {}
        if aid is not None:
            params["id"] = aid
        for f in filter(None, flags.split(",")):
            params[f] = None
        rows.append((seq, ts, ts, method, header(user, ts), params, body(content)))
    return rows


def frames(spark, log, articles=ARTICLES, reactions=REACTIONS):
    return (spark.createDataFrame(raw_rows(log), schemas.RAW_REQUESTS),
            spark.createDataFrame(articles, schemas.ARTICLES),
            spark.createDataFrame(reactions, schemas.REACTIONS))


def test_golden_feed(spark):
    _, articles, reactions = frames(spark, [])
    got = {r["article_id"]: tuple(r)[4:] for r in moderator_feed(articles, reactions).collect()}
    assert got == {1: (2, 1, "pub3", "pub1,pub2"), 2: (0, 1, "pub2", None), 3: (1, 0, None, "pub1"),
                   5: (0, 0, None, None)}
    assert publisher_feed(articles, reactions).columns == ["article_id", "published_at", "content", "author",
                                                           "likes", "dislikes"]
    assert view_for_role(articles, reactions, None).columns == ["article_id", "published_at", "content", "author"]
    assert view_for_role(articles, reactions, "Publisher").count() == 0


def test_golden_log(spark):
    raw, articles, reactions = frames(spark, GOLDEN_LOG)
    replay = rp.judge_log(rq.decode_requests(raw, KEY), articles, 5, reactions)
    got = {r["seq"]: (r["outcome"], r["status"]) for r in replay.outcomes().collect()}
    assert got == {row[0]: (row[6], row[7]) for row in GOLDEN_LOG}
    final = {r["article_id"]: (r["content"], r["author"]) for r in replay.final_articles().collect()}
    assert final == {1: ("edited", "pub1"), 2: ("0", "pub1"), 6: ("new", "pub2"), 7: ("", "pub1")}
    assert sorted(tuple(r) for r in replay.final_reactions().collect()) == sorted(REACTIONS + [(6, "pub3", -1)])
    assert replay.new_high_water() == 7
    receipts = {r["seq"]: (r["likes"], r["dislikes"]) for r in replay.receipts().collect()}
    assert receipts == {5: (0, 0), 8: (0, 0), 9: (1, 0), 10: (0, 1), 11: (0, 1), 15: (2, 1), 18: (0, 1)}


EMPTYING_LOG = [
    (1, "mod", "DELETE", "1", "", None, "deleted", 200),
    (2, "pub1", "GET", None, "", None, "ok", 200),
    (3, "mod", "DELETE", "2", "", None, "deleted", 200),
    (4, "pub1", "GET", None, "", None, "not_found", 404),
    (5, "mod", "GET", None, "", None, "ok", 200),
    (6, None, "GET", None, "", None, "ok", 200),
    (7, "pub2", "POST", None, "", "back", "created", 201),
    (8, "pub1", "GET", None, "", None, "ok", 200),
    (9, "pub2", "DELETE", "3", "", None, "deleted", 200),
    (10, "pub1", "GET", None, "", None, "not_found", 404),
]


@pytest.mark.parametrize("bucket_rows", [2, 1000])
def test_publisher_list_on_an_emptied_table(spark, bucket_rows):
    raw, articles, reactions = frames(spark, EMPTYING_LOG, ARTICLES[:2], [])
    req = rq.decode_requests(raw, KEY)
    from gazette.operators.ordered import SeqBuckets
    replay = rp.judge_log(req, articles, 2, reactions, buckets=SeqBuckets.of(req, "seq", bucket_rows))
    got = {r["seq"]: (r["outcome"], r["status"]) for r in replay.outcomes().collect()}
    assert got == {row[0]: (row[6], row[7]) for row in EMPTYING_LOG}


# Made-up header variants: (header, auth_state, reason)
def _header_cases():
    ts = T0
    now = calendar.timegm(ts.timetuple())
    good = sign({"utilisateur": "pub1", "role": "publisher", "exp": now + 10}, KEY)
    at_ts = sign({"utilisateur": "pub1", "role": "publisher", "exp": now}, KEY)
    second_late = sign({"utilisateur": "pub1", "role": "publisher", "exp": now - 1}, KEY)
    no_exp = sign({"utilisateur": "pub1", "role": "publisher"}, KEY)
    string_exp = sign({"utilisateur": "pub1", "role": "publisher", "exp": str(now + 10)}, KEY)
    other_key = sign({"utilisateur": "pub1", "role": "publisher", "exp": now + 10}, b"another-key")
    head, payload, sig = good.split(".")
    altered = sign({"utilisateur": "mod", "role": "moderator", "exp": now + 10}, KEY).split(".")[1]
    return [
        (None, "anonymous", None),
        ("   ", "anonymous", None),
        (f"Bearer {good}", "valid", None),
        (f"  Bearer {good}  ", "valid", None),
        (f"Bearer {at_ts}", "valid", None),
        (f"Bearer {second_late}", "invalid", "expired"),
        (f"Bearer {no_exp}", "invalid", "no_exp"),
        (f"Bearer {string_exp}", "invalid", "no_exp"),
        (f"Bearer {other_key}", "invalid", "bad_signature"),
        (f"Bearer {head}.{altered}.{sig}", "invalid", "bad_signature"),
        (f"Bearer {head}.{payload}", "invalid", "malformed"),
        (f"Bearer {head}.{payload}.", "invalid", "bad_signature"),
        ("Bearer x40z1garbage", "invalid", "malformed"),
        (f"bearer {good}", "invalid", "no_bearer"),
        (f"Bearer  {good}", "invalid", "no_bearer"),
        (f"Basic {good}", "invalid", "no_bearer"),
        (f"Token {good}", "invalid", "no_bearer"),
    ]


def test_token_states_and_reasons(spark):
    cases = _header_cases()
    rows = [(i, T0, T0, "GET", h, {}, None) for i, (h, _, _) in enumerate(cases)]
    raw = spark.createDataFrame(rows, schemas.RAW_REQUESTS)
    audited = {r["seq"]: (r["tok_auth_state"], r["tok_reason"], r["tok_username"])
               for r in rq.audited_log(raw, KEY).collect()}
    for i, (h, state, reason) in enumerate(cases):
        assert audited[i][:2] == (state, reason), h
        assert (audited[i][2] == "pub1") == (state == "valid"), h
        assert model.audit(h, T0, KEY)["auth_state"] == state, h


def test_key_stays_out_of_plans(spark):
    import contextlib
    import io
    raw, _, _ = frames(spark, GOLDEN_LOG[:3])
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        rq.decode_requests(raw, KEY).explain("extended")
    text = buf.getvalue()
    assert "test-only-key" not in text
    assert bytes(b ^ 0x36 for b in KEY.ljust(64, b"\0")).hex()[:16] not in text.lower()
