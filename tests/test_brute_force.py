"""Jobs without reference SQL, checked against plain-Python computations
over the collected tables (clean and odd)."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from gazette import jobs
from gazette.sources import tables as tb
from tests import service_model as model
from tests.conftest import TABLES_KEY

KEY = TABLES_KEY.encode()
VOTE_METHODS = {"POST", "PUT", "PATCH", "DELETE", "GET"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    t = tb.load_tables(spark, tables)
    raw = [r.asDict() for r in t.raw_requests.collect()]
    distinct = {}
    for r in raw:
        distinct.setdefault(r["seq"], r)
    audits = {s: model.audit(r["auth_header"], r["ts"], KEY) for s, r in distinct.items()}
    decoded = {s: model.decode(r, KEY) for s, r in distinct.items()}
    return {
        "tables": tables, "t": t, "raw": raw, "distinct": distinct, "audits": audits, "decoded": decoded,
        "articles": [r.asDict() for r in t.articles.collect()],
        "reactions": [r.asDict() for r in t.reactions.collect()],
        "accounts": {r["username"]: r["role"] for r in t.accounts.collect()},
    }


def rows(df):
    return [r.asDict() for r in df.collect()]


# ---- tokens -------------------------------------------------------------------------

def test_token_reports(spark, data):
    valid = {s: a for s, a in data["audits"].items() if a["auth_state"] == "valid"}
    accounts = data["accounts"]
    names = {a["username"] for a in valid.values() if a["username"] is not None}
    got = {r["username"]: (r["known"], r["account_role"]) for r in rows(jobs.resolve_roles(spark, data["tables"]))}
    assert got == {n: (n in accounts, accounts.get(n)) for n in names}

    stale = {s: (a["username"], a["role"], accounts[a["username"]]) for s, a in valid.items()
             if a["username"] in accounts and a["role"] != accounts[a["username"]]}
    got = {r["seq"]: (r["username"], r["token_role"], r["account_role"])
           for r in rows(jobs.stale_token_roles(spark, data["tables"]))}
    assert got == stale

    usage = defaultdict(list)
    for s, a in valid.items():
        if a["username"] not in accounts:
            usage[a["username"]].append(data["distinct"][s]["ts"])
    got = {r["username"]: (r["requests"], r["first_ts"], r["last_ts"])
           for r in rows(jobs.unknown_token_users(spark, data["tables"]))}
    assert got == {u: (len(v), min(v), max(v)) for u, v in usage.items()}

    import hashlib
    sessions = defaultdict(list)
    for s, a in valid.items():
        sessions[hashlib.sha256(a["token"].encode()).hexdigest()].append((data["distinct"][s]["ts"], a))
    got = {r["token_sha256"]: (r["username"], r["role"], r["exp"], r["requests"], r["first_ts"], r["last_ts"])
           for r in rows(jobs.token_sessions(spark, data["tables"]))}
    want = {h: (v[0][1]["username"], v[0][1]["role"], v[0][1]["exp"], len(v), min(t for t, _ in v),
                max(t for t, _ in v)) for h, v in sessions.items()}
    assert got == want


def test_redacted_log_has_no_credentials(spark, data):
    red = jobs.redact_request_log(spark, data["tables"])
    assert "auth_header" not in red.columns
    got = {r["seq"]: r for r in rows(red)}
    assert got.keys() == data["distinct"].keys()
    for s, r in got.items():
        a = data["audits"][s]
        assert (r["auth_state"], r["username"], r["role"]) == (a["auth_state"], a["username"], a["role"])
        src = data["distinct"][s]
        assert r["body"] == src["body"] and r["method"] == src["method"]
        if a["token"]:
            assert a["token"] not in json.dumps({k: str(v) for k, v in r.items()})


# ---- request checks -----------------------------------------------------------------------

def test_validate_request_log(spark, data):
    want = {}
    for s, r in data["distinct"].items():
        d = data["decoded"][s]
        issues = set()
        if r["method"] not in VOTE_METHODS:
            issues.add("method")
        if d["auth_state"] == "invalid":
            issues.add("auth")
        if r["params"] is None:
            issues.add("params")
        if d["has_id"] and d["article_id"] is None:
            issues.add("id")
        if r["method"] == "PATCH" and d["has_like"] == d["has_dislike"]:
            issues.add("flags")
        if r["method"] in ("POST", "PUT") and d["content"] is None:
            issues.add("content")
        if (r["received_at"] - r["ts"]).total_seconds() > 60:
            issues.add("late")
        if issues:
            want[s] = sorted(issues)
    got = {r["seq"]: r["issues"] for r in rows(jobs.validate_request_log(spark, data["tables"]))}
    assert got == want


def test_late_requests(spark, data):
    items = sorted((s, r["received_at"], r["ts"]) for s, r in data["distinct"].items())
    want = {}
    for i, (s, recv, ts) in enumerate(items):
        over = sum(1 for s2, r2, _ in items[i + 1:] if r2 < recv)
        if over:
            want[s] = (round((recv - ts).total_seconds(), 6), over)
    got = {r["seq"]: (round(r["delay_seconds"], 6), r["overtaken_by"])
           for r in rows(jobs.late_requests(spark, data["tables"]))}
    assert got == want


def test_validate_content_and_owned(spark, data):
    d = data["decoded"]
    want = {s: (r["method"], r["content"] is not None if r["method"] == "POST"
                else (r["content"] is not None and r["content"] != ""))
            for s, r in d.items() if r["method"] in ("POST", "PUT")}
    got = {r["seq"]: (r["method"], r["content_ok"]) for r in rows(jobs.validate_content(spark, data["tables"]))}
    assert got == want
    authors = {a["article_id"]: a["author"] for a in data["articles"]}
    want = {s: (r["method"], r["article_id"], r["username"]) for s, r in d.items()
            if r["method"] in ("PUT", "DELETE") and r["auth_state"] == "valid" and r["article_id"] is not None
            and authors.get(r["article_id"]) is not None and authors[r["article_id"]] == r["username"]}
    got = {r["seq"]: (r["method"], r["article_id"], r["username"])
           for r in rows(jobs.owned_by_caller(spark, data["tables"]))}
    assert got == want


# ---- changes against the given tables ----------------------------------------------------------

def _valid(r, role):
    return r["auth_state"] == "valid" and r["role"] == role


def test_changes(spark, data, data_root):
    d = sorted(data["decoded"].values(), key=lambda r: r["seq"])
    arts = {a["article_id"]: a for a in data["articles"]}
    hw = data["t"].high_water
    creates = [r for r in d if r["method"] == "POST" and _valid(r, "publisher") and r["content"] is not None]
    want = dict(arts)
    for i, r in enumerate(creates, 1):
        want[hw + i] = {"article_id": hw + i, "published_at": r["ts"].replace(microsecond=0),
                        "content": r["content"], "author": r["username"]}
    assert {r["article_id"]: r for r in rows(jobs.publish_articles(spark, data["tables"]))} == want

    edits = {}
    for r in d:
        if (r["method"] == "PUT" and _valid(r, "publisher") and r["content"] not in (None, "")
                and r["article_id"] in arts and arts[r["article_id"]]["author"] == r["username"]):
            edits[r["article_id"]] = r["content"]
    want = {i: {**a, "content": edits.get(i, a["content"])} for i, a in arts.items()}
    assert {r["article_id"]: r for r in rows(jobs.edit_articles(spark, data["tables"]))} == want

    gone = {r["article_id"] for r in d if r["method"] == "DELETE" and _valid(r, "moderator")}
    assert {r["article_id"] for r in rows(jobs.moderator_delete(spark, data["tables"]))} == set(arts) - gone
    owned = {r["article_id"] for r in d if r["method"] == "DELETE" and _valid(r, "publisher")
             and r["article_id"] in arts and arts[r["article_id"]]["author"] == r["username"]}
    assert {r["article_id"] for r in rows(jobs.owner_delete(spark, data["tables"]))} == set(arts) - owned

    rows_by_pair = defaultdict(list)
    for x in data["reactions"]:
        rows_by_pair[(x["article_id"], x["username"])].append(x["vote"])
    given = {k: list(v) for k, v in rows_by_pair.items()}
    cmds = [r for r in d if r["method"] == "PATCH" and _valid(r, "publisher") and r["article_id"] in arts
            and r["has_like"] != r["has_dislike"]]
    pairs = {(r["article_id"], r["username"]) for r in cmds}
    got = {(r["article_id"], r["username"]): (r["existing_rows"], r["existing_vote"])
           for r in rows(jobs.current_votes(spark, data["tables"]))}
    assert got == {p: (len(given.get(p, [])), given[p][0] if len(given.get(p, [])) == 1 else None) for p in pairs}
    for r in cmds:
        v = 1 if r["has_like"] else -1
        votes = rows_by_pair[(r["article_id"], r["username"])]
        if len(votes) == 1:
            votes[0] = v
        else:
            votes.append(v)
    want = Counter((a, u, v) for (a, u), vs in rows_by_pair.items() for v in vs)
    assert Counter(tuple(r) for r in jobs.upsert_votes(spark, data["tables"]).collect()) == want


# ---- quality ------------------------------------------------------------------------------------

def test_duplicate_content(spark, data):
    norm = {}
    for a in data["articles"]:
        n = unicodedata.normalize("NFC", a["content"]).strip()
        if n:
            norm[a["article_id"]] = n
    groups = defaultdict(list)
    for i, n in norm.items():
        groups[n].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    got = {r["article_id"]: (r["group_id"], r["group_size"])
           for r in rows(jobs.duplicate_content_articles(spark, data["tables"]))}
    assert got == want


def test_export_json_round_trips(spark, data):
    feed = {r["article_id"]: r for r in rows(jobs.moderator_feed(spark, data["tables"]))}
    out = rows(jobs.export_feed_json(spark, data["tables"]))
    assert len(out) == len(feed)
    for r in out:
        doc = json.loads(r["json"])
        want = feed[r["article_id"]]
        assert list(doc) == list(want)
        assert doc["published_at"] == want["published_at"].strftime("%Y-%m-%d %H:%M:%S")
        assert {k: v for k, v in doc.items() if k != "published_at"} == \
            {k: v for k, v in want.items() if k != "published_at"}


# ---- reports over the replay ---------------------------------------------------------------------

def test_reports_match_model(spark, data):
    svc = model.replay(data["raw"], data["articles"], data["reactions"], data["t"].high_water, KEY)
    out = {o["seq"]: o for o in svc.outcomes}
    d = data["decoded"]
    hourly = Counter((d[s]["ts"].replace(minute=0, second=0, microsecond=0), o["outcome"]) for s, o in out.items())
    got = {(r["hour"], r["outcome"]): r["requests"] for r in rows(jobs.hourly_outcome_counts(spark, data["tables"]))}
    assert got == dict(hourly)
    callers = Counter((d[s]["auth_state"], d[s]["username"], o["outcome"]) for s, o in out.items())
    got = {(r["auth_state"], r["username"], r["outcome"]): r["requests"]
           for r in rows(jobs.caller_outcome_summary(spark, data["tables"]))}
    assert got == dict(callers)
    daily = defaultdict(lambda: [0, 0, 0, 0])
    for s, o in out.items():
        if o["outcome"] in ("created", "updated", "voted", "deleted"):
            daily[(d[s]["username"], d[s]["ts"].date())][("created", "updated", "voted", "deleted")
                                                         .index(o["outcome"])] += 1
    got = {(r["username"], r["day"]): [r["created"], r["updated"], r["voted"], r["deleted"]]
           for r in rows(jobs.publisher_activity_daily(spark, data["tables"]))}
    assert got == dict(daily)
    eng = defaultdict(lambda: [0, 0])
    for s, o in out.items():
        if o["outcome"] == "voted":
            eng[(o["article_id"], d[s]["ts"].date())][0 if d[s]["has_like"] else 1] += 1
    got = {(r["article_id"], r["day"]): [r["like_votes"], r["dislike_votes"]]
           for r in rows(jobs.daily_article_engagement(spark, data["tables"]))}
    assert got == dict(eng)
    final_ids = set(svc.articles)
    orphans = defaultdict(lambda: [0, 0, 0])
    for (a, u, v), n in svc.reaction_rows().items():
        if a not in final_ids:
            orphans[a][0] += n
            orphans[a][1] += n if v == 1 else 0
            orphans[a][2] += n if v == -1 else 0
    got = {r["article_id"]: ([r["rows"], r["likes"], r["dislikes"]], r["deleted_in_log"])
           for r in rows(jobs.orphaned_votes_after_replay(spark, data["tables"]))}
    assert got == {a: (v, a in svc.died) for a, v in orphans.items()}


# ---- estimates ------------------------------------------------------------------------------------

def test_estimates_within_bounds(spark, data):
    voters = defaultdict(set)
    for x in data["reactions"]:
        if x["vote"] in (1, -1):
            voters[x["article_id"]].add(x["username"])
    for r in rows(jobs.approx_distinct_voters(spark, data["tables"])):
        true = len(voters.get(r["article_id"], ()))
        assert abs(r["voters_estimate"] - true) <= 0.05 * true
    callers = defaultdict(set)
    for s, a in data["audits"].items():
        if a["auth_state"] == "valid":
            callers[data["distinct"][s]["ts"].date()].add(a["username"])
    got = {r["day"]: r["callers_estimate"] for r in rows(jobs.approx_daily_callers(spark, data["tables"]))}
    assert got.keys() == callers.keys()
    for day, names in callers.items():
        true = len({n for n in names if n is not None})
        assert abs(got[day] - true) <= 0.05 * true
    ids = Counter(r["article_id"] for r in data["decoded"].values() if r["article_id"] is not None)
    n = sum(ids.values())
    got = {r["article_id"]: r["requests_estimate"] for r in rows(jobs.approx_hot_targets(spark, data["tables"]))}
    assert all(i in got for i, c in ids.items() if c >= 0.01 * n)
    assert not any(ids[i] < 0.005 * n for i in got)
    assert all(abs(got[i] - ids[i]) <= 0.1 * ids[i] for i in got)
    lengths = sorted(len(a["content"]) for a in data["articles"])
    k = len(lengths)
    for r in rows(jobs.approx_content_length_quantiles(spark, data["tables"])):
        lo = min(max(math.ceil((r["q"] - 0.01) * k), 1), k)
        hi = min(max(math.ceil((r["q"] + 0.01) * k), 1), k)
        assert lengths[lo - 1] <= r["length_estimate"] <= lengths[hi - 1]
