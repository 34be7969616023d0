"""Daily vote-flip rates and arrival latency per outcome, checked against
plain-Python computations over the sequential service model."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from gazette import jobs
from gazette.plans.reports import request_latency_by_outcome
from gazette.sources import tables as tb
from tests import service_model as model
from tests.conftest import TABLES_KEY

KEY = TABLES_KEY.encode()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    t = tb.load_tables(spark, tables)
    raw = [r.asDict() for r in t.raw_requests.collect()]
    svc = model.replay(raw, [r.asDict() for r in t.articles.collect()],
                       [r.asDict() for r in t.reactions.collect()], t.high_water, KEY)
    by_seq = {}
    for r in raw:
        by_seq.setdefault(r["seq"], r)
    return tables, by_seq, svc


def test_vote_flips_per_day(spark, case):
    tables, by_seq, svc = case
    want = defaultdict(Counter)
    for seq, _, _, prior, previous, vote in svc.vote_log:
        day = by_seq[seq]["ts"].date() if by_seq[seq]["ts"] is not None else None
        kind = ("first" if prior == 0 else "repeated" if previous == vote
                else "flipped" if previous == -vote else "other")
        want[day][kind] += 1
    got = {r["day"]: r.asDict() for r in jobs.vote_flip_rate_daily(spark, tables).collect()}
    assert set(got) == set(want)
    for day, c in want.items():
        row, total = got[day], sum(c.values())
        assert (row["accepted_votes"], row["first_votes"], row["repeated_votes"], row["flipped_votes"],
                row["other_votes"]) == (total, c["first"], c["repeated"], c["flipped"], c["other"])
        assert row["flip_rate"] == pytest.approx(c["flipped"] / total)


def _hour(ts):
    return None if ts is None else ts.replace(minute=0, second=0, microsecond=0)


def _quantile(values, p):
    # Smallest value with at least p of the values at or below it.
    ordered = sorted(values)
    return ordered[max(math.ceil(p * len(ordered)), 1) - 1]


def test_latency_per_hour_and_outcome(spark, case):
    tables, by_seq, svc = case
    groups = defaultdict(list)
    counts = Counter()
    for o in svc.outcomes:
        r = by_seq[o["seq"]]
        key = (_hour(r["ts"]), o["outcome"])
        counts[key] += 1
        if r["ts"] is not None and r["received_at"] is not None:
            groups[key].append((r["received_at"] - r["ts"]) / dt.timedelta(seconds=1))
    got = {(r["hour"], r["outcome"]): r.asDict() for r in jobs.request_latency_by_outcome(spark, tables).collect()}
    assert set(got) == set(counts)
    for key, n in counts.items():
        row, secs = got[key], groups.get(key, [])
        assert (row["requests"], row["timed_requests"]) == (n, len(secs))
        if not secs:
            assert row["p50_seconds"] is None and row["max_seconds"] is None
            continue
        assert row["max_seconds"] == pytest.approx(max(secs))
        for p, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            assert row[col] == pytest.approx(_quantile(secs, p)), (key, col)


def test_author_role_drift(spark, case, data_root):
    tables, by_seq, svc = case
    t = tb.load_tables(spark, tables)
    author_of = {r["article_id"]: r["author"] for r in t.articles.collect()}
    for o in svc.outcomes:
        if o["outcome"] == "created":
            author_of[o["article_id"]] = model.decode(by_seq[o["seq"]], KEY)["username"]
    roles = defaultdict(set)
    for r in t.accounts.collect():
        if r["role"] is not None:
            roles[r["username"]].add(r["role"])
    acts = defaultdict(lambda: {"articles": set(), "voted": 0, "updated": 0, "last": None})
    for o in svc.outcomes:
        if o["outcome"] in ("voted", "updated"):
            a = acts[author_of[o["article_id"]]]
            a["articles"].add(o["article_id"])
            a[o["outcome"]] += 1
            a["last"] = max(a["last"] or o["seq"], o["seq"])
    want = {author: (sorted(roles.get(author, ())), len(a["articles"]), a["voted"], a["updated"], a["last"])
            for author, a in acts.items() if "publisher" not in roles.get(author, ())}
    got = {r["author"]: (r["account_roles"], r["articles"], r["votes_received"], r["edits_received"], r["last_seq"])
           for r in jobs.author_role_drift(spark, tables).collect()}
    assert got == want


def test_latency_with_missing_and_skewed_times(spark):
    # Made up for the test: a busy hour, a NULL arrival, a NULL request time,
    # an arrival before the request time (clock skew) and a seq with no arrival row.
    t0 = dt.datetime(2026, 3, 1, 10, 0, 0)
    judged = [(i, t0 + dt.timedelta(seconds=i), "ok") for i in range(1, 201)]
    judged += [(300, t0, "voted"), (301, None, "voted"), (302, t0, "voted"), (303, t0, "voted")]
    arrivals = [(i, t0 + dt.timedelta(seconds=i, milliseconds=i % 50)) for i in range(1, 201)]
    arrivals += [(300, t0 + dt.timedelta(seconds=2)), (301, t0), (302, None), (303, t0 - dt.timedelta(seconds=1))]
    got = {(r["hour"], r["outcome"]): r.asDict() for r in request_latency_by_outcome(
        spark.createDataFrame(judged, "seq BIGINT, ts TIMESTAMP_NTZ, outcome STRING"),
        spark.createDataFrame(arrivals, "seq BIGINT, received_at TIMESTAMP_NTZ")).collect()}
    ok = got[(t0, "ok")]
    secs = sorted((i % 50) / 1000 for i in range(1, 201))
    assert (ok["requests"], ok["timed_requests"]) == (200, 200)
    assert ok["p50_seconds"] == pytest.approx(_quantile(secs, 0.5))
    assert ok["p99_seconds"] == pytest.approx(_quantile(secs, 0.99))
    voted = got[(t0, "voted")]
    assert (voted["requests"], voted["timed_requests"]) == (3, 2)
    assert voted["max_seconds"] == pytest.approx(2.0)
    assert voted["p50_seconds"] == pytest.approx(-1.0)
    assert got[(None, "voted")]["timed_requests"] == 0
