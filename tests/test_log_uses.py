"""Retention, caching, compaction, repair and undoing, checked against the sequential service model."""

from __future__ import annotations

import datetime as dt
from collections import Counter, OrderedDict, defaultdict

import pytest

from gazette import jobs
from gazette.session import new_work_dir
from gazette.sources import tables as tb
from tests import service_model as model
from tests.conftest import TABLES_KEY
from tests.test_article_history import Case, rows

KEY = TABLES_KEY.encode()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    return Case(spark, f"{data_root}/{request.param}")


def test_voter_retention(spark, case):
    weeks = defaultdict(set)
    for v in case.votes():
        day = v["voted_at"].date()
        weeks[v["username"]].add(day - dt.timedelta(days=day.weekday()))
    last, cohorts = max(max(w) for w in weeks.values()), defaultdict(list)
    for seen in weeks.values():
        cohorts[min(seen)].append(seen)
    want = Counter()
    for first, voters in cohorts.items():
        for later in range((last - first).days // 7 + 1):
            week = first + dt.timedelta(weeks=later)
            want[first, later, len(voters), sum(week in seen for seen in voters)] += 1
    assert rows(jobs.voter_retention(spark, case.tables)) == want


def test_read_cache_hits(spark, case):
    """A cache of each size is run request by request."""
    events = [(r["method"] == "GET", case.outcome[r["seq"]]["article_id"]) for r in case.log
              if case.outcome[r["seq"]]["outcome"] in ("updated", "voted") or
              (r["method"] == "GET" and r["has_id"] and case.outcome[r["seq"]]["outcome"] == "ok")]
    articles = {a for read, a in events if read}
    want, size = Counter(), 1
    while articles:
        held, hits = OrderedDict(), 0  # article -> whether what is held is still right
        for read, a in events:
            if read:
                hits += held.pop(a, False)
                held[a] = True
                if len(held) > size:
                    held.popitem(last=False)
            elif a in held:
                held[a] = False
        want[size, sum(read for read, _ in events), hits] += 1
        if size >= len(articles):
            break
        size *= 2
    assert want and rows(jobs.read_cache_hits(spark, case.tables)) == want


def test_repair_reactions(spark, case):
    given, latest = defaultdict(list), {}
    for r in case.reactions:
        given[r["article_id"], r["username"]].append(r["vote"])
    for v in sorted(case.history, key=lambda v: (v["voted_at"], v["vote_id"])):
        if v["vote"] in (1, -1):
            latest[v["article_id"], v["username"]] = v["vote"]
    ids, want, aside = {a["article_id"] for a in case.articles}, Counter(), Counter()
    for (a, name), values in given.items():
        votes = {v for v in values if v in (1, -1)}
        if a in ids and name in case.accounts and (len(votes) == 1 or votes and (a, name) in latest):
            want[a, name, votes.pop() if len(votes) == 1 else latest[a, name], len(set(values) & {1, -1}) == 2] += 1
        else:
            reason = "orphan" if a not in ids else "unknown_voter" if name not in case.accounts else "unclear" if votes else "no_vote"
            aside.update((a, name, v, reason) for v in values)
    t = tb.load_tables(spark, case.tables)
    history = tb.read_vote_history(spark, case.tables)
    repaired, quarantine = jobs.quality.repair_reactions(t.reactions, history, t.articles, t.accounts)
    assert rows(repaired) == want and rows(quarantine) == aside
    again, nothing = jobs.quality.repair_reactions(repaired.drop("resolved"), history, t.articles, t.accounts)
    assert rows(again.drop("resolved")) == rows(repaired.drop("resolved")) and nothing.isEmpty()


def test_compacted_log_leads_to_the_same_tables(spark, case):
    kept = [r.asDict() for r in jobs.compact_request_log(spark, case.tables).collect()]
    assert len({r["seq"] for r in kept}) == len(kept) < len(case.log)
    given = {r["seq"]: r for r in case.raw}
    assert all(r == given[r["seq"]] for r in kept)
    after = model.replay(kept, case.articles, case.reactions, case.high_water, KEY)
    assert (after.articles, after.reaction_rows(), after.high_water) == (case.service.articles, case.service.reaction_rows(), case.service.high_water)
    # Nothing more can go: each kept edit and vote is the last of its kind, or adds a row to a repeated pair.
    repeated = {pair for pair, n in Counter((r["article_id"], r["username"]) for r in case.reactions).items() if n > 1}
    last = Counter()
    for r in kept:
        how = case.outcome[r["seq"]]
        if how["outcome"] in ("updated", "voted"):
            name = model.decode(r, KEY)["username"] if how["outcome"] == "voted" else None
            last[how["outcome"], how["article_id"], name] += (how["article_id"], name) not in repeated
        else:
            assert how["outcome"] in ("created", "deleted")
    assert max(last.values()) == 1


class IssuedIds(model.Service):
    """The service, handing out the ids that creates had in another run."""

    def __init__(self, case):
        super().__init__(case.articles, case.reactions, case.high_water)
        self.issued = {seq: o["article_id"] for seq, o in case.outcome.items() if o["outcome"] == "created"}

    def apply(self, request):
        self.high_water = self.issued.get(request["seq"], 0) - 1
        return super().apply(request)


@pytest.mark.parametrize("names", [None, 3, 0])
def test_undo_accounts(spark, case, names):
    deletes = Counter(r["username"] for r, _ in case.done("deleted") if r["username"] is not None)
    if names is None:
        gone = sorted(deletes, key=lambda n: (-deletes[n], n))[:1]
    else:
        gone = sorted({r["username"] for r, _ in case.done("created", "voted") if r["username"]})[:names]
    restored = IssuedIds(case)
    for r in case.log:
        if r["auth_state"] != "valid" or r["username"] not in gone:
            restored.apply(r)
    shown = [{a: (row["content"], *service.counts(a)) for a, row in service.articles.items()} for service in (restored, case.service)]
    new, old = shown
    want = Counter((a, "restored" if a not in old else "removed" if a not in new else "changed", *new.get(a, (None, None, None)))
                   for a in new.keys() | old.keys() if new.get(a) != old.get(a))
    out = new_work_dir(spark, "undo-test")
    assert rows(jobs.undo_accounts(spark, case.tables, None if names is None else gone, out)) == want
    assert bool(want) == bool(gone)
    assert rows(spark.read.parquet(f"{out}/articles").select("article_id", "content")) == Counter((a, r["content"]) for a, r in restored.articles.items())
    assert rows(spark.read.parquet(f"{out}/reactions")) == restored.reaction_rows()
    assert rows(spark.read.parquet(f"{out}/id_counters")) == Counter([("article_id", case.service.high_water)])


def test_feed_changes(spark, case):
    given = model.Service(case.articles, case.reactions, case.high_water)
    old, new = ({a: (row["content"], *service.counts(a)) for a, row in service.articles.items()} for service in (given, case.service))
    want = Counter()
    for a in old.keys() | new.keys():
        status = "created" if a not in old else "deleted" if a not in new else "same" if old[a] == new[a] else "changed"
        want[a, status, *old.get(a, (None,) * 3)[1:], *new.get(a, (None,) * 3)[1:]] += 1
    assert rows(jobs.feed_changes(spark, case.tables)) == want


def test_moderator_actions(spark, case):
    authors = {a["article_id"]: a["author"] for a in case.articles} | {a: r["username"] for r, a in case.done("created")}
    want = Counter((r["seq"], r["ts"], r["username"], a, authors[a], r["username"] is not None and r["username"] == authors[a])
                   for r, a in case.done("deleted") if r["role"] == "moderator")
    assert want and rows(jobs.moderator_actions(spark, case.tables)) == want


def test_streamed_log_has_each_request_once(spark, case):
    given = {r["seq"]: r for r in case.raw}
    streamed = [r.asDict() for r in jobs.stream_dedupe_requests(spark, case.tables).collect()]
    assert sorted(r["seq"] for r in streamed) == sorted(given) and all(r == given[r["seq"]] for r in streamed)


def test_streamed_token_audit(spark, case):
    found = {r["seq"]: model.audit(r["auth_header"], r["ts"], KEY) for r in case.raw}
    want = Counter((seq, *(a[c] for c in ("auth_state", "username", "role", "exp"))) for seq, a in found.items())
    assert rows(jobs.stream_token_audit(spark, case.tables)) == want


def test_redacted_log_has_few_files_a_day(spark, case):
    files = jobs.redact_request_log(spark, case.tables).inputFiles()
    assert len(files) == len({r["ts"].date() for r in case.raw})
